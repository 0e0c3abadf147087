"""Descriptive statistics, correlations and trend lines of the 48-hour endpoint.

Inputs are E, the master rows at hour 48 (one per valid reading). Every
statistic is a grouped aggregate with partial aggregation: correlations use
the regression accumulators (``regr_sxx``/``regr_syy``/``regr_sxy``), exact
quantiles use ``percentile``, whose state is one counter per distinct value
(release percentages have 2 dp, so at most 10,001 distinct values per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from releaselab.functions.exact import (
    HALF_EVEN, DEFAULT_SCALE, exact_mean, exact_mean_units, round_double, round_quotient, scaled,
    to_double,
)
from releaselab.functions.stats import dense_positions, safe_corr

V = "cumulative_release_pct"
C = "polymer_conc_pct"

#: Recipe, yield, burst and release columns of the correlation matrix, in order.
MATRIX_COLUMNS = ("polymer_conc_pct", "mixing_speed_rpm", "temperature_c", "drug_loading_pct",
                  "molecular_weight_kda", "yield_pct", "burst_ratio", "cumulative_release_pct")

#: Process parameters checked as drivers of the 48-hour release, in order.
DRIVER_PARAMETERS = ("polymer_conc_pct", "mixing_speed_rpm", "temperature_c", "drug_loading_pct")

#: Confounder pairs checked by default.
DEFAULT_PAIRS = (("polymer_conc_pct", "burst_ratio"), ("molecular_weight_kda", "cumulative_release_pct"),
                 ("yield_pct", "cumulative_release_pct"), ("mixing_speed_rpm", "polymer_conc_pct"))


def describe_endpoint(e: DataFrame, skew_gap: float = 2.0) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles, max and range of release; a shape verdict."""
    q = F.percentile(F.col(V), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = e.agg(F.count(V).alias("reading_count"), exact_mean(V).alias("mean"),
                F.stddev_samp(V).alias("std"), F.min(V).alias("min"), q.alias("__q"),
                F.max(V).alias("max"))
    median = F.col("__q")[1]
    return agg.select(
        "reading_count", "mean", "std", "min", F.col("__q")[0].alias("q1"), median.alias("median"),
        F.col("__q")[2].alias("q3"), "max", (F.col("max") - F.col("min")).alias("value_range"),
        F.when(F.col("mean").isNull(), F.lit(None))
        .when(F.abs(F.col("mean") - median) > skew_gap, F.lit("skewed"))
        .otherwise(F.lit("symmetric")).alias("shape"))


def polymer_statistics(e: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Per polymer: mean, median, std (2 dp, ties to even), count, CV and error band.

    The median is taken over scaled integers, so the mean of the two middle
    values is exact before it is rounded.
    """
    g = e.where(F.col("polymer_name").isNotNull()).groupBy("polymer_name").agg(
        exact_mean_units(V, 2, HALF_EVEN, scale).alias("__mean_u"),
        F.median(scaled(V, scale).cast("double")).alias("__median_s"),
        F.stddev_samp(V).alias("__std"),
        F.count(V).alias("reading_count"))
    # Twice the median is a whole number of 10**-scale units.
    twice_median = F.round(F.col("__median_s") * 2).cast("decimal(38,0)")
    median_u = round_quotient(twice_median, F.lit(2 * 10 ** (scale - 2)).cast("decimal(38,0)"), HALF_EVEN)
    std_r = round_double("__std", 2, HALF_EVEN)
    std_u = F.round(std_r * 100).cast("decimal(38,0)")
    mean_u = F.col("__mean_u")
    cv_u = round_quotient(std_u * F.lit(1000).cast("decimal(38,0)"), mean_u, HALF_EVEN)
    cv = (F.when(std_r.isNull(), F.lit(None))
          .when(mean_u <= 0, F.lit(0.0))
          .otherwise(to_double(cv_u, 1)))
    out = g.select(
        "polymer_name",
        to_double(mean_u, 2).alias("mean_release"),
        to_double(median_u, 2).alias("median_release"),
        std_r.alias("std_release"),
        "reading_count",
        cv.alias("cv_pct"),
        F.when(std_r.isNotNull(), to_double(mean_u - std_u, 2)).alias("lower_band"),
        F.when(std_r.isNotNull(), to_double(mean_u + std_u, 2)).alias("upper_band"))
    # One row per polymer: the minimum over all polymers is a small window.
    best = F.min("cv_pct").over(Window.partitionBy())
    return out.withColumn("is_most_consistent", F.coalesce(F.col("cv_pct") == best, F.lit(False)))


def _strength(r, strong=0.5, moderate=0.3):
    return (F.when(r.isNull(), F.lit(None)).when(F.abs(r) > strong, F.lit("Strong"))
            .when(F.abs(r) > moderate, F.lit("Moderate")).otherwise(F.lit("Weak")))


def driver_correlations(e: DataFrame, params=DRIVER_PARAMETERS) -> DataFrame:
    """r of each process parameter with release, ranked by |r| (ties and NULLs last, in order)."""
    agg = e.agg(*[safe_corr(p, V).alias(p) for p in params])
    cells = F.array(*[F.struct(F.lit(i + 1).alias("ord"), F.lit(p).alias("parameter"),
                               F.col(p).alias("r")) for i, p in enumerate(params)])
    long = agg.select(F.inline(cells))
    ranked = dense_positions(long, [F.abs("r").desc_nulls_last(), F.col("ord")], "strength_rank")
    r = F.col("r")
    return ranked.select(
        "parameter", "r", _strength(r).alias("strength"),
        F.when(r.isNull(), F.lit(None)).when(r < 0, F.lit("negative")).otherwise(F.lit("positive"))
        .alias("direction"),
        "strength_rank",
        ((F.col("strength_rank") == 1) & r.isNotNull()).alias("is_strongest"))


def polymer_correlations(e: DataFrame, slows_below: float = -0.3, positive_above: float = 0.3) -> DataFrame:
    """Per polymer with at least two rows: r(concentration, release) and a plain finding."""
    g = e.where(F.col("polymer_name").isNotNull()).groupBy("polymer_name").agg(
        safe_corr(C, V).alias("r"), F.count(F.lit(1)).alias("reading_count"))
    r = F.col("r")
    return g.where(F.col("reading_count") >= 2).select(
        "polymer_name", "r", "reading_count",
        F.when(r < slows_below, F.lit("conc slows release"))
        .when(r > positive_above, F.lit("weak positive"))
        .otherwise(F.lit("concentration-insensitive")).alias("finding"))


def correlation_matrix(e: DataFrame, cols=MATRIX_COLUMNS) -> DataFrame:
    """Lower triangle and diagonal of pairwise-complete Pearson correlations, in one pass.

    Rows with nulls in the same columns are summed together, so all pairs share
    each column's mean, spread and extremes. A pair then adds up the few groups
    of rows in which both of its columns have values.
    """
    pairs = [(a, b) for a in range(len(cols)) for b in range(a + 1)]
    groups = e.groupBy(*[F.col(c).isNull().alias(f"null_{i}") for i, c in enumerate(cols)]).agg(
        F.count(F.lit(1)).alias("n"),
        *[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(cols) for f in (F.avg, F.min, F.max)],
        *[F.covar_pop(cols[a], cols[b]).alias(f"cov_{a}_{b}") for a, b in pairs])

    def side(i: int, name: str) -> list[Column]:
        return [F.col(f"{part}_{i}").cast("double").alias(f"{name}_{part}") for part in ("avg", "min", "max")]

    cells = F.array(*[F.struct(
        F.lit(a + 1).cast("bigint").alias("pos_a"), F.lit(cols[a]).alias("col_a"),
        F.lit(b + 1).cast("bigint").alias("pos_b"), F.lit(cols[b]).alias("col_b"),
        *side(a, "x"), *side(b, "y"), F.col(f"cov_{a}_{a}").alias("xx"), F.col(f"cov_{b}_{b}").alias("yy"),
        F.col(f"cov_{a}_{b}").alias("xy")) for a, b in pairs])
    pair = ["pos_a", "col_a", "pos_b", "col_b"]
    long = groups.select("n", F.inline(cells))
    n, all_groups = F.when(F.col("xy").isNotNull(), F.col("n")), Window.partitionBy(*pair)
    for v in ("x", "y"):
        mean = F.sum(n * F.col(f"{v}_avg")).over(all_groups) / F.sum(n).over(all_groups)
        long = long.withColumn(f"{v}_off", F.col(f"{v}_avg") - mean)

    def total(u: str, v: str) -> Column:
        return F.sum(n * (F.col(u + v) + F.col(f"{u}_off") * F.col(f"{v}_off")))

    def varies(v: str) -> Column:
        return F.min(F.when(n > 0, F.col(f"{v}_min"))) < F.max(F.when(n > 0, F.col(f"{v}_max")))

    spread = F.sqrt(total("x", "x") * total("y", "y"))
    r = total("x", "y") / F.when(spread > 0, spread)
    return long.groupBy(*pair).agg(
        F.when(varies("x") & varies("y"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def target_correlations(matrix: DataFrame, target: str = "cumulative_release_pct",
                        cols=MATRIX_COLUMNS) -> DataFrame:
    """The other columns' r with ``target``, ranked by |r| (ties and NULLs last, in matrix order)."""
    if target not in cols:
        raise ValueError(f"unknown target column {target!r}")
    hit = matrix.where((F.col("col_a") == target) | (F.col("col_b") == target)).where(
        F.col("col_a") != F.col("col_b"))
    other = F.when(F.col("col_a") == target, F.col("col_b")).otherwise(F.col("col_a"))
    pos = F.when(F.col("col_a") == target, F.col("pos_b")).otherwise(F.col("pos_a"))
    long = hit.select(other.alias("column_name"), pos.alias("__pos"), "r")
    ranked = dense_positions(long, [F.abs("r").desc_nulls_last(), F.col("__pos")], "strength_rank")
    return ranked.select("column_name", "r", "strength_rank")


def correlation_pairs(spark, matrix: DataFrame, pairs=DEFAULT_PAIRS) -> DataFrame:
    """Matrix values for named column pairs; pairs naming unknown columns are skipped."""
    wanted = spark.createDataFrame([(a, b) for a, b in pairs], "col_a string, col_b string")
    m = matrix.select(F.least("col_a", "col_b").alias("__lo"), F.greatest("col_a", "col_b").alias("__hi"), "r")
    return (wanted.join(m, (F.least("col_a", "col_b") == F.col("__lo"))
                        & (F.greatest("col_a", "col_b") == F.col("__hi")), "inner")
            .select("col_a", "col_b", "r"))


def concentration_trendline(e: DataFrame, by: tuple[str, ...] = ("polymer_name",)) -> DataFrame:
    """Per polymer with at least two concentrations: least-squares line of release on concentration.

    ``by`` names the grouping columns, for example the hour as well as the polymer.
    """
    g = e.where(F.col("polymer_name").isNotNull() & F.col(C).isNotNull() & F.col(V).isNotNull()).groupBy(
        *by).agg(
        F.countDistinct(C).alias("__levels"),
        F.regr_sxy(V, C).alias("__sxy"), F.regr_sxx(V, C).alias("__sxx"),
        F.regr_avgx(V, C).alias("__mx"), F.regr_avgy(V, C).alias("__my"),
        F.min(C).alias("min_conc"), F.max(C).alias("max_conc"))
    slope = F.col("__sxy") / F.col("__sxx")
    out = g.where(F.col("__levels") >= 2).withColumn("slope", slope).withColumn(
        "intercept", F.col("__my") - F.col("slope") * F.col("__mx"))
    return out.select(
        *by, "slope", "intercept", "min_conc", "max_conc",
        (F.col("intercept") + F.col("slope") * F.col("min_conc")).alias("fitted_at_min"),
        (F.col("intercept") + F.col("slope") * F.col("max_conc")).alias("fitted_at_max"))


def regression_evidence(e: DataFrame, strong_at: float = 0.8, caution_upto: int = 3,
                        band_levels: int = 3) -> DataFrame:
    """Per polymer: r, points, concentration levels, strength label and caution flag."""
    g = e.where(F.col("polymer_name").isNotNull()).groupBy("polymer_name").agg(
        safe_corr(C, V).alias("r"), F.count(F.lit(1)).alias("reading_count"),
        F.countDistinct(C).alias("conc_levels"))
    r = F.col("r")
    return g.select(
        "polymer_name", "r", "reading_count", "conc_levels",
        F.when(r.isNull(), F.lit(None)).when(F.abs(r) >= strong_at, F.lit("Strong"))
        .otherwise(F.lit("Moderate")).alias("strength"),
        (F.col("reading_count") <= caution_upto).alias("caution"),
        (F.col("conc_levels") >= band_levels).alias("has_band"))


def concentration_levels(e: DataFrame) -> DataFrame:
    """Each polymer's distinct concentrations numbered in ascending order."""
    d = e.where(F.col("polymer_name").isNotNull() & F.col(C).isNotNull()).select("polymer_name", C).distinct()
    w = Window.partitionBy("polymer_name").orderBy(C)
    return d.withColumn("level", F.row_number().over(w).cast("bigint"))


def headline_findings(stats: DataFrame, e: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Fastest and slowest polymer, their gap, concentration correlation and overall spread."""
    s = stats.where(F.col("mean_release").isNotNull()).agg(
        F.min_by(F.struct("polymer_name", "mean_release"),
                 F.struct((-F.col("mean_release")).alias("k"), F.col("polymer_name"))).alias("fast"),
        F.min_by(F.struct("polymer_name", "mean_release"),
                 F.struct(F.col("mean_release").alias("k"), F.col("polymer_name"))).alias("slow"))
    gap_units = scaled("fast.mean_release", scale) - scaled("slow.mean_release", scale)
    gap = to_double(round_quotient(gap_units, F.lit(10 ** (scale - 1)).cast("decimal(38,0)"), HALF_EVEN), 1)
    left = s.select(F.col("fast.polymer_name").alias("fastest_polymer"),
                    F.col("fast.mean_release").alias("fastest_mean"),
                    F.col("slow.polymer_name").alias("slowest_polymer"),
                    F.col("slow.mean_release").alias("slowest_mean"), gap.alias("gap"))
    right = e.agg(round_double(safe_corr(C, V), 3, HALF_EVEN).alias("conc_r"),
                  F.stddev_samp(V).alias("release_std"))
    return left.crossJoin(right)


def overall_means(e: DataFrame, summary: DataFrame) -> DataFrame:
    """Mean over readings at 48 h, and the unweighted mean of the formulation means."""
    a = e.agg(exact_mean(V).alias("reading_mean"))
    b = summary.agg(exact_mean("avg_release_48h").alias("formulation_mean"))
    return a.crossJoin(b)


def monthly_polymer_endpoint(e: DataFrame) -> DataFrame:
    """Mean 48 h release and batch count per polymer and production month."""
    return e.groupBy("polymer_name", "batch_month").agg(
        exact_mean(V).alias("mean_release"), F.countDistinct("batch_id").alias("batch_count"))


def polymer_month_drift(e: DataFrame, threshold: float = 0.5, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Change of each polymer's mean 48 h release since its last month with readings; a drift beyond ``threshold`` points.

    The change is taken from the exact means and rounded to 1 dp, ties to even.
    """
    months = e.groupBy("polymer_name", "batch_month").agg(
        exact_mean(V).alias("mean_release"), F.sum(scaled(V, scale)).alias("s"), F.count(V).cast("decimal(38,0)").alias("n"))
    w = Window.partitionBy("polymer_name").orderBy("batch_month")
    months = months.withColumns({"previous_month": F.lag("batch_month").over(w), "ps": F.lag("s").over(w), "pn": F.lag("n").over(w)})
    s, n, ps, pn = (F.col(c) for c in ("s", "n", "ps", "pn"))
    tenths = round_quotient((s * pn - ps * n) * F.lit(10).cast("decimal(38,0)"),
                            n * pn * F.lit(10 ** scale).cast("decimal(38,0)"), HALF_EVEN)
    return (months.withColumn("change_48h", to_double(tenths, 1))
            .select("polymer_name", "batch_month", "mean_release", "previous_month", "change_48h",
                    (F.abs("change_48h") > threshold).alias("is_drift")))


def approx_endpoint_quantiles(e: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentiles per polymer with bounded rank error (1/accuracy)."""
    q = F.percentile_approx(V, [0.1, 0.5, 0.9], accuracy)
    g = e.where(F.col(V).isNotNull()).groupBy("polymer_name").agg(
        F.count(V).alias("reading_count"), q.alias("__q"))
    return g.select("polymer_name", "reading_count", F.col("__q")[0].alias("p10"),
                    F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"))


def approx_distinct_batches(batch_rows: DataFrame) -> DataFrame:
    """Distinct valid batches per polymer and production month.

    Takes the batch-level table (one row per valid batch with readings), so
    the distinct count is a plain count with map-side partial aggregation:
    exact, and cheaper than a sketch over the reading-level master rows.
    """
    return batch_rows.groupBy("polymer_name", "batch_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("approx_batches"))
