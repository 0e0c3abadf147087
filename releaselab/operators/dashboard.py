"""Dashboard panels and exploratory chart data over the master table and the summary.

Every panel takes a polymer selection (default: all) and an hour, the two
dashboard parameters. A selection is a small list of names, turned into a
DataFrame so the filter is a join-free ``isin`` pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from releaselab.functions.exact import (
    HALF_EVEN, DEFAULT_SCALE, exact_mean, exact_mean_round, round_quotient, scaled, to_double,
)
from releaselab.functions.stats import dense_positions, order_positions
from releaselab.operators.statistics import concentration_trendline

V = "cumulative_release_pct"
GRID_HOURS = (0, 1, 2, 4, 8, 12, 24, 48)


def check_selection(polymers: Sequence[str] | None) -> list[str] | None:
    """None selects every polymer; an empty selection is refused."""
    if polymers is None:
        return None
    names = list(polymers)
    if not names:
        raise ValueError("select at least one polymer")
    return names


def select_polymers(df: DataFrame, polymers: Sequence[str] | None) -> DataFrame:
    """Rows of the selected polymers (exact name match); all rows when no selection is given."""
    names = check_selection(polymers)
    return df if names is None else df.where(F.col("polymer_name").isin(names))


def check_hour(hour: int) -> int:
    if hour not in GRID_HOURS:
        raise ValueError(f"hour must be one of {GRID_HOURS}")
    return hour


def mean_profiles(master: DataFrame) -> DataFrame:
    """Unrounded mean release per polymer and whole hour, off-grid hours included."""
    return master.groupBy("polymer_name", "time_point_hours").agg(
        exact_mean(V).alias("mean_release"), F.count(F.lit(1)).alias("reading_count"))


def profile_pivot(spark: SparkSession, master: DataFrame, accepted_polymers: DataFrame,
                  polymers: Sequence[str] | None = None, hours=(1, 8, 24, 48),
                  scale: int = DEFAULT_SCALE) -> DataFrame:
    """Selected polymers by rows, mean release (1 dp, ties to even) at each hour by columns.

    A listed polymer without master rows gets a row of NULLs.
    """
    names = check_selection(polymers)
    if names is None:
        sel = accepted_polymers.select("polymer_name").distinct()
        sel = sel.withColumn("position", F.row_number().over(Window.orderBy("polymer_name")).cast("bigint"))
    else:
        sel = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)],
                                    "position bigint, polymer_name string")
    h = F.col("time_point_hours")
    piv = master.where(h.isin(list(hours))).groupBy("polymer_name").agg(*[
        exact_mean_round(F.when(h == t, F.col(V)), 1, HALF_EVEN, scale).alias(f"release_{t}h")
        for t in hours])
    return sel.join(piv, "polymer_name", "left").select(
        "position", "polymer_name", *[f"release_{t}h" for t in hours])


def formulation_stats(master: DataFrame, polymers: Sequence[str] | None = None, hour: int = 48,
                      scale: int = DEFAULT_SCALE) -> DataFrame:
    """Per formulation of the selection at ``hour``: mean release (1 dp, ties to even) and batches."""
    rows = select_polymers(master, polymers).where(F.col("time_point_hours") == check_hour(hour))
    return rows.groupBy("formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm").agg(
        exact_mean_round(V, 1, HALF_EVEN, scale).alias("avg_release"),
        F.countDistinct("batch_id").alias("valid_batches"))


def hourly_ranking(master: DataFrame, polymers: Sequence[str] | None = None,
                   hours: Sequence[int] = GRID_HOURS, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Formulations of the selection ranked at each hour by rounded mean release, with each polymer's best marked.

    Positions are not shared: equal means go by formulation code. Of a polymer's
    equal best means the one with more batches wins, then the smaller code.
    """
    hour = "time_point_hours"
    rows = select_polymers(master, polymers).where(F.col(hour).isin([check_hour(h) for h in hours]))
    stats = rows.groupBy(hour, "formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm").agg(
        exact_mean_round(V, 1, HALF_EVEN, scale).alias("avg_release"),
        F.countDistinct("batch_id").alias("valid_batches"))
    best = stats.groupBy(hour, "polymer_name").agg(
        F.min_by("formulation_code", F.struct((-F.col("avg_release")).alias("a"), (-F.col("valid_batches")).alias("b"),
                                              F.col("formulation_code").alias("c"))).alias("__best"))
    return (order_positions(stats, "avg_release", "formulation_code", "position", [hour])
            .join(best, [hour, "polymer_name"])
            .select(hour, "position", "formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm",
                    "avg_release", "valid_batches", (F.col("formulation_code") == F.col("__best")).alias("is_best")))


def hourly_trendlines(master: DataFrame, polymers: Sequence[str] | None = None,
                      hours: Sequence[int] = GRID_HOURS) -> DataFrame:
    """The concentration trend line of each selected polymer at each hour."""
    rows = select_polymers(master, polymers).where(F.col("time_point_hours").isin([check_hour(h) for h in hours]))
    return concentration_trendline(rows, ("time_point_hours", "polymer_name"))


def polymer_comparison_chart(stats: DataFrame, e: DataFrame, order: DataFrame, margin: float = 8.0) -> DataFrame:
    """Polymer statistics in the caller's order, unlisted polymers last by name, with axis bounds.

    ``order`` has a place and a polymer_name; a name listed twice counts at its
    first place. The bounds leave ``margin`` points around the polymer's
    readings and stay within 0 and 100.
    """
    places = order.groupBy("polymer_name").agg(F.min("place").alias("place"))
    span = e.groupBy("polymer_name").agg(
        F.greatest(F.min(V) - margin, F.lit(0.0)).alias("axis_min"),
        F.least(F.max(V) + margin, F.lit(100.0)).alias("axis_max"))
    joined = stats.join(places, "polymer_name", "left").join(span, "polymer_name", "left")
    return dense_positions(joined, [F.col("place").asc_nulls_last(), F.col("polymer_name")]).select(
        "position", "polymer_name", "mean_release", "std_release", "cv_pct", "reading_count", "axis_min", "axis_max")


def dashboard_kpis(master: DataFrame, summary: DataFrame, polymers: Sequence[str] | None = None,
                   hour: int = 48, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Headline cards: formulations, batches, best polymer at ``hour`` and its lead over the pooled mean."""
    rows = select_polymers(master, polymers)
    forms = select_polymers(summary, polymers).agg(
        F.countDistinct("formulation_code").alias("formulation_count"))
    batches = rows.agg(F.countDistinct("batch_id").alias("batch_count"))
    slice_ = rows.where(F.col("time_point_hours") == hour)
    per = slice_.groupBy("polymer_name").agg(
        F.sum(scaled(V, scale)).alias("s"), F.count(V).alias("n")).where(F.col("n") > 0)
    # Compare exact means s/n across polymers by cross-multiplication inside
    # max_by's ordering key: the mean as a high-precision decimal.
    mean_dec = (F.col("s") / F.col("n").cast("decimal(38,0)"))
    best = per.agg(
        F.min_by(F.struct("polymer_name", "s", "n"),
                 F.struct((-mean_dec).alias("k"), F.col("polymer_name"))).alias("b"),
        F.sum("s").alias("S"), F.sum("n").alias("N"))
    sb, nb, s_all, n_all = F.col("b.s"), F.col("b.n").cast("decimal(38,0)"), F.col("S"), F.col("N").cast("decimal(38,0)")
    delta_units = round_quotient((sb * n_all - s_all * nb) * F.lit(10).cast("decimal(38,0)"),
                                 nb * n_all * F.lit(10 ** scale).cast("decimal(38,0)"), HALF_EVEN)
    cards = best.select(
        F.coalesce(F.col("b.polymer_name"), F.lit("N/A")).alias("best_polymer"),
        F.coalesce((sb / nb).cast("double") / F.lit(float(10 ** scale)), F.lit(0.0)).alias("best_release"),
        ((s_all / n_all).cast("double") / F.lit(float(10 ** scale))).alias("pooled_mean"),
        to_double(delta_units, 1).alias("delta_vs_mean"))
    return forms.crossJoin(batches).crossJoin(cards).select(
        "formulation_count", "batch_count", "best_polymer", "best_release", "pooled_mean", "delta_vs_mean")


def endpoint_slice(master: DataFrame, polymers: Sequence[str] | None = None, hour: int = 48) -> DataFrame:
    """Scatter data: each master row of the selection at ``hour``."""
    return (select_polymers(master, polymers).where(F.col("time_point_hours") == hour)
            .select("polymer_name", "batch_code", "polymer_conc_pct", V))


def monthly_batches(batch_rows: DataFrame) -> DataFrame:
    """Valid measured batches per production month."""
    return batch_rows.groupBy("batch_month").agg(F.count(F.lit(1)).alias("batch_count"))


def study_timeline(batch_rows: DataFrame, months: DataFrame) -> DataFrame:
    """First and last month, batches, active months, batches per month and the busiest month."""
    span = batch_rows.agg(
        F.date_format(F.min("batch_date"), "MMMM yyyy").alias("first_month"),
        F.date_format(F.max("batch_date"), "MMMM yyyy").alias("last_month"),
        F.count(F.lit(1)).alias("valid_batches"))
    peak = months.agg(
        F.count(F.lit(1)).alias("active_months"),
        F.min_by(F.struct("batch_month", "batch_count"),
                 F.struct((-F.col("batch_count")).alias("k"), F.col("batch_month"))).alias("p"))
    per_month = round_quotient(F.col("valid_batches").cast("decimal(38,0)") * F.lit(10).cast("decimal(38,0)"),
                               F.col("active_months").cast("decimal(38,0)"), HALF_EVEN)
    return span.crossJoin(peak).select(
        "first_month", "last_month", "valid_batches", "active_months",
        to_double(per_month, 1).alias("batches_per_month"),
        F.col("p.batch_month").alias("peak_month"), F.col("p.batch_count").cast("bigint").alias("peak_count"))


def best_in_class(summary: DataFrame) -> DataFrame:
    """Best formulation per polymer by rounded 48 h mean; more batches, then the smaller code, win ties."""
    s = summary.where(F.col("avg_release_48h").isNotNull() & F.col("polymer_name").isNotNull())
    return s.groupBy("polymer_name").agg(
        F.min_by(F.struct("formulation_code", "avg_release_48h", "valid_batches"),
                 F.struct((-F.col("avg_release_48h")).alias("a"), (-F.col("valid_batches")).alias("b"),
                          F.col("formulation_code").alias("c"))).alias("w")
    ).select("polymer_name", "w.formulation_code", "w.avg_release_48h", "w.valid_batches")


def ranking_table(summary: DataFrame, winners: DataFrame) -> DataFrame:
    """Unshared positions by rounded 48 h mean (NULLs last, then code), best marks and labels."""
    ranked = order_positions(summary, "avg_release_48h", "formulation_code", "position")
    marks = winners.select(F.col("formulation_code").alias("__w"), F.lit(True).alias("__best"))
    joined = ranked.join(marks, ranked["formulation_code"] == marks["__w"], "left")
    is_best = F.coalesce(F.col("__best"), F.lit(False))
    conc = F.bround(F.col("polymer_conc_pct").cast("decimal(38,10)"), 0).cast("bigint")
    label = F.format_string("#%d  %s  —  %s  (%d%% conc)", F.col("position"), F.col("formulation_code"),
                            F.col("polymer_name"), conc)
    return joined.select(
        "position", "formulation_code", "polymer_name", "avg_release_48h", "valid_batches",
        is_best.alias("is_best"), label.alias("label"),
        F.when(is_best, F.concat(F.col("formulation_code"), F.lit(" ★")))
        .otherwise(F.col("formulation_code")).alias("code_label"))


def top_formulations(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k formulations with the highest rounded 48 h mean (top-k, planned as a bounded heap)."""
    top = (summary.orderBy(F.col("avg_release_48h").desc_nulls_last(), F.col("formulation_code"))
           .limit(k).select("formulation_code", "polymer_name", "avg_release_48h"))
    w = Window.orderBy(F.col("avg_release_48h").desc_nulls_last(), F.col("formulation_code"))
    return top.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "position", "formulation_code", "polymer_name", "avg_release_48h")


def behaviour_disagreement(batch_rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Batches whose behaviour label differs from their formulation's label."""
    s = summary.select("formulation_code", F.col("avg_burst_ratio").alias("formulation_burst_ratio"),
                       F.col("release_behaviour").alias("formulation_behaviour"))
    return (batch_rows.join(s, "formulation_code")
            .where(~F.col("release_behaviour").eqNullSafe(F.col("formulation_behaviour")))
            .select("batch_id", "formulation_code", F.col("burst_ratio").alias("batch_burst_ratio"),
                    F.col("release_behaviour").alias("batch_behaviour"),
                    "formulation_burst_ratio", "formulation_behaviour"))


def polymer_scorecard(performance: DataFrame, stats: DataFrame, correlations: DataFrame,
                      best: DataFrame, dominant: DataFrame) -> DataFrame:
    """One row per polymer of the performance report with its other findings joined by name."""
    return (performance.select("polymer_name", "position", "avg_release_pct", "consistency")
            .join(stats.select("polymer_name", "cv_pct"), "polymer_name", "left")
            .join(correlations.select("polymer_name", F.col("r").alias("conc_r"), "finding"),
                  "polymer_name", "left")
            .join(best.select("polymer_name", F.col("formulation_code").alias("best_formulation")),
                  "polymer_name", "left")
            .join(dominant.select("polymer_name", "dominant_release_type"), "polymer_name", "left")
            .select("polymer_name", "position", "avg_release_pct", "consistency", "cv_pct", "conc_r",
                    "finding", "best_formulation", "dominant_release_type"))


__all__ = [
    "mean_profiles", "profile_pivot", "formulation_stats", "dashboard_kpis", "endpoint_slice",
    "monthly_batches", "study_timeline", "best_in_class", "ranking_table", "top_formulations",
    "behaviour_disagreement", "polymer_scorecard", "hourly_ranking", "hourly_trendlines",
    "polymer_comparison_chart",
]
