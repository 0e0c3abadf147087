"""The analysis-ready master table and the tables derived straight from it.

Plan shape, chosen so the readings table (the largest by far) is shuffled
once: the batch-level dimension (valid batches, their formulation and
polymer, calendar fields and burst ratio) is built first from the smaller
tables, and the readings join it a single time on ``batch_id``. The burst
ratio comes from a pre-aggregation of the hour-1 and hour-48 readings per
batch (map-side combined, so a densely probed batch costs no more than any
other), never from a window over whole series. A hot ``batch_id`` on the
readings side of the final join is split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from releaselab.functions.exact import (
    HALF_EVEN, DEFAULT_SCALE, exact_mean, round_quotient, round_sum_over_count, scaled, to_double,
)
from releaselab.functions.labels import (
    batch_month, batch_quarter, classify_behaviour, concentration_group,
)

MASTER_COLUMNS = (
    "batch_id", "batch_code", "formulation_code", "polymer_name", "polymer_type",
    "molecular_weight_kda", "polymer_conc_pct", "mixing_speed_rpm", "temperature_c",
    "drug_loading_pct", "solvent", "batch_date", "batch_month", "batch_quarter", "yield_pct",
    "time_point_hours", "cumulative_release_pct", "burst_ratio", "release_behaviour", "conc_group",
)

MASTER_TYPES = {
    "batch_id": "bigint", "batch_code": "string", "formulation_code": "string",
    "polymer_name": "string", "polymer_type": "string", "molecular_weight_kda": "double",
    "polymer_conc_pct": "double", "mixing_speed_rpm": "bigint", "temperature_c": "double",
    "drug_loading_pct": "double", "solvent": "string", "batch_date": "date",
    "batch_month": "string", "batch_quarter": "string", "yield_pct": "double",
    "time_point_hours": "bigint", "cumulative_release_pct": "double", "burst_ratio": "double",
    "release_behaviour": "string", "conc_group": "string",
}

BATCH_LEVEL_COLUMNS = (
    "batch_id", "batch_code", "formulation_code", "polymer_name", "polymer_conc_pct",
    "mixing_speed_rpm", "drug_loading_pct", "solvent", "batch_date", "batch_month",
    "batch_quarter", "yield_pct", "burst_ratio", "release_behaviour", "conc_group",
)


def valid_measurements(readings: DataFrame, batches: DataFrame, formulations: DataFrame,
                       polymers: DataFrame) -> DataFrame:
    """Accepted readings of valid batches with their formulation and polymer; hours as given."""
    dims = (batches.where(F.col("is_valid") == 1)
            .select("batch_id", "batch_code", "formulation_id")
            .join(formulations.select("formulation_id", "formulation_code", "polymer_id",
                                      "polymer_conc_pct", "mixing_speed_rpm"),
                  "formulation_id")
            .join(polymers.select("polymer_id", "polymer_name", "polymer_type"), "polymer_id"))
    return (readings.select("measurement_id", "batch_id", "time_point_hours",
                            "cumulative_release_pct")
            .join(dims, "batch_id")
            .select("measurement_id", "batch_id", "batch_code", "formulation_id",
                    "formulation_code", "polymer_id", "polymer_name", "polymer_type",
                    "polymer_conc_pct", "mixing_speed_rpm", "time_point_hours",
                    "cumulative_release_pct"))


def batch_release_sums(clean_readings: DataFrame, early: int = 1, late: int = 48,
                       scale: int = DEFAULT_SCALE, prefilter: bool = True, more: Sequence[Column] = ()) -> DataFrame:
    """Per batch: exact sums (scaled integers) and counts of readings at the early and late hour, and ``more`` sums.

    With ``prefilter`` only batches having a reading at one of the two hours
    appear; without it every batch of the input gets a row.
    """
    c = F.col("cumulative_release_pct")
    h = F.col("time_point_hours")
    rows = clean_readings.where(h.isin(early, late)) if prefilter else clean_readings
    return (rows.groupBy("batch_id")
            .agg(F.sum(F.when(h == early, scaled(c, scale))).alias("s_early"),
                 F.count(F.when(h == early, c)).alias("n_early"),
                 F.sum(F.when(h == late, scaled(c, scale))).alias("s_late"),
                 F.count(F.when(h == late, c)).alias("n_late"), *more))


def burst_ratio_expr(s_early="s_early", n_early="n_early", s_late="s_late", n_late="n_late"):
    """r_early / r_late x 100 to 1 dp, ties to even, from exact sums; NULL when undefined."""
    num = F.col(s_early) * F.col(n_late).cast("decimal(38,0)") * F.lit(1000).cast("decimal(38,0)")
    den = F.col(n_early).cast("decimal(38,0)") * F.col(s_late)
    ok = (F.col(n_early) > 0) & (F.col(n_late) > 0)
    return F.when(ok, to_double(round_quotient(num, den, HALF_EVEN), 1))


def mean_from_sums(total: str, count: str, scale: int = DEFAULT_SCALE):
    """Unrounded mean as a double from a scaled sum and a count; NULL when the count is 0."""
    return F.when(F.col(count) > 0,
                  (F.col(total) / F.col(count).cast("decimal(38,0)")).cast("double")
                  / F.lit(float(10 ** scale)))


def batch_burst_ratio(sums: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Per batch: r1h, r48h (exact means) and the burst ratio."""
    return sums.select(
        "batch_id",
        mean_from_sums("s_early", "n_early", scale).alias("r1h"),
        mean_from_sums("s_late", "n_late", scale).alias("r48h"),
        burst_ratio_expr().alias("burst_ratio"),
    )


def batch_dimension(clean_batches: DataFrame, formulations: DataFrame, polymers: DataFrame,
                    sums: DataFrame) -> DataFrame:
    """Valid batches with recipe, polymer, calendar fields, burst ratio and classes."""
    f = formulations.select("formulation_id", "formulation_code", "polymer_id",
                            "polymer_conc_pct", "mixing_speed_rpm", "temperature_c",
                            "drug_loading_pct", "solvent")
    p = polymers.select("polymer_id", "polymer_name", "polymer_type", "molecular_weight_kda")
    b = clean_batches.where(F.col("is_valid")).select(
        "batch_id", "batch_code", "formulation_id", "batch_date", "yield_pct")
    return (b.join(f, "formulation_id").join(p, "polymer_id")
            .join(sums.select("batch_id", burst_ratio_expr().alias("burst_ratio"),
                              "s_late", "n_late"), "batch_id", "left")
            .withColumn("batch_month", batch_month("batch_date"))
            .withColumn("batch_quarter", batch_quarter("batch_date"))
            .withColumn("release_behaviour", classify_behaviour("burst_ratio"))
            .withColumn("conc_group", concentration_group("polymer_conc_pct")))


def master_analytical(clean_readings: DataFrame, dimension: DataFrame, *more: str,
                      on: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per valid reading (whole hours) with its batch-level columns, and ``more`` columns of the reading.

    ``on`` can name further columns that follow from the batch, which the result then has too.
    """
    extra = [c for c in on if c != "batch_id"]
    r = clean_readings.select("batch_id", "time_point_hours", "cumulative_release_pct", *extra, *more)
    return r.join(dimension, list(on)).select(*MASTER_COLUMNS, *extra, *more)


def version_changes(version: DataFrame, before: DataFrame | None) -> DataFrame:
    """Per polymer, the rows of a version of the master table, and how many the version before lacks or shows with another burst ratio.

    Both versions have ``measurement_id``.
    """
    before = version.limit(0) if before is None else before
    old = before.select("measurement_id", F.struct("burst_ratio", "release_behaviour").alias("old"))
    changed = F.col("old").isNotNull() & ~F.struct("burst_ratio", "release_behaviour").eqNullSafe(F.col("old"))
    return (version.join(old, "measurement_id", "left").groupBy("polymer_name")
            .agg(F.count(F.lit(1)).alias("master_rows"), F.count_if(F.col("old").isNull()).alias("rows_added"),
                 F.count_if(changed).alias("rows_changed")))


def master_preview(readings: DataFrame, dimension: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` master rows in load order (load time, then reading id), numbered from 1.

    The first readings are found before the other columns join them, as a
    bounded top-n.
    """
    order = ("created_at", "measurement_id")
    first = (readings.select(*order, "batch_id", "time_point_hours", "cumulative_release_pct")
             .join(dimension.select("batch_id"), "batch_id", "left_semi").orderBy(*order).limit(n))
    return (first.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .join(dimension, "batch_id")
            .select("position", "batch_code", "formulation_code", "polymer_name", "polymer_conc_pct",
                    F.col("time_point_hours").cast("bigint").alias("time_point_hours"),
                    "cumulative_release_pct", "burst_ratio", "release_behaviour"))


def batch_level(dimension: DataFrame, clean_readings: DataFrame) -> DataFrame:
    """One row per valid batch that has readings, with batch-level master columns."""
    measured = clean_readings.select("batch_id").distinct()
    return dimension.join(measured, "batch_id", "left_semi").select(*BATCH_LEVEL_COLUMNS)


def formulation_summary(dimension: DataFrame, clean_readings: DataFrame,
                        scale: int = DEFAULT_SCALE) -> DataFrame:
    """Per formulation: batches, mean yield, mean burst ratio and its class, mean 48 h release.

    Means are exact and rounded to 1 dp with ties to even. The 48-hour mean
    pools every master reading at hour 48, from per-batch sums.
    """
    measured = clean_readings.select("batch_id").distinct()
    batches = dimension.join(measured, "batch_id", "left_semi")
    keys = ["formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm",
            "drug_loading_pct", "solvent"]
    agg = batches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("valid_batches"),
        F.sum(scaled("yield_pct", scale)).alias("s_yield"),
        F.count("yield_pct").alias("n_yield"),
        F.sum(scaled("burst_ratio", scale)).alias("s_burst"),
        F.count("burst_ratio").alias("n_burst"),
        F.sum("s_late").alias("s_late"),
        F.sum("n_late").alias("n_late"),
    )
    avg_burst = round_sum_over_count(F.col("s_burst"), F.col("n_burst"), 1, HALF_EVEN, scale)
    return agg.select(
        *keys, "valid_batches",
        round_sum_over_count(F.col("s_yield"), F.col("n_yield"), 1, HALF_EVEN, scale).alias("avg_yield_pct"),
        avg_burst.alias("avg_burst_ratio"),
        classify_behaviour(avg_burst).alias("release_behaviour"),
        round_sum_over_count(F.col("s_late"), F.coalesce(F.col("n_late"), F.lit(0)), 1, HALF_EVEN,
                             scale).alias("avg_release_48h"),
    )


def endpoint_rows(master: DataFrame, hour: int = 48) -> DataFrame:
    """E: the master rows at one whole hour (48 by default)."""
    return master.where(F.col("time_point_hours") == hour)


def invalid_batch_log(accepted_batches: DataFrame) -> DataFrame:
    """Failed batches: code, 'F' + formulation id padded to at least 3 digits, yield, raw reason."""
    return accepted_batches.where(F.col("is_valid") == 0).select(
        "batch_code",
        F.format_string("F%03d", F.col("formulation_id")).alias("formulation_label"),
        "yield_pct", "failure_reason")


def formulation_catalog(formulations: DataFrame, polymers: DataFrame) -> DataFrame:
    """Every accepted formulation with its polymer's name and process parameters."""
    return (formulations.join(polymers.select("polymer_id", "polymer_name"), "polymer_id")
            .select("formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm",
                    "temperature_c", "drug_loading_pct", "solvent"))


def valid_batch_params(batches: DataFrame, formulations: DataFrame) -> DataFrame:
    """Valid batches with the polymer and concentration that drive their expected curve."""
    return (batches.where(F.col("is_valid") == 1).select("batch_id", "batch_code", "formulation_id")
            .join(formulations.select("formulation_id", "polymer_id", "polymer_conc_pct"),
                  "formulation_id")
            .select("batch_id", "batch_code", "polymer_id", "polymer_conc_pct"))


__all__ = [
    "MASTER_COLUMNS", "MASTER_TYPES", "BATCH_LEVEL_COLUMNS", "valid_measurements",
    "batch_release_sums", "batch_burst_ratio", "batch_dimension", "master_analytical",
    "batch_level", "formulation_summary", "endpoint_rows", "invalid_batch_log",
    "formulation_catalog", "valid_batch_params", "exact_mean",
]
