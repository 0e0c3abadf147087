"""The four analytical reports and their follow-up analyses.

All inputs are the valid measurements ``V`` (accepted readings of valid
batches with formulation and polymer; hours as given, compared exactly).
Means are exact and rounded half away from zero, as SQL ``ROUND`` does.
Each report is one grouped aggregation with conditional aggregates, so the
measurements are read once and shuffled only as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from releaselab.functions.exact import (
    HALF_UP, DEFAULT_SCALE, exact_mean_round, exact_mean_units, round_quotient, scaled, to_double,
)
from releaselab.functions.labels import INTERMEDIATE, RAPID_BURST, SUSTAINED
from releaselab.functions.stats import dense_positions, score_rank

T = "time_point_hours"
V = "cumulative_release_pct"


def _at(hour: float):
    return F.when(F.col(T) == F.lit(float(hour)), F.col(V))


def polymer_performance(vm: DataFrame, hour: float = 48, excellent_below: float = 10,
                        good_below: float = 20, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Which polymer releases most at ``hour`` and how consistently.

    Per polymer: distinct batches, mean/min/max release and the range (max -
    min of unrounded values), each rounded to 1 dp; a consistency label from
    the rounded range; positions by descending rounded mean, then name.
    """
    e = vm.where(F.col(T) == F.lit(float(hour)))
    agg = e.groupBy("polymer_name", "polymer_type").agg(
        F.countDistinct("batch_id").alias("valid_batches"),
        exact_mean_round(V, 1, HALF_UP, scale).alias("avg_release_pct"),
        F.min(V).alias("__min"), F.max(V).alias("__max"))
    unit = F.lit(10 ** (scale - 1)).cast("decimal(38,0)")

    def rounded(units):
        return to_double(round_quotient(units, unit, HALF_UP), 1)

    rng = rounded(scaled("__max", scale) - scaled("__min", scale))
    out = agg.select(
        "polymer_name", "polymer_type", "valid_batches", "avg_release_pct",
        rounded(scaled("__min", scale)).alias("min_release_pct"),
        rounded(scaled("__max", scale)).alias("max_release_pct"),
        rng.alias("variability_range"))
    out = out.withColumn("consistency",
                         F.when(F.col("variability_range") < excellent_below, "Excellent")
                         .when(F.col("variability_range") < good_below, "Good")
                         .otherwise("Variable"))
    # One row per polymer: a small, bounded table, so a plain window is fine.
    out = dense_positions(out, [F.col("avg_release_pct").desc_nulls_last(), F.col("polymer_name")])
    return out.select("position", "polymer_name", "polymer_type", "valid_batches",
                      "avg_release_pct", "min_release_pct", "max_release_pct",
                      "variability_range", "consistency")


def concentration_effect(vm: DataFrame, hours=(1, 8, 48), scale: int = DEFAULT_SCALE) -> DataFrame:
    """Mean release at each listed hour per polymer and concentration.

    ``valid_batches`` counts batches with a reading at any hour, so no hour
    filter is applied before the aggregation.
    """
    aggs = [F.countDistinct("batch_id").alias("valid_batches")]
    aggs += [exact_mean_round(_at(h), 1, HALF_UP, scale).alias(f"release_{h}h") for h in hours]
    return vm.groupBy("polymer_name", "polymer_conc_pct").agg(*aggs)


def formulation_endpoints(vm: DataFrame, early: float = 1, late: float = 48,
                          scale: int = DEFAULT_SCALE) -> DataFrame:
    """Per formulation: distinct batches at any hour and rounded means at two hours."""
    return vm.groupBy("formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm").agg(
        F.countDistinct("batch_id").alias("valid_batches"),
        exact_mean_round(_at(early), 1, HALF_UP, scale).alias("avg_1h"),
        exact_mean_round(_at(late), 1, HALF_UP, scale).alias("avg_48h"))


def formulation_ranking(vm: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Competition ranks by rounded 48 h mean, overall and within the polymer."""
    ends = formulation_endpoints(vm, scale=scale)
    ranked = score_rank(ends, "avg_48h", None, "global_rank")
    ranked = score_rank(ranked, "avg_48h", ["polymer_name"], "rank_in_polymer")
    return ranked.select(
        "formulation_code", "polymer_name", "polymer_conc_pct", "mixing_speed_rpm",
        "valid_batches", "avg_1h", "avg_48h", "global_rank", "rank_in_polymer",
        (F.col("rank_in_polymer") == 1).alias("best_in_class"))


def release_classification(vm: DataFrame, hi: float = 0.20, lo: float = 0.13,
                           scale: int = DEFAULT_SCALE) -> DataFrame:
    """Burst-or-sustained class from the ratio of the rounded 1 h and 48 h means.

    With k1 and k48 the rounded means in tenths, q = k1 / k48 exactly; the
    class compares q with the bounds by integer cross-multiplication.
    """
    agg = vm.groupBy("formulation_code", "polymer_name", "polymer_conc_pct").agg(
        exact_mean_units(_at(1), 1, HALF_UP, scale).alias("__k1"),
        exact_mean_units(_at(8), 1, HALF_UP, scale).alias("__k8"),
        exact_mean_units(_at(48), 1, HALF_UP, scale).alias("__k48"))
    k1, k48 = F.col("__k1"), F.col("__k48")
    defined = k1.isNotNull() & k48.isNotNull() & (k48 != 0)
    ratio_units = round_quotient(k1 * F.lit(1000).cast("decimal(38,0)"), k48, HALF_UP)
    hi_num, hi_den = _as_fraction(hi)
    lo_num, lo_den = _as_fraction(lo)
    rtype = (F.when(defined & (k1 * _int(hi_den) > k48 * _int(hi_num)), F.lit(RAPID_BURST))
             .when(defined & (k1 * _int(lo_den) < k48 * _int(lo_num)), F.lit(SUSTAINED))
             .otherwise(F.lit(INTERMEDIATE)))
    return agg.select(
        "formulation_code", "polymer_name", "polymer_conc_pct",
        to_double(k1, 1).alias("avg_1h"), to_double(F.col("__k8"), 1).alias("avg_8h"),
        to_double(k48, 1).alias("avg_48h"),
        F.when(defined, to_double(ratio_units, 1)).alias("burst_ratio_pct"),
        rtype.alias("release_type"))


def _int(value: int):
    return F.lit(value).cast("decimal(38,0)")


def _as_fraction(x: float, max_den: int = 10 ** 6) -> tuple[int, int]:
    from fractions import Fraction
    f = Fraction(str(x)).limit_denominator(max_den)
    return f.numerator, f.denominator


def release_type_counts(classification: DataFrame) -> DataFrame:
    """Formulations per release type that occurs."""
    return classification.groupBy("release_type").agg(F.count(F.lit(1)).alias("formulation_count"))


def dominant_release_type(classification: DataFrame) -> DataFrame:
    """The most frequent release type per polymer; ties go to the first label in ascending order."""
    counts = classification.groupBy("polymer_name", "release_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("polymer_name").agg(
        F.sum("n").cast("bigint").alias("formulation_count"),
        F.min_by(F.struct("release_type", "n"),
                 F.struct((-F.col("n")).alias("neg"), F.col("release_type"))).alias("__best"),
    ).select("polymer_name", "formulation_count",
             F.col("__best.release_type").alias("dominant_release_type"),
             F.col("__best.n").cast("bigint").alias("dominant_count"))


def concentration_steps(effect: DataFrame, tolerance: float = 0.5,
                        scale: int = DEFAULT_SCALE) -> DataFrame:
    """Change in 48 h release from the next lower concentration of the same polymer.

    The input has one row per polymer and concentration (a small table), so
    the window partitioned by polymer stays small.
    """
    w = Window.partitionBy("polymer_name").orderBy("polymer_conc_pct")
    prev = F.lag("release_48h").over(w)
    first = F.row_number().over(w) == 1
    units = scaled("release_48h", scale) - scaled(prev, scale)
    change = to_double(round_quotient(units, F.lit(10 ** (scale - 1)).cast("decimal(38,0)"), HALF_UP), 1)
    tol_units = int(round(tolerance * 10))
    step = round_quotient(units, F.lit(10 ** (scale - 1)).cast("decimal(38,0)"), HALF_UP)
    out = effect.select("polymer_name", "polymer_conc_pct", "release_48h",
                        first.alias("__first"), change.alias("__change"), step.alias("__step"))
    trend = (F.when(F.col("__first"), F.lit("baseline"))
             .when(F.col("__step").isNull(), F.lit(None))
             .when(F.col("__step") < -tol_units, F.lit("slower"))
             .when(F.col("__step") > tol_units, F.lit("faster"))
             .otherwise(F.lit("no change")))
    return out.select("polymer_name", "polymer_conc_pct", "release_48h",
                      F.when(~F.col("__first"), F.col("__change")).alias("change_48h"),
                      trend.alias("trend"))


def concentration_span(effect: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """48 h release change from the lowest to the highest concentration of each polymer."""
    agg = effect.groupBy("polymer_name").agg(
        F.countDistinct("polymer_conc_pct").alias("__levels"),
        F.min("polymer_conc_pct").alias("lowest_conc"),
        F.max("polymer_conc_pct").alias("highest_conc"),
        F.min_by("release_48h", "polymer_conc_pct").alias("release_at_lowest"),
        F.max_by("release_48h", "polymer_conc_pct").alias("release_at_highest"))
    units = scaled("release_at_highest", scale) - scaled("release_at_lowest", scale)
    step = round_quotient(units, F.lit(10 ** (scale - 1)).cast("decimal(38,0)"), HALF_UP)
    delta = to_double(step, 1)
    return agg.where(F.col("__levels") >= 2).select(
        "polymer_name", "lowest_conc", "highest_conc", "release_at_lowest", "release_at_highest",
        delta.alias("delta"),
        F.when(step.isNull(), F.lit(None)).when(step < 0, F.lit("slower"))
        .otherwise(F.lit("faster (unexpected)")).alias("direction"))


def best_per_polymer(ranking: DataFrame) -> DataFrame:
    """Per polymer, the rank-1 formulation with the smallest code, with its global rank."""
    top = ranking.where(F.col("rank_in_polymer") == 1)
    return top.groupBy("polymer_name").agg(
        F.min_by(F.struct("formulation_code", "polymer_conc_pct", "mixing_speed_rpm", "avg_48h",
                          "global_rank"), F.col("formulation_code")).alias("b")
    ).select("polymer_name", "b.formulation_code", "b.polymer_conc_pct", "b.mixing_speed_rpm",
             "b.avg_48h", "b.global_rank")


def polymer_endpoint_average(vm: DataFrame, hour: float = 48, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Mean release at ``hour`` (1 dp, half away from zero) and measured batches per polymer."""
    e = vm.where(F.col(T) == F.lit(float(hour)))
    return e.groupBy("polymer_name").agg(
        exact_mean_round(V, 1, HALF_UP, scale).alias("avg_release"),
        F.countDistinct("batch_id").alias("batch_count"))


def batch_quality_summary(accepted_batches: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Stored batches and their mean yield, for valid and for failed batches."""
    return accepted_batches.groupBy("is_valid").agg(
        F.count(F.lit(1)).alias("batch_count"),
        exact_mean_round("yield_pct", 1, HALF_UP, scale).alias("avg_yield_pct"),
    ).select(F.when(F.col("is_valid") == 1, "Valid").otherwise("Invalid").alias("status"),
             "batch_count", "avg_yield_pct")


def most_tunable_polymer(span: DataFrame) -> DataFrame:
    """The polymer with the largest absolute delta; the smallest name wins a tie."""
    return (span.where(F.col("delta").isNotNull())
            .orderBy(F.abs("delta").desc(), F.col("polymer_name"))
            .limit(1)
            .select("polymer_name", "delta", "lowest_conc", "highest_conc"))
