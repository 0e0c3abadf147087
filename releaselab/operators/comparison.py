"""Comparisons between recipes, between early and late release, and between a batch and its corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.functions.exact import exact_mean
from releaselab.operators.loads import ACCEPTED, BATCH_SPEC, CONFLICT, row_order

V = "cumulative_release_pct"
CURVE_HOURS = (1, 2, 4, 8, 12, 24, 48)


def profile_similarity(vm: DataFrame, control: DataFrame, hours=CURVE_HOURS, min_hours: int = 3,
                       similar_from: float = 50.0) -> DataFrame:
    """Similarity factor f2 between each formulation's mean release curve and the control's.

    ``control`` holds the control's formulation_code. f2 is 100 for equal curves
    and at least 50 for curves that count as similar. Formulations that share
    fewer than ``min_hours`` hours with the control are left out.
    """
    curves = (vm.where(F.col("time_point_hours").isin([float(h) for h in hours]))
              .groupBy("formulation_code", "polymer_name", "time_point_hours").agg(exact_mean(V).alias("y")))
    target = curves.join(control, "formulation_code", "left_semi").select(
        "time_point_hours", F.col("y").alias("y0"), F.col("formulation_code").alias("__control"))
    # The control's curve has one row per hour of ``hours`` at most.
    gap = F.col("y") - F.col("y0")
    return (curves.join(F.broadcast(target), "time_point_hours")
            .where(F.col("formulation_code") != F.col("__control"))
            .groupBy("formulation_code", "polymer_name")
            .agg(F.count(F.lit(1)).alias("hours_compared"), F.avg(gap * gap).alias("d"))
            .where(F.col("hours_compared") >= min_hours)
            .withColumn("f2", F.lit(50.0) * F.log10(F.lit(100.0) / F.sqrt(F.lit(1.0) + F.col("d"))))
            .select("formulation_code", "polymer_name", "hours_compared", "f2",
                    (F.col("f2") >= similar_from).alias("is_similar")))


def early_endpoint_forecast(master: DataFrame, learn_before: str = "2025-01-01", early: int = 8, late: int = 48,
                            min_batches: int = 10) -> DataFrame:
    """Forecast of each newer batch's release at ``late`` hours from its release at ``early`` hours.

    Each polymer has a least-squares line, learned from batches produced before
    ``learn_before``. Polymers with fewer than ``min_batches`` such batches, or
    with equal early releases in all of them, take the line over all polymers.
    """
    h = F.col("time_point_hours")
    batches = (master.where(h.isin(early, late)).groupBy("batch_id", "polymer_name", "batch_date")
               .agg(exact_mean(F.when(h == early, F.col(V))).alias("x"),
                    exact_mean(F.when(h == late, F.col(V))).alias("y")))
    known = batches.where((F.col("batch_date") < F.lit(learn_before).cast("date"))
                          & F.col("x").isNotNull() & F.col("y").isNotNull())

    def line(prefix: str):
        return (F.regr_slope("y", "x").alias(f"{prefix}slope"), F.avg("x").alias(f"{prefix}x"),
                F.avg("y").alias(f"{prefix}y"))

    per_polymer = (known.groupBy("polymer_name").agg(F.count(F.lit(1)).alias("n"), *line("p_"))
                   .where((F.col("n") >= min_batches) & F.col("p_slope").isNotNull()))
    new = batches.where((F.col("batch_date") >= F.lit(learn_before).cast("date")) & F.col("x").isNotNull())
    own = F.col("p_y") + F.col("p_slope") * (F.col("x") - F.col("p_x"))
    pooled = F.col("a_y") + F.coalesce(F.col("a_slope"), F.lit(0.0)) * (F.col("x") - F.col("a_x"))
    guess = F.coalesce(own, pooled, F.col("x"))
    return (new.join(per_polymer, "polymer_name", "left").crossJoin(known.agg(*line("a_")))
            .select("batch_id", F.least(F.greatest(guess, F.lit(0.0)), F.lit(100.0)).alias("predicted_48h"),
                    F.col("y").alias("actual_48h")))


def batch_correction_impact(report: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored batches whose last ignored re-send has another validity or yield, and what it would change.

    ``report`` is the load report of the batches, ``readings`` the stored
    readings. master_row_change counts the master rows that the correction
    would add or, below 0, take away.
    """
    resent = (report.where((F.col("status") == CONFLICT) & (F.col("reason") == "key:batch_id"))
              .groupBy("batch_id")
              .agg(F.max_by(F.struct("is_valid", "yield_pct", "created_at"), row_order(BATCH_SPEC)).alias("r")))
    changed = (report.where(F.col("status") == ACCEPTED)
               .select("batch_id", F.col("is_valid").alias("stored_is_valid"), F.col("yield_pct").alias("stored_yield_pct"))
               .join(resent, "batch_id")
               .where(~F.col("stored_is_valid").eqNullSafe(F.col("r.is_valid"))
                      | ~F.col("stored_yield_pct").eqNullSafe(F.col("r.yield_pct"))))
    counts = readings.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    step = F.col("r.is_valid") - F.col("stored_is_valid")
    return changed.join(counts, "batch_id", "left").select(
        "batch_id", "stored_is_valid", "stored_yield_pct", F.col("r.is_valid").alias("resent_is_valid"),
        F.col("r.yield_pct").alias("resent_yield_pct"), F.col("r.created_at").alias("resent_at"),
        (step * F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("master_row_change"))
