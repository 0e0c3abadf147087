"""Typed, cleaned views of accepted batches and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.functions.labels import NO_FAILURE_LABEL, parse_iso_date, parse_load_time


def clean_batches(accepted_batches: DataFrame, no_failure_label: str = NO_FAILURE_LABEL) -> DataFrame:
    """Real dates, boolean validity, parsed load time; a label for a missing failure reason.

    The reason is filled whatever ``is_valid`` says, as the cleaning step has
    always done; the audit log of failed batches reads the raw reason instead.
    """
    return accepted_batches.select(
        "batch_id", "batch_code", "formulation_id",
        parse_iso_date("batch_date").alias("batch_date"),
        (F.col("is_valid") == 1).alias("is_valid"),
        "yield_pct",
        F.coalesce(F.col("failure_reason"), F.lit(no_failure_label)).alias("failure_reason"),
        "notes",
        parse_load_time("created_at").alias("created_at"),
    )


def whole_hours(col: str = "time_point_hours"):
    """Elapsed hours truncated toward zero (1.5 -> 1, 47.9 -> 47)."""
    return F.col(col).cast("bigint")


def clean_release_profiles(accepted_readings: DataFrame) -> DataFrame:
    """Whole elapsed hours and a parsed load time; readings that now share an hour both stay."""
    return accepted_readings.select(
        "measurement_id", "batch_id",
        whole_hours().alias("time_point_hours"),
        "cumulative_release_pct", "ph_value",
        parse_load_time("created_at").alias("created_at"),
    )
