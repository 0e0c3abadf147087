"""Series over many partitions, load times in zones with clock changes, and small hours as text."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from releaselab.functions.labels import plain_double_text
from releaselab.operators import series


@pytest.fixture
def many_chunks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def readings(spark):
    return (spark.range(0, 40000, numPartitions=6).select(
        F.col("id").alias("measurement_id"), F.lit(1).cast("bigint").alias("batch_id"),
        (F.pmod(F.xxhash64("id"), F.lit(7000)) / 100).alias("time_point_hours"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10000)) / 100).alias("cumulative_release_pct")))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_and_running_maxima_equal_plain_windows(spark, many_chunks, readings, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        order = Window.partitionBy("batch_id").orderBy(*series.ORDER)
        plain = readings.select("measurement_id", F.row_number().over(order).alias("p"), F.max("cumulative_release_pct").over(order).alias("m"))
        got = series.batch_profile(readings).select("measurement_id", "position")
        assert got.join(plain, "measurement_id").where("position = p").count() == 40000
        got = series.repair_monotonic(readings).select("measurement_id", "repaired_pct")
        assert got.join(plain, "measurement_id").where("repaired_pct = m").count() == 40000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize(("top", "bump"), [(10000, 0.3), (3000, 0.01), (6000, 0.0), (10000, 7.125)])
def test_bumped_repair_goes_on_over_chunks(spark, many_chunks, top, bump):
    """A long batch among short ones, with values of up to 4 decimals, some of which a chunk ends on."""
    rows = spark.range(0, 6000, numPartitions=5).select(
        F.col("id").alias("measurement_id"), F.when(F.col("id") % 4 > 0, 50).otherwise(F.col("id") % 100).cast("long").alias("batch_id"),
        (F.pmod(F.xxhash64("id"), F.lit(7000)) / 100).alias("time_point_hours"),
        F.round(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(top * 100)) / 10000, 4).alias("cumulative_release_pct"))
    want, last = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r.batch_id, r.time_point_hours, r.measurement_id)):
        value, before = Decimal(repr(r.cumulative_release_pct)), last.get(r.batch_id)
        if before is not None and value < before:
            value = min(Decimal(100), (before + Decimal(repr(bump))).quantize(Decimal("0.01"), ROUND_HALF_UP))
        last[r.batch_id] = value
        want[r.measurement_id] = float(value), float(value) != r.cumulative_release_pct
    got = series.repair_monotonic_bumped(rows, bump)
    assert {r.measurement_id: (r.repaired_pct, r.changed) for r in got.collect()} == want


def test_late_readings_ignore_clock_changes(spark):
    readings = spark.createDataFrame([(1, 7, 10.0, "2024-03-28 00:00:00")], "measurement_id long, batch_id long, time_point_hours double, created_at string")
    batches = spark.createDataFrame([(7, "2024-03-10")], "batch_id long, d string").select("batch_id", F.to_date("d").alias("batch_date"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = series.late_readings(readings, batches).select(F.col("taken_at").cast("string").alias("t"), "delay_hours").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2024-03-10 10:00:00", 422.0)


def test_small_hours_are_plain_decimals(spark):
    rows = spark.createDataFrame([(0.00031,), (3.1e-7,), (10.0,), (1.5,), (2e7,), (None,)], "x double")
    assert [r[0] for r in rows.select(plain_double_text("x")).collect()] == ["0.00031", "0.00000031", "10.0", "1.5", "20000000.0", None]
