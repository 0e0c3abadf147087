"""Rankings and trend lines by hour, curve similarity, forecasts and corrections on rows made up for the tests."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from releaselab.operators import comparison, dashboard, master as master_ops
from releaselab.operators.loads import BATCH_SPEC, FORMULATION_SPEC, fill_omitted_columns
from releaselab.plans import queries

MASTER = ("time_point_hours bigint, formulation_code string, polymer_name string, polymer_conc_pct double, "
          "mixing_speed_rpm bigint, batch_id bigint, cumulative_release_pct double")


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([
        (8, "F1", "A", 5.0, 100, 1, 40.0), (8, "F1", "A", 5.0, 100, 2, 50.0),   # mean 45.0 from two batches
        (8, "F2", "A", 10.0, 100, 3, 45.04), (8, "F3", "B", 5.0, 100, 4, 45.0),
        (8, "F4", "B", 5.0, 100, 5, 60.25), (48, "F1", "A", 5.0, 100, 1, 90.0),
        (3, "F1", "A", 5.0, 100, 1, 20.0)], MASTER)


def test_ranking_at_an_hour_breaks_ties_and_marks_one_best_per_polymer(master):
    got = [(r.position, r.formulation_code, r.avg_release, r.valid_batches, r.is_best)
           for r in dashboard.hourly_ranking(master, None, [8]).orderBy("position").collect()]
    assert got == [(1, "F4", 60.2, 1, True), (2, "F1", 45.0, 2, True), (3, "F2", 45.0, 1, False), (4, "F3", 45.0, 1, False)]
    some = dashboard.hourly_ranking(master, ["A"]).orderBy("time_point_hours", "position").collect()
    assert [(r.time_point_hours, r.position, r.formulation_code) for r in some] == [(8, 1, "F1"), (8, 2, "F2"), (48, 1, "F1")]
    with pytest.raises(ValueError):
        dashboard.hourly_ranking(master, [])


def test_trendlines_need_two_concentrations(master):
    (row,) = dashboard.hourly_trendlines(master).collect()
    assert (row.time_point_hours, row.polymer_name, row.min_conc, row.max_conc) == (8, "A", 5.0, 10.0)
    assert math.isclose(row.slope, 0.008) and math.isclose(row.fitted_at_max, 45.04)


def test_comparison_chart_places_unlisted_polymers_last(spark):
    stats = spark.createDataFrame([(n, 1.0, 1.0, 1.0, 2) for n in "ABCD"],
                                  "polymer_name string, mean_release double, std_release double, cv_pct double, reading_count bigint")
    e = spark.createDataFrame([("A", 5.0), ("A", 95.0), ("B", 50.0), ("C", 20.0), ("D", 1.0)],
                              "polymer_name string, cumulative_release_pct double")
    order = spark.createDataFrame([(1, "D"), (2, "X"), (3, "B"), (4, "D")], "place bigint, polymer_name string")
    got = dashboard.polymer_comparison_chart(stats, e, order).orderBy("position").collect()
    assert [(r.position, r.polymer_name, r.axis_min, r.axis_max) for r in got] == [
        (1, "D", 0.0, 9.0), (2, "B", 42.0, 58.0), (3, "A", 0.0, 100.0), (4, "C", 12.0, 28.0)]


def test_equal_curves_have_similarity_100_and_short_ones_are_left_out(spark):
    curve = {1.0: 10.0, 8.0: 40.0, 48.0: 80.0}
    rows = [(f, "A", h, v + d) for f, d in (("C", 0.0), ("same", 0.0), ("near", 3.0), ("far", 20.0)) for h, v in curve.items()]
    rows += [("short", "A", 1.0, 10.0), ("short", "A", 8.0, 40.0), ("short", "A", 3.0, 40.0)]
    vm = spark.createDataFrame(rows, "formulation_code string, polymer_name string, time_point_hours double, cumulative_release_pct double")
    control = spark.createDataFrame([("C",)], "formulation_code string")
    got = {r.formulation_code: r for r in comparison.profile_similarity(vm, control).collect()}
    assert set(got) == {"same", "near", "far"}
    assert got["same"].f2 == 100.0 and got["same"].hours_compared == 3
    assert math.isclose(got["near"].f2, 50 * math.log10(100 / math.sqrt(10))) and got["near"].is_similar
    assert not got["far"].is_similar
    assert comparison.profile_similarity(vm, control.where("false")).count() == 0


def test_only_the_last_changed_resend_counts(spark):
    def row(batch, valid, percent, at, status, reason=None):
        return (batch, f"B{batch}", 1, "2024-01-01", valid, percent, None, None, at, 1, status, reason)

    again = "key:batch_id"
    report = spark.createDataFrame([
        row(1, 1, 90.0, "1", "accepted"), row(1, 1, 80.0, "2", "conflict", again), row(1, 0, None, "3", "conflict", again),
        row(2, 1, None, "1", "accepted"), row(2, 0, 5.0, "2", "conflict", again), row(2, 1, None, "3", "conflict", again),
        row(3, 0, 50.0, "1", "accepted"), row(3, 1, 50.0, "2", "conflict", again),
        row(4, 1, 50.0, "1", "accepted"), row(4, 0, 50.0, "2", "conflict", "key:batch_code")],
        "batch_id bigint, batch_code string, formulation_id bigint, batch_date string, is_valid int, yield_pct double, "
        "failure_reason string, notes string, created_at string, copies bigint, status string, reason string")
    readings = spark.createDataFrame([(1,), (1,), (2,)], "batch_id bigint")
    got = comparison.batch_correction_impact(report, readings).orderBy("batch_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 90.0, 0, None, "3", -2), (3, 0, 50.0, 1, 50.0, "2", 0)]


def test_preview_takes_the_first_rows_in_load_order(spark):
    readings = spark.createDataFrame([("2", 7, 1, 1.5, 3.0), ("1", 9, 1, 0.0, 2.0), ("1", 8, 2, 0.0, 1.0), ("0", 1, 3, 0.0, 1.0)],
                                     "created_at string, measurement_id bigint, batch_id bigint, time_point_hours double, cumulative_release_pct double")
    dims = spark.createDataFrame([(1, "B1"), (2, "B2")], "batch_id bigint, batch_code string").selectExpr(
        "*", "'F' formulation_code", "'A' polymer_name", "5d polymer_conc_pct", "1d burst_ratio", "'x' release_behaviour")
    got = master_ops.master_preview(readings, dims, 3).orderBy("position").collect()
    assert [(r.position, r.batch_code, r.time_point_hours) for r in got] == [(1, "B2", 0), (2, "B1", 0), (3, "B1", 1)]


def _null(name, kind):
    return F.lit(None).cast(kind).alias(name)


def test_omitted_columns_take_defaults_and_sent_nulls_stay(spark):
    types = {"polymer_conc_pct": "double", "drug_loading_pct": "double", "temperature_c": "double"}
    full = spark.range(1).select(*[_null(c, types.get(c, "string")) for c in FORMULATION_SPEC.columns])
    assert fill_omitted_columns(full, FORMULATION_SPEC).first().temperature_c is None
    assert fill_omitted_columns(full.drop("temperature_c"), FORMULATION_SPEC).first().temperature_c == 25.0
    batches = spark.range(1).select(*[_null(c, "string") for c in BATCH_SPEC.columns if c != "is_valid"])
    assert fill_omitted_columns(batches, BATCH_SPEC).first().is_valid == 1
    loaded = fill_omitted_columns(full.drop("created_at"), FORMULATION_SPEC, "2025-03-01 08:00:00")
    assert loaded.columns == list(FORMULATION_SPEC.columns) and loaded.first().created_at == "2025-03-01 08:00:00"
    assert fill_omitted_columns(full, FORMULATION_SPEC, "2025-03-01 08:00:00").first().created_at is None
