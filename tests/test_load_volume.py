"""Whole rows are shuffled and written as few times as the jobs need, so their volume follows the input."""

from __future__ import annotations

import pytest

from releaselab.operators import loads
from releaselab.sources.raw import RAW_SCHEMAS

BATCHES, HOURS = range(1, 41), (0.0, 1.0, 4.0, 8.0, 48.0)


@pytest.fixture
def folder(spark, tmp_path):
    """Two polymers, two recipes and 40 batches with 5 readings each; one reading comes twice, one clashes, one has no batch."""
    t = "2024-01-01 00:00:00"
    readings = [(b * 100 + int(h), b, h, float(h), 6.8, t) for b in BATCHES for h in HOURS]
    readings += [readings[0], (9001, 1, 48.0, 50.0, 6.8, "2024-02-01 00:00:00"), (9002, 99, 1.0, 5.0, 6.8, t)]
    rows = {
        "polymers": [(i, f"P{i}", "t", None, None, t) for i in (1, 2)],
        "formulations": [(i, f"F{i}", i, 5.0, 500, 25.0, 5.0, "x", t) for i in (1, 2)],
        "batches": [(b, f"B{b}", 1 + b % 2, "2024-01-01", 1, 90.0, None, None, t) for b in BATCHES],
        "release_profiles": readings,
        "kinetic_params": [],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    return f"{tmp_path}/raw"


def _plan(capsys, rows) -> str:
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("most_sent", [10_000_000, 0])
def test_a_load_leaves_rows_that_share_no_key_where_they_are(spark, monkeypatch, most_sent):
    monkeypatch.setattr(loads, "_MOST_SENT", most_sent)
    t = "2024-01-01 00:00:00"
    rows = [(i, i % 7, float(i), 5.0, 6.8, t) for i in range(1, 301)]
    clashes = [rows[9], (400, 3, 3.0, 6.0, 6.8, "2024-02-01 00:00:00"), (401, 99, 1.0, 5.0, 6.8, t), (402, 1, -1.0, 5.0, 6.8, t)]
    incoming = spark.createDataFrame(rows + clashes, RAW_SCHEMAS["release_profiles"]).coalesce(1)
    parents = spark.createDataFrame([(i,) for i in range(7)], "batch_id long")
    report = loads.load_table(spark, incoming, loads.RELEASE_SPEC, parents).report.collect()
    assert {r.measurement_id: (r.copies, r.status, r.reason) for r in report} == {
        **{i: (1 + (i == 10), "accepted", None) for i in range(1, 301)},
        400: (1, "conflict", "key:batch_id,time_point_hours"), 401: (1, "orphan", "parent:batch_id"),
        402: (1, "invalid", "range:time_point_hours")}
    if most_sent:
        assert [r.measurement_id for r in report][:298] == [i for i in range(1, 301) if i not in (3, 10)]
