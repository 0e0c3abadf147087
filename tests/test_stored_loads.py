"""Loads into lasting tables: orphans stop a load, and a repeated load adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from releaselab.operators.loads import POLYMER_SPEC, FORMULATION_SPEC, OrphanRowsError, store_load
from releaselab.plans import queries, runs
from releaselab.sources.raw import BASE_TABLES, RAW_SCHEMAS


def _rows(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)


def test_orphans_stop_a_load_until_their_parent_is_stored(spark, tmp_path):
    database = str(tmp_path / "lab")
    polymers = spark.createDataFrame([(1, "A", "t", None, None, "1"), (1, "B", "t", None, None, "2")], RAW_SCHEMAS["polymers"])
    late = spark.createDataFrame([(2, "C", "t", None, None, "3")], RAW_SCHEMAS["polymers"])
    recipes = spark.createDataFrame([
        (10, "F10", 1, 5.0, 500, 25.0, 5.0, "x", "1"), (11, "F11", 2, 5.0, 500, 25.0, 5.0, "x", "2"),
        (12, "F10", 1, 5.0, 500, 25.0, 5.0, "x", "3"), (13, "F13", 1, 99.0, 500, 25.0, 5.0, "x", "4")],
        RAW_SCHEMAS["formulations"])
    assert store_load(spark, polymers, POLYMER_SPEC, database) == {"accepted": 1, "conflict": 1}
    with pytest.raises(OrphanRowsError):
        store_load(spark, recipes, FORMULATION_SPEC, database)
    assert not (tmp_path / "lab" / "formulations").exists()
    assert store_load(spark, late, POLYMER_SPEC, database) == {"accepted": 1}
    assert store_load(spark, recipes, FORMULATION_SPEC, database) == {"accepted": 2, "conflict": 1, "invalid": 1}
    kept = _rows(spark, f"{database}/formulations"), _rows(spark, f"{database}/quarantine/formulations")
    assert [r[0] for r in kept[0]] == [10, 11]
    assert store_load(spark, recipes, FORMULATION_SPEC, database) == {}
    assert kept == (_rows(spark, f"{database}/formulations"), _rows(spark, f"{database}/quarantine/formulations"))


def test_stored_tables_hold_what_the_loads_accept_and_a_rerun_changes_nothing(spark, tmp_path):
    folder, database = data_dir("odd"), str(tmp_path / "lab")
    runs.store_database(spark, folder, database, fail_on_orphans=False)
    counts = {}
    for name in BASE_TABLES:
        report = getattr(queries, f"load_{name}")(spark, folder)
        key = report.columns[0]
        stored = spark.read.parquet(f"{database}/{name}")
        accepted = report.where(F.col("status") == "accepted")
        assert stored.select(key).exceptAll(accepted.select(key)).count() == 0
        counts[name] = stored.count()
        assert counts[name] == accepted.count()
    again = runs.store_database(spark, folder, database, fail_on_orphans=False)
    assert all(set(statuses) <= {"orphan"} for statuses in again.values())
    assert {name: spark.read.parquet(f"{database}/{name}").count() for name in BASE_TABLES} == counts
