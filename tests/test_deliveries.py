"""Yearly deliveries into lasting tables, against the four loads of all rows at once."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from releaselab.operators import loads
from releaselab.operators.loads import SPECS, load_by_year
from releaselab.plans import queries
from releaselab.sources.raw import RAW_SCHEMAS
from table_folders import data_dir


@pytest.fixture(scope="module", params=["odd"])
def folder(request):
    return data_dir(request.param)


def test_a_delivery_waits_for_its_parents_alone(spark, monkeypatch):
    tables = {
        "polymers": [(i, f"P{i}", "t", None, None, f"{2019 + i}-01-01") for i in (1, 2)],
        "formulations": [(i, f"F{i}", 1, 5.0, 500, 25.0, 5.0, "x", f"{2019 + i}-01-01") for i in (1, 2)],
    }
    later, ended, met = threading.Event(), [], []

    def store(spark, rows, spec, database, fail_on_orphans, year):
        if (spec.name, year) == ("polymers", 2021):
            later.set()
        if (spec.name, year) == ("formulations", 2020):
            met.append(later.wait(60))
        ended.append((spec.name, year))

    monkeypatch.setattr(loads, "store_load", store)
    load_by_year(spark, {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in tables.items()}, "")
    assert met == [True] and len(ended) == 4
    for name, year in ended:
        before = [(name, year - 1)] * (year > 2020) + [("polymers", year)] * (name == "formulations")
        assert all(ended.index(b) < ended.index((name, year)) for b in before)


def test_a_parent_of_a_later_delivery_does_not_count_yet(spark, tmp_path):
    polymer = spark.createDataFrame([(1, "P1", "t", None, None, "2021-01-01")], RAW_SCHEMAS["polymers"])
    recipe = spark.createDataFrame([(1, "F1", 1, 5.0, 500, 25.0, 5.0, "x", "2020-01-01")], RAW_SCHEMAS["formulations"])
    loads.store_load(spark, polymer, SPECS["polymers"], str(tmp_path), False, 2021)
    assert loads.store_load(spark, recipe, SPECS["formulations"], str(tmp_path), False, 2020) == {"orphan": 1}
    assert loads.store_load(spark, recipe.limit(0), SPECS["formulations"], str(tmp_path), False, 2021) == {"released": 1}
    assert [r.stored_in for r in spark.read.parquet(f"{tmp_path}/formulations").collect()] == [2021]


def test_a_delivery_reads_no_other_years_rows(spark, tmp_path, monkeypatch):
    rows = [(i, f"P{i}", "t", None, None, f"{2020 + i % 3}-01-01") for i in range(9)] + [(9, "P9", "t", None, None, "soon")]
    spark.createDataFrame(rows, RAW_SCHEMAS["polymers"]).coalesce(1).write.parquet(f"{tmp_path}/polymers")
    read = {}

    def store(spark, rows, spec, database, fail_on_orphans, year):
        files = [r[0] for r in rows.select(F.input_file_name()).distinct().collect()]
        read[year] = rows.count(), spark.read.parquet(*files).count()

    monkeypatch.setattr(loads, "store_load", store)
    load_by_year(spark, {"polymers": spark.read.parquet(f"{tmp_path}/polymers")}, "")
    assert read == {year: (3, 3) for year in (2020, 2021, 2022)}
