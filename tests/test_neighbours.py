"""Similar recipes against all distances. The small tables are made up for the tests."""

from __future__ import annotations

import random

import pytest

from releaselab.operators.neighbours import PARAMETERS, similar_recipes
from releaselab.plans import queries

SCHEMA = "formulation_code string, polymer_id long, polymer_conc_pct double, mixing_speed_rpm long, temperature_c double, drug_loading_pct double"


def all_distances(rows, k):
    spans = [max(r[p] for r in rows) - min(r[p] for r in rows) for p in PARAMETERS]
    out = []
    for r in rows:
        near = sorted((round(sum((r[p] - o[p]) ** 2 / s ** 2 for p, s in zip(PARAMETERS, spans, strict=True) if s) ** 0.5, 9), o["formulation_code"])
                      for o in rows if o["polymer_id"] == r["polymer_id"] and o["formulation_code"] != r["formulation_code"])
        out += [(r["formulation_code"], i, code, distance) for i, (distance, code) in enumerate(near[:k], start=1)]
    return sorted(out)


def test_copies_clusters_and_far_recipes_over_many_blocks(spark):
    pick, rows = random.Random(3), []
    for i in range(900):
        centre = pick.choice([5.0, 20.0, 48.0])
        rows.append((f"F{i}", pick.choice([1, 1, 1, 2]), round(centre + pick.gauss(0, 0.5), 1), 100 + 50 * pick.randrange(20), pick.choice([25.0, 37.0]), round(pick.uniform(1, 40), 1)))
    rows += [(f"same{i}é", 1, 20.0, 600, 25.0, 10.0) for i in range(150)]
    rows += [("far", 1, 1.0, 1200, 80.0, 1.0), ("only", 3, 5.0, 300, 25.0, 5.0), ("one", 4, 5.0, 300, 25.0, 5.0), ("two", 4, 5.0, 300, 25.0, 5.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, similar_recipes(table, 3, block=16).collect()))
    assert got == all_distances(table.collect(), 3)


def test_equal_recipes_and_no_recipes(spark):
    rows = [(c, 1, 5.0, 300, 25.0, 5.0) for c in "dbca"]
    got = sorted(map(tuple, similar_recipes(spark.createDataFrame(rows, SCHEMA), 2).collect()))
    assert [(r[0], r[2]) for r in got] == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a"), ("d", "b")]
    assert similar_recipes(spark.createDataFrame([], SCHEMA)).count() == 0
