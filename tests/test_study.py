"""Recipe choice, study plans, driver effects and release times against plain versions, on random small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from releaselab.functions.stats import order_positions
from releaselab.operators import series, statistics


def _endpoint(seed: int, n: int = 200) -> pd.DataFrame:
    pick = np.random.default_rng(seed)
    e = pd.DataFrame({"polymer_name": pick.choice(list("ABC"), n), "polymer_conc_pct": pick.integers(1, 9, n) * 2.5,
                      "mixing_speed_rpm": pick.integers(1, 9, n) * 100, "temperature_c": pick.integers(20, 40, n) * 1.0})
    e["drug_loading_pct"] = e["polymer_conc_pct"] + pick.integers(0, 5, n)
    e["cumulative_release_pct"] = 50 - 2 * e["polymer_conc_pct"] + 3 * e["drug_loading_pct"] + 0.01 * e["mixing_speed_rpm"] + pick.normal(0, 1, n)
    return e


def test_release_times_equal_a_walk_along_each_curve(spark):
    pick = np.random.default_rng(5)
    rows, expected = [], {}
    for batch in range(40):
        inner = pick.choice(np.arange(1, 120), pick.integers(1, 30), replace=False) / 2
        hours = sorted({*inner.tolist(), *([0.0, 48.0] if batch % 3 else [])})
        values = np.clip(np.sort(pick.uniform(0, 110, len(hours))) + pick.normal(0, 9, len(hours)), 0, 100).round(1).tolist()
        rows += [(batch, h, v) for h, v in zip(hours, values, strict=True)]
        times = []
        for level in (50, 80):
            at = next((i for i, v in enumerate(values) if v >= level), None)
            times.append(None if at is None else hours[0] if at == 0 else float(np.interp(level, values[at - 1:at + 1], hours[at - 1:at + 1])))
        inside = [(h, v) for h, v in zip(hours, values, strict=True) if h <= 48]
        whole = inside and inside[0][0] == 0 and inside[-1][0] == 48
        expected[batch] = (*times, float(np.trapezoid([v for _, v in inside], [h for h, _ in inside])) / 48 if whole else None)
    readings = spark.createDataFrame(rows, "batch_id long, time_point_hours double, cumulative_release_pct double")
    got = {r.batch_id: tuple(r)[1:] for r in series.batch_release_times(readings.repartition(7)).collect()}
    assert got.keys() == expected.keys()
    for batch, values in expected.items():
        assert got[batch] == tuple(None if v is None else pytest.approx(v) for v in values), batch


def test_correlations_with_nulls_equal_those_over_complete_pairs(spark):
    e = _endpoint(4).drop(columns="polymer_name").astype(float)
    pick = np.random.default_rng(0)
    e = e.mask(pick.random(e.shape) < 0.2)
    e["constant"], e["one"] = 3.3, [1.0] + [np.nan] * (len(e) - 1)
    table = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in r) for r in e.to_numpy()],
                                  ", ".join(f"{c} double" for c in e.columns)).repartition(6)
    got = {(r.col_a, r.col_b): r.r for r in statistics.correlation_matrix(table, tuple(e.columns)).collect()}
    assert len(got) == 28
    for (a, b), r in got.items():
        if {a, b} & {"constant", "one"}:
            assert r is None
        else:
            assert r == pytest.approx(1.0 if a == b else e[a].corr(e[b]), abs=1e-12)


@pytest.mark.parametrize("groups", [None, ["hour"]])
def test_positions_with_many_equal_scores_equal_a_sort(spark, groups):
    pick = np.random.default_rng(2)
    rows = [(int(h), None if s == 0 else float(s), f"F{i:04}") for i, (h, s) in enumerate(zip(pick.integers(0, 3, 500), pick.integers(0, 3, 500), strict=True))]
    got = order_positions(spark.createDataFrame(rows, "hour long, score double, code string").repartition(5), "score", "code", "at", groups)
    assert got.columns == ["hour", "score", "code", "at"]
    for h in {r[0] for r in rows} if groups else [None]:
        own = sorted((r for r in rows if h in (None, r[0])), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        found = sorted((tuple(r) for r in got.collect() if h in (None, r.hour)), key=lambda r: r[3])
        assert found == [(*r, i) for i, r in enumerate(own, 1)]
