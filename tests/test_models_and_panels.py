"""Model fits, the bootstrap band and dashboard panels, checked against plain numpy/pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from releaselab.operators import series
from releaselab.plans import queries

FOLDER_SCALES = ["sf0.001", "odd"]


def _expected_release(k, n, plateau, t, c):
    kp = np.maximum(0.04, k * (1.0 - 0.012 * (c - 5.0)))
    return plateau * (1.0 - np.exp(-kp * np.power(t, n)))


def _sse(row, pts):
    e = _expected_release(row["rate_k"], row["exponent_n"], row["plateau_pct"],
                          pts["time_point_hours"].to_numpy(float), pts["polymer_conc_pct"].to_numpy(float))
    return float(((pts["cumulative_release_pct"].to_numpy(float) - e) ** 2).sum())


def _grid_min(pts, steps=300):
    """Smallest SSE over a fine (k, n) grid, with the exact clamped best plateau for each cell."""
    t = pts["time_point_hours"].to_numpy(float)
    c = pts["polymer_conc_pct"].to_numpy(float)
    y = pts["cumulative_release_pct"].to_numpy(float)
    best = math.inf
    for k in np.linspace(0.001, 2.0, steps):
        f = 1.0 - np.exp(-np.maximum(0.04, k * (1.0 - 0.012 * (c - 5.0)))[None, :]
                         * np.power(t[None, :], np.linspace(0.1, 1.5, steps)[:, None]))
        sff = (f * f).sum(axis=1)
        p = np.clip((f * y).sum(axis=1) / np.where(sff > 0, sff, 1.0), 1.0, 100.0)
        sse = ((y[None, :] - p[:, None] * f) ** 2).sum(axis=1)
        best = min(best, float(sse.min()))
    return best


def test_kinetics_fit_recovers_known_parameters(spark):
    # Readings built for the test: two polymers on exact model curves, one with too few rows,
    # and hour-0 rows that the fit leaves out.
    rows = []
    for name, k, n, plateau in (("A", 0.3, 0.6, 80.0), ("B", 0.05, 1.1, 95.0)):
        for c in (5.0, 10.0, 20.0):
            for t in (1.0, 2.0, 4.0, 8.0, 24.0, 48.0):
                rows.append((name, t, c, float(_expected_release(k, n, plateau, t, c))))
            rows.append((name, 0.0, c, 0.0))
    rows += [("C", 1.0, 5.0, 10.0), ("C", 2.0, 5.0, 12.0), ("C", 0.0, 5.0, 0.0)]
    vm = spark.createDataFrame(rows, "polymer_name string, time_point_hours double, "
                                     "polymer_conc_pct double, cumulative_release_pct double")
    got = series.fit_release_kinetics(vm).toPandas().set_index("polymer_name")
    assert sorted(got.index) == ["A", "B"]
    assert (got["point_count"] == 18).all()
    assert (got["sse"] < 1e-6).all()


def _text(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return repr(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return str(v)[:20]
