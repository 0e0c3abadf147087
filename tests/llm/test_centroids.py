"""Clusters of vectors against a plain loop over all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from releaselab.llm import centroids


def plain(rows, k, rounds, seed):
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) with Python's whole numbers."""
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centres))

    centres = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in rows:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centres, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, sum(x[2] for x in found if x[1] == c), sum(x[2] for x in found), names[c]) for i, c, d in found)


def rows_of(kind):
    pick = np.random.default_rng(5)
    if kind == "groups":
        middles = pick.integers(-900, 900, (6, 5))
        return [(i, (middles[i % 6] + pick.integers(-60, 60, 5)).tolist()) for i in range(400)]
    if kind == "ties":  # few places, many copies and equal distances
        return [(i, pick.integers(0, 2, 5).tolist()) for i in range(300)]
    if kind == "large":
        return [(i, pick.integers(-centroids.LARGEST + 1, centroids.LARGEST, 5).tolist()) for i in range(90)]
    return [(1, [1, 2, 3, 4, 5]), (1, [1, 2, 3, 4, 5]), (2, [0, 0, 0, 0, -1])]


@pytest.mark.parametrize("kind", ["groups", "ties", "large", "few"])
def test_equals_all_distances(spark, kind):
    rows = rows_of(kind)
    items = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    assert sorted(map(tuple, centroids.cluster(items, 8, 4, 3).collect())) == plain(rows, 8, 4, 3)


def test_bounds_hold_and_save_distances():
    rows = np.array([v for _, v in rows_of("groups")])
    pivots, middles = rows[:5], rows[:6]
    bounds = centroids.Bounds(pivots, middles)
    to_pivots = np.sqrt(((rows[:, None] - pivots) ** 2).sum(2))
    assert (bounds.below(to_pivots) <= np.sqrt(((rows[:, None] - middles) ** 2).sum(2))).all()
    assert centroids.nearest(rows, to_pivots, middles, bounds)[2] < 0.5 * rows.shape[0] * 6


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [1.0, None]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [1.0]), (6, [1.0, 1.0, 1.0]), (None, [0.0, 0.0])]
    items = centroids.whole_components(spark.createDataFrame(rows, "v long, e array<float>"), 2, "v", "e")
    assert {r["id"]: r["vector"] for r in items.collect()} == {0: [512, -2], None: [0, 0]}
    assert sorted(r["distance"] for r in centroids.cluster(items, 8, 2).collect()) == [0, 0]
    assert centroids.cluster(items.limit(0), 8, 2).count() == 0
    with pytest.raises(Exception, match="16777216 or more"):
        centroids.cluster(spark.createDataFrame([(1, [1 << 24])], "id long, vector array<long>"), 8, 2).collect()
