"""Top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from releaselab.llm import search


def plain(rows, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v, strict=False)), i) for i, v in rows.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 300, 1 << 30])
def test_equals_all_products(spark, monkeypatch, largest):
    monkeypatch.setattr(search, "SHARD", 60)
    monkeypatch.setattr(search, "BLOCK", 8)
    pick = np.random.default_rng(largest)
    rows = {int(i): [int(x) for x in pick.integers(-largest, largest, 6)] for i in pick.permutation(1000)[:230]}
    for i in list(rows)[:90]:
        rows[i] = [1, 2, 3, 0, 0, 1]  # one very common vector
    rows[2000], rows[2001] = [], [5, 5]
    items = spark.createDataFrame(list(rows.items()), "id long, vector array<long>").repartition(3)
    asked = [i for i in rows if i % 7 == 0] + [2001]
    got = search.top_k(items, items.where("id % 7 = 0 or id = 2001"), 5).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, sorted(set(asked)), 5)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, [1.0, None]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [1.0, 1.0]), (None, [1.0, 1.0]), (6, [3e38, 0.0])]
    items = search.whole_vectors(spark.createDataFrame(rows, "v long, e array<float>"), "v", "e")
    got = [tuple(r) for r in search.top_k(items, items, 5).collect()]
    assert sorted(got) == [(0, 1, 5, 128 * 256 - 256), (5, 1, 0, 128 * 256 - 256)]
    assert search.top_k(items.limit(0), items).count() == search.top_k(items, items.limit(0)).count() == 0
