"""Exact and near duplicates and repeated lines against plain loops over few rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from releaselab.llm import near_duplicates as near
from releaselab.llm import repeated_lines as lines
from releaselab.llm.components import connected_components
from releaselab.llm.exact_duplicates import exact_duplicates

EMPTY = "doc_id long, text string, keys string"


def plain_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_duplicates_equal_a_plain_grouping(spark, make_docs, odd_texts, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = make_docs(odd_texts)
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == plain_groups(enumerate(odd_texts))


def test_one_row_stays_where_rows_repeat_or_have_no_id(make_docs):
    got = exact_duplicates(make_docs([(5, "a b"), (5, "a  b"), (None, "a b"), (None, "c"), (7, "d")])).collect()
    assert sorted((r.text_sha256[:4], r.keep_id or 0) for r in got if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:4], i) for t, i in (("a b", 5), ("c", 0), ("d", 7)))
    assert exact_duplicates(make_docs([])).count() == 0


def plain_components(rows, percent=75):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
def test_near_duplicates_equal_all_comparisons(make_docs, odd_texts, percent):
    pick = random.Random(3)
    texts = list(odd_texts)
    for _ in range(6):  # chains of copies, each with a few more words changed
        words = [f"v{pick.randrange(900)}" for _ in range(120)]
        for _ in range(9):
            for _ in range(2):
                words[pick.randrange(len(words))] = f"u{pick.randrange(10**6)}"
            texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(make_docs(texts), percent / 100).collect()}
    assert got == plain_components(enumerate(texts), percent)


def test_no_documents_have_no_near_duplicates(make_docs):
    assert near.near_duplicates(make_docs([])).count() == 0


def test_bands_follow_the_threshold(make_docs):
    assert [near.band_size(t) for t in (0.3, 0.5, 0.75, 0.95, 1.0)] == [1, 2, 4, 8, 128]
    with pytest.raises(ValueError, match="too few"):
        near.near_duplicates(make_docs([]), 0.05)


def test_large_buckets_are_split_into_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_NODES", 8)
    pick = random.Random(9)
    base = [f"v{i}" for i in range(100)]
    texts = []
    for _ in range(120):
        words = list(base)
        for _ in range(pick.randrange(6)):
            words[pick.randrange(100)] = f"u{pick.randrange(10**6)}"
        texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(make_docs(texts)).collect()}
    assert got == plain_components(enumerate(texts))


def test_sketches_fill_and_estimate_the_overlap():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 62, 3000).astype(np.uint64))
    sets = [values[:1], values[:1000], values[250:1250], values[2000:]]
    bounds = np.cumsum([0, *map(len, sets)])
    sketch = near.sketches(np.concatenate(sets), bounds)
    assert len(set(sketch[0])) > 100
    assert abs((sketch[1] == sketch[2]).mean() - 0.6) < 0.15
    assert (sketch[1] == sketch[3]).mean() < 0.05


def test_components_of_a_path_a_star_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)]
    links = spark.createDataFrame([*path, *star, (3, 3), (1, 2), (2, 1), (2, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(1000, 1100)}, 1: 1, 2: 1}


def plain_lines(rows):
    def key(line):
        return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).encode().lower().decode()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    def stays(i, line):
        k = key(line)
        return len(k) < 20 or len(holders[k]) < 3 or i == max(holders[k])
    return {i: "\n".join(x for x in (text or "").split("\n") if stays(i, x)) for i, text in rows}


@pytest.fixture(scope="module")
def lined():
    pick = random.Random(4)
    pool = ["  The same long line, again ", "the same long line, AGAIN", "short", "", "é" * 20, "é" * 19, *[f"line number {i} of the pool" for i in range(30)]]
    return [(i, "\n".join(pick.choices(pool, k=pick.randrange(1, 9)))) for i in range(40)] + [(90, None), (91, ""), (92, "\n")]


def index_of(*deliveries):
    index = lines.LineIndex(shards=3)
    for docs in deliveries:
        index = lines.add_documents(index, docs)
    return index


def test_repeated_lines_go_except_from_the_last_document(make_docs, lined):
    docs = make_docs(lined)
    index = index_of(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 = 1"), docs.where("doc_id % 3 = 2"))
    out = lines.drop_repeated_lines(docs.withColumn("n_lines", F.lit("old")).withColumn("keys", F.lit(1)), index)
    assert out.columns == [*docs.columns, "keys", "n_lines", "n_dropped"]
    assert {r.doc_id: r.text for r in out.collect()} == plain_lines(lined)


def test_removed_documents_leave_no_trace(spark, make_docs, lined):
    docs = make_docs(lined)
    index = index_of(docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1"))
    index = lines.remove_documents(index, spark.createDataFrame([(i,) for i in (*range(20, 40), 777)], "gone long"))
    left = docs.where("doc_id < 20 or doc_id >= 40")
    out = lines.drop_repeated_lines(left, index)
    assert {r.doc_id: r.text for r in out.collect()} == plain_lines([x for x in lined if not 20 <= x[0] < 40])
    for segment in index.segments:
        live = {k for r in segment.counts.collect() for k in [r.key]}
        held = sum(int((np.frombuffer(r.cells, np.uint16) > 0).sum()) for r in segment.filters.collect())
        assert held == len(live)


def test_shards_grow_with_the_text(spark, make_docs, monkeypatch):
    docs = make_docs([(1, "x" * 2100), (2, None)])
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lines.index_for(docs).shards == lines.index_for(make_docs([])).shards == shuffled
    monkeypatch.setattr(lines, "SHARD_LINES", 3)
    assert lines.index_for(docs).shards == 34


def test_no_documents_have_no_repeated_lines(make_docs):
    assert lines.drop_repeated_lines(make_docs([]), index_of(make_docs([]))).count() == 0


def test_the_filter_finds_its_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 40000).astype(np.uint64)
    made = lines.CuckooFilter.of(keys[:20000])
    assert made.contains(keys[:20000]).all()
    assert made.contains(keys[20000:]).mean() < 0.002
    made.remove(keys[:10000])
    assert made.contains(keys[10000:20000]).all()
    assert made.contains(keys[:10000]).mean() < 0.002
