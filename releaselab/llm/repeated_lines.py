"""Removal of lines that many documents share, with a reversible index.

Each delivery of documents adds a segment to the index:

- references: which document holds which line,
- counts: of each line the exact number of documents and the largest document id,
- filters: a cuckoo filter per shard of the lines' keys.

Most lines occur in one delivery only. The filters tell which lines of a segment
may also be in another one, and only those are looked up and summed across
segments. Cuckoo filters can forget a key, so documents can be taken out again:
their references go, the counts drop, and lines that no document holds any more
leave the filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.salting import salted_join
from releaselab.llm.storage import checkpointed
from releaselab.llm.words import SPACES, mix

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
#: Lines in one shard of an index, at most.
SHARD_LINES = 1 << 21
_SLOTS = 4


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two buckets. Finds all its keys, and about 1 other in 8,000."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys`` (64-bit hashes), as large as it takes."""
        buckets = 1 << max(1, int(len(keys) / _SLOTS / 0.85)).bit_length()
        while not (made := cls(np.zeros((buckets, _SLOTS), np.uint16))).add(keys):
            buckets *= 2
        return made

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        return marks, (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def add(self, keys: np.ndarray) -> bool:
        """Add all keys; False when they don't fit."""
        marks, buckets = self._places(keys)
        for turn in range(500):
            if not len(marks):
                return True
            order = np.argsort(buckets, kind="stable")
            marks, buckets = marks[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = self.cells[buckets] == 0
            slot = np.argmax(np.cumsum(free, 1) == (rank + 1)[:, None], 1)
            fits = rank < free.sum(1)
            self.cells[buckets[fits], slot[fits]] = marks[fits]
            marks, buckets, rank = marks[~fits], buckets[~fits], rank[~fits]
            if turn:  # one newcomer a bucket takes the place of a mark there, which moves on
                first = np.ones(len(buckets), bool)
                first[1:] = buckets[1:] != buckets[:-1]
                at, slot = buckets[first], turn % _SLOTS
                out = self.cells[at, slot].copy()
                self.cells[at, slot] = marks[first]
                marks[first] = out
            buckets = self._other(buckets, marks)
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(keys)
        return ((self.cells[buckets] == marks[:, None]) | (self.cells[self._other(buckets, marks)] == marks[:, None])).any(1)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys, which must be in the filter."""
        for mark, bucket in zip(*self._places(keys), strict=True):
            for at in (bucket, self._other(np.array([bucket]), np.array([mark]))[0]):
                if len(slot := np.flatnonzero(self.cells[at] == mark)):
                    self.cells[at, slot[0]] = 0
                    break


@dataclass(frozen=True)
class Segment:
    references: DataFrame  # key, id
    counts: DataFrame  # shard, key, n_docs, last_id
    filters: DataFrame  # shard, cells


@dataclass(frozen=True)
class LineIndex:
    """Segments by delivery. ``shards`` should leave a few million lines at most in one shard."""

    shards: int
    segments: tuple[Segment, ...] = ()


def index_for(docs: DataFrame, text_col: str = "text") -> LineIndex:
    """An empty index with room for all lines of ``docs``, however short they are.

    It has a shard per shuffle partition, and more where these would hold over ``SHARD_LINES``.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    # Shorter lines have no key.
    lines = size // (LEAST_LENGTH + 1)
    return LineIndex(max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines // SHARD_LINES)))


def line_key(line: bytes) -> bytes | None:
    """What equal lines share: a hash of the line without outer white space, A-Z lowered; None for short lines."""
    line = line.strip(SPACES).lower()
    if len(line) < LEAST_LENGTH or len(line.decode()) < LEAST_LENGTH:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def _references(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [list({k for x in (text or b"").split(b"\n") if (k := line_key(x))})
                for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
        owner = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for x in keys for k in x], pa.binary()), batch.column(0).take(pa.array(owner, pa.int64()))], ["key", "id"])


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _counted(references: DataFrame, shards: int) -> DataFrame:
    return (references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
            .select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "*"))


def add_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """Add a delivery. Its document ids must be new to the index; rows without an id or text add no line."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col)).where(F.col("id").isNotNull())
    references = checkpointed(
        texts.mapInArrow(_references, f"key binary, id {texts.schema['id'].dataType.simpleString()}").distinct())
    counts = _counted(references, index.shards)

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"][:1], "cells": [CuckooFilter.of(_hashes(rows["key"])).cells.tobytes()]})

    filters = counts.select("shard", "key").groupBy("shard").applyInPandas(built, "shard int, cells binary")
    return replace(index, segments=(*index.segments, Segment(references, counts, filters)))


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """Take documents out again. ``ids`` has their ids in its first column; ids that the index doesn't hold are ignored."""
    gone = ids.select(F.col(ids.columns[0]).alias("id")).distinct()

    def forget(kept: pd.DataFrame, dropped: pd.DataFrame) -> pd.DataFrame:
        if len(kept) and len(dropped):
            cells = CuckooFilter(np.frombuffer(kept["cells"][0], np.uint16).reshape(-1, _SLOTS).copy())
            cells.remove(_hashes(dropped["key"]))
            kept = kept.assign(cells=[cells.cells.tobytes()])
        return kept

    def without(old: Segment) -> Segment:
        references = checkpointed(old.references.join(gone, "id", "left_anti").select("key", "id"))
        touched = old.references.join(gone, "id", "left_semi").select("key").distinct()
        anew = _counted(references.join(touched, "key", "left_semi"), index.shards)
        counts = checkpointed(old.counts.join(touched, "key", "left_anti").select(*old.counts.columns).unionByName(anew))
        lost = old.counts.join(counts, "key", "left_anti").select("shard", "key")
        filters = checkpointed(old.filters.groupBy("shard").cogroup(lost.groupBy("shard"))
                               .applyInPandas(forget, "shard int, cells binary"))
        return Segment(references, counts, filters)

    return replace(index, segments=tuple(without(x) for x in index.segments))


def _probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    found = np.zeros(len(rows), bool)
    if len(rows):
        for cells in filters["cells"]:
            found |= CuckooFilter(np.frombuffer(cells, np.uint16).reshape(-1, _SLOTS)).contains(_hashes(rows["key"]))
    return rows.assign(elsewhere=found)


def repeated_lines(index: LineIndex, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines in at least so many documents: key and last_id, the largest id that holds the line."""
    probed = []
    for k, own in enumerate(index.segments):
        rest = [x.filters for i, x in enumerate(index.segments) if i != k]
        counts = own.counts.withColumn("elsewhere", F.lit(False))
        if rest:
            filters = rest[0]
            for more in rest[1:]:
                filters = filters.union(more)
            counts = own.counts.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(_probe, counts.schema)
        probed.append(counts)
    every = probed[0]
    for more in probed[1:]:
        every = every.union(more)
    return (every.where(F.col("elsewhere") | (F.col("n_docs") >= least_documents))
            .groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))
            .where(F.col("n_docs") >= least_documents).select("key", "last_id"))


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (text, keys to drop, other columns) to (text, n_lines, n_dropped, other columns)."""
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, keys in zip(batch.column(0).cast(pa.large_binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text, lines = text or b"", (text or b"").count(b"\n") + 1
            totals.append(lines)
            if keys:
                keys = set(keys)
                left = [x for x in text.split(b"\n") if line_key(x) not in keys]
                text, lines = b"\n".join(left), len(left)
            texts.append(text)
            dropped.append(totals[-1] - lines)
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), *batch.columns[2:]],
            [f"c{i}" for i in range(batch.num_columns + 1)])


def drop_repeated_lines(docs: DataFrame, index: LineIndex, least_documents: int = LEAST_DOCUMENTS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines that at least so many documents share, except in the document with the largest id.

    ``index`` holds the documents. Lines are equal when they are the same without
    outer white space and with A-Z lowered; those under 20 characters always
    stay. Returns ``docs`` with the shortened texts, then n_lines (before) and
    n_dropped; columns of ``docs`` with these two names are replaced. A null text becomes empty and counts as one line. Rows without an
    id keep all lines; rows that repeat an id are one document.
    """
    repeated = repeated_lines(index, least_documents)
    references = index.segments[0].references
    for more in index.segments[1:]:
        references = references.union(more.references)
    drops = salted_join(references, repeated, "key").where("id != last_id").groupBy("id").agg(F.collect_list("key").alias("keys"))
    rest = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    named = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"),
                        *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(rest)])
    joined = named.join(drops, named["_id"] == drops["id"], "left").select("_text", "keys", *[f"_{i}" for i in range(len(rest))])
    types = ["string", "long", "long", *(docs.schema[c].dataType.simpleString() for c in rest)]
    out = joined.mapInArrow(_without, ", ".join(f"c{i} {t}" for i, t in enumerate(types)))
    names = dict(zip([text_col, "n_lines", "n_dropped", *rest], out.columns, strict=True))
    order = [c for c in docs.columns if c in (text_col, *rest)]
    return out.select(*[F.col(names[c]).alias(c) for c in (*order, "n_lines", "n_dropped")])
