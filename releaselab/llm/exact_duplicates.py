"""Exact duplicates by content sort.

Spark samples splitters and deals the normalised texts to ranges, sorts each range
on disk where needed, and so places equal texts next to each other. One pass over
a range compares every text in full with the one before it. A range ends anywhere,
also within a group of copies, so a text that a third of all rows share is spread
over many tasks. The first and last group of a range may go on in the next range;
these two rows a range are merged and handed back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.storage import checkpointed

#: Code points of a text in the splitters; the hash decides between texts that begin alike.
HEAD = 24


def normalised(text: str) -> F.Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (id, text_sha256, text) to (id, text_sha256, keep_id, group_size, first, edge, part)."""
    part = TaskContext.get().partitionId()
    held: list[pa.Array] = []  # ids of the open run; its text and hash
    text = digest = None
    begun = 0

    def rows(ids: pa.Array, digests: pa.Array, sizes: np.ndarray, edge: bool) -> pa.RecordBatch:
        starts = np.cumsum(sizes) - sizes
        first = np.zeros(len(ids), bool)
        first[starts] = True
        return pa.RecordBatch.from_arrays(
            [ids, digests, ids.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)), pa.array(first),
             pa.array(np.full(len(ids), edge)), pa.array(np.full(len(ids), part, np.int32))],
            ["id", "text_sha256", "keep_id", "group_size", "first", "edge", "part"])

    def closed(edge: bool) -> Iterator[pa.RecordBatch]:
        if ids := [x for x in held if len(x)]:
            ids = pa.concat_arrays(ids)
            yield rows(ids, pa.array([digest] * len(ids), pa.string()), np.array([len(ids)]), edge)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, digests, texts = batch.columns
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = text is None or texts[0].as_py() != text
        cuts = np.flatnonzero(new)
        if len(cuts):
            held.append(ids[:cuts[0]])
            yield from closed(begun == 1)
            if len(cuts) > 1:
                low, high = int(cuts[0]), int(cuts[-1])
                sizes = np.diff(cuts)
                if not begun:  # the range's first run
                    yield rows(ids[low:low + int(sizes[0])], digests[low:low + int(sizes[0])], sizes[:1], True)
                    low, sizes = low + int(sizes[0]), sizes[1:]
                if len(sizes):
                    yield rows(ids[low:high], digests[low:high], sizes, False)
            begun += len(cuts)
            held, text, digest = [ids[int(cuts[-1]):]], texts[-1].as_py(), digests[-1].as_py()
        else:
            held.append(ids)
    yield from closed(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the amount of white space.

    Returns one row per document: ``id_col``, keep_id (the smallest id of the
    group), group_size, kept and text_sha256 (of the normalised text). Exactly one
    row of a group is kept, also where rows repeat an id. A null id is kept only
    if the whole group has none. Null texts count as empty ones and form one
    group. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    order = [F.substring("text", 1, HEAD), F.col("text_sha256"), F.col("id").asc_nulls_last()]
    ranges = (texts.select("id", F.sha2("text", 256).alias("text_sha256"), "text")
              .repartitionByRange(*order).sortWithinPartitions(*order))
    id_type = texts.schema["id"].dataType.simpleString()
    runs = checkpointed(ranges.mapInArrow(
        _runs, f"id {id_type}, text_sha256 string, keep_id {id_type}, group_size long, first boolean, edge boolean, part int"))

    # Two rows a range at most, so small enough for every executor.
    whole = (runs.where("edge and first").groupBy(F.col("text_sha256").alias("whole_text"))
             .agg(F.min("keep_id").alias("whole_id"), F.sum("group_size").alias("whole_size"), F.min("part").alias("whole_part")))
    edge = F.col("whole_size").isNotNull()
    return (runs.join(F.broadcast(whole), F.col("edge") & (F.col("text_sha256") == F.col("whole_text")), "left")
            .select(F.col("id").alias(id_col), F.when(edge, F.col("whole_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("whole_size", "group_size").alias("group_size"),
                    (F.col("first") & (~edge | (F.col("part") == F.col("whole_part")))).alias("kept"), "text_sha256"))
