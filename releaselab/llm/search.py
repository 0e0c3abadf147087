"""Exact top-k search by inner product of integer vectors.

Rows are dealt by id range to shards of bounded size, and shards fall into blocks.
Every query visits every shard. There it sums, per term, the most that any vector
of a block can add, and takes the blocks in the order of these sums. It scores a
block's vectors in full and stops at the first block that can't reach the k-th best
score so far. The best of all shards are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD, BLOCK = 8192, 256
_LONG = np.iinfo(np.int64)


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """A row per vector, with zeros for missing terms at its end."""
    bounds, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
    lengths = np.diff(bounds)
    width = int(lengths.max(initial=0)) if width is None else width
    at = np.arange(width)
    inside = at < lengths[:, None]
    out = np.zeros((len(vectors), width), np.int64)
    out[inside] = values[(bounds[:-1, None] + at)[inside]]
    return out


class Shard:
    """Vectors by id, with the largest and smallest value of each term in each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK)
        self.most, self.least = np.maximum.reduceat(self.vectors, starts), np.minimum.reduceat(self.vectors, starts)
        self.largest = max(1, int(np.abs(self.vectors.astype(float)).max(initial=0)))

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, vector id and score of up to k vectors for each query, none with the query's own id."""
        reach = self.largest * float(np.abs(queries.astype(float)).max(initial=0)) * max(1, queries.shape[1])
        kind = float if reach < 2 ** 52 else object  # object: whole numbers of any size
        queries, vectors = queries.astype(kind), self.vectors.astype(kind)
        bounds = np.maximum(queries, 0) @ self.most.astype(kind).T + np.minimum(queries, 0) @ self.least.astype(kind).T
        order = np.argsort(-bounds, axis=1, kind="stable")
        found = np.full((len(ids), k), -np.inf, kind)
        names = np.full((len(ids), k), _LONG.max)
        live = np.arange(len(ids))
        for turn in range(bounds.shape[1]):
            blocks = order[live, turn]
            going = bounds[live, blocks] >= found[live, -1]
            live, blocks = live[going], blocks[going]
            if not len(live):
                break
            for block in np.unique(blocks):
                own = live[blocks == block]
                rows = slice(block * BLOCK, (block + 1) * BLOCK)
                scores = queries[own] @ vectors[rows].T
                scores[ids[own][:, None] == self.ids[rows]] = -np.inf
                better = scores.max(1) >= found[own, -1]
                own = own[better]
                if len(own):
                    scores = np.hstack([found[own], scores[better]])
                    both = np.hstack([names[own], np.broadcast_to(self.ids[rows], (len(own), scores.shape[1] - k))])
                    top = np.lexsort((both, -scores), axis=1)[:, :k]
                    found[own], names[own] = np.take_along_axis(scores, top, 1), np.take_along_axis(both, top, 1)
        query, place = np.nonzero(found != -np.inf)
        scores = found[query, place]
        if kind is object:
            scores = np.array([min(max(x, _LONG.min), _LONG.max) for x in scores], np.int64)
        return query, names[query, place], scores.astype(np.int64)


def _search(k: int):
    """Rows (shard, is_query, id, vector), in this order, to the best of each query and shard."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shard = None, [], None
        for batch in batches:
            shards, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])])
            for low, high in zip(cuts, [*cuts[1:], len(shards)], strict=True):
                low, high = int(low), int(high)
                if shards[low] != number:
                    number, held, shard = shards[low], [], None
                part = pa.RecordBatch.from_arrays([batch.column(i).slice(low, high - low) for i in (2, 3)], ["id", "vector"])
                if not asks[low]:
                    held.append(part)
                    continue
                if held:
                    table = pa.Table.from_batches(held).combine_chunks()
                    shard, held = Shard(table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())), []
                if shard is None:
                    continue
                ids = part.column(0).to_numpy()
                lists = pa.concat_arrays([part.column(1)])
                query, found, scores = shard.best(ids, _matrix(lists.take(pa.array(np.arange(len(ids)))), shard.vectors.shape[1]), k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(scores)], ["query_id", "id", "score"])
    return run


def top_k(items: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query, none with the query's own id.

    Both tables have ``id`` (long) and ``vector`` (array of long). Ties go to the
    smaller id. Returns query_id, rank from 1, id and score; queries with fewer
    than k candidates get all of them. Rows with a null id, vector or component
    take no part, shorter vectors end in zeros, and a query id that repeats is
    asked once. Scores beyond 64 bits end at the largest or smallest long.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    items = usable(items)
    shards = max(1, -(-items.count() // SHARD))
    dealt = (items.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(shards, "id", "row")
             .select(F.spark_partition_id().alias("shard"), F.lit(False).alias("is_query"), "id", "vector"))
    last = dealt.agg(F.max("shard")).first()[0] or 0
    asked = (usable(queries).dropDuplicates(["id"])
             .select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"), F.lit(True).alias("is_query"), "id", "vector"))
    best = (dealt.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
            .mapInArrow(_search(k), "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vector) with each component times ``scale``, rounded down; null where a component isn't finite or fits no long."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).try_cast("long"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < 2.0 ** 62 / scale))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.when(finite, whole).alias("vector"))
