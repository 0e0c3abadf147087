"""Clusters of integer vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    |x - c| >= | |x - p| |c - q| - |x - q| |c - p| | / |p - q|.

Pivots are fixed, so the distances of all vectors to them are computed once and
stored with the vectors. In each round a vector is compared in full with the centroid
of the lowest bound, and then with those whose bounds, rounded down, don't exceed that
distance. All results are those of full comparisons, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.storage import checkpointed
from releaselab.llm.sums import array_sum

#: Vectors that serve as pivots; all pairs of them give bounds.
PIVOTS = 5
#: Components end below this, so that squared distances of up to 2^13 components fit a long.
LARGEST = 1 << 24
#: Relative error that rounding can add to a bound: far more than the few units in the last place that it does.
ROUNDING = 2.0 ** -44
#: Vectors of a numpy step.
ROWS = 8192


def squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to its other one."""
    gaps = vectors - others
    return np.einsum("ij,ij->i", gaps, gaps)


class Bounds:
    """Lower bounds for distances to centroids, from distances to pivots."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray) -> None:
        self.pairs = [(p, q, d) for p, q in combinations(range(len(pivots)), 2) if (d := float(np.sqrt(squared(pivots[p:p + 1], pivots[q:q + 1])[0])))]
        self.centroids = np.array([np.sqrt(squared(pivots, np.broadcast_to(c, pivots.shape)).astype(float)) for c in centroids]).T

    def below(self, distances: np.ndarray) -> np.ndarray:
        """A bound for each vector, by its ``distances`` to the pivots, and each centroid; never above the true distance."""
        best = np.zeros((len(distances), self.centroids.shape[1]))
        for p, q, apart in self.pairs:
            one = distances[:, p, None] * self.centroids[q]
            two = distances[:, q, None] * self.centroids[p]
            np.maximum(best, (np.abs(one - two) - ROUNDING * (one + two)) / apart * (1 - ROUNDING), out=best)
        return best


def nearest(vectors: np.ndarray, distances: np.ndarray, centroids: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on ties, and how many distances were computed."""
    below = bounds.below(distances)
    cluster = below.argmin(1)
    best = squared(vectors, centroids[cluster])
    below[np.arange(len(vectors)), cluster] = np.inf
    compared = len(vectors)
    for c in range(len(centroids)):
        open_rows = np.flatnonzero(below[:, c] <= np.sqrt(best.astype(float)) * (1 + ROUNDING))
        found = squared(vectors[open_rows], centroids[c])
        better = (found < best[open_rows]) | ((found == best[open_rows]) & (c < cluster[open_rows]))
        rows = open_rows[better]
        best[rows], cluster[rows] = found[better], c
        compared += len(open_rows)
    return cluster, best, compared


def _parts(batches: Iterable[pa.RecordBatch], width: int, pivots: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, vectors and pivot distances of stored rows, ``ROWS`` at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            ids, vectors, distances = (c.slice(low, ROWS) for c in batch.columns)
            yield ids, vectors.flatten().to_numpy().reshape(-1, width), distances.flatten().to_numpy().reshape(-1, pivots)


def _measured(pivots: np.ndarray):
    """(id, vector) to (id, vector, distances to the pivots)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.columns
            vectors = lists.flatten().to_numpy().reshape(-1, pivots.shape[1])
            distances = np.stack([np.sqrt(squared(vectors, np.broadcast_to(p, vectors.shape)).astype(float)) for p in pivots], 1)
            bounds = pa.array(np.arange(0, distances.size + 1, len(pivots)), pa.int32())
            yield pa.RecordBatch.from_arrays([ids, lists, pa.ListArray.from_arrays(bounds, distances.ravel())], ["id", "vector", "distances"])
    return run


def _totals(pivots: np.ndarray, centroids: np.ndarray):
    """Stored rows of a task to one array: per centroid its vectors' number, their distances' sum and the sum of each component."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, out = Bounds(pivots, centroids), np.zeros((len(centroids), 2 + centroids.shape[1]), np.int64)
        for _, vectors, distances in _parts(batches, centroids.shape[1], len(pivots)):
            cluster, best, _ = nearest(vectors, distances, centroids, bounds)
            for c in np.unique(cluster):
                own = cluster == c
                out[c] += np.r_[own.sum(), best[own].sum(), vectors[own].sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["values"])
    return run


def _assigned(pivots: np.ndarray, centroids: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(pivots, centroids)
        for ids, vectors, distances in _parts(batches, centroids.shape[1], len(pivots)):
            cluster, best, _ = nearest(vectors, distances, centroids, bounds)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(best)], ["id", "cluster", "distance"])
    return run


def whole_components(vectors: DataFrame, width: int, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """(id, vector) with each component times ``scale``, rounded down, of the vectors with ``width`` finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(vector_col) == width) & finite)
    return kept.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def cluster(items: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Assign integer vectors (id, vector), all of one length, to the nearest of ``k`` centroids.

    The centroids start as the vectors whose ids, after ``seed`` and a colon, have
    the smallest SHA-256. ``rounds`` times, each non-empty one moves to the mean of
    its vectors, rounded down. Returns one row per vector: id, cluster, distance
    (squared), cluster_inertia and inertia (sums of distances) and centroid_sha256
    (of the centroid's components, joined by commas). Fewer than ``k`` vectors give
    as many centroids, and none give no rows. Rows that repeat an id or a vector
    count each. Components of 2^24 and more are refused: their distances may not
    fit a long.
    """
    inside = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    items = items.select("id", F.when(inside, F.col("vector")).otherwise(
        F.raise_error(F.lit(f"a component of {LARGEST} or more")).cast("array<long>")).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [r["vector"] for r in items.orderBy(order, "vector").limit(max(k, PIVOTS)).collect()]
    kind = items.schema["id"].dataType.simpleString()
    if not first:
        return items.sparkSession.createDataFrame(
            [], f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centres = np.array(first[:k], np.int64)
    pivots = np.array(first[:PIVOTS], np.int64)
    stored = checkpointed(items.mapInArrow(_measured(pivots), f"id {kind}, vector array<long>, distances array<double>"))

    for turn in range(rounds + 1):
        totals = array_sum(stored.mapInArrow(_totals(pivots, centres), "values binary"), np.int64).reshape(len(centres), -1)
        if turn < rounds:
            filled = totals[:, 0] > 0
            centres[filled] = totals[filled, 2:] // totals[filled, :1]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    numbers = [(c, int(n), int(totals[:, 1].sum()), name) for c, (n, name) in enumerate(zip(totals[:, 1], names, strict=True))]
    about = items.sparkSession.createDataFrame(numbers, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = stored.mapInArrow(_assigned(pivots, centres), f"id {kind}, cluster int, distance long")
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
