"""Near-duplicate documents by similarity of their word shingles.

1. Each text becomes its set of distinct five-word shingles and a sketch of
   ``COORDINATES`` values. The sketch is filled in rounds: a round hashes every
   shingle to one coordinate and keeps the least value there; a text whose
   coordinates are all filled stops. After as many rounds as there are
   coordinates, every further round serves one coordinate alone, so none stays
   empty. Coordinates of two sketches agree as often as their sets overlap
   (share of the union), with concentration as for independent samples.
2. Texts with equal sets form one node. Neighbouring coordinates make a band;
   nodes that agree on a band meet in a bucket. The lower the threshold, the fewer
   coordinates a band has.
3. Buckets are compared in blocks of bounded size, with the full sets at hand.
   Each pair is looked at in the first band it shares only, and confirmed on the
   full sets unless its nodes are connected already. Only links of a spanning
   forest leave a block, never all pairs.
4. Connected components of the confirmed links are the groups.

A pair at the threshold misses all bands in one of 100,000 cases at most (at 0.75,
with 32 bands of four, in one of 190,000). A pair whose sketches agree on a share of
coordinates six standard deviations below the threshold isn't compared further.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.components import connected_components
from releaselab.llm.salting import salted_join
from releaselab.llm.storage import checkpointed
from releaselab.llm.words import mix, slices, word_hashes

WORDS = 5
COORDINATES = 128
#: Highest chance that a pair at the threshold shares no band.
MISSED = 1e-5
#: Most nodes and shingles of a bucket in one block, on average.
BLOCK_NODES, BLOCK_SHINGLES = 512, 1 << 21
_EMPTY = np.uint64((1 << 64) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the n + 1 bounds of the sets."""
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    chain = hashes.copy()
    short = np.repeat(np.minimum(counts, words), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    for i in range(1, words):
        more = np.flatnonzero((short > i) & (left > i))
        chain[more] = mix(chain[more] * _STEP + hashes[more + i])
    whole = left >= short
    owner, chain = np.repeat(np.arange(len(counts)), counts)[whole], chain[whole]
    order = np.lexsort((chain, owner))
    owner, chain = owner[order], chain[order]
    new = np.ones(len(chain), bool)
    new[1:] = (chain[1:] != chain[:-1]) | (owner[1:] != owner[:-1])
    return chain[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def sketches(values: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` 32-bit values per set; ``coordinates`` is a power of two."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    out = np.full(n * coordinates, _EMPTY)
    for turn in range(2 * coordinates):
        if not len(values):
            break
        placed = mix(values + np.uint64((turn + 1) * int(_STEP) % (1 << 64)))
        place = (placed & np.uint64(coordinates - 1)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(out, owner * coordinates + place, np.uint64(turn) << np.uint64(55) | placed >> np.uint64(9))
        still = (out.reshape(n, -1) == _EMPTY).any(1)[owner]
        owner, values = owner[still], values[still]
    return mix(out).astype(np.uint32).reshape(n, coordinates)


def band_size(threshold: float, coordinates: int = COORDINATES) -> int:
    """Coordinates in a band: the largest power of two that keeps the chance of a missed pair."""
    size = coordinates
    while (1 - threshold ** size) ** (coordinates // size) > MISSED:
        if size == 1:
            raise ValueError(f"{coordinates} coordinates are too few for a threshold of {threshold}")
        size //= 2
    return size


def _band_keys(sketch: np.ndarray, size: int) -> np.ndarray:
    bands = sketch.reshape(len(sketch), -1, size).astype(np.uint64)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * _STEP
    for i in range(size):
        keys = mix(keys + bands[:, :, i] + _STEP)
    return keys


def _signatures(band: int, with_sets: bool):
    """Arrow batches of (id, text) to nodes: bands of every text, or sketches and sets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                values, bounds = shingle_sets(part.column(1))
                sizes = np.diff(bounds)
                sketch = sketches(values, bounds)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values))])
                node = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                node = pa.array(node, mask=sizes == 0)
                if with_sets:
                    yield pa.RecordBatch.from_arrays([
                        node,
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                        pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
                    ], ["node", "sketch", "shingles"])
                else:
                    keys = _band_keys(sketch, band)
                    bands = pa.ListArray.from_arrays(
                        np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.view(np.int64).ravel())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(sizes), node, bands], ["id", "n_shingles", "node", "bands"])
    return run


def _links(threshold: float):
    """Rows of blocks, together by (bucket, low, high), to links of a spanning forest per block."""
    size = band_size(threshold)
    least_agreement = threshold - 6 * (threshold * (1 - threshold) / COORDINATES) ** 0.5

    def block(band: int, low: int, high: int, rows: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes = [r[0] for r in rows]
        side = np.array([r[1] for r in rows])
        sketch = np.frombuffer(b"".join(r[2] for r in rows), np.uint32).reshape(len(rows), -1)
        sets = [np.frombuffer(r[3], np.uint64) for r in rows]
        pairs = []
        for i in range(len(rows) - 1):
            others = np.arange(i + 1, len(rows))
            if low != high:
                others = others[side[i + 1:] != side[i]]
            same = sketch[others] == sketch[i]
            agreed = same.mean(1)
            others, same, agreed = (x[agreed >= least_agreement] for x in (others, same, agreed))
            if len(others):
                first = same.reshape(len(others), -1, size).all(2).argmax(1)
                pairs += [(-a, i, j) for a, j, f in zip(agreed, others, first, strict=True) if f == band]
        root = list(range(len(rows)))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for _, i, j in sorted(pairs):
            a, b = top(i), top(j)
            if a == b or nodes[i] == nodes[j]:
                continue
            small, large = sorted((sets[i], sets[j]), key=len)
            if len(small) < threshold * len(large):
                continue
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            if 100 * common >= round(100 * threshold) * (len(small) + len(large) - common):
                root[b] = a
                yield nodes[i], nodes[j]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def done() -> Iterator[pa.RecordBatch]:
            if found := list(block(*key[1:], rows)) if len(rows) > 1 else []:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

        for batch in batches:
            for bucket, band, low, high, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (bucket, band, low, high) != key:
                    yield from done()
                    key, rows = (bucket, band, low, high), []
                rows.append(row)
        yield from done()
    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``threshold`` of their union or more.

    Returns one row per document: ``id_col``, n_shingles, component_id (the
    smallest id that links reach) and kept (its own id is the component's). Texts
    of under five words are one shingle. Null texts and texts without words have
    no shingles and link with nothing.
    Repeated rows are copies of each other; a null id is never a component's id
    unless all ids of the component are null. Other columns of ``docs`` are ignored.
    """
    band = band_size(threshold)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = checkpointed(texts.mapInArrow(
        _signatures(band, False), f"id {id_type}, n_shingles long, node long, bands array<long>"))

    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("n_shingles").alias("n"), F.first("bands").alias("bands"))
    places = nodes.select("node", "id", "n", F.posexplode("bands").alias("band", "bucket"))
    # Buckets with the same nodes are the same comparisons: the first band's stays.
    buckets = (places.groupBy("bucket", "band")
               .agg(F.count("*").alias("size"), F.sum("n").alias("shingles"),
                    F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("least"))
               .where("size > 1")
               .groupBy("size", "shingles", "members", "least")
               .agg(F.min_by(F.struct("bucket", "band"), "band").alias("b"))
               .select("b.*", F.ceil(F.greatest(F.col("size") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES))
                       .cast("int").alias("blocks")))
    met = checkpointed(places.join(buckets, ["bucket", "band"]).select("bucket", "band", "blocks", "node", "id"))

    sets = (texts.join(met.select("id").distinct(), texts["id"].eqNullSafe(met["id"]), "left_semi")
            .mapInArrow(_signatures(band, True), "node long, sketch binary, shingles binary")
            .dropDuplicates(["node"]))
    own = F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")).cast("int")
    blocks = (met.select("bucket", "band", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .join(sets, "node")
              .select("bucket", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "node", "own", "sketch", "shingles"))
    links = (blocks.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "band", "low", "high")
             .mapInArrow(_links(threshold), "a long, b long"))
    groups = connected_components(links)

    # The smallest id of each component, then of each node.
    labels = (nodes.select("node", "id").join(groups, "node", "left")
              .select("node", "id", F.coalesce("component", "node").alias("component")))
    least = labels.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = salted_join(labels, least, "component").select("node", "component_id")
    found = salted_join(signed.select("id", "n_shingles", "node"), labels, "node", "left")
    component_id = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
                        F.col("id").eqNullSafe(component_id).alias("kept"))
