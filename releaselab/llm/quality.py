"""Text quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's context vector is the sum of
the index vectors of its neighbours over the whole corpus, so words used alike get
similar vectors. Words share ``WORDS`` rows by hash, which bounds the tables.
A document is the mean of its words' index and context vectors, with the lengths
of these means: they grow when a text repeats itself. A network of two layers,
trained on labelled documents, turns that into a probability, and a temperature
fitted on labels set aside calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.sums import array_sum
from releaselab.llm.words import MARKS_APART, slices, word_hashes

WORDS, SIZE, NONZERO = 1 << 13, 32, 4
#: Neighbours on either side that count as context.
REACH = 2
#: Most labelled documents, about, that the network learns from.
LABELLED = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 256, 3e-3
_CHUNK = 1 << 18


def index_vectors() -> np.ndarray:
    """The fixed random index vector of each word row: a few entries of 1 or -1."""
    pick = np.random.default_rng(11)
    out = np.zeros((WORDS, SIZE), np.int32)
    places = pick.permuted(np.tile(np.arange(SIZE), (WORDS, 1)), axis=1)[:, :NONZERO]
    out[np.arange(WORDS)[:, None], places] = pick.choice([-1, 1], (WORDS, NONZERO))
    return out


def _rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts, lower=False, kinds=MARKS_APART)
    return (hashes & np.uint64(WORDS - 1)).astype(np.int64), bounds


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum of context vectors per task."""
    index, total, seen = index_vectors(), np.zeros((WORDS, SIZE), np.int64), False
    for batch in batches:
        for part in slices(batch, 0):
            words, bounds = _rows(part.column(0))
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for step in range(1, REACH + 1):
                same = owner[step:] == owner[:-step]
                pairs, counts = np.unique(words[:-step][same] * WORDS + words[step:][same], return_counts=True)
                for a, b in ((pairs // WORDS, pairs % WORDS), (pairs % WORDS, pairs // WORDS)):
                    for d in range(SIZE):
                        total[:, d] += np.bincount(a, counts * index[b, d], WORDS).astype(np.int64)
            seen = True
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["values"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Index and context vector of each word row, learned from all rows of the one text column."""
    index = index_vectors()
    total = array_sum(texts.mapInArrow(_contexts, "values binary"), np.int64)
    context = np.zeros((WORDS, SIZE)) if total is None else total.reshape(WORDS, SIZE).astype(float)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9) / np.sqrt(NONZERO)
    return np.hstack([index, context]).astype(np.float32)


def document_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: mean word vector, its lengths by half, and the log of the word count."""
    words, bounds = _rows(texts)
    out = np.zeros((len(texts), vectors.shape[1] + 3), np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for low in range(0, len(words), _CHUNK):
        own = owner[low:low + _CHUNK]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        out[own[starts], :-3] += np.add.reduceat(vectors[words[low:low + _CHUNK]], starts)
    counts = np.diff(bounds)
    out[:, :-3] /= np.maximum(counts, 1)[:, None]
    out[:, -3] = np.linalg.norm(out[:, :SIZE], axis=1)
    out[:, -2] = np.linalg.norm(out[:, SIZE:-3], axis=1)
    out[:, -1] = np.log1p(counts)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and network weights, under 3 MB in all."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        x = (document_features(texts, self.vectors) - self.centre) / self.spread
        return _sigmoid(_forward(x, self.layers)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x.astype(np.float64)))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train(x: np.ndarray, y: np.ndarray) -> tuple[tuple[np.ndarray, ...], float]:
    """Network and temperature from features and 0/1 labels; every fifth row only sets the temperature."""
    pick = np.random.default_rng(5)
    aside = np.arange(len(y)) % 5 == 4
    rows = np.flatnonzero(~aside)
    share = (y[rows].sum() + 0.5) / (len(rows) + 1)
    layers = [pick.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
    means, squares, turn = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for epoch in range(EPOCHS):
        pick.shuffle(rows)
        for low in range(0, len(rows), BATCH):
            own = rows[low:low + BATCH]
            hidden, logits = _forward(x[own], tuple(layers))
            d = (_sigmoid(logits) - y[own]) / len(own)
            back = d[:, None] * layers[2] * (1 - hidden ** 2)
            slopes = [x[own].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ d + 1e-4 * layers[2], np.array([d.sum()])]
            turn += 1
            for w, g, m, s in zip(layers, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (1 - epoch / EPOCHS) * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.999 ** turn)) + 1e-8)
    temperature = 1.0
    if aside.any():
        logits = _forward(x[aside], tuple(layers))[1]
        temperature = min(np.geomspace(0.5, 8, 60), key=lambda t: _loss(logits / t, y[aside]))
    return tuple(layers), float(temperature)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn word vectors from all texts, and quality from ``labels`` (``id_col``, ``label_col`` 0 or 1).

    About ``LABELLED`` labelled documents are used at most, chosen by a hash of their id.
    Labels that are null, or of ids that ``docs`` lacks, don't count; of repeated
    labels the largest does. Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vectors = word_vectors(texts.select("text"))
    held = spark.sparkContext.broadcast(vectors)

    def featured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = document_features(part.column(1), held.value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])

    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")))
    share = LABELLED / max(LABELLED, chosen.count())
    chosen = chosen.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sorted(texts.join(F.broadcast(chosen), "id").select("label", "text")  # about LABELLED rows at most
                  .mapInArrow(featured, "label int, features binary").collect(), key=lambda r: (r.features, r.label))
    x = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(len(rows), vectors.shape[1] + 3).astype(float)
    y = np.array([r.label for r in rows], float)
    order = np.random.default_rng(0).permutation(len(rows))
    x, y = x[order], y[order]
    if not len(y):
        x, y = np.zeros((2, vectors.shape[1] + 3)), np.array([0.0, 1.0])
    centre, spread = x.mean(0), x.std(0) + 1e-3
    layers, temperature = train((x - centre) / spread, y)
    if not len(rows):
        layers = tuple(np.zeros_like(w) for w in layers)
    return QualityModel(vectors, centre, spread, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with a probability of good quality for each whole text; null texts score as empty ones.

    A column of ``docs`` named like ``score_col`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != score_col]
    at = names.index(text_col)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(held.value.score(part.column(at)), pa.float64())],
                                                 [*(f"c{i}" for i in range(len(names))), "score"])

    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    out = plain.mapInArrow(scored, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema) + ", score double")
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], F.col("score").alias(score_col))
