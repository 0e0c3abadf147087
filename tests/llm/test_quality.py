"""Quality scores: word vectors and pooling against plain loops, and odd tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from releaselab.llm import quality
from releaselab.llm.words import MARKS_APART, word_hashes

TEXTS = [None, "", "  ", "one", "one two", "one two three two one", "a, b. c", "x " * 40, "One one ONE"]


def word_rows(text):
    return (word_hashes(pa.array([text], pa.string()), lower=False, kinds=MARKS_APART)[0] % quality.WORDS).astype(int).tolist()


def test_word_vectors_and_pooling_equal_plain_loops(spark):
    index, context = quality.index_vectors(), np.zeros((quality.WORDS, quality.SIZE))
    for text in TEXTS:
        words = word_rows(text)
        for i, word in enumerate(words):
            for j in range(max(0, i - quality.REACH), min(len(words), i + quality.REACH + 1)):
                if j != i:
                    context[word] += index[words[j]]
    lengths = np.sqrt((context ** 2).sum(1))
    context[lengths > 0] *= np.sqrt(quality.NONZERO) / lengths[lengths > 0, None]
    vectors = quality.word_vectors(spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(4))
    assert vectors == pytest.approx(np.hstack([index, context]), abs=1e-5)

    got = quality.document_features(pa.array(TEXTS), vectors)
    for text, row in zip(TEXTS, got, strict=True):
        words = word_rows(text)
        mean = np.mean([vectors[w] for w in words], 0) if words else np.zeros(2 * quality.SIZE)
        halves = [np.linalg.norm(mean[:quality.SIZE]), np.linalg.norm(mean[quality.SIZE:])]
        assert row == pytest.approx(np.r_[mean, halves, np.log1p(len(words))], abs=1e-4)


def test_learns_from_labels_and_keeps_columns(spark):
    pick = random.Random(2)
    good, bad = [f"good{i}" for i in range(30)], [f"bad{i}" for i in range(30)]
    rows = [(i, " ".join(pick.choices((bad, good)[i % 2], k=30)), i, 0.0) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, 0, 0.0), (1, rows[1][1], 0, 0.0)], "doc_id long, text string, label long, quality_score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None), (None, 1), (7, 1), (9999, 0)], "doc_id long, quality int")
    got = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(got) == 302 and got[0].asDict().keys() == set(docs.columns)
    assert all((r.quality_score > 0.5) == r.doc_id % 2 for r in got if (r.doc_id or 0) >= 200)
    assert len({r.quality_score for r in got if r.doc_id == 1}) == 1


def test_no_labels_and_no_documents(spark, make_docs):
    docs, none = make_docs(TEXTS), spark.createDataFrame([(None, 1), (999, 0), (1, None)], "doc_id long, quality int")
    for labels in (none, none.limit(0)):
        scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
        assert [r.quality_score for r in scores] == [0.5] * len(TEXTS)
    empty = make_docs([])
    assert quality.score_quality(empty, quality.fit_quality(empty, none)).count() == 0
