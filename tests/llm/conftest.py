"""Small rows for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts, or from (doc_id, text) pairs, over several partitions."""
    def make(rows, partitions=5):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        rows = [(i, t, "en", f"src{(i or 0) % 3}", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, short, repeated, non-ASCII and long texts, with copies of each other."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    prose = [" ".join(pick.choices(words, k=pick.randrange(1, 80))) for _ in range(40)]
    return [None, "", " ", "\n\n", "a", "A", "one two  three", "one two three ", "één twee drie   vier vijf zes",
            "x " * 5000, "y" * 30000, " ".join(pick.choices(words, k=20000)), *prose, *prose[:12], None, "", *[prose[0]] * 30]
