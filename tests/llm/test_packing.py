"""Packed pieces restore every document's tokens and fill sequences well."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from releaselab.llm import packing

NUMBERS = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected(tokenizer, text, length):
    ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    first = (len(ids) - 1) % length + 1
    cuts = [0, *range(first, len(ids) + 1, length)]
    return [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


@pytest.mark.parametrize(("length", "items"), [(64, 10), (1024, 50_000)])
def test_pieces_restore_the_tokens_without_gaps(make_docs, odd_texts, tokenizer, monkeypatch, length, items):
    monkeypatch.setattr(packing, "ITEMS", items)
    texts = [*odd_texts, "ends <|endoftext|> inside", "it's  1234 we'll\n\n ñandú 漢字 🙂"]
    got = packing.pack_documents(make_docs(texts), length).toPandas()
    for i, text in enumerate(texts):
        rows = got[got.doc_id == i].sort_values("piece")
        assert [tuple(r) for r in rows[["piece", "start", "length", "ids_crc32"]].itertuples(index=False)] == expected(tokenizer, text, length)
    for _, rows in got.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= length


@pytest.mark.parametrize(("items", "more"), [(50_000, 1.02), (300, 1.05)])
def test_rounds_fill_sequences(make_docs, monkeypatch, items, more):
    monkeypatch.setattr(packing, "ITEMS", items)
    texts = [" a" * n for n in np.random.default_rng(1).integers(1, 120, 900)]
    got = packing.pack_documents(make_docs(texts), 128).toPandas()
    assert got.sequence_id.nunique() <= more * got.length.sum() / 128 + 1


def test_best_fit_takes_the_fullest_sequence():
    assert packing.best_fit(np.array([3, 5, 4, 7]), 10) == [[3, 0], [1, 2]]


def test_empty_and_repeated_rows(make_docs):
    assert packing.pack_documents(make_docs([])).toPandas().columns.tolist() == ["doc_id", *NUMBERS]
    got = packing.pack_documents(make_docs([(1, "a b"), (1, "a b"), (None, None)])).toPandas()
    assert len(got) == 3 and got.sequence_id.nunique() == 1 and pd.isna(got.doc_id).sum() == 1
