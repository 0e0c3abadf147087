"""Word hashes and shingle sets against splitting each text."""

from __future__ import annotations

import pyarrow as pa
import pytest

from releaselab.llm import words


@pytest.mark.parametrize("block", [3, 50, 1 << 21])
def test_equal_words_have_equal_hashes(monkeypatch, odd_texts, block):
    monkeypatch.setattr(words, "BLOCK", block)
    texts = [t if t is None else t[:2000] for t in odd_texts] + ["Ab\x0bcD\x1cé", "ab cd", "\tlead", "trail "]
    hashes, bounds = words.word_hashes(pa.array(texts, pa.string()))
    split = [(t or "").encode().lower().split() for t in texts]
    assert [b - a for a, b in zip(bounds, bounds[1:], strict=False)] == [len(x) for x in split]
    flat = [w for x in split for w in x]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))


def test_marks_are_words_of_their_own():
    _, bounds = words.word_hashes(pa.array(["The*** end.", "a|b", None]), kinds=words.MARKS_APART)
    assert bounds.tolist() == [0, 4, 7, 7]


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"i": list(range(6)), "t": ["a" * 9, None, "b" * 50, "", "c", "d" * 9]})
    parts = list(words.slices(batch, "t", 10))
    assert [x for p in parts for x in p.column("i").to_pylist()] == list(range(6)) and len(parts) == 3
