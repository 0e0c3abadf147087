"""Token counts against the tokeniser on whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from releaselab.llm import token_counts

NASTY = ["it's", "we'll've", "''s", "<|endoftext|>", "<|startoftext|>x<|end", "of", "text|>", "é́", "한", "漢字仮名、交じり。", "1234",
         "İstanbul", "ΟΔΟΣ", "🙂🏽", "́", "a b", " ", "...", "\x1c", "\x85", "<|", "|>", "don't!?", "ＡＢ", "‍", "\x00"]


def texts():
    pick = random.Random(3)
    for gap in (" ", "", "\n", " \t "):
        for size in (3, 40, 700):
            yield gap.join(pick.choices(NASTY, k=size))
    yield "漢字" * 1500 + "。" + "仮名" * 700
    yield "ab" * 3000
    yield "<|endoftext|>" * 400
    yield "x" * 900 + "́" * 900 + " end"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(("huge", "chunk", "overlap"), [(1 << 16, 1 << 15, 256), (200, 150, 40)])
def test_equals_the_tokeniser(spark, make_docs, odd_texts, name, huge, chunk, overlap):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    rows = [*odd_texts, *texts()]
    got = token_counts.count_tokens(make_docs(rows).withColumn("digest", token_counts.F.lit(1)), 30, file, huge, chunk, overlap).collect()
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False)), n > 30) for i, t in enumerate(rows)]
    assert sorted(map(tuple, got)) == expected


def test_repeated_and_missing_ids(make_docs):
    long = "one two " * 20_000
    got = token_counts.count_tokens(make_docs([(1, long), (1, long), (None, long), (None, None), (2, "one")])).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(0, 0, False), (3, 1, False), *[(160_000, 40_000, True)] * 3]
    assert token_counts.count_tokens(make_docs([])).collect() == []
