"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the space and the control characters
0x09 to 0x0D, so splitting needs no decoding. Texts are hashed in blocks of a
few megabytes that end between words, which bounds the memory for texts of any
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time.
BLOCK = 1 << 21
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Kinds of bytes; a word is a run of one kind. WORDS has words only; MARKS_APART also cuts between letters and marks.
WORDS = np.ones(256, np.uint8)
WORDS[list(SPACES)] = 0
MARKS_APART = WORDS.copy()
MARKS_APART[[i for i in range(33, 127) if not chr(i).isalnum()]] = 2
_as_is = np.random.default_rng(7).integers(1, _MASK, 256, np.uint64)
_lowered = _as_is.copy()
_lowered[65:91] = _as_is[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = _FACTOR
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of words: (start of the block, bytes of all words, first byte of each word, byte after each word)."""
    low = 0
    while low < len(data):
        high = min(low + BLOCK, len(data))
        while high < len(data) and WORDS[data[high - 1]]:
            spaces = np.flatnonzero(WORDS[data[high:high + BLOCK]] == 0)
            high = high + int(spaces[0]) + 1 if len(spaces) else min(high + BLOCK, len(data))
        kind = np.zeros(high - low + 2, np.uint8)
        kind[1:-1] = kinds[data[low:high]]
        inside, change = kind > 0, kind[1:] != kind[:-1]
        edges = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high)] - low
        first = inside[1:] & change
        first[edges] = inside[1:][edges]
        after = inside[:-1] & change
        after[edges] = inside[:-1][edges]
        yield low, data[low:high][inside[1:-1]], np.flatnonzero(first), np.flatnonzero(after)
        low = high


def words_and_endings(texts: pa.Array, lower: bool = True, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the last two bytes of each as a number, and the n + 1 bounds of each text's words.

    ``lower`` treats A-Z as a-z in the hashes. A null text has no words.
    """
    data, offsets = text_bytes(texts)
    letters = _lowered if lower else _as_is
    hashes, endings, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    powers = np.zeros(0, np.uint64)
    for low, inside, first, after in word_spans(data, offsets, kinds):
        if not len(first):
            continue
        lengths = (after - first).astype(np.int32)
        if len(powers) < (longest := int(lengths.max())):
            powers = _powers(longest)
        ends = np.cumsum(lengths, dtype=np.int32)
        begins = ends - lengths
        sums = letters[inside]
        sums *= powers[np.arange(len(inside), dtype=np.int32) - np.repeat(begins, lengths)]
        hashes.append(mix(np.add.reduceat(sums, begins) + lengths.astype(np.uint64)))
        last = inside[ends - 1].astype(np.uint16)
        endings.append(last << np.uint16(8) | np.where(lengths > 1, inside[ends - 2], 0).astype(np.uint16))
        starts.append(first + low)
    return np.concatenate(hashes), np.concatenate(endings), np.searchsorted(np.concatenate(starts), offsets)


def word_hashes(texts: pa.Array, lower: bool = True, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 bounds of each text's words."""
    hashes, _, bounds = words_and_endings(texts, lower, kinds)
    return hashes, bounds


def slices(batch: pa.RecordBatch, column: int | str, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, low = np.cumsum(lengths), 0
    while low < batch.num_rows:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(low, high - low)
        low = high
