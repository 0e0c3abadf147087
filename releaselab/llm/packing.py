"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and one rest. Rests
and short documents are packed in rounds: each task packs its share by best fit,
longest first. Sequences that are nearly full are done. The others go on as items
of the next round, in which each task gets the underfull sequences of several
tasks. Rounds end when all of them have met in one task, or when a round joins
under ``LEAST_GAIN`` of its items, because the lengths left don't fit together.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.storage import ROWS, checkpointed
from releaselab.llm.words import slices

END_OF_DOCUMENT = 2
#: What ends a text inside the vocabulary, and its id.
SPECIAL = {"<|endoftext|>": 50256}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Items of a task in a round, and how many tasks' underfull sequences meet in the next one.
ITEMS, MERGED = 50_000, 8
#: Tokens that a done sequence may leave free before the last round.
SLACK = 2
LEAST_GAIN = 0.005
PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens=SPECIAL)


def token_ids(texts: Iterable[str | None], ranks: bytes) -> Iterator[np.ndarray]:
    """Ids of each text as little-endian 32-bit numbers, ended by ``END_OF_DOCUMENT``."""
    encoding = _encoding(ranks)
    for text in texts:
        ids = encoding.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
        yield np.append(ids, END_OF_DOCUMENT).astype("<u4")


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary of 50,257 ids, from ``folder`` or that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def _pieces(ranks, length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                owner, out = [], []
                for row, ids in enumerate(token_ids(part.column(1).to_pylist(), ranks.value)):
                    cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                    owner += [row] * (len(cuts) - 1)
                    out += [(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                piece, *numbers = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                     *(pa.array(x, pa.int64()) for x in numbers)], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Pack items, longest first, each into the fullest sequence with room for it: the items of each sequence."""
    open_by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, packed = 0, []  # bit r of rooms: some sequence has r tokens free
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
            packed[at].append(item)
        else:
            room, at = length, len(packed)
            packed.append([item])
        if room > size:
            open_by_room[room - size].append(at)
            rooms |= 1 << room - size
    return packed


def _round(length: int, slack: int):
    """Items (length, members) of a task to sequences (length, members, done)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        sizes, members = table.column("size").to_numpy(), table.column("members").combine_chunks()
        packed = best_fit(sizes, length)
        order = np.concatenate(packed)
        counts = np.diff(members.offsets.to_numpy())
        ordered = members.take(pa.array(order))
        firsts = np.cumsum([0, *map(len, packed)])
        ends = np.concatenate([[0], np.cumsum(counts[order])])[firsts]
        totals = np.add.reduceat(sizes[order], firsts[:-1])
        for low in range(0, len(packed), 5000):
            high = min(low + 5000, len(packed))
            yield pa.RecordBatch.from_arrays(
                [pa.array(totals[low:high]), pa.ListArray.from_arrays(
                    pa.array(ends[low:high + 1] - ends[low], pa.int32()), ordered.flatten()[int(ends[low]):int(ends[high])]),
                 pa.array(totals[low:high] >= length - slack)], ["size", "members", "done"])
    return run


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences to a row per piece with its offset; a sequence has the number of its first item."""
    for batch in batches:
        members = batch.column(0)
        item, *fields = members.flatten().flatten()
        counts = np.diff(members.offsets.to_numpy())
        firsts = np.cumsum(counts) - counts
        lengths = fields[3].to_numpy()
        before = np.cumsum(lengths) - lengths
        yield pa.RecordBatch.from_arrays(
            [*fields, pa.array(np.repeat(item.to_numpy()[firsts], counts)), pa.array(before - np.repeat(before[firsts], counts))],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, length: int = 1024, tokenizer_dir: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all tokens of all documents in few sequences of at most ``length`` tokens.

    A document's tokens are its text's ids and ``END_OF_DOCUMENT``; a null text
    has the latter only. Only documents longer than ``length`` are cut: the first
    piece takes the rest, all others are full. Returns one row per piece:
    ``id_col``, piece, start and length in the document's tokens, ids_crc32,
    sequence_id and offset in the sequence. Repeated rows are packed each, and
    ids may be null. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fields = PIECE.format(id=texts.schema["doc_id"].dataType.simpleString())
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))
    pieces = checkpointed(texts.mapInArrow(_pieces(ranks, length), fields)
                          .withColumn("item", F.monotonically_increasing_id()))
    names = [c for c in pieces.columns if c != "item"]

    full = pieces.where(F.col("length") == length).select(*names, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    items = pieces.where(F.col("length") < length).select(
        F.col("length").alias("size"), F.array(F.struct("item", *names)).alias("members"))
    kind = f"size long, members {items.schema['members'].dataType.simpleString()}, done boolean"
    count, ready = items.count(), []
    tasks = max(1, -(-count // ITEMS))
    while count:
        last = tasks == 1
        dealt = items.repartition(tasks, F.xxhash64("members", F.lit(tasks)))
        packed = checkpointed(dealt.mapInArrow(_round(length, SLACK), kind), tasks * ROWS)
        after = packed.count()
        if last or after > (1 - LEAST_GAIN) * count:
            ready.append(packed)
            break
        ready.append(packed.where("done"))
        items = packed.where("not done").select("size", "members")
        count = items.count()
        tasks = max(-(-tasks // MERGED), -(-count // ITEMS))
    out = full
    for packed in ready:
        out = out.union(packed.select("members").mapInArrow(_spread, f"{fields}, sequence_id long, offset long"))
    return out.withColumnRenamed("doc_id", id_col)
