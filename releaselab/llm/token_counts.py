"""Token counts of whole documents, also of huge ones.

A huge document is cut into chunks that overlap their neighbours, and tasks share
its chunks. Each chunk is encoded with offsets. Neighbours are spliced at a place in
their overlap where both have a token boundary and where the tokeniser provably
starts anew (``STABLE``). Where an overlap holds no such place, its document is cut
again with wider chunks and overlaps, in the end as one chunk.

Other documents are cut at white space, where the tokeniser also starts anew, so
each distinct word is encoded once and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from releaselab.llm.salting import salted_join
from releaselab.llm.storage import checkpointed
from releaselab.llm.words import slices

TOKENIZER = "word_bpe_49k.json"
#: Bytes from which a document is cut into chunks; code points of a chunk, and by how many it reaches into each neighbour.
HUGE, CHUNK, OVERLAP = 1 << 16, 1 << 15, 256
#: By how much chunks and overlaps grow after a failed alignment.
WIDER = 8
#: Where pre-tokenisation by runs of letters, digits and marks ends a run whatever follows, and where no two characters compose:
#: before white space, and between a letter or digit and a mark.
STABLE = re.compile(r"(?<=[^\s])(?=[ \t\n\v\f\r])|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=[!-/:-@\[-`{-~、。，])")
#: A word with the white space before it.
WORD = re.compile(r"[ \t\n\v\f\r]*[^ \t\n\v\f\r]+|[ \t\n\v\f\r]+")
#: Words whose counts a worker remembers, and the code points of the longest.
REMEMBERED, LONGEST = 400_000, 60


@lru_cache(maxsize=2)
def _loaded(model: str) -> tuple[Tokenizer, int, dict[str, int]]:
    """The tokeniser, the length of its longest special string, and the counts of words seen so far."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0), {}


def count_words(text: str, model: str) -> int:
    """Tokens of a text, as the sum over its words."""
    tokenizer, _, known = _loaded(model)
    total = 0
    for word in WORD.findall(text):
        if (count := known.get(word)) is None:
            count = len(tokenizer.encode(word, add_special_tokens=False))
            if len(word) <= LONGEST:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[word] = count
        total += count
    return total


def _short(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_words(text.as_py() or "", model.value) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])
    return run


def _cut(chunk: int, overlap: int):
    """Texts to chunks (digest, number, last, low, text); ``low`` is the chunk's first code point in its text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                for digest, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    last = max(0, (len(text) - 1) // chunk)
                    for number in range(last + 1):
                        low = max(0, number * chunk - overlap)
                        high = len(text) if number == last else (number + 1) * chunk + overlap
                        yield pa.RecordBatch.from_pylist([{"digest": digest, "number": number, "last": number == last, "low": low,
                                                           "text": text[low:high]}], CUT)
    return run


CUT = pa.schema([("digest", pa.string()), ("number", pa.int64()), ("last", pa.bool_()), ("low", pa.int64()), ("text", pa.string())])
PLACES = pa.map_(pa.int64(), pa.int64())
COUNTED = pa.schema([("digest", pa.string()), ("number", pa.int64()), ("last", pa.bool_()), ("total", pa.int64()), ("head", PLACES), ("tail", PLACES)])


def boundaries(text: str, ends: list[int], starts: list[int], low: int, high: int) -> Iterator[tuple[int, int]]:
    """Stable places of a chunk from ``low`` to ``high`` that no token spans, with the number of tokens before each."""
    for found in STABLE.finditer(text, max(low, 0), min(high, len(text))):
        before = bisect_left(ends, found.start() + 1)
        if before == len(starts) or starts[before] >= found.start():
            yield found.start(), before


def _encoded(model, chunk: int, overlap: int):
    """Chunks to their token counts, and the counts before each stable boundary in the overlaps with both neighbours."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, margin, _ = _loaded(model.value)
        for batch in batches:
            for row in range(batch.num_rows):
                digest, number, last, low, text = (c[row].as_py() for c in batch.columns)
                offsets = tokenizer.encode(text, add_special_tokens=False).offsets
                starts, ends = [a for a, _ in offsets], [b for _, b in offsets]

                def shared(seam: int) -> list[tuple[int, int]]:
                    # A special string that begins or ends outside the overlap isn't whole in both chunks, so places near its ends don't count.
                    inside = boundaries(text, ends, starts, seam - overlap - low + margin, seam + overlap - low - margin)
                    return [(at + low, before) for at, before in inside]

                yield pa.RecordBatch.from_pylist([{
                    "digest": digest, "number": number, "last": last, "total": len(offsets),
                    "head": shared(number * chunk) if number else [], "tail": [] if last else shared((number + 1) * chunk)}], COUNTED)
    return run


def _spliced(texts: DataFrame, model, chunk: int, overlap: int) -> DataFrame:
    """Token counts by digest, null where two neighbours share no stable boundary."""
    cut = texts.mapInArrow(_cut(chunk, overlap), "digest string, number long, last boolean, low long, text string")
    counted = checkpointed(cut.dropDuplicates(["digest", "number"]).mapInArrow(
        _encoded(model, chunk, overlap),
        "digest string, number long, last boolean, total long, head map<long,long>, tail map<long,long>"))
    following = counted.select("digest", (F.col("number") - 1).alias("number"), F.col("head").alias("next_head"))
    place = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), F.lit(0))
    tokens = F.when(F.col("last"), F.col("total")).otherwise(F.try_element_at("tail", place) - F.try_element_at("next_head", place))
    return (counted.join(following, ["digest", "number"], "left").select("digest", tokens.alias("tokens"))
            .groupBy("digest").agg(F.when(F.count("*") == F.count("tokens"), F.sum("tokens")).alias("n_tokens")))


def count_tokens(docs: DataFrame, limit: int = 2048, tokenizer_file: str | None = None, huge: int = HUGE, chunk: int = CHUNK,
                 overlap: int = OVERLAP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every text, as the tokeniser counts them in the whole text without added tokens.

    Strings of special tokens inside texts count as the tokeniser's default has it.
    ``tokenizer_file`` is a ``tokenizers`` file that splits texts into runs of
    letters, digits and marks before it merges; by default ``TOKENIZER`` in the
    folder of TOKENIZER_DIR. Returns one row per row of ``docs``: ``id_col``,
    n_bytes, n_tokens and over_limit. Null texts count as empty; ids may be null or
    repeat. Copies of a huge text are encoded once. Other columns are ignored.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = [texts.where(F.col("n_bytes") < huge).mapInArrow(_short(model), f"id {kind}, n_bytes long, n_tokens long")]

    large = texts.where(F.col("n_bytes") >= huge).select("id", "n_bytes", F.sha2("text", 256).alias("digest"), "text")
    rows, left, done = large.drop("text"), large.select("digest", "text"), []
    while True:
        found = checkpointed(_spliced(left, model, chunk, overlap))
        done.append(found.where("n_tokens is not null"))
        failed = found.where("n_tokens is null").select("digest")
        if not failed.head(1):
            break
        left = large.select("digest", "text").join(failed, "digest", "left_semi")
        chunk, overlap = chunk * WIDER, overlap * WIDER
    counts.append(salted_join(rows, reduce(DataFrame.union, done), "digest").select("id", "n_bytes", "n_tokens"))
    return reduce(DataFrame.union, counts).select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
