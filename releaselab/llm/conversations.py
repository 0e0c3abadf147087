"""Cheapest repair of conversations whose turns are damaged.

A repaired conversation has at most one system turn, at its start, and then pairs of
user and assistant turns. The cheapest edits come from a Viterbi search over the role
of the last turn kept. Its survivors share a tree of edits. Once all of them descend
from one node, the edits up to there are settled and leave memory, so a task holds the
undecided end of one conversation only. Equally cheap survivors are compared by all of
their undecided edits.

Turns are sorted into ranges that may end anywhere in a conversation, so a very long
one is spread over many tasks. A range's first and last conversation can go on in its
neighbours. These pieces are solved for each role that can come before them and
chained afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.salting import salted_join
from releaselab.llm.storage import checkpointed

SPACES = " \t\n\v\f\r"
#: Costs of the edits Keep, Rerole, Delete and Insert, and of a truncated turn that stays.
COSTS, TRUNCATED = {"K": 0, "R": 3, "D": 4, "I": 3}, 3
#: Pairs of neighbouring role initials that are in order.
LEGAL = ("su", "ua", "au")
#: The initial of the turn that has to follow each one, "" being the start; s can also follow the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: MIMIC[i][j]: a survivor at j can copy whatever one at i does later, for at most this much more. It then beats all that cost more.
MIMIC = {"": {"s": 6, "u": 7, "a": 4}, "s": {"": 0, "u": 3, "a": 0}, "u": {"": 3, "s": 3, "a": 3}, "a": {"": 0, "s": 6, "u": 3}}
#: Inserts that complete a conversation that ends at each initial.
ENDINGS = {"": "", "s": "II", "u": "I", "a": ""}
#: Turns after which settled edits are looked for, and bytes of repaired text in a row.
EVERY, TEXT = 32, 1 << 20


def _moves(initial: str, truncated: bool) -> list[tuple[str, str, int, str]]:
    """Cheapest ways past one turn: (initial before, initial after, cost, edits), inserts first."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for start in NEXT:
        at = start
        for inserts in range(4):
            kept = initial == NEXT[at] or (initial, at) == ("s", "")
            for edit, end in (("D", at), ("R", NEXT[at]), *((("K", initial),) if kept else ())):
                way = inserts * COSTS["I"] + COSTS[edit] + (TRUNCATED if truncated and edit != "D" else 0), "I" * inserts + edit
                best[start, end] = min(way, best.get((start, end), way))
            at = NEXT[at]
    return [(start, end, *way) for (start, end), way in best.items()]


MOVES = {(initial, truncated): _moves(initial, truncated) for initial in ("s", "u", "a", "") for truncated in (False, True)}


class Node:
    """Edits after those of ``parent``, with the number of nodes and survivors that build on it."""

    __slots__ = ("edits", "parent", "uses")

    def __init__(self, parent: Node | None, edits: str) -> None:
        self.parent, self.edits, self.uses = parent, edits, 0
        if parent:
            parent.uses += 1


class Search:
    """Viterbi search over the turns after a turn with initial ``start``; ``settle`` receives edits once they are certain.

    Edits are letters. The deletion of a turn that has to go is a small d.
    """

    def __init__(self, start: str, settle: Callable[[str], None]) -> None:
        self.root, self.settle, self.turns = Node(None, ""), settle, 0
        self.root.uses = 1
        self.survivors = {start: (0, self.root)}

    def undecided(self, node: Node) -> str:
        """All edits of a survivor that aren't settled."""
        edits = []
        while node is not self.root:
            edits.append(node.edits)
            node = node.parent
        return "".join(reversed(edits))

    def _replace(self, found: dict[str, tuple[int, Node, str]]) -> None:
        before = self.survivors
        self.survivors = {end: (cost, Node(node, edits)) for end, (cost, node, edits) in found.items()}
        for _, node in self.survivors.values():
            node.uses += 1
        for _, node in before.values():
            node.uses -= 1
            while not node.uses and node is not self.root:
                node = node.parent
                node.uses -= 1
        self.turns += 1
        if self.turns % EVERY == 0:
            self._settled()

    def _settled(self) -> None:
        """Settle the edits that all survivors share."""
        if self.root.uses > 1:
            return
        path, node = [], next(iter(self.survivors.values()))[1]
        while node is not self.root:
            path.append(node)
            node = node.parent
        edits = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.parent = None
            edits.append(self.root.edits)
        self.settle("".join(edits))

    def delete(self, turns: int) -> None:
        """Go past turns that have to be deleted."""
        self._replace({end: (cost + turns * COSTS["D"], node, "d" * turns) for end, (cost, node) in self.survivors.items()})

    def turn(self, initial: str, truncated: bool) -> None:
        """Go past a turn that can stay."""
        found: dict[str, tuple[int, Node, str]] = {}
        for start, end, cost, edits in MOVES[initial if initial in ROLES or initial == "s" else "", truncated]:
            if start not in self.survivors:
                continue
            before, node = self.survivors[start]
            cost += before
            if (other := found.get(end)) is None or cost < other[0] or cost == other[0] and (
                    (self.undecided(node) + edits).upper() < (self.undecided(other[1]) + other[2]).upper()):
                found[end] = cost, node, edits
        costs = {end: cost for end, (cost, _, _) in found.items()}
        self._replace({end: way for end, way in found.items()
                       if not any(costs[other] + more < way[0] for other, more in MIMIC[end].items() if other in costs)})

    def ways(self) -> dict[str, tuple[int, str]]:
        """Cost and unsettled edits of each survivor."""
        return {end: (cost, self.undecided(node)) for end, (cost, node) in self.survivors.items()}


def completed(ways: dict[str, tuple[int, str]]) -> tuple[int, str, str]:
    """Cost, edits and last initial before the added ending, of the cheapest way to a complete conversation."""
    ends = [(cost + len(ENDINGS[end]) * COSTS["I"], edits + ENDINGS[end], end) for end, (cost, edits) in ways.items()]
    return min(ends, key=lambda way: (way[0], way[1].upper()))


class Writer:
    """Applies edits to turns in order and hands on the repaired lines, each after a line break."""

    def __init__(self, start: str, write: Callable[[bytes], None]) -> None:
        self.at, self.write, self.turns = start, write, deque()

    def edit(self, edits: str) -> None:
        for edit in edits:
            if edit == "d":
                continue
            role, text = ("", "") if edit == "I" else self.turns.popleft()
            if edit != "D":
                self.at = role[:1] if edit == "K" else NEXT[self.at]
                self.write(f"\n{role if edit == 'K' else ROLES[self.at]}:{text}".encode())


class _Piece:
    """The turns of a conversation in one range: counts, and searches from each initial in ``starts``."""

    def __init__(self, conversation: pa.Scalar, starts: Iterable[str]) -> None:
        self.conversation, self.edits = conversation, {start: [] for start in starts}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
        self.low = self.high = self.first = self.last = None
        self.hash, self.begun = hashlib.sha256(), False
        self.writer = Writer("", self._hashed) if len(self.edits) == 1 else None
        self.searches = {start: Search(start, self._keep(start)) for start in self.edits}

    def _hashed(self, line: bytes) -> None:
        self.hash.update(line if self.begun else line[1:])
        self.begun = True

    def _keep(self, start: str) -> Callable[[str], None]:
        def settle(edits: str) -> None:
            self.edits[start].append(edits)
            if self.writer:
                self.writer.edit(edits)
        return settle

    def add(self, turn: int | None, role: str, text: str, copies: int, fault: str) -> None:
        initial = role[:1]
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.counts["turns"] += 1
        if self.last is None:
            self.first = initial
        elif self.last + initial not in LEGAL:
            self.counts["illegal"] += 1
        self.counts["illegal"] += copies - 1
        self.last = initial
        if fault:
            self.counts[fault] += 1
        gone = copies - 1 if fault in ("", "truncated") else copies
        self.counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        if gone < copies:
            if self.writer:
                self.writer.turns.append((role, text))
            for search in self.searches.values():
                search.turn(initial, fault == "truncated")
        if gone:
            for search in self.searches.values():
                search.delete(gone)

    def result(self, part: int, whole: bool) -> dict:
        """The finished conversation, or the cheapest ways through this piece of it."""
        row = {"piece": part, "first": self.first, "last": self.last, "low": self.low, "high": self.high, **self.counts}
        if whole:
            cost, edits, _ = completed(self.searches[""].ways())
            self.writer.edit(edits)
            return row | {"cost": cost, "audit": ("".join(self.edits[""]) + edits).upper(), "repaired_sha256": self.hash.hexdigest()}
        return row | {"ways": [
            {"start": start, "end": end, "cost": cost, "edits": "".join(self.edits[start]) + edits}
            for start, search in self.searches.items() for end, (cost, edits) in search.ways().items()]}


_WAYS = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
_PIECE = [("piece", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("low", pa.int64()), ("high", pa.int64()),
          *[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "turns")],
          ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string()), ("ways", _WAYS)]
_PIECE_SQL = ("piece long, first string, last string, low long, high long, blank long, duplicate long, truncated long, illegal long, turns long, "
              "cost long, audit string, repaired_sha256 string, ways array<struct<start:string,end:string,cost:long,edits:string>>")
_FOUND = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns of a range to a row per conversation."""
    part, open_piece, first, done = TaskContext.get().partitionId(), None, True, []

    def rows() -> pa.RecordBatch:
        names = pa.array([name.as_py() for name, _ in done], done[0][0].type)
        fields = pa.RecordBatch.from_pylist([row for _, row in done], pa.schema(_PIECE))
        done.clear()
        return pa.RecordBatch.from_arrays([names, *fields.columns], ["conv_id", *fields.schema.names])

    for batch in batches:
        names = batch.column(0)
        for at, (name, *turn) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            if open_piece is None or name != open_piece.conversation.as_py():
                if open_piece:
                    done.append((open_piece.conversation, open_piece.result(part, not first)))
                    first = False
                open_piece = _Piece(names[at], NEXT if open_piece is None else [""])
            open_piece.add(*turn)
        if len(done) >= 1000:
            yield rows()
    if open_piece:
        done.append((open_piece.conversation, open_piece.result(part, False)))
        yield rows()


def _chained(pieces: pa.Table) -> pa.Table:
    """Pieces of one conversation, in any order, to the same rows with their places in the cheapest repair.

    The first row has the results of the whole conversation.
    """
    pieces = pieces.sort_by("piece")
    best: dict[str, tuple[int, str, tuple[str, ...]]] = {"": (0, "", ("",))}
    total, high, last = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0), None, None
    low = None
    for row in pieces.to_pylist():
        found: dict[str, tuple[int, str, tuple[str, ...]]] = {}
        for way in row["ways"]:
            if way["start"] in best:
                cost, edits, ends = best[way["start"]]
                new = cost + way["cost"], edits + way["edits"].upper(), (*ends, way["end"])
                found[way["end"]] = min(new, found.get(way["end"], new))
        best = found
        for count in total:
            total[count] += row[count]
        total["illegal"] += last is not None and last + row["first"] not in LEGAL
        total["turns"] -= high is not None and row["low"] == high
        last, high = row["last"], high if row["high"] is None else row["high"]
        low = row["low"] if low is None else low
    cost, audit, end = completed({end: way[:2] for end, way in best.items()})
    ends = best[end][2]
    gaps = 0 if low is None else high - low + 1 - total["turns"]
    whole = [gaps, *(total[c] for c in _FOUND[1:-1]), cost]
    count = len(pieces)
    return pa.table([pieces["conv_id"], pieces["piece"], pa.array(ends[:-1]), pa.array(ends[1:]), pa.array([""] * (count - 1) + [ENDINGS[end]]),
                     *(pa.array([x] + [None] * (count - 1), pa.int64()) for x in whole), pa.array([audit] + [None] * (count - 1), pa.string())],
                    names=["conv_id", "piece", "start", "end", "ending", *_FOUND, "audit"])


def _written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of pieces, each with the initials before and after its piece, to rows of repaired text."""
    name = search = writer = way = None
    lines: list[bytes] = []
    number = size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal number, size
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()], name.type), pa.array([way[0]], pa.int64()), pa.array([number], pa.int64()),
                                              pa.array([b"".join(lines)], pa.binary())], ["conv_id", "piece", "number", "lines"])
            lines.clear()
            number, size = number + 1, 0

    def ended() -> Iterator[pa.RecordBatch]:
        if search:
            writer.edit(search.ways()[way[2]][1] + way[3])
            yield from rows()

    for batch in batches:
        for at, (key, _, role, text, copies, fault, *where) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            if search is None or key != name.as_py():
                yield from ended()
                name, way = batch.column(0)[at], where
                writer = Writer(way[1], lines.append)
                search = Search(way[1], writer.edit)
            if fault in ("", "truncated"):
                writer.turns.append((role, text))
                search.turn(role[:1], fault == "truncated")
                copies -= 1
                size += len(text)
            if copies:
                search.delete(copies)
            if size > TEXT:
                yield from rows()
    yield from ended()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of repaired text to the hash of each conversation."""
    name = digest = None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([name.as_py()], name.type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        for key, lines in zip(batch.column(0), batch.column(3), strict=True):
            if digest is None or key.as_py() != name.as_py():
                if digest:
                    yield row()
                name, digest = key, hashlib.sha256(lines.as_py()[1:])
            else:
                digest.update(lines.as_py())
    if digest:
        yield row()


def _with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and first fault; null roles and texts become a space."""
    said = F.struct("conv_id", "role", "text")
    turns = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
             .withColumn("said", F.sha2(F.to_json(said), 256)))
    first = turns.groupBy("said").agg(F.min(F.struct("turn")).alias("first"))
    distinct = turns.groupBy("conv_id", "turn", "role", "text", "said").agg(F.count("*").alias("copies"))
    ending = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(ending == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return salted_join(distinct, first, "said").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text. Turns go by number, role and text,
    nulls first; null roles and texts count as a space. A turn's first fault
    counts: blank, duplicate (role and text were there before) or truncated (no
    ``.``, ``!`` or ``?`` at the end). Blank and duplicate turns have to go.
    Returns one row per conversation:

    - conv_id; a null one is a conversation of its own
    - gaps: missing numbers between the smallest and the largest turn
    - blank, duplicate, truncated: turns by fault
    - illegal: neighbouring turns whose roles are out of order
    - cost and audit: the edits in order, by initial (``COSTS``); of the cheapest ones, the first in ASCII order
    - repaired_sha256: hash of the lines ``role:text`` of the repaired conversation

    Ids in ``conversations`` that have no turns get zeros and an empty audit. Other
    columns of both tables are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranges = checkpointed(_with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order))
    kind = ranges.schema["conv_id"].dataType.simpleString()
    solved = checkpointed(ranges.mapInArrow(_solved, f"conv_id {kind}, {_PIECE_SQL}"))
    gaps = F.when(F.col("low").isNull(), 0).otherwise(F.col("high") - F.col("low") + 1 - F.col("turns")).cast("long")
    out = solved.where("ways is null").select("conv_id", gaps.alias("gaps"), *_FOUND[1:], "audit", "repaired_sha256")

    # Two conversations a range at most are in pieces, so ``places`` is small enough for every executor.
    numbers = ", ".join(f"{c} long" for c in _FOUND)
    chained = checkpointed(solved.where("ways is not null").groupBy("conv_id").applyInArrow(
        _chained, f"conv_id {kind}, piece long, start string, end string, ending string, {numbers}, audit string"))
    places = chained.select(F.col("conv_id").alias("name"), F.col("piece").alias("part"), "start", "end", "ending")
    lines = (ranges.withColumn("piece", F.spark_partition_id().cast("long"))
             .join(F.broadcast(places), (F.col("piece") == F.col("part")) & F.col("conv_id").eqNullSafe(F.col("name")))
             .select(*order, "copies", "fault", "piece", "start", "end", "ending")
             .mapInArrow(_written, f"conv_id {kind}, piece long, number long, lines binary"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "number")
               .mapInArrow(_digests, f"name {kind}, repaired_sha256 string"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    split = (chained.where("audit is not null").join(digests, F.col("conv_id").eqNullSafe(F.col("name")), "left")
             .select("conv_id", *_FOUND, "audit", F.coalesce("repaired_sha256", none).alias("repaired_sha256")))
    out = out.union(split)
    if conversations is None:
        return out
    ids = conversations.select(F.col("conv_id").alias("name")).distinct()
    return (ids.join(out, F.col("conv_id").eqNullSafe(F.col("name")), "left")
            .select(F.col("name").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _FOUND],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", none).alias("repaired_sha256")))
