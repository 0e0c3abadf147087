"""Conversation repair against a plain search from the end. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from releaselab.llm import conversations as repair

SPACES = " \t\n\v\f\r"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of the turns of one conversation."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACES)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]

    @lru_cache(maxsize=None)
    def best(i, at, inserts=0):
        """Cost, audit and lines from turn i on, after a turn with initial ``at``."""
        ways = [(0, "", ())] if i == len(turns) and at in ("", "a") else []

        def way(edit, cost, to, line=None):
            rest = best(i + (edit != "I"), to, inserts + 1 if edit == "I" else 0)
            if rest:
                ways.append((cost + rest[0], edit + rest[1], (*((line,) if line is not None else ()), *rest[2])))

        role = {"u": "user", "a": "assistant"}[NEXT[at]]
        if inserts < 3:
            way("I", 3, NEXT[at], role + ":")
        if i < len(turns):
            more = 3 * (faults[i] == "truncated")
            way("D", 4, at)
            if faults[i] not in ("blank", "duplicate"):
                way("R", 3 + more, NEXT[at], f"{role}:{turns[i][2]}")
                if initials[i] == NEXT[at] or initials[i] == "s" and at == "":
                    way("K", more, initials[i], f"{turns[i][1]}:{turns[i][2]}")
        return min(ways, default=None)

    for i in range(len(turns), -1, -1):  # from the end, so that no call recurses deeply
        for at in NEXT:
            best(i, at)
    cost, audit, lines = best(0, "")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversation(pick, turns):
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "umpire"]
    texts = ["Yes.", "No!", "why", "so?  \n", "", " \t", None, *(f"text {i}." for i in range(turns))]
    at, out = 0, []
    for _ in range(turns):
        at += pick.choice([0, 1, 1, 1, 1, 3])
        out.append((None if pick.random() < 0.03 else at, pick.choice(roles), pick.choice(texts)))
        if pick.random() < 0.05:
            out += [out[-1]] * pick.randrange(1, 4)
    return out


def test_equals_a_plain_search(spark):
    pick = random.Random(11)
    talks = {i: conversation(pick, pick.randrange(1, 9)) for i in range(300)}
    talks |= {1000 + i: conversation(pick, 150) for i in range(6)} | {None: conversation(pick, 5)}
    talks[2000] = [(t, "user", "all the same.") for t in range(120)]
    talks[2001] = [(t, "user", f"cut {t}") for t in range(120)]
    talks[2002] = [(t, ("user", "assistant")[t % 2], f"fine {t}.") for t in range(120)]
    rows = [(i, *turn, "x", 5) for i, turns in talks.items() for turn in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said string, piece int")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(table.repartition(7)).collect()}
    assert got == {i: plain(turns) for i, turns in talks.items()}


@pytest.mark.parametrize("partitions", [1, 9, 60])
def test_a_long_conversation_in_many_pieces(spark, partitions, monkeypatch):
    pick = random.Random(partitions)
    monkeypatch.setattr(repair, "TEXT", 50)
    talks = {1: conversation(pick, 3), 2: conversation(pick, 250), 3: conversation(pick, 2)}
    table = spark.createDataFrame([(i, *turn) for i, turns in talks.items() for turn in turns], "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {i: plain(turns) for i, turns in talks.items()}


def test_settled_edits_leave_memory():
    settled = []
    search = repair.Search("", settled.append)
    for turn in range(2000):
        search.turn("ua"[turn % 2], False)
    assert max(len(edits) for _, edits in search.ways().values()) < 2 * repair.EVERY
    assert len("".join(settled)) > 1900


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    none = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(turns, ids).collect()}
    assert got == {1: plain([(1, "user", "Hi.")]), 2: none, None: none}
    assert repair.repair_conversations(turns.limit(0)).count() == 0
