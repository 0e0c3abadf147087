"""Candidates and verdicts. All credentials, card numbers and addresses here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from releaselab.llm import secrets

pick = random.Random(8)


def hexes(n):
    return "".join(pick.choices("0123456789abcdef", k=n))


def made_up(kind):
    key = "AKIA" + "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    return {"key": f"the key {key} is", "password": f"login password={hexes(18)} now", "token": f'token = "{hexes(39)}7" here',
            "card": f"card {pick.randrange(10**15, 10**16)} paid", "mail": f"write to person.{pick.randrange(10**4)}@mail.example.com soon",
            "file": f"see images/holiday/picture{pick.randrange(10**4)}.jpeg there"}[kind]


def test_candidates_are_all_matches_with_their_surroundings(make_docs, odd_texts):
    texts = [*odd_texts, "a\nx " + "k1" * 9 + "," + "z9" * 8 + "\x01 end\n", "0" * 20, "é" + "b2" * 10]
    got = sorted((r.id, r.line, r.place, r.candidate, r.before[-2:]) for r in secrets.find_candidates(make_docs(texts)).collect())
    want = []
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            found = re.finditer(r"(?a:(?<![\w+/=.@~-])(?=[\w+/.@~-]*[\d=]|AKIA[A-Z]{16})[\w+/=.@~-]{14,})", line)
            last = 0
            for place, m in enumerate(found):
                want.append((i, n + 1, place + 1, m[0], line[last:m.start()][-2:]))
                last = m.end()
    assert got == want and len(got) >= 4


def test_the_forest_removes_false_findings(make_docs):
    kinds = ["key", "password", "token", "card", "mail", "file"]
    texts = [f"Some words before. {made_up(k)} and after" for k in kinds * 40]
    got = {r.doc_id: r for r in secrets.scan_secrets(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    for kind, secret in (("key", True), ("password", True), ("token", True), ("card", False), ("mail", False)):
        assert sum(got[i].is_secret == secret for i in got if kinds[i % 6] == kind) >= 38
    assert all(len(r.shown) == 4 for r in got.values())


def test_given_labels_decide(spark, make_docs):
    labelled = [(f"see {w} ", hexes(19) + "5", " end", int(w == "token")) for w in ["token", "commit"] * 100]
    findings = spark.createDataFrame(labelled, "before string, candidate string, after string, is_secret int")
    docs = make_docs([f"see {w} {hexes(19)}5 end" for w in ["token", "commit"] * 20])
    got = {r.doc_id: r.is_secret for r in secrets.scan_secrets(docs, findings).collect()}
    assert got == {i: i % 2 == 0 for i in range(40)}


@pytest.mark.parametrize("texts", [[], [None, ""], ["nothing here"]])
def test_no_candidates(make_docs, texts):
    assert secrets.scan_secrets(make_docs(texts)).count() == 0


def test_assigned_values_of_any_form_are_candidates(make_docs):
    # Made-up passwords.
    texts = {"password: hunter2abc": "hunter2abc", 'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", "password=Ab#12345678": "password=Ab#12345678",
             'secret: "correcthorsebatterystaple"': "correcthorsebatterystaple", '{"api_key":"a$b!c?d","n":1}': "a$b!c?d",
             "my_long_db_password='it\"s me'": None, "my_long_db_password='q\"w!e#r'": 'q"w!e#r', "Token => x!y!z!1, end": "x!y!z!1",
             "user.password=hexagon12345#rest;": "user.password=hexagon12345#rest", "password: abc": None, "the password was forgotten": None}
    got = {r.id: (r.place, r.candidate) for r in secrets.find_candidates(make_docs(list(texts))).collect()}
    assert got == {i: (1, value) for i, value in enumerate(texts.values()) if value}


def test_short_passwords_are_told_from_numbers(make_docs):
    kinds = ["key", "password", "token", "card", "mail", "file"]
    texts = [f"Some words before. {made_up(k)} and after" for k in kinds * 40]
    short = [f"login password: {pick.choice(['Tr0ub', 'hunt3r', 'b4nana'])}&{hexes(4)} now" for _ in range(20)]
    got = {r.doc_id: r.is_secret for r in secrets.scan_secrets(make_docs(texts + short)).collect()}
    assert sum(got[len(texts) + i] for i in range(20)) >= 18
