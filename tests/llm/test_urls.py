"""Hosts, paths and rules against hand-worked cases; the classifier on labels set aside."""

from __future__ import annotations

import random

from releaselab.llm.urls import Rule, judge_urls

RULES = [Rule.of("com/", True), Rule.of("example.com/en/", False), Rule.of("www.example.com/en/", True), Rule.of("net/es/", False)]
CASES = {
    "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
    "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "x://notexample.com/en/a://b": ("notexample.com", "/en/a://b", "com/", "allow"),
    "http://shop.net/es/2": ("shop.net", "/es/2", "net/es/", "block"),
    "http://com": ("com", "", None, None),
    "http://shop.net/es": ("shop.net", "/es", None, None),
    "http://telecom/": ("telecom", "/", None, None),
    "http://?a/b": ("", "", None, None),
    "no scheme": ("", "", None, None),
    "a\nb://h.org/p\nq": ("h.org", "/p\nq", None, None),
}


def test_hosts_paths_and_longest_rules(spark):
    rows = [(i, u) for i, u in enumerate([*CASES, None, ""])] + [(0, next(iter(CASES)))]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for i, want in enumerate(CASES.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want[:3]
        assert want[3] in (None, got[i].verdict)
    assert got[len(CASES)].host == "" and {r.verdict for r in got.values()} <= {"allow", "block"}
    assert judge_urls(pages, RULES).count() == len(rows)


def test_the_classifier_finds_urls_like_blocked_ones(spark):
    pick = random.Random(1)
    good = lambda: f"https://www.news{pick.randrange(50)}.org/a/{pick.choice(['story', 'report', 'page'])}"
    bad = lambda: f"http://x{pick.randrange(10**9)}.cheap.biz/{pick.randrange(10**12)}?id={pick.randrange(10**9)}&k=1"
    urls = [good().replace("news", "known") for _ in range(150)] + [bad().replace("x", "spam.", 1) for _ in range(150)]
    urls = [u.replace(".org/", ".com/") for u in urls[:150]] + [u.replace("cheap.biz", "cheap.xyz") for u in urls[150:]]
    asked = [good() for _ in range(100)] + [bad() for _ in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, [Rule.of("com/", True), Rule.of("xyz/", False)]).collect()}
    right = sum(got[300 + i] == ("allow" if i < 100 else "block") for i in range(200))
    assert right >= 190


def test_without_covered_urls_all_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    assert {r.verdict for r in judge_urls(pages, RULES).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0
