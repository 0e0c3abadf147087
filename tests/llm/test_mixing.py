"""Raking against the same steps on a numpy array, and shares of the kept tokens."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from releaselab.llm import mixing


def test_raking_meets_given_marginals(spark):
    tokens = np.random.default_rng(3).integers(1, 1000, (4, 3)).astype(float)
    cells = spark.createDataFrame([(str(i), str(j), int(tokens[i, j])) for i in range(4) for j in range(3)], "a string, b string, tokens long")
    targets = {"a": dict(zip("0123", (0.4, 0.3, 0.2, 0.1), strict=True)), "b": dict(zip("012", (0.5, 0.25, 0.25), strict=True))}
    got = mixing.rake(cells, targets).toPandas().pivot(index="a", columns="b", values="weight").to_numpy()
    want = tokens.copy()
    for _ in range(200):
        want *= (np.array([0.4, 0.3, 0.2, 0.1]) * tokens.sum() / want.sum(1))[:, None]
        want *= np.array([0.5, 0.25, 0.25]) * tokens.sum() / want.sum(0)
    assert got == pytest.approx(want, rel=5e-3)


def test_probabilities_keep_the_wanted_tokens(spark):
    cells = spark.createDataFrame([(1, 1000, 100.0), (2, 10, 500.0), (3, 500, 600.0), (4, 0, 0.0)], "a int, tokens long, weight double")
    rows = mixing.calibrated(cells, 0.6).collect()
    assert sum(r.tokens * r.probability for r in rows) == pytest.approx(0.6 * 1510)
    assert {r.a: r.probability for r in rows}[2] == 1


def test_kept_documents_move_towards_the_targets(make_docs):
    docs = make_docs([f"w{i % 50} common words of document {i}" for i in range(3000)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 < 7, "hot").otherwise("rare"))
    got = mixing.mix_sources(docs, {"source": {"hot": 0.5, "rare": 0.5}}, keep=0.5)
    shares = {r.source: r.t for r in got.where("kept").groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
    assert got.count() == 3000
    assert shares["hot"] / sum(shares.values()) == pytest.approx(0.5, abs=0.05)
    assert sum(shares.values()) / (6 * 3000) == pytest.approx(0.5, abs=0.05)


def test_targets_hold_where_a_group_has_too_little(make_docs):
    docs = make_docs([f"w{i % 50} common words of document {i}" for i in range(6000)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 10 < 9, "large").otherwise("small"))
    got = mixing.mix_sources(docs, {"source": {"large": 0.5, "small": 0.5}})
    shares = {r.source: r.t for r in got.where("kept").groupBy("source").agg(F.sum("tokens").alias("t")).collect()}
    assert shares["small"] / sum(shares.values()) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize("rows", [[("a", "x", 900), ("a", "y", 50), ("b", "x", 40), ("b", "y", 10)], [("a", "x", 5000), ("a", "y", 900), ("b", "x", 900), ("b", "y", 1)]])
def test_expected_shares_meet_all_targets(spark, rows):
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    want = mixing.rake(cells).toPandas()
    targets = {c: (want.groupby(c).weight.sum() / want.weight.sum()).to_dict() for c in ("source", "lang")}
    raked, keep = mixing.rake_within(cells, targets)
    got = mixing.calibrated(raked, keep).toPandas()
    got["kept"] = got.tokens * got.probability
    for c in ("source", "lang"):
        shares = got.groupby(c).kept.sum() / got.kept.sum()
        assert shares.to_dict() == pytest.approx((want.groupby(c).weight.sum() / want.weight.sum()).to_dict(), rel=5e-3)
    assert got.kept.sum() <= 0.7 * got.tokens.sum() * 1.001


def test_default_targets_never_cost_more_than_the_wanted_share(spark):
    rows = [("a", "x", 100_000), ("a", "y", 5), ("b", "x", 3), ("c", "z", 1), ("d", "y", 40_000), (None, "x", 9000)]
    raked, keep = mixing.rake_within(spark.createDataFrame(rows, "source string, lang string, tokens long"))
    got = mixing.calibrated(raked, keep).toPandas()
    assert keep == 0.7 and (got.tokens * got.probability).sum() == pytest.approx(0.7 * got.tokens.sum(), rel=0.01)
    met = mixing.met_targets(raked).toPandas()
    assert (met.wanted <= met.tokens * 1.001).all() and met.groupby("marginal").wanted.sum().to_dict() == pytest.approx(dict.fromkeys(("source", "lang"), 0.7 * got.tokens.sum()), rel=0.01)
    small = got[got.source.isin(["b", "c"])]
    assert (small.probability > 0.9).all()


def test_a_single_document_can_be_a_topic(spark):
    for alone in range(7001, 7005):
        docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                          F.when(F.col("id") == alone, "rare subject").otherwise("common words").alias("text"))
        assert mixing.with_topics(docs, 2).groupBy("topic").count().toPandas()["count"].min() == 1


def test_odd_rows_and_no_rows(make_docs, odd_texts):
    docs = make_docs([*enumerate(odd_texts), (None, "no id")]).withColumn("source", F.when(F.col("doc_id") > 9, F.col("source"))).withColumn("topic", F.lit(0))
    got = mixing.mix_sources(docs)
    assert got.count() == len(odd_texts) + 1 and got.where("kept is null").count() == 0
    assert got.where("tokens = 0 and not kept").count() == 0
    assert mixing.mix_sources(make_docs([])).count() == 0
