"""Operators on whole tables and the pipeline, on small and on odd tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from releaselab.llm import queries

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

COLUMNS = {
    queries.url_verdicts: ["page_id", "host", "path", "rule", "verdict"],
    queries.secret_findings: ["doc_id", "line", "place"],
    queries.document_likelihood: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    queries.exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    queries.text_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.source_mix: ["doc_id", "source", "lang", "topic", "tokens", "probability", "kept"],
    queries.lines_kept: ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
    queries.packed_sequences: ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    queries.nearest_vectors: ["query_id", "rank", "vec_id", "score"],
    queries.near_copies: ["doc_id", "n_shingles", "component_id", "kept"],
}


def folder(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_whole_odd_tables(spark, query):
    got = query(spark, folder("odd"))
    assert got.columns[:len(COLUMNS[query])] == COLUMNS[query]
    table = "pages" if query is queries.url_verdicts else "documents"
    if query not in (queries.secret_findings, queries.packed_sequences, queries.nearest_vectors):
        assert got.count() == spark.read.parquet(f"{folder('odd')}/{table}.parquet").count()
    else:
        assert got.count() > 0


def test_quality_of_documents_held_out(spark):
    got = queries.text_quality(spark, folder("sf0.01")).where("held_out").join(spark.read.parquet(f"{folder('sf0.01')}/labels.parquet"), "doc_id")
    assert got.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_the_network_beats_word_frequencies_on_documents_held_out(spark):
    got = queries.document_likelihood(spark, folder("sf0.01")).where("held_out")
    better, tokens = got.agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
    assert better / tokens > 0.1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_stage_passes_documents_on(spark, scale):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder(scale)}/documents.parquet")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, folder(scale)).cache()
        assert docs.columns == before.columns, name
        assert total * 0.3 < docs.count() <= before.count(), name
    assert corpus_pipeline.run(spark, folder(scale)).select("doc_id").distinct().count() > total * 0.3
