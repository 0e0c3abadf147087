"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table; ``run`` writes it as
Parquet and hands it to the next. ``folder`` holds the labels that the first stage
learns from. All stages but the last return the columns of ``documents``.

Null texts count as empty ones, which hold no lines, near copies or tokens that could
cost them their place. Rows that share an id stay or go together, except where the
classifier tells their texts apart. An empty table passes all stages as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselab.llm import mixing, near_duplicates, packing, quality, repeated_lines
from releaselab.llm.queries import GOOD, index_in_two_deliveries
from releaselab.session import new_run_dir


def _chosen(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents whose id is among the kept ones; documents without an id stay."""
    kept = decisions.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= GOOD).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that at least three documents share, except in the last document that holds them."""
    left = repeated_lines.drop_repeated_lines(docs, index_in_two_deliveries(docs))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _chosen(docs, near_duplicates.near_duplicates(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards flatter shares of sources, languages and topics."""
    return _chosen(docs, mixing.mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return packing.pack_documents(docs, 1024)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; their tables stay in a new folder of the session's storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
