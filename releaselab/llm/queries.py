"""Each operator on its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselab.llm import exact_duplicates as exact
from releaselab.llm import centroids, language_model, mixing, near_duplicates, packing, quality, repeated_lines, search, secrets, token_counts, urls

URL_RULES = (
    urls.Rule.of("com/", True), urls.Rule.of("example.com/en/", False), urls.Rule.of("www.example.com/en/", True),
    urls.Rule.of("net/es/", False), urls.Rule.of("net/fr/", False),
)
#: Documents scored from here on count as good.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str, folds: int) -> Column:
    """Whether a document is set aside from training, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == 0, F.lit(False))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host rules and, where none applies, by the classifier."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a secret in every document, with its probability and verdict."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    aside = held_out("doc_id", 10)
    scored = language_model.score_documents(docs, docs.where(~aside))
    return scored.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of a fifth of the documents are held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aside = held_out("doc_id", 5)
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~aside))
    scored = quality.score_quality(docs, model, score_col="score")
    return scored.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay so that sources, languages and topics are flatter than in the corpus."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def index_in_two_deliveries(docs: DataFrame) -> repeated_lines.LineIndex:
    """A line index of documents that arrive in two deliveries, dealt by a hash of their id."""
    index = repeated_lines.index_for(docs)
    for delivery in (0, 1):
        index = repeated_lines.add_documents(index, docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == delivery))
    return index


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """How many repeated lines each document loses, and the hash of what is left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    left = repeated_lines.drop_repeated_lines(docs, index_in_two_deliveries(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), 1024)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth vector."""
    items = search.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    best = search.top_k(items, items.where(F.col("id") % 50 == 0), 5)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over 2,048."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), 2048)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with its nearest of 8 centroids after 10 rounds."""
    items = centroids.whole_components(_table(spark, folder, "embeddings"), 64, "vec_id", "embedding")
    return centroids.cluster(items, 8, 10, seed=3).withColumnRenamed("id", "vec_id")
