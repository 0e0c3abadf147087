"""Allow or block URLs by rules for hosts and paths, and by a learned classifier for all others.

Rules cover part of the URLs. These are the labelled examples from which
gradient-boosted trees learn to judge the rest by lexical features alone: length,
depth, shares of digits and marks, entropy, numbers of parameters and labels, and
how often URLs under the same host suffix are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releaselab.llm.storage import checkpointed

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Suffix statistics of a labelled URL come from the other folds, so its own label doesn't leak into them.
FOLDS = 5
#: Labels a suffix without any counts as having, at the overall rate.
PRIOR = 10.0
TREES, DEPTH = 10, 4
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digits", "marks", "entropy", "parameters",
            "longest_label", "suffix_urls", "suffix_blocked")


@dataclass(frozen=True)
class Rule:
    """Covers a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @classmethod
    def of(cls, text: str, allow: bool) -> Rule:
        host, _, rest = text.partition("/")
        return cls(host, f"/{rest}", allow)

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lowered, and the path without query and fragment; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), *_LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Place in ``rules`` of the longest rule that covers the URL, else null."""
    found = F.lit(None).cast("int")
    for k, rule in sorted(enumerate(rules), key=lambda x: len(str(x[1]))):
        covered = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(covered, F.lit(k)).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    chars = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(chars, F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(
        total - (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
        * F.log2((F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)))
    share = lambda pattern: F.regexp_count(url, F.lit(pattern)) / length
    return (urls.withColumn("suffix", F.substring_index("host", ".", -2))
            .withColumns({
                "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
                "depth": F.regexp_count(path, F.lit("/[^/]")), "labels": F.size(F.split(host, r"\.")),
                "digits": share("[0-9]"), "marks": share("[^0-9A-Za-z/:.]"), "entropy": entropy,
                "parameters": F.regexp_count(url, F.lit("[?&][^&#]")),
                "longest_label": F.array_max(F.transform(F.split(host, r"[.-]"), F.length))}))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give every URL a verdict, ``allow`` or ``block``.

    Returns one row per page: ``id_col``, host, path, rule (null when none
    covers the URL), verdict and block_score (the classifier's probability). A
    rule's verdict stands. Null URLs and URLs without ``://`` have an empty host
    and path and are judged by the classifier. When the rules cover no URL, or only ones
    of one kind, there is nothing to learn from and uncovered URLs get that kind, else allow.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"))
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumn("host", host).withColumn("path", path).withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    blocks = F.lit(None).cast("double")
    for k, rule in enumerate(rules):
        blocks = F.when(F.col("rule") == k, F.lit(0.0 if rule.allow else 1.0)).otherwise(blocks)
    urls = checkpointed(_lexical(urls).withColumn("label", blocks).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
                        .drop("url"))

    by_fold = urls.groupBy("suffix", "fold").agg(F.count("*").alias("n"), F.count("label").alias("known"), F.sum("label").alias("bad"))
    overall = by_fold.agg(F.coalesce(F.sum("bad") / F.sum("known"), F.lit(0.0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    rate, known = float(overall[0]), int(overall[1])
    text = F.lit(None).cast("string")
    for k, rule in enumerate(rules):
        text = F.when(F.col("rule") == k, F.lit(str(rule))).otherwise(text)
    result = [F.col("id").alias(id_col), "host", "path", text.alias("rule")]
    if not known or rate in (0.0, 1.0):
        other = "block" if known and rate else "allow"
        verdict = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow").otherwise(other)
        return urls.select(*result, verdict.alias("verdict"), F.lit(rate).alias("block_score"))

    whole = by_fold.groupBy("suffix").agg(F.sum("n").alias("suffix_n"), F.sum("known").alias("suffix_known"), F.sum("bad").alias("suffix_bad"))
    own = F.when(F.col("label").isNotNull(), 1).otherwise(0)
    rest = lambda all_, mine: F.coalesce(all_, F.lit(0.0)) - own * F.coalesce(mine, F.lit(0.0))
    featured = (urls.join(whole, "suffix").join(by_fold, ["suffix", "fold"])
                .withColumn("suffix_urls", F.log1p("suffix_n"))
                .withColumn("suffix_blocked", (rest(F.col("suffix_bad"), F.col("bad")) + PRIOR * rate)
                            / (rest(F.col("suffix_known"), F.col("known")) + PRIOR)))
    vectors = checkpointed(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)
                           .select("id", "host", "path", "rule", "label", "features"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectors.where("label is not null").select("label", "features"))
    score = F.get(vector_to_array("probability"), F.lit(1))
    scored = model.transform(vectors)
    verdict = F.when(F.coalesce("label", "prediction") == 1, "block").otherwise("allow")
    return scored.select(*result, verdict.alias("verdict"), score.alias("block_score"))
