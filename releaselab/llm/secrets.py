"""Credentials left in texts: a wide pattern finds candidates, a random forest removes false ones.

A candidate is a run of at least ``LEAST_LENGTH`` characters that keys are made of,
with a digit or an equals sign in it, or an access key. Whatever is assigned to a
password, secret, token or key is one too, from ``LEAST_VALUE`` characters on. That
also finds card numbers, addresses, file names and plain words. The forest tells them apart by length, changes between kinds of characters, the part
that dictionary words cover, signs of a path, and the words around. It learns from
labelled findings. Where none are given, candidates whose form leaves no doubt
serve as such. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.llm.storage import checkpointed

LEAST_LENGTH, LEAST_VALUE = 14, 6
_KEY = "A-Za-z0-9+/_=.@~-"
_LONG = rf"(?=[A-Za-z+/_.@~-]*+[0-9=]|AKIA[A-Z]{{16}})[{_KEY}]{{{LEAST_LENGTH},}}+"
_NAME = r"(?i:password|passwd|pwd|secret|token|key)"
#: A value ends at a space, at the quote that it began with, or before a comma or semicolon that ends it.
_VALUE = (rf"(?:(?<=\")[^\s\"]{{{LEAST_VALUE},}}+|(?<=')[^\s']{{{LEAST_VALUE},}}+"
          rf"|(?<![\"'])(?![\"'])\S{{{LEAST_VALUE - 1},}}[^\s,;])")
#: With an equals sign and no space or quote, name and value are one candidate; else the value alone is. A bare name with its equals sign is none.
CANDIDATE = (rf"(?<![{_KEY}])[{_KEY}]*?{_NAME}={_VALUE}"
             rf"|(?<=[:=]>?\s{{0,4}}[\"']?)(?<={_NAME}[\"']?\s{{0,4}}[:=]{{1,2}}>?\s{{0,4}}[\"']?){_VALUE}"
             rf"|(?<![{_KEY}])(?![\w.-]*+(?<={_NAME})=[\"'\s]){_LONG}")
#: Forms that are secrets for sure, and forms that are none: access keys and assigned passwords; addresses, numbers, dates, UUIDs.
#: ASSIGNED before a long candidate makes it a secret too.
SECRET = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|(?i:password|passwd|secret|api_key)=\S{8,})$"
ASSIGNED = r"(?i)(token|secret|passwd|password|api[_-]?key)[\"']?\s*[:=]\s*[\"']?$"
HARMLESS = r"^([\w.+-]+@[\w-]+(\.[\w-]+)+|[0-9.-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9.]+Z?)$"
#: Words in at least so many documents are dictionary words.
KNOWN_WORD = 5
#: Characters around a candidate that are searched for words, and the number of features that those are hashed to.
AROUND, NEIGHBOURS = 40, 32
#: About the most labelled findings that the forest learns from.
LABELLED = 20_000
TREES, DEPTH = 20, 6
FEATURES = ("length", "transitions", "distinct", "digits", "capitals", "covered", "slashes", "dots", "at_signs", "equals", "glued", "near")
_MARK = "\x01"


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, place, before, candidate, after): line from 1, and place from 1 among the line's candidates."""
    lines = (docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text"))
             .where(F.rlike("text", F.lit(CANDIDATE))))
    parts = F.split(F.regexp_replace(F.translate("text", _MARK, " "), CANDIDATE, f"{_MARK}$0{_MARK}"), _MARK)
    cut = lines.select("id", (F.col("line") + 1).alias("line"), parts.alias("parts"))
    return (cut.select("id", "line", "parts", F.explode(F.sequence(F.lit(1), F.floor(F.size("parts") / 2).cast("int"))).alias("place"))
            .select("id", "line", "place", F.right(F.get("parts", F.col("place") * 2 - 2), F.lit(AROUND)).alias("before"),
                    F.get("parts", F.col("place") * 2 - 1).alias("candidate"),
                    F.left(F.get("parts", F.col("place") * 2), F.lit(AROUND)).alias("after")))


def label_sure_ones(candidates: DataFrame) -> DataFrame:
    """Add is_secret: 1 or 0 where the form or the words before leave no doubt, else null."""
    secret = F.rlike("candidate", F.lit(SECRET)) | (F.rlike("before", F.lit(ASSIGNED)) & F.rlike("candidate", F.lit(f"^{_LONG}$")))
    return candidates.withColumn("is_secret", F.when(secret, 1).when(F.rlike("candidate", F.lit(HARMLESS)), 0))


def dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of four and more letters a-z (A-Z lowered) in at least ``KNOWN_WORD`` documents."""
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), "[^a-z]+"))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= 4)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= KNOWN_WORD).select("word"))


def _featured(candidates: DataFrame, words: DataFrame) -> DataFrame:
    text, length = F.col("candidate"), F.length("candidate").cast("double")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    # One row per distinct candidate and word in it, so a much repeated candidate counts once.
    runs = (candidates.select("candidate").distinct()
            .withColumn("word", F.explode(F.array_distinct(F.split(F.lower("candidate"), "[^a-z]+")))).where(F.length("word") >= 4))
    covered = runs.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("letters"))
    near = F.filter(F.split(F.lower(F.concat_ws(" ", "before", "after")), "[^a-z]+"), lambda w: F.length(w) > 2)
    rows = (candidates.join(covered, "candidate", "left").withColumns({
        "length": length, "covered": F.least(F.lit(1.0), F.coalesce("letters", F.lit(0)) / length),
        "transitions": share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / length, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "slashes": share("/"), "dots": share("[.]"), "at_signs": share("@"), "equals": share("="),
        "glued": F.rlike("before", F.lit(r"\S$")).cast("double"), "words": near}))
    hashed = HashingTF(numFeatures=NEIGHBOURS, binary=True, inputCol="words", outputCol="near").transform(rows)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(hashed)


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates of all texts, each with the forest's probability that it is a secret.

    ``findings`` are labelled candidates: before, candidate, after and is_secret
    (0 or 1). Returns ``id_col``, line, place, shown (the first four characters),
    length, candidate_sha256, secret_score and is_secret. The secret itself isn't
    returned. Null and empty texts have no candidates, repeated rows have theirs
    each. With labels of one kind only, or none, every candidate counts as a secret unless its form is harmless.
    """
    found = checkpointed(label_sure_ones(find_candidates(docs, id_col, text_col)))
    words = checkpointed(dictionary(docs, text_col))
    known = (found if findings is None else findings).where("is_secret is not null").select("before", "candidate", "after", "is_secret")
    counts = known.agg(F.count("*"), F.coalesce(F.sum("is_secret"), F.lit(0))).first()
    shown = [F.col("id").alias(id_col), "line", "place", F.left("candidate", F.lit(4)).alias("shown"), F.length("candidate").alias("length"),
             F.sha2("candidate", 256).alias("candidate_sha256")]
    if counts[1] in (0, counts[0]):
        return found.select(*shown, F.lit(None).cast("double").alias("secret_score"), F.coalesce(F.col("is_secret") == 1, F.lit(True)).alias("is_secret"))
    every = max(1, counts[0] // LABELLED)
    sample = known.where(F.pmod(F.xxhash64("before", "candidate", "after"), F.lit(every)) == 0)
    training = checkpointed(_featured(sample, words).select(F.col("is_secret").cast("double").alias("label"), "features"))
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(training)
    scored = model.transform(_featured(found.drop("is_secret"), words))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(*shown, score.alias("secret_score"), (score >= 0.5).alias("is_secret"))
