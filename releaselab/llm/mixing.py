"""Sampling of documents so that sources, languages and topics get target shares of all tokens.

Token counts are summed by (source, language, topic). Iterative proportional
fitting rakes these cells to one marginal after the other until all of them hold.
A cell's weight over its tokens then gives the probability with which each of its
documents is kept. No cell can give more than it has. Default targets therefore ask
no group for more than that, while targets that the caller names can lower the share
of all tokens that is kept. The steps work on the table of cells, which Spark holds,
and on sums; documents are read once. All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from releaselab.llm.storage import checkpointed

MARGINALS = ("source", "lang", "topic")
#: Default target of a group: its present share to this power, scaled to a sum of 1. Under 1 small groups gain.
FLATTEN = 0.7
#: Largest share of all tokens to keep.
KEEP = 0.7
TOPICS, FEATURES = 8, 64
#: Largest relative distance from a target at which raking ends, and the most sweeps: for named targets, and for default ones, which may contradict each other.
TOLERANCE, SWEEPS, DEFAULT_SWEEPS = 1e-3, 60, 12
#: Shares of all tokens that are tried between the most that named targets of single columns allow and what raking without limits allows.
TRIES = 3
_BITS = 1 << 52


def with_topics(docs: DataFrame, topics: int = TOPICS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source, lang, tokens, topic) of each document; source and lang are columns of ``docs``.

    A topic is a cluster of texts by their hashed word frequencies, learned from all
    of them. Tokens are words. Texts without words have topic -1, and null sources and
    languages become empty.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    texts = docs.select(F.col(id_col).alias("id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MARGINALS[:2]],
                        words.alias("words"))
    hashed = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts").transform(texts)
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(hashed)
    vectors = checkpointed(vectors.select("id", *MARGINALS[:2], F.size("words").cast("long").alias("tokens"), "features"))
    worded, topic = vectors.where(F.col("tokens") > 0).select("features"), F.lit(0)
    if worded.head(1):
        model = KMeans(k=topics, seed=1, maxIter=10, predictionCol="topic").fit(worded)
        vectors, topic = model.transform(vectors), F.col("topic")
    return vectors.select("id", *MARGINALS[:2], "tokens", F.when(F.col("tokens") > 0, topic).otherwise(-1).cast("string").alias("topic"))


def _columns(cells: DataFrame) -> list[str]:
    return [c for c in cells.columns if c not in ("tokens", "weight", "pull") and not c.endswith("_target")]


def _with_targets(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], keep: float | None) -> DataFrame:
    """Add each column's target in tokens, for the share ``keep`` of all; with None, for all tokens and without limits for groups."""
    columns = _columns(cells)
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * (1.0 if keep is None else keep)
    for c in columns:
        if c in targets:
            shares = F.create_map(*[F.lit(x) for pair in targets[c].items() for x in pair])
            cells = cells.withColumn(f"{c}_target", F.coalesce(F.try_element_at(shares, F.col(c)), F.lit(0.0)).cast("double") * total)
            continue
        groups = cells.groupBy(c).agg(F.sum("tokens").alias("tokens")).withColumn("weight", F.pow("tokens", F.lit(FLATTEN)))
        groups = checkpointed(groups, cells.count())
        if keep is None:
            flat = F.col("weight") * (total / (groups.agg(F.sum("weight")).first()[0] or 1.0))
        else:
            groups = calibrated(groups, keep)
            flat = F.col("tokens") * F.col("probability")
        aims = groups.select(F.col(c).alias("group"), flat.alias(f"{c}_target"))
        cells = cells.join(aims, F.col(c).eqNullSafe(F.col("group"))).drop("group")
    return cells


def _raked(cells: DataFrame, columns: list[str], sweeps: int, within: bool) -> tuple[DataFrame, bool]:
    """Rake ``pull``, the factor on each cell's tokens, to the targets of ``columns``, and tell whether they hold.

    ``within`` cuts what a cell gives at its tokens. The factor itself isn't cut, so
    the rest of a group makes up for such a cell.
    """
    count = cells.count()
    if "pull" not in cells.columns:
        cells = cells.withColumn("pull", F.lit(1.0))
    for _ in range(sweeps):
        cells = cells.withColumn("off", F.lit(0.0))
        for c in columns:
            gives = F.col("tokens") * (F.least(F.lit(1.0), "pull") if within else F.col("pull"))
            now = F.sum(gives).over(Window.partitionBy(c))
            cells = (cells.withColumn("factor", F.when(now > 0, F.col(f"{c}_target") / now).otherwise(0.0))
                     .withColumn("off", F.when(F.col("pull") * F.col("tokens") > 0, F.greatest("off", F.abs(F.col("factor") - 1))).otherwise(F.col("off")))
                     .withColumn("pull", F.col("pull") * F.col("factor")))
        cells = checkpointed(cells.drop("factor"), count)
        off = cells.agg(F.max("off")).first()[0] or 0.0
        cells = cells.drop("off")
        if off <= TOLERANCE:
            return cells, True
    return cells, False


def _weighted(cells: DataFrame, within: bool) -> DataFrame:
    return cells.withColumn("weight", F.col("tokens") * (F.least(F.lit(1.0), "pull") if within else F.col("pull"))).drop("pull")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Add ``weight`` to cells (one column per marginal, and tokens): tokens moved to meet all target shares.

    ``targets`` gives shares by column and value; values without one get none. Other
    columns get their present shares to the power ``FLATTEN``. A weight can be
    larger than the cell's tokens.
    """
    columns = _columns(cells)
    raked, _ = _raked(_with_targets(cells, targets or {}, None), columns, SWEEPS, False)
    return _weighted(raked, False).select(*columns, "tokens", "weight")


def rake_within(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP) -> tuple[DataFrame, float]:
    """Like ``rake``, with weights that no cell has to exceed, and the share of all tokens that they come to.

    That share is ``keep`` unless named ``targets`` need a lower one. Targets of
    other columns are at most what each group has, and as near as the named ones
    and each other allow. The cells keep their targets in tokens, for ``met_targets``.
    """
    columns, targets = _columns(cells), targets or {}
    named = [c for c in columns if c in targets]
    shares = [keep]
    if named:
        # No group can give more than its tokens; raking without limits shows a share for which no cell has to either.
        aimed = _with_targets(cells, targets, None)
        room = [F.sum("tokens").over(Window.partitionBy(c)) / F.nullif(F.col(f"{c}_target"), F.lit(0.0)) for c in named]
        most = min(keep, aimed.select(F.least(*room, F.lit(1.0)).alias("room")).agg(F.min("room")).first()[0] or 1.0)
        raked = _weighted(_raked(aimed, named, SWEEPS, False)[0], False)
        total, weights, least = raked.agg(F.sum("tokens"), F.sum("weight"), F.min(F.when(F.col("weight") > 0, F.col("tokens") / F.col("weight")))).first()
        sure = min(most, least * weights / total) if weights else most
        shares = [most * (1 - TOLERANCE) * (sure / most) ** (turn / TRIES) for turn in range(TRIES + 1)] if sure < most else [most]
    for share in shares:
        raked = _with_targets(cells, targets, share)
        if len(named) < len(columns):
            raked, _ = _raked(raked, columns, DEFAULT_SWEEPS, True)
        if not named or (last := _raked(raked, named, SWEEPS, True))[1]:
            break
    if named:
        raked = last[0]
    return _weighted(raked, True), share


def met_targets(raked: DataFrame) -> DataFrame:
    """How far the cells of ``rake_within`` meet each target: marginal, value, tokens, wanted and got, both in tokens."""
    sums = [raked.groupBy(F.lit(c).alias("marginal"), F.col(c).cast("string").alias("value"))
            .agg(F.sum("tokens").alias("tokens"), F.max(f"{c}_target").alias("wanted"), F.sum("weight").alias("got")) for c in _columns(raked)]
    return reduce(DataFrame.union, sums)


def calibrated(cells: DataFrame, keep: float = KEEP) -> DataFrame:
    """Add ``probability``: in proportion to weight over tokens, 1 at most, for ``keep`` of all tokens in expectation."""
    tokens, weights = (x or 0 for x in cells.agg(F.sum("tokens"), F.sum("weight")).first())
    if not weights:
        return cells.withColumn("probability", F.lit(1.0))
    scale, full = keep * tokens / weights, -1
    while True:  # cells that reach 1 leave more for the others; each turn adds such cells or is the last
        whole = F.col("weight") * scale >= F.col("tokens")
        now, taken, rest = cells.agg(F.count_if(whole), F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("weight")))).first()
        if now <= full or not rest:
            break
        full, scale = now, max(scale, (keep * tokens - (taken or 0)) / rest)
    return cells.withColumn("probability", F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens"))).otherwise(1.0))


def mix_sources(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide by target shares of tokens which documents stay.

    About the share ``keep`` of all tokens stays, or less where ``targets`` need it.
    Returns one row per document: ``id_col``, source, lang, topic, tokens,
    probability and kept. The choice depends on the id and ``seed`` alone, so a
    rerun makes the same one, and rows that repeat an id stay or go together
    within a cell. Documents without words always stay. Null sources and
    languages are groups of their own. Other columns of ``docs`` are ignored.
    """
    sized = checkpointed(with_topics(docs, id_col=id_col, text_col=text_col))
    cells = sized.groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens"))
    chances = calibrated(*rake_within(cells, targets, keep)).select(*MARGINALS, "probability")
    drawn = F.xxhash64("id", F.lit(seed)).bitwiseAND(F.lit(_BITS - 1)) / F.lit(float(_BITS))
    return (sized.join(chances, [*MARGINALS])
            .select(F.col("id").alias(id_col), *MARGINALS, "tokens", "probability", (drawn < F.col("probability")).alias("kept")))
