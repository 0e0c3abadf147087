"""Aggregate expressions for correlations, ranks over small score tables and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from releaselab.session import checkpoint_dir


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson r over pairwise-complete rows.

    NULL with fewer than two complete pairs or when either column is constant
    over them (checked with min < max, which is exact, rather than a variance
    that can carry a tiny residue after partial aggregation merges).
    """
    xc, yc = _c(x), _c(y)
    both = xc.isNotNull() & yc.isNotNull()
    x_min, x_max = F.min(F.when(both, xc)), F.max(F.when(both, xc))
    y_min, y_max = F.min(F.when(both, yc)), F.max(F.when(both, yc))
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    den = F.sqrt(sxx * syy)
    r = sxy / F.when(den > 0, den)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((x_min < x_max) & (y_min < y_max), clipped)


def dense_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order with a plain window.

    Only for results whose size is bounded by a small dimension (polymers,
    parameters, matrix cells); a window without partitioning runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def score_rank(df: DataFrame, score: str, partition: list[str] | None = None,
               name: str = "rank", descending: bool = True) -> DataFrame:
    """Competition rank (ties share, gaps follow; NULL scores rank last together).

    Scores are rounded 1 dp percentages, so the table of distinct scores per
    partition is small; the rank is 1 + the number of rows with a better
    score, computed from that table's running counts and joined back. No
    window runs over the input rows themselves.
    """
    part = partition or []
    s = F.col(score)
    counts = df.groupBy(*part, score).agg(F.count(F.lit(1)).alias("__n"))
    order = s.desc_nulls_last() if descending else s.asc_nulls_last()
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("__ahead", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    renamed = ranks.select(*[F.col(c).alias(f"__r_{c}") for c in part + [score]], "__ahead")
    joined = df.join(renamed, [df[c].eqNullSafe(F.col(f"__r_{c}")) for c in part + [score]], "inner")
    return (joined.withColumn(name, (F.col("__ahead") + 1).cast("bigint"))
            .drop("__ahead", *[f"__r_{c}" for c in part + [score]]))


def dealt_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """Range-partition by ``order`` and tag each row with its chunk (range partition) id.

    The boundaries come from a sample, so they may differ each time the rows are
    dealt. The tagged rows are therefore written once, and every later step reads
    the same chunks.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("__chunk", F.spark_partition_id()).checkpoint()


def order_positions(df: DataFrame, score: str, tiebreak: str, name: str = "position",
                    partition: list[str] | None = None) -> DataFrame:
    """Unshared positions 1..n by descending score (NULLs last), ties by ``tiebreak`` ascending.

    With ``partition`` each of its groups is numbered on its own.

    Each range of sorted rows numbers its own rows and adds the number of rows
    in earlier ranges, so equal or missing scores spread over many tasks.
    """
    groups = partition or []
    order = [F.col(score).desc_nulls_last(), F.col(tiebreak).asc()]
    rows = dealt_in_order(df, [*map(F.col, groups), *order])
    own = F.row_number().over(Window.partitionBy("__chunk", *groups).orderBy(*order))
    earlier = Window.partitionBy(*groups).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("__chunk", *groups).agg(F.count(F.lit(1)).alias("__n"))
              .select(*[F.col(c).alias(f"__at_{c}") for c in ("__chunk", *groups)],
                      F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    same = [F.col(c).eqNullSafe(F.col(f"__at_{c}")) for c in ("__chunk", *groups)]
    return (rows.withColumn("__own", own).join(before, same)
            .withColumn(name, (F.col("__before") + F.col("__own")).cast("bigint"))
            .select(*df.columns, name))
