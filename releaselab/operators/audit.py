"""Profiling and integrity audits of raw and loaded tables.

Raw-table audits read the tables as given; each is one aggregation (or one
aggregation per key) so they cost a scan and a partial-aggregate shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releaselab.functions.exact import HALF_EVEN, round_quotient, to_double
from releaselab.functions.labels import double_text, plain_double_text
from releaselab.operators.loads import SPECS, key_name, rule_checks
from releaselab.operators.master import MASTER_COLUMNS, MASTER_TYPES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count (repeats and invalid rows included) and column count per table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("bigint").alias("column_count")) for name, df in tables.items()])


def null_audit(tables: dict[str, DataFrame], expected=("failure_reason",)) -> DataFrame:
    """Per table and column with nulls: count, share (1 dp, ties to even) and a verdict."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                          for c in cols])
        long = agg.select("__rows", F.inline(cells)).where(F.col("null_count") > 0)
        pct = round_quotient(F.col("null_count").cast("decimal(38,0)") * F.lit(1000).cast("decimal(38,0)"),
                             F.col("__rows").cast("decimal(38,0)"), HALF_EVEN)
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "null_count",
            to_double(pct, 1).alias("null_pct"),
            F.when(F.col("column_name").isin(list(expected)), F.lit("expected"))
            .otherwise(F.lit("review needed")).alias("verdict")))
    return _union(frames)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct incoming row and every not-null, range or date rule it breaks."""
    frames = []
    for name, df in tables.items():
        spec = SPECS[name]
        rules = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in rule_checks(spec)]))
        frames.append(df.select(*spec.columns).where(F.size(rules) > 0).distinct()
                      .select(F.lit(name).alias("table_name"), F.col(spec.id_col).alias("row_id"),
                              "created_at", F.explode(rules).alias("rule")))
    return _union(frames)


def key_text(cols: tuple[str, ...]):
    if cols == ("batch_id", "time_point_hours"):
        return F.concat(F.col("batch_id").cast("string"), F.lit("|"), plain_double_text("time_point_hours"))
    (c,) = cols
    return F.col(c).cast("string")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more incoming rows, per table and unique key.

    Only the rows of repeated keys are compared as a whole.
    """
    frames = []
    for name, df in tables.items():
        spec = SPECS[name]
        for key in spec.keys:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            repeated = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2")
            rows = (df.join(repeated.select(*key), list(key), "left_semi")
                    .groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("__n")))
            g = rows.groupBy(*key).agg(F.sum("__n").alias("row_count"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
            frames.append(g.select(
                F.lit(name).alias("table_name"), F.lit(key_name(key)).alias("key_name"),
                key_text(key).alias("key_value"), F.col("row_count").cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows")))
    return _union(frames)


PARENT_LINKS = (("formulations", "polymer_id", "polymers"),
                ("batches", "formulation_id", "formulations"),
                ("release_profiles", "batch_id", "batches"))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (child table, child id, parent id) whose non-null parent id has no parent row."""
    frames = []
    for child, col, parent in PARENT_LINKS:
        spec = SPECS[child]
        pid = SPECS[parent].id_col
        ids = tables[parent].select(F.col(pid).alias(col)).where(F.col(col).isNotNull()).distinct()
        rows = tables[child].where(F.col(col).isNotNull()).select(
            F.col(spec.id_col).alias("child_id"), col).distinct()
        frames.append(rows.join(ids, col, "left_anti").select(
            F.lit(child).alias("table_name"), "child_id", F.lit(col).alias("parent_column"),
            F.col(col).alias("parent_id")))
    return _union(frames)


def release_range_gate(raw_readings: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Distinct incoming readings with release outside [lo, hi]; NULLs are not reported."""
    v = F.col("cumulative_release_pct")
    return (raw_readings.where((v < lo) | (v > hi)).distinct()
            .select("measurement_id", "batch_id", "time_point_hours", "cumulative_release_pct"))


def load_quality_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """Per table and status: distinct report rows and the incoming rows they stand for."""
    return _union([r.groupBy("status").agg(F.count(F.lit(1)).alias("distinct_rows"),
                                            F.sum("copies").cast("bigint").alias("incoming_rows"))
                   .select(F.lit(name).alias("table_name"), "status", "distinct_rows", "incoming_rows")
                   for name, r in reports.items()])


def null_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Null cells per table over all columns, with a clean / nulls remain verdict."""
    frames = []
    for name, df in tables.items():
        total = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
        frames.append(df.agg(F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("null_cells")).select(
            F.lit(name).alias("table_name"), "null_cells",
            F.when(F.col("null_cells") == 0, F.lit("clean")).otherwise(F.lit("nulls remain")).alias("status")))
    return _union(frames)


def value_ranges(readings: DataFrame, clean_batches: DataFrame) -> DataFrame:
    """Extremes of hours, release and pH; distinct measured batches and failure reasons."""
    a = readings.agg(
        F.min("time_point_hours").alias("min_hours"), F.max("time_point_hours").alias("max_hours"),
        F.min("cumulative_release_pct").alias("min_release"), F.max("cumulative_release_pct").alias("max_release"),
        F.min("ph_value").alias("min_ph"), F.max("ph_value").alias("max_ph"),
        F.countDistinct("batch_id").alias("measured_batches"))
    b = clean_batches.agg(F.countDistinct("failure_reason").alias("failure_reasons"))
    return a.crossJoin(b)


def validity_counts(clean_batches: DataFrame) -> DataFrame:
    """Total, valid and excluded stored batches."""
    return clean_batches.agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.count_if(F.col("is_valid")).alias("valid_batches"),
        F.count_if(~F.col("is_valid")).alias("excluded_batches"))


def grid_check(master: DataFrame) -> DataFrame:
    """Whether the master table is a full batches x time points grid."""
    g = master.agg(F.countDistinct("batch_id").alias("distinct_batches"),
                   F.countDistinct("time_point_hours").alias("distinct_time_points"),
                   F.count(F.lit(1)).alias("row_count"))
    return g.withColumn("is_complete",
                        F.col("row_count") == F.col("distinct_batches") * F.col("distinct_time_points"))


def column_inventory(master: DataFrame, width: int = 20) -> DataFrame:
    """Position, type and the first row's value (as text, cut to ``width`` characters) per column.

    The first row is the smallest by (batch_id, time_point_hours, release);
    it is found with a bounded top-1, not a sort of the table.
    """
    first = master.orderBy("batch_id", "time_point_hours", "cumulative_release_pct").limit(1)
    texts = []
    for c in MASTER_COLUMNS:
        t = MASTER_TYPES[c]
        if t == "double":
            txt = double_text(c)
        elif t == "date":
            txt = F.date_format(F.col(c), "yyyy-MM-dd")
        else:
            txt = F.col(c).cast("string")
        texts.append(F.struct(F.lit(MASTER_COLUMNS.index(c) + 1).cast("bigint").alias("column_position"),
                              F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                              F.substring(txt, 1, width).alias("sample")))
    return first.select(F.inline(F.array(*texts)))
