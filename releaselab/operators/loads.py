"""Validated, idempotent loads of the four laboratory tables.

Each load turns raw incoming rows into a report with one row per distinct
incoming row (identical rows collapse, ``copies`` counts them) and a fate:

* ``invalid``  - breaks a not-null, range or date rule (first rule in order);
* ``conflict`` - an earlier *kept* row (not invalid, not conflict) shares one
  of the table's unique keys; rows are taken in order of (created_at, id);
* ``orphan``   - kept, but its parent id is not an accepted parent row;
* ``accepted`` - stored.

The "earlier kept row" rule is the sequential insert-or-ignore of a
database. With one unique key it is simply the first valid row per key; with
two keys (id and code) whether a row is kept depends on whether the rows
before it were kept. The resolver below computes it without a driver loop
over rows and without a global sort:

1. Rows that share no key value with any other valid row are kept outright.
   Whole rows stay where they are: only the keys and parent ids are shuffled,
   in narrow columns, and the values that clash or lack a parent, a small
   fraction, are sent to the rows. Copies of a row share its keys, so only
   clashing and invalid rows are ever compared as a whole.
2. The remaining *contested* rows are closed under key sharing and are a
   small fraction of the table. They are resolved in rounds: a row is decided
   once no undecided row precedes it in any of its key groups - kept when no
   earlier row of its groups was kept, conflict otherwise. Every round decides
   at least the earliest undecided row; on real data two or three rounds
   suffice (greedy parallel rounds in the sense of Blelloch, Fineman and Shun,
   "Greedy Sequential Maximal Independent Set and Matching are Parallel on
   Average", SPAA 2012). Each round is written to cut lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from releaselab.functions.labels import parse_iso_date
from releaselab.session import new_run_dir
from releaselab.sources.versions import path_exists

ACCEPTED, INVALID, CONFLICT, ORPHAN = "accepted", "invalid", "conflict", "orphan"
#: Orphans of earlier deliveries that a load stored, because their parent has arrived.
RELEASED = "released"


@dataclass(frozen=True)
class TableSpec:
    """Validation rules of one base table."""

    name: str
    id_col: str
    second_col: str                    # second report column (name, code or batch id)
    not_null: tuple[str, ...]
    rules: tuple[tuple[str, str], ...]  # (reason, SQL condition that is TRUE when broken)
    keys: tuple[tuple[str, ...], ...]  # unique keys in reason order
    parent: tuple[str, str] | None = None  # (column, parent table)
    columns: tuple[str, ...] = field(default=())


POLYMER_SPEC = TableSpec(
    name="polymers", id_col="polymer_id", second_col="polymer_name",
    not_null=("polymer_id", "polymer_name", "polymer_type"),
    rules=(),
    keys=(("polymer_id",), ("polymer_name",)),
    columns=("polymer_id", "polymer_name", "polymer_type", "molecular_weight_kda",
             "supplier", "created_at"),
)

FORMULATION_SPEC = TableSpec(
    name="formulations", id_col="formulation_id", second_col="formulation_code",
    not_null=("formulation_id", "formulation_code", "polymer_id", "polymer_conc_pct",
              "mixing_speed_rpm", "temperature_c", "drug_loading_pct", "solvent"),
    rules=(
        ("range:polymer_conc_pct", "NOT (polymer_conc_pct BETWEEN 1 AND 50)"),
        ("range:mixing_speed_rpm", "NOT (mixing_speed_rpm BETWEEN 100 AND 1200)"),
        ("range:drug_loading_pct", "NOT (drug_loading_pct BETWEEN 1 AND 40)"),
    ),
    keys=(("formulation_id",), ("formulation_code",)),
    parent=("polymer_id", "polymers"),
    columns=("formulation_id", "formulation_code", "polymer_id", "polymer_conc_pct",
             "mixing_speed_rpm", "temperature_c", "drug_loading_pct", "solvent", "created_at"),
)

BATCH_SPEC = TableSpec(
    name="batches", id_col="batch_id", second_col="batch_code",
    not_null=("batch_id", "batch_code", "formulation_id", "batch_date", "is_valid"),
    rules=(
        ("date:batch_date", "__bad_date"),
        ("range:is_valid", "NOT (is_valid IN (0, 1))"),
        ("range:yield_pct", "NOT (yield_pct BETWEEN 0 AND 100)"),
    ),
    keys=(("batch_id",), ("batch_code",)),
    parent=("formulation_id", "formulations"),
    columns=("batch_id", "batch_code", "formulation_id", "batch_date", "is_valid", "yield_pct",
             "failure_reason", "notes", "created_at"),
)

RELEASE_SPEC = TableSpec(
    name="release_profiles", id_col="measurement_id", second_col="batch_id",
    not_null=("measurement_id", "batch_id", "time_point_hours", "cumulative_release_pct",
              "ph_value"),
    rules=(
        ("range:time_point_hours", "time_point_hours < 0"),
        ("range:cumulative_release_pct", "NOT (cumulative_release_pct BETWEEN 0 AND 100)"),
    ),
    keys=(("measurement_id",), ("batch_id", "time_point_hours")),
    parent=("batch_id", "batches"),
    columns=("measurement_id", "batch_id", "time_point_hours", "cumulative_release_pct",
             "ph_value", "created_at"),
)

SPECS = {s.name: s for s in (POLYMER_SPEC, FORMULATION_SPEC, BATCH_SPEC, RELEASE_SPEC)}


def key_name(cols: tuple[str, ...]) -> str:
    return ",".join(cols)


def _broken(condition: str) -> Column:
    """TRUE when a rule is broken; a NULL operand never breaks a range rule."""
    if condition == "__bad_date":
        return F.col("batch_date").isNotNull() & parse_iso_date("batch_date").isNull()
    return F.coalesce(F.expr(condition), F.lit(False))


def rule_checks(spec: TableSpec) -> list[tuple[str, Column]]:
    """All rules of a table in checking order as (reason, broken) pairs."""
    checks = [(f"null:{c}", F.col(c).isNull()) for c in spec.not_null]
    checks += [(reason, _broken(cond)) for reason, cond in spec.rules]
    return checks


def first_broken_rule(spec: TableSpec) -> Column:
    """The reason of the first broken rule, or NULL when the row is valid."""
    expr = None
    for reason, broken in rule_checks(spec):
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def _order_struct(spec: TableSpec, tier: Column) -> Column:
    """Total order of rows: stored rows first, then (created_at, id), then the
    remaining columns in table order with NULLs first, which breaks ties
    between distinct rows deterministically."""
    rest = [c for c in spec.columns if c not in ("created_at", spec.id_col)]
    return F.struct(tier.alias("tier"), F.col("created_at").alias("created_at"),
                    F.col(spec.id_col).alias("id"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)])


def row_order(spec: TableSpec) -> Column:
    """The order in which a load takes a table's rows."""
    return _order_struct(spec, F.lit(1))


#: Values of columns that a delivery's files may leave out.
DEFAULTS = {
    "formulations": {"temperature_c": 25.0},
    "batches": {"is_valid": 1},
    "release_profiles": {"ph_value": 6.8},
}


def fill_omitted_columns(delivery: DataFrame, spec: TableSpec, loaded_at: str | None = None) -> DataFrame:
    """The delivery with each column that its files lack set to the default; nulls that were sent stay.

    An omitted ``created_at`` becomes ``loaded_at``, the time of the load as
    'yyyy-MM-dd HH:mm:ss'. Keep that time when a load is repeated: its rows are
    then recognised as stored.
    """
    defaults = DEFAULTS.get(spec.name, {}) | ({"created_at": loaded_at} if loaded_at else {})
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in delivery.columns}
    return delivery.withColumns(missing).select(*spec.columns)


#: Up to so many key values are sent to every task, which spares the whole rows a shuffle.
_MOST_SENT = 10_000_000


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to a fresh folder and read from there."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """The jobs' results; small jobs leave most of a cluster idle when they wait for each other."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def _flagged(rows: DataFrame, flag: str, found: DataFrame, on: tuple[str, ...], name: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows with ``flag`` set where they hold one of the distinct values written as ``found``; and those values, or None when there are none."""
    found = found.select(*on, F.lit(True).alias("__held"))
    count = found.count()
    if not count:
        return rows, None
    sent = count <= _MOST_SENT
    found = F.broadcast(found) if sent else found
    marked = (rows.join(found, list(on), "left")
              .select(*[c for c in rows.columns if c != flag], (F.col(flag) | F.col("__held").isNotNull()).alias(flag)))
    # Too many values to send: the rows are shuffled for them once, not for every later use.
    return marked if sent else _written(marked, f"{name}-rows"), found.drop("__held")


def _clashing_values(rows: DataFrame, key: tuple[str, ...], stored: DataFrame | None) -> DataFrame:
    """Values of a key that several valid rows hold, unless all of them are known to clash already."""
    held = rows.where(F.col("__invalid").isNull()).select(*key, "__clash")
    if stored is not None:
        held = held.unionByName(stored.select(*key, F.lit(False).alias("__clash")))
    return (held.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.min("__clash").alias("__known"))
            .where((F.col("__n") > 1) & ~F.col("__known")).select(*key))


def _resolve_contested(contested: DataFrame, spec: TableSpec, touched: DataFrame | None) -> DataFrame:
    """Mark rows that share keys kept or conflict under insert-or-ignore.

    ``touched`` are the stored rows that share a key with them; these precede
    every other row and win every key clash. Returns the rows with ``kept``
    (boolean) and ``conflict_key`` (the first key, in key order, held by an
    earlier kept row). Each round decides the earliest open row at least, so
    chains of clashes of any length come to an end.
    """
    keys = spec.keys
    state = (contested.withColumn("__ord", _order_struct(spec, F.lit(1)))
             .withColumn("kept", F.lit(None).cast("boolean"))
             .withColumn("conflict_key", F.lit(None).cast("string"))
             .withColumn("__stored", F.lit(False)))
    if touched is not None:
        pre = (touched.select(*spec.columns).distinct()
               .withColumn("copies", F.lit(0).cast("bigint"))
               .withColumn("__orphan", F.lit(False))
               .withColumn("__ord", _order_struct(spec, F.lit(0)))
               .withColumn("kept", F.lit(True))
               .withColumn("conflict_key", F.lit(None).cast("string"))
               .withColumn("__stored", F.lit(True)))
        state = state.unionByName(pre.select(*state.columns))

    # Rows that only had copies are alone now that these have collapsed.
    alone = reduce(lambda a, b: a & b, [F.count(F.lit(1)).over(Window.partitionBy(*key)) == 1 for key in keys])
    state = _written(state.withColumn("__alone", alone), f"contested-{spec.name}")
    settled = state.where("__alone").withColumn("kept", F.lit(True)).drop("__alone")
    state = state.where("NOT __alone").drop("__alone")
    pending = F.col("kept").isNull() | (~F.col("kept") & F.col("conflict_key").isNull())
    while state.where(pending).limit(1).count() > 0:
        state = _written(_resolution_round(state, keys), f"contested-{spec.name}")
    return settled.unionByName(state).where(~F.col("__stored")).drop("__ord", "__stored")


def _resolution_round(state: DataFrame, keys) -> DataFrame:
    ord_c = F.col("__ord")
    joined = state
    for i, key in enumerate(keys):
        stats = state.groupBy(*key).agg(
            F.min(F.when(F.col("kept").isNull(), ord_c)).alias(f"__und{i}"),
            F.min(F.when(F.col("kept"), ord_c)).alias(f"__kep{i}"),
        )
        joined = joined.join(stats, list(key), "inner")
    ready = reduce(lambda a, b: a & b, [
        F.col(f"__und{i}").isNull() | (F.col(f"__und{i}") >= ord_c) for i in range(len(keys))])
    earlier_kept = [F.coalesce(F.col(f"__kep{i}") < ord_c, F.lit(False)) for i in range(len(keys))]
    any_kept = reduce(lambda a, b: a | b, earlier_kept)
    first_key = None
    for i, key in enumerate(keys):
        label = F.lit(f"key:{key_name(key)}")
        first_key = F.when(earlier_kept[i], label) if first_key is None else first_key.when(earlier_kept[i], label)
    new_kept = (F.when(F.col("kept").isNotNull(), F.col("kept"))
                .when(any_kept, F.lit(False))
                .when(ready, F.lit(True)))
    new_reason = F.when(F.col("conflict_key").isNotNull(), F.col("conflict_key")).when(
        (new_kept == F.lit(False)) & ready, first_key)
    drop = [f"__und{i}" for i in range(len(keys))] + [f"__kep{i}" for i in range(len(keys))]
    return (joined.withColumn("__new_kept", new_kept)
            .withColumn("conflict_key", new_reason)
            .withColumn("kept", F.col("__new_kept"))
            .drop("__new_kept", *drop)
            .select(*state.columns))


@dataclass
class LoadResult:
    """Outcome of one table load.

    ``report`` has one row per distinct incoming row with all given columns,
    ``copies``, ``status`` and ``reason``. It is a view of the incoming rows
    until :meth:`written` stores it.
    """

    spec: TableSpec
    report: DataFrame

    def written(self) -> LoadResult:
        """The outcome with its report stored, for jobs that read it more than once."""
        return LoadResult(self.spec, _written(self.report, f"load-{self.spec.name}"))

    @property
    def accepted(self) -> DataFrame:
        return self.report.where(F.col("status") == ACCEPTED).select(*self.spec.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.report.where(F.col("status") != ACCEPTED)

    def summary_columns(self) -> DataFrame:
        """The report as the load contract lists it."""
        s = self.spec
        return self.report.select(s.id_col, s.second_col, "created_at", "copies", "status", "reason")


def load_table(spark: SparkSession, raw: DataFrame, spec: TableSpec,
               accepted_parents: DataFrame | None = None,
               stored: DataFrame | None = None) -> LoadResult:
    """Validate ``raw`` rows of one table and decide every row's fate.

    ``accepted_parents`` are the accepted rows of the parent table (needed when
    the table has a parent); ``stored`` are rows already in the target table.
    """
    if spec.parent is not None and accepted_parents is None:
        raise ValueError(f"{spec.name} needs the accepted rows of {spec.parent[1]}")
    rows = (raw.select(*spec.columns, first_broken_rule(spec).alias("__invalid"))
            .withColumns({"__clash": F.lit(False), "__orphan": F.lit(False)}))
    incoming = rows

    def clashes() -> tuple[DataFrame, bool, list[DataFrame]]:
        rows, clashing, touched = incoming, False, []
        for key in spec.keys:
            name = f"clashes-{spec.name}"
            rows, values = _flagged(rows, "__clash", _written(_clashing_values(rows, key, stored), name), key, name)
            clashing |= values is not None
            if values is not None and stored is not None:
                touched.append(stored.select(*spec.columns).join(values, list(key), "left_semi").select(*spec.columns))
        return rows, clashing, touched

    def missing_parents() -> DataFrame:
        column = spec.parent[0]
        return _written(incoming.where(F.col("__invalid").isNull()).select(column).distinct()
                        .join(accepted_parents.select(column), column, "left_anti"), f"missing-{spec.parent[1]}")

    if spec.parent is None:
        rows, clashing, touched = clashes()
    else:
        (rows, clashing, touched), missing = _side_by_side(spark, clashes, missing_parents)
        rows, _ = _flagged(rows, "__orphan", missing, spec.parent[:1], f"missing-{spec.parent[1]}")

    # Invalid and clashing rows are few, and only they can have copies.
    apart = F.col("__invalid").isNotNull() | F.col("__clash")
    compared = _written(rows.where(apart).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")), f"compared-{spec.name}")
    no_reason = F.lit(None).cast("string")
    stored_as = F.when(F.col("__orphan"), ORPHAN).otherwise(ACCEPTED)
    parent_reason = F.when(F.col("__orphan"), F.lit(f"parent:{spec.parent[0]}")) if spec.parent else no_reason
    fates = [(rows.where(~apart).withColumn("copies", F.lit(1).cast("bigint")), stored_as, parent_reason),
             (compared.where(F.col("__invalid").isNotNull()), F.lit(INVALID), F.col("__invalid"))]
    if clashing:
        contested = compared.where(F.col("__invalid").isNull()).drop("__invalid", "__clash")
        resolved = _resolve_contested(contested, spec, reduce(DataFrame.unionByName, touched) if touched else None)
        fates.append((resolved, F.when(~F.col("kept"), CONFLICT).otherwise(stored_as), F.coalesce("conflict_key", parent_reason)))
    return LoadResult(spec, reduce(DataFrame.unionByName, [
        part.select(*spec.columns, "copies", status.alias("status"), reason.alias("reason"))
        for part, status, reason in fates]))


class OrphanRowsError(RuntimeError):
    """A load met rows whose parent is not stored; nothing was stored."""


def _stored_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, without rows where nothing is stored there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def store_load(spark: SparkSession, delivery: DataFrame, spec: TableSpec, database: str,
               fail_on_orphans: bool = True, stored_in: int | None = None) -> dict[str, int]:
    """Load a delivery into the lasting table ``database``/<name>; returns new rows by status.

    Rejected rows go to ``database``/quarantine/<name> with status and reason.
    With ``fail_on_orphans`` a row whose parent isn't stored stops the load:
    no row is stored and :class:`OrphanRowsError` is raised. Without it such
    rows wait in the quarantine. They keep their keys taken, and the first load
    after their parent was stored stores them too.

    Nothing stored is changed or removed. Rows already stored, waiting, or
    rejected by a finished load are passed over, so loading a delivery again
    after it ended or was stopped adds only what is missing. ``stored_in``
    labels the rows that this load stores, in a column of that name; parents
    that were stored under a later label don't count yet.
    """
    table, quarantine = f"{database}/{spec.name}", f"{database}/quarantine/{spec.name}"
    rows = delivery.select(*spec.columns)
    stored = _stored_table(spark, table, rows.schema)
    held_schema = T.StructType(rows.schema.fields + [
        T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
        T.StructField("finished", T.BooleanType())])
    held = _stored_table(spark, quarantine, held_schema)
    orphans = (F.col("status") == ORPHAN) & F.col("finished")
    parents = None
    if spec.parent is not None:
        parent = SPECS[spec.parent[1]]
        parents = _stored_table(spark, f"{database}/{parent.name}", f"{parent.id_col} bigint, stored_in bigint")
        if stored_in is not None:
            parents = parents.where(F.col("stored_in").isNull() | (F.col("stored_in") <= stored_in))
        parents = parents.select(parent.id_col)

    def still_waiting() -> DataFrame | None:
        if spec.parent is None or not path_exists(spark, quarantine):
            return None
        # Written first, the few waiting rows go to the stored ones, which then need no shuffle.
        waiting = _written(held.where(orphans).select(*spec.columns), f"orphans-{spec.name}")
        ids = stored.select(spec.id_col).join(waiting.select(spec.id_col), spec.id_col, "left_semi")
        return _written(waiting.join(ids, spec.id_col, "left_anti"), f"waiting-{spec.name}")

    waiting, (count, first, last) = _side_by_side(
        spark, still_waiting, lambda: rows.agg(F.count(F.lit(1)), F.min("created_at"), F.max("created_at")).first())
    new, counts = stored.limit(0), {}
    if count:
        # A row that was delivered before has the same load time, so only that period is compared in full.
        period = F.col("created_at").between(first, last) | F.col("created_at").isNull()
        known = stored.where(period).unionByName(held.where(F.col("finished") & period).select(*spec.columns))
        if known.limit(1).count():
            rows = _written(rows.subtract(known), f"new-{spec.name}")
        taken = stored if waiting is None else stored.unionByName(waiting)

        report = load_table(spark, rows, spec, parents, taken).written().report.drop("copies")
        counts = {r["status"]: r["n"] for r in report.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        new = report.where(F.col("status") == ACCEPTED).select(*spec.columns)
    stopped = fail_on_orphans and counts.get(ORPHAN, 0) > 0

    def reject() -> None:
        if set(counts) - {ACCEPTED}:
            (report.where(F.col("status") != ACCEPTED).withColumn("finished", F.lit(not stopped))
             .subtract(held.where(period)).write.mode("append").parquet(quarantine))

    def release() -> DataFrame | None:
        if waiting is None or stopped:
            return None
        column, parent = spec.parent[0], SPECS[spec.parent[1]]
        released = waiting.join(parents.select(F.col(parent.id_col).alias(column)), column, "left_semi").select(*spec.columns)
        # Written aside first, so that the table isn't read and appended to by one job.
        return _written(released, f"released-{spec.name}")

    _, released = _side_by_side(spark, reject, release)
    if stopped:
        raise OrphanRowsError(f"{spec.name}: {counts[ORPHAN]} rows reference missing {spec.parent[1]}; nothing stored")
    if released is not None and (freed := released.count()):
        new, counts[RELEASED] = new.unionByName(released), freed
    if counts.get(ACCEPTED) or counts.get(RELEASED) or not path_exists(spark, table):
        (new.withColumn("stored_in", F.lit(stored_in).cast("bigint"))
         .write.mode("append").parquet(table, compression="zstd"))
    return counts


def delivery_year() -> Column:
    """The year of a row's load time, by which deliveries are told apart."""
    return F.substring("created_at", 1, 4).try_cast("bigint")


def delivery_years(tables: dict[str, DataFrame]) -> list[int]:
    """All years in which any of the tables has a row, in order."""
    years = reduce(DataFrame.union, [rows.select(delivery_year().alias("year")) for rows in tables.values()])
    return sorted(r["year"] for r in years.where("year is not null").distinct().collect())


def load_by_year(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> None:
    """Load the rows of all tables into lasting tables as yearly deliveries, parents first.

    Orphans wait in the quarantine until the delivery that stores their parent.
    A table's delivery is loaded once the one before it and the same year's
    parents are stored, so the tables don't wait for each other's later rows.
    A run that was stopped can be started again.
    """
    loads: dict[tuple[int, str], Future] = {}

    def divided(name: str) -> DataFrame:
        # Sorted into years once: each load reads its rows several times, and would read all other years' rows with them.
        rows, path = tables[name].withColumn("__year", delivery_year()), new_run_dir(spark, f"deliveries-{name}")
        rows.where("__year is not null").write.partitionBy("__year").parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    def load(year: int, name: str, after: list[Future]) -> None:
        for earlier in after:
            earlier.result()
        store_load(spark, deliveries[name].where(F.col("__year") == year), SPECS[name], database, False, year)

    deliveries = dict(zip(tables, _side_by_side(spark, *[partial(divided, name) for name in tables])))
    years = sorted(r["__year"] for r in reduce(DataFrame.union, [rows.select("__year") for rows in deliveries.values()]).distinct().collect())
    with ThreadPoolExecutor(len(tables)) as pool:
        for before, year in zip([None, *years], years):
            for name in tables:
                parent = SPECS[name].parent
                needs = [(before, name), *([(year, parent[1])] if parent else [])]
                loads[year, name] = pool.submit(inheritable_thread_target(spark)(load), year, name, [loads[n] for n in needs if n in loads])
    for done in loads.values():
        done.result()


def merge_delivery(spark: SparkSession, stored: DataFrame, delivery: DataFrame,
                   accepted_parents: DataFrame, spec: TableSpec = RELEASE_SPEC) -> DataFrame:
    """Merge a later delivery into stored rows; stored rows win every key clash.

    Delivery rows are validated as the load does and resolved with the stored
    rows counted as earlier kept rows, so a row is appended only when no
    stored or earlier appended row holds one of its keys and its parent is
    accepted. Stored rows are returned unchanged; merging the same delivery
    again appends nothing.
    """
    appended = load_table(spark, delivery, spec, accepted_parents, stored=stored).accepted
    return stored.select(*spec.columns).unionByName(appended.select(*spec.columns))
