"""Scheduled jobs: each runs a group of named jobs in order and stores every output.

A run writes each step's result as Parquet under a fresh folder of the
session's shared storage, so a lost executor costs at most the step it was
working on, and later steps read the written tables instead of recomputing
their lineage. Each job returns its run log: one row per step with the
number of rows written and where they went.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselab.operators import audit, dashboard, reports, statistics
from releaselab.operators.loads import ACCEPTED, CONFLICT, INVALID, ORPHAN, SPECS, delivery_year, delivery_years, store_load
from releaselab.operators.master import master_analytical, version_changes
from releaselab.plans import queries as q
from releaselab.plans.lab import Lab
from releaselab.session import new_run_dir
from releaselab.sources.raw import BASE_TABLES, read_raw
from releaselab.sources.versions import replace_table

#: A step's name, and what builds its result from the stored results of the steps before it.
Step = tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]


def run_steps(spark: SparkSession, run_name: str, steps: Sequence[Step],
              output: str | None = None) -> DataFrame:
    """Write every step's result in order and return the run log (step_no, step, rows, path)."""
    root = output or new_run_dir(spark, run_name)
    logs, done = [], {}
    for number, (name, build) in enumerate(steps, start=1):
        path = f"{root}/{name}"
        build(done).write.parquet(path)
        done[name] = spark.read.parquet(path)
        logs.append(done[name].agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(number).alias("step_no"), F.lit(name).alias("step"),
                            "rows", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, logs)


def _named(spark: SparkSession, folder: str, names: Sequence[str], follow_ups: dict[str, Callable] | None = None) -> list[Step]:
    """Steps of named jobs; ``follow_ups`` are built from stored results, so that no join of all readings runs again for them."""
    jobs = {name: lambda done, name=name: getattr(q, name)(spark, folder) for name in names}
    return list((jobs | (follow_ups or {})).items())


def database_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load polymers, formulations, batches and readings in dependency order.

    Each table is validated against its rules and its already stored
    parent table, and its accepted rows are stored in place of the version
    before. Returns per table how many distinct incoming rows were accepted,
    invalid, in key conflict or orphaned, how many raw rows arrived, and where
    the stored version lies.
    """
    lab = Lab.of(spark, folder)
    frames = []
    for number, name in enumerate(BASE_TABLES, start=1):
        report = lab.report(name)
        path = replace_table(lab.accepted(name), lab.lasting(name))
        status = F.col("status")
        frames.append(report.agg(
            F.sum("copies").alias("incoming_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(status == ACCEPTED, 1)).alias("accepted"),
            F.count(F.when(status == INVALID, 1)).alias("invalid"),
            F.count(F.when(status == CONFLICT, 1)).alias("conflict"),
            F.count(F.when(status == ORPHAN, 1)).alias("orphan"),
        ).select(F.lit(number).alias("step_no"), F.lit(name).alias("table_name"), "*", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, frames)


def database_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's rows into lasting tables as yearly deliveries; orphans wait until their parent is stored.

    Returns every stored row with the year it was delivered in and the year of
    the delivery that stored it.
    """
    database = Lab.of(spark, folder).database()
    return reduce(DataFrame.union, [
        spark.read.parquet(f"{database}/{name}").select(
            F.lit(name).alias("table_name"), F.col(SPECS[name].id_col).alias("row_id"), delivery_year().alias("delivery"), "stored_in")
        for name in BASE_TABLES])


def master_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored master table after every yearly delivery; returns what each version added and changed.

    A version has the readings stored by the end of its year, and their
    ``measurement_id``. Readers find the version before until the new one is complete.
    """
    lab = Lab.of(spark, folder)
    database = lab.database()
    table = f"{database}/master"

    def store(year: int, earlier: Future | None) -> str:
        so_far = Lab(spark, stored={name: spark.read.parquet(f"{database}/{name}").where(F.col("stored_in") <= year) for name in BASE_TABLES})
        rows = master_analytical(so_far.clean_readings(), so_far.dimension(), "measurement_id")
        # Written beside other versions, but shown to readers only after the one before.
        return replace_table(rows, table, number=year, after=earlier.result if earlier else None)

    years, versions = delivery_years({name: lab.raw(name) for name in BASE_TABLES}), []
    with ThreadPoolExecutor(3) as pool:
        for year in years:
            versions.append(pool.submit(inheritable_thread_target(spark)(store), year, versions[-1] if versions else None))
    shown = [spark.read.parquet(version.result()) for version in versions]
    return reduce(DataFrame.union, [
        version_changes(version, before).select(F.lit(year).cast("bigint").alias("delivery"), "*")
        for year, version, before in zip(years, shown, [None, *shown])])


def store_database(spark: SparkSession, folder: str, database: str,
                   fail_on_orphans: bool = True) -> dict[str, dict[str, int]]:
    """Load a folder of raw tables into the lasting tables under ``database``, parents first.

    Returns the number of new rows by table and status. See
    :func:`~releaselab.operators.loads.store_load` for orphans and repeated loads.
    """
    return {name: store_load(spark, read_raw(spark, folder, name), SPECS[name], database, fail_on_orphans)
            for name in BASE_TABLES}


def sql_report_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The four analytical reports on the stored tables, then their follow-up analyses of the stored reports."""
    steps = _named(spark, folder, (
        "polymer_performance", "concentration_effect", "formulation_ranking",
        "release_classification", "release_type_counts", "dominant_release_type",
        "concentration_steps", "concentration_span", "most_tunable_polymer",
        "best_per_polymer", "polymer_endpoint_average", "batch_quality_summary"), {
            "release_type_counts": lambda done: reports.release_type_counts(done["release_classification"]),
            "dominant_release_type": lambda done: reports.dominant_release_type(done["release_classification"]),
            "concentration_steps": lambda done: reports.concentration_steps(done["concentration_effect"]),
            "concentration_span": lambda done: reports.concentration_span(done["concentration_effect"]),
            "most_tunable_polymer": lambda done: reports.most_tunable_polymer(done["concentration_span"]),
            "best_per_polymer": lambda done: reports.best_per_polymer(done["formulation_ranking"]),
        })
    return run_steps(spark, "sql_report_run", steps, output)


def cleaning_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Audit, clean, join and enrich the stored tables, store master and summary, then the statistics."""
    lab = Lab.of(spark, folder)
    steps = _named(spark, folder, (
        "table_shapes", "null_audit", "duplicate_keys", "orphan_rows", "value_ranges",
        "validity_counts", "clean_batches", "clean_release_profiles",
        "master_analytical", "formulation_summary", "null_totals_after_cleaning",
        "grid_check", "column_inventory", "describe_endpoint", "polymer_statistics",
        "driver_correlations", "polymer_correlations", "correlation_matrix",
        "concentration_trendline", "regression_evidence", "headline_findings", "overall_means"), {
            "null_totals_after_cleaning": lambda done: audit.null_totals({
                "polymers": lab.accepted("polymers"), "formulations": lab.accepted("formulations"),
                "batches": done["clean_batches"], "release_profiles": done["clean_release_profiles"]}),
            "headline_findings": lambda done: statistics.headline_findings(done["polymer_statistics"], lab.endpoint()),
        })
    return run_steps(spark, "cleaning_run", steps, output)


def eda_chart_data(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Datasets behind the exploratory charts, from the stored master table and summary."""
    steps = _named(spark, folder, (
        "mean_profiles", "concentration_effect", "endpoint_slice", "polymer_statistics",
        "correlation_matrix", "concentration_trendline", "release_type_counts",
        "ranking_table", "monthly_batches", "monthly_polymer_endpoint"))
    return run_steps(spark, "eda_chart_data", steps, output)


def dashboard_refresh(spark: SparkSession, folder: str, polymers: Sequence[str] | None = None,
                      hour: int = 48, output: str | None = None) -> DataFrame:
    """Recompute every dashboard panel for one polymer selection (None = all) and one hour.

    Panels over all hours or over batches follow the selection alone.
    """
    lab = Lab.of(spark, folder)
    master = dashboard.select_polymers(lab.master(), polymers)
    batches = dashboard.select_polymers(lab.batch_level(), polymers)
    ranking = dashboard.hourly_ranking(master, None, [hour])
    steps: list[Step] = [
        ("dashboard_kpis", lambda done: q.dashboard_kpis(spark, folder, polymers, hour)),
        ("profile_pivot", lambda done: q.profile_pivot(spark, folder, polymers)),
        ("mean_profiles", lambda done: dashboard.mean_profiles(master)),
        ("formulation_stats", lambda done: q.formulation_stats(spark, folder, polymers, hour)),
        ("endpoint_slice", lambda done: q.endpoint_slice(spark, folder, polymers, hour)),
        ("ranking_table", lambda done: ranking),
        ("top_formulations", lambda done: ranking.where(F.col("position") <= 5)),
        ("best_in_class", lambda done: ranking.where("is_best")),
        ("trendlines", lambda done: dashboard.hourly_trendlines(master, None, [hour])),
        ("study_timeline", lambda done: dashboard.study_timeline(batches, dashboard.monthly_batches(batches))),
        ("monthly_batches", lambda done: dashboard.monthly_batches(batches)),
        ("behaviour_disagreement", lambda done: dashboard.behaviour_disagreement(batches, lab.summary())),
    ]
    return run_steps(spark, "dashboard_refresh", steps, output)
