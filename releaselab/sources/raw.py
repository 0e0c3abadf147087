"""Raw laboratory tables as the load jobs receive them.

Every table is read with an explicit schema, so a scan never infers types
and Parquet projection and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POLYMERS = T.StructType([
    T.StructField("polymer_id", T.LongType()),
    T.StructField("polymer_name", T.StringType()),
    T.StructField("polymer_type", T.StringType()),
    T.StructField("molecular_weight_kda", T.DoubleType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

KINETIC_PARAMS = T.StructType([
    T.StructField("polymer_id", T.LongType()),
    T.StructField("rate_k", T.DoubleType()),
    T.StructField("exponent_n", T.DoubleType()),
    T.StructField("plateau_pct", T.DoubleType()),
])

FORMULATIONS = T.StructType([
    T.StructField("formulation_id", T.LongType()),
    T.StructField("formulation_code", T.StringType()),
    T.StructField("polymer_id", T.LongType()),
    T.StructField("polymer_conc_pct", T.DoubleType()),
    T.StructField("mixing_speed_rpm", T.LongType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("drug_loading_pct", T.DoubleType()),
    T.StructField("solvent", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_code", T.StringType()),
    T.StructField("formulation_id", T.LongType()),
    T.StructField("batch_date", T.StringType()),
    T.StructField("is_valid", T.IntegerType()),
    T.StructField("yield_pct", T.DoubleType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

RELEASE_PROFILES = T.StructType([
    T.StructField("measurement_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("time_point_hours", T.DoubleType()),
    T.StructField("cumulative_release_pct", T.DoubleType()),
    T.StructField("ph_value", T.DoubleType()),
    T.StructField("created_at", T.StringType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "polymers": POLYMERS,
    "kinetic_params": KINETIC_PARAMS,
    "formulations": FORMULATIONS,
    "batches": BATCHES,
    "release_profiles": RELEASE_PROFILES,
}

#: The four tables that go through validation, in dependency order.
BASE_TABLES = ("polymers", "formulations", "batches", "release_profiles")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``folder`` with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def folder_stamp(spark: SparkSession, folder: str) -> tuple:
    """Size, file count and change time of each raw table; it changes when files arrive, go or change."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for name in RAW_SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            held = fs.getContentSummary(path)
            stamps.append((name, held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(stamps)


def stream_parquet(spark: SparkSession, path: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet at ``path`` read as a file stream with an explicit schema.

    A file stream watches a folder, so a table stored as one file is read by
    watching its folder for that file name only; a table stored as a folder
    of part files is watched as it is.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def read_raw_stream(spark: SparkSession, folder: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a file stream with its explicit schema."""
    return stream_parquet(spark, table_path(folder, name), RAW_SCHEMAS[name], max_files_per_trigger)
