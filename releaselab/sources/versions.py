"""Stored tables that are replaced as a whole, without a moment in which readers find none.

A table's folder holds one folder per version and a pointer to the current one. A
version is written first and then named by the pointer, an empty file whose creation
is a single step on every file system. A run that stops halfway leaves a folder that
nothing points to, so readers keep the version before. Earlier versions stay on disk,
because jobs may still be reading them; the storage's own clean-up can expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINTERS = "_current"


def _place(spark: SparkSession, path: str):
    """The file system of a path, and the path as that system takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def _number(version: str) -> int:
    return int(version.rsplit("/", 1)[-1].split("-")[0])


def current_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """The folder of the version of ``table`` with the largest number, or None; with ``before``, of those with smaller numbers."""
    files, pointers = _place(spark, f"{table}/{_POINTERS}")
    if not files.exists(pointers):
        return None
    names = [entry.getPath().getName() for entry in files.listStatus(pointers)]
    names = [name for name in names if before is None or _number(name) < before]
    return f"{table}/{max(names, key=lambda name: (_number(name), name))}" if names else None


def replace_version(spark: SparkSession, table: str, write: Callable[[str], None], number: int | None = None) -> str:
    """Let ``write`` fill a new folder, then make it the current version; returns the folder.

    Versions count up unless they are given a ``number``, such as the year they show.
    """
    if number is None:
        before = current_version(spark, table)
        number = _number(before) + 1 if before else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    write(f"{table}/{name}")
    files, pointer = _place(spark, f"{table}/{_POINTERS}/{name}")
    files.create(pointer, False).close()
    return f"{table}/{name}"


def replace_table(rows: DataFrame, table: str, partition_by: Sequence[str] = (), number: int | None = None,
                  after: Callable[[], object] | None = None) -> str:
    """Store ``rows`` as Parquet in place of the version before, which they may be read from.

    The new version is written first and becomes current once ``after`` has returned.
    """
    def write(path: str) -> None:
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        if after:
            after()
    return replace_version(rows.sparkSession, table, write, number)


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a table that was stored with :func:`replace_table`."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no version of {table} is stored")
    return (spark.read.schema(schema) if schema else spark.read).parquet(version)
