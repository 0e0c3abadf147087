"""Cutting the lineage of a frame with files that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from releaselab.session import checkpoint_dir


#: Rows in a file of a table whose size is known to be small.
ROWS = 1_000_000


def checkpointed(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Compute ``df`` once into the folder of ``spark.checkpoint.dir`` and read it from there.

    The files survive lost executors, and Spark removes them when nothing refers
    to them. Where the number of ``rows`` is known, about, small tables go to few files.
    """
    if rows is not None:
        df = df.coalesce(-(-rows // ROWS) or 1)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
