"""Headed UTF-8 CSV import and export that round-trips every value.

Texts keep commas, double quotes, line breaks, outer white space and
non-ASCII characters; NULL and the empty text stay distinct (NULL is an
empty unquoted field, the empty text a quoted ``""``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from releaselab.operators.master import MASTER_COLUMNS, MASTER_TYPES

_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

_SPARK_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
                "date": T.DateType(), "boolean": T.BooleanType()}

MASTER_SCHEMA = T.StructType([T.StructField(c, _SPARK_TYPES[MASTER_TYPES[c]]) for c in MASTER_COLUMNS])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV parts into the new folder ``path``."""
    df.write.options(**_OPTIONS).csv(path)


# The reader reports a quoted empty field as this marker (a NUL character,
# which never occurs in lab texts) so it is not confused with NULL, and the
# marker is turned back into the empty text.
_EMPTY_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV; with no schema, column types are inferred from the data."""
    reader = (spark.read.options(**_OPTIONS).option("multiLine", "true")
              .option("emptyValue", _EMPTY_MARKER))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, MASTER_SCHEMA)
