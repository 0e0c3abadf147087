"""Joins in which one key may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are spread over.
SALTS = 16


def salted_join(many: DataFrame, one: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``many`` rows per key to ``one`` row per key, which is copied to each of ``SALTS`` parts of the key's rows."""
    salt = F.pmod(F.xxhash64(*many.columns), F.lit(SALTS)).cast("int")
    copies = one.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return many.withColumn("salt", salt).join(copies, [key, "salt"], how).drop("salt")
