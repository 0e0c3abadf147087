"""Sums of arrays that tasks return."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Arrays that one task adds up.
FAN_IN = 32


def array_sum(arrays: DataFrame, dtype: type) -> np.ndarray | None:
    """Sum the equally long arrays in the binary column ``values``; None without rows.

    ``arrays`` has about one row per partition. Tasks add up ``FAN_IN`` of them at
    a time, level by level, and one sum reaches the caller.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                x = np.frombuffer(x.as_buffer(), dtype)
                total = x.copy() if total is None else np.add(total, x, out=total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["values"])

    arrays, left = arrays.select("values"), arrays.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // FAN_IN)
        arrays = arrays.repartition(left).mapInArrow(add, "values binary")
    rows = arrays.mapInArrow(add, "values binary").collect()
    return sum(np.frombuffer(r[0], dtype) for r in rows) if rows else None
