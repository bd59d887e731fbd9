"""Distributed per-key lookups with a caller-supplied function.

The function is called once per distinct key, in Arrow batches on the
executors, and its records are widened into columns. Keys are
de-duplicated first (a partial aggregate), then spread evenly over
``partitions`` tasks by hash, which also bounds how many lookups run at
once. The function must be deterministic: Spark may retry a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_by_key(keys: DataFrame, key: str, fn: Callable[[pd.Series], pd.DataFrame],
                  schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Call ``fn`` for every distinct non-null ``key`` and return its records.

    ``fn`` takes a pandas Series of keys and returns a pandas DataFrame with
    the columns of ``schema``, any number of rows per key.
    """
    ship_by_value()
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield fn(batch[key])[schema.fieldNames()]

    return distinct.mapInPandas(run, schema)


def ship_by_value() -> None:
    """Pickle this package's functions by value when Python runs on executors,
    so executors do not need the package installed."""
    import tracklake

    cloudpickle.register_pickle_by_value(tracklake)
