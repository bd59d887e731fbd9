"""Helpers for Python code that runs inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
import types
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.config import checkpoint_dir
from tracklake.operators.lookup import ship_by_value

_STORE = "_tracklake_worker_store"


def once(key: Any, build: Callable[[], Any]) -> Any:
    """``build()``, kept under ``key`` while this Python worker's tasks ask for it.

    Functions reach executors by value, so their module globals start afresh
    in every task; what is costly to build is kept on a module of its own.
    """
    held = sys.modules.setdefault(_STORE, types.ModuleType(_STORE))
    if getattr(held, "key", None) != key:
        held.value = None
        held.key, held.value = key, build()
    held.asked = True
    return held.value


def release_memory() -> None:
    """Give memory that a task no longer uses back to the machine.

    Spark keeps Python workers for later tasks, and what their allocators hold
    on to counts against the executor all the while. What :func:`once` keeps goes
    too, unless the task asked for it.
    """
    held = sys.modules.get(_STORE)
    if held and not held.asked:
        held.key = held.value = None
    elif held:
        held.asked = False
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, fn: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, Any]]],
                schema: str, rows: int = 10_000) -> DataFrame:
    """Apply ``fn`` to each partition: columns as Python lists in, ``rows`` at a time, columns of ``schema`` out."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_by_value()
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a slice of a batch is held as Python objects.
        slices = (b.slice(at, rows) for b in batches for at in range(0, max(b.num_rows, 1), rows))
        for made in fn({name: c.to_pylist() for name, c in zip(s.schema.names, s.columns)} for s in slices):
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in out], schema=out)
        release_memory()

    return df.mapInArrow(run, schema)


def store(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from a table in the checkpoint folder.

    Unlike a checkpoint it keeps columns apart, so that each use reads only its own.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    # Small row groups keep the memory of writing tasks low.
    df.write.option("parquet.block.size", 32 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, to be broadcast in a join if it has few rows; else Spark shuffles both sides.

    ``df`` is counted, so it should be a stored table or a checkpoint of narrow rows.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def keep_rows(df: DataFrame, keep: Callable[[str | None], bool], text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text ``keep`` accepts, with all their columns."""
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(t) for t in batch.column(text).to_pylist()], pa.bool_()))
        release_memory()

    return df.mapInArrow(run, df.schema)
