"""Readers for stored layers and control tables written by this library."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.functions import bucket_of


def read_layer(spark: SparkSession, path: str, schema: T.StructType,
               playlist_ids: Iterable[str] | None = None,
               *, buckets: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer with its declared schema, optionally only some playlists' rows.

    A layer without rows has no files to tell its columns; the schema does.
    Layers are partitioned by ``bucket``. Given ``playlist_ids`` and the
    table's bucket count, the bucket predicate is added so that only the
    touched partitions are listed and read; the id predicate is pushed down
    into the Parquet scan. The helper ``bucket`` column is not returned.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    if playlist_ids is not None:
        ids = sorted(set(playlist_ids))
        if buckets is not None:
            # The hash of a literal is constant-folded, so this is a partition filter.
            df = df.where(F.col("bucket").isin([bucket_of(F.lit(i), buckets) for i in ids]))
        df = df.where(F.col("playlist_id").isin(ids))
    return df.drop("bucket")


def layer_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever written to ``path``, be it without rows."""
    try:
        spark.read.schema("playlist_id string").parquet(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored registry back with its explicit schema (names stay text)."""
    return spark.read.schema(schemas.REGISTRY).parquet(path)


def read_run_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read published run request files (JSON lines) with the declared schema."""
    return spark.read.schema(schemas.RUN_REQUEST_FILE).json(path)


def query_catalog_table(spark: SparkSession, table: str, column: str, value: str) -> DataFrame:
    """Rows of a catalog table whose ``column`` equals ``value``.

    The value is bound as a named parameter, never pasted into the text.
    """
    return spark.sql(f"SELECT * FROM {table} WHERE `{column}` = :value", args={"value": value})
