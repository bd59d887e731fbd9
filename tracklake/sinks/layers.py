"""Sinks. Every layer is one table partitioned by a playlist bucket.

``bucket = pmod(xxhash64(playlist_id), n)`` with ``n`` fixed for the life of
a table. A refresh recomputes whole buckets and replaces exactly those
partitions (dynamic partition overwrite), so playlists in other buckets are
never touched. ``REBALANCE`` before a write lets adaptive execution split a
hot bucket over several tasks and coalesce small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions import bucket_of


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", bucket_of("playlist_id", buckets))


def _bucketed_writer(df: DataFrame, buckets: int, fmt: str):
    staged = with_bucket(df, buckets).hint("rebalance", "bucket")
    return staged.write.format(fmt).partitionBy("bucket")


def create_layer(df: DataFrame, path: str, buckets: int, fmt: str = "parquet") -> None:
    """Create a layer table; fails if the table already exists."""
    _bucketed_writer(df, buckets, fmt).mode("errorifexists").save(path)


def append_layer(df: DataFrame, path: str, buckets: int, fmt: str = "parquet") -> None:
    """Append rows to a layer table; stored rows are never rewritten."""
    _bucketed_writer(df, buckets, fmt).mode("append").save(path)


def overwrite_buckets(df: DataFrame, path: str, buckets: int, fmt: str = "parquet") -> None:
    """Replace the buckets present in ``df`` and leave every other bucket as is.

    ``df`` must hold the complete new content of each bucket it touches.
    """
    (_bucketed_writer(df, buckets, fmt)
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .save(path))


def empty_buckets(df: DataFrame, path: str, buckets: list[int]) -> None:
    """Leave ``buckets`` of a Parquet layer with the columns of ``df`` without rows.

    Rows name the buckets that :func:`overwrite_buckets` replaces, so it can't empty one.
    """
    for bucket in buckets:
        df.limit(0).write.mode("overwrite").parquet(f"{path}/bucket={bucket}")


def write_registry(df: DataFrame, path: str) -> None:
    """Overwrite the playlist registry (Parquet)."""
    df.select("playlist_id", "playlist_name").write.mode("overwrite").parquet(path)


def write_run_requests(df: DataFrame, path: str, per_file: int = 0) -> None:
    """Append accepted run requests as JSON lines; each call adds new files.

    A file holds at most ``per_file`` requests (0: any number). Times keep their
    microseconds, which decide the order of requests. Many small files are written
    by all cores at once.
    """
    if per_file:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, "request_id")
    df.write.mode("append").option("maxRecordsPerFile", per_file).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a flat CSV export without header.

    Empty strings are quoted, which tells them from nulls; Spark reads them back as
    '' where ``nullValue`` is set to anything but ''. Outer spaces are kept.
    """
    (df.write.mode("overwrite")
     .option("header", "false")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def create_catalog_table(spark: SparkSession, database: str, table: str,
                         columns: str, location: str) -> None:
    """Create a database and an external Parquet table if they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) "
        f"USING PARQUET LOCATION '{location}'")


def insert_rows(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write set-aside rows as Parquet, apart from every layer; replaces ``path``."""
    df.write.mode("overwrite").parquet(path)
