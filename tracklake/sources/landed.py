"""Scans of landed documents and control tables, always with declared schemas.

A landed table is a Parquet dataset (a file or a folder of files) named
``<root>/<table>.parquet``. Declared schemas keep the scan to the fields the
jobs use, so nested-column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas


def landed_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    declared = schema or schemas.LANDED[table]
    return spark.read.schema(declared).parquet(landed_path(root, table))


def scan_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Landed playlist documents with the fields the ingest uses.

    One row per landed row (repeated landings kept): ``playlist_name`` is the
    display name and ``items`` the item list with ``added_at`` and the track's
    id, name, popularity, album id and artists in list order. The declared
    read schema names only these fields, so no other column is read.
    """
    snaps = read_landed(spark, root, "playlist_snapshots", schemas.PLAYLIST_DOCUMENTS)
    return snaps.select(
        "playlist_id", "snapshot_id", "fetched_at", "landed_at",
        F.col("payload.name").alias("playlist_name"),
        F.col("payload.tracks.items").alias("items"),
    )


def scan_audio_features(spark: SparkSession, root: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Feature lookups with the first response element widened into columns.

    One row per landed row; every element field becomes a column, including
    fields the core jobs never name. All are null when the element is null
    or the list is empty.
    """
    df = read_landed(spark, root, "audio_features", schema)
    element_type = df.schema["payload"].dataType.elementType
    first = F.get(F.col("payload"), 0)
    return df.select("track_id", "fetched_at",
                     *[first[f.name].alias(f.name) for f in element_type.fields])


def scan_audio_analysis(spark: SparkSession, root: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Analysis lookups keeping only the ``track`` section, widened into columns."""
    df = read_landed(spark, root, "audio_analysis", schema)
    track_type = df.schema["payload"].dataType["track"].dataType
    return df.select("track_id", "fetched_at",
                     *[F.col("payload.track")[f.name].alias(f.name) for f in track_type.fields])
