"""A wide table for people who read the lake without looking up ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import sinks
from tracklake.operators import flatten as fl
from tracklake.operators.ingest import with_audio
from tracklake.plans.bronze import history_tracks
from tracklake.plans.context import Lake
from tracklake.plans.profiles import album_table
from tracklake.sources import read_layer


def build_reporting_table(spark: SparkSession, root: str) -> DataFrame:
    """The fact table's rows with playlist, track, artist and album names beside their values, stored.

    A playlist has its current document's name. Albums without a valid document have no name.
    """
    lake = Lake(spark, root, "build_reporting_table")
    names = (fl.documents(lake.headers).groupBy("playlist_id")
             .agg(F.max(F.struct("fetched_at", "snapshot_id", F.col("payload.name").alias("name"))).alias("_l"))
             .select("playlist_id", F.col("_l.name").alias("playlist_name")))
    albums = album_table(lake.albums).select("album_id", "album_name", "release_year", "label")
    report = (with_audio(history_tracks(lake), lake.short_audio).join(names, "playlist_id", "left").join(albums, "album_id", "left")
              .select("playlist_id", "track_id", "playlist_name", "track_name", F.array_join("artist_name", ",").alias("artists"),
                      "album_name", "release_year", "label", "popularity", "danceability", "energy", "valence", "tempo", "duration"))
    sinks.create_layer(report, lake.path("reporting"), lake.buckets)
    return read_layer(spark, lake.path("reporting"), report.schema)
