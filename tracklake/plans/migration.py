"""Moves bronze tables filed under playlist names to one bronze keyed by playlist id.

A name is no key: playlists are renamed, which splits their rows over tables, and
several share a name, which mixes their rows in one. The documents tell which
playlist listed which track under which name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake import schemas, sinks
from tracklake.functions import normalize_name
from tracklake.operators import flatten as fl
from tracklake.plans.context import Lake
from tracklake.sources import read_layer


def migrate_named_tables(lake: Lake, named: DataFrame) -> DataFrame:
    """Write the lake's bronze from ``named``: old_name (normalized) and the bronze columns without playlist_id.

    From the table of each name it bore, a playlist gets the tracks that it listed
    under that name. Of a track in several tables, it takes the row of the name it
    bore first. Rows keep old_name. The old tables are only read, and migrating again
    gives the same bronze.
    """
    docs = fl.documents(lake.track_ids).withColumn("old_name", normalize_name("payload.name")).where("old_name is not null")
    borne = docs.groupBy("playlist_id", "old_name").agg(F.min(F.struct("fetched_at", "snapshot_id")).alias("since"))
    listed = (fl.item_elements(docs).where("item.track.id is not null")
              .selectExpr("playlist_id", "old_name", "item.track.id AS track_id").distinct())
    # Which row a playlist takes is settled on keys alone; the wide rows are joined once.
    chosen = (listed.join(named.select("old_name", "track_id"), ["old_name", "track_id"]).join(borne, ["playlist_id", "old_name"])
              .groupBy("playlist_id", "track_id").agg(F.min_by("old_name", "since").alias("old_name")))
    rows = named.join(chosen, ["old_name", "track_id"]).select(*schemas.BRONZE_COLUMNS, "old_name")
    sinks.overwrite_buckets(rows, lake.path("bronze"), lake.buckets)
    return read_layer(lake.spark, lake.path("bronze"), rows.schema)
