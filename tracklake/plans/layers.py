"""Silver, gold and export jobs, all derived from bronze.

Bronze here is each playlist's bronze after replaying all its snapshots in
fetch order (:func:`tracklake.plans.bronze.history_tracks`), beside the audio that
silver keeps. Silver, the fact table and the export are projections of it, so they add no shuffle;
the artist dimension de-duplicates ``(playlist_id, id, artist_name)`` after a
map-side partial aggregate. Layers are written bucketed by playlist: a
refresh replaces whole buckets and leaves every other bucket untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas, sinks
from tracklake.operators import model
from tracklake.operators.ingest import with_audio
from tracklake.plans.bronze import history_tracks, replay_tracks
from tracklake.plans.context import Lake
from tracklake.plans.control import accepted_requests_of
from tracklake.plans.stored import replace_playlists
from tracklake.sources import read_layer
from tracklake.config import cut_lineage


def _silver(lake: Lake) -> DataFrame:
    return model.clean_silver(with_audio(history_tracks(lake), lake.short_audio))


def refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver from bronze (fifteen technical columns dropped) and store it."""
    lake = Lake(spark, root, "refresh_silver")
    sinks.overwrite_buckets(_silver(lake), lake.path("silver"), lake.buckets)
    return read_layer(spark, lake.path("silver"), schemas.SILVER_SCHEMA)


def build_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Project silver to the 22-column track fact table with ``playlist_id``, and store it."""
    lake = Lake(spark, root, "build_fact_table")
    fact = model.project_fact(_silver(lake))
    sinks.overwrite_buckets(fact, lake.path("fact_data"), lake.buckets)
    return read_layer(spark, lake.path("fact_data"), schemas.FACT_SCHEMA)


def build_dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's distinct (artist id, name) pairs from silver's parallel arrays, stored."""
    lake = Lake(spark, root, "build_dim_artists")
    dim = model.dim_artists(history_tracks(lake))
    sinks.overwrite_buckets(dim, lake.path("dim_artists"), lake.buckets)
    return read_layer(spark, lake.path("dim_artists"), schemas.DIM_ARTISTS_SCHEMA)


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver, fact and artist dimension for every playlist; rows per layer.

    Silver is checkpointed once (it is read by three writers); each layer is
    written with bucket overwrite, so playlists outside the rewritten buckets
    keep their rows. The counts are read back from the stored layers.
    """
    lake = Lake(spark, root, "refresh_layers")
    silver = _silver(lake).transform(cut_lineage)
    paths = {n: lake.path(n) for n in ("silver", "fact_data", "dim_artists")}
    declared = {"silver": schemas.SILVER_SCHEMA, "fact_data": schemas.FACT_SCHEMA, "dim_artists": schemas.DIM_ARTISTS_SCHEMA}
    sinks.overwrite_buckets(silver, paths["silver"], lake.buckets)
    sinks.overwrite_buckets(model.project_fact(silver), paths["fact_data"], lake.buckets)
    sinks.overwrite_buckets(model.dim_artists(silver), paths["dim_artists"], lake.buckets)

    def rows(name: str, out: str) -> DataFrame:
        return (read_layer(spark, paths[name], declared[name]).groupBy("playlist_id")
                .agg(F.count("*").alias(out)))

    return (rows("silver", "silver_rows")
            .join(rows("fact_data", "fact_rows"), "playlist_id", "left")
            .join(rows("dim_artists", "dim_rows"), "playlist_id", "left")
            .select("playlist_id", "silver_rows",
                    F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
                    F.coalesce("dim_rows", F.lit(0)).cast("long").alias("dim_rows")))


def fact_of(lake: Lake) -> DataFrame:
    """The track fact table over bronze replayed from all snapshots."""
    return model.project_fact(_silver(lake))


def export_flat_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table as header-less CSV, artist ids joined by commas.

    Returns the exported rows. All playlists go to one export, each row
    carrying ``playlist_id``; a filter on it gives one playlist's rows.
    """
    lake = Lake(spark, root, "export_flat_fact")
    flat = model.flat_export(fact_of(lake)).transform(cut_lineage)
    sinks.write_csv(flat, lake.path("export"))
    return flat


def join_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each fact row's artist id array as one comma-separated string."""
    return model.join_artist_id_strings(history_tracks(Lake(spark, root, "join_artist_ids")))


def explode_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per silver row and artist position, with the id and name there."""
    return model.explode_artists(history_tracks(Lake(spark, root, "explode_artists")))


def zip_artists(spark: SparkSession, root: str) -> DataFrame:
    """The i-th artist id paired with the i-th name of each silver row, no de-duplication."""
    return model.zip_artists(history_tracks(Lake(spark, root, "zip_artists")))


def project_credits(spark: SparkSession, root: str) -> DataFrame:
    """Silver's two artist arrays, the id array renamed."""
    return model.project_credits(history_tracks(Lake(spark, root, "project_credits")))


def number_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's silver rows numbered 1..n in no particular order."""
    return model.number_tracks(history_tracks(Lake(spark, root, "number_tracks")))


# Snapshots fetched before this instant make up the stored fact that a
# refresh of requested playlists replaces.
OLD_FACT_CUTOFF = "2026-04-15 00:00:00Z"


def overwrite_playlist_layer(spark: SparkSession, root: str,
                             cutoff: str = OLD_FACT_CUTOFF) -> DataFrame:
    """Replace the fact rows of requested playlists and leave all others untouched.

    The stored fact is built from snapshots fetched before ``cutoff``. The
    refreshed fact comes from all snapshots. Requested playlists are those of
    accepted run requests. Buckets holding a requested playlist are rewritten
    whole (refreshed rows of requested playlists plus the stored rows of the
    others in those buckets); every other bucket is left as it is.
    """
    lake = Lake(spark, root, "overwrite_playlist_layer")
    docs = lake.documents
    old = replay_tracks(lake, docs.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp")))
    fact_path = lake.path("fact_data")
    sinks.create_layer(model.project_fact(with_audio(old, lake.short_audio)), fact_path, lake.buckets)

    requested = accepted_requests_of(lake).select("playlist_id").distinct()
    refreshed = (model.project_fact(_silver(lake))
                 .join(requested, "playlist_id", "left_semi"))
    replace_playlists(lake, "fact_data", schemas.FACT_SCHEMA, refreshed, requested)
    return read_layer(spark, fact_path, schemas.FACT_SCHEMA)


def scan_albums(spark: SparkSession, root: str) -> DataFrame:
    """Raw album documents of the albums referenced by bronze, JSON kept as text."""
    lake = Lake(spark, root, "scan_albums")
    wanted = history_tracks(lake).select("album_id").where(F.col("album_id").isNotNull()).distinct()
    return lake.albums.join(wanted, "album_id", "left_semi").select("album_id", "fetched_at",
                                                                     "payload")
