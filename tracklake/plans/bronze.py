"""Bronze jobs: first load, increments, full replay and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas, sinks
from tracklake.operators import flatten as fl
from tracklake.operators import ingest as ing
from tracklake.plans.context import Lake
from tracklake.sources import read_layer
from tracklake.config import cut_lineage


def replay_tracks(lake: Lake, docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bronze rows that replaying ``docs`` in fetch order stores, without their audio.

    All playlists and all snapshots are resolved in one pass. For jobs that need
    no audio, or only some of it, this saves reading and storing the rest.
    """
    return ing.track_rows(ing.choose_from(docs, lake.ready), keep)


def load_history(lake: Lake, docs: DataFrame, bronze_path: str) -> DataFrame:
    """Replay ``docs`` into a new bronze table at ``bronze_path``.

    The rows stored by each playlist's first snapshot with any create the table
    (which must not exist yet); the rows of later snapshots are then appended.
    Returns bronze read back.
    """
    tracks = replay_tracks(lake, docs, keep=("seq",)).transform(cut_lineage)
    firsts = tracks.groupBy("playlist_id").agg(F.min("seq").alias("_first"))
    tracks = tracks.join(firsts, "playlist_id").withColumn("_initial", F.col("seq") == F.col("_first")).drop("seq", "_first")
    load = lambda rows: ing.with_audio(rows.drop("_initial"), lake.audio)
    sinks.create_layer(load(tracks.where("_initial")), bronze_path, lake.buckets)
    sinks.append_layer(load(tracks.where("not _initial")), bronze_path, lake.buckets)
    return read_layer(lake.spark, bronze_path, schemas.BRONZE_SCHEMA).select(*schemas.BRONZE_COLUMNS)


def history_bronze(lake: Lake) -> DataFrame:
    """Stored bronze after replaying every snapshot in fetch order."""
    return load_history(lake, lake.documents, lake.path("bronze"))


def history_tracks(lake: Lake) -> DataFrame:
    """The same bronze without its audio columns, not stored."""
    return replay_tracks(lake, lake.documents)


def _split_latest(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Documents other than each playlist's latest, and the latest ones; failed fetches are still among the others."""
    docs = lake.documents
    latest = fl.latest_per_playlist(lake.headers).transform(cut_lineage)
    return fl.pick_documents(docs, latest, "left_anti"), fl.pick_documents(docs, latest)


def _before_latest(lake: Lake, stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Bronze over all but each playlist's latest snapshot, and the latest items.

    Bronze has its audio and is stored only if asked for.
    """
    earlier, newest = _split_latest(lake)
    bronze = load_history(lake, earlier, lake.path("bronze")) if stored else replay_tracks(lake, earlier)
    return bronze, fl.flatten_items(newest, keep=("fetched_at",))


def _flat(items: DataFrame) -> DataFrame:
    return (items.dropDuplicates(["snapshot_id", "pos"])
            .select("playlist_id", "snapshot_id", "pos", *schemas.TRACK_COLUMNS))


# ---------------------------------------------------------------- queries

def initial_ingest(spark: SparkSession, root: str) -> DataFrame:
    """First load of each playlist from its earliest snapshot into a new bronze."""
    lake = Lake(spark, root, "initial_ingest")
    docs = fl.documents(lake.documents)
    firsts = fl.latest_per_playlist(lake.headers, latest=False)
    items = fl.flatten_items(fl.pick_documents(docs, firsts),
                             keep=("fetched_at",))
    rows = ing.ingest(items, lake.audio, lake.ready, None)
    sinks.create_layer(rows, lake.path("bronze"), lake.buckets)
    return read_layer(spark, lake.path("bronze"), schemas.BRONZE_SCHEMA).select(*schemas.BRONZE_COLUMNS)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append each playlist's latest snapshot to bronze built from the earlier ones.

    Returns the appended rows. A second application of the same snapshot
    appends nothing.
    """
    lake = Lake(spark, root, "incremental_ingest")
    bronze, items = _before_latest(lake, stored=True)
    appended = ing.ingest(items, lake.audio, lake.ready, bronze).transform(cut_lineage)
    sinks.append_layer(appended, lake.path("bronze"), lake.buckets)
    return appended


def replay_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's bronze after applying all its snapshots in fetch order."""
    return history_bronze(Lake(spark, root, "replay_snapshot_history"))


def new_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist, track ids of its latest snapshot not yet in bronze."""
    lake = Lake(spark, root, "new_track_ids")
    bronze, items = _before_latest(lake)
    return ing.new_track_ids(items, bronze)


def keep_new_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot items whose track id is new to the playlist's bronze."""
    lake = Lake(spark, root, "keep_new_tracks")
    bronze, items = _before_latest(lake)
    return _flat(ing.keep_new_tracks(items, bronze))


def drop_rereleases(spark: SparkSession, root: str) -> DataFrame:
    """New items whose first artist and title are not yet stored in the playlist."""
    lake = Lake(spark, root, "drop_rereleases")
    bronze, items = _before_latest(lake)
    return ing.drop_rereleases(_flat(ing.keep_new_tracks(items, bronze)), bronze)


def count_new_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist, how many track ids of its latest snapshot are new, zeros kept."""
    lake = Lake(spark, root, "count_new_tracks")
    bronze, items = _before_latest(lake)
    playlists = fl.documents(lake.headers).select("playlist_id").distinct()
    return ing.count_new_tracks(playlists, ing.new_track_ids(items, bronze))


def stored_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlists that have rows in bronze."""
    return history_tracks(Lake(spark, root, "stored_playlists")).select("playlist_id").distinct()


def scan_layer(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the most-fetched playlist, read with bucket pruning."""
    lake = Lake(spark, root, "scan_layer")
    history_bronze(lake)
    top = (lake.headers.groupBy("playlist_id")
           .agg(F.countDistinct("snapshot_id").alias("n"))
           .orderBy(F.desc("n"), "playlist_id").limit(1).collect())
    ids = [r["playlist_id"] for r in top]
    return read_layer(spark, lake.path("bronze"), schemas.BRONZE_SCHEMA, ids,
                      buckets=lake.buckets).select(
        *schemas.BRONZE_COLUMNS)
