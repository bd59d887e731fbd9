"""One stored lake that successive runs keep current.

A run takes the documents that landed in a period and applies them to the bronze
that earlier runs stored. Then it refreshes the layers of the playlists that had
documents, and replaces the flat export. Applying the same documents again adds
nothing, so a run that was cut short is simply repeated.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas, sinks
from tracklake.config import cut_lineage
from tracklake.functions import utc_day
from tracklake.operators import flatten as fl
from tracklake.operators import ingest as ing
from tracklake.operators import model
from tracklake.operators.differences import differing_rows
from tracklake.plans.bronze import replay_tracks
from tracklake.plans.context import Lake
from tracklake.sources import layer_exists, read_layer

# What is derived from bronze, by playlist.
DERIVED = {"silver": schemas.SILVER_SCHEMA, "fact_data": schemas.FACT_SCHEMA, "dim_artists": schemas.DIM_ARTISTS_SCHEMA}


def refresh_playlists(lake: Lake, bronze: DataFrame, playlists: DataFrame) -> None:
    """Rebuild silver, fact and artist dimension of ``playlists`` from ``bronze`` and
    replace the flat export.

    Layers are replaced by whole buckets; the other playlists of a bucket keep
    their rows, and other buckets are left as they are.
    """
    buckets = lake.buckets
    touched = sinks.with_bucket(playlists, buckets).select("bucket").distinct()
    silver = (model.clean_silver(sinks.with_bucket(bronze, buckets)
                                 .join(touched, "bucket", "left_semi").drop("bucket"))
              .transform(cut_lineage))
    sinks.overwrite_buckets(silver, lake.path("silver"), buckets)
    sinks.overwrite_buckets(model.project_fact(silver), lake.path("fact_data"), buckets)
    sinks.overwrite_buckets(model.dim_artists(silver), lake.path("dim_artists"), buckets)
    fact = read_layer(lake.spark, lake.path("fact_data"), schemas.FACT_SCHEMA)
    sinks.write_csv(model.flat_export(fact), lake.path("export"))


def update_lake(lake: Lake, start: datetime.date, end: datetime.date, undoable: bool = False) -> DataFrame:
    """Apply what landed from ``start`` to ``end`` (exclusive, UTC) to the lake stored under ``lake.out_dir``.

    The first run creates bronze, later ones append to it. Returns one row per
    playlist with a document: playlist_id, n_snapshots, n_added (bronze rows this
    run appended), n_bronze and n_artists (rows the playlist has now). With
    ``undoable``, what the run replaces is kept for :func:`undo_run`.
    """
    instant = lambda day: F.lit(f"{day} 00:00:00Z").cast("timestamp")
    landed = lambda table: table.where((F.col("landed_at") >= instant(start)) & (F.col("landed_at") < instant(end)))
    touched = (fl.documents(landed(lake.headers)).groupBy("playlist_id")
               .agg(F.count_distinct("snapshot_id").alias("n_snapshots")).transform(cut_lineage))

    if undoable:
        keep_for_undo(lake, touched.select("playlist_id"), f"{start}/{end}")
    path = lake.path("bronze")
    stored = read_layer(lake.spark, path, schemas.BRONZE_SCHEMA) if layer_exists(lake.spark, path) else None
    prior = None if stored is None else stored.join(touched, "playlist_id", "left_semi")
    rows = ing.ingest_documents(landed(lake.documents), lake.audio, lake.ready, prior, fl.ARRIVAL_ORDER).transform(cut_lineage)
    write = sinks.create_layer if stored is None else sinks.append_layer
    write(rows, path, lake.buckets)

    bronze = read_layer(lake.spark, path, schemas.BRONZE_SCHEMA)
    refresh_playlists(lake, bronze, touched.select("playlist_id"))
    artists = read_layer(lake.spark, lake.path("dim_artists"), schemas.DIM_ARTISTS_SCHEMA)
    report = touched
    for table, name in ((rows, "n_added"), (bronze, "n_bronze"), (artists, "n_artists")):
        report = report.join(table.groupBy("playlist_id").agg(F.count("*").alias(name)), "playlist_id", "left")
    # Later runs change the layers, so what they hold now is counted now.
    return report.fillna(0).transform(cut_lineage)


def keep_for_undo(lake: Lake, playlists: DataFrame, run: str) -> None:
    """Keep what ``run`` is about to change: the stored track ids of ``playlists``, their rows
    in the derived layers, and the export.

    Only the last run's state is kept. A run that is repeated, as after a failure
    halfway, keeps the state from before its first attempt.
    """
    spark, kept = lake.spark, lambda name: lake.path(f"_before_run/{name}")
    if layer_exists(spark, kept("run")) and spark.read.parquet(kept("run")).where(F.col("run") == run).count():
        return
    # Until all is kept, no run is named that it belongs to.
    name = lambda text: spark.createDataFrame([(text,)], "run string").write.mode("overwrite").parquet(kept("run"))
    name("")
    playlists.write.mode("overwrite").parquet(kept("playlists"))
    for layer, schema in {"bronze": schemas.BRONZE_SCHEMA, **DERIVED}.items():
        there = layer_exists(spark, lake.path(layer))
        rows = read_layer(spark, lake.path(layer), schema) if there else spark.createDataFrame([], schema).drop("bucket")
        rows = rows.join(playlists, "playlist_id", "left_semi")
        # Stored bronze rows never change: their keys tell them from those that the run appends.
        (rows.select("playlist_id", "track_id") if layer == "bronze" else rows).write.mode("overwrite").parquet(kept(layer))
    sinks.write_csv(read_export(lake, "export"), kept("export"))
    name(run)


def read_export(lake: Lake, name: str) -> DataFrame:
    """The flat export stored as ``name``, its values as the text they were written as; no rows if there is none."""
    columns = ", ".join(f"{c} string" for c in ("playlist_id", *schemas.FACT_COLUMNS))
    if not layer_exists(lake.spark, lake.path("bronze")):
        return lake.spark.createDataFrame([], columns)
    # Nulls are written as nothing and empty texts in quotes.
    return lake.spark.read.schema(columns).option("nullValue", "\0").option("multiLine", True).csv(lake.path(name))


def undo_run(lake: Lake) -> DataFrame:
    """Put every layer and the export back to what they were before the last undoable run.

    Returns one row per playlist that had bronze rows: playlist_id, n_removed, n_bronze
    and n_artists (rows it has now). Undoing again changes nothing.
    """
    spark, kept = lake.spark, lambda name: lake.path(f"_before_run/{name}")
    if not layer_exists(spark, kept("run")) or spark.read.parquet(kept("run")).where("run != ''").isEmpty():
        raise ValueError(f"no run to undo in {lake.out_dir}")
    playlists = spark.read.parquet(kept("playlists"))
    read = lambda layer, schema: read_layer(spark, lake.path(layer), schema)
    sizes = lambda layer, schema, name: read(layer, schema).groupBy("playlist_id").agg(F.count("*").alias(name))
    before = sizes("bronze", schemas.BRONZE_SCHEMA, "n_before").transform(cut_lineage)

    earlier = read("bronze", schemas.BRONZE_SCHEMA).join(spark.read.parquet(kept("bronze")), ["playlist_id", "track_id"], "left_semi")
    replace_playlists(lake, "bronze", schemas.BRONZE_SCHEMA, earlier, playlists)
    for layer, schema in DERIVED.items():
        replace_playlists(lake, layer, schema, spark.read.parquet(kept(layer)), playlists)
    sinks.write_csv(read_export(lake, "_before_run/export"), lake.path("export"))

    report = (before.join(sizes("bronze", schemas.BRONZE_SCHEMA, "n_bronze"), "playlist_id", "left")
              .join(sizes("dim_artists", schemas.DIM_ARTISTS_SCHEMA, "n_artists"), "playlist_id", "left").fillna(0))
    return report.select("playlist_id", (F.col("n_before") - F.col("n_bronze")).alias("n_removed"), "n_bronze", "n_artists").transform(cut_lineage)


def months_with_arrivals(lake: Lake) -> list[datetime.date]:
    """First days of the months in which documents landed, in order."""
    months = fl.documents(lake.headers).select(F.trunc(utc_day("landed_at"), "month").alias("month")).distinct()
    return sorted(r["month"] for r in months.collect())


def update_stored_lake(spark: SparkSession, root: str) -> DataFrame:
    """Bring one lake up to date month by month and report what each run did per playlist."""
    lake = Lake(spark, root, "update_stored_lake")
    columns = "month date, playlist_id string, n_snapshots long, n_added long, n_bronze long, n_artists long"
    report = spark.createDataFrame([], columns)
    for month in months_with_arrivals(lake):
        report = report.unionByName(update_lake(lake, month, next_month(month)).withColumn("month", F.lit(month)))
    return report


def next_month(month: datetime.date) -> datetime.date:
    return (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)


def undo_last_run(spark: SparkSession, root: str) -> DataFrame:
    """Bring one lake up to date month by month, then undo the last month's run."""
    lake = Lake(spark, root, "undo_last_run")
    months = months_with_arrivals(lake)
    for month in months:
        update_lake(lake, month, next_month(month), undoable=month == months[-1])
    if not months:
        return spark.createDataFrame([], "playlist_id string, n_removed long, n_bronze long, n_artists long")
    return undo_run(lake)


def replace_playlists(lake: Lake, layer: str, schema: T.StructType, rows: DataFrame, playlists: DataFrame) -> None:
    """Replace the rows that ``layer`` stores for ``playlists`` by ``rows``.

    Buckets that hold none of them are left as they are; in the others, the
    remaining playlists keep their rows.
    """
    touched = sinks.with_bucket(playlists, lake.buckets).select("bucket").distinct()
    stored = sinks.with_bucket(read_layer(lake.spark, lake.path(layer), schema), lake.buckets)
    kept = stored.join(touched, "bucket", "left_semi").join(playlists, "playlist_id", "left_anti").drop("bucket")
    new = rows.unionByName(kept).transform(cut_lineage)
    empty = touched.join(sinks.with_bucket(new, lake.buckets), "bucket", "left_anti").collect()
    sinks.overwrite_buckets(new, lake.path(layer), lake.buckets)
    sinks.empty_buckets(new, lake.path(layer), [r["bucket"] for r in empty])


def repair_lake(lake: Lake) -> DataFrame:
    """Find stored bronze rows that documents landing late left wrong, and rebuild their playlists.

    Right is what applying all documents in the order they were fetched stores.
    Returns the differences; a second repair finds none.
    """
    stored = read_layer(lake.spark, lake.path("bronze"), schemas.BRONZE_SCHEMA).select(*schemas.BRONZE_COLUMNS)
    tracks = replay_tracks(lake, lake.documents).transform(cut_lineage)
    found = differing_rows(stored, ing.with_audio(tracks, lake.audio), ["playlist_id", "track_id"], "popularity").transform(cut_lineage)
    playlists = found.select("playlist_id").distinct().transform(cut_lineage)
    if not playlists.isEmpty():
        right = ing.with_audio(tracks.join(playlists, "playlist_id", "left_semi"), lake.audio)
        replace_playlists(lake, "bronze", schemas.BRONZE_SCHEMA, right, playlists)
        refresh_playlists(lake, read_layer(lake.spark, lake.path("bronze"), schemas.BRONZE_SCHEMA), playlists)
    return found


def load_as_landed(lake: Lake) -> None:
    """Create the lake's bronze from all documents in the order they landed."""
    sinks.create_layer(ing.ingest_documents(lake.documents, lake.audio, lake.ready, order=fl.ARRIVAL_ORDER), lake.path("bronze"), lake.buckets)


def repair_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Repair a lake that took documents as they landed, and list the rows that were wrong."""
    lake = Lake(spark, root, "repair_late_arrivals")
    load_as_landed(lake)
    return repair_lake(lake)


def newest_popularity(docs: DataFrame) -> DataFrame:
    """Each track's newest known popularity in any playlist, and when it was fetched."""
    items = fl.flatten_items(docs, keep=("fetched_at",)).where("popularity is not null")
    newest = F.max_by(F.struct("popularity", F.col("fetched_at").alias("observed_at")), F.struct("fetched_at", "snapshot_id", -F.col("pos")))
    return items.groupBy("track_id").agg(newest.alias("n")).select("track_id", "n.*")


def refresh_popularity(lake: Lake) -> DataFrame:
    """Bring the popularity in the stored fact table up to date, in place.

    A track without a known popularity keeps none. Returns one row per fact row:
    what it held before, the new value with its time, and whether the playlist's
    current document still lists the track.
    """
    fact = read_layer(lake.spark, lake.path("fact_data"), schemas.FACT_SCHEMA)
    newest = newest_popularity(lake.documents).transform(cut_lineage)
    current = fl.latest_per_playlist(lake.headers)
    listed = (fl.pick_documents(fl.documents(lake.track_ids), current)
              .select("playlist_id", F.explode("payload.tracks.items.track.id").alias("track_id")).distinct().withColumn("listed", F.lit(True)))
    report = (fact.select("playlist_id", "track_id", F.col("popularity").alias("stored_popularity"))
              .join(newest, "track_id", "left").join(listed, ["playlist_id", "track_id"], "left").fillna(False, ["listed"])
              .select("playlist_id", "track_id", "stored_popularity", "popularity", "observed_at", "listed").transform(cut_lineage))
    updated = fact.drop("popularity").join(newest.drop("observed_at"), "track_id", "left").select(*fact.columns).transform(cut_lineage)
    sinks.overwrite_buckets(updated, lake.path("fact_data"), lake.buckets)
    return report


def update_fact_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact table, then update its popularity from all documents."""
    lake = Lake(spark, root, "update_fact_popularity")
    fact = model.project_fact(ing.with_audio(replay_tracks(lake, lake.documents), lake.short_audio))
    sinks.create_layer(fact, lake.path("fact_data"), lake.buckets)
    return refresh_popularity(lake)
