"""Run requests as a stream: each one starts an ingest of its playlist.

Requests arrive as rows of the landed table or as the files that
:func:`tracklake.plans.control.publish_requests` writes. Each applies the
document that was current when it was made, in the order of the requests, not
of their arrival: the stream logs what it applied and loads a playlist anew
when a request precedes one that it has already seen. So any grouping into
batches, restarts and late files give the same bronze.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas, sinks
from tracklake.config import cut_lineage
from tracklake.operators import flatten as fl
from tracklake.operators import ingest as ing
from tracklake.operators import model
from tracklake.operators import registry as reg
from tracklake.operators.running import running_total
from tracklake.plans.context import Lake
from tracklake.plans.control import publish_requests, registry_of
from tracklake.plans.stored import refresh_playlists
from tracklake.sources import read_layer, read_run_request_files
from tracklake.streaming.jobs import BATCH, STREAM_BRONZE, landed_stream, read_batches, run_available, write_batch

REQUEST_ORDER = ("requested_at", "request_id")
#: Each stored row tells which request added it.
REQUEST_BRONZE = T.StructType([*STREAM_BRONZE, T.StructField("request_id", T.LongType())])
#: Snapshots that a batch applied first, and whether it loaded their playlist anew.
REQUEST_LOG = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("anew", T.BooleanType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField(BATCH, T.LongType()),
])


def snapshot_uses(accepted: DataFrame, docs: DataFrame) -> DataFrame:
    """``playlist_id, snapshot_id, requested_at, request_id`` of the first
    request that applies each snapshot.

    A snapshot applied again later adds nothing, so only its first use counts.
    """
    resolved = reg.resolve_snapshots(accepted, docs).where(F.col("snapshot_id").isNotNull())
    return (resolved.groupBy("playlist_id", "snapshot_id")
            .agg(F.min(F.struct(*REQUEST_ORDER)).alias("_first"))
            .select("playlist_id", "snapshot_id", "_first.requested_at", "_first.request_id"))


def apply_uses(lake: Lake, uses: DataFrame, audio: DataFrame, ready: DataFrame,
               prior: DataFrame | None) -> DataFrame:
    """Rows that the requested snapshots ``uses`` append to bronze in request order, each with its request_id."""
    applied = fl.distinct_snapshots(fl.pick_documents(fl.documents(lake.documents), uses, "inner"))
    chosen = ing.choose(fl.flatten_items(applied, keep=REQUEST_ORDER), ready, prior, REQUEST_ORDER)
    return ing.bronze_rows(chosen.withColumn("request_id", F.col("seq.request_id")), audio, keep=("request_id",))


def _log_path(bronze_path: str) -> str:
    """Where the request stream keeps the snapshots it applied, beside its bronze."""
    return f"{bronze_path}_requests"


def read_requested_rows(spark: SparkSession, path: str, before: int | None = None,
                        playlists: DataFrame | None = None) -> DataFrame:
    """Each playlist's stored rows since it was last loaded anew, with the request that added each."""
    rows = read_batches(spark, path, REQUEST_BRONZE, before, playlists)
    log = read_batches(spark, _log_path(path), REQUEST_LOG, before, playlists)
    anew = log.where("anew").groupBy("playlist_id").agg(F.max(BATCH).alias("_since"))
    return (rows.join(anew, "playlist_id", "left")
            .where(F.col("_since").isNull() | (F.col(BATCH) >= F.col("_since")))
            .select(*schemas.BRONZE_COLUMNS, "request_id"))


def requested_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The request stream's present bronze."""
    return read_requested_rows(spark, path).select(*schemas.BRONZE_COLUMNS)


def request_batch_writer(lake: Lake, bronze_path: str, accept: Callable[[DataFrame], DataFrame],
                         after_write: Callable[[int], None] | None = None):
    """``foreachBatch`` function applying the requests that ``accept`` takes from a
    batch, then refreshing their playlists' layers. A batch without any changes nothing."""
    audio = lake.audio.transform(cut_lineage)
    ready = audio.where(F.col("id") == F.col("track_id")).select("track_id").transform(cut_lineage)
    order = F.struct(*REQUEST_ORDER)

    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted = accept(batch).transform(cut_lineage)
        playlists = accepted.select("playlist_id").distinct()
        uses = snapshot_uses(accepted, fl.documents(lake.headers)).transform(cut_lineage)
        log = read_batches(lake.spark, _log_path(bronze_path), REQUEST_LOG, batch_id, playlists)
        late = (uses.groupBy("playlist_id").agg(F.min(order).alias("_first"))
                .join(log.groupBy("playlist_id").agg(F.max(order).alias("_last")), "playlist_id")
                .where("_first < _last").select("playlist_id").transform(cut_lineage))
        known = log.join(late, "playlist_id", "left_semi").select(uses.columns)
        todo = (uses.unionByName(known).groupBy("playlist_id", "snapshot_id")
                .agg(F.min(order).alias("_first")).select("playlist_id", "snapshot_id", "_first.*"))
        prior = read_requested_rows(lake.spark, bronze_path, batch_id, playlists).join(late, "playlist_id", "left_anti")
        write_batch(apply_uses(lake, todo, audio, ready, prior), bronze_path, batch_id)
        marked = uses.join(late.withColumn("anew", F.lit(True)), "playlist_id", "left").fillna(False, ["anew"])
        write_batch(marked, _log_path(bronze_path), batch_id)
        if not accepted.isEmpty():
            refresh_playlists(lake, requested_bronze(lake.spark, bronze_path), playlists)
        if after_write:
            after_write(batch_id)

    return apply


def run_request_stream(lake: Lake, bronze_path: str, checkpoint: str,
                       source_dir: str | None = None, max_files: int | None = None,
                       after_write: Callable[[int], None] | None = None) -> None:
    """Check arriving rows of the request table against the registry and apply the accepted ones."""
    registry = registry_of(lake).transform(cut_lineage)
    requests = landed_stream(lake.spark, lake.root, "run_requests", schemas.RUN_REQUESTS,
                             source_dir, max_files)
    writer = request_batch_writer(lake, bronze_path, lambda batch: reg.accepted_requests(batch, registry), after_write)
    run_available(requests.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))


def run_published_requests(lake: Lake, requests_path: str, bronze_path: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """Apply published request files as they arrive; they were checked before they were published."""
    reader = lake.spark.readStream.schema(schemas.RUN_REQUEST_FILE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = request_batch_writer(lake, bronze_path, lambda batch: batch)
    run_available(reader.json(requests_path).writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint))


def stream_run_requests(spark: SparkSession, root: str,
                        source_dir: str | None = None) -> DataFrame:
    """Bronze after running an ingest for every arriving run request."""
    lake = Lake(spark, root, "stream_run_requests")
    bronze_path = lake.path("bronze")
    run_request_stream(lake, bronze_path, lake.path("_checkpoints/run_requests"), source_dir)
    return requested_bronze(spark, bronze_path)


def log_runs(accepted: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per accepted request: the snapshot it applied, its route, and the bronze rows it added and left.

    ``rows`` are the stored rows with the request that added each. What a playlist
    held at a request is the sum of what its requests had added by then.
    """
    added = rows.groupBy("request_id").agg(F.count("*").alias("n_added"))
    runs = reg.resolve_snapshots(accepted, docs).join(added, "request_id", "left").fillna(0, ["n_added"])
    runs = running_total(runs, ["playlist_id"], *REQUEST_ORDER, "n_added", "n_stored")
    route = F.when(F.col("n_stored") > F.col("n_added"), "incremental").otherwise("first")
    return runs.select("request_id", "playlist_id", "snapshot_id", route.alias("route"), "n_added", "n_stored")


def request_run_log(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Publish accepted run requests as files, let each start a run, and log what the runs did."""
    lake = Lake(spark, root, "request_run_log")
    checked = reg.check_requests(lake.run_requests, registry_of(lake))
    publish_requests(checked, lake.path("requests"), per_file=1)
    run_published_requests(lake, lake.path("requests"), lake.path("bronze"), lake.path("_checkpoints/requests"), max_files)
    return log_runs(read_run_request_files(spark, lake.path("requests")), fl.documents(lake.headers),
                    read_requested_rows(spark, lake.path("bronze")))


def process_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate, route and apply a table of run requests, refresh the requested
    playlists' layers and write the flat export; returns the export rows.

    A playlist's earliest request that finds a document is its first load, which
    creates bronze; its later ones are increments, appended in request order.
    """
    lake = Lake(spark, root, "process_run_requests")
    accepted = reg.accepted_requests(lake.run_requests, registry_of(lake)).transform(cut_lineage)
    uses = snapshot_uses(accepted, fl.documents(lake.headers)).transform(cut_lineage)
    first = uses.groupBy("playlist_id").agg(F.min_by("request_id", F.struct(*REQUEST_ORDER)).alias("_first"))
    rows = (apply_uses(lake, uses, lake.audio, lake.ready, None).join(first, "playlist_id")
            .withColumn("_initial", F.col("request_id") == F.col("_first")).drop("request_id", "_first").transform(cut_lineage))
    bronze_path = lake.path("bronze")
    sinks.create_layer(rows.where("_initial").drop("_initial"), bronze_path, lake.buckets)
    sinks.append_layer(rows.where("not _initial").drop("_initial"), bronze_path, lake.buckets)
    refresh_playlists(lake, read_layer(spark, bronze_path, schemas.BRONZE_SCHEMA), accepted.select("playlist_id").distinct())
    return model.flat_export(read_layer(spark, lake.path("fact_data"), schemas.FACT_SCHEMA))
