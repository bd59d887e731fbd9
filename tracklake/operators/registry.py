"""Playlist registry, run-request validation, routing and resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions import normalize_name
from tracklake.operators.asof import as_of_max
from tracklake.operators.flatten import documents


def build_registry(watched: DataFrame, snaps: DataFrame) -> DataFrame:
    """Watched playlist ids with the normalized name of their latest document.

    Latest is greatest ``fetched_at``, ties greatest ``snapshot_id``, among
    snapshots with a payload. Watched ids never fetched give no row.
    """
    latest = (documents(snaps)
              .groupBy("playlist_id")
              .agg(F.max(F.struct("fetched_at", "snapshot_id",
                                  F.col("payload.name").alias("name"))).alias("_l")))
    return (latest.join(watched.select("playlist_id"), "playlist_id", "left_semi")
            .select("playlist_id", normalize_name("_l.name").alias("playlist_name")))


def name_matches(registry: DataFrame) -> DataFrame:
    """Per registry name: number of rows holding it and, when one, its id."""
    return (registry.groupBy("playlist_name")
            .agg(F.count("*").alias("matches"), F.min("playlist_id").alias("_id")))


def _status(matches: F.Column) -> F.Column:
    return (F.when(matches == 1, F.lit("ok"))
            .when(matches > 1, F.lit("ambiguous"))
            .otherwise(F.lit("unknown")))


def validate_names(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify names against the registry by exact equality.

    ``status`` is 'ok' for one matching row, 'ambiguous' for more and
    'unknown' for none or a null name; ``playlist_id`` is set only when ok.
    """
    m = name_matches(registry)
    joined = names.join(m, "playlist_name", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return (joined
            .withColumn("matches", matches)
            .withColumn("status", _status(matches))
            .withColumn("playlist_id", F.when(matches == 1, F.col("_id")))
            .drop("_id"))


def validate_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct requested name (null included) with its status."""
    names = requests.select("playlist_name").distinct()
    return validate_names(names, registry).select("playlist_name", "matches", "status",
                                                  "playlist_id")


def check_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Every run request with its status and, when ok, the registry row."""
    checked = validate_names(requests, registry)
    return checked.withColumn(
        "registry_name", F.when(F.col("status") == "ok", F.col("playlist_name")))


def accepted_requests(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Ok requests: ``request_id, playlist_id, playlist_name, requested_at``."""
    return (check_requests(requests, registry)
            .where(F.col("status") == "ok")
            .select("request_id", "playlist_id", F.col("registry_name").alias("playlist_name"),
                    "requested_at"))


def resolve_snapshots(accepted: DataFrame, snaps: DataFrame) -> DataFrame:
    """Each accepted request with the snapshot current when it was made.

    Among the playlist's documents landed at or before ``requested_at``, the
    one with greatest ``fetched_at`` (ties greatest ``snapshot_id``); null
    when none has landed.
    """
    docs = documents(snaps)
    resolved = as_of_max(
        docs, accepted, ["playlist_id"],
        event_time="landed_at", event_tie="snapshot_id",
        event_value=F.struct("fetched_at", "snapshot_id", "landed_at"),
        probe_time="requested_at", inclusive=True, out="_s")
    return resolved.select("request_id", "playlist_id", "requested_at",
                           F.col("_s.snapshot_id").alias("snapshot_id"),
                           F.col("_s.fetched_at").alias("fetched_at"),
                           F.col("_s.landed_at").alias("landed_at"))


def route_requests(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """'incremental' when the request's playlist has bronze rows, else 'first'."""
    present = stored.select("playlist_id").distinct().withColumn("_stored", F.lit(True))
    return (accepted.join(present, "playlist_id", "left")
            .select("request_id", "playlist_id",
                    F.when(F.col("_stored"), F.lit("incremental"))
                    .otherwise(F.lit("first")).alias("route")))


def stored_playlists(bronze: DataFrame) -> DataFrame:
    """Distinct playlists present in bronze."""
    return bronze.select("playlist_id").distinct()


def requested_and_stored(accepted: DataFrame, bronze: DataFrame) -> DataFrame:
    """Playlists of accepted requests that already exist in bronze."""
    return accepted.select("playlist_id").intersect(stored_playlists(bronze))


def first_run_request(published: DataFrame) -> DataFrame:
    """The first published request by playlist id, name, then request id."""
    return (published.orderBy("playlist_id", "playlist_name", "request_id").limit(1)
            .select("request_id", "playlist_id", "playlist_name"))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(column) == F.lit(value))


def name_collisions(registry: DataFrame) -> DataFrame:
    """Registry names held by two or more playlists, ids sorted ascending."""
    return (registry.groupBy("playlist_name")
            .agg(F.count("*").alias("n_playlists"),
                 F.array_sort(F.collect_list("playlist_id")).alias("playlist_ids"))
            .where(F.col("n_playlists") >= 2))


def name_periods(snaps: DataFrame) -> DataFrame:
    """One row per run of documents with the same normalized name: playlist_id, version
    (from 1), playlist_name, valid_from and valid_to (null for the present name).

    Each document is compared with the one fetched before it; only those that
    bring another name are numbered, so no playlist's documents form one group.
    """
    docs = (documents(snaps).select("playlist_id", "snapshot_id", "fetched_at", normalize_name("payload.name").alias("playlist_name"))
            .where("playlist_name is not null").dropDuplicates(["snapshot_id"]))
    before = as_of_max(docs, docs, ["playlist_id"], event_time="fetched_at", event_tie="snapshot_id",
                       event_value=F.struct("fetched_at", "snapshot_id", "playlist_name"),
                       probe_time="fetched_at", probe_tie="snapshot_id", inclusive=False, out="_before")
    changes = before.where(~F.col("_before.playlist_name").eqNullSafe(F.col("playlist_name")))
    in_order = Window.partitionBy("playlist_id").orderBy("fetched_at", "snapshot_id")
    return changes.select("playlist_id", F.row_number().over(in_order).alias("version"), "playlist_name",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"))
