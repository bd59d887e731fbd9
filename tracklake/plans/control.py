"""Registry and run-request jobs: names, validation, publication and routing.

The registry maps each watched playlist to the normalized name of its
latest document. Requests are matched to it by exact name equality, which
is a join against the registry's per-name counts (one row per name), never
a literal ``IN`` list that would grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import sinks
from tracklake.operators import registry as reg
from tracklake.operators.names import closest_names
from tracklake.plans.context import Lake
from tracklake.sources import read_registry, read_run_request_files
from tracklake.config import cut_lineage


def registry_of(lake: Lake) -> DataFrame:
    """The registry built from the watch list and the landed documents."""
    return reg.build_registry(lake.watched, lake.headers)


def accepted_requests_of(lake: Lake) -> DataFrame:
    """Run requests whose name matches exactly one registry row."""
    return reg.accepted_requests(lake.run_requests, registry_of(lake))


def build_registry(spark: SparkSession, root: str) -> DataFrame:
    """Watched playlist ids with their normalized latest names; overwrites the registry."""
    lake = Lake(spark, root, "build_registry")
    sinks.write_registry(registry_of(lake), lake.path("registry"))
    return read_registry(spark, lake.path("registry"))


def scan_registry(spark: SparkSession, root: str) -> DataFrame:
    """The stored registry read back with its explicit schema (names stay text)."""
    return build_registry(spark, root)


def list_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Every registered playlist name, equal names not merged."""
    return registry_of(Lake(spark, root)).select("playlist_name")


# The registry name looked up by the equality filter job.
FILTER_NAME = "Top50-DailyChart"


def filter_equals(spark: SparkSession, root: str, name: str = FILTER_NAME) -> DataFrame:
    """Registry rows whose name equals ``name`` exactly (case-sensitive, untrimmed)."""
    return reg.filter_equals(registry_of(Lake(spark, root)), "playlist_name", name)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct requested name, null included, as ok, unknown or ambiguous."""
    lake = Lake(spark, root)
    return reg.validate_requests(lake.run_requests, registry_of(lake))


def submit_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run request with its status; accepted ones are published as JSON lines.

    Each call appends new files to the request folder, so a request stream
    reading that folder sees each publication once.
    """
    lake = Lake(spark, root, "submit_runs")
    checked = reg.check_requests(lake.run_requests, registry_of(lake)).transform(cut_lineage)
    publish_requests(checked, lake.path("requests"))
    return checked.select("request_id", "playlist_name", "status", "playlist_id", "registry_name")


def publish_requests(checked: DataFrame, path: str, per_file: int = 0) -> None:
    """Append the accepted requests of ``checked`` as JSON lines under ``path``,
    at most ``per_file`` in a file (0: any number)."""
    ok = (checked.where(F.col("status") == "ok")
          .select("request_id", "playlist_id", F.col("registry_name").alias("playlist_name"),
                  "requested_at"))
    sinks.write_run_requests(ok, path, per_file)


def published_requests(lake: Lake) -> DataFrame:
    """Publish the accepted requests and read the files back with the declared schema."""
    checked = reg.check_requests(lake.run_requests, registry_of(lake))
    path = lake.path("requests")
    publish_requests(checked, path)
    return read_run_request_files(lake.spark, path)


def scan_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """Published run request files read back: request id, registry id and name."""
    lake = Lake(spark, root, "scan_run_requests")
    return published_requests(lake).select("request_id", "playlist_id", "playlist_name")


def first_run_request(spark: SparkSession, root: str) -> DataFrame:
    """The first published request by playlist id, name and request id (none if none)."""
    lake = Lake(spark, root, "first_run_request")
    return reg.first_run_request(published_requests(lake))


def resolve_request_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For each accepted request, the playlist's snapshot current when it was made."""
    lake = Lake(spark, root)
    resolved = reg.resolve_snapshots(accepted_requests_of(lake), lake.headers)
    return resolved.select("request_id", "playlist_id", "snapshot_id", "fetched_at")


def request_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """How long the snapshot that each accepted request applied had already landed, in whole seconds."""
    lake = Lake(spark, root)
    delay = F.floor((F.unix_micros("requested_at") - F.unix_micros("landed_at")) / 1_000_000)
    return reg.resolve_snapshots(accepted_requests_of(lake), lake.headers).select(
        "request_id", "playlist_id", "snapshot_id", "requested_at", "landed_at", delay.alias("delay_seconds"))


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests labelled 'incremental' when bronze holds their playlist, else 'first'."""
    from tracklake.plans.bronze import history_tracks

    lake = Lake(spark, root, "route_requests")
    return reg.route_requests(accepted_requests_of(lake), history_tracks(lake))


def requested_and_stored(spark: SparkSession, root: str) -> DataFrame:
    """Playlists that are both requested (accepted) and already in bronze."""
    from tracklake.plans.bronze import history_tracks

    lake = Lake(spark, root, "requested_and_stored")
    return reg.requested_and_stored(accepted_requests_of(lake), history_tracks(lake))


def playlist_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every registry name that a playlist has had, with its period."""
    return reg.name_periods(Lake(spark, root).headers)


def suggest_playlist_names(spark: SparkSession, root: str) -> DataFrame:
    """Registry names closest to each requested name that the registry lacks, and how many requests gave it."""
    lake = Lake(spark, root)
    registry = registry_of(lake).transform(cut_lineage)
    asked = lake.run_requests.groupBy("playlist_name").agg(F.count("*").alias("n_requests"))
    unknown = reg.validate_names(asked, registry).where("status = 'unknown'").select(F.col("playlist_name").alias("requested_name"), "n_requests")
    close = closest_names(unknown.select(F.col("requested_name").alias("name")),
                          registry.select(F.col("playlist_name").alias("name")).where("name is not null").distinct())
    return close.join(unknown, "requested_name")


def registry_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Registry names that two or more playlists normalize to, ids sorted."""
    return reg.name_collisions(registry_of(Lake(spark, root)))


REGISTRY_CTE = """
docs AS (SELECT * FROM playlist_snapshots WHERE payload IS NOT NULL),
latest AS (SELECT playlist_id, arg_max(payload.name, (fetched_at, snapshot_id)) AS name
           FROM docs GROUP BY playlist_id),
registry AS (SELECT l.playlist_id, replace(replace(l.name, '''', ''), ' ', '') AS playlist_name
             FROM latest l JOIN watched_playlists w USING (playlist_id)),
counts AS (SELECT playlist_name, count(*) AS matches, min(playlist_id) AS pid
           FROM registry GROUP BY playlist_name),
checked AS (SELECT r.request_id, r.playlist_name, r.requested_at, coalesce(c.matches, 0) AS matches,
                   CASE WHEN c.matches = 1 THEN 'ok' WHEN c.matches > 1 THEN 'ambiguous'
                        ELSE 'unknown' END AS status,
                   CASE WHEN c.matches = 1 THEN c.pid END AS playlist_id
            FROM run_requests r LEFT JOIN counts c ON r.playlist_name = c.playlist_name)
"""

REGISTRY_SQL = f"WITH {REGISTRY_CTE} SELECT playlist_id, playlist_name FROM registry"

PLAYLIST_NAMES_SQL = f"WITH {REGISTRY_CTE} SELECT playlist_name FROM registry"

FILTER_EQUALS_SQL = (f"WITH {REGISTRY_CTE} SELECT playlist_id, playlist_name FROM registry "
                     f"WHERE playlist_name = '{FILTER_NAME}'")

VALIDATED_NAMES_SQL = f"""
WITH {REGISTRY_CTE}
SELECT DISTINCT playlist_name, matches::BIGINT AS matches, status, playlist_id FROM checked
"""

SUBMITTED_RUNS_SQL = f"""
WITH {REGISTRY_CTE}
SELECT request_id, playlist_name, status, playlist_id,
       CASE WHEN status = 'ok' THEN playlist_name END AS registry_name
FROM checked
"""

PUBLISHED_REQUESTS_SQL = f"""
WITH {REGISTRY_CTE}
SELECT request_id, playlist_id, playlist_name FROM checked WHERE status = 'ok'
"""

FIRST_REQUEST_SQL = f"""
WITH {REGISTRY_CTE}
SELECT request_id, playlist_id, playlist_name FROM checked WHERE status = 'ok'
ORDER BY playlist_id, playlist_name, request_id LIMIT 1
"""

RESOLVED_SNAPSHOTS_SQL = f"""
WITH {REGISTRY_CTE},
cand AS (SELECT c.request_id, c.playlist_id, d.snapshot_id, d.fetched_at
         FROM checked c LEFT JOIN docs d
           ON d.playlist_id = c.playlist_id AND d.landed_at <= c.requested_at
         WHERE c.status = 'ok')
SELECT request_id, playlist_id, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
       max(fetched_at) AS fetched_at
FROM cand GROUP BY request_id, playlist_id
"""

NAME_COLLISIONS_SQL = f"""
WITH {REGISTRY_CTE}
SELECT playlist_name, count(*) AS n_playlists, list_sort(list(playlist_id)) AS playlist_ids
FROM registry GROUP BY playlist_name HAVING count(*) >= 2
"""

NAME_HISTORY_SQL = """
WITH docs AS (SELECT DISTINCT ON (snapshot_id) playlist_id, snapshot_id, fetched_at, translate(payload.name, ''' ', '') AS playlist_name
              FROM playlist_snapshots WHERE payload.name IS NOT NULL),
runs AS (SELECT *, lag(playlist_name) OVER (PARTITION BY playlist_id ORDER BY fetched_at, snapshot_id) AS name_before FROM docs)
SELECT playlist_id, (row_number() OVER w)::INT AS version, playlist_name, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM runs WHERE playlist_name IS DISTINCT FROM name_before
WINDOW w AS (PARTITION BY playlist_id ORDER BY fetched_at, snapshot_id)
"""

REQUEST_LATENCY_SQL = f"""
SELECT s.request_id, s.playlist_id, s.snapshot_id, r.requested_at, d.landed_at,
       (epoch_us(r.requested_at) - epoch_us(d.landed_at)) // 1000000 AS delay_seconds
FROM ({RESOLVED_SNAPSHOTS_SQL}) s JOIN run_requests r USING (request_id)
LEFT JOIN (SELECT DISTINCT snapshot_id, landed_at FROM playlist_snapshots) d USING (snapshot_id)
"""
