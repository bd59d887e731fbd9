"""Jobs over landed playlist documents: scans, flattening and document checks.

Every job reads the documents with the declared schema, so the Parquet
scan reads only the nested fields it names. Flattening is narrow (one
document is one row); only de-duplicating re-delivered fetches and the
per-playlist or per-track aggregates shuffle, and those aggregates are
partial, so the chart playlist fetched far more often than the others
costs one row per map task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.functions import lead_artist, match_key, normalize_name
from tracklake.operators import flatten as fl
from tracklake.operators.dominance import later_fetched_landed_before
from tracklake.sinks import write_quarantine
from tracklake.sources import landed
from tracklake.plans.context import Lake


def scan_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents with only the fields the ingest uses, one row per landed row."""
    return landed.scan_playlists(spark, root)


def flatten_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One six-column row per playlist item of each distinct snapshot, repeats kept."""
    return fl.flatten_tracks(Lake(spark, root).documents)


def track_match_key(spark: SparkSession, root: str) -> DataFrame:
    """Artist-and-title key of every flattened item."""
    items = fl.flatten_tracks(Lake(spark, root).documents)
    return items.select("snapshot_id", "pos", match_key().alias("match_key"))


def lead_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """First credited artist name of every flattened item (null when none)."""
    items = fl.flatten_tracks(Lake(spark, root).documents)
    return items.select("snapshot_id", "pos", lead_artist().alias("lead_artist"))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct display name with its registry form (apostrophes and spaces removed)."""
    names = (Lake(spark, root).documents
             .select(F.col("payload.name").alias("name"))
             .where(F.col("name").isNotNull())
             .distinct())
    return names.select("name", normalize_name("name").alias("normalized"))


def current_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's latest document with its name, list length and distinct tracks."""
    docs = fl.documents(Lake(spark, root).track_ids)
    per_doc = docs.select(
        "playlist_id", "snapshot_id", "fetched_at",
        F.col("payload.name").alias("playlist_name"),
        F.size("payload.tracks.items").cast("long").alias("n_items"),
        F.coalesce(F.size(F.array_compact(F.array_distinct("payload.tracks.items.track.id"))), F.lit(0))
        .cast("long").alias("n_tracks"))
    latest = (per_doc.groupBy("playlist_id")
              .agg(F.max(F.struct("fetched_at", "snapshot_id", "playlist_name", "n_items",
                                  "n_tracks")).alias("_l")))
    return latest.select("playlist_id", "_l.snapshot_id", "_l.fetched_at", "_l.playlist_name",
                         "_l.n_items", "_l.n_tracks")


def late_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that landed after a newer fetch of the same playlist had landed.

    ``newer_landed_before`` counts the playlist's snapshots fetched later but
    landed earlier (see :func:`tracklake.operators.dominance.later_fetched_landed_before`);
    ``delay_seconds`` is the landing delay in whole seconds, rounded down.
    """
    snaps = (Lake(spark, root).headers
             .select("playlist_id", "snapshot_id", "fetched_at", "landed_at")
             .dropDuplicates(["snapshot_id"]))
    counted = later_fetched_landed_before(snaps)
    return (counted.where(F.col("newer_landed_before") > 0)
            .select("playlist_id", "snapshot_id", "fetched_at", "landed_at",
                    "newer_landed_before",
                    F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at"))
                            / F.lit(1_000_000)).cast("long").alias("delay_seconds")))


def playlist_size_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose item list is empty or differs from the announced total."""
    docs = fl.distinct_snapshots(fl.documents(Lake(spark, root).track_ids))
    n = F.coalesce(F.size("payload.tracks.items"), F.lit(0)).cast("long")
    total = F.col("payload.tracks.total")
    return (docs.select("snapshot_id", "playlist_id", total.alias("announced"),
                        n.alias("n_items"))
            .where((F.col("n_items") == 0) | F.col("announced").isNull()
                   | (F.col("announced") != F.col("n_items"))))


def quarantine_reasons(docs: DataFrame, ready: DataFrame) -> DataFrame:
    """Items the ingest cannot store, each with the first reason that applies.

    ``null_track``, ``null_id``, ``repeat`` (same id at a lower position of the
    document) and ``no_audio``. The audio check is a left join to the ready
    track ids, which are one row per track.
    """
    elements = fl.item_elements(docs)
    track = F.col("item.track")
    tid = track["id"]
    tagged = (elements
              .select("snapshot_id", F.col("pos").cast("int").alias("pos"), "playlist_id",
                      tid.alias("track_id"), track.isNull().alias("_nt"), "first_pos")
              .join(ready.withColumn("_ready", F.lit(True)), "track_id", "left"))
    reason = (F.when(F.col("_nt"), F.lit("null_track"))
              .when(F.col("track_id").isNull(), F.lit("null_id"))
              .when(~F.col("first_pos"), F.lit("repeat"))
              .when(F.col("_ready").isNull(), F.lit("no_audio")))
    return (tagged.select("snapshot_id", "pos", "playlist_id", "track_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_bad_items(spark: SparkSession, root: str) -> DataFrame:
    """Items set aside by the ingest with one reason each, written apart from bronze."""
    lake = Lake(spark, root, "quarantine_bad_items")
    docs = fl.without_copies(fl.documents(lake.documents))
    bad = quarantine_reasons(docs, lake.ready)
    path = lake.path("quarantine")
    write_quarantine(bad, path)
    return spark.read.parquet(path)


def rerelease_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Match keys carried by two or more distinct track ids over all documents."""
    items = fl.flatten_items(Lake(spark, root).documents)
    pairs = (items.select(match_key().alias("match_key"), "track_id")
             .where(F.col("match_key").isNotNull())
             .distinct())
    return (pairs.groupBy("match_key")
            .agg(F.count("*").alias("n_track_ids"),
                 F.array_sort(F.collect_list("track_id")).alias("track_ids"))
            .where(F.col("n_track_ids") >= 2))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids credited under two or more distinct spellings."""
    items = fl.flatten_items(Lake(spark, root).documents, artists=True)
    pairs = (items.select(F.inline("artists"))
             .where(F.col("id").isNotNull() & F.col("name").isNotNull())
             .distinct())
    return (pairs.groupBy(F.col("id").alias("artist_id"))
            .agg(F.count("*").alias("n_names"),
                 F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("n_names") >= 2))


# DuckDB statements that state what some of these jobs return, over views
# named like the landed tables. Lists there are 1-based.
DOCS_CTE = """
docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL),
elems AS (SELECT playlist_id, snapshot_id, fetched_at, landed_at,
                 unnest(payload.tracks.items) AS item,
                 (generate_subscripts(payload.tracks.items, 1) - 1)::INT AS pos
          FROM docs),
items AS (SELECT playlist_id, snapshot_id, fetched_at, pos, item.track.id AS track_id,
                 item.track.name AS track_name, item.track.popularity AS popularity,
                 item.track.explicit AS explicit, item.track.album.id AS album_id,
                 coalesce(list_transform(item.track.artists, lambda a: a.name), []) AS artist_name,
                 coalesce(list_transform(item.track.artists, lambda a: a.id), []) AS artist_id
          FROM elems WHERE item.track.id IS NOT NULL)
"""

FLATTENED_ITEMS_SQL = f"""
WITH {DOCS_CTE}
SELECT playlist_id, snapshot_id, pos, track_id, artist_name, track_name, popularity,
       artist_id, album_id FROM items
"""

MATCH_KEYS_SQL = f"""
WITH {DOCS_CTE}
SELECT snapshot_id, pos,
       CASE WHEN artist_name[1] IS NULL AND track_name IS NULL THEN NULL
            ELSE concat_ws(' ', artist_name[1], track_name) END AS match_key
FROM items
"""

LEAD_ARTISTS_SQL = f"""
WITH {DOCS_CTE}
SELECT snapshot_id, pos, artist_name[1] AS lead_artist FROM items
"""

NORMALIZED_NAMES_SQL = """
SELECT DISTINCT payload.name AS name, replace(replace(payload.name, '''', ''), ' ', '') AS normalized
FROM playlist_snapshots WHERE payload.name IS NOT NULL
"""

CURRENT_SNAPSHOTS_SQL = """
WITH docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL)
SELECT playlist_id, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
       max(fetched_at) AS fetched_at,
       arg_max(payload.name, (fetched_at, snapshot_id)) AS playlist_name,
       arg_max(len(payload.tracks.items), (fetched_at, snapshot_id))::BIGINT AS n_items,
       arg_max(len(list_distinct(list_filter(list_transform(payload.tracks.items, lambda i: i.track.id),
                                             lambda x: x IS NOT NULL))), (fetched_at, snapshot_id))::BIGINT
           AS n_tracks
FROM docs GROUP BY playlist_id
"""

LATE_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, playlist_id, fetched_at, landed_at FROM playlist_snapshots)
SELECT a.playlist_id, a.snapshot_id, a.fetched_at, a.landed_at, count(*) AS newer_landed_before,
       floor((epoch_us(a.landed_at) - epoch_us(a.fetched_at)) / 1000000)::BIGINT AS delay_seconds
FROM s a JOIN s b ON a.playlist_id = b.playlist_id
 AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at
GROUP BY ALL
"""

SIZE_ANOMALIES_SQL = """
WITH docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL)
SELECT snapshot_id, playlist_id, payload.tracks.total AS announced,
       coalesce(len(payload.tracks.items), 0)::BIGINT AS n_items
FROM docs
WHERE coalesce(len(payload.tracks.items), 0) = 0 OR payload.tracks.total IS NULL
   OR payload.tracks.total <> coalesce(len(payload.tracks.items), 0)
"""

RERELEASE_COLLISIONS_SQL = f"""
WITH {DOCS_CTE},
k AS (SELECT DISTINCT CASE WHEN artist_name[1] IS NULL AND track_name IS NULL THEN NULL
                 ELSE concat_ws(' ', artist_name[1], track_name) END AS match_key, track_id
      FROM items)
SELECT match_key, count(*) AS n_track_ids, list_sort(list(track_id)) AS track_ids
FROM k WHERE match_key IS NOT NULL GROUP BY match_key HAVING count(*) >= 2
"""

ARTIST_NAME_VARIANTS_SQL = f"""
WITH {DOCS_CTE},
a AS (SELECT DISTINCT u.a.id AS artist_id, u.a.name AS name
      FROM elems, unnest(item.track.artists) AS u(a)
      WHERE item.track.id IS NOT NULL AND u.a.id IS NOT NULL AND u.a.name IS NOT NULL)
SELECT artist_id, count(*) AS n_names, list_sort(list(name)) AS names
FROM a GROUP BY artist_id HAVING count(*) >= 2
"""

QUARANTINED_ITEMS_SQL = """
WITH docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL),
f AS (SELECT track_id, arg_max(payload[1], fetched_at) AS e FROM audio_features GROUP BY track_id),
a AS (SELECT track_id, arg_max(payload.track, fetched_at) AS t FROM audio_analysis GROUP BY track_id),
ready AS (SELECT f.track_id FROM f JOIN a USING (track_id) WHERE f.e.id = f.track_id AND a.t IS NOT NULL),
e AS (SELECT snapshot_id, playlist_id, unnest(payload.tracks.items) AS item,
             (generate_subscripts(payload.tracks.items, 1) - 1)::INT AS pos FROM docs),
t AS (SELECT snapshot_id, pos, playlist_id, item.track.id AS track_id, item.track IS NULL AS no_track,
             min(pos) OVER (PARTITION BY snapshot_id, item.track.id) AS first_pos FROM e),
r AS (SELECT snapshot_id, pos, playlist_id, track_id,
             CASE WHEN no_track THEN 'null_track' WHEN track_id IS NULL THEN 'null_id'
                  WHEN pos <> first_pos THEN 'repeat'
                  WHEN track_id NOT IN (SELECT track_id FROM ready) THEN 'no_audio' END AS reason
      FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
"""
