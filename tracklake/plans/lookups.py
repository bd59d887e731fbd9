"""What is still to be asked of the music service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.config import cut_lineage
from tracklake.operators import flatten as fl
from tracklake.operators import ingest as ing
from tracklake.plans.bronze import history_tracks
from tracklake.plans.context import Lake
from tracklake.plans.profiles import parse_album_documents
from tracklake.sources import read_landed


def _open_lookups(kind: str, wanted: DataFrame, lookups: DataFrame, key: str, answered: Column) -> DataFrame:
    """Wanted ids (``id, n_playlists``) that no lookup has answered, and whether one was tried."""
    state = lookups.groupBy(F.col(key).alias("id")).agg(answered.alias("_ok")).withColumn("_tried", F.lit(True))
    return (wanted.join(state, "id", "left").where(~F.coalesce("_ok", F.lit(False)))
            .select(F.lit(kind).alias("kind"), "id", "n_playlists", F.coalesce("_tried", F.lit(False)).alias("tried")))


def plan_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Tracks and albums that the next run must look up, each once for all playlists that wait for it.

    A track waits where a playlist lists it now and only its audio keeps it out of
    bronze. A track may lack its features, its analysis or both.
    """
    lake = Lake(spark, root, "plan_lookups")
    bronze = history_tracks(lake).transform(cut_lineage)
    current = fl.pick_documents(lake.documents, fl.latest_per_playlist(lake.headers))
    new = ing.drop_rereleases(ing.keep_new_tracks(fl.flatten_items(current).where("first_pos"), bronze), bronze)
    count = F.count_distinct("playlist_id").alias("n_playlists")
    tracks = new.groupBy(F.col("track_id").alias("id")).agg(count).transform(cut_lineage)
    albums = bronze.where("album_id is not null").groupBy(F.col("album_id").alias("id")).agg(count)

    features, analysis = (read_landed(spark, root, table, schema) for table, schema in (
        ("audio_features", schemas.FEATURE_IDS), ("audio_analysis", schemas.ANALYSIS_PRESENCE)))
    named = F.max_by(F.get("payload", 0)["id"].eqNullSafe(F.col("track_id")), "fetched_at")
    return (_open_lookups("features", tracks, features, "track_id", named)
            .unionByName(_open_lookups("analysis", tracks, analysis, "track_id", F.max_by(F.col("payload.track").isNotNull(), "fetched_at")))
            .unionByName(_open_lookups("album", albums, parse_album_documents(lake.albums), "album_id", F.bool_or("valid"))))


#: Over the landed tables and stored bronze.
PLANNED_LOOKUPS_SQL = """
WITH latest AS (SELECT DISTINCT ON (playlist_id) * FROM playlist_snapshots WHERE payload IS NOT NULL
                ORDER BY playlist_id, fetched_at DESC, snapshot_id DESC),
items AS (SELECT playlist_id, unnest(payload.tracks.items) AS i, generate_subscripts(payload.tracks.items, 1) AS pos FROM latest),
listed AS (SELECT DISTINCT ON (playlist_id, i.track.id) playlist_id, i.track.id AS track_id,
                  nullif(concat_ws(' ', i.track.artists[1].name, i.track.name), '') AS key
           FROM items WHERE i.track.id IS NOT NULL ORDER BY playlist_id, i.track.id, pos),
held AS (SELECT playlist_id, track_id, nullif(concat_ws(' ', artist_name[1], track_name), '') AS key FROM bronze),
waiting AS (SELECT track_id AS id, count(*) AS n_playlists FROM listed l
            WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.playlist_id = l.playlist_id AND h.track_id = l.track_id)
              AND NOT EXISTS (SELECT 1 FROM held h WHERE h.playlist_id = l.playlist_id AND h.key = l.key)
            GROUP BY track_id),
features AS (SELECT track_id AS id, arg_max({'e': payload[1]}, fetched_at).e.id IS NOT DISTINCT FROM track_id AS ok FROM audio_features GROUP BY track_id),
analysis AS (SELECT track_id AS id, arg_max({'t': payload.track}, fetched_at).t IS NOT NULL AS ok FROM audio_analysis GROUP BY track_id),
documents AS (SELECT album_id AS id, bool_or(json_valid(payload)) AS ok FROM albums GROUP BY album_id),
stored AS (SELECT album_id AS id, count(DISTINCT playlist_id) AS n_playlists FROM bronze WHERE album_id IS NOT NULL GROUP BY album_id)
SELECT 'features' AS kind, id, n_playlists, ok IS NOT NULL AS tried FROM waiting LEFT JOIN features USING (id) WHERE ok IS NOT TRUE
UNION ALL SELECT 'analysis', id, n_playlists, ok IS NOT NULL FROM waiting LEFT JOIN analysis USING (id) WHERE ok IS NOT TRUE
UNION ALL SELECT 'album', id, n_playlists, ok IS NOT NULL FROM stored LEFT JOIN documents USING (id) WHERE ok IS NOT TRUE
"""
