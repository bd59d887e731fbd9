"""Jobs on how long tracks stay in playlists, and which playlists find them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.operators import flatten as fl
from tracklake.operators import listings
from tracklake.plans.context import Lake
from tracklake.plans.history import ITEMS_CTE


def _listed(lake: Lake) -> DataFrame:
    """Every place of every track in every landed document; only track ids are read from the items."""
    return (fl.documents(lake.track_ids).select("playlist_id", "snapshot_id", "fetched_at", F.posexplode("payload.tracks.items.track.id").alias("pos", "track_id"))
            .where("track_id is not null"))


def track_listing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every stay of a track in a playlist, with its dates and positions."""
    lake = Lake(spark, root)
    snaps = fl.distinct_snapshots(fl.documents(lake.headers).select("playlist_id", "snapshot_id", "fetched_at"))
    return listings.listing_periods(snaps, _listed(lake).groupBy("snapshot_id", "track_id").agg(F.min("pos").alias("pos")))


def trendsetting_playlists(spark: SparkSession, root: str) -> DataFrame:
    """How often each playlist took up tracks before and after other playlists."""
    lake = Lake(spark, root)
    firsts = fl.latest_per_playlist(lake.headers, latest=False)
    return listings.leads_and_lags(listings.first_uptakes(_listed(lake), firsts).transform(cut_lineage))


LISTING_PERIODS_SQL = f"""
WITH {ITEMS_CTE},
seqs AS (SELECT snapshot_id, row_number() OVER w AS seq, lead(fetched_at) OVER w AS next_at
         FROM docs WINDOW w AS (PARTITION BY playlist_id ORDER BY fetched_at, snapshot_id)),
stays AS (SELECT f.*, s.seq, s.next_at, s.seq - row_number() OVER (PARTITION BY f.playlist_id, f.track_id ORDER BY s.seq) AS gap
          FROM firsts f JOIN seqs s USING (snapshot_id))
SELECT playlist_id, track_id, (row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY gap))::INT AS period,
       min(fetched_at) AS entered_at, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS left_at,
       count(*) AS n_snapshots, arg_min(pos, seq) AS entry_pos, min(pos) AS best_pos, arg_max(pos, seq) AS last_pos
FROM stays GROUP BY playlist_id, track_id, gap
"""

TRENDSETTERS_SQL = f"""
WITH {ITEMS_CTE},
taken AS (SELECT playlist_id, track_id, min(fetched_at) AS at FROM sets GROUP BY ALL
          HAVING NOT bool_or(snapshot_id IN (SELECT snapshot_id FROM ordered WHERE prev_id IS NULL)))
SELECT a.playlist_id, count(DISTINCT a.track_id) AS n_tracks, count(*) FILTER (WHERE b.at > a.at) AS n_leads,
       count(*) FILTER (WHERE b.at < a.at) AS n_lags,
       count(*) FILTER (WHERE b.at > a.at) / nullif(count(*) FILTER (WHERE b.at <> a.at), 0) AS lead_share
FROM taken a LEFT JOIN taken b ON a.track_id = b.track_id AND a.playlist_id <> b.playlist_id
GROUP BY a.playlist_id
"""
