"""When tracks stood in playlists: unbroken stays, and who took a track up before whom.

Snapshots are numbered per playlist with running totals over buckets of time, and
playlists that share a track are counted the same way, so neither a playlist
fetched far more often than others nor a track in most playlists is one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.operators.flatten import MOST_SENT
from tracklake.operators.running import running_total


def listing_periods(snaps: DataFrame, listed: DataFrame) -> DataFrame:
    """One row for each unbroken run of a playlist's successive snapshots that list a track.

    ``snaps`` holds each snapshot once (playlist_id, snapshot_id, fetched_at), those
    without tracks included, as they end every stay. ``listed`` holds snapshot_id,
    track_id and pos, the track's lowest position, once for each track of a snapshot.
    """
    numbered = running_total(snaps.withColumn("one", F.lit(1)), ["playlist_id"], "fetched_at", "snapshot_id", "one", "seq")
    rows = listed.join(numbered.select("playlist_id", "snapshot_id", "fetched_at", "seq"), "snapshot_id")
    # Within a stay, a snapshot's number and the track's count of snapshots rise together.
    in_order = Window.partitionBy("playlist_id", "track_id").orderBy("seq")
    stays = (rows.withColumn("gap", F.col("seq") - F.row_number().over(in_order)).groupBy("playlist_id", "track_id", "gap")
             .agg(F.min("fetched_at").alias("entered_at"), F.max("seq").alias("last"), F.count("*").alias("n_snapshots"),
                  F.min_by("pos", "seq").alias("entry_pos"), F.min("pos").alias("best_pos"), F.max_by("pos", "seq").alias("last_pos")))
    after = numbered.select("playlist_id", (F.col("seq") - 1).alias("last"), F.col("fetched_at").alias("left_at"))
    period = F.row_number().over(Window.partitionBy("playlist_id", "track_id").orderBy("gap"))
    return (stays.withColumn("period", period).join(after, ["playlist_id", "last"], "left")
            .select("playlist_id", "track_id", "period", "entered_at", "left_at", "n_snapshots", "entry_pos", "best_pos", "last_pos"))


def first_uptakes(listed: DataFrame, first_snapshots: DataFrame) -> DataFrame:
    """playlist_id, track_id and taken_at of tracks that a playlist added while it was watched.

    ``listed`` holds playlist_id, snapshot_id, fetched_at and track_id; rows may repeat. What a
    playlist's first snapshot (``first_snapshots``: snapshot_id) lists was added at an unknown time.
    """
    firsts = first_snapshots.select("snapshot_id", F.lit(True).alias("_first")).transform(cut_lineage)
    # One id for each playlist goes to every task, so that listed tracks are shuffled once, as times.
    firsts = F.broadcast(firsts) if firsts.count() <= MOST_SENT else firsts
    return (listed.join(firsts, "snapshot_id", "left").groupBy("playlist_id", "track_id")
            .agg(F.min("fetched_at").alias("taken_at"), F.count("_first").alias("_n")).where("_n = 0").drop("_n"))


def leads_and_lags(uptakes: DataFrame) -> DataFrame:
    """Per playlist: n_tracks, and how often another playlist took one of them up later
    (n_leads) or earlier (n_lags), without listing the pairs."""
    at_once = uptakes.groupBy("track_id", "taken_at").agg(F.count("*").alias("n"))
    so_far = running_total(at_once, ["track_id"], "taken_at", "taken_at", "n", "so_far")
    in_all = at_once.groupBy("track_id").agg(F.sum("n").alias("in_all"))
    others = so_far.join(in_all, "track_id").select(
        "track_id", "taken_at", (F.col("in_all") - F.col("so_far")).alias("later"), (F.col("so_far") - F.col("n")).alias("earlier"))
    return (uptakes.join(others, ["track_id", "taken_at"]).groupBy("playlist_id")
            .agg(F.count("*").alias("n_tracks"), F.sum("later").alias("n_leads"), F.sum("earlier").alias("n_lags"))
            .withColumn("lead_share", F.try_divide("n_leads", F.col("n_leads") + F.col("n_lags"))))
