"""Jobs that compare tracks with each other, by sound or by the playlists they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.operators import flatten as fl
from tracklake.operators.neighbours import nearest_neighbours
from tracklake.operators.recommend import recommend
from tracklake.plans.context import Lake
from tracklake.plans.layers import fact_of

SOUND = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"]
NEIGHBOURS = 10
#: Tracks recommended to a playlist.
RECOMMENDED = 10


def similar_tracks(tracks: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``track_id, rank, neighbour_id, dist``: each track's ``k`` others with the nearest SOUND values.

    Tracks without all values, or with one that is no number, take no part.
    Tracks with equal values are one point with members. A point names only as
    many of them as one list can take, so a value that a third of all tracks
    share costs no more than a rare one.
    """
    known = F.forall(F.array(*SOUND), lambda x: x.isNotNull() & ~F.isnan(x))
    # Adding 0 makes -0.0 and 0.0 one value.
    placed = (tracks.where(known).select("track_id", F.transform(F.array(*SOUND), lambda x: x.cast("double") + 0.0).alias("v"))
              .dropDuplicates(["track_id"]).transform(cut_lineage))
    number = F.row_number().over(Window.partitionBy("v").orderBy("track_id"))
    members = placed.withColumn("n", number).where(F.col("n") <= k + 1)
    points = members.groupBy("v").agg(F.min("track_id").alias("id"), F.collect_list("track_id").alias("members")).transform(cut_lineage)

    near = nearest_neighbours(points, k)
    others = (near.select("id", F.explode("near").alias("o")).select("id", "o.dist", F.col("o.id").alias("other"))
              .join(points.select(F.col("id").alias("other"), "members"), "other"))
    listed = others.unionByName(points.select("id", F.lit(0.0).alias("dist"), F.col("id").alias("other"), "members"))
    tracks_at = F.transform("members", lambda m: F.struct(F.col("dist"), m.alias("track")))
    around = (listed.groupBy("id").agg(F.flatten(F.collect_list(tracks_at)).alias("a"))
              .select("id", F.slice(F.array_sort("a"), 1, k + 1).alias("around")))
    mine = placed.join(points.select("v", "id"), "v").join(around, "id")
    best = F.slice(F.filter("around", lambda a: a["track"] != F.col("track_id")), 1, k)
    return (mine.select("track_id", F.posexplode(best).alias("rank", "o"))
            .select("track_id", (F.col("rank") + 1).alias("rank"), F.col("o.track").alias("neighbour_id"), "o.dist"))


def similar_sounding_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that sound most like each track of the fact table."""
    return similar_tracks(fact_of(Lake(spark, root, "similar_sounding_tracks")))


def recommend_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that each playlist lacks and that most often share playlists with its own."""
    lake = Lake(spark, root, "recommend_tracks")
    current = fl.latest_per_playlist(lake.headers)
    listed = (fl.pick_documents(fl.documents(lake.track_ids), current)
              .select(F.col("playlist_id").alias("s"), F.explode("payload.tracks.items.track.id").alias("i")).where("i is not null").distinct())
    return recommend(listed, RECOMMENDED).select(F.col("s").alias("playlist_id"), "rank", F.col("i").alias("track_id"), "score")
