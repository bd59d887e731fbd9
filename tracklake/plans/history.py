"""Analytics over the history of playlist documents.

All jobs start from flattened items of distinct documents. Per-playlist
"previous snapshot" links come from the as-of operator, so no window ever
holds a whole playlist; set comparisons between consecutive snapshots are
equi-joins on ``(snapshot_id, track_id)``. Rankings with ties are computed
from a histogram of the ranked counts (one row per distinct count), so no
global sort or single-partition window runs over the ranked rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.functions import utc_day
from tracklake.operators import flatten as fl
from tracklake.operators.asof import as_of_max
from tracklake.operators.setsim import jaccard_pairs
from tracklake.plans.context import Lake


def _items(lake: Lake, keep: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """Items (non-null track id) of distinct documents, with ``first_pos``.

    A re-delivered document repeats the whole row, so its items repeat
    ``(snapshot_id, pos)``; de-duplicating items on that key shuffles only
    the columns a job uses, not whole documents.
    """
    return (fl.flatten_items(fl.documents(lake.documents), keep=keep)
            .dropDuplicates(["snapshot_id", "pos"]))


def _track_sets(lake: Lake) -> DataFrame:
    """Distinct ``(playlist_id, snapshot_id, fetched_at, track_id)`` of all documents."""
    return (fl.flatten_items(fl.documents(lake.documents), keep=("fetched_at",))
            .where("first_pos")
            .select("playlist_id", "snapshot_id", "fetched_at", "track_id")
            .dropDuplicates(["snapshot_id", "track_id"]))


def previous_snapshots(docs: DataFrame) -> DataFrame:
    """``playlist_id, snapshot_id, fetched_at, prev_id``: the playlist's snapshot
    just before each one in fetch order (ties by snapshot_id); null for the first.
    """
    snaps = docs.select("playlist_id", "snapshot_id", "fetched_at").dropDuplicates(["snapshot_id"])
    linked = as_of_max(snaps, snaps, ["playlist_id"], event_time="fetched_at",
                       event_tie="snapshot_id",
                       event_value=F.struct("fetched_at", "snapshot_id"),
                       probe_time="fetched_at", probe_tie="snapshot_id", inclusive=False,
                       out="_prev")
    return linked.select("playlist_id", "snapshot_id", "fetched_at",
                         F.col("_prev.snapshot_id").alias("prev_id"))


def playlist_churn(spark: SparkSession, root: str) -> DataFrame:
    """Tracks added, removed and kept between consecutive snapshots of each playlist."""
    lake = Lake(spark, root)
    sets = _track_sets(lake).select("snapshot_id", "track_id")
    links = previous_snapshots(fl.documents(lake.headers)).where(F.col("prev_id").isNotNull())
    sizes = sets.groupBy("snapshot_id").agg(F.count("*").alias("_n"))
    prev_as_next = (sets.join(links.select(F.col("prev_id").alias("snapshot_id"),
                                           F.col("snapshot_id").alias("_next")), "snapshot_id")
                    .select(F.col("_next").alias("snapshot_id"), "track_id"))
    kept = (sets.join(prev_as_next, ["snapshot_id", "track_id"])
            .groupBy("snapshot_id").agg(F.count("*").alias("kept")))
    n_now = F.coalesce(F.col("_now._n"), F.lit(0))
    n_prev = F.coalesce(F.col("_before._n"), F.lit(0))
    k = F.coalesce(F.col("kept"), F.lit(0))
    return (links.alias("l")
            .join(sizes.alias("_now"), F.col("l.snapshot_id") == F.col("_now.snapshot_id"), "left")
            .join(sizes.alias("_before"), F.col("l.prev_id") == F.col("_before.snapshot_id"), "left")
            .join(kept.alias("_k"), F.col("l.snapshot_id") == F.col("_k.snapshot_id"), "left")
            .select("l.playlist_id", "l.snapshot_id", "l.fetched_at",
                    (n_now - k).cast("long").alias("added"),
                    (n_prev - k).cast("long").alias("removed"),
                    k.cast("long").alias("kept")))


def track_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist and track: first and last fetch containing it and how many snapshots."""
    sets = _track_sets(Lake(spark, root))
    return sets.groupBy("playlist_id", "track_id").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("n_snapshots"))


def popularity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per track: listings with a popularity and its min, max and average over them."""
    items = _items(Lake(spark, root))
    return items.groupBy("track_id").agg(
        F.count("popularity").alias("n_obs"), F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.avg("popularity").alias("avg_popularity"))


# Smallest popularity move between consecutive snapshots that raises an alert.
POPULARITY_ALERT_POINTS = 10


def popularity_change_alerts(spark: SparkSession, root: str,
                             points: int = POPULARITY_ALERT_POINTS) -> DataFrame:
    """Tracks whose popularity moved by ``points`` or more between consecutive snapshots."""
    lake = Lake(spark, root)
    pops = (_items(lake).where("first_pos")
            .select("playlist_id", "snapshot_id", "track_id", "popularity"))
    links = previous_snapshots(fl.documents(lake.headers)).where(F.col("prev_id").isNotNull())
    before = (pops.join(links.select(F.col("prev_id").alias("snapshot_id"),
                                     F.col("snapshot_id").alias("_next")), "snapshot_id")
              .select(F.col("_next").alias("snapshot_id"), "track_id",
                      F.col("popularity").alias("prev_popularity")))
    return (pops.join(before, ["snapshot_id", "track_id"])
            .where(F.abs(F.col("popularity") - F.col("prev_popularity")) >= points)
            .select("playlist_id", "snapshot_id", "track_id", "prev_popularity", "popularity"))


def track_first_appearance(spark: SparkSession, root: str) -> DataFrame:
    """Per track: when and in which playlist it first appeared, and in how many playlists."""
    sets = _track_sets(Lake(spark, root))
    per_playlist = sets.groupBy("track_id", "playlist_id").agg(F.min("fetched_at").alias("_f"))
    return (per_playlist.groupBy("track_id")
            .agg(F.min(F.struct("_f", "playlist_id")).alias("_m"),
                 F.count("*").alias("n_playlists"))
            .select("track_id", F.col("_m._f").alias("first_seen"),
                    F.col("_m.playlist_id").alias("first_playlist_id"), "n_playlists"))


def rank_with_ties(counts: DataFrame, by: list[str], value: str, top: int) -> DataFrame:
    """Rows of ``counts`` with ``rank`` = 1 + rows of the same ``by`` group with a
    strictly greater ``value``, kept when ``rank <= top``.

    The rank is computed on a histogram (one row per group and distinct
    value), so the window sorts distinct values, not the ranked rows.
    """
    hist = counts.groupBy(*by, value).agg(F.count("*").alias("_h"))
    w = (Window.partitionBy(*by).orderBy(F.desc(value))
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (hist.withColumn("rank", (F.coalesce(F.sum("_h").over(w), F.lit(0)) + 1).cast("int"))
             .where(F.col("rank") <= top).drop("_h"))
    return counts.join(ranks, [*by, value])


# How many tracks the shared-track report keeps, ties at the boundary included.
MOST_SHARED_TOP = 100


def most_shared_tracks(spark: SparkSession, root: str, top: int = MOST_SHARED_TOP) -> DataFrame:
    """Tracks listed by the most distinct playlists, top ``top`` with ties."""
    sets = _track_sets(Lake(spark, root))
    counts = (sets.select("track_id", "playlist_id").distinct()
              .groupBy("track_id").agg(F.count("*").alias("n_playlists")))
    return (rank_with_ties(counts, [], "n_playlists", top)
            .select("track_id", "n_playlists", "rank"))


DAILY_TOP = 10


def daily_track_leaderboard(spark: SparkSession, root: str, top: int = DAILY_TOP) -> DataFrame:
    """Per UTC day, tracks listed by the most playlists that day, top ``top`` with ties."""
    sets = _track_sets(Lake(spark, root))
    counts = (sets.select(utc_day("fetched_at").alias("day"), "track_id", "playlist_id").distinct()
              .groupBy("day", "track_id").agg(F.count("*").alias("n_playlists")))
    return (rank_with_ties(counts, ["day"], "n_playlists", top)
            .select("day", "track_id", "n_playlists", "rank"))


def _credits(lake: Lake) -> DataFrame:
    """``playlist_id, track_id, artist_id`` for every artist element with an id."""
    track = F.col("payload.tracks.items.track")
    items = fl.documents(lake.documents).select("playlist_id", F.inline(F.arrays_zip(track["id"].alias("track_id"), track["artists"].alias("artists"))))
    return (items.where("track_id is not null").select("playlist_id", "track_id", F.explode("artists.id").alias("artist_id"))
            .where(F.col("artist_id").isNotNull()))


def artist_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: distinct playlists and distinct tracks crediting them."""
    credits = _credits(Lake(spark, root))
    playlists = (credits.select("artist_id", "playlist_id").distinct()
                 .groupBy("artist_id").agg(F.count("*").alias("n_playlists")))
    tracks = (credits.select("artist_id", "track_id").distinct()
              .groupBy("artist_id").agg(F.count("*").alias("n_tracks")))
    return playlists.join(tracks, "artist_id")


def approx_track_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per artist, the number of distinct playlists crediting them, as an estimate.

    A per-artist HyperLogLog sketch precise to a few percent takes several
    kilobytes per artist in every task, while most artists reach only a
    handful of playlists. De-duplicating ``(artist, playlist)`` pairs with a
    partial aggregate and counting them costs less at that shape and is
    exact, so the estimate is the count itself.
    """
    credits = _credits(Lake(spark, root))
    return (credits.select("artist_id", "playlist_id").distinct()
            .groupBy("artist_id").agg(F.count("*").cast("double").alias("n_playlists_est")))


# Smallest share of all artist credits that makes an artist a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def artist_heavy_hitters(spark: SparkSession, root: str,
                         share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Artists holding at least ``share`` of all artist credits across all listings.

    Credits are counted per artist with a partial aggregate (one row per
    artist and task before the shuffle); the total is one scalar.
    """
    credits = (_items(Lake(spark, root))
               .select(F.explode("artist_id").alias("artist_id"))
               .where(F.col("artist_id").isNotNull()))
    per_artist = credits.groupBy("artist_id").agg(F.count("*").alias("_n")).transform(cut_lineage)
    total = per_artist.agg(F.sum("_n")).first()[0] or 0
    return (per_artist.select("artist_id", (F.col("_n") / F.lit(total)).alias("est_share"))
            .where(F.col("est_share") >= share))


def _current_tracks(lake: Lake) -> DataFrame:
    """Distinct tracks of each playlist's current document, each as its lowest-pos item."""
    docs = fl.documents(lake.documents)
    latest = fl.latest_per_playlist(lake.headers)
    current = fl.distinct_snapshots(fl.pick_documents(docs, latest))
    return fl.flatten_items(current).where("first_pos")


def playlist_artist_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist's current document: tracks, distinct artists and the top artist's share."""
    tracks = _current_tracks(Lake(spark, root)).select("playlist_id", "track_id", "artist_id")
    n_tracks = tracks.groupBy("playlist_id").agg(F.count("*").alias("n_tracks"))
    per_artist = (tracks.select("playlist_id", "track_id", F.explode("artist_id").alias("a"))
                  .where(F.col("a").isNotNull()).distinct()
                  .groupBy("playlist_id", "a").agg(F.count("*").alias("_c")))
    artists = per_artist.groupBy("playlist_id").agg(F.count("*").alias("n_artists"),
                                                    F.max("_c").alias("_top"))
    return (n_tracks.join(artists, "playlist_id", "left")
            .select("playlist_id", "n_tracks",
                    F.coalesce("n_artists", F.lit(0)).cast("long").alias("n_artists"),
                    (F.coalesce("_top", F.lit(0)) / F.col("n_tracks")).alias("top_artist_share")))


def explicit_share_per_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist's current document: tracks, explicit tracks and their share."""
    lake = Lake(spark, root)
    docs = fl.documents(lake.track_ids)
    latest = fl.latest_per_playlist(lake.headers)
    current = fl.distinct_snapshots(fl.pick_documents(docs, latest))
    elements = fl.item_elements(current).where(F.col("item.track.id").isNotNull() & F.col("first_pos"))
    explicit = F.col("item.track.explicit")
    return (elements.groupBy("playlist_id")
            .agg(F.count("*").alias("n_tracks"),
                 F.count(F.when(explicit, 1)).alias("n_explicit"),
                 F.count(explicit).alias("_judged"))
            .select("playlist_id", "n_tracks", "n_explicit",
                    F.when(F.col("_judged") > 0, F.col("n_explicit") / F.col("_judged"))
                    .alias("explicit_share")))


# Smallest Jaccard similarity of two current track sets reported as similar.
SIMILARITY_THRESHOLD = 0.5


def similar_playlists(spark: SparkSession, root: str,
                      threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Pairs of playlists whose current track sets have Jaccard similarity >= ``threshold``."""
    lake = Lake(spark, root)
    docs = fl.documents(lake.documents)
    latest = fl.latest_per_playlist(lake.headers)
    sets = (fl.flatten_items(fl.pick_documents(docs, latest))
            .select("playlist_id", "track_id").distinct())
    return (jaccard_pairs(sets, "playlist_id", "track_id", threshold)
            .select(F.col("a").alias("playlist_a"), F.col("b").alias("playlist_b"),
                    "n_shared", "jaccard"))



ITEMS_CTE = """
docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL),
elems AS (SELECT playlist_id, snapshot_id, fetched_at, unnest(payload.tracks.items) AS item,
                 (generate_subscripts(payload.tracks.items, 1) - 1)::INT AS pos FROM docs),
items AS (SELECT playlist_id, snapshot_id, fetched_at, pos, item.track.id AS track_id,
                 item.track.popularity AS popularity, item.track.explicit AS explicit,
                 coalesce(list_transform(item.track.artists, lambda a: a.id), []) AS artist_id
          FROM elems WHERE item.track.id IS NOT NULL),
firsts AS (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY snapshot_id, track_id ORDER BY pos) = 1),
sets AS (SELECT DISTINCT playlist_id, snapshot_id, fetched_at, track_id FROM items),
ordered AS (SELECT playlist_id, snapshot_id, fetched_at,
                   lag(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY fetched_at, snapshot_id) AS prev_id
            FROM docs),
current AS (SELECT playlist_id, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
            FROM docs GROUP BY playlist_id)
"""

CHURN_SQL = f"""
WITH {ITEMS_CTE},
n AS (SELECT snapshot_id, count(*) AS n FROM sets GROUP BY snapshot_id),
k AS (SELECT o.snapshot_id, count(*) AS kept FROM ordered o
      JOIN sets s1 ON s1.snapshot_id = o.snapshot_id
      JOIN sets s0 ON s0.snapshot_id = o.prev_id AND s0.track_id = s1.track_id GROUP BY o.snapshot_id)
SELECT o.playlist_id, o.snapshot_id, o.fetched_at,
       (coalesce(a.n, 0) - coalesce(k.kept, 0))::BIGINT AS added,
       (coalesce(b.n, 0) - coalesce(k.kept, 0))::BIGINT AS removed,
       coalesce(k.kept, 0)::BIGINT AS kept
FROM ordered o LEFT JOIN n a ON a.snapshot_id = o.snapshot_id
LEFT JOIN n b ON b.snapshot_id = o.prev_id LEFT JOIN k ON k.snapshot_id = o.snapshot_id
WHERE o.prev_id IS NOT NULL
"""

TENURE_SQL = f"""
WITH {ITEMS_CTE}
SELECT playlist_id, track_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS n_snapshots FROM sets GROUP BY ALL
"""

POPULARITY_TREND_SQL = f"""
WITH {ITEMS_CTE}
SELECT track_id, count(popularity) AS n_obs, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity, avg(popularity) AS avg_popularity
FROM items GROUP BY track_id
"""

POPULARITY_ALERTS_SQL = f"""
WITH {ITEMS_CTE}
SELECT o.playlist_id, o.snapshot_id, f1.track_id, f0.popularity AS prev_popularity, f1.popularity
FROM ordered o JOIN firsts f1 ON f1.snapshot_id = o.snapshot_id
JOIN firsts f0 ON f0.snapshot_id = o.prev_id AND f0.track_id = f1.track_id
WHERE abs(f1.popularity - f0.popularity) >= {POPULARITY_ALERT_POINTS}
"""

FIRST_APPEARANCE_SQL = f"""
WITH {ITEMS_CTE}
SELECT track_id, min(fetched_at) AS first_seen,
       arg_min(playlist_id, (fetched_at, playlist_id)) AS first_playlist_id,
       count(DISTINCT playlist_id) AS n_playlists
FROM sets GROUP BY track_id
"""

MOST_SHARED_SQL = f"""
WITH {ITEMS_CTE},
c AS (SELECT track_id, count(DISTINCT playlist_id) AS n_playlists FROM sets GROUP BY track_id),
r AS (SELECT track_id, n_playlists, (rank() OVER (ORDER BY n_playlists DESC))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= {MOST_SHARED_TOP}
"""

DAILY_LEADERBOARD_SQL = f"""
WITH {ITEMS_CTE},
c AS (SELECT fetched_at::DATE AS day, track_id, count(DISTINCT playlist_id) AS n_playlists
      FROM sets GROUP BY ALL),
r AS (SELECT day, track_id, n_playlists,
             (rank() OVER (PARTITION BY day ORDER BY n_playlists DESC))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= {DAILY_TOP}
"""

ARTIST_REACH_SQL = f"""
WITH {ITEMS_CTE},
cr AS (SELECT playlist_id, track_id, unnest(artist_id) AS artist_id FROM items)
SELECT artist_id, count(DISTINCT playlist_id) AS n_playlists, count(DISTINCT track_id) AS n_tracks
FROM cr WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

HEAVY_HITTERS_SQL = f"""
WITH {ITEMS_CTE},
cr AS (SELECT unnest(artist_id) AS artist_id FROM items),
c AS (SELECT artist_id, count(*) AS n FROM cr WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT artist_id, n / sum(n) OVER () AS est_share FROM c QUALIFY est_share >= {HEAVY_HITTER_SHARE}
"""

ARTIST_DIVERSITY_SQL = f"""
WITH {ITEMS_CTE},
t AS (SELECT f.playlist_id, f.track_id, f.artist_id FROM firsts f JOIN current USING (playlist_id, snapshot_id)),
n AS (SELECT playlist_id, count(*) AS n_tracks FROM t GROUP BY playlist_id),
pa AS (SELECT DISTINCT playlist_id, track_id, unnest(artist_id) AS a FROM t),
c AS (SELECT playlist_id, a, count(*) AS c FROM pa WHERE a IS NOT NULL GROUP BY ALL),
m AS (SELECT playlist_id, count(*) AS n_artists, max(c) AS top FROM c GROUP BY playlist_id)
SELECT n.playlist_id, n.n_tracks, coalesce(m.n_artists, 0) AS n_artists,
       coalesce(m.top, 0) / n.n_tracks AS top_artist_share
FROM n LEFT JOIN m USING (playlist_id)
"""

EXPLICIT_SHARE_SQL = f"""
WITH {ITEMS_CTE},
t AS (SELECT f.* FROM firsts f JOIN current USING (playlist_id, snapshot_id))
SELECT playlist_id, count(*) AS n_tracks, count(*) FILTER (WHERE explicit) AS n_explicit,
       CASE WHEN count(explicit) > 0 THEN (count(*) FILTER (WHERE explicit)) / count(explicit) END
           AS explicit_share
FROM t GROUP BY playlist_id
"""

SIMILAR_PLAYLISTS_SQL = f"""
WITH {ITEMS_CTE},
s AS (SELECT DISTINCT i.playlist_id, i.track_id FROM items i JOIN current USING (playlist_id, snapshot_id)),
n AS (SELECT playlist_id, count(*) AS n FROM s GROUP BY playlist_id),
o AS (SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS n_shared
      FROM s a JOIN s b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id GROUP BY ALL)
SELECT playlist_a, playlist_b, n_shared, n_shared / (na.n + nb.n - n_shared) AS jaccard
FROM o JOIN n na ON na.playlist_id = playlist_a JOIN n nb ON nb.playlist_id = playlist_b
WHERE n_shared / (na.n + nb.n - n_shared) >= {SIMILARITY_THRESHOLD}
"""
