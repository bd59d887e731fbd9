"""Artist co-credit graph jobs: connected components and PageRank.

Artists are the distinct non-null artist ids credited on items of all
documents; two artists are linked when credited on the same item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import flatten as fl
from tracklake.operators.graph import connected_components, pagerank_by_membership, star_edges
from tracklake.plans.context import Lake
from tracklake.config import cut_lineage


def _credit_lists(lake: Lake) -> DataFrame:
    """Distinct credit lists (artist id arrays) of items with a track id."""
    items = fl.flatten_items(fl.documents(lake.documents))
    return items.select("track_id", "artist_id").distinct()


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Each artist with the smallest artist id reachable through co-credits and the component size."""
    lists = _credit_lists(Lake(spark, root)).transform(cut_lineage)
    vertices = (lists.select(F.explode("artist_id").alias("v")).where(F.col("v").isNotNull())
                .distinct())
    comps = connected_components(vertices, star_edges(lists, "artist_id"))
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").select(F.col("v").alias("artist_id"), "component", "size")


# Damping factor of the artist rank.
DAMPING = 0.85


def artist_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of artists over co-credits weighted by the number of shared tracks."""
    lists = _credit_lists(Lake(spark, root))
    members = (lists.select(F.col("track_id").alias("group"), F.explode("artist_id").alias("v"))
               .where(F.col("v").isNotNull()))
    return pagerank_by_membership(members, DAMPING).select(F.col("v").alias("artist_id"), "rank")


CREDITS_CTE = """
docs AS (SELECT * FROM playlist_snapshots WHERE payload IS NOT NULL),
lists AS (SELECT DISTINCT u.i.track.id AS track_id,
                 list_transform(u.i.track.artists, lambda a: a.id) AS ids
          FROM docs, unnest(payload.tracks.items) AS u(i) WHERE u.i.track.id IS NOT NULL),
members AS (SELECT DISTINCT track_id, unnest(ids) AS v FROM lists),
artists AS (SELECT DISTINCT v FROM members WHERE v IS NOT NULL),
edges AS (SELECT DISTINCT a.v AS src, b.v AS dst FROM members a JOIN members b
          ON a.track_id = b.track_id AND a.v <> b.v WHERE a.v IS NOT NULL AND b.v IS NOT NULL)
"""

COMPONENTS_SQL = f"""
WITH RECURSIVE {CREDITS_CTE},
reach(v, r) AS (SELECT v, v FROM artists
                UNION SELECT e.dst, reach.r FROM reach JOIN edges e ON e.src = reach.v),
comp AS (SELECT v, min(r) AS component FROM reach GROUP BY v)
SELECT v AS artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
