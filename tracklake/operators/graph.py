"""Graph algorithms over the artist co-credit graph, as iterated DataFrame jobs.

Edges are never materialised as all pairs of a credit list:

* connectivity only needs each credit list linked into one tree, so every
  artist of a list is linked to the list's smallest artist id (a star);
* PageRank over pair weights ``w(a, b)`` (tracks crediting both) is
  rewritten per track: the mass ``a`` receives is the sum, over tracks
  crediting ``a``, of the track's total ``r(b) / W(b)`` minus ``a``'s own
  share, so each iteration is two grouped sums over track memberships.

Iterations cut their lineage with reliable checkpoints (every round for
components, every block of iterations for PageRank), so a lost executor
recomputes at most one block, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.config import cut_lineage

#: Rows of ids worth a task of their own, and the tasks that even a small graph gets.
ROWS_PER_TASK, LEAST_TASKS = 250_000, 8
#: Most rows of ids and labels that are sent to every task, some tens of MB.
BROADCAST_ROWS = 500_000


def star_edges(lists: DataFrame, members: str) -> DataFrame:
    """Undirected edges ``src, dst`` linking each member of each list to the
    list's smallest member; both directions, de-duplicated."""
    star = (lists.select(F.array_distinct(F.array_compact(members)).alias("_m"))
            .where(F.size("_m") > 1)
            .select(F.array_min("_m").alias("_root"), F.explode("_m").alias("_v"))
            .where(F.col("_v") != F.col("_root")))
    return (star.select(F.col("_root").alias("src"), F.col("_v").alias("dst"))
            .unionByName(star.select(F.col("_v").alias("src"), F.col("_root").alias("dst")))
            .distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``v, component``: the smallest vertex id reachable from ``v``.

    Each round takes the smallest label among a vertex and those of its
    neighbours that changed in the round before, then jumps each label to its
    own label (pointer jumping), which shortens long chains quickly. Labels
    only ever fall, so the rounds end: when no label changes. A small graph
    takes few tasks a round, however many partitions shuffles have.
    """
    edges = edges.transform(cut_lineage)
    rows = edges.count()
    tasks = max(LEAST_TASKS, -(-rows // ROWS_PER_TASK))
    edges = edges.coalesce(tasks)
    labels = vertices.select(F.col("v"), F.col("v").alias("label")).coalesce(tasks).transform(cut_lineage)
    # Labels of a small graph are sent to all tasks; those of a larger one are shuffled.
    small = max(rows, labels.count()) <= BROADCAST_ROWS
    side = F.broadcast if small else (lambda df: df)
    changed = labels
    while True:
        spread = (edges.join(side(changed.withColumnRenamed("v", "src")), "src").coalesce(tasks)
                  .groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("_near")).coalesce(tasks))
        near = (labels.join(side(spread), "v", "left")
                .select("v", F.col("label").alias("_old"), F.least("label", "_near").alias("label"))
                .coalesce(tasks))
        parent = near.select(F.col("v").alias("label"), F.col("label").alias("_up"))
        state = (near.join(side(parent), "label", "left")
                 .select("v", "_old", F.least("label", "_up").alias("label"))
                 .coalesce(tasks).transform(cut_lineage))
        labels = state.select("v", "label")
        changed = state.where(F.col("label") != F.col("_old")).select("v", "label")
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")


def pagerank_by_membership(members: DataFrame, damping: float = 0.85,
                           tol: float = 1e-4, block: int = 10) -> DataFrame:
    """``v, rank`` over the graph where ``a`` and ``b`` are linked with weight
    ``w(a, b)`` = number of groups holding both.

    ``members`` holds ``(group, v)`` rows. With ``N`` vertices, ``W(b)`` the
    total weight at ``b`` and ``D`` the rank held by vertices without links,
    ``r(a) = (1 - d) / N + d * (sum_b r(b) w(a, b) / W(b) + D / N)``.

    Vertices without links have no neighbours, so they all hold the same
    rank and ``D`` is a constant, ``D = k (1 - d) / (N - d k)`` for ``k`` such
    vertices: no per-iteration total is needed. For linked ``a`` the sum is
    ``sum over groups g holding a of (S_g - x_a)`` with ``x = r / W`` and
    ``S_g`` the sum of ``x`` over ``g``, one window and one grouped sum per
    iteration. ``block`` iterations run per Spark job.
    An iteration shrinks what is missing by ``damping``, so a block's largest
    relative change bounds it; the loop stops when that is below ``tol``.
    """
    m = members.select(F.col("group").alias("g"), "v").where(F.col("v").isNotNull()).distinct().transform(cut_lineage)
    size = m.groupBy("g").agg(F.count("*").alias("_s"))
    per_v = m.join(size, "g").groupBy("v").agg(F.sum(F.col("_s") - 1).alias("_w")).transform(cut_lineage)
    counts = per_v.agg(F.count("*").alias("n"),
                       F.sum(F.when(F.col("_w") == 0, 1).otherwise(0)).alias("k")).first()
    n, k = int(counts["n"]), int(counts["k"] or 0)
    if n == 0:
        return per_v.select("v", F.lit(0.0).alias("rank"))
    d = damping
    dangling = k * (1 - d) / (n - d * k)
    base = (1 - d) / n + d * dangling / n

    if k == n:
        return per_v.select("v", F.lit(1.0 / n).alias("rank"))
    linked = per_v.where(F.col("_w") > 0)
    edges = (m.join(linked, "v").select("g", "v", "_w")
             .repartition("v").transform(cut_lineage))
    # Start near the answer: on an undirected graph the linked vertices' rank
    # is close to proportional to their weight.
    total_w = linked.agg(F.sum("_w")).first()[0]
    linked_mass = 1.0 - k * base
    x = linked.select("v", "_w", F.lit(linked_mass / total_w).alias("x")).transform(cut_lineage)
    by_group = Window.partitionBy("g")
    missing = d ** block / (1 - d ** block)
    while True:
        prev = x
        for _ in range(block):
            spread = (edges.join(x.select("v", "x"), "v")
                      .withColumn("_sg", F.sum("x").over(by_group))
                      .groupBy("v").agg(F.sum(F.col("_sg") - F.col("x")).alias("_in"),
                                        F.first("_w").alias("_w")))
            x = spread.select("v", "_w", ((F.lit(base) + F.lit(d) * F.col("_in")) / F.col("_w"))
                              .alias("x"))
        x = x.transform(cut_lineage)
        change = (x.join(prev.select("v", F.col("x").alias("_p")), "v")
                  .agg(F.max(F.abs(F.col("x") - F.col("_p")) / F.col("x"))).first()[0] or 0.0)
        if change * missing < tol:
            break
    ranks = x.select("v", (F.col("x") * F.col("_w")).alias("rank"))
    lonely = per_v.where(F.col("_w") == 0).select("v", F.lit(base).alias("rank"))
    return ranks.unionByName(lonely)
