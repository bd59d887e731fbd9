"""Nearest neighbours of every point in a space of few dimensions.

A tree of median cuts, fitted on a bounded sample, deals the points to leaves.

1. Each leaf is searched on its own, which gives every point ``k`` neighbours and
   so a radius that holds its true ones.
2. A point visits just the other leaves whose bounding box that radius reaches,
   and the best of all visits are kept.

The result is exact but for rounding; the sample only decides how even the leaves
are. Leaves are visited in parts, so one that many points reach takes many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.operators.lookup import ship_by_value

#: Points per leaf to aim at, most leaves, and points that the cuts are fitted on.
LEAF_POINTS, MOST_LEAVES, SAMPLE_POINTS = 2048, 4096, 50_000
#: Visitors that a leaf takes in one part.
PART_VISITORS = 50_000
#: Queries whose distances are held at a time.
_ROWS = 256
_NEAR = pa.list_(pa.struct([("dist", pa.float64()), ("id", pa.string())]))


def median_cuts(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Axis and place of each cut of a complete binary tree, level by level: the median of the widest axis."""
    cuts, level = [], [sample]
    for _ in range(depth):
        below = []
        for points in level:
            axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            cuts.append((axis, cut))
            below += [points[points[:, axis] <= cut], points[points[:, axis] > cut]]
        level = below
    return cuts


def leaf_of(points: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """Number of each point's leaf, from 0."""
    node = np.zeros(len(points), np.int64)
    if cuts:
        axes, places = np.array([a for a, _ in cuts]), np.array([c for _, c in cuts])
        while node.min(initial=len(cuts)) < len(cuts):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > places[node])
    return node - len(cuts)


def closest(queries: np.ndarray, points: np.ndarray, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of each query's ``k`` nearest points, in order; ``own`` is a query's own place, left out."""
    places, distances = [], []
    squares, more = (points ** 2).sum(1), min(k + 8, len(points))
    for at in range(0, len(queries), _ROWS):
        some = queries[at:at + _ROWS]
        rough = squares - 2 * some @ points.T
        near = np.argpartition(rough, more - 1, axis=1)[:, :more]
        # The rough order is right but for rounding; these few are measured exactly.
        exact = np.sqrt(((points[near] - some[:, None]) ** 2).sum(2))
        if own is not None:
            exact[near == own[at:at + _ROWS, None]] = np.inf
        order = np.argsort(exact, axis=1, kind="stable")[:, :k]
        places.append(np.take_along_axis(near, order, 1))
        distances.append(np.take_along_axis(exact, order, 1))
    return np.concatenate(places), np.concatenate(distances)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def _near(ids: pa.Array, places: np.ndarray, distances: np.ndarray) -> pa.Array:
    """Each row's neighbours as a list of (dist, id), those at no finite distance left out."""
    held = np.isfinite(distances)
    offsets = np.concatenate([[0], np.cumsum(held.sum(1))]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(distances[held]), ids.take(pa.array(places[held]))], ["dist", "id"])
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """``id`` and ``near``, the (dist, id) of its ``k`` nearest other points, nearest first.

    ``points`` holds a unique string ``id`` and ``v``, an array of finite doubles, as
    long in every row. Fewer than ``k`` other points give a shorter list.
    """
    ship_by_value()
    points = points.select("id", "v").transform(cut_lineage)
    total = points.count()
    fraction = min(1.0, SAMPLE_POINTS / max(total, 1))
    sample = [r["v"] for r in points.sample(fraction, seed=1).limit(2 * SAMPLE_POINTS).select("v").collect()]
    leaves = min(MOST_LEAVES, max(1, total // LEAF_POINTS))
    cuts = median_cuts(np.array(sample), (leaves - 1).bit_length()) if sample else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(_matrix(batch.column("v")), cuts) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], ["id", "v", "leaf"])

    placed = points.mapInArrow(place, "id string, v array<double>, leaf long").transform(cut_lineage)
    size = len(sample[0]) if sample else 0
    edges = lambda pick: F.array(*[pick(F.col("v")[i]) for i in range(size)])
    # At most MOST_LEAVES rows.
    boxes = placed.groupBy("leaf").agg(edges(F.min).alias("low"), edges(F.max).alias("high")).collect()
    numbers = np.array([b["leaf"] for b in boxes], np.int64)
    low, high = (np.array([b[side] for b in boxes], float) for side in ("low", "high"))

    def search_own(table: pa.Table) -> pa.Table:
        v, ids = _matrix(table["v"]), table["id"].combine_chunks()
        places, distances = closest(v, v, k, np.arange(len(v)))
        radius = distances[:, k - 1] if distances.shape[1] == k else np.full(len(v), np.inf)
        own, visits = table["leaf"][0].as_py(), []
        for at in range(0, len(v), _ROWS):
            some = v[at:at + _ROWS, None]
            apart = np.sqrt((np.maximum(np.maximum(low - some, some - high), 0) ** 2).sum(2))
            reached = (apart <= radius[at:at + _ROWS, None]) & (numbers != own)
            visits += [numbers[r] for r in reached]
        return pa.table({"id": ids, "v": table["v"], "near": _near(ids, places, distances), "visits": pa.array(visits, pa.list_(pa.int64()))})

    near = "array<struct<dist:double,id:string>>"
    first = placed.groupBy("leaf").applyInArrow(search_own, f"id string, v array<double>, near {near}, visits array<long>").transform(cut_lineage)
    visitors = first.select("id", "v", F.explode("visits").alias("leaf"))
    parts = visitors.groupBy("leaf").agg(F.ceil(F.count("*") / PART_VISITORS).alias("parts")).transform(cut_lineage)
    dealt = visitors.join(F.broadcast(parts), "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    hosts = placed.join(F.broadcast(parts), "leaf").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def visit(guests: pa.Table, held: pa.Table) -> pa.Table:
        if not len(guests):
            return pa.table({"id": pa.array([], pa.string()), "near": pa.array([], _NEAR)})
        found = closest(_matrix(guests["v"]), _matrix(held["v"]), k)
        return pa.table({"id": guests["id"], "near": _near(held["id"].combine_chunks(), *found)})

    later = dealt.groupBy("leaf", "part").cogroup(hosts.groupBy("leaf", "part")).applyInArrow(visit, f"id string, near {near}")
    found = first.select("id", "near").unionByName(later).groupBy("id").agg(F.flatten(F.collect_list("near")).alias("near"))
    return found.select("id", F.slice(F.array_sort("near"), 1, k).alias("near"))
