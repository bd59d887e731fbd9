"""Exact top-k search by inner product, with a pivot table to rule candidates out.

Every block of candidates gets its pivot table once, before any query meets it:
vectors far from each other as pivots, and the distances of all others to them.
Vectors that share their nearest pivot lie together in small groups, and the table
holds the least and the greatest distance of each group to each pivot.

For a pivot p and a group g, no vector of g is closer to a query q than
max(least(g, p) - d(q, p), d(q, p) - greatest(g, p)). The largest of these bounds over
all pivots limits the inner product from above, as 2 q.c = |q|^2 + |c|^2 - d(q, c)^2.
Groups are scored in the order of that limit, each with one matrix product for the
queries it may still improve, until no query is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.tasks import ship_by_value

PIVOTS = 32
#: Vectors of one candidate block and of one query block, which bound a task's memory.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
#: Most vectors of a group.
GROUP_VECTORS = 256


def distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each row of ``some`` to each row of ``others``."""
    squares = (some ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * some @ others.T
    return np.sqrt(np.maximum(squares, 0))


def pivot_table(vectors: np.ndarray, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Pivots far from each other, and every vector's distance to each of them."""
    at, chosen = 0, []
    nearest = np.full(len(vectors), np.inf)
    for _ in range(min(pivots, len(vectors))):
        chosen.append(vectors[at])
        nearest = np.minimum(nearest, distances(vectors, vectors[at:at + 1])[:, 0])
        at = int(nearest.argmax())
    return np.array(chosen), distances(vectors, np.array(chosen))


def group_vectors(keys: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A block of candidates with its pivot table: neighbours together, and each group's range of distances."""
    pivots, table = pivot_table(vectors, PIVOTS)
    nearest = table.argmin(1)
    order = np.lexsort((table[np.arange(len(table)), nearest], nearest))
    # A group ends with its pivot's vectors or when it is full.
    runs = np.flatnonzero(np.diff(nearest[order], prepend=-1))
    ends = np.append(runs[1:], len(order))
    starts = np.concatenate([np.arange(a, b, GROUP_VECTORS) for a, b in zip(runs, ends)])
    table = table[order]
    return {"keys": keys[order], "vectors": vectors[order], "pivots": pivots, "starts": starts,
            "least": np.minimum.reduceat(table, starts), "greatest": np.maximum.reduceat(table, starts),
            "norms": np.maximum.reduceat((vectors[order] ** 2).sum(1), starts)}


def search_block(ids: np.ndarray, queries: np.ndarray, block: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query, key and score of each query's ``k`` best vectors of a block, ties to smaller keys; and how many were scored."""
    apart, squares = distances(queries, block["pivots"]), (queries ** 2).sum(1)[:, None]
    bound = np.zeros((len(queries), len(block["starts"])))
    for p in range(apart.shape[1]):
        one = apart[:, p:p + 1]
        np.maximum(bound, np.maximum(block["least"][:, p] - one, one - block["greatest"][:, p]), out=bound)
    total = squares + block["norms"]
    # With room for rounding, also that of the distances.
    limit = (total - bound ** 2) / 2 + 1e-6 * total + 1e-6
    best = np.empty((3, 0), np.int64)
    least, scored = np.full(len(queries), -np.inf), 0
    ends = np.append(block["starts"][1:], len(block["keys"]))
    for g in np.argsort(-limit.max(0)):
        open_ = np.flatnonzero(limit[:, g] >= least)
        keys = block["keys"][block["starts"][g]:ends[g]]
        scores = queries[open_] @ block["vectors"][block["starts"][g]:ends[g]].T
        scored += scores.size
        row, column = np.nonzero((scores >= least[open_, None]) & (keys != ids[open_, None]))
        if not len(row):
            continue
        found = np.stack([open_[row], keys[column], scores[row, column].astype(np.int64)])
        best = np.concatenate([best, found], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        first = np.searchsorted(best[0], best[0])
        place = np.arange(len(first)) - first
        least[best[0][place == k - 1]] = best[2][place == k - 1]
        best = best[:, place < k]
    return ids[best[0]], best[1], best[2], scored


def _block(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors of a collected block."""
    keys, vectors = rows.values.field("key"), rows.values.field("vector")
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    return keys.to_numpy(zero_copy_only=False), flat.reshape(len(keys), -1)


_PARTS = ("keys", "vectors", "pivots", "starts", "least", "greatest", "norms")


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate blocks with their pivot tables, as bytes."""
    for batch in batches:
        for at in range(batch.num_rows):
            made = group_vectors(*_block(batch.column("candidates")[at]))
            yield pa.RecordBatch.from_arrays([batch.column("size")[at:at + 1], batch.column("block")[at:at + 1],
                                              *[pa.array([made[p].tobytes()], pa.binary()) for p in _PARTS]], ["size", "block", *_PARTS])


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product, itself excluded.

    ``vectors`` has a long ``key`` and an array of whole numbers; their products
    must be exact in double precision (sums below 2^53). Vectors meet only those
    of their own length; empty ones take no part. Query blocks are sent to blocks
    of candidates, whose best k are merged. Returns query_id, rank, ``key``, score.
    """
    ship_by_value()
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        F.col("key").isNotNull() & (F.size("vector") > 0))
    held = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, parts = max(1, -(-held["all"] // BLOCK_VECTORS)), max(1, -(-held["asking"] // BLOCK_QUERIES))
    block = F.collect_list(F.struct("key", "vector"))
    by_hash = lambda n: F.pmod(F.xxhash64("key"), F.lit(n))
    size = F.size("vector").alias("size")
    candidates = (rows.groupBy(size, by_hash(blocks).alias("block")).agg(block.alias("candidates"))
                  .mapInArrow(_prepare, "size int, block long, " + ", ".join(f"{p} binary" for p in _PARTS)))
    queries = (rows.where("asks").groupBy(size, by_hash(parts).alias("part"))
               .agg(block.alias("queries")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))
    schema = pa.schema([("query_id", pa.int64()), (key, pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {p: batch.column(p)[at].as_py() for p in ("size", *_PARTS)}
                ids, questions = _block(batch.column("queries")[at])
                held = {p: np.frombuffer(row[p], np.int64 if p in ("keys", "starts") else np.float64) for p in _PARTS}
                for p, width in (("vectors", row["size"]), ("pivots", row["size"]), ("least", -1), ("greatest", -1)):
                    held[p] = held[p].reshape((-1, width) if width > 0 else (len(held["starts"]), -1))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in search_block(ids, questions, held, k)[:3]], schema=schema)

    # Little data but much work: the number of tasks follows the blocks, not the bytes.
    dealt = lambda rows: rows.repartition(2 * blocks, "size", "block")
    found = (dealt(queries).join(dealt(candidates), ["size", "block"]).select("size", "queries", *_PARTS)
             .mapInArrow(run, f"query_id long, `{key}` long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.select("query_id", rank.alias("rank"), key, "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product.

    Components are scaled to whole numbers, so that scores are exact. Vectors that
    are null or hold null or non-finite components take no part.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.where(finite).select("vec_id", whole.alias("vector"))
    return nearest_by_product(vectors, F.col("vec_id") % 20 == 0, 20)
