"""Items that a set lacks and that most often share sets with the items it has.

With A as the 0/1 matrix of sets and items, scaled by the items' counts, the
scores of all sets are the product (A A^T) A: how much a set has in common with each
other set, then the items of those. Each part of the sets goes through the items twice:

- The items that the part holds tell what its sets have in common with all sets.
- Then every item is scored for the whole part at once, and each set keeps its best ones.

A part's sums are as large as its sets times all sets, whatever the number of items, and
items pass by in batches. Neither the product nor pairs of sets or items are ever stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.operators.lookup import ship_by_value

#: An item is popular if it is in more sets than this, and in more than one set of POPULAR_ONE_IN.
POPULAR_SETS, POPULAR_ONE_IN = 100, 64
#: Sets of a part, and memberships of items that are added up at once.
BLOCK_SETS, BLOCK_ITEMS = 512, 8192
#: Sums that a part holds at most: fewer sets make a part when there are very many.
MOST_SUMS = 1 << 25


def recommend(members: DataFrame, k: int) -> DataFrame:
    """``s, rank, i, score``: the ``k`` best items ``i`` that each set ``s`` lacks.

    ``members`` holds distinct pairs of strings ``s, i`` without nulls. The score sums
    n(h, i) / sqrt(n(h) * n(i)) over the items h of the set, where n counts the sets
    that hold an item, or both. Items with score 0 are left out.
    """
    ship_by_value()
    members = members.transform(cut_lineage)
    sets, items = numbered(members, "s"), numbered(members, "i")
    held = (members.join(sets, "s").join(items, "i").groupBy("i_no").agg(F.collect_list("s_no").alias("held_by"))
            .transform(cut_lineage))
    n_sets = sets.count()
    block = max(1, min(BLOCK_SETS, MOST_SUMS // max(1, n_sets)))
    parts = max(1, -(-n_sets // block))

    holding = F.array_distinct(F.transform("held_by", lambda s: F.floor(s / block).cast("int")))
    rows = (held.select(F.explode(holding).alias("part"), F.lit(False).alias("scored"), "i_no", "held_by")
            .unionByName(held.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("scored"), "i_no", "held_by")))
    best = (rows.repartitionById(parts, "part").sortWithinPartitions("part", "scored")
            .mapInArrow(best_items(k, n_sets, block), "s_no int, rank int, i_no int, score double"))
    return best.join(sets, "s_no").join(items, "i_no").select("s", "rank", "i", "score")


def numbered(members: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 0 in their order as ``<column>_no``."""
    values = members.select(column).distinct().orderBy(column).rdd.map(lambda r: r[0]).zipWithIndex()
    return members.sparkSession.createDataFrame(values, f"{column} string, {column}_no int").transform(cut_lineage)


def best_items(k: int, n_sets: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores items for parts of ``block`` sets. For each part, first come the items that it holds, then all items to score."""
    popular = max(POPULAR_SETS, n_sets // POPULAR_ONE_IN)
    at_once = BLOCK_ITEMS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            keys = 2 * batch["part"].to_numpy() + batch["scored"].to_numpy(zero_copy_only=False)
            lists, items = batch["held_by"], batch["i_no"].to_numpy()
            ends, held_by = lists.offsets.to_numpy(), lists.values.to_numpy()
            sizes = np.diff(ends)
            cuts = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if keys[start] // 2 != part:
                    if part is not None:
                        yield ranked(part, found)
                    part = keys[start] // 2
                    common, found, floor = np.zeros((n_sets, block)), np.zeros((3, 0)), np.full(block, np.nextafter(0, 1))
                first = part * block
                if keys[start] % 2 == 0:
                    for a, b in zip(ends[start:end], ends[start + 1:end + 1]):
                        sets = held_by[a:b]
                        own = sets[(sets >= first) & (sets < first + block)] - first
                        common[np.ix_(sets, own)] += 1 / np.sqrt(b - a)
                    continue
                while start < end:
                    stop = min(end, max(start + 1, np.searchsorted(ends, ends[start] + at_once, "right") - 1))
                    scores = score(common, held_by[ends[start]:ends[stop]], sizes[start:stop], first)
                    row, own = np.nonzero(scores >= floor)
                    found = np.concatenate([found, [own, items[start:stop][row], scores[row, own]]], axis=1)
                    if found.shape[1] > 4 * k * block or stop == end:
                        found = shortened(found)
                        full = np.flatnonzero(np.bincount(found[0].astype(int), minlength=block) == k)
                        last = np.searchsorted(found[0], full, "right") - 1
                        floor[full] = found[2, last]
                    start = stop
        if part is not None:
            yield ranked(part, found)

    def score(common: np.ndarray, held_by: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
        """One row per item and a column for each set of the part; 0 where the set has the item."""
        row = np.repeat(np.arange(len(sizes)), sizes)
        scores = np.zeros((len(sizes), common.shape[1]))
        often = sizes > popular
        if often.any():
            holds = np.zeros((often.sum(), len(common)))
            chosen = often[row]
            holds[(np.cumsum(often) - 1)[row[chosen]], held_by[chosen]] = 1
            scores[often] = holds @ common
        if not often.all():
            starts = np.concatenate([[0], np.cumsum(sizes[~often])[:-1]])
            scores[~often] = np.add.reduceat(common[held_by[~often[row]]], starts, axis=0)
        scores /= np.sqrt(sizes)[:, None]
        inside = (held_by >= first) & (held_by < first + common.shape[1])
        scores[row[inside], held_by[inside] - first] = 0
        return scores

    def shortened(found: np.ndarray) -> np.ndarray:
        """The best ``k`` of each set, in order of sets and falling scores."""
        found = found[:, np.lexsort((found[1], -found[2], found[0]))]
        return found[:, place(found) < k]

    def place(found: np.ndarray) -> np.ndarray:
        return np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])

    def ranked(part: int, found: np.ndarray) -> pa.RecordBatch:
        whole = lambda values: pa.array(values.astype(np.int32))
        return pa.RecordBatch.from_arrays([whole(found[0] + part * block), whole(place(found) + 1), whole(found[1]), pa.array(found[2])],
                                          ["s_no", "rank", "i_no", "score"])

    return run
