"""Ranked lexical search: each item's best documents by integer BM25 scores.

The terms of the items are dealt to owners, rare terms to the first and common
ones to the last. Items travel in bundles from owner to owner: each step cogroups
a bundle with one owner's postings, adds that owner's contributions to the
bundle's sparse document accumulators and passes them on. Documents that can no
longer reach an item's best ones are dropped on the way, which is exact, as what
later owners can add at most is known.

Documents are dealt to shards, and every bundle visits every shard, so no step
holds more than a bundle's items and a shard's documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.tasks import map_batches, ship_by_value, store
from tracklake.llm.words import TextWords

#: Documents of a shard and items of a bundle, which bound a task's memory.
SHARD_DOCUMENTS, BUNDLE_ITEMS = 8192, 256
#: A term belongs to the first owner whose share of documents it doesn't exceed.
OWNERS = (1 / 64, 1 / 8, 1.0)
#: Cells of the table that tells a term's owner. Terms that share a cell share an owner.
CELLS = 1 << 18
#: Most that one occurrence of a term of weight 1 adds.
UNIT = 10**6
_NO_OWNER = 255


def terms(text: str | None) -> np.ndarray:
    """Hashes of the text's terms in order: runs of digits, letters and signs beyond ASCII, A to Z lower-cased."""
    return TextWords(text, lower=True, letters_only=True).hashes


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CELLS)).astype(np.int64)


def _cell(term: Column) -> Column:
    """The same for a column of signed hashes."""
    return F.pmod(term, F.lit(CELLS))


def _table(cells: list[tuple[int, int]]) -> np.ndarray:
    """A byte for each cell, from the cells that have one."""
    table = np.full(CELLS, _NO_OWNER, np.uint8)
    if cells:
        at, values = np.array(cells, np.int64).T
        table[at] = values
    return table


def _item_terms(batches: Iterator[dict]) -> Iterator[dict]:
    for b in batches:
        for item, text in zip(b["item"], b["text"]):
            found, times = np.unique(terms(text), return_counts=True)
            yield {"item": [item] * len(found), "term": found.view(np.int64), "times": times}


def _count(asked: np.ndarray) -> Callable[[Iterator[dict]], Iterator[dict]]:
    """Documents holding each asked term, and, without a term, documents and terms in all."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            held, docs, length = [], 0, 0
            for text in b["text"]:
                words = terms(text)
                docs, length = docs + (len(words) > 0), length + len(words)
                held.append(np.unique(words[asked[_cells(words)] != _NO_OWNER]))
            found, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, np.int64))
            yield {"term": [None, *found.view(np.int64).tolist()], "docs": [docs, *n.tolist()], "length": [length] + [0] * len(n)}
    return run


def _postings(owners: np.ndarray, docs: int, length: int) -> Callable[[Iterator[dict]], Iterator[dict]]:
    """A row for each document and owner: its terms, and what each adds to a score for a weight of 1."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            out: dict[str, list] = {"row": [], "doc": [], "owner": [], "terms": [], "parts": []}
            for row, doc, text in zip(b["row"], b["doc"], b["text"]):
                words = terms(text)
                if not len(words):
                    continue
                # The document's length beside the average, in percent, a quarter of it constant.
                m = 100 - 25 + 25 * len(words) * docs // length
                found, tf = np.unique(words[owners[_cells(words)] != _NO_OWNER], return_counts=True)
                parts, owner = 1000 * UNIT * tf // (1000 * tf + 12 * m), owners[_cells(found)]
                for o in np.unique(owner):
                    for name, value in zip(out, (row, doc, int(o), found[owner == o].view(np.int64), parts[owner == o])):
                        out[name].append(value)
            yield out
    return run


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _visit(owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One owner's step for a bundle and a shard: items with accumulators, and the owner's postings."""
    def step(items: pa.Table, postings: pa.Table) -> pa.Table:
        # All documents that have a score or a posting here, by row.
        count = pc.list_value_length(postings["terms"]).to_numpy()
        held = postings["row"].to_numpy(), postings["doc"].to_numpy()
        scored = [np.concatenate([_flat(items[c]).astype(np.int64), own]) for c, own in zip(("rows", "docs"), held)]
        rows, at = np.unique(scored[0], return_index=True)
        docs = scored[1][at]
        place = np.repeat(np.searchsorted(rows, held[0]), count)
        owned, parts = (_flat(postings[c]).astype(np.int64) for c in ("terms", "parts"))
        order = np.argsort(owned, kind="stable")
        owned, parts, place = owned[order], parts[order], place[order]

        kept = []
        for item in items.select(["terms", "owners", "weights", "rows", "scores"]).to_pylist():
            total = np.zeros(len(rows), np.int64)
            total[np.searchsorted(rows, item["rows"])] = item["scores"]
            asked, owners, weights = (np.array(item[c], np.int64) for c in ("terms", "owners", "weights"))
            here = owners == owner
            for term, weight in zip(asked[here], weights[here]):
                span = slice(np.searchsorted(owned, term), np.searchsorted(owned, term, "right"))
                total[place[span]] += weight * parts[span]
            # A document stays if it can still reach what the k-th best has now.
            later = UNIT * int(weights[owners > owner].sum())
            least = np.partition(total, len(total) - k)[len(total) - k] - later if len(total) > k else 0
            some = np.flatnonzero((total > 0) & (total >= least))
            if owner == len(OWNERS) - 1:
                some = some[np.lexsort((docs[some], -total[some]))[:k]]
            kept.append((rows[some], docs[some], total[some]))
        for i, name in enumerate(("rows", "docs", "scores")):
            column = pa.array([k[i] for k in kept], pa.list_(pa.int64()))
            items = items.set_column(items.schema.get_field_index(name), name, column)
        return items
    return step


def rank_documents(items: DataFrame, documents: DataFrame, k: int = 20, item: str = "item_id", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``item``, rank, ``key`` and score of each item's ``k`` best documents with a score above 0.

    Both tables have long keys and a column ``text``; null text has no terms. Items
    without a key are left out, and rows that share one are one item with the terms
    of all its different texts. Documents without a key count in the statistics but
    aren't ranked; rows that share a key are ranked each for itself. Equal scores
    are in the order of ``key``.
    """
    ship_by_value()
    spark = documents.sparkSession
    asked = items.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).where("item is not null").distinct()
    asked = store(map_batches(asked, _item_terms, "item long, term long, times long").groupBy("item", "term").agg(F.sum("times").alias("times")))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    # At most CELLS numbers come to the driver.
    table = _table([(r[0], 0) for r in asked.select(_cell(F.col("term"))).distinct().collect()])
    counts = store(map_batches(texts.select("text"), _count(table), "term long, docs long, length long")
                   .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("length").alias("length")))
    total = counts.where("term is null").first()
    docs, length = (total["docs"], total["length"]) if total else (0, 0)

    share = F.max("docs") / F.lit(max(docs, 1))
    owner = F.coalesce(*[F.when(share <= limit, i) for i, limit in enumerate(OWNERS)])
    owners = counts.where("term is not null").groupBy(_cell(F.col("term")).alias("cell")).agg(owner.alias("owner"))
    table = _table([tuple(r) for r in owners.collect()])
    postings = store(map_batches(texts.where("doc is not null"), _postings(table, docs, length),
                                 "row long, doc long, owner int, terms array<long>, parts array<long>"))

    # Bundles of items, with an empty set of accumulators for every shard.
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs + 2) / (2 * F.col("docs") + 1))).cast("long")
    weighted = asked.join(counts, "term").join(owners, _cell(F.col("term")) == F.col("cell"))
    shards = max(1, -(-docs // SHARD_DOCUMENTS))
    bundles = max(1, -(-asked.select("item").distinct().count() // BUNDLE_ITEMS))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    none = F.array().cast("array<long>")
    state = (weighted.groupBy("item").agg(F.collect_list(F.struct("term", "owner", (weight * F.col("times")).alias("weight"))).alias("t"))
             .select(dealt("item", bundles).alias("bundle"), "item", F.col("t.term").alias("terms"), F.col("t.owner").cast("array<long>").alias("owners"),
                     F.col("t.weight").alias("weights"), none.alias("rows"), none.alias("docs"), none.alias("scores"))
             .withColumn("shard", every(shards)))
    for i in range(len(OWNERS)):
        own = postings.where(F.col("owner") == i).select("row", "doc", "terms", "parts", dealt("row", shards).alias("shard"), every(bundles).alias("bundle"))
        state = (state.groupBy("shard", "bundle").cogroup(own.groupBy("shard", "bundle"))
                 .applyInArrow(_visit(i, k), state.schema))

    best = state.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("d")).select("item", "d.*")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("scores"), "docs"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("item").alias(item), "rank", F.col("docs").alias(key), F.col("scores").alias("score")))


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match each benchmark item by its terms."""
    return rank_documents(spark.read.parquet(f"{root}/benchmark.parquet"), spark.read.parquet(f"{root}/documents.parquet"))
