"""Near-duplicate documents: an exact Jaccard join of word shingles by T-occurrence search.

A document that is similar enough to a query shares many of its shingles, so it
is in many of the query's inverted lists. DivideSkip sets the longest lists
aside, as many as leave a similar document in at least one of the others: the
short lists are merged with a heap into candidates, and the long ones are only
probed by binary search, for the candidates.

How long a list is comes from a count sketch over all documents, which has a fixed
size: a long list is told by how far its counter stands out from the others, however
full they all are. Only short lists are shuffled, with each shingle's place in its document's
set, rare ones first: the first shingle that two documents share bounds how many
they can share in all. Documents with equal sets are one document here, and
groups of similar ones are linked through leaders first, so that no step lists
all pairs of a group; the search then compares what is still apart.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.tasks import map_batches, small_side, store
from tracklake.llm.words import TextWords
from tracklake.operators.graph import LEAST_TASKS, ROWS_PER_TASK, connected_components

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 80
#: Counters of the sketch, sent in blocks.
CELLS, BLOCKS = 1 << 22, 256
#: Lists known to be longer are spread over tasks.
LONG_LIST = 4096
#: Texts that a task holds at a time.
TEXTS = 1000
#: Pairs whose sets one task compares.
PAIRS_PER_TASK = 2000
#: Bits of the parity sketch that rules out most dissimilar pairs.
PARITY_BITS = 1024
#: What a list holds of each of its documents.
ENTRY = ("doc", "label", "size", "rest")


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, letters A to Z lower-cased."""
    return TextWords(text, lower=True).shingles(SHINGLE_WORDS)


def _profile(batches: Iterator[dict]) -> Iterator[dict]:
    """Each document's set size and digest; at the end the partition's counters, block by block."""
    cells = np.zeros(CELLS, np.uint32)
    for b in batches:
        sets = [shingles(t) for t in b["text"]]
        for found in sets:
            np.add.at(cells, (found % np.uint64(CELLS)).astype(np.int64), 1)
        yield {"doc": b["doc"], "n": [len(s) for s in sets], "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
               "block": [None] * len(sets), "counts": [None] * len(sets)}
    if cells.any():
        for i, part in enumerate(np.split(cells, BLOCKS)):
            yield {"doc": [None], "n": [None], "digest": [None], "block": [i], "counts": [zlib.compress(part.tobytes(), 1)]}


def _add_counts(batches: Iterator[dict]) -> Iterator[dict]:
    """How common the shingles of each counter are, from the sums of the partitions' counters."""
    sums: dict[int, np.ndarray] = {}
    for b in batches:
        for i, counts in zip(b["block"], b["counts"]):
            part = np.frombuffer(zlib.decompress(counts), np.uint32)
            sums[i] = sums[i] + part if i in sums else part.astype(np.uint64)
    for i, total in sums.items():
        yield {"block": [i], "levels": [level(total - np.median(total)).tobytes()]}


def level(excess: np.ndarray | int) -> np.ndarray:
    """Counts above or below the usual one, on a logarithmic scale that fits a byte.

    Every counter also counts rare shingles, about as many as the others do. A common one shows
    in what its counter has beyond that, even if that is a small part of the whole.
    """
    return (np.sign(excess) * np.minimum(np.rint(4 * np.log2(np.abs(excess) + 1.0)), 127)).astype(np.int8)


def _short_lists(sets: DataFrame, levels: bytes) -> DataFrame:
    """doc and token of every short list of each document, and whether the list is known to be long for one.

    size counts the document's shingles, rest those from this one on, rare ones first.

    Of n lists, a similar document is in at least SIMILARITY percent, so all but
    that many less one are enough to meet it.
    """
    table, long = np.frombuffer(levels, np.int8), level(LONG_LIST)

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            docs, tokens, longs, sizes, rests = [], [], [], [], []
            for doc, text in zip(b["doc"], b["text"]):
                s = shingles(text)
                if not len(s):
                    continue
                common = table[(s % np.uint64(CELLS)).astype(np.int64)]
                short = np.lexsort((s, common))[:len(s) - -(-SIMILARITY * len(s) // 100) + 1]
                docs.append(np.full(len(short), doc))
                tokens.append(s[short].view(np.int64))
                longs.append(common[short] > long)
                sizes.append(np.full(len(short), len(s), np.int32))
                rests.append(np.arange(len(s), len(s) - len(short), -1, dtype=np.int32))
            if docs:
                yield {"doc": np.concatenate(docs), "token": np.concatenate(tokens), "long": np.concatenate(longs),
                       "size": np.concatenate(sizes), "rest": np.concatenate(rests)}

    return map_batches(sets, run, "doc long, token long, long boolean, size int, rest int", TEXTS)


def _parities(batches: Iterator[dict]) -> Iterator[dict]:
    """Each document's set size and the parity of how many of its shingles fall on each bit."""
    for b in batches:
        sets = [shingles(t) for t in b["text"]]
        bits = [np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1 for s in sets]
        yield {"doc": b["doc"], "n": [len(s) for s in sets], "parity": [np.packbits(x.astype(np.uint8)).view(np.int64) for x in bits]}


def _sets(batches: Iterator[dict]) -> Iterator[dict]:
    for b in batches:
        yield {"doc": b["doc"], "shingles": [shingles(t).tobytes() for t in b["text"]]}


def _merge_lists(batches: Iterator[dict]) -> Iterator[dict]:
    """Candidates of each query: the documents in its short lists, merged with a heap."""
    for b in batches:
        found = [(q, c) for q, lists in zip(b["query"], b["lists"]) for c, _ in groupby(merge(*lists))]
        q, c = zip(*found) if found else ((), ())
        yield {"query": q, "candidate": c}


def _probe(batches: Iterator[dict]) -> Iterator[dict]:
    """Pairs that share enough shingles: each of the query's lists is probed for the candidate by binary search."""
    for b in batches:
        links = []
        for q, c, mine, other in zip(b["query"], b["candidate"], b["mine"], b["other"]):
            mine, other = np.frombuffer(mine, np.uint64), np.frombuffer(other, np.uint64)
            at = np.searchsorted(other, mine)
            shared = int((other[np.minimum(at, len(other) - 1)] == mine).sum())
            if 100 * shared >= SIMILARITY * (len(mine) + len(other) - shared):
                links.append((q, c))
        q, c = zip(*links) if links else ((), ())
        yield {"src": q, "dst": c}


def _candidates(queries: DataFrame, lists: DataFrame, tasks: int) -> DataFrame:
    """query and candidate of documents with different labels that share a list and may be similar.

    ``queries`` holds token, largest (the label that does not ask in this list)
    and the fields of ENTRY; ``lists`` holds token, part and list, the entries of
    that part of the token's list, sorted by document.
    """
    def may_link(other: Column) -> Column:
        # Of two documents that do not belong to the largest group, the smaller one asks.
        asks = (other["label"] == F.col("largest")) | (other["doc"] > F.col("doc"))
        # Similar documents share at most what follows their first shared shingle in either.
        enough = (100 + SIMILARITY) * F.least(other["rest"], "rest") >= SIMILARITY * (other["size"] + F.col("size"))
        return (other["label"] != F.col("label")) & asks & enough

    near = F.transform(F.filter("list", may_link), lambda other: other["doc"])
    merged = (queries.join(lists, "token").select(F.col("doc").alias("query"), "part", near.alias("list")).where(F.size("list") > 0)
              .coalesce(tasks).groupBy("query", "part").agg(F.collect_list("list").alias("lists")))
    return map_batches(merged.select("query", "lists").coalesce(tasks), _merge_lists, "query long, candidate long")


def _links(pairs: DataFrame, parities: DataFrame, texts: DataFrame, tasks: int) -> DataFrame:
    """src and dst of the pairs that are similar enough."""
    # Pairs are many and documents with shared lists few: pairs stay where they are as long as that holds.
    known = small_side(parities, 200_000)
    side = lambda name: known.select(F.col("doc").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("n", "parity")])
    apart = pairs.join(side("query"), "query").join(side("candidate"), "candidate")
    # Sets differ in no fewer shingles than their parities in bits, and links in at most a ninth of both sizes.
    differ = F.aggregate(F.zip_with("query_parity", "candidate_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, n: a + n)
    apart = apart.where((100 * F.least("query_n", "candidate_n") >= SIMILARITY * F.greatest("query_n", "candidate_n"))
                        & ((100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (F.col("query_n") + F.col("candidate_n"))))
    apart = (apart.select(F.least("query", "candidate").alias("query"), F.greatest("query", "candidate").alias("candidate"))
             .distinct().coalesce(tasks).transform(store))

    def sets(name: str, column: str) -> DataFrame:
        """Sets of the documents on one side of a pair; no others are made or shuffled."""
        some = small_side(apart.select(F.col(name).alias("doc")).distinct().coalesce(tasks))
        return map_batches(texts.join(some, "doc", "left_semi"), _sets, "doc long, shingles binary", TEXTS).select(
            F.col("doc").alias(name), F.col("shingles").alias(column))

    # Rows with two sets are wide: their tasks follow the pairs, not the narrow rows of other steps.
    wide = max(tasks, -(-apart.count() // PAIRS_PER_TASK))
    mine = sets("query", "mine").join(small_side(apart), "query")
    return map_batches(mine.join(sets("candidate", "other"), "candidate").coalesce(wide), _probe, "src long, dst long", 100)


def _merge_labels(labels: DataFrame, links: DataFrame, tasks: int) -> DataFrame:
    """doc and label after ``links`` (src, dst) have joined groups: the smallest document of each."""
    side = lambda name: small_side(labels).select(F.col("doc").alias(name), F.col("label").alias(f"{name}_label"))
    pairs = (links.join(side("src"), "src").join(side("dst"), "dst")
             .select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct().coalesce(tasks).transform(store))
    both = pairs.union(pairs.select("dst", "src"))
    groups = connected_components(both.select(F.col("src").alias("v")).distinct(), both)
    return labels.join(small_side(groups), F.col("label") == F.col("v"), "left").select(
        "doc", F.coalesce("component", "label").alias("label")).coalesce(tasks).transform(store)


def _join_groups(lists: DataFrame, parities: DataFrame, texts: DataFrame) -> DataFrame:
    """doc and label of all documents in ``lists`` (token, doc, size, rest), linked if they are similar enough.

    In each round, every list with documents of several labels has one of its
    largest group compared with the rest: at first the one with the fewest rare
    shingles, which is the most like the others, then any. When little is left to compare, or a
    round has hardly joined any, the search goes through all that is still apart.
    """
    # Few rows take few tasks, however many partitions shuffles have.
    tasks = max(LEAST_TASKS, -(-lists.count() // ROWS_PER_TASK))
    lists, parities = lists.coalesce(tasks), parities.coalesce(tasks)
    labels, found, turn, before = parities.select("doc", F.col("doc").alias("label")), True, 0, None
    while True:
        held = lists.join(small_side(labels), "doc")
        near = F.col("rest") - F.col("size") if turn == 0 else F.lit(0)
        leader = F.struct(near.alias("near"), F.xxhash64("doc", F.lit(turn)).alias("any"), *ENTRY)
        groups = held.groupBy("token", "label").agg(F.count("*").alias("docs"), F.max(leader).alias("leader")).coalesce(tasks)
        mixed = (groups.groupBy("token").agg(F.sum("docs").alias("length"), F.max(F.struct("docs", "leader")).alias("top"), F.count("*").alias("labels"))
                 .where("labels > 1").select("token", "length", "top.*").coalesce(tasks).transform(store))
        left = mixed.agg(F.sum("length").alias("rows"), F.sum(F.col("length") * (F.col("length") - F.col("docs"))).alias("pairs")).first()
        if not left["rows"]:
            return labels
        stalled = before is not None and 10 * left["pairs"] > 9 * before
        last, before = not found or stalled or left["pairs"] <= 32 * left["rows"], left["pairs"]
        queries = (held.join(small_side(mixed.select("token", F.col("leader.label").alias("largest"))), "token")
                   .where("label != largest").select("token", "largest", *ENTRY))
        if last:
            # A list in parts, so that no row holds an unbounded one.
            part = F.pmod(F.xxhash64("doc"), F.ceil(F.col("length") / LONG_LIST)).alias("part")
            others = (held.join(small_side(mixed.select("token", "length")), "token").groupBy("token", part)
                      .agg(F.sort_array(F.collect_list(F.struct(*ENTRY))).alias("list")))
        else:
            others = mixed.select("token", F.lit(0).alias("part"), F.array(F.struct(*[f"leader.{c}" for c in ENTRY])).alias("list"))
        new = _links(_candidates(queries, others, tasks), parities, texts, tasks).transform(store)
        found, turn = new.limit(1).count() > 0, turn + 1
        if found:
            labels = _merge_labels(labels, new, tasks)
        if last:
            return labels


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id, the smallest key that similar documents lead to.

    ``key`` is a long without nulls. A text without words, or null, has no
    shingles and is similar to nothing. Repeated keys are taken as one document
    if their texts have equal sets.
    """
    rows = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    profile = map_batches(rows, _profile, "doc long, n long, digest binary, block int, counts binary", TEXTS).transform(store)
    counts = profile.where("block is not null").select("block", "counts")
    # As many tasks as partitions have counted, up to one for each block.
    counts = counts.repartition(min(BLOCKS, max(LEAST_TASKS, counts.count() // BLOCKS)), "block")
    levels = b"".join(r["levels"] for r in sorted(map_batches(counts, _add_counts, "block int, levels binary").collect()))
    documents = profile.where("block is null").select("doc", "n", "digest")
    if not levels:
        return documents.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.col("doc").alias("component_id"))

    equal = documents.where("n > 0").groupBy("digest").agg(F.min("doc").alias("doc"), F.count("*").alias("copies")).transform(store)
    pick = lambda ids: rows.join(small_side(ids), "doc", "left_semi")
    spread = F.when(F.col("long"), F.pmod(F.xxhash64("doc"), F.lit(64))).otherwise(0)
    shared = F.count("*").over(Window.partitionBy("token", "spread"))
    lists = (_short_lists(pick(equal.select("doc")), levels).withColumn("spread", spread).withColumn("shared", shared)
             .where("long or shared > 1").select("token", "doc", "size", "rest").transform(store))
    some = lists.select("doc").distinct().transform(store)
    parities = map_batches(pick(some), _parities, "doc long, n long, parity array<long>", TEXTS).dropDuplicates(["doc"]).transform(store)
    labels = _join_groups(lists, parities, rows)

    copies = small_side(equal.where("copies > 1").select("digest", F.col("doc").alias("same")).transform(store))
    moved = small_side(labels.where("doc != label").select(F.col("doc").alias("same"), "label").transform(store))
    return (documents.join(copies, "digest", "left").withColumn("same", F.coalesce("same", "doc")).join(moved, "same", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("label", "same").alias("component_id")))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``df`` for each group of near-duplicates, that of the smallest key where keys are distinct.

    If rows share a key or lack one, a 64-bit hash of key and text stands for
    each, and of rows equal in both any one is kept.
    """
    shared = df.groupBy(key).agg(F.count("*").alias("rows")).where((F.col("rows") > 1) | F.col(key).isNull()).limit(1).count() > 0
    if not shared:
        return _without_followers(df, key, text)
    own = "_own_key"
    rows = df.withColumn(own, F.xxhash64(key, text))
    kept = _without_followers(rows, own, text)
    again = small_side(rows.groupBy(own).agg(F.count("*").alias("rows")).where("rows > 1").select(own).transform(store))
    return kept.join(again, own, "left_anti").unionByName(kept.join(again, own, "left_semi").dropDuplicates([own])).select(df.columns)


def _without_followers(df: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``df`` without those that another key of their group stands for."""
    groups = near_duplicates(df, key, text)
    dropped = small_side(groups.where(F.col(key) != F.col("component_id")).select(key).distinct().transform(store))
    return df.join(dropped, key, "left_anti").select(df.columns)
