"""Passages that repeat across documents: found by seeds, extended both ways, and removed.

Seeds are winnowed anchors: of every WINDOW words in a row, the ANCHOR words with
the smallest hash. Two equal windows have the same anchor at the same place, so
joining documents on anchors misses no repeat. Neighbouring windows with one anchor
form a stretch: the anchor with as many words to its left and right as they cover.

- Where stretches of one anchor are equal, all but the earliest are repeats.
- Where they differ, the matches end within them. How far each match extends is
  found window by window, for the earliest stretch of each kind.

Repeated windows that follow each other make up a maximal repeat. No step lists
pairs: each asks for the earliest place of a content, and copies within a batch of
documents are settled before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.tasks import map_batches, store
from tracklake.llm.words import TextWords, mix

#: Least words of a repeat, and words of an anchor.
WINDOW, ANCHOR = 20, 8
#: Most spans that are broadcast to the texts; more are shuffled, and the texts with them.
BROADCAST_SPANS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = "doc long, tie long, start int, n int, anchor long, content long, known boolean"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` values in a row, the first of equal ones."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        one, other = at[:-step], at[step:]
        at, size = np.where(values[other] < values[one], other, one), size + step
    return at


def _hash_windows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ANCHOR and every WINDOW words in a row, put together from shorter ones."""
    runs = {1: TextWords(text).hashes}
    if len(runs[1]) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    join = lambda a, b: mix(runs[a][:len(runs[1]) - a - b + 1] * _BASE + runs[b][a:])
    for n in (1, 2, 4, 8):
        runs[2 * n] = join(n, n)
    return runs[ANCHOR], join(16, WINDOW - 16)


def _stretches(text: str | None) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and content of each stretch."""
    grams, windows = _hash_windows(text)
    if not len(windows):
        return (np.empty(0, np.int32),) * 2 + (np.empty(0, np.uint64),) * 2
    at = _lowest(grams, WINDOW - ANCHOR + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(first, append=len(at))
    # The first and the last window overlap, so they tell all words of the stretch.
    return first, n, grams[at[first]], mix((windows[first] * _BASE + windows[first + n - 1]) * _BASE + n.astype(np.uint64))


def _settle(docs: list[int], ties: list[int], parts: list[tuple[np.ndarray, ...]]) -> dict[str, np.ndarray]:
    """Seeds of a batch, those marked that repeat a content found earlier in it.

    What is settled needs no company: it gets a random anchor, so copies spread over tasks.
    """
    counts = [len(p[0]) for p in parts]
    doc, tie = np.repeat(np.array(docs, np.int64), counts), np.repeat(np.array(ties, np.int64), counts)
    start, n, anchor, content = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((start, tie, doc, content))
    place = np.stack([doc[order], tie[order], start[order]])
    new = np.diff(content[order], prepend=~content[order][:1]) != 0
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = np.empty(len(order), bool)
    known[order] = (place != place[:, first]).any(0)
    anchor = np.where(known, mix(doc.view(np.uint64) * _BASE + start.astype(np.uint64)), anchor)
    return {"doc": doc, "tie": tie, "start": start, "n": n, "anchor": anchor.view(np.int64), "content": content.view(np.int64), "known": known}


def _seeds(batches: Iterator[dict]) -> Iterator[dict]:
    for b in batches:
        if b["text"]:
            yield _settle(b["doc"], b["tie"], [_stretches(t) for t in b["text"]])


def _extensions(batches: Iterator[dict]) -> Iterator[dict]:
    """Every window of the stretches asked for, as a seed of its own."""
    for b in batches:
        parts = []
        for text, starts, counts in zip(b["text"], b["starts"], b["counts"]):
            windows, n = _hash_windows(text)[1], np.array(counts, np.int64)
            at = np.repeat(np.array(starts, np.int64) - np.cumsum(n) + n, n) + np.arange(n.sum())
            parts.append((at, np.ones(len(at), np.int32), windows[at], windows[at]))
        if parts:
            yield _settle(b["doc"], b["tie"], parts)


def _merge(batches: Iterator[dict]) -> Iterator[dict]:
    """Maximal repeats of each document, as first word and end, from its repeated windows."""
    for b in batches:
        starts, ends = [], []
        for first, count in zip(b["starts"], b["counts"]):
            first, count = np.array(first, np.int64), np.array(count, np.int64)
            order = np.argsort(first, kind="stable")
            first, last = first[order], np.maximum.accumulate((first + count)[order])
            gap = np.flatnonzero(first[1:] > last[:-1])
            starts.append(first[np.append(0, gap + 1)])
            ends.append(last[np.append(gap, len(last) - 1)] + WINDOW - 1)
        yield {"doc": b["doc"], "tie": b["tie"], "starts": starts, "ends": ends}


def _judge(seeds: DataFrame) -> DataFrame:
    """Which seeds repeat an earlier content, and which share their anchor with another content."""
    place, same = F.struct("doc", "tie", "start"), Window.partitionBy("anchor", "content")
    anchor = Window.partitionBy("anchor")
    return (seeds.repartition("anchor").withColumn("repeated", F.col("known") | (place > F.min(place).over(same)))
            .withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
            .where("repeated or varied").select("doc", "tie", "start", "n", "repeated"))


def _by_document(seeds: DataFrame) -> DataFrame:
    return (seeds.groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "n")).alias("s"))
            .select("doc", "tie", F.col("s.start").alias("starts"), F.col("s.n").alias("counts")))


def _beside(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``texts`` with their document's ``spans``."""
    spans = store(spans)
    count = spans.agg(F.sum(F.size("starts"))).first()[0] or 0
    return texts.join(F.broadcast(spans) if count <= BROADCAST_SPANS else spans, ["doc", "tie"], how)


def _keyed(df: DataFrame, key: str, text: str) -> DataFrame:
    """key, doc, tie and text, where doc and tie tell rows apart and order them."""
    shared = df.groupBy(key).agg(F.count("*").alias("rows")).where((F.col("rows") > 1) | F.col(key).isNull()).limit(1).count() > 0
    tie: Column = F.xxhash64(text) if shared else F.lit(0).cast("long")
    return df.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("doc"), tie.alias("tie"), F.col(text).alias("text"))


def _repeats(texts: DataFrame) -> DataFrame:
    """doc, tie and, in arrays, starts and ends of the document's maximal repeats, in words."""
    found = store(_judge(map_batches(texts.select("doc", "tie", "text"), _seeds, _SEEDS)))
    open_ends = _beside(texts.select("doc", "tie", "text"), _by_document(found.where("not repeated")), "inner")
    more = _judge(map_batches(open_ends, _extensions, _SEEDS))
    repeated = found.where("repeated").drop("repeated").unionByName(more.drop("repeated"))
    return map_batches(_by_document(repeated), _merge, "doc long, tie long, starts array<int>, ends array<int>")


def find_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, start and end (exclusive, in words) of every passage that stands earlier too.

    Every WINDOW words of a passage also start earlier: in a document of smaller
    ``key``, or further up in the same one. Words are runs of anything but ASCII
    white space; null text has none. A null key comes before all others. Rows that
    share a key are ordered by a hash of their texts, and equal ones are one document.
    """
    texts = _keyed(df, key, text)
    keys = texts.select("key", "doc", "tie").distinct()
    return _repeats(texts).join(keys, ["doc", "tie"]).select(F.col("key").alias(key), F.inline(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))))


def _drop_spans(batches: Iterator[dict]) -> Iterator[dict]:
    for b in batches:
        out: dict[str, list] = {"key": b["key"], "n_words": [], "n_removed": [], "kept": []}
        for text, starts, ends in zip(b["text"], b["starts"], b["ends"]):
            # Of bytes, split() takes ASCII white space only.
            words, at, kept = (text or "").encode().split(), 0, []
            for start, end in zip(starts or [], ends or []):
                kept += words[at:start]
                at = max(at, end)
            kept += words[at:]
            for name, value in (("n_words", len(words)), ("n_removed", len(words) - len(kept)), ("kept", b" ".join(kept).decode())):
                out[name].append(value)
        yield out


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_words, n_removed and ``text`` without the passages that :func:`find_repeats` finds, words one space apart."""
    texts = _keyed(df, key, text)
    kind = dict(df.dtypes)[key]
    return (map_batches(_beside(texts, _repeats(texts), "left").select("key", "text", "starts", "ends"), _drop_spans,
                        f"key {kind}, n_words long, n_removed long, kept string")
            .select(F.col("key").alias(key), "n_words", "n_removed", F.col("kept").alias(text)))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
