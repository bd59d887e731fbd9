"""Packing documents into training sequences of fixed length, best two fit.

A sequence is filled greedily with the longest piece that still fits. Then its
shortest piece makes room for two others, if any two fill the wider gap more
tightly. Whole documents stay together; only those longer than a sequence are
cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.subwords import SpacelessEncoder, pack, read_tokenizer, tokenizer_path
from tracklake.llm.tasks import map_batches, once

SEQUENCE_TOKENS = 2048
#: Documents packed together in one task. More fill sequences hardly better.
DOCUMENTS_PER_TASK = 50_000


def _best_pair(lengths: list[int], count: np.ndarray, gap: int, least: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum up to ``gap`` and above ``least``."""
    some = np.array(lengths[:bisect_right(lengths, gap - lengths[0])])
    if not len(some):
        return None
    other = np.searchsorted(some, gap - some, "right") - 1
    # a length needs two pieces to pair with itself
    other = np.where((other >= 0) & (some[other] == some) & (count[some] < 2), other - 1, other)
    total = np.where(other >= 0, some + some[other], -1)
    best = int(total.argmax())
    return (int(some[best]), int(some[other[best]])) if total[best] > least else None


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there. Lengths are from 1 to ``capacity``."""
    count = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(count)
    have = [int(x) for x in np.flatnonzero(count)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(length: int) -> None:
        count[length] -= 1
        if not count[length]:
            have.remove(length)

    number = 0
    while have:
        filled, gap = [], capacity
        while have and have[0] <= gap:
            filled.append(have[bisect_right(have, gap) - 1])
            gap -= filled[-1]
            take(filled[-1])
        if gap and have:
            least = filled[-1]
            if pair := _best_pair(have, count, gap + least, least):
                for length in pair:
                    take(length)
                filled[-1:] = pair
                if not count[least]:
                    insort(have, least)
                count[least] += 1
        at = 0
        for length in filled:
            ends[length] -= 1
            piece = order[ends[length]]
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def cut_documents(df: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids and ``end_id``, cut only where they exceed ``capacity``.

    Returns ``key``, piece, start, length and ids_crc32. Null text is empty, so
    its document is a single ``end_id``.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        encode, end = once(("spaceless", hash(spec)), lambda: SpacelessEncoder(spec)), pack([end_id])
        for b in batches:
            rows = []
            for k, t in zip(b["key"], b["text"]):
                ids = encode(t) + end
                rows += [(k, i // capacity // 4, i // 4, len(ids[i:i + 4 * capacity]) // 4, zlib.crc32(ids[i:i + 4 * capacity]))
                         for i in range(0, len(ids), 4 * capacity)]
            yield dict(zip([key, "piece", "start", "length", "ids_crc32"], zip(*rows))) if rows else {
                c: [] for c in [key, "piece", "start", "length", "ids_crc32"]}

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"`{key}` {dict(rows.dtypes)['key']}, piece int, start long, length long, ids_crc32 long")


def pack_documents(df: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Adds sequence_id and offset to the columns of ``cut_documents``. Pieces are
    dealt evenly over tasks that pack on their own; each leaves at most a few
    sequences that are not full.
    """
    tasks = max(1, -(-df.count() // DOCUMENTS_PER_TASK))
    pieces = cut_documents(df, spec, capacity, end_id, key, text)

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        rows: dict[str, list] = {}
        for b in batches:
            for c, values in b.items():
                rows.setdefault(c, []).extend(values)
        if not rows or not rows["length"]:
            return
        # The same order on every attempt, whatever order the shuffle delivers.
        order = sorted(range(len(rows["length"])), key=lambda i: (rows[key][i] is None, rows[key][i], rows["piece"][i], rows["ids_crc32"][i])
                       if rows[key][i] is not None else (True, 0, rows["piece"][i], rows["ids_crc32"][i]))
        rows = {c: [v[i] for i in order] for c, v in rows.items()}
        sequence, offset = pack_lengths(np.array(rows["length"]), capacity)
        yield rows | {"sequence_id": sequence + (TaskContext.get().partitionId() << 40), "offset": offset}

    dealt = pieces.repartition(tasks, F.xxhash64(key, "piece", "ids_crc32"))
    return map_batches(dealt, run, ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long")


def pack_all_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens."""
    spec = read_tokenizer(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), spec)
