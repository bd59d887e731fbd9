"""Ranked search against scores worked out one by one. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tracklake.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(items, documents, k=20):
    """All rows, documents without a key left out of the ranks."""
    counts = [(key, Counter(terms(text))) for key, text in documents]
    held = [c for _, c in counts if c]
    n_docs, length = len(held), sum(c.total() for c in held)
    df = Counter(t for c in held for t in c)
    texts = {}
    for item, text in set(items):
        if item is not None:
            texts[item] = texts.get(item, []) + terms(text)
    rows = []
    for item, asked in texts.items():
        scores = []
        for key, c in counts:
            if key is None or not c:
                continue
            m = 100 - 25 + 25 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in asked if c[t])
            scores += [(-score, key)] if score else []
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard, bundle", [(8192, 256), (50, 3)])
def test_ranks_equal_brute_force(spark, monkeypatch, shard, bundle):
    monkeypatch.setattr(ranking, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", bundle)
    rng = random.Random(5)
    words = ["the", "The", "THE", "of", "É", "é", "中文", "x1", "a_b", "\x7f", "naïve"] + [f"w{i}" for i in range(60)]
    weights = [30, 10, 5, 20] + [1 + 60 // (i + 1) for i in range(len(words) - 4)]
    text = lambda n: " ".join(rng.choices(words, weights, k=rng.randint(0, n)))
    documents = [(i, text(60)) for i in range(700)] + [(None, "w1 w2"), (1000, None), (1001, "-- !"), (1002, "w3 " * 20000)]
    documents += [(2000 + i, "w5 w6 the copied text w59") for i in range(120)] + [(5, "w7 repeated key"), (6, "w8 w8"), (6, "w8 w8")]
    items = [(i, text(25)) for i in range(12)] + [(20, None), (21, "unknown"), (None, "the"), (22, "w5 w59"), (23, "w1 w1 w2"), (23, "w1 w1 w2"), (24, "w3"), (24, "w4")]
    table = lambda rows, key: spark.createDataFrame([(*r, 1) for r in rows], f"{key} long, text string, score long").repartition(3)
    got = ranking.rank_documents(table(items, "item_id"), table(documents, "doc_id"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(items, documents)


def test_tables_without_rows(spark):
    none = lambda key: spark.createDataFrame([], f"{key} long, text string")
    some = lambda key: spark.createDataFrame([(1, "a b")], f"{key} long, text string")
    for items, documents in [(none("item_id"), some("doc_id")), (some("item_id"), none("doc_id")), (none("item_id"), none("doc_id"))]:
        assert ranking.rank_documents(items, documents).count() == 0
