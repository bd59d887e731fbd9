"""Repeated passages against a search through all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tracklake.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """Words and removed words of each (key, text), from the earliest place of every 20 words; keys are distinct."""
    texts = {key: WORD.findall(text or "") for key, text in rows}
    first, out = {}, []
    for key in sorted(texts):
        words, gone = texts[key], set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i:i + 20]), (key, i)) != (key, i):
                gone.update(range(i, i + 20))
        out.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def build(seed):
    """Random texts that share passages of many lengths, with odd ones between them."""
    rng = random.Random(seed)
    fresh = lambda n: [f"{rng.choice('abcé')}{rng.randint(0, 400)}" for _ in range(n)]
    passages = [fresh(rng.randint(15, 70)) for _ in range(12)]
    texts = [None, "", "a", "x " * 500, "x y " * 200, "one\xa0word\x1fhere " * 30, " ".join(fresh(19)), " ".join(fresh(20))]
    for _ in range(400):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 12)
            parts += fresh(rng.randint(0, 25)) + (passage[cut:] if rng.random() < 0.7 else passage[:len(passage) - cut])
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[20]] * 50 + [texts[30] + " tail", "head " + texts[30]]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-1000, 5000), len(texts)), texts))


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_kept_words_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "BROADCAST_SPANS", most)
    rows = build(most)
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(6)
    got = sorted(map(tuple, repeats.remove_repeats(table).collect()))
    assert got == expected(rows)


def test_repeats_are_maximal(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (2, "new " + " ".join(words[5:30]) + " end"), (3, " ".join(words[:19]) + " end")]
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(2, 1, 26)]


def test_repeated_and_missing_keys(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (7, text), (8, "other"), (8, "other"), (8, text), (9, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in got) == [("7", 30, 30), ("8", 1, 0), ("8", 1, 0), ("8", 30, 30), ("9", 0, 0), ("None", 30, 0)]
    twice = repeats.remove_repeats(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string"))
    assert [r["n_removed"] for r in twice.collect()] == [0, 0]


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(none).count() == 0 and repeats.find_repeats(none).count() == 0
