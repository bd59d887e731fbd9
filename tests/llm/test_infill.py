"""Fill-in-the-middle texts against a plain version. All odd texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tracklake.llm import infill

PIECES = ["a", "$1", "\\", "\n", "\r\n", "é", "é", "😀", "中", "<", ">", "<S", "P>", "M", "\x00", " ", " "]


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


def test_texts_are_cut_and_restored_exactly(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "<P>", "x<M>y", "😀" * 70000, "ab\n" * 50000]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(1500)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "abc", "clash"), (9, "other", "clash"), (9, "other", "clash")]
    made = infill.reorder(spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(4))
    got = made.withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    found = sorted((str(r[0]), r[1], r[2], r[3], str(r[4]), str(r[5]), r[6]) for r in got)
    wanted = []
    for key, text, _ in rows:
        n, form, output, a, b = expected(key, text)
        wanted.append((str(key), n, form, output, str(a), str(b), text or ""))
    assert found == sorted(wanted)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_no_rows_give_no_rows(spark):
    assert infill.reorder(spark.createDataFrame([], "doc_id long, text string")).count() == 0
