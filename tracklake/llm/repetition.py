"""Quality rules: too few words, too many symbols, or text that repeats itself.

Repetition is measured as coverage: the share of a text's characters inside
word n-grams, for several n, or lines that the text has had before. Short
n-grams recur in any prose, so they are allowed a larger share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.tasks import keep_rows, map_batches
from tracklake.llm.words import BLANKS, TextWords

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
#: Most symbols for each word.
MAX_SYMBOLS = 0.1
#: Largest share of characters inside repeated n-grams, by n. One repeated line in a
#: short text stays below.
MAX_COVERAGE = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of characters in repeated lines.
MAX_LINE_COVERAGE = 0.2

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ngram_coverage double, line_coverage double")


def _covered(grams: np.ndarray, n: int, words: int, first: bool) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more; ``first``: its first place counts too."""
    _, at, inverse, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    if not first:
        again[at] = False
    places = np.flatnonzero(again)
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + n, -1)
    return np.cumsum(change[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The columns of SCHEMA for one text."""
    text = text or ""
    words = TextWords(text)
    n, sizes = len(words), words.ends - words.starts
    chars, symbols = int(sizes.sum()), sum(map(text.count, SYMBOLS))
    repeated = int(_covered(words.ngrams(3), 3, n, True).sum()) if n > 3 else 0
    lines, seen, copies, copied = [x for x in text.split("\n") if x.strip(BLANKS)], set(), 0, 0
    for line in lines:
        if line in seen:
            copies, copied = copies + 1, copied + len(line)
        seen.add(line)
    line_share = copied / max(1, sum(map(len, lines)))
    base_failed = n < MIN_WORDS or 100 * repeated > 50 * n
    share, kept = 0.0, not base_failed and symbols <= MAX_SYMBOLS * n and line_share <= MAX_LINE_COVERAGE
    if repeated:  # without a repeated 3-gram no longer one can repeat
        for k, most in MAX_COVERAGE.items():
            if n > k:
                covered = float(sizes[_covered(words.ngrams(k), k, n, False)].sum() / chars)
                share, kept = max(share, covered), kept and covered <= most
    return n, chars, symbols, copies, repeated, base_failed, bool(kept), share, line_share


def quality_measures(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the measures and verdicts of SCHEMA, one row for each input row.

    A null text is empty: it has no words and fails.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = [measure(t) for t in b["text"]]
            yield {key: b["key"]} | dict(zip(names, zip(*rows) if rows else [[]] * len(names)))

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"`{key}` {dict(rows.dtypes)['key']}, {SCHEMA}")


def measure_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document."""
    return quality_measures(spark.read.parquet(f"{root}/documents.parquet"))


def keep_good_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes the rules."""
    return keep_rows(df, lambda t: measure(t)[6], text)
