"""Language identification with bit-sliced Bloom filters of character n-grams.

Each slot of the filter holds one bit for each language. An n-gram's slots,
combined with AND, give all languages that contain it in a single look-up. Per
language, the share of a text's n-grams found is corrected for the share that
the filter would find by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.tasks import keep_rows, map_batches
from tracklake.llm.words import mix

UNKNOWN = "und"
GRAM = 4
SLOTS = 1 << 20
PROBES = 2
#: Labelled texts to learn from, for each language. More hardly change the frequent n-grams.
TEXTS_PER_LANGUAGE = 2000
#: A language contains an n-gram that makes up at least this share of its sample.
LEAST_SHARE = 2e-5
#: Part of a language's own texts that may lie below the share of n-grams asked of any text.
BELOW_LIMIT = 0.002


def letter_grams(text: str | None) -> np.ndarray | None:
    """Hashes of the text's character n-grams, other signs than letters as one space; None without letters."""
    text = (text or "").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letter = (codes >= 97) & (codes <= 122)
    other = np.flatnonzero(codes > 127)
    if len(other):
        letter[other] = [text[i].isalpha() for i in other]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint64(32))
    codes = np.concatenate([[np.uint64(32)], codes[letter | np.concatenate([[False], letter[:-1]])], [np.uint64(32)] * (GRAM - 2)])
    grams = np.zeros(len(codes) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(16) ^ codes[i:i + len(grams)]
    return mix(grams)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(20 * i)) & np.uint64(SLOTS - 1) for i in range(PROBES)]


def at_most(share: np.ndarray | float, n: int) -> np.ndarray | float:
    """The largest share that ``share`` of ``n`` n-grams is within two standard errors of; few n-grams say little."""
    spread = 2 * np.sqrt(share * (1 - share) / n + 1 / n ** 2)
    return (share + 2 / n + spread) / (1 + 4 / n)


class LanguageFilter:
    """Bloom filters of many languages in one table of bit masks, 64 languages to a table.

    ``limits`` has the share of n-grams that nearly all texts of a language can reach, if learnt.
    """

    def __init__(self, grams: dict[str, np.ndarray], limits: dict[str, float] | None = None):
        self.languages = sorted(grams)
        self.limits = np.array([(limits or {}).get(x, 0.0) for x in self.languages])
        self.masks = np.zeros((-(-len(grams) // 64), SLOTS), np.uint64)
        for i, language in enumerate(self.languages):
            for slots in _slots(grams[language]):
                self.masks[i // 64, slots] |= np.uint64(1 << i % 64)
        filled = [float((self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()) for i in range(len(grams))]
        self.by_chance = np.array(filled) ** PROBES

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """Share of the n-grams that each language contains, less what chance would find."""
        found = np.bitwise_and.reduce([self.masks[:, s] for s in _slots(grams)])
        hits = np.array([np.count_nonzero(found[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))])
        return np.clip((hits / len(grams) - self.by_chance) / (1 - self.by_chance), 0, 1)

    def is_known(self, text: str | None) -> bool:
        """Whether the text has n-grams of any language and can reach its limit."""
        grams = letter_grams(text)
        if grams is None or not self.languages:
            return grams is not None
        shares = self.shares(grams)
        return bool(((shares > 0) & (at_most(shares, len(grams)) >= self.limits)).any())

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share and its part of all shares."""
        grams = letter_grams(text)
        if grams is None or not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(grams)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / max(shares.sum(), 1e-9))


def learn_languages(df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                    with_limits: bool = False) -> LanguageFilter:
    """Filters of the frequent n-grams of each language, from a sample of the labelled texts.

    The sample holds about TEXTS_PER_LANGUAGE texts of each language, chosen by
    a hash of ``key``. Rows without a language or text are left out.
    ``with_limits`` reads the sample again for the share that its texts reach.
    """
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "lang is not null and text is not null")
    texts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not texts:
        return LanguageFilter({})
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in texts.items() for x in (lang, TEXTS_PER_LANGUAGE / n)]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            by: dict[str, list] = {}
            for lang, t in zip(b["lang"], b["text"]):
                if (grams := letter_grams(t)) is not None:
                    by.setdefault(lang, []).append(grams)
            for lang, grams in by.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield {"lang": [lang] * len(values), "gram": values.view(np.int64), "n": counts}

    counts = map_batches(sample, count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # At most 1 / LEAST_SHARE n-grams for each language reach the driver.
    frequent = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).select("lang", "gram", "n", "total").toPandas()
    found = {lang: g["gram"].to_numpy().view(np.uint64) for lang, g in frequent.groupby("lang")}
    limits = _learn_limits(sample, frequent) if with_limits else None
    return LanguageFilter({lang: found.get(lang, np.empty(0, np.uint64)) for lang in texts}, limits)


def _learn_limits(sample: DataFrame, frequent: pd.DataFrame) -> dict[str, float]:
    """The share of frequent n-grams that all but BELOW_LIMIT of each language's texts can reach.

    Each text is held against the n-grams of the other ones: its own would all be
    frequent in a small sample.
    """
    counted = {}
    for lang, g in frequent.sort_values("gram").groupby("lang"):
        counted[lang] = g["gram"].to_numpy(), g["n"].to_numpy(), int(g["total"].iloc[0])

    def measure(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = []
            for lang, t in zip(b["lang"], b["text"]):
                if (grams := letter_grams(t)) is None:
                    continue
                known, n, total = counted.get(lang, (np.empty(0, np.int64), np.empty(0, np.int64), 0))
                values, own = np.unique(grams.view(np.int64), return_counts=True)
                _, at, mine = np.intersect1d(known, values, assume_unique=True, return_indices=True)
                others = n[at] - own[mine]
                if total > len(grams):
                    frequent_there = (others > 0) & (others >= (total - len(grams)) * LEAST_SHARE)
                    rows.append((lang, float(at_most(own[mine][frequent_there].sum() / len(grams), len(grams)))))
            yield dict(zip(["lang", "share"], zip(*rows) if rows else [[], []]))

    shares = map_batches(sample, measure, "lang string, share double").toPandas()
    return {lang: float(np.quantile(g["share"], BELOW_LIMIT, method="lower")) for lang, g in shares.groupby("lang")}


def predict_languages(df: DataFrame, model: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang_pred and score (0 to 1) of every row; ``und`` for texts that are null or have no letter."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            found = [model.predict(t) for t in b["text"]]
            yield {key: b["key"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]}

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"`{key}` {dict(rows.dtypes)['key']}, lang_pred string, score double")


def is_held_out(key: str = "doc_id") -> Column:
    """A third of the rows, kept from learning so that predictions can be judged on them."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def predict_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learnt from the two thirds that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(documents.where(F.coalesce(~is_held_out(), F.lit(True))))
    return predict_languages(documents, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(df: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """The rows whose text has letters and, if any language was learnt, as many n-grams of one as its texts have."""
    return keep_rows(df, model.is_known, text)
