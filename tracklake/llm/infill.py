"""Fill-in-the-middle texts: each document cut in three and put in another order.

A model that learns to write a middle from what stands before and after it needs
texts in the order prefix, suffix, middle (psm) or suffix, prefix, middle (spm).
Cuts are drawn from a digest of the document's id, so they are the same in every
run and on every cluster.

The text is matched once: a pattern made for its row counts off the code points of
prefix and middle with possessive quantifiers, and one replacement puts the three
groups in order. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are reordered; of 100 of these, so many begin with the suffix.
REORDERED, SUFFIX_FIRST = 90, 20
#: One code point, line ends included.
_UNIT = "(?s:.)"


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th (from 0) 32-bit number drawn for ``key``."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def reorder(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df``'s keys with each text in its training order.

    Returns ``key``, n (the text's code points), form (plain, psm or spm), output,
    and prefix_chars and middle_chars, null for plain texts. Texts that are empty
    or hold one of the marks stay plain, as do some others. Null text is empty. A
    null key draws as an empty one does; rows that share a key share their draws.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(_UNIT)).cast("long"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("n") == 0) | marked | (_draw(F.col("key"), 2) % 100 >= REORDERED)
    form = F.when(plain, "plain").when(_draw(F.col("key"), 3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    one, other = _draw(F.col("key"), 0) % (F.col("n") + 1), _draw(F.col("key"), 1) % (F.col("n") + 1)
    rows = rows.select("*", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))

    pattern = F.format_string(rf"\A({_UNIT}{{%d}}+)({_UNIT}{{%d}}+)({_UNIT}*+)\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    plain = F.col("form") == "plain"
    return rows.select(
        F.col("key").alias(key), "n", "form", F.when(plain, F.col("text")).otherwise(F.regexp_replace("text", pattern, order)).alias("output"),
        F.when(~plain, F.col("a")).alias("prefix_chars"), F.when(~plain, F.col("b") - F.col("a")).alias("middle_chars"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. No part holds a mark, so each is found where it stands."""
    parts = lambda first, second: F.lit(rf"(?s)\A{first}(.*?){second}(.*?){MIDDLE}(.*+)\z")
    return (F.when(form == "psm", F.regexp_replace(output, parts(PREFIX, SUFFIX), F.lit("$1$3$2")))
            .when(form == "spm", F.regexp_replace(output, parts(SUFFIX, PREFIX), F.lit("$2$3$1"))).otherwise(output))


def reorder_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cuts, with digests of its training text and of the text restored from that."""
    made = reorder(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
