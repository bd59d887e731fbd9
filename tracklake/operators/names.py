"""Names that differ in a few characters, found without comparing all names.

If a name is cut into one part more than the edits allowed, an edited copy holds at
least one of the parts unchanged, shifted by no more places than there are edits.
Names are joined on such parts, and only pairs that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions import normalize_name

MOST_EDITS = 3


def plain_name(name: Column | str) -> Column:
    """A name without case, spaces and apostrophes."""
    return F.lower(normalize_name(name))


def _parts(length: Column, edits: int) -> Column:
    """The parts of a name of that length: number, first place (from 0) and size."""
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.struct(
        i.alias("part"), F.floor(i * length / (edits + 1)).cast("int").alias("start"),
        (F.floor((i + 1) * length / (edits + 1)) - F.floor(i * length / (edits + 1))).cast("int").alias("size")))


def closest_names(wanted: DataFrame, known: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """requested_name, suggestion and distance: the ``known`` names nearest to each ``wanted`` one.

    Both tables hold distinct names in ``name``; null has no neighbours. The distance
    counts inserted, deleted and replaced code points of the plain names. All names at
    the smallest distance are returned, if it is at most ``edits``.
    """
    known = (known.select(F.col("name").alias("suggestion"), plain_name("name").alias("other")).withColumn("length", F.length("other"))
             .select("suggestion", "other", "length", F.inline(_parts(F.col("length"), edits)))
             .select("suggestion", "other", "length", "part", F.expr("substring(other, start + 1, size)").alias("piece")))
    size = F.length("plain")
    asked = (wanted.select(F.col("name").alias("requested_name"), plain_name("name").alias("plain")).where("plain is not null")
             .withColumn("length", F.explode(F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)))
             .select("requested_name", "plain", "length", F.inline(_parts(F.col("length"), edits)))
             .withColumn("at", F.explode(F.sequence(F.col("start") - edits, F.col("start") + edits)))
             .where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= size))
             .select("requested_name", "plain", "length", "part", F.expr("substring(plain, at + 1, size)").alias("piece")).distinct())
    pairs = asked.join(known, ["length", "part", "piece"]).select("requested_name", "suggestion", "plain", "other").distinct()
    near = pairs.withColumn("distance", F.levenshtein("plain", "other", edits)).where("distance >= 0")
    least = F.min("distance").over(Window.partitionBy("requested_name"))
    return near.withColumn("least", least).where("distance = least").select("requested_name", "suggestion", "distance")
