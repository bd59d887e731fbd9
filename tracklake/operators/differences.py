"""Null-safe differences of two tables with the same key and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str]) -> Column:
    """Equal for equal values only: nulls, order within arrays and exact text count."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def differing_rows(stored: DataFrame, right: DataFrame, keys: list[str], show: str) -> DataFrame:
    """``keys`` of rows that are 'missing' from ``stored``, 'extra' in it or 'changed', and ``show`` on both sides.

    Keys are unique and not null. Only keys, ``show`` and a digest of each row are
    shuffled, however wide the rows are.
    """
    rest = [c for c in right.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.col(show).alias(f"{name}_{show}"), _digest(rest).alias(f"_{name}"))
    both = side(stored, "stored").join(side(right, "right"), keys, "full")
    difference = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_right").isNull(), "extra")
                  .when(F.col("_stored") != F.col("_right"), "changed"))
    return (both.withColumn("difference", difference).where("difference is not null")
            .select(*keys, "difference", f"stored_{show}", f"right_{show}"))
