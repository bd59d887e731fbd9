"""Documents with very long item lists."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tracklake.operators import flatten as fl


def test_repeats_in_long_lists_are_found_in_proportional_time(spark):
    """A list of twenty thousand tracks, each listed twice, one in four without an id."""
    n = 20_000
    track_id = F.when(F.col("i") % 4 != 0, F.concat(F.lit("t"), F.col("i") % (n // 2)))
    items = F.expr(f"transform(sequence(0, {n - 1}), i -> named_struct('track', named_struct('id', if(i % 4 != 0, concat('t', i % {n // 2}), null))))")
    docs = spark.range(8).select(F.col("id").alias("snapshot_id"), F.struct(F.struct(items.alias("items")).alias("tracks")).alias("payload"))
    start = time.monotonic()
    got = fl.item_elements(docs).groupBy("first_pos").agg(F.count("*").alias("n"), F.min("pos").alias("low"), F.max("pos").alias("high")).collect()
    assert time.monotonic() - start < 30
    assert sorted(map(tuple, got)) == [(False, 8 * 7500, 10_001, 19_999), (True, 8 * 12_500, 0, 19_996)]
