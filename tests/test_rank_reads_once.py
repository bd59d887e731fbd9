"""Ranking reads its memberships once, however many passes it takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracklake.operators.graph import pagerank_by_membership


def test_memberships_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(v):
        read.add(1)
        return v

    pairs = [("g1", "a"), ("g1", "b"), ("g2", "b"), ("g2", "c"), ("g3", "d")]
    members = spark.createDataFrame(pairs, "group string, v string").select("group", seen.asNondeterministic()("v").alias("v"))
    ranks = {r.v: r["rank"] for r in pagerank_by_membership(members).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-3 and ranks["b"] > ranks["a"] > ranks["d"]
    assert read.value == len(pairs)
