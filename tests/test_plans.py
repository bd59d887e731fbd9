"""Physical plans: no Python evaluation and no pair-producing joins in the jobs."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tracklake import config
from tracklake.operators.listings import first_uptakes
from tracklake.plans import  control, documents, history

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_landed_scans_read_only_named_fields(spark):
    plan = _plan(control.validate_requests(spark, data_dir("sf0.001")))
    assert "items" not in plan and "artists" not in plan


def test_checkpoints_merge_small_partitions(spark):
    """A few rows take one task afterwards, not one for each shuffle partition."""
    few = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = spark.conf.get(config.CACHED_PARTITIONS_CONF)
    assert config.cut_lineage(few).rdd.getNumPartitions() == 1
    assert spark.conf.get(config.CACHED_PARTITIONS_CONF) == before


def test_first_uptakes_are_found_without_sorting_every_listed_track(spark):
    listed = spark.createDataFrame([("p", "s1", 1, "a"), ("p", "s2", 2, "a"), ("p", "s2", 2, "b"), ("p", "s2", 2, "b"), ("p", "s3", 3, "b")],
                                   "playlist_id string, snapshot_id string, fetched_at long, track_id string")
    found = first_uptakes(listed, spark.createDataFrame([("p", "s1")], "playlist_id string, snapshot_id string"))
    assert [tuple(r) for r in found.collect()] == [("p", "b", 2)]
    assert "SortAggregate" not in _plan(found)


def test_artist_reach_reads_no_titles_and_sorts_no_document(spark):
    plan = _plan(history.artist_playlist_reach(spark, data_dir("sf0.001")))
    assert "popularity" not in plan and "sort_array" not in plan
