"""Jobs on small built inputs: graphs without links, equal vectors, odd JSON, late copies."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tracklake import sinks
from tracklake.operators.graph import connected_components, pagerank_by_membership
from tracklake.plans.models import lloyd
from tracklake.plans.profiles import parse_album_documents


def test_rank_without_links_is_even(spark):
    members = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "c")], "group long, v string")
    assert {r.v: round(r["rank"], 12) for r in pagerank_by_membership(members).collect()} == dict.fromkeys("abc", round(1 / 3, 12))


def test_components_of_long_chains_and_loners(spark):
    n = 200
    edges = [(i, i + 1) for i in range(n) if i != 120] + [(300, 250)]
    vertices = [(i,) for i in [*range(n + 1), 250, 300, 400]]
    both = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src long, dst long")
    got = dict(map(tuple, connected_components(spark.createDataFrame(vertices, "v long"), both).collect()))
    assert got == {i: 0 if i <= 120 else 121 for i in range(n + 1)} | {250: 250, 300: 250, 400: 400}


def test_clusters_settle_where_each_point_is_nearest(spark):
    points = np.random.default_rng(4).random((300, 2))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in points], "x double, y double")
    rows = lloyd(df, ["x", "y"], points[:4].copy()).toPandas()
    centers = rows.groupby("cluster")[["x", "y"]].mean().to_numpy()
    distance = np.sqrt(((rows[["x", "y"]].to_numpy()[:, None] - centers) ** 2).sum(-1))
    assert np.allclose(distance.min(1), rows.dist) and (distance.argmin(1) == rows.cluster).all()


def test_album_validity_is_that_of_json(spark):
    """Payloads made up to differ from the declared types or from JSON."""
    payloads = {'{"id":"a","total_tracks":"12"}': True, '{"id":"a","total_tracks":12.5}': True, '{"id":"a","genres":"pop"}': True,
                "{'id':'d'}": False, '{"id":"c"} trailing': False, '{"id":"c"},{"id":"d"}': False, '{"id":"c"': False, "": False,
                "5": True, "[1]": True, "null": True, '"x"': True}
    df = spark.createDataFrame([(p, None, p) for p in payloads], "album_id string, fetched_at timestamp, payload string")
    rows = {r.album_id: r for r in parse_album_documents(df).collect()}
    assert {p: r.valid for p, r in rows.items()} == payloads
    assert rows['{"id":"a","total_tracks":"12"}'].doc.total_tracks == 12


def test_request_files_keep_microseconds(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)
    sinks.write_run_requests(spark.createDataFrame([(1, at)], "request_id long, requested_at timestamp"), str(tmp_path / "requests"))
    back = spark.read.schema("request_id long, requested_at timestamp").json(str(tmp_path / "requests"))
    assert back.where(F.col("requested_at") == F.lit(at)).count() == 1
