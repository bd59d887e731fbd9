"""Jobs that choose documents by their ids leave whole documents where they are."""

from __future__ import annotations

import datetime as dt

import pytest

from tracklake import schemas, sinks
from tracklake.operators import flatten as fl

DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("how, want", [("left_semi", ["s2"]), ("left_anti", ["s1", "s3"])])
def test_documents_are_picked_without_a_shuffle(spark, monkeypatch, how, want):
    docs = spark.createDataFrame([("p", f"s{i}", DAY, DAY, ("name",)) for i in (1, 2, 3)], schemas.SNAPSHOT_HEADERS)
    chosen = spark.createDataFrame([("p", "s2"), ("q", "s1")], "playlist_id string, snapshot_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = fl.pick_documents(docs, chosen, how)
        assert sorted(r.snapshot_id for r in picked.collect()) == want
        assert "hashpartitioning" not in picked._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(fl, "MOST_SENT", 0)
        assert sorted(r.snapshot_id for r in fl.pick_documents(docs, chosen, how).collect()) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_request_files_are_written_by_several_tasks(spark, tmp_path):
    requests = spark.range(40).withColumnRenamed("id", "request_id").coalesce(1)
    sinks.write_run_requests(requests, str(tmp_path / "requests"), per_file=1)
    names = [f.name for f in (tmp_path / "requests").glob("part-*")]
    assert len(names) == 40 and len({n.split("-")[1] for n in names}) > 1
    assert spark.read.schema("request_id long").json(str(tmp_path / "requests")).distinct().count() == 40
