"""Repairs and updates of stored layers, names over time and daily percentiles."""

from __future__ import annotations

import datetime

import pytest

import brute
from compare import assert_same, data_dir
from tracklake import schemas, sinks
from tracklake.operators.differences import differing_rows
from tracklake.plans import control, stored
from tracklake.plans.context import Lake
from tracklake.sources import read_layer

COLUMNS = ("artist_name", "track_name", "popularity", "artist_id", "album_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (control.playlist_name_history, control.NAME_HISTORY_SQL),
])
def test_job_equals_statement(spark, scale, job, sql):
    root = data_dir(scale)
    assert assert_same(job(spark, root), sql, root) > 0


def test_a_name_that_returns_starts_a_new_period(spark, tmp_path):
    at = lambda day: datetime.datetime(2026, 3, day)
    names = ["My List", "MyList", "mylist", None, "My' List", "MyList"]
    rows = [("p", str(i), at(i + 1), at(i + 1), (n,)) for i, n in enumerate(names)] + [("p", "x", at(9), at(9), None)]
    spark.createDataFrame(rows + rows[:2], schemas.SNAPSHOT_HEADERS).write.parquet(str(tmp_path / "playlist_snapshots.parquet"))
    got = sorted(map(tuple, control.playlist_name_history(spark, str(tmp_path)).collect()))
    assert got == [("p", 1, "MyList", at(1), at(3)), ("p", 2, "mylist", at(3), at(5)), ("p", 3, "MyList", at(5), None)]


def _in_both_orders(root):
    snaps, ready = brute.snapshot_items(root)
    landed = brute.apply_in_order(snaps, ready, sorted(snaps, key=lambda s: (snaps[s][2], s)))
    return landed, brute.apply_in_order(snaps, ready, brute.fetch_order(snaps))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_find_and_mend_what_late_documents_left_wrong(spark, scale):
    root = data_dir(scale)
    landed, right = _in_both_orders(root)
    want = []
    for key in sorted(landed.keys() | right.keys()):
        a, b = landed.get(key), right.get(key)
        kind = "missing" if a is None else "extra" if b is None else "changed" if any(a[c] != b[c] for c in COLUMNS) else None
        want += [(*key, kind, a and a["popularity"], b and b["popularity"])] if kind else []
    lake = Lake(spark, root, "repairs")
    stored.load_as_landed(lake)
    assert sorted(map(tuple, stored.repair_lake(lake).collect())) == want != []
    mended = read_layer(spark, lake.path("bronze"), schemas.BRONZE_SCHEMA)
    assert sorted(tuple(r) for r in mended.select("playlist_id", "track_id").collect()) == sorted(right)
    assert stored.repair_lake(lake).count() == 0


def test_differences_see_nulls_and_the_order_of_arrays(spark):
    columns = "k string, n long, a array<string>, t string"
    old = [("same", 1, [None, "x"], None), ("order", 1, ["a", "b"], ""), ("null", None, [], "t"), ("moved", 1, ["x", None], None), ("gone", 5, [], "")]
    new = [("same", 1, [None, "x"], None), ("order", 1, ["b", "a"], ""), ("null", 2, [], "t"), ("moved", 1, [None, "x"], None), ("new", None, [], "")]
    got = differing_rows(spark.createDataFrame(old, columns), spark.createDataFrame(new, columns), ["k"], "n")
    assert sorted(map(tuple, got.collect())) == [
        ("gone", "extra", 5, None), ("moved", "changed", 1, 1), ("new", "missing", None, None), ("null", "changed", None, 2), ("order", "changed", 1, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_popularity_of_the_fact_table_is_brought_up_to_date(spark, scale):
    root = data_dir(scale)
    snaps, ready = brute.snapshot_items(root)
    order = brute.fetch_order(snaps)
    newest, current = {}, {}
    for s in order:
        playlist, fetched, _, items = snaps[s]
        current[playlist] = {i["track_id"] for i in items}
        for i in sorted(items, key=lambda i: -i["pos"]):
            if i["popularity"] is not None:
                newest[i["track_id"]] = (i["popularity"], fetched.replace(tzinfo=None))
    want = {(p, t): (i["popularity"], *newest.get(t, (None, None)), t in current[p]) for (p, t), i in brute.apply_in_order(snaps, ready, order).items()}
    lake = Lake(spark, root, "popularity")
    rows = stored.update_fact_popularity(spark, root).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)

    frozen = [(p, t, v[0]) for (p, t), v in want.items()]
    fact = spark.createDataFrame([(p, t, n, *[None] * (len(schemas.FACT_COLUMNS) - 2)) for p, t, n in frozen], schemas.FACT_SCHEMA[:-1])
    sinks.create_layer(fact, lake.path("fact_data"), lake.buckets)
    for _ in range(2):
        stored.refresh_popularity(lake)
        held = read_layer(spark, lake.path("fact_data"), schemas.FACT_SCHEMA).select("playlist_id", "track_id", "popularity")
        assert {(p, t): n for p, t, n in held.collect()} == {k: v[1] for k, v in want.items()}
