"""A lake that successive runs share, and runs started by published requests."""

from __future__ import annotations

import datetime
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from compare import data_dir, duck
from tracklake import schemas, sinks
from tracklake.operators import model
from tracklake.operators.running import running_total
from tracklake.plans import control, stored
from tracklake.plans.context import Lake
from tracklake.sources import read_layer
from tracklake.streaming import requests


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_runs_equal_one_snapshot_at_a_time(spark, scale):
    root = data_dir(scale)
    snaps, ready = brute.snapshot_items(root)
    order = sorted(snaps, key=lambda s: (snaps[s][2], s))
    month = lambda s: snaps[s][2].astimezone(datetime.timezone.utc).date().replace(day=1)
    want, before = [], Counter()
    for m in sorted({month(s) for s in order}):
        held = brute.apply_in_order(snaps, ready, [s for s in order if month(s) <= m])
        after, artists = Counter(p for p, _ in held), Counter()
        for p, *_ in {(p, a, n) for (p, _), i in held.items() for a, n in zip(i["artist_id"], i["artist_name"])}:
            artists[p] += 1
        landed = Counter(snaps[s][0] for s in order if month(s) == m)
        want += [(m, p, n, after[p] - before[p], after[p], artists[p]) for p, n in landed.items()]
        before = after
    got = stored.update_stored_lake(spark, root)
    assert got.columns == ["month", "playlist_id", "n_snapshots", "n_added", "n_bronze", "n_artists"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_runs_add_nothing_and_the_export_holds_every_row(spark, tmp_path):
    lake = Lake(spark, data_dir("sf0.01"), out_dir=str(tmp_path / "lake"))
    months = stored.months_with_arrivals(lake)
    first = stored.update_lake(lake, months[0], months[1])
    assert first.agg(F.sum("n_added")).first()[0] > 0
    again = stored.update_lake(lake, months[0], months[1])
    assert again.agg(F.sum("n_added")).first()[0] == 0
    assert sorted(map(tuple, again.drop("n_added").collect())) == sorted(map(tuple, first.drop("n_added").collect()))

    fact = read_layer(spark, lake.path("fact_data"), schemas.FACT_SCHEMA)
    flat = model.flat_export(fact)
    types = ", ".join(f"{n} {t}" for n, t in flat.dtypes)
    export = spark.read.schema(types).option("nullValue", "\0").csv(lake.path("export"))
    assert export.count() == read_layer(spark, lake.path("bronze"), schemas.BRONZE_SCHEMA).count()
    assert export.exceptAll(flat).count() == 0
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        sinks.create_layer(fact, lake.path("bronze"), lake.buckets)


def _run_log(root):
    """Each accepted request with what it did, applying them one at a time."""
    snaps, ready = brute.snapshot_items(root)
    rows = duck(root).sql(f"""SELECT s.request_id, s.playlist_id, s.snapshot_id FROM ({control.RESOLVED_SNAPSHOTS_SQL}) s
                              JOIN run_requests r USING (request_id) ORDER BY r.requested_at, s.request_id""").fetchall()
    out, applied = [], {}
    for request, playlist, snapshot in rows:
        done = applied.setdefault(playlist, [])
        before = len(brute.apply_in_order(snaps, ready, done))
        done += [snapshot] if snapshot else []
        after = len(brute.apply_in_order(snaps, ready, done))
        out.append((request, playlist, snapshot, "incremental" if before else "first", after - before, after))
    return sorted(out)


@pytest.mark.parametrize("scale, max_files", [("sf0.01", None), ("odd", 12)])
def test_published_requests_start_runs_and_are_logged(spark, scale, max_files):
    root = data_dir(scale)
    got = requests.request_run_log(spark, root, max_files)
    assert got.columns == ["request_id", "playlist_id", "snapshot_id", "route", "n_added", "n_stored"]
    assert sorted(map(tuple, got.collect())) == _run_log(root)


def test_batches_without_accepted_requests_change_nothing(spark, tmp_path):
    """The first file holds made-up names only, which are all rejected."""
    root = data_dir("sf0.01")
    table = pq.read_table(f"{root}/run_requests.parquet")
    (tmp_path / "landed").mkdir()
    unknown = table.slice(0, 2).set_column(table.schema.get_field_index("playlist_name"), "playlist_name", [["no such list", None]])
    pq.write_table(unknown, tmp_path / "landed" / "0.parquet")
    lake = Lake(spark, root, "rejected_requests")
    run = lambda: requests.run_request_stream(lake, lake.path("bronze"), lake.path("_progress"), str(tmp_path / "landed"), max_files=1)
    run()
    assert requests.requested_bronze(spark, lake.path("bronze")).count() == 0
    pq.write_table(table, tmp_path / "landed" / "1.parquet")
    run()
    want = {k for k in _stored_keys(root)}
    assert {tuple(r) for r in requests.requested_bronze(spark, lake.path("bronze")).select("playlist_id", "track_id").collect()} == want


def _stored_keys(root):
    snaps, ready = brute.snapshot_items(root)
    return brute.apply_in_order(snaps, ready, [s for s in _applied(root)])


def _applied(root):
    rows = duck(root).sql(f"""SELECT s.snapshot_id FROM ({control.RESOLVED_SNAPSHOTS_SQL}) s JOIN run_requests r USING (request_id)
                              WHERE s.snapshot_id IS NOT NULL ORDER BY r.requested_at, s.request_id""").fetchall()
    return [s for s, in rows]


def test_running_totals_carry_over_buckets(spark):
    at = lambda h: datetime.datetime(2026, 3, 1) + datetime.timedelta(hours=h)
    rows = [("a", at(h), h, h % 5) for h in range(0, 200, 7)] + [("a", at(7), -1, 3), ("b", at(1), 0, 9)]
    got = running_total(spark.createDataFrame(rows, "k string, t timestamp, id long, n long"), ["k"], "t", "id", "n", "total")
    for r in got.collect():
        assert r["total"] == sum(n for k, t, i, n in rows if k == r["k"] and (t, i) <= (r["t"], r["id"]))


def _contents(lake):
    """All rows of every layer and the export."""
    tables = {"bronze": schemas.BRONZE_SCHEMA, **stored.DERIVED}
    read = {n: read_layer(lake.spark, lake.path(n), s) for n, s in tables.items()} | {"export": stored.read_export(lake, "export")}
    return {n: Counter(map(str, df.collect())) for n, df in read.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_an_undone_run_leaves_no_trace_and_can_run_again(spark, scale, tmp_path):
    lake = Lake(spark, data_dir(scale), out_dir=str(tmp_path / "lake"))
    months = stored.months_with_arrivals(lake)
    run = lambda m: stored.update_lake(lake, m, stored.next_month(m), undoable=True)
    first = {r["playlist_id"]: r["n_added"] for r in run(months[0]).collect()}
    before = _contents(lake)
    added = {r["playlist_id"]: r["n_added"] for r in run(months[1]).collect()}
    after = _contents(lake)
    run(months[1])
    undone = stored.undo_run(lake).collect()
    assert {r["playlist_id"]: r["n_removed"] for r in undone if r["n_removed"]} == {p: n for p, n in added.items() if n} != {}
    assert {r["playlist_id"]: r["n_bronze"] for r in undone if r["n_bronze"]} == {p: n for p, n in first.items() if n}
    assert _contents(lake) == before != after
    run(months[1])
    assert _contents(lake) == after


def test_undoing_the_only_run_leaves_no_rows(spark, tmp_path):
    lake = Lake(spark, data_dir("odd"), out_dir=str(tmp_path / "lake"))
    with pytest.raises(ValueError, match="no run to undo"):
        stored.undo_run(lake)
    month = stored.months_with_arrivals(lake)[0]
    added = stored.update_lake(lake, month, stored.next_month(month), undoable=True).where("n_added > 0").count()
    assert sum(r["n_removed"] > 0 and r["n_bronze"] == r["n_artists"] == 0 for r in stored.undo_run(lake).collect()) == added > 0
    assert not any(_contents(lake).values())
