"""Stays of tracks, trendsetters, name suggestions, log-ins of requests and the reporting table."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import brute
from compare import assert_same, data_dir, duck
from tracklake.operators.accounts import latest_log_ins
from tracklake.operators.listings import leads_and_lags, listing_periods
from tracklake.operators.names import closest_names
from tracklake.plans import accounts, control, documents, layers, listings, profiles, reporting


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (listings.track_listing_periods, listings.LISTING_PERIODS_SQL),
    (listings.trendsetting_playlists, listings.TRENDSETTERS_SQL),
    (accounts.authorize_run_requests, accounts.AUTHORIZED_REQUESTS_SQL),
])
def test_job_equals_statement(spark, scale, job, sql):
    root = data_dir(scale)
    assert assert_same(job(spark, root), sql, root) > 0


def _at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def test_a_track_that_returns_has_two_stays(spark):
    snaps = [("p", s, _at(h)) for s, h in [("a", 0), ("b", 5), ("c", 5), ("d", 70), ("e", 71)]] + [("q", "z", _at(1))]
    listed = [("a", "t", 3), ("b", "t", 1), ("d", "t", 2), ("e", "t", 7), ("c", "u", 0), ("z", "t", 4)]
    got = listing_periods(spark.createDataFrame(snaps, "playlist_id string, snapshot_id string, fetched_at timestamp"),
                          spark.createDataFrame(listed, "snapshot_id string, track_id string, pos int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("p", "t", 1, _at(0), _at(5), 2, 3, 1, 1), ("p", "t", 2, _at(70), None, 2, 2, 2, 7),
        ("p", "u", 1, _at(5), _at(70), 1, 0, 0, 0), ("q", "t", 1, _at(1), None, 1, 4, 4, 4)], key=str)


def test_leads_and_lags_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [(p, t, _at(rng.randrange(60))) for p in "abcdefgh" for t in range(12) if t == 0 or rng.random() < 0.4] + [("lone", 99, _at(0))]
    want = {}
    for p in {p for p, *_ in rows}:
        mine = {t: at for q, t, at in rows if q == p}
        others = [(mine[t], at) for q, t, at in rows if q != p and t in mine]
        leads, lags = sum(a < b for a, b in others), sum(a > b for a, b in others)
        want[p] = (len(mine), leads, lags, leads / (leads + lags) if leads + lags else None)
    got = leads_and_lags(spark.createDataFrame(rows, "playlist_id string, track_id long, taken_at timestamp")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert sum(r["n_leads"] for r in got) == sum(r["n_lags"] for r in got) > 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _suggestions(wanted, known):
    plain = lambda n: n.replace("'", "").replace(" ", "").lower()
    out = set()
    for w in wanted:
        near = {k: _edits(plain(w), plain(k)) for k in known}
        least = min(near.values(), default=99)
        out |= {(w, k, d) for k, d in near.items() if d == least <= 3}
    return out


def test_suggested_names_equal_comparing_all(spark):
    rng = random.Random(2)
    known = {"".join(rng.choice("abcé🎵 '") for _ in range(rng.randrange(14))) for _ in range(150)} | {"", "A", "Rock Hits", "rockhits", "TODAY'S TOP HITS"}
    wanted = {"".join(rng.choice("abcé🎵") for _ in range(rng.randrange(16))) for _ in range(80)} | {"", "''", "rok hit", "todaystophitz!", "x" * 40}
    table = lambda names: spark.createDataFrame([(n,) for n in [*sorted(names), None]], "name string")
    got = closest_names(table(wanted), table(known)).collect()
    assert {tuple(r) for r in got} == _suggestions(wanted, known) and len(got) == len({tuple(r) for r in got})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unknown_requests_get_suggestions(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    known = {n for n, in con.sql(control.PLAYLIST_NAMES_SQL).fetchall() if n is not None}
    asked = dict(con.sql(f"""SELECT playlist_name, count(*) FROM run_requests WHERE playlist_name IN
                             (SELECT playlist_name FROM ({control.VALIDATED_NAMES_SQL}) WHERE status = 'unknown') GROUP BY 1""").fetchall())
    got = control.suggest_playlist_names(spark, root)
    assert got.columns == ["requested_name", "suggestion", "distance", "n_requests"]
    assert sorted(map(tuple, got.collect())) == sorted((w, k, d, asked[w]) for w, k, d in _suggestions(asked, known))


def test_only_log_ins_up_to_the_request_count(spark):
    """Made-up users and attempts."""
    attempts = [(1, "ann", _at(1), True), (2, "ann", _at(3), True), (3, "ann", _at(3), True), (4, "ann", _at(4), False), (5, "Ann", _at(0), True)]
    requests = [(n, "ann", _at(h)) for n, h in enumerate([0, 1, 2, 3, 50])] + [(9, "bob", _at(9))]
    got = latest_log_ins(spark.createDataFrame(requests, "request_id long, username string, requested_at timestamp"),
                         spark.createDataFrame(attempts, "attempt_id long, username string, attempted_at timestamp, accepted boolean"))
    assert {r["request_id"]: r["attempt_id"] for r in got.collect()} == {0: None, 1: 1, 2: 1, 3: 3, 4: 3, 9: None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reporting_table_names_every_fact_row(spark, scale):
    root = data_dir(scale)
    snaps, ready = brute.snapshot_items(root)
    held = brute.apply_in_order(snaps, ready, brute.fetch_order(snaps))
    names = {r["playlist_id"]: r["playlist_name"] for r in documents.current_snapshots(spark, root).collect()}
    albums = {r["album_id"]: (r["album_name"], r["release_year"], r["label"]) for r in profiles.parse_albums(spark, root).collect()}
    values = ("popularity", "danceability", "energy", "valence", "tempo", "duration")
    facts = {(r["playlist_id"], r["track_id"]): tuple(r[v] for v in values) for r in layers.build_fact_table(spark, root).collect()}
    want = {(p, t, names[p], i["track_name"], ",".join(a for a in i["artist_name"] if a is not None),
             *albums.get(i["album_id"], (None,) * 3), *facts[p, t]) for (p, t), i in held.items()}
    rows = reporting.build_reporting_table(spark, root).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
