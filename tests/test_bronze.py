"""The set-based bronze load rule against a one-snapshot-at-a-time replay."""

from __future__ import annotations

import pytest

import brute
from compare import data_dir
from tracklake.plans import bronze
from tracklake.plans.context import Lake

KEY_COLUMNS = ("playlist_id", "track_id", "artist_name", "track_name", "popularity",
               "artist_id", "album_id")


def _rows(df):
    return {(r.playlist_id, r.track_id): (list(r.artist_name), r.track_name, r.popularity,
                                          list(r.artist_id), r.album_id)
            for r in df.select(*KEY_COLUMNS).collect()}


def _want(bronze_items):
    return {k: (v["artist_name"], v["track_name"], v["popularity"], v["artist_id"], v["album_id"])
            for k, v in bronze_items.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    root = data_dir(request.param)
    snaps, ready = brute.snapshot_items(root)
    return root, snaps, ready


def test_replay_matches_sequential(spark, landed):
    root, snaps, ready = landed
    df = bronze.replay_snapshot_history(spark, root)
    got = _rows(df)
    assert df.count() == len(got), "one row per playlist and track"
    assert got == _want(brute.apply_in_order(snaps, ready, brute.fetch_order(snaps)))


def test_initial_and_incremental(spark, landed):
    root, snaps, ready = landed
    by_playlist: dict = {}
    for sid in brute.fetch_order(snaps):
        by_playlist.setdefault(snaps[sid][0], []).append(sid)
    first = brute.apply_in_order(snaps, ready, [s[0] for s in by_playlist.values()])
    assert _rows(bronze.initial_ingest(spark, root)) == _want(first)

    latest = {p: s[-1] for p, s in by_playlist.items()}
    earlier = [s for s in brute.fetch_order(snaps) if latest[snaps[s][0]] != s]
    before = brute.apply_in_order(snaps, ready, earlier)
    after = brute.apply_in_order(snaps, ready, earlier + list(latest.values()))
    appended = {k: v for k, v in after.items() if k not in before}
    assert _rows(bronze.incremental_ingest(spark, root)) == _want(appended)

    new_ids = {(p, it["track_id"]) for p, sid in latest.items() for it in snaps[sid][3]
               if (p, it["track_id"]) not in before}
    got = {(r.playlist_id, r.track_id) for r in bronze.new_track_ids(spark, root).collect()}
    assert got == new_ids
    counts = {r.playlist_id: r.n_new for r in bronze.count_new_tracks(spark, root).collect()}
    assert counts == {p: sum(1 for q, _ in new_ids if q == p) for p in latest}


def test_applying_the_latest_snapshots_again_adds_nothing(spark):
    from tracklake import schemas
    from tracklake.operators import ingest as ing

    lake = Lake(spark, data_dir("sf0.01"), "replay_twice")
    stored, items = bronze._before_latest(lake, stored=True)
    appended = ing.ingest(items, lake.audio, lake.ready, stored).checkpoint()
    assert appended.count() > 0
    after = stored.unionByName(appended.select(*schemas.BRONZE_COLUMNS))
    assert ing.ingest(items, lake.audio, lake.ready, after).count() == 0
