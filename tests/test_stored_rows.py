"""Jobs over stored bronze, row for row, with bronze itself at hand as a table."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

import brute
from compare import assert_same, data_dir, duck
from tracklake.plans import accounts, bronze, control, documents, history, layers, lookups, profiles
from tracklake.plans.context import Lake
from tracklake.streaming import requests as streams

PLAYLISTS_SQL = """
SELECT playlist_id, snapshot_id, fetched_at, landed_at, payload.name AS playlist_name,
       [{'added_at': i.added_at, 'track': CASE WHEN i.track IS NOT NULL THEN
            {'id': i.track.id, 'name': i.track.name, 'popularity': i.track.popularity,
             'album': CASE WHEN i.track.album IS NOT NULL THEN {'id': i.track.album.id} END,
             'artists': i.track.artists} END} for i in payload.tracks.items] AS items
FROM playlist_snapshots
"""
MOST_FETCHED_SQL = """
SELECT * FROM bronze WHERE playlist_id = (
    SELECT playlist_id FROM playlist_snapshots GROUP BY playlist_id
    ORDER BY count(DISTINCT snapshot_id) DESC, playlist_id LIMIT 1)
"""
SILVER_SQL = """
SELECT * EXCLUDE (codestring, rhythm_version, synchstring, synch_version, analysis_channels, echoprint_version, sample_md5,
                  rhythmstring, window_seconds, code_version, analysis_sample_rate, type, echoprintstring, offset_seconds, id)
FROM bronze
"""
EXPLODED_SQL = """
SELECT playlist_id, track_id, (generate_subscripts(artist_id, 1) - 1)::INT AS artist_pos,
       unnest(artist_id) AS artist_id, unnest(artist_name) AS artist_name
FROM bronze
"""
PLAYLIST_PROFILE_SQL = """
SELECT playlist_id, count(*) AS n_tracks, avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
       avg(valence) AS avg_valence, avg(tempo) AS avg_tempo, avg(loudness) AS avg_loudness
FROM bronze GROUP BY playlist_id
"""
ARTIST_PROFILE_SQL = """
SELECT artist_id, count(*) AS n_tracks, avg(energy) AS avg_energy, avg(valence) AS avg_valence, avg(tempo) AS avg_tempo
FROM (SELECT DISTINCT track_id, energy, valence, tempo, unnest(artist_id) AS artist_id FROM bronze)
WHERE artist_id IS NOT NULL GROUP BY artist_id
"""
DECADES_SQL = f"""
SELECT playlist_id, (release_year - release_year % 10)::INT AS decade, count(*) AS n_tracks
FROM bronze LEFT JOIN ({profiles.ALBUMS_SQL}) a USING (album_id) GROUP BY ALL
"""
ROUTES_SQL = f"""
SELECT request_id, playlist_id,
       CASE WHEN playlist_id IN (SELECT playlist_id FROM bronze) THEN 'incremental' ELSE 'first' END AS route
FROM ({control.PUBLISHED_REQUESTS_SQL})
"""
VISIBLE_SQL = f"""
SELECT attempt_id, r.playlist_name FROM login_attempts a, ({control.REGISTRY_SQL}) r
WHERE EXISTS (SELECT 1 FROM signups s WHERE s.username = a.username AND s.password = a.password)
"""
CASES = [
    (documents.scan_playlists, PLAYLISTS_SQL),
    (bronze.stored_playlists, "SELECT DISTINCT playlist_id FROM bronze"),
    (bronze.scan_layer, MOST_FETCHED_SQL),
    (layers.refresh_silver, SILVER_SQL),
    (layers.join_artist_ids, "SELECT playlist_id, track_id, array_to_string(artist_id, ',') AS artist_ids FROM bronze"),
    (layers.explode_artists, EXPLODED_SQL),
    (layers.zip_artists, "SELECT playlist_id, unnest(artist_id) AS id, unnest(artist_name) AS artist_name FROM bronze"),
    (layers.project_credits, "SELECT playlist_id, track_id, artist_name, artist_id AS artist_true_ids_array FROM bronze"),
    (layers.scan_albums, "SELECT album_id, fetched_at, payload FROM albums WHERE album_id IN (SELECT album_id FROM bronze)"),
    (layers.build_dim_artists, "SELECT DISTINCT playlist_id, unnest(artist_id) AS id, unnest(artist_name) AS artist_name FROM bronze"),
    (profiles.playlist_audio_profile, PLAYLIST_PROFILE_SQL),
    (profiles.artist_audio_profile, ARTIST_PROFILE_SQL),
    (profiles.album_decade_mix, DECADES_SQL),
    (history.approx_track_reach, f"SELECT artist_id, n_playlists::DOUBLE AS n_playlists_est FROM ({history.ARTIST_REACH_SQL})"),
    (control.route_requests, ROUTES_SQL),
    (control.request_latency_report, control.REQUEST_LATENCY_SQL),
    (lookups.plan_lookups, lookups.PLANNED_LOOKUPS_SQL),
    (control.requested_and_stored, f"SELECT DISTINCT playlist_id FROM ({ROUTES_SQL}) WHERE route = 'incremental'"),
    (accounts.visible_playlists, VISIBLE_SQL),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The landed tables and, as ``bronze``, what replaying them stores."""
    root, path = data_dir("odd"), str(tmp_path_factory.mktemp("stored") / "bronze")
    bronze.replay_snapshot_history(spark, root).write.parquet(path)
    con = duck(root)
    con.execute(f"CREATE VIEW bronze AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return root, con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_over_stored_rows(spark, stored, job, sql):
    root, con = stored
    assert assert_same(job(spark, root), sql, root, con) > 0


def test_tempo_quantiles_are_near_their_ranks(spark, stored):
    root, con = stored
    tempos = dict(con.sql("SELECT playlist_id, list(tempo ORDER BY tempo) FROM bronze WHERE tempo IS NOT NULL GROUP BY 1").fetchall())
    rows = profiles.approx_tempo_quantiles(spark, root).collect()
    assert {r.playlist_id: r.n for r in rows} == {p: len(t) for p, t in tempos.items()}
    for r in rows:
        t = tempos[r.playlist_id]
        for value, q in ((r.median_tempo, 0.5), (r.p90_tempo, 0.9)):
            slack, rank = max(1, len(t) // 100), math.ceil(q * len(t))
            assert any(v == value and abs(i - rank) <= slack for i, v in enumerate(t, 1))


def test_new_items_and_rereleases(spark):
    root = data_dir("odd")
    snaps, ready = brute.snapshot_items(root)
    order = brute.fetch_order(snaps)
    latest = {snaps[s][0]: s for s in order}
    before = brute.apply_in_order(snaps, ready, [s for s in order if latest[snaps[s][0]] != s])
    keys = {(p, brute.key_of(i["artist_name"], i["track_name"])) for (p, _), i in before.items()}
    new = {(s, i["pos"]): (p, brute.key_of(i["artist_name"], i["track_name"]))
           for p, s in latest.items() for i in snaps[s][3] if (p, i["track_id"]) not in before}
    at = lambda df: sorted((r.snapshot_id, r.pos) for r in df.collect())
    assert at(bronze.keep_new_tracks(spark, root)) == sorted(new)
    assert at(bronze.drop_rereleases(spark, root)) == sorted(k for k, key in new.items() if key[1] is None or key not in keys)


def _requested(root):
    """What applying the requested snapshots one at a time stores."""
    snaps, ready = brute.snapshot_items(root)
    order = duck(root).sql(f"""SELECT s.snapshot_id FROM ({control.RESOLVED_SNAPSHOTS_SQL}) s JOIN run_requests r USING (request_id)
                               WHERE s.snapshot_id IS NOT NULL ORDER BY r.requested_at, request_id""").fetchall()
    return {k: i["popularity"] for k, i in brute.apply_in_order(snaps, ready, [s for s, in order]).items()}


def test_requests_in_any_batches_give_the_same_bronze(spark, tmp_path):
    root = data_dir("odd")
    table = pq.read_table(f"{root}/run_requests.parquet")
    (tmp_path / "landed").mkdir()
    for part in range(4):  # by row order, so later files hold earlier requests too
        pq.write_table(table.take([i for i in range(len(table)) if i % 4 == part]), tmp_path / "landed" / f"{part}.parquet")
    lake = Lake(spark, root, "requests_in_parts")
    streams.run_request_stream(lake, lake.path("bronze"), lake.path("_progress"), str(tmp_path / "landed"), max_files=1)
    rows = streams.requested_bronze(spark, lake.path("bronze")).select("playlist_id", "track_id", "popularity").collect()
    want = _requested(root)
    assert len(rows) == len(want) and {(r[0], r[1]): r[2] for r in rows} == want


def test_processed_requests_export_what_they_load(spark):
    root = data_dir("odd")
    rows = streams.process_run_requests(spark, root).select("playlist_id", "track_id", "popularity").collect()
    want = _requested(root)
    assert len(rows) == len(want) and {(r[0], r[1]): r[2] for r in rows} == want
