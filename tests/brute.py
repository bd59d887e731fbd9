"""Brute-force, one-snapshot-at-a-time bronze load rule, for checking the set-based one."""

from __future__ import annotations

from collections import defaultdict

from compare import duck

ITEMS_SQL = """
WITH docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL)
SELECT playlist_id, snapshot_id, fetched_at, landed_at,
       (generate_subscripts(payload.tracks.items, 1) - 1)::INT AS pos,
       unnest(payload.tracks.items) AS item
FROM docs
"""

READY_SQL = """
WITH f AS (SELECT track_id, arg_max(payload[1], fetched_at) AS e FROM audio_features GROUP BY track_id),
a AS (SELECT track_id, arg_max(payload.track, fetched_at) AS t FROM audio_analysis GROUP BY track_id)
SELECT f.track_id FROM f JOIN a USING (track_id) WHERE f.e.id = f.track_id AND a.t IS NOT NULL
"""


def key_of(artists, title):
    lead = artists[0] if artists else None
    if lead is None and title is None:
        return None
    return " ".join(x for x in (lead, title) if x is not None)


def snapshot_items(root: str):
    """{snapshot_id: (playlist_id, fetched_at, landed_at, [items by pos])} over distinct documents."""
    con = duck(root)
    snaps: dict = {}
    for pid, sid, fetched, landed, pos, item in con.sql(ITEMS_SQL).fetchall():
        entry = snaps.setdefault(sid, (pid, fetched, landed, []))
        track = (item or {}).get("track")
        if track is None or track.get("id") is None:
            continue
        artists = track.get("artists") or []
        entry[3].append({
            "pos": pos, "track_id": track["id"],
            "artist_name": [a["name"] for a in artists],
            "artist_id": [a["id"] for a in artists],
            "track_name": track.get("name"), "popularity": track.get("popularity"),
            "album_id": (track.get("album") or {}).get("id"),
        })
    ready = {r[0] for r in con.sql(READY_SQL).fetchall()}
    return snaps, ready


def apply_in_order(snaps: dict, ready: set, order: list[str]):
    """Apply snapshots in the given order; returns {(playlist_id, track_id): item}."""
    bronze: dict = {}
    keys = defaultdict(set)
    for sid in order:
        pid, _, _, items = snaps[sid]
        seen = set()
        added = []
        for it in sorted(items, key=lambda r: r["pos"]):
            t = it["track_id"]
            if t in seen:
                continue
            seen.add(t)
            if t not in ready or (pid, t) in bronze:
                continue
            k = key_of(it["artist_name"], it["track_name"])
            if k is not None and k in keys[pid]:
                continue
            added.append(it)
        for it in added:
            bronze[(pid, it["track_id"])] = it
            k = key_of(it["artist_name"], it["track_name"])
            if k is not None:
                keys[pid].add(k)
    return bronze


def fetch_order(snaps: dict, sids=None) -> list[str]:
    sids = snaps.keys() if sids is None else sids
    return sorted(sids, key=lambda s: (snaps[s][1], s))
