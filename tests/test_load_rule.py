"""The load rule on built documents that exercise every way claims interact."""

from __future__ import annotations

import datetime as dt

from tracklake import schemas
from tracklake.operators import flatten as fl
from tracklake.operators import ingest as ing

T0 = dt.datetime(2026, 3, 1)


def _track(tid, artist, title):
    artists = [] if artist is None else [(f"id-{artist}", artist)]
    return (None, (tid, title, 50, (f"al-{tid}",), artists))


def _doc(pid, sid, day, tracks):
    return (pid, sid, T0 + dt.timedelta(days=day), T0 + dt.timedelta(days=day, hours=1),
            (f"name {pid}", ([_track(*t) for t in tracks],)))


# Made-up playlists: a renamed track, a re-release, ties within one
# document, null keys, a repeated id and a track without audio.
DOCS = [
    _doc("P", "s1", 1, [("t1", "A", "x"), ("t2", "B", "y"), ("t9", None, None), ("t2", "B", "other")]),
    _doc("P", "s2", 2, [("t1", "A", "z"), ("t3", "A", "x"), ("t4", "C", "w"), ("t10", None, None)]),
    _doc("P", "s3", 3, [("t5", "A", "z")]),
    _doc("P", "s4", 4, [("t6", "D", "q"), ("t7", "D", "q")]),
    _doc("P", "s5", 5, [("t8", "D", "q"), ("t11", "C", "w")]),
    _doc("Q", "q1", 1, [("t3", "A", "x"), ("t1", "A", "z")]),
    _doc("Q", "q1", 1, [("t3", "A", "x"), ("t1", "A", "z")]),
]
READY = ["t1", "t2", "t3", "t5", "t6", "t7", "t8", "t9", "t10", "t11"]


def _key(artist, title):
    parts = [p for p in (artist, title) if p is not None]
    return " ".join(parts) if parts else None


def _sequential():
    stored, keys = {}, {}
    for pid, sid, *_ in sorted({(d[0], d[1], d[2]) for d in DOCS}, key=lambda d: (d[2], d[1])):
        doc = next(d for d in DOCS if d[1] == sid)
        seen, added = set(), []
        for _, (tid, title, _, _, artists) in doc[4][1][0]:
            if tid in seen:
                continue
            seen.add(tid)
            k = _key(artists[0][1] if artists else None, title)
            if tid not in READY or (pid, tid) in stored or (k is not None and k in keys.get(pid, set())):
                continue
            added.append((tid, k))
        for tid, k in added:
            stored[(pid, tid)] = sid
            if k is not None:
                keys.setdefault(pid, set()).add(k)
    return stored


def test_claims_resolve_like_sequential_application(spark):
    docs = spark.createDataFrame(DOCS, schemas.PLAYLIST_DOCUMENTS)
    ready = spark.createDataFrame([(t,) for t in READY], "track_id string")
    items = fl.flatten_items(docs, keep=("fetched_at",))
    chosen = ing.choose(items, ready)
    got = {(r.playlist_id, r.track_id): r.row.snapshot_id for r in chosen.collect()}
    want = _sequential()
    assert got == want
    assert want[("P", "t5")] == "s3" and ("P", "t3") not in want and ("P", "t11") in want


def test_whole_documents_store_the_same_items_without_shuffling_them(spark, monkeypatch):
    """Also with one list of ids for each turn, and with two documents of one time, where the id decides."""
    ready = spark.createDataFrame([(t,) for t in READY], "track_id string")
    tied = [(*d[:2], DOCS[3][2], *d[3:]) if d[1] == "s5" else d for d in DOCS]
    monkeypatch.setattr(fl, "MOST_SENT", 2)
    rows = lambda chosen: sorted(map(str, chosen.select("playlist_id", "track_id", "key", "seq.fetched_at", "row").collect()))
    for given in (DOCS, tied):
        docs = spark.createDataFrame(given, schemas.PLAYLIST_DOCUMENTS)
        assert rows(ing.choose_from(docs, ready)) == rows(ing.choose(fl.flatten_items(docs, keep=("fetched_at",)), ready))
    found = ing.choose_from(spark.createDataFrame(DOCS, schemas.PLAYLIST_DOCUMENTS), ready)
    assert {(r.playlist_id, r.track_id): r.row.snapshot_id for r in found.collect()} == _sequential()


def test_only_playlists_with_documents_of_one_time_are_shuffled_whole(spark, monkeypatch):
    seen, choose = [], ing.choose
    monkeypatch.setattr(ing, "choose", lambda items, *more: seen.extend(r[0] for r in items.select("playlist_id").distinct().collect()) or choose(items, *more))
    ready = spark.createDataFrame([(t,) for t in READY], "track_id string")
    tied = [(*d[:2], DOCS[3][2], *d[3:]) if d[1] == "s5" else d for d in DOCS]
    ing.choose_from(spark.createDataFrame(tied, schemas.PLAYLIST_DOCUMENTS), ready).count()
    assert seen == ["P"]


def test_documents_are_sorted_only_for_tracks_under_several_keys(spark, monkeypatch):
    seen, listed = [], fl.listed_keys
    monkeypatch.setattr(fl, "listed_keys", lambda *given: seen.append(1) or listed(*given))
    claims = lambda docs: {tuple(r) for r in ing.hashed_claims(spark.createDataFrame(docs, schemas.PLAYLIST_DOCUMENTS), "fetched_at").collect()}
    twice = [_doc("P", "s1", 1, [("t1", "A", "x"), ("t2", "B", "y"), ("t1", "A", "x")])]
    assert len(claims(twice)) == 2 and not seen
    # The second title of t1 stands below the first one.
    assert claims([_doc("P", "s1", 1, [("t1", "A", "x"), ("t2", "B", "y"), ("t1", "A", "z")])]) == claims(twice) and seen


def test_what_is_shuffled_of_each_item_is_short(spark, monkeypatch):
    """Times and hashes stand for ids and titles, however long those are."""
    seen, resolve = [], ing.resolve_claims
    monkeypatch.setattr(ing, "resolve_claims", lambda cl: seen.append(dict(cl.dtypes)) or resolve(cl))
    ready = spark.createDataFrame([(t,) for t in READY], "track_id string")
    ing.choose_from(spark.createDataFrame(DOCS, schemas.PLAYLIST_DOCUMENTS), ready).count()
    assert seen == [{"playlist_id": "string", "track_id": "bigint", "key": "bigint", "seq": "timestamp"}]


def test_a_track_listed_twice_has_the_key_of_its_first_place(spark):
    item = lambda id, name: (None, (id, name, 1, ("al",), [("a", "A")]))
    docs = spark.createDataFrame([("P", "s", DOCS[0][2], DOCS[0][3], ("n", ([item("t", "one"), item("u", "x"), item("t", "two"), item(None, "z")],)))],
                                 schemas.PLAYLIST_DOCUMENTS)
    assert sorted(tuple(r) for r in fl.listed_keys(docs).collect()) == [("P", "t", "A one"), ("P", "u", "A x")]
