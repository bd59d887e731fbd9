"""Custom operators on small hand-built rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from tracklake.functions import match_key, normalize_name, sha256_hex
from tracklake.operators.asof import as_of_max
from tracklake.operators.dominance import later_fetched_landed_before
from tracklake.operators.graph import connected_components, pagerank_by_membership, star_edges
from tracklake.operators.model import number_tracks
from tracklake.operators.setsim import jaccard_pairs

T0 = dt.datetime(2026, 3, 1)


def test_dominance_counts_match_pairs(spark):
    rng = random.Random(3)
    rows = []
    for p in ["hot", "a", "b"]:
        n = 60 if p == "hot" else 8
        for i in range(n):
            f = T0 + dt.timedelta(seconds=rng.randrange(0, 5000))
            lag = rng.choice([0, 1, 2, 30, 4000, 90000])
            rows.append((p, f"{p}{i}", f, f + dt.timedelta(seconds=lag, microseconds=rng.randrange(3))))
    rows.append(("b", "same-time", T0, T0))  # landed the instant it was fetched
    df = spark.createDataFrame(rows, "playlist_id string, snapshot_id string, fetched_at timestamp, landed_at timestamp")
    got = {r.snapshot_id: r.newer_landed_before for r in later_fetched_landed_before(df).collect()}
    want = {a[1]: sum(1 for b in rows if b[0] == a[0] and b[2] > a[2] and b[3] < a[3]) for a in rows}
    assert got == want


def test_jaccard_pairs_match_all_pairs(spark):
    rng = random.Random(5)
    sets = {f"p{i}": {f"t{rng.randrange(30)}" for _ in range(rng.randrange(1, 12))} for i in range(40)}
    sets["copy"] = set(sets["p1"])            # an exact copy
    sets["fork"] = set(sets["p2"]) | {"new"}  # a near copy
    rows = [(e, t) for e, ts in sets.items() for t in ts]
    df = spark.createDataFrame(rows, "e string, t string")
    got = {(r.a, r.b): (r.n_shared, r.jaccard) for r in jaccard_pairs(df, "e", "t", 0.5).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        j = shared / len(sets[a] | sets[b])
        if j >= 0.5:
            want[(a, b)] = (shared, j)
    assert got.keys() == want.keys()
    assert all(abs(got[k][1] - want[k][1]) < 1e-12 and got[k][0] == want[k][0] for k in want)


def test_as_of_takes_latest_event_at_or_before_probe(spark):
    events = spark.createDataFrame(
        [("p", T0, "s1", 1), ("p", T0 + dt.timedelta(hours=3), "s2", 2),
         ("p", T0 + dt.timedelta(hours=3), "s0", 3), ("q", T0, "s9", 9)],
        "k string, t timestamp, tie string, v int")
    probes = spark.createDataFrame(
        [(1, "p", T0 - dt.timedelta(seconds=1)), (2, "p", T0), (3, "p", T0 + dt.timedelta(hours=3)),
         (4, "p", T0 + dt.timedelta(days=3)), (5, "r", T0)],
        "id int, k string, pt timestamp")
    out = as_of_max(events, probes, ["k"], event_time="t", event_tie="tie",
                    event_value=F.struct("t", "tie"), probe_time="pt", out="o")
    got = {r.id: (r.o.tie if r.o else None) for r in out.collect()}
    assert got == {1: None, 2: "s1", 3: "s2", 4: "s2", 5: None}


def test_components_and_rank_on_small_graph(spark):
    lists = spark.createDataFrame(
        [(["a", "b"],), (["b", "c", "c"],), (["d"],), (["e", None, "f"],), ([],)],
        "ids array<string>")
    vertices = lists.select(F.explode("ids").alias("v")).where("v IS NOT NULL").distinct()
    comps = {r.v: r.component for r in connected_components(vertices, star_edges(lists, "ids")).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e"}

    members = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"),
                                     ("t3", "b"), ("t3", "c"), ("t4", "d")], "group string, v string")
    rank = {r.v: r.rank for r in pagerank_by_membership(members, tol=1e-12).collect()}
    assert abs(sum(rank.values()) - 1) < 1e-9
    # w(a,b)=1, w(b,c)=2: b holds the most rank, d has no links.
    n, d = 4, 0.85
    assert abs(rank["d"] - ((1 - d) / n + d * rank["d"] / n)) < 1e-9
    assert rank["b"] > rank["c"] > rank["a"]


def test_number_tracks_is_a_permutation(spark):
    rows = [("hot", f"t{i}") for i in range(500)] + [("small", "x"), ("small", "y")]
    df = spark.createDataFrame(rows, "playlist_id string, track_id string")
    got = number_tracks(df, salts=7).collect()
    for p, n in [("hot", 500), ("small", 2)]:
        assert sorted(r.row_num for r in got if r.playlist_id == p) == list(range(1, n + 1))


def test_column_functions(spark):
    # Made-up names and passwords for the test.
    df = spark.createDataFrame(
        [(["A B"], "C", "it's a  list\t"), (["A"], "B C", None), ([], None, "’x’"),
         (None, "solo", ""), ([None, "x"], None, "pw")],
        "artist_name array<string>, track_name string, s string")
    out = df.select(match_key().alias("k"), normalize_name("s").alias("n"),
                    sha256_hex("s").alias("h")).collect()
    assert [r.k for r in out] == ["A B C", "A B C", None, "solo", None]
    assert [r.n for r in out] == ["itsalist\t", None, "’x’", "", "pw"]
    assert out[3].h == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert out[1].h is None
