"""Tracks compared with all others, one by one."""

from __future__ import annotations

import numpy as np
import pytest

from tracklake.operators import neighbours, recommend
from tracklake.plans import similar


@pytest.mark.parametrize("leaf", [2048, 40])
def test_neighbours_are_the_nearest_tracks(spark, monkeypatch, leaf):
    """Points crowd in some places, and one value is shared by a third of all tracks."""
    monkeypatch.setattr(neighbours, "LEAF_POINTS", leaf)
    monkeypatch.setattr(neighbours, "PART_VISITORS", 100)
    rng = np.random.default_rng(8)
    values = np.concatenate([rng.random((400, 7)), 0.5 + rng.normal(0, 0.01, (200, 7)), np.repeat(rng.random((3, 7)), 4, 0), np.zeros((300, 7))]).round(4)
    names = [f"t{i:04}" for i in rng.permutation(len(values))]
    rows = [(n, *map(float, v)) for n, v in zip(names, values)] + [("none", *[None] * 7), ("nan", float("nan"), *[0.1] * 6)]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "track_id string, " + ", ".join(f"{c} double" for c in similar.SOUND)).repartition(5)
    got: dict[str, list] = {}
    for r in sorted(similar.similar_tracks(table).collect(), key=lambda r: (r.track_id, r["rank"])):
        got.setdefault(r.track_id, []).append((r["rank"], r.neighbour_id, r.dist))
    assert sorted(got) == sorted(names)
    at = dict(zip(names, values))
    for name, v in at.items():
        ranks, others, dist = zip(*got[name])
        assert ranks == tuple(range(1, 11)) and len(set(others)) == 10 and name not in others
        assert np.allclose(dist, [np.linalg.norm(at[o] - v) for o in others])
        assert np.allclose(dist, np.sort(np.linalg.norm(values - v, axis=1))[1:11])


def test_few_tracks_have_short_lists(spark):
    columns = "track_id string, " + ", ".join(f"{c} double" for c in similar.SOUND)
    some = lambda n: spark.createDataFrame([(str(i), float(i), *[0.0] * 6) for i in range(n)], columns)
    assert [similar.similar_tracks(some(n)).count() for n in (0, 1, 3)] == [0, 0, 6]


@pytest.mark.parametrize("popular, block", [(100, 4096), (6, 50), (0, 30)])
def test_recommendations_equal_the_full_product(spark, monkeypatch, popular, block):
    """One item is in nearly every set, and one set has nothing in common with others."""
    monkeypatch.setattr(recommend, "POPULAR_SETS", popular)
    monkeypatch.setattr(recommend, "BLOCK_ITEMS", block)
    monkeypatch.setattr(recommend, "BLOCK_SETS", block)
    rng = np.random.default_rng(6)
    held = rng.random((120, 150)) < np.minimum(1, 2 / np.arange(1, 151))
    held[:, 149], held[119] = False, False
    held[119, 149] = True
    rows = [(f"s{s}", f"i{i}") for s, i in zip(*np.nonzero(held))]
    counts = held.sum(0)
    together = held.T.astype(float) @ held / np.sqrt(np.maximum(np.outer(counts, counts), 1))
    scores = np.where(held, 0, held @ together)
    got: dict[str, list] = {}
    for r in sorted(recommend.recommend(spark.createDataFrame(rows, "s string, i string"), 10).collect(), key=lambda r: (r.s, r["rank"])):
        got.setdefault(r.s, []).append((r["rank"], r.i, r.score))
    for s in range(120):
        want = -np.sort(-scores[s][scores[s] > 1e-12])[:10]
        ranks, items, values = zip(*got.get(f"s{s}", [])) if f"s{s}" in got else ((), (), ())
        assert ranks == tuple(range(1, len(want) + 1)) and len(set(items)) == len(items)
        assert np.allclose(values, want) and np.allclose(values, [scores[s, int(i[1:])] for i in items])


def test_recommending_passes_items_and_not_pairs_on(spark, monkeypatch):
    """200 sets that share 30 items are 40,000 pairs; what tasks get is each item, twice for a part of the sets."""
    rows, real = spark.sparkContext.accumulator(0), recommend.best_items

    def counted(*sizes):
        def run(batches):
            def each():
                for batch in batches:
                    rows.add(batch.num_rows)
                    yield batch
            return real(*sizes)(each())
        return run

    monkeypatch.setattr(recommend, "best_items", counted)
    monkeypatch.setattr(recommend, "MOST_SUMS", 200 * 50)
    members = [(f"s{s}", f"i{i}") for s in range(200) for i in range(30) if i != s % 30]
    found = recommend.recommend(spark.createDataFrame(members, "s string, i string"), 10).collect()
    assert {(r.s, r["rank"], r.i) for r in found} == {(f"s{s}", 1, f"i{s % 30}") for s in range(200)}
    assert 0 < rows.value <= 2 * 30 * 4
