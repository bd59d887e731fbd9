"""Properties of the derived layers and laws of the models."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import rank_check
from tracklake import schemas
from tracklake.plans import bronze, graph, layers, models
from tracklake.plans.context import Lake


def test_layers_keep_rows_and_column_order(spark, sf001):
    counts = {r.playlist_id: r for r in layers.refresh_layers(spark, sf001).collect()}
    stored = {r.playlist_id: r["count"] for r in
              bronze.replay_snapshot_history(spark, sf001).groupBy("playlist_id").count().collect()}
    assert {p: (r.silver_rows, r.fact_rows) for p, r in counts.items()} == {p: (n, n) for p, n in stored.items()}
    fact = layers.build_fact_table(spark, sf001)
    assert fact.columns == ["playlist_id", *schemas.FACT_COLUMNS]
    export = layers.export_flat_fact(spark, sf001)
    assert export.count() == fact.count()
    assert dict(export.dtypes)["artist_id"] == "string"


def test_dimension_holds_every_fact_artist(spark, sf001):
    fact_ids = (layers.build_fact_table(spark, sf001)
                .select("playlist_id", F.explode("artist_id").alias("id")).distinct())
    dim = layers.build_dim_artists(spark, sf001).select("playlist_id", "id")
    assert fact_ids.join(dim, ["playlist_id", "id"], "left_anti").count() == 0


def test_overwrite_spares_other_playlists(spark, sf001):
    lake = Lake(spark, sf001, "test_overwrite")
    from tracklake.plans.control import accepted_requests_of
    requested = {r.playlist_id for r in accepted_requests_of(lake).select("playlist_id").distinct().collect()}
    out = layers.overwrite_playlist_layer(spark, sf001)
    full = layers.build_fact_table(spark, sf001)
    got, refreshed = _keys(out), _keys(full)
    assert {k for k in got if k[0] in requested} == {k for k in refreshed if k[0] in requested}
    assert out.count() == len(got)
    cutoff = F.lit(layers.OLD_FACT_CUTOFF).cast("timestamp")
    old = bronze.load_history(lake, lake.documents.where(F.col("fetched_at") < cutoff),
                              lake.path("bronze_before_cutoff"))
    stored = _keys(old)
    assert {k for k in got if k[0] not in requested} == {k for k in stored if k[0] not in requested}


def _keys(df):
    return {(r.playlist_id, r.track_id) for r in df.select("playlist_id", "track_id").collect()}


def test_rank_matches_dense_power_iteration(spark, sf001):
    got = {r.artist_id: r.rank for r in graph.artist_rank(spark, sf001).collect()}
    want = rank_check.dense_rank(sf001)
    assert got.keys() == want.keys()
    assert max(abs(got[a] - want[a]) / want[a] for a in want) < 1e-3


def test_mood_clusters_are_a_fixed_point(spark, sf001):
    rows = models.mood_clusters(spark, sf001).collect()
    feats = {r.track_id: r for r in layers.build_fact_table(spark, sf001)
             .select("track_id", *models.MOOD_FEATURES).dropDuplicates(["track_id"]).collect()}
    x = np.array([[feats[r.track_id][c] for c in models.MOOD_FEATURES] for r in rows])
    label = np.array([r.cluster for r in rows])
    assert sorted(set(label)) == list(range(8))
    centers = np.array([x[label == c].mean(axis=0) for c in range(8)])
    dist = np.sqrt(((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1))
    assert (dist[np.arange(len(x)), label] <= dist.min(axis=1) + 1e-9).all()
    assert np.allclose(dist[np.arange(len(x)), label], [r.dist for r in rows], atol=1e-9)


def test_popularity_model_scores_every_track(spark, sf001):
    scored = models.popularity_model(spark, sf001)
    tracks = layers.build_fact_table(spark, sf001).select("track_id").distinct().count()
    assert scored.count() == tracks
    model_rmse, mean_rmse = models.holdout_rmse(scored)
    # The audio features carry little signal here; the model must not do
    # much worse than predicting the mean on held-out tracks.
    assert model_rmse <= 1.1 * mean_rmse


def test_label_share_and_genre_mix_follow_the_fact(spark, sf001):
    from tracklake.plans import profiles

    fact_rows = {r.playlist_id: r["count"] for r in
                 layers.build_fact_table(spark, sf001).groupBy("playlist_id").count().collect()}
    shares = profiles.album_label_share(spark, sf001).collect()
    per_playlist: dict = {}
    for r in shares:
        per_playlist.setdefault(r.playlist_id, []).append(r)
    assert set(per_playlist) == set(fact_rows)
    for p, rows in per_playlist.items():
        assert sum(r.n_tracks for r in rows) == fact_rows[p]
        assert abs(sum(r.share for r in rows) - 1) < 1e-9


def test_genre_mix_counts_tracks_on_albums_of_each_genre(spark, sf001, tmp_path):
    """The landed albums list no genres; here each gets some that follow from its id."""
    from tracklake.plans import profiles

    genres = lambda album: {"vowel" if album[0] in "aeiouAEIOU" else "other"} | ({"digit"} if album[-1].isdigit() else set())
    for name in ("playlist_snapshots", "audio_features", "audio_analysis"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    albums = {r.album_id for r in spark.read.parquet(f"{sf001}/albums.parquet").select("album_id").collect()}
    rows = [(a, datetime.datetime(2026, 3, 1), json.dumps({"id": a, "genres": sorted(genres(a))})) for a in albums]
    spark.createDataFrame(rows, "album_id string, fetched_at timestamp, payload string").write.parquet(str(tmp_path / "albums.parquet"))
    want = Counter()
    for r in layers.build_fact_table(spark, sf001).select("playlist_id", "album_id").collect():
        want.update((r.playlist_id, g) for g in (genres(r.album_id) if r.album_id in albums else ()))
    assert {(r.playlist_id, r.genre): r.n_tracks for r in profiles.playlist_genre_mix(spark, str(tmp_path)).collect()} == want


def test_popularity_model_learns_what_the_features_tell(spark):
    rng = np.random.default_rng(3)
    columns = models.POPULARITY_FEATURES
    rows = [(f"t{i}", float(10 + 50 * v[0] - 20 * v[1]), *map(float, v)) for i, v in enumerate(rng.random((600, len(columns))))]
    tracks = spark.createDataFrame(rows, "track_id string, popularity double, " + ", ".join(f"{c} double" for c in columns))
    model_rmse, mean_rmse = models.holdout_rmse(models.predict_popularity(tracks))
    assert model_rmse < mean_rmse / 3
    assert models.predict_popularity(tracks.limit(0)).count() == 0
