"""Tables filed under names, moved to playlists that were renamed or share a name."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tracklake import schemas
from tracklake.plans.context import Lake
from tracklake.plans.migration import migrate_named_tables


def test_renamed_playlists_are_rejoined_and_shared_names_separated(spark, tmp_path):
    def doc(snapshot, playlist, name, tracks):
        at = datetime.datetime(2026, 3, int(snapshot))
        return (playlist, snapshot, at, at, (name, (len(tracks), [((t, False),) for t in tracks])))

    docs = [doc("1", "p", "My Mix", "ab"), doc("2", "q", "MyMix", "bc"), doc("3", "p", "New", "ad"), doc("4", "r", None, "a")]
    spark.createDataFrame(docs, schemas.SNAPSHOT_TRACK_IDS).write.parquet(str(tmp_path / "playlist_snapshots.parquet"))
    named = spark.createDataFrame([("MyMix", t, 1) for t in "abc"] + [("New", t, 2) for t in "ad"], "old_name string, track_id string, popularity long")
    kinds = {f.name: f.dataType for f in schemas.BRONZE_SCHEMA}
    named = named.select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in schemas.BRONZE_COLUMNS if c not in ("playlist_id", *named.columns)])
    lake = Lake(spark, str(tmp_path), out_dir=str(tmp_path / "lake"))
    for _ in range(2):
        got = migrate_named_tables(lake, named)
        assert sorted(map(tuple, got.select("playlist_id", "track_id", "old_name", "popularity").collect())) == [
            ("p", "a", "MyMix", 1), ("p", "b", "MyMix", 1), ("p", "d", "New", 2), ("q", "b", "MyMix", 1), ("q", "c", "MyMix", 1)]
