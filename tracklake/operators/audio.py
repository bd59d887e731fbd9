"""Audio lookups: latest response per track, combined features and analysis.

Audio tables hold one row per landed lookup and are shared by all
playlists. A track's audio is its latest lookup (greatest ``fetched_at``);
rows equal in ``(track_id, fetched_at)`` are copies, so ``max_by`` is exact.
``max_by`` is a partial aggregate: a track looked up again and again (a
chart hit) costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake import schemas


def latest_features(features: DataFrame) -> DataFrame:
    """``track_id, fetched_at, feature`` of each track's latest feature lookup.

    ``feature`` is the first response element, null when it is null even
    if an older lookup had values.
    """
    return (features
            .groupBy("track_id")
            .agg(F.max_by(F.struct("fetched_at", F.get("payload", 0).alias("feature")),
                          "fetched_at").alias("_l"))
            .select("track_id", "_l.fetched_at", "_l.feature"))


def latest_analysis(analysis: DataFrame) -> DataFrame:
    """``track_id, fetched_at, analysis`` of each track's latest analysis lookup."""
    return (analysis
            .groupBy("track_id")
            .agg(F.max_by(F.struct("fetched_at", F.col("payload.track").alias("analysis")),
                          "fetched_at").alias("_l"))
            .select("track_id", "_l.fetched_at", "_l.analysis"))


def widen_features(latest: DataFrame) -> DataFrame:
    """Latest feature lookups with the element's fields as columns."""
    fields = latest.schema["feature"].dataType.fieldNames()
    return latest.select("track_id", "fetched_at",
                         *[F.col("feature")[f].alias(f) for f in fields])


def combine_audio(features: DataFrame, analysis: DataFrame) -> DataFrame:
    """Feature and analysis responses side by side, one row per requested track.

    Only tracks whose latest feature element and latest analysis section are
    both non-null. Analysis fields the features also carry are dropped, so
    the feature values win even when null. ``id`` is the id the feature
    response returned and may differ from ``track_id``.
    """
    f = latest_features(features).where(F.col("feature").isNotNull())
    a = latest_analysis(analysis).where(F.col("analysis").isNotNull())
    feature_fields = f.schema["feature"].dataType.fieldNames()
    analysis_fields = [n for n in a.schema["analysis"].dataType.fieldNames()
                       if n not in schemas.AUDIO_OVERLAP]
    return (f.join(a, "track_id")
            .select("track_id",
                    *[F.col("feature")[n].alias(n) for n in feature_fields],
                    *[F.col("analysis")[n].alias(n) for n in analysis_fields]))


def audio_ready_tracks(features: DataFrame, analysis: DataFrame) -> DataFrame:
    """Track ids that can be stored: latest feature element present with
    ``id = track_id`` and latest analysis section present.

    A narrow version of :func:`combine_audio` used to filter candidates before
    the ingest decides which items to store.
    """
    f = (features.groupBy("track_id")
         .agg(F.max_by(F.get("payload", 0)["id"], "fetched_at").alias("rid"))
         .where(F.col("rid") == F.col("track_id"))
         .select("track_id"))
    a = (analysis.groupBy("track_id")
         .agg(F.max_by(F.col("payload.track").isNotNull(), "fetched_at").alias("ok"))
         .where("ok")
         .select("track_id"))
    return f.join(a, "track_id", "left_semi")


def enrich_tracks(items: DataFrame, audio: DataFrame) -> DataFrame:
    """Items joined to combined audio on the id the feature response returned.

    Only audio rows whose returned id equals their requested id can match;
    items without audio give no row and repeated items stay repeated. Both
    ``track_id`` and ``id`` are kept.
    """
    usable = audio.where(F.col("id") == F.col("track_id")).drop("track_id")
    return items.join(usable, items["track_id"] == usable["id"], "inner")
