"""Models over stored tracks: mood clusters and a popularity regression.

Both train with Spark ML on the executors. The per-iteration state that
reaches the driver is bounded by the model (eight centroids, a handful of
coefficients), never by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.context import Lake
from tracklake.plans.layers import fact_of
from tracklake.config import cut_lineage

# Audio features that describe a track's mood, and the number of mood groups.
MOOD_FEATURES = ["danceability", "energy", "valence", "acousticness"]
MOOD_CLUSTERS = 8


def _nearest(centers: np.ndarray, cols: list[str]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest center (ties: lowest index)."""
    options = []
    for i, c in enumerate(centers):
        d2 = sum((F.col(name) - F.lit(float(v))) * (F.col(name) - F.lit(float(v)))
                 for name, v in zip(cols, c))
        options.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*options))


def lloyd(points: DataFrame, cols: list[str], centers: np.ndarray) -> DataFrame:
    """Refine ``centers`` with Lloyd rounds until the assignment is stable.

    Returns ``points`` with ``cluster`` and ``dist``: each point is in the
    cluster of its nearest center and each center is the mean of its
    members. A cluster left empty is re-seeded with the point farthest from
    its own center, so all clusters stay non-empty while there are enough
    distinct points.
    """
    k = len(centers)
    while True:
        assigned = points.withColumn("_n", _nearest(centers, cols))
        means = (assigned.groupBy(F.col("_n.cluster").alias("cluster"))
                 .agg(*[F.avg(c).alias(c) for c in cols]).collect())
        new = centers.copy()
        seen = set()
        for r in means:
            new[r["cluster"]] = [r[c] for c in cols]
            seen.add(r["cluster"])
        for empty in sorted(set(range(k)) - seen):
            far = (assigned.orderBy(F.desc("_n.d2")).select(*cols).first())
            if far is not None:
                new[empty] = [far[c] for c in cols]
        moved = points.where(_nearest(new, cols)["cluster"] != _nearest(centers, cols)["cluster"])
        centers = new
        if moved.isEmpty():
            break
    final = points.withColumn("_n", _nearest(centers, cols))
    return final.select(*points.columns, F.col("_n.cluster").cast("int").alias("cluster"),
                        F.sqrt("_n.d2").alias("dist"))


def mood_clusters(spark: SparkSession, root: str, k: int = MOOD_CLUSTERS,
                  seed: int = 7) -> DataFrame:
    """Stored tracks grouped into ``k`` mood clusters by k-means on four audio features."""
    fact = fact_of(Lake(spark, root, "mood_clusters"))
    tracks = (fact.select("track_id", *MOOD_FEATURES)
              .where(" AND ".join(f"{c} IS NOT NULL" for c in MOOD_FEATURES))
              .dropDuplicates(["track_id"])
              .transform(cut_lineage))
    distinct = tracks.select(*MOOD_FEATURES).distinct().limit(k).count()
    if distinct < 2:  # nothing to tell apart
        return tracks.select("track_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("dist"))
    vectors = VectorAssembler(inputCols=MOOD_FEATURES, outputCol="features").transform(tracks).persist()
    # Spark ML gets close to the fixed point with little work for each round;
    # the rounds below reach it (and re-seed a cluster left empty).
    start = KMeans(k=min(k, distinct), seed=seed, featuresCol="features", maxIter=200,
                   tol=0.0).fit(vectors)
    vectors.unpersist()
    centers = np.array([list(c) for c in start.clusterCenters()], dtype=float)
    return lloyd(tracks, MOOD_FEATURES, centers).select("track_id", "cluster", "dist")


# Audio features the popularity regression learns from.
POPULARITY_FEATURES = ["danceability", "energy", "key", "loudness", "mode", "speechiness",
                       "acousticness", "instrumentalness", "liveness", "valence", "tempo",
                       "duration"]
# One track in this many is held out of training to measure accuracy.
HOLDOUT_ONE_IN = 5


def track_popularity(fact: DataFrame) -> DataFrame:
    """One row per stored track: its audio features and mean stored popularity."""
    return (fact.groupBy("track_id")
            .agg(F.avg("popularity").alias("popularity"),
                 *[F.first(c, ignorenulls=True).cast("double").alias(c)
                   for c in POPULARITY_FEATURES]))


def popularity_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn popularity from audio features and score every stored track.

    Tracks are split by a hash of their id, so the split is stable across
    runs; the held-out fifth measures accuracy. Columns: ``track_id``,
    ``popularity`` (mean stored value, null when unknown),
    ``predicted_popularity`` and ``held_out``.
    """
    return predict_popularity(track_popularity(fact_of(Lake(spark, root, "popularity_model"))))


def predict_popularity(tracks: DataFrame) -> DataFrame:
    """``tracks`` (track_id, popularity and POPULARITY_FEATURES) scored by a model learnt
    from those that aren't held out; without any to learn from, predictions are null."""
    tracks = (tracks
              .fillna(0.0, POPULARITY_FEATURES)
              .withColumn("held_out",
                          F.pmod(F.xxhash64("track_id"), F.lit(HOLDOUT_ONE_IN)) == 0)
              .transform(cut_lineage))
    features = VectorAssembler(inputCols=POPULARITY_FEATURES, outputCol="features")
    train = features.transform(tracks.where(~F.col("held_out") & F.col("popularity").isNotNull()))
    if train.isEmpty():
        return tracks.select("track_id", "popularity", F.lit(None).cast("double").alias("predicted_popularity"), "held_out")
    model = LinearRegression(featuresCol="features", labelCol="popularity",
                             predictionCol="predicted_popularity", regParam=1.0,
                             elasticNetParam=0.0, standardization=True).fit(train)
    scored = model.transform(features.transform(tracks))
    return scored.select("track_id", "popularity", "predicted_popularity", "held_out")


def holdout_rmse(scored: DataFrame) -> tuple[float, float]:
    """RMSE of the model and of predicting the training mean, on held-out tracks."""
    test = scored.where(F.col("held_out") & F.col("popularity").isNotNull())
    mean = (scored.where(~F.col("held_out")).agg(F.avg("popularity")).first()[0]) or 0.0
    model_rmse = RegressionEvaluator(labelCol="popularity", predictionCol="predicted_popularity",
                                     metricName="rmse").evaluate(test)
    base = test.agg(F.sqrt(F.avg((F.col("popularity") - F.lit(mean)) ** 2))).first()[0] or 0.0
    return float(model_rmse), float(base)
