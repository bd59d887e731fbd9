"""Forecasts of the tracks' popularity, a week at a time, with a look back at the last week on record."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.config import cut_lineage
from tracklake.functions import utc_day
from tracklake.operators import flatten as fl
from tracklake.plans.context import Lake

WEEK = datetime.timedelta(days=7)
#: Days before a week whose average the forecast may lean to.
RECENT_DAYS = 28
#: Shares of the last day's value in the forecast that are tried; the rest is the recent average.
SHARES = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.0)


def daily_popularity(docs: DataFrame) -> DataFrame:
    """track_id, day, total and n of the popularity values listed that day; landed copies count once."""
    items = (fl.flatten_items(docs, keep=("fetched_at",)).where("popularity is not null")
             .select("snapshot_id", "pos", "track_id", "popularity", utc_day("fetched_at").alias("day")).dropDuplicates(["snapshot_id", "pos"]))
    return items.groupBy("track_id", "day").agg(F.sum("popularity").alias("total"), F.count("*").alias("n"))


def _week(daily: DataFrame, start: datetime.date) -> DataFrame:
    """Tracks with a value before ``start``: last_popularity, recent (average) and actual, the week's average."""
    average = lambda when: F.try_divide(F.sum(F.when(when, F.col("total"))), F.sum(F.when(when, F.col("n"))))
    day, first = F.col("day"), F.lit(start)
    # A track not listed lately has its last day's value as average.
    return (daily.where(day < F.lit(start + WEEK)).groupBy("track_id")
            .agg(F.max_by(F.when(day < first, F.col("total") / F.col("n")), F.when(day < first, day)).alias("last_popularity"),
                 average((day < first) & (day >= F.lit(start - datetime.timedelta(days=RECENT_DAYS)))).alias("recent"),
                 average(day >= first).alias("actual"))
            .where("last_popularity is not null").withColumn("recent", F.coalesce("recent", "last_popularity")))


def _blend(share: float) -> Column:
    return F.least(F.greatest(share * F.col("last_popularity") + (1 - share) * F.col("recent"), F.lit(0.0)), F.lit(100.0))


def forecast_week(daily: DataFrame, start: datetime.date) -> DataFrame:
    """Each known track's forecast for the week from ``start``: week_start, track_id, last_popularity, actual, predicted.

    The forecast lies between the last day's value and the recent average, where it would have
    met the week before best. Nothing from the week itself or later enters it.
    """
    errors = _week(daily, start - WEEK).agg(*[F.avg(F.abs(_blend(s) - F.col("actual"))).alias(str(i)) for i, s in enumerate(SHARES)]).first()
    # Without a week to learn from, the last value stands.
    share = SHARES[min(range(len(SHARES)), key=lambda i: errors[i])] if errors[0] is not None else 1.0
    return _week(daily, start).select(F.lit(start).alias("week_start"), "track_id", "last_popularity", "actual", _blend(share).alias("predicted"))


def forecast_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for the last week on record, beside what came, and for the week after it."""
    daily = daily_popularity(Lake(spark, root).documents).transform(cut_lineage)
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "week_start date, track_id string, last_popularity double, actual double, predicted double")
    ahead = last + datetime.timedelta(days=1)
    return forecast_week(daily, ahead - WEEK).unionByName(forecast_week(daily, ahead))


# All but the forecast itself, whose model is fitted.
KNOWN_POPULARITY_SQL = """
WITH docs AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots WHERE payload IS NOT NULL),
items AS (SELECT fetched_at::DATE AS day, unnest(payload.tracks.items) AS item FROM docs),
vals AS (SELECT day, item.track.id AS track_id, item.track.popularity AS p FROM items
         WHERE item.track.id IS NOT NULL AND item.track.popularity IS NOT NULL),
weeks AS (SELECT max(day) + d AS week_start FROM vals, (VALUES (-6), (1)) t(d) GROUP BY d),
days AS (SELECT track_id, day, avg(p) AS p FROM vals GROUP BY ALL)
SELECT week_start, track_id, arg_max(p, day) AS last_popularity,
       (SELECT avg(p) FROM vals v WHERE v.track_id = d.track_id AND v.day >= week_start AND v.day < week_start + 7) AS actual
FROM weeks JOIN days d ON day < week_start GROUP BY week_start, track_id
"""
