"""Popularity forecasts: known values, error against the last value, nothing from the future."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from tracklake.plans import forecast


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecasts_are_no_worse_than_the_last_value(spark, scale):
    root = data_dir(scale)
    got = forecast.forecast_popularity(spark, root).cache()
    assert got.columns == ["week_start", "track_id", "last_popularity", "actual", "predicted"]
    assert assert_same(got.drop("predicted"), forecast.KNOWN_POPULARITY_SQL, root) > 0
    assert got.where("predicted is null or predicted not between 0 and 100").count() == 0
    mean = lambda column: F.avg(F.abs(F.col(column) - F.col("actual")))
    predicted, last = got.agg(mean("predicted"), mean("last_popularity")).first()
    print(scale, predicted, last)
    assert predicted <= max(last, 1.0)


def _daily(spark, values):
    day = lambda n: datetime.date(2026, 3, 1) + datetime.timedelta(days=n)
    return spark.createDataFrame([(t, day(n), v, 1) for t, n, v in values], "track_id string, day date, total long, n long"), day


def test_noise_is_averaged_and_trends_are_followed(spark):
    noisy, day = _daily(spark, [(t, n, 50 + 10 * (-1) ** n) for t in "ab" for n in range(35)])
    got = forecast.forecast_week(noisy, day(28)).collect()
    assert all(abs(r["predicted"] - r["actual"]) < 3 < abs(r["last_popularity"] - r["actual"]) for r in got) and len(got) == 2
    rising, day = _daily(spark, [("a", n, 2 * n) for n in range(35)])
    assert [r["predicted"] for r in forecast.forecast_week(rising, day(28)).collect()] == [54.0]


def test_later_values_do_not_change_a_forecast(spark):
    daily, day = _daily(spark, [(t, n, (7 * n * ord(t)) % 100) for t in "abc" for n in range(40)] + [("new", 30, 5)])
    forecasts = lambda known: {r["track_id"]: r["predicted"] for r in forecast.forecast_week(known, day(28)).collect()}
    assert forecasts(daily) == forecasts(daily.where(F.col("day") < F.lit(day(28)))) and set(forecasts(daily)) == set("abc")
