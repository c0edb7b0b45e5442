"""Hourly forecasts: true counts, the accuracy against last week's counts, and the week ahead."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from batchlens.plans import forecast as H


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_weeks_counts(spark, data_root, folder):
    rows = H.transit_hourly_forecast(spark, f"{data_root}/{folder}").cache()
    counts = H.hourly_counts(H.swipes(spark, f"{data_root}/{folder}", keep_line=True))
    before = counts.select("route", F.date_add("day", 7).alias("day"), "hour", F.col("n").alias("last"))
    errors = rows.join(before, ["route", "day", "hour"], "left").select(
        F.sum(F.pow(F.col("forecast") - F.col("n"), 2)), F.sum(F.pow(F.coalesce("last", F.lit(0)) - F.col("n"), 2))
    )
    ours, naive = errors.first()
    assert ours <= 0.8 * naive
    assert rows.where("forecast < 0 or forecast is null").isEmpty()
    routes = rows.select("route").distinct()
    assert rows.count() == routes.count() * 168
    last_week = counts.where(F.col("day") >= F.lit(rows.agg(F.min("day")).first()[0])).join(routes, "route", "left_semi")
    assert rows.agg(F.sum("n")).first()[0] == last_week.agg(F.sum("n")).first()[0]


def test_steady_route_is_forecast_exactly(spark, odd, out_dir):
    # Made-up counts: four swipes at eight o'clock on each of 21 days.
    days = [date(2016, 3, 1) + timedelta(days=i) for i in range(21)]
    counts = spark.createDataFrame([("r", d, 8, 4) for d in days], "route string, day date, hour int, n long")
    got = {(r.day, r.hour): r.forecast for r in H.forecast_week(counts, date(2016, 3, 22)).collect()}
    assert len(got) == 168 and got[date(2016, 3, 25), 8] == pytest.approx(4) and got[date(2016, 3, 25), 9] == 0
    assert H.forecast_week(counts.limit(0), date(2016, 3, 22)).isEmpty()
    H.write_transit_hourly_forecast(spark, odd, f"{out_dir}/week")
    assert spark.read.parquet(f"{out_dir}/week").select("day").distinct().count() == 7
