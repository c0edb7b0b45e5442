"""Hourly swipe forecasts for each bus route, learned from its last weeks.

Most routes have few swipes in an hour, so last week's count at the same hour
says little.  The forecast is the route's mean swipes per day, spread over the
hours by the route's own profile, which leans on the profile of all routes as
long as the route has few swipes, and scaled by how busy the weekday is.

Lines are counted by route and hour before anything else; all later steps work
on that table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.materialize import checkpointed
from batchlens.plans.transit import swipes

#: Weeks of history that a forecast learns from.
WEEKS = 12
#: Swipes of a route at which its own profile weighs as much as that of all routes.
PROFILE_WEIGHT = 200
WEEK = 7


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """``route, day, hour, n`` from swipes whose hour key is a real hour of a calendar day."""
    text = F.col("hour_text")
    real = text.rlike(r"^[0-9]{10}\z") & ~text.startswith("0000") & (F.substring(text, 9, 2) < "24")
    day = F.when(real, F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd"))
    hours = parsed.select("route", day.alias("day"), F.substring(text, 9, 2).try_cast("int").alias("hour"))
    return hours.where("day is not null").groupBy("route", "day", "hour").agg(F.count(F.lit(1)).alias("n"))


def forecast_week(counts: DataFrame, first_day: date, weeks: int = WEEKS) -> DataFrame:
    """``route, day, hour, forecast`` for the seven days from ``first_day``, learned from ``counts`` before it.

    Every route with a line before ``first_day`` has a row for each of the 168 hours.
    """
    earlier = counts.where(F.col("day") < F.lit(first_day))
    oldest = earlier.agg(F.min("day")).first()[0] or first_day
    weeks = max(1, min(weeks, -(-(first_day - oldest).days // WEEK)))
    known = earlier.where(F.col("day") >= F.lit(first_day - timedelta(days=weeks * WEEK)))

    total = known.agg(F.sum("n")).first()[0] or 1
    by_hour = {r.hour: r.n for r in known.groupBy("hour").agg(F.sum("n").alias("n")).collect()}
    by_weekday = {r.d: r.n for r in known.groupBy(F.weekday("day").alias("d")).agg(F.sum("n").alias("n")).collect()}
    hours = F.explode(F.array(*(F.struct(F.lit(h).alias("hour"), F.lit(by_hour.get(h, 0) / total).alias("share")) for h in range(24))))
    days = [first_day + timedelta(days=i) for i in range(WEEK)]
    busy = F.explode(F.array(*(F.struct(F.lit(d).alias("day"), F.lit(by_weekday.get(d.weekday(), 0) * WEEK / total).alias("busy")) for d in days)))

    in_window = F.when(F.col("day") >= F.lit(first_day - timedelta(days=weeks * WEEK)), F.col("n")).otherwise(0)
    routes = earlier.groupBy("route").agg(F.sum(in_window).alias("_all"))
    own = known.groupBy("route", "hour").agg(F.sum("n").alias("_own"))
    profile = routes.select("route", "_all", hours.alias("_h")).select("route", "_all", "_h.*").join(own, ["route", "hour"], "left")
    share = (F.coalesce("_own", F.lit(0)) + F.col("share") * PROFILE_WEIGHT) / (F.col("_all") + PROFILE_WEIGHT)
    per_day = profile.select("route", "hour", (F.col("_all") / (weeks * WEEK) * share).alias("_mean"))
    return per_day.select("*", busy.alias("_d")).select("route", "_d.day", "hour", (F.col("_mean") * F.col("_d.busy")).alias("forecast"))


def _counts_and_latest(spark: SparkSession, root: str) -> tuple[DataFrame, date]:
    counts = checkpointed(hourly_counts(swipes(spark, root, keep_line=True)))
    return counts, counts.agg(F.max("day")).first()[0] or date(1970, 1, 1)


def transit_hourly_forecast(spark: SparkSession, root: str, weeks: int = WEEKS) -> DataFrame:
    """The last seven days' swipes per route and hour, beside the forecast made from the days before them."""
    counts, latest = _counts_and_latest(spark, root)
    expected = forecast_week(counts, latest - timedelta(days=WEEK - 1), weeks)
    rows = expected.join(counts, ["route", "day", "hour"], "left")
    return rows.select("route", "day", "hour", F.coalesce("n", F.lit(0)).alias("n"), "forecast")


def write_transit_hourly_forecast(spark: SparkSession, root: str, out: str, weeks: int = WEEKS, mode: str = "error") -> None:
    """Store the forecast for the seven days after the latest day, learned from all lines."""
    counts, latest = _counts_and_latest(spark, root)
    forecast_week(counts, latest + timedelta(days=1), weeks).write.mode(mode).parquet(out)
