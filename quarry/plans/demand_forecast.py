"""Forecast of daily pick-ups per zone, for planning before a month's trip file is out.

A zone keeps its share of all trips, measured over every earlier month. The level is that of the latest earlier
month, and each date gets its weekday's usual weight.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dates(year: int, month: int) -> list[dt.date]:
    return [dt.date(year, month, day + 1) for day in range(calendar.monthrange(year, month)[1])]


def forecast_pickups(silver_trips: DataFrame, year: int, month: str) -> DataFrame:
    """Expected valid pick-ups per zone and date of the month, from trips of earlier file months only.

    Returns PULocationID, trip_date and expected_trips, with a row for every zone that had a trip and
    every date. Without earlier months there are no rows.
    """
    earlier = silver_trips.where(F.struct("year", "month") < F.struct(F.lit(year).cast("bigint"), F.lit(month)))
    # Seven rows a month: how many trips began on each weekday (0 is Monday).
    counts = earlier.groupBy("year", "month", F.weekday("trip_date").alias("weekday")).agg(F.count("*").alias("n")).collect()
    if not counts:
        return earlier.select("PULocationID", "trip_date", F.lit(0.0).alias("expected_trips")).limit(0)
    months = sorted({(r.year, r.month) for r in counts})
    dates = [date for y, m in months for date in _dates(y, int(m))]
    trips, per_weekday, weekdays = sum(r.n for r in counts), Counter(), Counter(d.weekday() for d in dates)
    for r in counts:
        per_weekday[r.weekday] += r.n
    latest = sum(r.n for r in counts if (r.year, r.month) == months[-1]) / len(_dates(months[-1][0], int(months[-1][1])))
    # Trips a day in the latest month as a multiple of each weekday's share of all trips.
    weights = [(date, latest / trips * per_weekday[date.weekday()] / weekdays[date.weekday()] * len(dates) / trips) for date in _dates(year, int(month))]
    days = F.array(*[F.struct(F.lit(date).alias("trip_date"), F.lit(weight).alias("weight")) for date, weight in weights])
    zones = earlier.groupBy("PULocationID").agg(F.count("*").alias("n"))
    return (zones.withColumn("day", F.explode(days))
            .select("PULocationID", "day.trip_date", (F.col("n") * F.col("day.weight")).alias("expected_trips")))
