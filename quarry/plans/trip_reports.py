"""Reports over all trip records: load profile, late rows, copies, daily and zone totals.

All are grouped aggregations with partial (map-side) aggregation before the shuffle, so
the hot pick-up zone, a month, or a large group of copies adds one partial row per task
instead of routing its rows to one task. Approximate statistics use mergeable sketches
(``percentile_approx``, ``approx_count_distinct``) that also combine partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import quality
from quarry.schemas import TRIP_COLUMNS


def late_trips(trips: DataFrame) -> DataFrame:
    """Rows whose pick-up month differs from their file month, counted per combination."""
    pickup_year = F.year("tpep_pickup_datetime")
    pickup_month = F.month("tpep_pickup_datetime")
    return (trips.where((pickup_year != F.col("year")) | (pickup_month != F.col("month").try_cast("int")))
            .groupBy(F.col("year").alias("file_year"), F.col("month").alias("file_month"),
                     pickup_year.alias("pickup_year"), pickup_month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def exact_duplicates(trips: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal) with two or more members, and their size."""
    return quality.repeated_values(trips.select(TRIP_COLUMNS), TRIP_COLUMNS, "copies", skip_nulls=False)


def month_profile(trips: DataFrame) -> DataFrame:
    """Load report per file month: counts of rows, nulls and dirty values, pick-up range, fare total."""
    def nulls(c: str) -> F.Column:
        return F.count_if(F.col(c).isNull())

    return trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        nulls("passenger_count").alias("null_passenger_count"),
        nulls("RatecodeID").alias("null_ratecode"),
        nulls("congestion_surcharge").alias("null_congestion_surcharge"),
        nulls("Airport_fee").alias("null_airport_fee"),
        nulls("cbd_congestion_fee").alias("null_cbd_congestion_fee"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("fare_amount") <= 0).alias("nonpositive_fare"),
        F.count_if(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")).alias("dropoff_before_pickup"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
        F.sum("fare_amount").alias("total_fare"),
    )


def column_nulls(trips: DataFrame) -> DataFrame:
    """Null count per trip column, one row per column."""
    return quality.null_counts(trips, TRIP_COLUMNS)


def daily_summary(silver_trips: DataFrame) -> DataFrame:
    """Totals per pick-up date over valid trips."""
    return silver_trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tip"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def fare_category_counts(silver_trips: DataFrame) -> DataFrame:
    """Trips and fare totals per file month and fare category."""
    return silver_trips.groupBy("year", "month", "fare_category").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"))


def top_pickup_locations(silver_trips: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with most trips (ties: smaller zone id first), ranked 1..k.

    Zones are aggregated first; ``limit`` after ``orderBy`` plans as a per-partition
    top-k, so only k rows per partition reach the final merge, and the rank is numbered
    over those k rows.
    """
    zones = (silver_trips.groupBy("PULocationID")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"))
             .orderBy(F.desc("trips"), F.asc("PULocationID")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("PULocationID")))
    return zones.select(rank.cast("int").alias("rank"), "PULocationID", "trips", "total_fare")


def zone_demand(silver_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Per pick-up zone, weekday (1 = Monday) and hour: valid trips, and their mean per date.

    The mean is over all dates of that weekday in the file months of ``trips``, so dates without a
    trip count too.
    """
    first = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    dates = trips.select("year", "month").distinct().select(F.explode(F.sequence(first, F.last_day(first))).alias("date"))
    weekdays = dates.groupBy((F.weekday("date") + 1).alias("weekday")).agg(F.count(F.lit(1)).alias("dates"))
    pickup = F.col("tpep_pickup_datetime")
    demand = (silver_trips.groupBy("PULocationID", (F.weekday(pickup) + 1).alias("weekday"), F.hour(pickup).alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips")))
    # At most seven rows are broadcast.
    return demand.join(F.broadcast(weekdays), "weekday").select(
        "PULocationID", "weekday", "hour", "trips", (F.col("trips") / F.col("dates")).alias("avg_trips"))


QUANTILES = [0.5, 0.9, 0.99]


def fare_quantiles(silver_trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of fare, distance and duration per file month.

    ``percentile_approx`` returns a value of the column whose rank is within
    n / accuracy of the exact rank.
    """
    measures = {"fare": "fare_amount", "distance": "trip_distance", "duration": "trip_duration_minutes"}
    aggs = [F.percentile_approx(col, QUANTILES, accuracy).alias(name) for name, col in measures.items()]
    labels = ["p50", "p90", "p99"]
    return (silver_trips.groupBy("year", "month").agg(*aggs)
            .select("year", "month", *[F.col(name)[i].alias(f"{name}_{label}")
                                        for name in measures for i, label in enumerate(labels)]))


def destinations_approx(silver_trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate distinct drop-off zones per pick-up zone (HyperLogLog++)."""
    return silver_trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("DOLocationID", rsd).alias("approx_destinations"))


def payment_mix(silver_trips: DataFrame) -> DataFrame:
    """Per file month and payment type: trips, fares, and their shares of the month.

    Trips are aggregated first; the window then partitions by month over a handful of
    aggregated rows per month, so no month's trips ever meet in one task.
    """
    per_type = silver_trips.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"))
    month = Window.partitionBy("year", "month")
    return per_type.select(
        "year", "month", "payment_type", "trips", "total_fare",
        (F.col("trips") / F.sum("trips").over(month)).alias("trip_share"),
        (F.col("total_fare") / F.sum("total_fare").over(month)).alias("fare_share"))


def cab_balance(silver_trips: DataFrame) -> DataFrame:
    """Cabs leaving and reaching each zone per date and hour, and how many more came than left since midnight.

    Every trip leaves its pick-up zone at its pick-up time and reaches its drop-off zone at its drop-off
    time. Hours without either have no row.
    """
    moves = F.array(F.struct(F.col("PULocationID").alias("zone"), F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("left")),
                    F.struct(F.col("DOLocationID").alias("zone"), F.col("tpep_dropoff_datetime").alias("at"), F.lit(0).alias("left")))
    hours = (silver_trips.select(F.explode(moves).alias("m")).select("m.*")
             .groupBy("zone", F.to_date("at").alias("date"), F.hour("at").alias("hour"))
             .agg(F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals")))
    # At most 24 rows a zone and day reach the window.
    day = Window.partitionBy("zone", "date").orderBy("hour")
    return hours.withColumn("surplus", F.sum(F.col("arrivals") - F.col("departures")).over(day))



# DuckDB statements over the view ``trip_records``, for tests.
_SILVER = """(SELECT *, round(epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60.0, 2) AS trip_duration_minutes,
  CASE WHEN fare_amount > 50 THEN 'High' WHEN fare_amount > 20 THEN 'Medium' ELSE 'Low' END AS fare_category,
  CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM trip_records WHERE trip_distance > 0 AND fare_amount > 0)"""
DQ_LATE_TRIPS_SQL = """
SELECT year AS file_year, month AS file_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
FROM trip_records
WHERE year(tpep_pickup_datetime) <> year OR month(tpep_pickup_datetime) <> CAST(month AS INTEGER)
GROUP BY ALL
"""
TRIPS_EXACT_DUPLICATES_SQL = "SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) > 1"
TRIP_MONTH_PROFILE_SQL = """
SELECT year, month, count(*) AS rows,
  count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
  count(*) FILTER (WHERE RatecodeID IS NULL) AS null_ratecode,
  count(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_congestion_surcharge,
  count(*) FILTER (WHERE Airport_fee IS NULL) AS null_airport_fee,
  count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS null_cbd_congestion_fee,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE fare_amount <= 0) AS nonpositive_fare,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup, sum(fare_amount) AS total_fare
FROM trip_records GROUP BY year, month
"""
DQ_NOT_NULL_SQL = "SELECT column_name, null_rows, null_rows = 0 AS passed FROM (UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\"" for c in TRIP_COLUMNS
) + " FROM trip_records) ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"
TRIPS_DAILY_SUMMARY_SQL = f"""
SELECT trip_date, count(*) AS trips, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip,
       avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration_minutes
FROM {_SILVER} GROUP BY trip_date
"""
FARE_CATEGORY_COUNTS_SQL = f"""
SELECT year, month, fare_category, count(*) AS trips, sum(fare_amount) AS total_fare FROM {_SILVER} GROUP BY ALL
"""
TOP_PICKUP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank, PULocationID, trips, total_fare
FROM (SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS total_fare FROM {_SILVER} GROUP BY ALL)
ORDER BY trips DESC, PULocationID LIMIT 10
"""
TRIPS_PAYMENT_MIX_SQL = f"""
SELECT year, month, payment_type, trips, total_fare,
       trips / sum(trips) OVER (PARTITION BY year, month) AS trip_share,
       total_fare / sum(total_fare) OVER (PARTITION BY year, month) AS fare_share
FROM (SELECT year, month, payment_type, count(*) AS trips, sum(fare_amount) AS total_fare FROM {_SILVER} GROUP BY ALL)
"""
ZONE_DEMAND_SQL = """
WITH months AS (SELECT DISTINCT make_date(year, CAST(month AS BIGINT), 1) AS first FROM trip_records),
     dates AS (SELECT unnest(generate_series(first, last_day(first), INTERVAL 1 DAY)) AS date FROM months),
     weekdays AS (SELECT isodow(date) AS weekday, count(*) AS dates FROM dates GROUP BY ALL)
SELECT PULocationID, weekday, hour(tpep_pickup_datetime) AS hour, count(*) AS trips, count(*) / any_value(dates) AS avg_trips
FROM trip_records JOIN weekdays ON weekday = isodow(tpep_pickup_datetime)
WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY ALL
"""
CAB_BALANCE_SQL = """
WITH v AS (SELECT * FROM trip_records WHERE trip_distance > 0 AND fare_amount > 0),
     m AS (SELECT PULocationID AS zone, tpep_pickup_datetime AS t, 1 AS d, 0 AS a FROM v
           UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM v),
     h AS (SELECT zone, CAST(t AS DATE) AS date, CAST(hour(t) AS INTEGER) AS hour, CAST(sum(d) AS BIGINT) AS departures,
                  CAST(sum(a) AS BIGINT) AS arrivals FROM m GROUP BY ALL)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY zone, date ORDER BY hour) AS BIGINT) AS surplus FROM h
"""
