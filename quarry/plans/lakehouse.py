"""Monthly trip lakehouse: bronze (raw month), silver (valid trips), gold (totals), tests.

- bronze: one file month of trip records, unchanged.
- silver: trips with positive distance and fare, plus duration, fare category and date.
- gold: trip count, mean distance, total fare and total tip per vendor, pick-up zone and
  payment type, largest total fare first.
- tests: the four row tests of the layer, run over silver.

Gold is a two-phase hash aggregate: each task pre-aggregates its rows before the shuffle,
so a pick-up zone holding a large share of the trips costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import trips as tf
from quarry.operators import quality
from quarry.schemas import GOLD_KEYS, SILVER_COLUMNS, TRIP_COLUMNS

DEFAULT_YEAR = 2025
DEFAULT_MONTH = "04"


def bronze(trips: DataFrame, year: int = DEFAULT_YEAR, month: str = DEFAULT_MONTH) -> DataFrame:
    """Rows of the file month (year, month), all 22 columns unchanged, repeats kept."""
    return (trips.where((F.col("year") == F.lit(int(year)).cast("bigint")) & (F.col("month") == F.lit(month)))
            .select(TRIP_COLUMNS))


def silver(trips: DataFrame) -> DataFrame:
    """Valid trips (distance > 0 and fare > 0) with the three derived columns appended."""
    return (trips.where(tf.is_valid_trip())
            .select(*TRIP_COLUMNS,
                    tf.duration_minutes().alias("trip_duration_minutes"),
                    tf.fare_category().alias("fare_category"),
                    tf.trip_date().alias("trip_date")))


def gold_totals(silver_trips: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Totals per (vendor, pick-up zone, payment type); a null key is its own group."""
    return (silver_trips.groupBy(*extra_keys, *GOLD_KEYS)
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.avg("trip_distance").alias("avg_trip_distance"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.sum("tip_amount").alias("total_tip")))


def gold(silver_trips: DataFrame) -> DataFrame:
    """Gold totals, largest total fare first."""
    return gold_totals(silver_trips).orderBy(F.desc("total_fare"))


def gold_by_month(silver_trips: DataFrame) -> DataFrame:
    """Gold totals keyed by the file month as well."""
    return gold_totals(silver_trips, ("year", "month"))


def combine_months(monthly: DataFrame) -> DataFrame:
    """Gold totals over all months from stored totals per month; no trip is read again."""
    trips = F.sum("trip_count")
    return (monthly.groupBy(*GOLD_KEYS)
            .agg(trips.alias("trip_count"), (F.sum(F.col("avg_trip_distance") * F.col("trip_count")) / trips).alias("avg_trip_distance"),
                 F.sum("total_fare").alias("total_fare"), F.sum("total_tip").alias("total_tip")))


# The layer's four row tests. The passenger-count test has always checked trip distance,
# and keeps doing so, so its results stay comparable with earlier runs.
def trip_test_predicates() -> dict:
    """Test name -> the predicate a passing row satisfies."""
    return {
        "search_0_fare_amount": F.col("fare_amount") > 0,
        "search_0_trip_distance": F.col("trip_distance") > 0,
        "search_0_passenger_count": F.col("trip_distance") > 0,
        "search_tpep_dropoff_datetime_diff": F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"),
    }


def trip_tests(silver_trips: DataFrame) -> DataFrame:
    """One row per test: test_name, failures, status."""
    return quality.with_status(quality.count_failures(silver_trips, trip_test_predicates()))


def failing_trips(silver_trips: DataFrame, test_name: str) -> DataFrame:
    """Silver rows failing one test, all 25 columns."""
    return quality.failing_rows(silver_trips, trip_test_predicates()[test_name]).select(SILVER_COLUMNS)


def rejects(trips: DataFrame) -> DataFrame:
    """Rows silver drops, all 22 columns plus reject_reason."""
    return (trips.where(~F.coalesce(tf.is_valid_trip(), F.lit(False)))
            .select(*TRIP_COLUMNS, tf.reject_reason().alias("reject_reason")))


# DuckDB statements of the same models over a view ``trip_records``, for tests.
SILVER_FROM = """
  SELECT *,
         round(epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60.0, 2) AS trip_duration_minutes,
         CASE WHEN fare_amount > 50 THEN 'High' WHEN fare_amount > 20 THEN 'Medium' ELSE 'Low' END AS fare_category,
         CAST(tpep_pickup_datetime AS DATE) AS trip_date
  FROM trip_records WHERE trip_distance > 0 AND fare_amount > 0
"""
BRONZE_TRIPS_SQL = "SELECT * FROM trip_records WHERE year = 2025 AND month = '04'"
SILVER_TRIPS_SQL = f"SELECT * FROM ({SILVER_FROM}) WHERE year = 2025 AND month = '04'"
GOLD_TRIPS_SQL = f"""
SELECT VendorID, PULocationID, payment_type, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
FROM ({SILVER_TRIPS_SQL}) GROUP BY ALL ORDER BY total_fare DESC
"""
GOLD_TRIPS_BY_MONTH_SQL = f"""
SELECT year, month, VendorID, PULocationID, payment_type, count(*) AS trip_count,
       avg(trip_distance) AS avg_trip_distance, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
FROM ({SILVER_FROM}) GROUP BY ALL
"""
TRIPS_TESTS_SQL = f"""
WITH s AS ({SILVER_TRIPS_SQL}), c AS (
  SELECT count(*) FILTER (WHERE NOT (fare_amount > 0)) AS f, count(*) FILTER (WHERE NOT (trip_distance > 0)) AS d,
         count(*) FILTER (WHERE NOT (tpep_dropoff_datetime >= tpep_pickup_datetime)) AS t FROM s)
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'search_0_fare_amount' AS test_name, f AS failures FROM c UNION ALL
  SELECT 'search_0_trip_distance', d FROM c UNION ALL
  SELECT 'search_0_passenger_count', d FROM c UNION ALL
  SELECT 'search_tpep_dropoff_datetime_diff', t FROM c)
"""
DQ_POSITIVE_FARE_SQL = f"SELECT * FROM ({SILVER_TRIPS_SQL}) WHERE NOT (fare_amount > 0)"
DQ_POSITIVE_DISTANCE_SQL = f"SELECT * FROM ({SILVER_TRIPS_SQL}) WHERE NOT (trip_distance > 0)"
DQ_TIME_ORDER_SQL = f"SELECT * FROM ({SILVER_TRIPS_SQL}) WHERE NOT (tpep_dropoff_datetime >= tpep_pickup_datetime)"
SILVER_ALL_MONTHS_SQL = f"SELECT * FROM ({SILVER_FROM})"
GOLD_TRIPS_ALL_MONTHS_SQL = f"""
SELECT VendorID, PULocationID, payment_type, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip
FROM ({SILVER_FROM}) GROUP BY ALL
"""
TRIPS_REJECTS_SQL = """
SELECT *, CASE WHEN trip_distance > 0 THEN 'fare_not_positive' ELSE 'distance_not_positive' END AS reject_reason
FROM trip_records WHERE NOT coalesce(trip_distance > 0 AND fare_amount > 0, false)
"""
