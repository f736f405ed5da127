"""Trip lakehouse jobs: monthly bronze/silver/gold builds, multi-month tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keyed import read_keyed
from quarry.operators.quality import observe_failures, with_status
from quarry.plans import lakehouse, trip_reports
from quarry.plans.demand_forecast import forecast_pickups
from quarry.schemas import GOLD_KEYS, GOLD_MEASURES, SILVER_COLUMNS, TRIP_SCHEMA
from quarry.session import Workspace, resolve, setting, shared_root
from quarry.sinks.partitions import current_versions, read_partitions, switch_partitions
from quarry.sinks.tables import publish_view, replace_table
from quarry.sources.tables import read_table, read_trips, table_path
from quarry.sources.topics import Topic
from quarry.streaming.runner import stream_files, stream_session
from quarry.streaming.trips import NEWEST_BATCH, append_silver, maintain_gold

TRIPS = "trip_records"
MONTH = ["year", "month"]
Y, M = lakehouse.DEFAULT_YEAR, lakehouse.DEFAULT_MONTH


def _trips(spark: SparkSession, data_dir: str, year: int | None = None, month: str | None = None) -> DataFrame:
    return read_trips(spark, table_path(data_dir, TRIPS), year, month)


def _silver_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return lakehouse.silver(_trips(spark, data_dir))


def build_bronze(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                 workspace: Workspace | None = None) -> DataFrame:
    """Replace table bronze_trips with the file month (year, month), read by its partition filter."""
    ws = resolve(spark, data_dir, workspace)
    return replace_table(lakehouse.bronze(_trips(spark, data_dir, year, month), year, month), ws, "bronze_trips")


def build_silver(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                 workspace: Workspace | None = None) -> DataFrame:
    """Build bronze, then replace table silver_trips with its valid trips."""
    ws = resolve(spark, data_dir, workspace)
    bronze = build_bronze(spark, data_dir, year, month, ws)
    return replace_table(lakehouse.silver(bronze), ws, "silver_trips")


def publish_gold(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                 workspace: Workspace | None = None) -> DataFrame:
    """Build bronze and silver, then publish view gold_trips (largest total fare first)."""
    silver = build_silver(spark, data_dir, year, month, workspace)
    return publish_view(lakehouse.gold(silver), "gold_trips")


def _silver_month(spark: SparkSession, data_dir: str, year: int, month: str, silver: DataFrame | None) -> DataFrame:
    """The silver trips to test: the given table, else those of the month, computed from the scan and not stored."""
    return silver if silver is not None else lakehouse.silver(lakehouse.bronze(_trips(spark, data_dir, year, month), year, month))


def run_trip_tests(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                   silver: DataFrame | None = None) -> DataFrame:
    """The four silver tests of the month, or of the given silver table: test_name, failures, status."""
    return lakehouse.trip_tests(_silver_month(spark, data_dir, year, month, silver))


def month_build(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                workspace: Workspace | None = None) -> DataFrame:
    """The whole monthly run: bronze and silver tables, gold view, then the test report.

    The tests count while silver is written. The report is written as table trips_tests; a failing
    test is reported and leaves the tables in place. Returns the gold rows.
    """
    ws = resolve(spark, data_dir, workspace)
    rows, report = observe_failures(lakehouse.silver(build_bronze(spark, data_dir, year, month, ws)), lakehouse.trip_test_predicates())
    gold = publish_view(lakehouse.gold(replace_table(rows, ws, "silver_trips")), "gold_trips")
    replace_table(with_status(report()), ws, "trips_tests")
    return gold


def _failing(spark: SparkSession, data_dir: str, year: int, month: str, silver: DataFrame | None,
             test: str) -> DataFrame:
    return lakehouse.failing_trips(_silver_month(spark, data_dir, year, month, silver), test)


def positive_fare_failures(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                           silver: DataFrame | None = None) -> DataFrame:
    """Silver trips of the month whose fare is not positive (empty for a correct silver)."""
    return _failing(spark, data_dir, year, month, silver, "search_0_fare_amount")


def positive_distance_failures(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                               silver: DataFrame | None = None) -> DataFrame:
    """Silver trips of the month whose distance is not positive (empty for a correct silver)."""
    return _failing(spark, data_dir, year, month, silver, "search_0_trip_distance")


def passenger_count_failures(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                             silver: DataFrame | None = None) -> DataFrame:
    """The passenger-count test, whose predicate has always checked trip distance."""
    return _failing(spark, data_dir, year, month, silver, "search_0_passenger_count")


def time_order_failures(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                        silver: DataFrame | None = None) -> DataFrame:
    """Silver trips of the month whose drop-off precedes the pick-up (equal times pass)."""
    return _failing(spark, data_dir, year, month, silver, "search_tpep_dropoff_datetime_diff")


def gold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold totals for every file month at once."""
    return lakehouse.gold_by_month(_silver_all(spark, data_dir)).select(
        "year", "month", *GOLD_KEYS, *GOLD_MEASURES)


def silver_all_months(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Silver of every file month, written partitioned by (year, month).

    Only the months that are read switch to their new rows, all together once these are complete; a month
    that has no valid trips any more becomes empty.
    """
    ws = resolve(spark, data_dir, workspace)
    path, silver = ws.path("silver_trips_all_months"), _silver_all(spark, data_dir)
    switch_partitions(silver, path, MONTH, [tuple(r) for r in _trips(spark, data_dir).select(*MONTH).distinct().collect()])
    return read_partitions(spark, path, silver.schema, MONTH)


def gold_month_merge(spark: SparkSession, data_dir: str, year: int = Y, month: str = M,
                     workspace: Workspace | None = None) -> DataFrame:
    """Replace one month's rows of the multi-month gold table with that month's totals.

    A missing table is first filled with all other file months. The month switches to its new rows, if
    any, once they are complete, and other months are untouched. Returns the whole table.
    """
    ws = resolve(spark, data_dir, workspace)
    path, chosen = ws.path("gold_trips_months"), (F.col("year") == year) & (F.col("month") == month)
    schema = gold_by_month(spark, data_dir).schema
    if current_versions(spark, path, schema, MONTH).isEmpty():
        others = [tuple(r) for r in _trips(spark, data_dir).where(~chosen).select(*MONTH).distinct().collect()]
        switch_partitions(gold_by_month(spark, data_dir).where(~chosen), path, MONTH, others)
    totals = lakehouse.gold_by_month(lakehouse.silver(_trips(spark, data_dir, year, month)))
    switch_partitions(totals.select(schema.fieldNames()), path, MONTH, [(year, month)])
    return read_partitions(spark, path, schema, MONTH)


def zone_demand_forecast(spark: SparkSession, data_dir: str, year: int | None = None, month: str | None = None) -> DataFrame:
    """Expected daily pick-ups per zone in a month (default: the latest file month), from earlier months only."""
    if year is None or month is None:
        year, month = _trips(spark, data_dir).agg(F.max(F.struct("year", "month")).alias("m")).select("m.*").first()
    return forecast_pickups(_silver_all(spark, data_dir), year, month)


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly departures, arrivals and running surplus of cabs per zone and day."""
    return trip_reports.cab_balance(_silver_all(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write every row silver drops, with its reason, to table trips_rejects."""
    ws = resolve(spark, data_dir, workspace)
    return replace_table(lakehouse.rejects(_trips(spark, data_dir)), ws, "trips_rejects")


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.late_trips(_trips(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical trips and their size.

    Most trips are a group of their own, so a task keeps nearly all its rows in memory. The search therefore
    runs at once, in tasks that read little each, and with as many of them after the shuffle.
    """
    shared_root(spark)
    trips = _trips(spark, data_dir)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "32m"):
        tasks = max(trips.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
        with setting(spark, "spark.sql.shuffle.partitions", str(tasks)):
            return trip_reports.exact_duplicates(trips).checkpoint()


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.month_profile(_trips(spark, data_dir))


def column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.column_nulls(_trips(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.daily_summary(_silver_all(spark, data_dir))


def fare_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.fare_category_counts(_silver_all(spark, data_dir))


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.top_pickup_locations(_silver_all(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.payment_mix(_silver_all(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.zone_demand(_silver_all(spark, data_dir), _trips(spark, data_dir))


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.fare_quantiles(_silver_all(spark, data_dir))


def destinations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.destinations_approx(_silver_all(spark, data_dir))


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip records with their declared schema."""
    return read_table(spark, data_dir, TRIPS)




def _trip_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    files = Topic.landed(table_path(data_dir, TRIPS))
    return stream_files(stream_session(spark), files.folder, TRIP_SCHEMA, glob=files.glob,
                        max_files_per_trigger=max_files_per_trigger)


def stream_silver(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Read trip files as a stream and append their valid trips to table silver_trips_stream.

    The table is partitioned by file month; the checkpoint lets a restarted run resume
    without losing or repeating rows.
    """
    ws = resolve(spark, data_dir, workspace)
    path = ws.path("silver_trips_stream")
    append_silver(_trip_stream(spark, data_dir), path, ws.checkpoint("silver_trips_stream"))
    silver_schema = lakehouse.silver(_trips(spark, data_dir)).schema
    return spark.read.schema(silver_schema).parquet(path).select(SILVER_COLUMNS)


def stream_gold(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Read trip files as a stream and keep gold totals over all months in a keyed table."""
    ws = resolve(spark, data_dir, workspace)
    path = ws.path("gold_trips_stream")
    maintain_gold(_trip_stream(spark, data_dir), path, ws.checkpoint("gold_trips_stream"))
    schema = lakehouse.gold_totals(lakehouse.silver(_trips(spark, data_dir))).withColumn(
        "_batch", F.lit(0)).schema
    return read_keyed(spark, path, schema, GOLD_KEYS, NEWEST_BATCH).select(*GOLD_KEYS, *GOLD_MEASURES)
