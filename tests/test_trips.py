"""Trip lakehouse: edge rows of each derived column and test, and agreement with SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.jobs import trips as jobs
from quarry.plans import lakehouse, trip_reports
from quarry.plans.demand_forecast import forecast_pickups
from quarry.sinks.tables import OPEN_FILES, OPEN_FILES_SETTING
from tests.compare import assert_same_rows, duckdb_tables, rows_of_duckdb, rows_of_spark
from tests.helpers import trip, trips_df, write_table

T0 = dt.datetime(2025, 4, 3, 8, 0, 0)


def test_silver_filter_drops_nonpositive_and_null(spark):
    rows = [trip(trip_distance=0.0), trip(fare_amount=0.0), trip(fare_amount=-5.0), trip(fare_amount=None),
            trip(trip_distance=None), trip(trip_distance=1.0, fare_amount=1.0)]
    silver = lakehouse.silver(trips_df(spark, rows)).collect()
    assert [(r.trip_distance, r.fare_amount) for r in silver] == [(1.0, 1.0)]


def test_fare_category_boundaries(spark):
    rows = [trip(fare_amount=f) for f in (20.0, 20.01, 50.0, 50.01)]
    cats = [r.fare_category for r in lakehouse.silver(trips_df(spark, rows)).orderBy("fare_amount").collect()]
    assert cats == ["Low", "Medium", "Medium", "High"]


@pytest.mark.parametrize("seconds, minutes", [(100, 1.67), (0, 0.0), (-90, -1.5), (30, 0.5), (1, 0.02)])
def test_duration_minutes_signed_and_rounded(spark, seconds, minutes):
    row = trip(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=seconds))
    out = lakehouse.silver(trips_df(spark, [row])).first()
    assert out.trip_duration_minutes == minutes
    assert out.trip_date == T0.date()


def test_time_order_reports_only_strictly_earlier_dropoff(spark):
    rows = [trip(tpep_dropoff_datetime=T0 - dt.timedelta(seconds=90)), trip(tpep_dropoff_datetime=T0),
            trip(tpep_dropoff_datetime=None)]
    report = {r.test_name: r.failures for r in lakehouse.trip_tests(lakehouse.silver(trips_df(spark, rows))).collect()}
    assert report == {"search_0_fare_amount": 0, "search_0_trip_distance": 0,
                      "search_0_passenger_count": 0, "search_tpep_dropoff_datetime_diff": 1}


def test_each_trip_test_reports_its_rows(spark, sf0001):
    """A silver table that holds invalid trips, as a faulty load would leave it (rows made up for the test)."""
    good = trip()
    silver = lakehouse.silver(trips_df(spark, [good]))
    for fare, distance in ((0.0, 2.5), (12.0, -1.0)):
        silver = silver.unionByName(lakehouse.silver(trips_df(spark, [good])).withColumns({"fare_amount": F.lit(fare), "trip_distance": F.lit(distance)}))
    assert [r.fare_amount for r in jobs.positive_fare_failures(spark, sf0001, silver=silver).collect()] == [0.0]
    for check in (jobs.positive_distance_failures, jobs.passenger_count_failures):
        assert [r.trip_distance for r in check(spark, sf0001, silver=silver).collect()] == [-1.0]
    assert {r.test_name for r in jobs.run_trip_tests(spark, sf0001, silver=silver).where("failures = 1").collect()} == {
        "search_0_fare_amount", "search_0_trip_distance", "search_0_passenger_count"}


def test_gold_null_key_group_and_all_null_tips(spark):
    rows = [trip(payment_type=None, tip_amount=None), trip(payment_type=None, tip_amount=None, fare_amount=30.0),
            trip(payment_type=1, tip_amount=1.0)]
    gold = {r.payment_type: r for r in lakehouse.gold(lakehouse.silver(trips_df(spark, rows))).collect()}
    assert gold[None].trip_count == 2 and gold[None].total_tip is None and gold[None].total_fare == 42.0
    assert gold[1].total_tip == 1.0


def test_gold_sorted_by_total_fare_desc(spark, sf001, workspace):
    fares = [r.total_fare for r in jobs.publish_gold(spark, sf001, workspace=workspace).collect()]
    assert fares == sorted(fares, reverse=True)
    assert spark.table("gold_trips").count() == len(fares)


def test_rejects_and_silver_partition_the_input(spark, odd, workspace):
    raw = jobs.read_raw_trips(spark, odd)
    silver = lakehouse.silver(raw).select(raw.columns)
    rejects = jobs.quarantine_rejects(spark, odd, workspace).drop("reject_reason")
    assert silver.unionByName(rejects).exceptAll(raw).isEmpty()
    assert raw.exceptAll(silver.unionByName(rejects)).isEmpty()


def test_bronze_reads_only_the_month(spark, sf001, workspace, capsys):
    bronze = jobs.build_bronze(spark, sf001, 2025, "04", workspace)
    assert {(r.year, r.month) for r in bronze.select("year", "month").distinct().collect()} == {(2025, "04")}
    capsys.readouterr()
    jobs._trips(spark, sf001, 2025, "04").explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "EqualTo(month,04)" in plan


def test_empty_month_gives_empty_bronze(spark, sf0001, workspace):
    assert jobs.build_bronze(spark, sf0001, 1999, "01", workspace).count() == 0


def test_month_merge_replaces_one_month_and_is_repeatable(spark, sf0001, workspace):
    months = [(r.year, r.month) for r in jobs.read_raw_trips(spark, sf0001).select("year", "month").distinct().collect()]
    for year, month in reversed(months):
        jobs.gold_month_merge(spark, sf0001, year, month, workspace)
    table = jobs.gold_month_merge(spark, sf0001, months[0][0], months[0][1], workspace)
    expected = jobs.gold_by_month(spark, sf0001)
    assert_same_rows(rows_of_spark(table), rows_of_spark(expected))


def test_silver_all_months_rerun_replaces_only_its_months(spark, sf0001, workspace, table_dir):
    first = jobs.silver_all_months(spark, sf0001, workspace).count()
    one_month = jobs.read_raw_trips(spark, sf0001).where((F.col("year") == 2025) & (F.col("month") == "04"))
    one_month.coalesce(1).write.parquet(f"{table_dir}/trip_records.parquet")
    again = jobs.silver_all_months(spark, table_dir, workspace).count()
    assert again == first


def test_quantiles_within_rank_error(spark, sf001):
    silver = lakehouse.silver(jobs.read_raw_trips(spark, sf001)).where((F.col("year") == 2025) & (F.col("month") == "04"))
    fares = sorted(r.fare_amount for r in silver.select("fare_amount").collect())
    row = trip_reports.fare_quantiles(silver).first()
    n = len(fares)
    for q, value in ((0.5, row.fare_p50), (0.9, row.fare_p90), (0.99, row.fare_p99)):
        target = -(-q * n // 1)
        ranks = [i + 1 for i, v in enumerate(fares) if v == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_destinations_within_tolerance(spark, sf001):
    silver = lakehouse.silver(jobs.read_raw_trips(spark, sf001))
    exact = {r.PULocationID: r.n for r in silver.groupBy("PULocationID")
             .agg(F.count_distinct("DOLocationID").alias("n")).collect()}
    for r in trip_reports.destinations_approx(silver).collect():
        tolerance = 1 if exact[r.PULocationID] < 20 else 0.05 * exact[r.PULocationID]
        assert abs(r.approx_destinations - exact[r.PULocationID]) <= tolerance


def test_top_pickups_break_ties_by_zone(spark):
    rows = [trip(PULocationID=z) for z in (5, 5, 3, 3, 9)]
    top = trip_reports.top_pickup_locations(lakehouse.silver(trips_df(spark, rows)), k=2).collect()
    assert [(r.rank, r.PULocationID, r.trips) for r in top] == [(1, 3, 2), (2, 5, 2)]


CASES = [
    (jobs.build_bronze, lakehouse.BRONZE_TRIPS_SQL, True),
    (jobs.build_silver, lakehouse.SILVER_TRIPS_SQL, True),
    (jobs.publish_gold, lakehouse.GOLD_TRIPS_SQL, True),
    (jobs.run_trip_tests, lakehouse.TRIPS_TESTS_SQL, False),
    (jobs.gold_by_month, lakehouse.GOLD_TRIPS_BY_MONTH_SQL, False),
    (jobs.quarantine_rejects, lakehouse.TRIPS_REJECTS_SQL, True),
    (jobs.time_order_failures, lakehouse.DQ_TIME_ORDER_SQL, False),
    (jobs.late_trips, trip_reports.DQ_LATE_TRIPS_SQL, False),
    (jobs.exact_duplicates, trip_reports.TRIPS_EXACT_DUPLICATES_SQL, False),
    (jobs.month_profile, trip_reports.TRIP_MONTH_PROFILE_SQL, False),
    (jobs.column_nulls, trip_reports.DQ_NOT_NULL_SQL, False),
    (jobs.daily_summary, trip_reports.TRIPS_DAILY_SUMMARY_SQL, False),
    (jobs.fare_category_counts, trip_reports.FARE_CATEGORY_COUNTS_SQL, False),
    (jobs.payment_mix, trip_reports.TRIPS_PAYMENT_MIX_SQL, False),
    (jobs.zone_cab_balance, trip_reports.CAB_BALANCE_SQL, False),
    (jobs.stream_silver, lakehouse.SILVER_ALL_MONTHS_SQL, True),
    (jobs.stream_gold, lakehouse.GOLD_TRIPS_ALL_MONTHS_SQL, True),
]


@pytest.mark.parametrize("job, sql, writes", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_sql(spark, request, workspace, job, sql, writes, scale):
    data_dir = request.getfixturevalue(scale)
    con = duckdb_tables(data_dir, ["trip_records"])
    result = job(spark, data_dir, workspace=workspace) if writes else job(spark, data_dir)
    assert_same_rows(rows_of_spark(result), rows_of_duckdb(con, sql))


def test_top_pickups_match_sql(spark, odd):
    con = duckdb_tables(odd, ["trip_records"])
    assert_same_rows(rows_of_spark(jobs.top_pickup_locations(spark, odd)),
                     rows_of_duckdb(con, trip_reports.TOP_PICKUP_LOCATIONS_SQL), ordered=True)


def test_late_landed_file_with_old_timestamp_is_read(spark, sf0001, table_dir, workspace):
    import os
    import time

    from quarry.schemas import TRIP_SCHEMA
    from quarry.streaming import trips as streams
    from quarry.streaming.runner import stream_files

    raw = jobs.read_raw_trips(spark, sf0001)
    folder = f"{table_dir}/arriving"
    raw.where("year = 2025").coalesce(1).write.parquet(f"{folder}/new")
    path, ck = workspace.path("silver"), workspace.checkpoint("silver")
    streams.append_silver(stream_files(spark, f"{folder}/*", TRIP_SCHEMA), path, ck)
    raw.where("year = 2024").coalesce(1).write.parquet(f"{folder}/old")
    month_ago = time.time() - 40 * 86400
    for name in os.listdir(f"{folder}/old"):
        os.utime(f"{folder}/old/{name}", (month_ago, month_ago))
    streams.append_silver(stream_files(spark, f"{folder}/*", TRIP_SCHEMA), path, ck)
    assert spark.read.parquet(path).count() == lakehouse.silver(raw).count()


def test_continuous_silver_stream_picks_up_new_files(spark, sf0001, table_dir, workspace):
    from quarry.schemas import TRIP_SCHEMA
    from quarry.streaming import trips as streams
    from quarry.streaming.runner import stream_files

    raw = jobs.read_raw_trips(spark, sf0001)
    folder = f"{table_dir}/arriving"
    raw.where("year = 2024").coalesce(1).write.parquet(f"{folder}/a")
    path = workspace.path("silver")
    query = streams.append_silver(stream_files(spark, f"{folder}/*", TRIP_SCHEMA), path,
                                  workspace.checkpoint("silver"), available_now=False)
    try:
        query.processAllAvailable()
        first = spark.read.parquet(path).count()
        raw.where("year = 2025").coalesce(1).write.parquet(f"{folder}/b")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert first == lakehouse.silver(raw.where("year = 2024")).count()
    assert spark.read.parquet(path).count() == lakehouse.silver(raw).count()


def test_months_are_written_without_sorting_all_rows_of_a_task(spark, workspace, table_dir, open_files_of_writes):
    # More months in one task than it keeps files open, in mixed order.
    months = [dict(year=2020 + k // 12, month=f"{k % 12 + 1:02d}", fare_amount=1.0 + k) for k in range(OPEN_FILES + 16)] * 2
    write_table(trips_df(spark, [trip(**m) for m in months]), table_dir, "trip_records")
    silver = jobs.silver_all_months(spark, table_dir, workspace)
    assert sorted((r.year, r.month, r.fare_amount) for r in silver.collect()) == sorted(tuple(m.values()) for m in months)
    assert open_files_of_writes == [OPEN_FILES] and OPEN_FILES_SETTING not in spark.conf.getAll


def test_streamed_silver_is_written_without_sorting_all_rows_of_a_task(spark, workspace, table_dir, monkeypatch):
    started, start = [], DataStreamWriter.start

    def recorded(writer):
        started.append(writer._df.sparkSession.conf.get(OPEN_FILES_SETTING, "0"))
        return start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", recorded)
    write_table(trips_df(spark, [trip(month=m) for m in ("01", "02", "01")]), table_dir, "trip_records")
    assert sorted(r.month for r in jobs.stream_silver(spark, table_dir, workspace).collect()) == ["01", "01", "02"]
    assert started == [str(OPEN_FILES)]


def test_duplicate_search_keeps_few_rows_per_task(spark, table_dir, monkeypatch):
    frame = type(spark.range(0))
    seen, checkpoint = {}, frame.checkpoint

    def recorded(df):
        seen.update(spark.conf.getAll)
        return checkpoint(df)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    rows = [trip(trip_distance=0.0), trip(trip_distance=-0.0), trip(passenger_count=None), trip(passenger_count=None), trip(extra=1.0)]
    trips_df(spark, rows).repartition(12).write.parquet(f"{table_dir}/trip_records.parquet")
    before = spark.conf.getAll
    found = jobs.exact_duplicates(spark, table_dir)
    assert sorted((r.trip_distance, r.passenger_count, r.copies) for r in found.collect()) == [(0.0, 1, 2), (2.5, None, 2)]
    assert seen["spark.sql.files.maxPartitionBytes"] == "32m" and spark.conf.getAll == before


def test_a_month_issued_again_without_valid_trips_loses_its_old_rows(spark, workspace, scratch):
    valid, void = dict(year=2025), dict(year=2025, fare_amount=-3.0)
    for april in (valid, void):
        folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
        write_table(trips_df(spark, [trip(month="04", **april), trip(month="05", **valid)]), folder, "trip_records")
        silver = jobs.silver_all_months(spark, folder, workspace=workspace)
        gold = jobs.gold_month_merge(spark, folder, 2025, "04", workspace=workspace)
    assert [r.month for r in silver.collect()] == ["05"]
    assert [r.month for r in gold.collect()] == ["05"]


@pytest.mark.parametrize("year, month", [(2025, "04"), (2024, "01"), (2025, "06")])
def test_merging_any_month_gives_all_months(spark, sf0001, workspace, year, month):
    for _ in range(2):
        merged = jobs.gold_month_merge(spark, sf0001, year, month, workspace)
        assert_same_rows(rows_of_spark(merged), rows_of_spark(jobs.gold_by_month(spark, sf0001)))


def test_month_build_leaves_tables_view_and_report(spark, sf0001, workspace):
    gold = rows_of_spark(jobs.month_build(spark, sf0001, workspace=workspace))
    bronze, silver, report = (spark.read.parquet(workspace.path(t)) for t in ("bronze_trips", "silver_trips", "trips_tests"))
    raw = jobs.read_raw_trips(spark, sf0001).where("year = 2025 AND month = '04'")
    assert bronze.exceptAll(raw).isEmpty() and bronze.count() == raw.count()
    assert_same_rows(rows_of_spark(silver), rows_of_spark(lakehouse.silver(raw)))
    assert_same_rows(rows_of_spark(report), rows_of_spark(lakehouse.trip_tests(silver)))
    assert_same_rows(gold, rows_of_spark(spark.table("gold_trips")))


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "sf01"])
def test_forecast_is_as_good_as_plain_means_and_sees_no_later_trips(spark, request, scale):
    import calendar
    import datetime as dt

    data_dir = request.getfixturevalue(scale)
    trips = lakehouse.silver(jobs.read_raw_trips(spark, data_dir)).groupBy("year", "month", "PULocationID", "trip_date").count().toPandas()
    months = sorted(set(zip(trips.year, trips.month)))
    target, earlier = months[-1], months[:-1]
    days = {m: calendar.monthrange(int(m[0]), int(m[1]))[1] for m in months}
    file_month = list(zip(trips.year, trips.month))
    expected = {(r.PULocationID, r.trip_date): r.expected_trips for r in jobs.zone_demand_forecast(spark, data_dir).collect()}
    zones = set(trips[[m in earlier for m in file_month]].PULocationID)
    dates = [dt.date(int(target[0]), int(target[1]), d + 1) for d in range(days[target])]
    assert set(expected) == {(z, d) for z in zones for d in dates} and min(expected.values()) >= 0
    actual = {(z, d): n for z, d, n in trips[[m == target for m in file_month]][["PULocationID", "trip_date", "count"]].itertuples(index=False)}

    def error(guess):
        return sum((guess(z, d) - actual.get((z, d), 0)) ** 2 for z, d in expected)

    def mean_of(chosen):
        sums = trips[[m in chosen for m in file_month]].groupby("PULocationID")["count"].sum() / sum(days[m] for m in chosen)
        return lambda z, d: sums.get(z, 0.0)

    assert error(lambda z, d: expected[z, d]) <= 1.02 * min(error(mean_of(earlier)), error(mean_of(earlier[-1:])))
    cut = lakehouse.silver(jobs.read_raw_trips(spark, data_dir).where(F.struct("year", "month") < F.struct(F.lit(int(target[0])).cast("bigint"), F.lit(target[1]))))
    assert {(r.PULocationID, r.trip_date): r.expected_trips for r in forecast_pickups(cut, int(target[0]), target[1]).collect()} == expected
