"""Student history, price levels, zone demand and the whole user flow."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.jobs import cdc, inflation, trips
from quarry.plans import cdc as cdc_plans
from quarry.plans.cdc_history import CDC_HISTORY_SQL, DAY_MS, history
from quarry.plans.inflation import INFLATION_PRICE_INDEX_SQL, price_index
from quarry.plans.trip_reports import ZONE_DEMAND_SQL, zone_demand
from quarry.plans.lakehouse import silver
from tests.compare import assert_same_rows, duckdb_tables, rows_of_duckdb, rows_of_spark
from tests.helpers import message, messages_df, trip, trips_df


@pytest.mark.parametrize("job, sql, table", [(cdc.state_history, CDC_HISTORY_SQL, "student_changes"),
                                             (inflation.price_index, INFLATION_PRICE_INDEX_SQL, "inflation_observations"),
                                             (trips.zone_demand, ZONE_DEMAND_SQL, "trip_records")])
def test_results_match_sql(spark, sf0001, odd, job, sql, table):
    for folder in (sf0001, odd):
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duckdb(duckdb_tables(folder, [table]), sql))


def _event(offset, op, ts_ms, name=None, student=1):
    image = {"id": student, "name": name}
    return message({"before": image if op == "d" else None, "after": None if op == "d" else image, "op": op, "ts_ms": ts_ms},
                   offset=offset, topic=cdc_plans.STUDENT_TOPIC)


def test_history_spans(spark):
    day = DAY_MS
    events = [_event(0, "c", 5, "Ada"), _event(1, "u", 7, "Ada"), _event(2, "u", day + 1, "Ada"), _event(3, "u", day + 2, "Bo"),
              _event(4, "d", 4 * day), _event(5, "c", 9 * day, "Bo"), _event(6, "u", 9 * day + 1, None), _event(7, "c", 5, "Ada"),
              _event(8, "d", 3, student=2), _event(9, "c", 6, "", student=2)]
    spans = history(cdc_plans.student_events(messages_df(spark, events)))
    assert sorted(map(tuple, spans.collect()), key=lambda r: (r[0], r[2])) == [
        (1, "Ada", 5, day + 2), (1, "Bo", day + 2, 4 * day), (1, "Bo", 9 * day, 9 * day + 1), (1, None, 9 * day + 1, None), (2, "", 6, None)]


def test_history_covers_the_state_at_any_time(spark, sf0001):
    spans = cdc.state_history(spark, sf0001)
    at = cdc.DEFAULT_AS_OF_MS
    then = spans.where(f"valid_from_ms <= {at} and coalesce(valid_to_ms > {at}, true)").select("id", "name")
    assert_same_rows(rows_of_spark(then), rows_of_spark(cdc.state_at_time(spark, sf0001, at)))


def test_price_index_breaks_at_missing_years(spark):
    facts = spark.createDataFrame([("A", "I", 2000, 10.0), ("A", "I", 2000, 5.0), ("A", "I", 2001, -50.0), ("A", "I", 2003, 20.0)],
                                  "country_code string, indicator_code string, year int, inflation_rate double")
    assert [(y, s, round(p, 9)) for _, _, y, s, p in price_index(facts).orderBy("year").collect()] == [
        (2000, 2000, 110.0), (2001, 2000, 55.0), (2003, 2003, 120.0)]


def test_zone_demand_counts_dates_without_trips(spark):
    rows = trips_df(spark, [trip(), trip(), trip(fare_amount=0.0), trip(tpep_pickup_datetime=dt.datetime(2025, 4, 7, 23, 5), month="05")])
    # April and May 2025 together have nine Thursdays and eight Mondays.
    assert sorted(map(tuple, zone_demand(silver(rows), rows).collect())) == [(132, 1, 23, 1, 1 / 8), (132, 4, 8, 2, 2 / 9)]
