"""Models published in the catalog: found by name from other sessions, replaced by later runs."""

from __future__ import annotations

import datetime as dt

from quarry.jobs import inflation, trips
from quarry.jobs.models import publish_models
from quarry.sinks.catalog import qualified
from tests.helpers import trip, trips_df, write_table

COLUMNS = ("country_code string, country_name string, region string, sub_region string, intermediate_region string, "
           "indicator_code string, indicator_name string, year int, inflation_rate double")


def _rows(df):
    return sorted(map(str, df.collect()))


def _tables(spark, folder):
    write_table(trips_df(spark, [trip(), trip(fare_amount=30.0), trip(fare_amount=0.0), trip(month="05", fare_amount=9.0)]),
                folder, "trip_records")
    facts = [("AA", "A land", "R", "S", None, "I", "Index", 2020, 2.5), ("AA", "A land", "R", "S", None, "I", "Index", 2021, 0.0),
             ("BB", "B land", "R", "S", None, "I", "Index", 2020, None)]
    write_table(spark.createDataFrame(facts, COLUMNS), folder, "inflation_observations")


def test_models_are_published_for_other_sessions(spark, table_dir, workspace):
    _tables(spark, table_dir)
    as_of = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    report = {r["model"]: (r["kind"], r["rows"]) for r in publish_models(spark, table_dir, as_of=as_of, workspace=workspace).collect()}
    assert report == {"bronze_trips": ("table", 3), "silver_trips": ("table", 2), "gold_trips": ("view", 1), "stg_countries": ("view", 2),
                      "stg_inflation": ("view", 1), "dwh_countries": ("view", 2), "dwh_inflation": ("view", 1)}
    other = spark.newSession()
    for name in report:
        assert not next(t for t in other.catalog.listTables() if t.name == name).isTemporary
    assert _rows(other.table("gold_trips")) == _rows(trips.publish_gold(spark, table_dir, workspace=workspace))
    assert _rows(other.table("dwh_inflation")) == _rows(inflation.dwh_inflation(spark, table_dir, as_of))
    assert _rows(other.table("stg_countries")) == _rows(inflation.stg_countries(spark, table_dir))


def test_a_later_run_replaces_rows_and_views_follow(spark, table_dir, workspace):
    _tables(spark, table_dir)
    publish_models(spark, table_dir, workspace=workspace)
    report = {r["model"]: r["rows"] for r in publish_models(spark, table_dir, month="05", workspace=workspace).collect()}
    assert (report["bronze_trips"], report["silver_trips"], report["gold_trips"]) == (1, 1, 1)
    assert [r["total_fare"] for r in spark.table(qualified(spark, "gold_trips")).collect()] == [9.0]
    report = {r["model"]: r["rows"] for r in publish_models(spark, table_dir, month="07", workspace=workspace).collect()}
    assert (report["bronze_trips"], report["silver_trips"], report["gold_trips"]) == (0, 0, 0)
