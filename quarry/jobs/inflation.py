"""Inflation warehouse jobs: staged views, stamped warehouse views, the typed load, tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import load_timestamp, run_instant
from quarry.jobs.trips import run_trip_tests
from quarry.operators.quality import raise_on_failures
from quarry.plans import inflation as inf
from quarry.plans import lakehouse
from quarry.schemas import INFLATION_SCHEMA
from quarry.session import Workspace, resolve
from quarry.sinks.tables import publish_view, replace_table, write_sorted_table
from quarry.sources.tables import read_table

SOURCE = "inflation_observations"


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE, INFLATION_SCHEMA)


def stg_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish view stg_countries: distinct (country_code, country_name) pairs."""
    return publish_view(inf.stg_countries(_source(spark, data_dir)), "stg_countries")


def stg_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish view stg_inflation: observations with a real (non-zero, non-null) rate."""
    return publish_view(inf.stg_inflation(_source(spark, data_dir)), "stg_inflation")


def dwh_countries(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish view dwh_countries: stg_countries with the run's load_dt."""
    return publish_view(inf.stamped(stg_countries(spark, data_dir), load_timestamp(as_of)), "dwh_countries")


def dwh_inflation(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Publish view dwh_inflation: stg_inflation with the run's load_dt."""
    return publish_view(inf.stamped(stg_inflation(spark, data_dir), load_timestamp(as_of)), "dwh_inflation")


def build_models(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The four views of one run, sharing one load_dt."""
    instant = run_instant(as_of, whole_seconds=as_of is None)
    return {
        "stg_countries": stg_countries(spark, data_dir),
        "stg_inflation": stg_inflation(spark, data_dir),
        "dwh_countries": dwh_countries(spark, data_dir, instant),
        "dwh_inflation": dwh_inflation(spark, data_dir, instant),
    }


def source_load(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the raw observations as a typed table stored in (country_code, year) order.

    Returns the stored rows in that order.
    """
    ws = resolve(spark, data_dir, workspace)
    keys = ["country_code", "year"]
    stored = write_sorted_table(inf.typed_source(_source(spark, data_dir)), ws, "inflation_observations_typed", keys)
    # Files are read back in size order; the (fixed-size) result is returned in key order.
    return stored.orderBy(*keys)


def model_tests(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                workspace: Workspace | None = None) -> DataFrame:
    """The scheduled test run: like :func:`model_test_report`, but it fails when any test fails.

    It raises :class:`~quarry.operators.quality.DataTestFailure` once the report is written.
    """
    return raise_on_failures(model_test_report(spark, data_dir, as_of, workspace))


def model_test_report(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                      workspace: Workspace | None = None) -> DataFrame:
    """Build the models, run the seven tests and write the report to table inflation_tests."""
    ws = resolve(spark, data_dir, workspace)
    m = build_models(spark, data_dir, as_of)
    return replace_table(inf.model_tests(m["stg_countries"], m["stg_inflation"],
                                         m["dwh_countries"], m["dwh_inflation"]), ws, "inflation_tests")


def duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.repeated_codes(stg_countries(spark, data_dir))


def duplicate_facts(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return inf.repeated_facts(dwh_inflation(spark, data_dir, as_of))


def zero_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.zero_rates(stg_inflation(spark, data_dir))


def latest_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.latest_by_country(stg_inflation(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.year_over_year(stg_inflation(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.price_index(stg_inflation(spark, data_dir))


def region_year_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.region_year_avg(stg_inflation(spark, data_dir))


def countries_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return inf.countries_without_data(_source(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str, year: int = lakehouse.DEFAULT_YEAR,
                   month: str = lakehouse.DEFAULT_MONTH, as_of: dt.datetime | None = None,
                   workspace: Workspace | None = None) -> DataFrame:
    """Both projects' tests in one report: suite, test_name, failures, passed."""
    inflation = model_test_report(spark, data_dir, as_of, workspace).select(
        F.lit("inflation").alias("suite"), "test_name", "failures")
    trips = run_trip_tests(spark, data_dir, year, month).select(
        F.lit("trips").alias("suite"), "test_name", "failures")
    return inflation.unionByName(trips).withColumn("passed", F.col("failures") == 0)
