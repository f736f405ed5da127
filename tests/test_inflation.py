"""Inflation warehouse: staging rules, stamped models, tests and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.jobs import inflation as jobs
from quarry.operators.quality import DataTestFailure
from quarry.plans import inflation as inf
from quarry.schemas import INFLATION_SCHEMA
from tests.compare import assert_same_rows, duckdb_tables, rows_of_duckdb, rows_of_spark
from tests.helpers import write_table

AS_OF = dt.datetime(2025, 5, 1, 12, 30, 15, tzinfo=dt.timezone.utc)


def obs(code="AAA", name="Aland", year=2000, rate=1.0, indicator="CPI"):
    return (code, name, "Europe", "North", "", indicator, "Inflation", year, rate)


def test_staging_keeps_negative_and_nan_drops_zero_and_null(spark):
    rows = [obs(rate=2.5), obs(rate=-1.0), obs(rate=0.0), obs(rate=None), obs(rate=float("nan")), obs(rate=-0.0)]
    rates = [r.inflation_rate for r in inf.stg_inflation(spark.createDataFrame(rows, INFLATION_SCHEMA)).collect()]
    assert sorted(str(r) for r in rates) == ["-1.0", "2.5", "nan"]


def test_country_dimension_keeps_zero_only_countries_and_spellings(spark):
    rows = [obs("ZZZ", "Zed", rate=0.0), obs("AAA", "Aland"), obs("AAA", "ALAND"), obs("AAA", "Aland ")]
    countries = inf.stg_countries(spark.createDataFrame(rows, INFLATION_SCHEMA))
    assert countries.count() == 4
    assert [(r.country_code, r.n_records) for r in inf.repeated_codes(countries).collect()] == [("AAA", 3)]
    without = inf.countries_without_data(spark.createDataFrame(rows, INFLATION_SCHEMA)).collect()
    assert [(r.country_code, r.source_rows) for r in without] == [("ZZZ", 1)]


def test_unique_ignores_nulls_and_combination_groups_them(spark):
    countries = spark.createDataFrame([(None, "x"), (None, "y"), ("A", "a")], "country_code string, country_name string")
    assert inf.repeated_codes(countries).count() == 0
    facts = spark.createDataFrame([(None, 2000, AS_OF), (None, 2000, AS_OF)],
                                  "country_code string, year int, load_dt timestamp")
    assert [r.n_records for r in inf.repeated_facts(facts).collect()] == [2]


def test_load_stamp_is_one_value_per_run(spark, sf0001):
    models = jobs.build_models(spark, sf0001)
    stamps = set()
    for name in ("dwh_countries", "dwh_inflation"):
        stamps |= {r.load_dt for r in models[name].select("load_dt").distinct().collect()}
    assert len(stamps) == 1 and None not in stamps
    assert next(iter(stamps)).microsecond == 0
    fixed = jobs.dwh_inflation(spark, sf0001, AS_OF).select("load_dt").distinct().collect()
    assert [r.load_dt for r in fixed] == [AS_OF.replace(tzinfo=None)]


def test_latest_by_country_takes_largest_rate_of_latest_year(spark):
    rows = [obs(year=2000, rate=5.0), obs(year=2001, rate=1.0), obs(year=2001, rate=3.0), obs(year=2002, rate=0.0)]
    out = inf.latest_by_country(inf.stg_inflation(spark.createDataFrame(rows, INFLATION_SCHEMA))).first()
    assert (out.latest_year, out.latest_rate, out.years_with_data) == (2001, 3.0, 2)


def test_tests_report_and_failing_run(spark, table_dir, workspace):
    rows = [obs("AAA", "Aland", 2000, 1.0), obs("AAA", "ALAND", 2001, 1.0), obs("BBB", "Bel", 2000, 2.0)]
    write_table(spark.createDataFrame(rows, INFLATION_SCHEMA), table_dir, "inflation_observations")
    report = {r.test_name: (r.model, r.failures, r.status) for r in jobs.model_test_report(spark, table_dir, AS_OF,
                                                                                           workspace=workspace).collect()}
    assert len(report) == 7
    assert report["unique_stg_countries_country_code"] == ("stg_countries", 1, "fail")
    assert report["unique_combination_dwh_inflation"][1:] == (0, "pass")
    with pytest.raises(DataTestFailure):
        jobs.model_tests(spark, table_dir, AS_OF, workspace=workspace)


def test_source_load_is_stored_sorted(spark, sf0001, workspace):
    loaded = jobs.source_load(spark, sf0001, workspace)
    assert loaded.count() == spark.read.parquet(f"{sf0001}/inflation_observations.parquet").count()
    per_file = (spark.read.parquet(workspace.path("inflation_observations_typed")).withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min(F.struct("country_code", "year")).alias("lo"),
                                  F.max(F.struct("country_code", "year")).alias("hi")).orderBy("lo").collect())
    for a, b in zip(per_file, per_file[1:]):
        assert tuple(a.hi) <= tuple(b.lo)
    for path in [r.f for r in per_file]:
        keys = [(r.country_code, r.year) for r in spark.read.parquet(path).collect()]
        assert keys == sorted(keys)


def test_quality_report_has_eleven_rows(spark, sf0001, workspace):
    report = jobs.quality_report(spark, sf0001, as_of=AS_OF, workspace=workspace).collect()
    assert len(report) == 11
    assert {r.suite for r in report} == {"inflation", "trips"}
    assert all(r.passed == (r.failures == 0) for r in report)


CASES = [
    (jobs.stg_countries, inf.STG_COUNTRIES_SQL), (jobs.stg_inflation, inf.STG_INFLATION_SQL),
    (jobs.model_test_report, inf.INFLATION_TESTS_SQL), (jobs.duplicate_codes, inf.DQ_UNIQUE_SQL),
    (jobs.zero_sentinel, inf.DQ_ZERO_SENTINEL_SQL), (jobs.latest_by_country, inf.INFLATION_LATEST_BY_COUNTRY_SQL),
    (jobs.region_year_avg, inf.INFLATION_REGION_YEAR_AVG_SQL), (jobs.year_over_year, inf.INFLATION_YOY_CHANGE_SQL),
    (jobs.countries_without_data, inf.COUNTRIES_WITHOUT_DATA_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    con = duckdb_tables(odd, ["inflation_observations"])
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duckdb(con, sql))


def test_sorted_table_spreads_a_hot_group_of_copies(spark, workspace):
    from quarry.sinks.tables import write_sorted_table

    hot = spark.range(40_000).select(F.lit("HOT").alias("country_code"), F.lit(2000).alias("year")).repartition(8)
    rest = spark.range(100).select(F.format_string("C%03d", "id").alias("country_code"), F.lit(1999).alias("year"))
    write_sorted_table(hot.unionByName(rest), workspace, "sorted", ["country_code", "year"], num_partitions=8)
    per_file = (spark.read.parquet(workspace.path("sorted")).groupBy(F.input_file_name().alias("f"))
                .agg(F.count_if(F.col("country_code") == "HOT").alias("hot")).collect())
    assert max(r.hot for r in per_file) < 40_000
    assert sum(r.hot for r in per_file) == 40_000


def test_source_load_returns_rows_in_key_order(spark, sf0001, workspace):
    keys = [(r.country_code, r.year) for r in jobs.source_load(spark, sf0001, workspace).collect()]
    assert keys == sorted(keys)
