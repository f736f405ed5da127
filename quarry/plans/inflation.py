"""Inflation warehouse: staged country dimension and facts, stamped warehouse copies, tests.

- stg_countries: every distinct (country_code, country_name) of the source, zero rates included.
- stg_inflation: source rows whose rate is not the 0 'no data' sentinel (null dropped), without the name.
- dwh_countries / dwh_inflation: the staged models plus one load timestamp for the run.
- tests: not-null, unique and unique-combination tests, and the zero-sentinel search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import quality
from quarry.schemas import INFLATION_SCHEMA, STG_INFLATION_COLUMNS


def typed_source(observations: DataFrame) -> DataFrame:
    """The nine source columns cast to their declared types, values unchanged."""
    return observations.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in INFLATION_SCHEMA.fields])


def stg_countries(observations: DataFrame) -> DataFrame:
    return observations.select("country_code", "country_name").distinct()


def stg_inflation(observations: DataFrame) -> DataFrame:
    return observations.where(F.col("inflation_rate") != 0).select(STG_INFLATION_COLUMNS)


def stamped(model: DataFrame, load_dt: Column) -> DataFrame:
    """A model with ``load_dt`` appended; the caller passes one value for the whole run."""
    return model.withColumn("load_dt", load_dt)


def repeated_codes(countries: DataFrame) -> DataFrame:
    """Country codes held by more than one row of the dimension (nulls ignored)."""
    return quality.repeated_values(countries, ["country_code"], "n_records", skip_nulls=True)


def repeated_facts(dwh_facts: DataFrame) -> DataFrame:
    """(country_code, year, load_dt) combinations held by more than one fact row; nulls grouped."""
    return quality.repeated_values(dwh_facts, ["country_code", "year", "load_dt"], "n_records", skip_nulls=False)


def zero_rates(stg_facts: DataFrame) -> DataFrame:
    """Staged facts with the 0 sentinel (negative zero included); empty for a correct model."""
    return stg_facts.where(F.col("inflation_rate") == 0).select("country_code", "inflation_rate")


def _count_where(df: DataFrame, condition: Column) -> DataFrame:
    return df.agg(F.count_if(condition).alias("failures"))


def _test(name: str, model: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("test_name"), F.lit(model).alias("model"),
                           F.col("failures").cast("bigint").alias("failures"))


def model_tests(countries: DataFrame, facts: DataFrame, dwh_countries: DataFrame,
                dwh_facts: DataFrame) -> DataFrame:
    """The seven tests, one row each: test_name, model, failures, status."""
    tests = [
        _test("unique_stg_countries_country_code", "stg_countries",
              repeated_codes(countries).agg(F.count(F.lit(1)).alias("failures"))),
        _test("not_null_stg_countries_country_code", "stg_countries",
              _count_where(countries, F.col("country_code").isNull())),
        _test("not_null_stg_inflation_country_code", "stg_inflation",
              _count_where(facts, F.col("country_code").isNull())),
        _test("not_null_dwh_countries_load_dt", "dwh_countries",
              _count_where(dwh_countries, F.col("load_dt").isNull())),
        _test("not_null_dwh_inflation_load_dt", "dwh_inflation",
              _count_where(dwh_facts, F.col("load_dt").isNull())),
        _test("unique_combination_dwh_inflation", "dwh_inflation",
              repeated_facts(dwh_facts).agg(F.count(F.lit(1)).alias("failures"))),
        _test("search_0_inflation", "stg_inflation",
              _count_where(facts, F.col("inflation_rate") == 0)),
    ]
    report = tests[0]
    for t in tests[1:]:
        report = report.unionByName(t)
    return quality.with_status(report)


def latest_by_country(stg_facts: DataFrame) -> DataFrame:
    """Per (country, indicator): latest year with data, its rate (largest of that year), years with data.

    One grouped aggregation: the greatest (year, rate) struct gives the latest year and,
    within it, the largest rate.
    """
    latest = F.max(F.struct("year", "inflation_rate"))
    return (stg_facts.groupBy("country_code", "indicator_code")
            .agg(latest.alias("l"), F.count_distinct("year").alias("years_with_data"))
            .select("country_code", "indicator_code", F.col("l.year").alias("latest_year"),
                    F.col("l.inflation_rate").alias("latest_rate"), "years_with_data"))


def region_year_avg(stg_facts: DataFrame) -> DataFrame:
    """Per (region, indicator, year): distinct countries, rows, mean, min and max rate."""
    return stg_facts.groupBy("region", "indicator_code", "year").agg(
        F.count_distinct("country_code").alias("countries"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("inflation_rate").alias("avg_rate"),
        F.min("inflation_rate").alias("min_rate"),
        F.max("inflation_rate").alias("max_rate"),
    )


def countries_without_data(observations: DataFrame) -> DataFrame:
    """Codes whose every source row has rate 0 or null, with their source row count.

    One pass over the source: a code is in the dimension exactly when it has source rows,
    and in the staged facts when one of them has a non-zero rate.
    """
    return (observations.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("source_rows"),
                 F.count_if(F.col("inflation_rate") != 0).alias("_with_data"))
            .where(F.col("_with_data") == 0).select("country_code", "source_rows"))


def year_over_year(stg_facts: DataFrame) -> DataFrame:
    """Per (country, indicator, year with data): the rate, the previous year with data and its rate, the change.

    A year's rate is the largest of its rows (reloaded repeats carry equal rates). The
    window partitions by (country, indicator), whose size is bounded by the number of
    years, after one pre-aggregation to a row per year.
    """
    yearly = stg_facts.groupBy("country_code", "indicator_code", "year").agg(
        F.max("inflation_rate").alias("inflation_rate"))
    series = Window.partitionBy("country_code", "indicator_code").orderBy("year")
    return yearly.select(
        "country_code", "indicator_code", "year", "inflation_rate",
        F.lag("year").over(series).alias("previous_year"),
        F.lag("inflation_rate").over(series).alias("previous_rate"),
    ).withColumn("change", F.col("inflation_rate") - F.col("previous_rate"))


def price_index(stg_facts: DataFrame) -> DataFrame:
    """Per (country, indicator, year with data): the price level, chained from the yearly rates.

    A run is a longest sequence of years with data that has no gap. Its index starts from 100 in the
    year before ``run_start``, so levels compare only within a run. A year's rate is the largest of
    its rows. Windows hold at most one row per year.
    """
    series = ["country_code", "indicator_code"]
    yearly = stg_facts.groupBy(*series, "year").agg(F.max("inflation_rate").alias("rate"))
    place = F.row_number().over(Window.partitionBy(*series).orderBy("year"))
    run = Window.partitionBy(*series, "run").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("run", F.col("year") - place).select(
        *series, "year", F.min("year").over(run).alias("run_start"),
        (F.product(1 + F.col("rate") / 100).over(run) * 100).alias("price_index"))


# DuckDB statements over the view ``inflation_observations``, for tests.
STG_COUNTRIES_SQL = "SELECT DISTINCT country_code, country_name FROM inflation_observations"
STG_INFLATION_SQL = ("SELECT country_code, region, sub_region, intermediate_region, indicator_code, indicator_name, "
                     "year, inflation_rate FROM inflation_observations WHERE inflation_rate <> 0")
INFLATION_SOURCE_LOAD_SQL = "SELECT * FROM inflation_observations"
DQ_UNIQUE_SQL = f"""
SELECT country_code, count(*) AS n_records FROM ({STG_COUNTRIES_SQL})
WHERE country_code IS NOT NULL GROUP BY country_code HAVING count(*) > 1
"""
DQ_ZERO_SENTINEL_SQL = f"SELECT country_code, inflation_rate FROM ({STG_INFLATION_SQL}) WHERE inflation_rate = 0"
INFLATION_TESTS_SQL = f"""
WITH c AS ({STG_COUNTRIES_SQL}), f AS ({STG_INFLATION_SQL})
SELECT test_name, model, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'unique_stg_countries_country_code' AS test_name, 'stg_countries' AS model,
         (SELECT count(*) FROM ({DQ_UNIQUE_SQL})) AS failures
  UNION ALL SELECT 'not_null_stg_countries_country_code', 'stg_countries', (SELECT count(*) FROM c WHERE country_code IS NULL)
  UNION ALL SELECT 'not_null_stg_inflation_country_code', 'stg_inflation', (SELECT count(*) FROM f WHERE country_code IS NULL)
  UNION ALL SELECT 'not_null_dwh_countries_load_dt', 'dwh_countries', 0
  UNION ALL SELECT 'not_null_dwh_inflation_load_dt', 'dwh_inflation', 0
  UNION ALL SELECT 'unique_combination_dwh_inflation', 'dwh_inflation',
         (SELECT count(*) FROM (SELECT country_code, year FROM f GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'search_0_inflation', 'stg_inflation', (SELECT count(*) FROM f WHERE inflation_rate = 0))
"""
INFLATION_LATEST_BY_COUNTRY_SQL = f"""
SELECT country_code, indicator_code, max(year) AS latest_year,
       max(inflation_rate) FILTER (WHERE year = max_year) AS latest_rate, count(DISTINCT year) AS years_with_data
FROM (SELECT *, max(year) OVER (PARTITION BY country_code, indicator_code) AS max_year FROM ({STG_INFLATION_SQL}))
GROUP BY country_code, indicator_code
"""
INFLATION_REGION_YEAR_AVG_SQL = f"""
SELECT region, indicator_code, year, count(DISTINCT country_code) AS countries, count(*) AS observations,
       avg(inflation_rate) AS avg_rate, min(inflation_rate) AS min_rate, max(inflation_rate) AS max_rate
FROM ({STG_INFLATION_SQL}) GROUP BY ALL
"""
COUNTRIES_WITHOUT_DATA_SQL = """
SELECT country_code, count(*) AS source_rows FROM inflation_observations GROUP BY country_code
HAVING count(*) FILTER (WHERE inflation_rate <> 0) = 0
"""
INFLATION_YOY_CHANGE_SQL = f"""
SELECT country_code, indicator_code, year, inflation_rate,
       lag(year) OVER w AS previous_year, lag(inflation_rate) OVER w AS previous_rate,
       inflation_rate - lag(inflation_rate) OVER w AS change
FROM (SELECT country_code, indicator_code, year, max(inflation_rate) AS inflation_rate FROM ({STG_INFLATION_SQL}) GROUP BY ALL)
WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)
"""
INFLATION_PRICE_INDEX_SQL = f"""
WITH yearly AS (SELECT country_code, indicator_code, year, max(inflation_rate) AS rate FROM ({STG_INFLATION_SQL}) GROUP BY ALL),
     runs AS (SELECT *, year - row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS run FROM yearly)
SELECT country_code, indicator_code, year, min(year) OVER w AS run_start, 100 * product(1 + rate / 100) OVER w AS price_index
FROM runs WINDOW w AS (PARTITION BY country_code, indicator_code, run ORDER BY year)
"""
