"""Sales CSV exports: clean the headers, bind values by header name, type and quarantine.

Input is the files' text, one row per physical line. Each file's header (line 1) is split
into names, the twelve spaced names get underscores, and each column's position is found
once per file; every data line is joined to its file's positions, so values bind by name
even when a file orders its columns differently.
The join is on the file name. Jobs store the positions, one short row per file, before the join:
Spark then knows how small they are and broadcasts them, so the text lines need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.schemas import (
    SALES_COLUMNS,
    SALES_INTEGER_COLUMNS,
    SALES_MONEY_COLUMNS,
    SALES_RENAMED_HEADERS,
    SALES_SCHEMA,
)
from quarry.sources.csv_text import parse_lines

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_header(header: Column) -> Column:
    """Spaces become underscores in the twelve known names; other names pass through."""
    known = F.array(*[F.lit(h) for h in SALES_RENAMED_HEADERS])
    return F.transform(header, lambda h: F.when(F.array_contains(known, h), F.replace(h, F.lit(" "), F.lit("_")))
                       .otherwise(h))


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: how many columns its header has, and where each of the 14 sales columns stands."""
    cleaned = clean_header(F.col("header"))
    return parse_lines(lines)[0].select("file_name", F.size(cleaned).alias("_width"),
                                        *[F.array_position(cleaned, F.lit(c)).cast("int").alias(f"_pos_{c}") for c in SALES_COLUMNS])


def bind_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields bound by header name (text) and its checks.

    ``headers`` holds the :func:`header_positions` of the files.

    Columns: file_name, line_no, line, the 14 sales columns as text, ``field_count_ok``
    and ``numbers_ok``.
    """
    bound = parse_lines(lines)[1].join(headers, "file_name")
    values = [F.when(F.col(f"_pos_{c}") > 0, F.get(F.col("fields"), F.col(f"_pos_{c}") - 1)).alias(c)
              for c in SALES_COLUMNS]
    rows = bound.select("file_name", "line_no", "line",
                        (F.size("fields") == F.col("_width")).alias("field_count_ok"), *values)
    return rows.withColumn("numbers_ok", numbers_ok())


def numbers_ok() -> Column:
    """True when Order ID and Units Sold are integers and the five money columns decimal numbers."""
    ok = F.lit(True)
    for c in SALES_INTEGER_COLUMNS:
        ok = ok & F.coalesce(F.col(c).rlike(INTEGER_TEXT) & F.col(c).try_cast("bigint").isNotNull(), F.lit(False))
    for c in SALES_MONEY_COLUMNS:
        ok = ok & F.coalesce(F.col(c).rlike(DECIMAL_TEXT), F.lit(False))
    return ok


def export_rows(bound: DataFrame) -> DataFrame:
    """Lines whose field count matches their header: file_name and the 14 text values."""
    return bound.where("field_count_ok").select("file_name", "line_no", *SALES_COLUMNS)


def typed_sales(text_rows: DataFrame) -> DataFrame:
    """The 14 sales columns cast to the table types; rows must have passed the number checks."""
    return text_rows.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields])


def loadable(bound: DataFrame) -> DataFrame:
    return bound.where(F.col("field_count_ok") & F.col("numbers_ok"))


def rejects(bound: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: file_name, line_no, line, reason."""
    reason = F.when(~F.col("field_count_ok"), "field_count").when(~F.col("numbers_ok"), "bad_number")
    return (bound.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def summary(sales_rows: DataFrame) -> DataFrame:
    """Per (Region, Item_Type): distinct orders, units, revenue, cost, profit and profit margin.

    A two-phase aggregate; the distinct order count groups by the order id first, with
    partial aggregation, so a region holding most lines costs one partial row per task.
    """
    return (sales_rows.groupBy("Region", "Item_Type")
            .agg(F.count_distinct("Order_ID").alias("orders"), F.sum("Units_Sold").alias("units"),
                 F.sum("Total_Revenue").alias("revenue"), F.sum("Total_Cost").alias("cost"),
                 F.sum("Total_Profit").alias("profit"))
            .withColumn("margin", F.when(F.col("revenue") != 0, F.col("profit") / F.col("revenue"))))


def real_revenue(sales_rows: DataFrame, observations: DataFrame, indicator: str = "CPI.ANNUAL.PCT") -> DataFrame:
    """Revenue per country and order year, and the same in prices of the latest order year.

    Order lines that are equal in all columns count once. Prices rise by each year's inflation rate after the
    order year; the largest rate of a year counts, and 0 means that there is none. ``real_revenue`` is null
    if a rate on the way, the order's year or the country's code is unknown.
    """
    year = F.year(F.try_to_timestamp("Order_Date", F.lit("M/d/yyyy"))).alias("order_year")
    totals = sales_rows.distinct().groupBy("Country", year).agg(F.sum("Total_Revenue").cast("double").alias("revenue")).checkpoint()
    base_year = totals.agg(F.max("order_year")).first()[0]
    codes = (observations.groupBy(F.col("country_name").alias("Country")).agg(F.min("country_code").alias("country_code"), F.max("country_code").alias("other"))
             .where("country_code = other").drop("other"))
    rates = (observations.where((F.col("indicator_code") == indicator) & (F.col("inflation_rate") != 0))
             .groupBy("country_code", "year").agg(F.max("inflation_rate").alias("rate")))
    later = F.when(F.col("order_year") < base_year, F.sequence(F.col("order_year") + 1, F.lit(base_year)))
    coded = totals.join(codes, "Country", "left")
    growth = (coded.withColumn("year", F.explode(later)).join(rates, ["country_code", "year"])
              .groupBy("Country", "order_year").agg(F.product(1 + F.col("rate") / 100).alias("growth"), F.count("*").alias("known")))
    joined = coded.join(growth, ["Country", "order_year"], "left")
    complete = F.col("country_code").isNotNull() & (F.coalesce("known", F.lit(0)) == F.lit(base_year) - F.col("order_year"))
    return joined.select("Country", "order_year", "country_code", F.lit(base_year).cast("int").alias("base_year"), "revenue",
                         F.when(complete, F.col("revenue") * F.coalesce("growth", F.lit(1.0))).alias("real_revenue"))


# DuckDB statement over the views ``sales`` (loaded lines) and ``inflation_observations``, for tests.
REAL_REVENUE_SQL = """
WITH s AS (SELECT Country, year(try_strptime(Order_Date, '%m/%d/%Y')) AS order_year, sum(Total_Revenue) AS revenue
           FROM (SELECT DISTINCT * FROM sales) GROUP BY ALL),
     b AS (SELECT max(order_year) AS base_year FROM s),
     c AS (SELECT country_name, min(country_code) AS code FROM inflation_observations GROUP BY 1 HAVING count(DISTINCT country_code) = 1),
     r AS (SELECT country_code, year, max(inflation_rate) AS rate FROM inflation_observations
           WHERE indicator_code = 'CPI.ANNUAL.PCT' AND inflation_rate <> 0 GROUP BY ALL)
SELECT Country, CAST(order_year AS INTEGER) AS order_year, code AS country_code, CAST(base_year AS INTEGER) AS base_year, revenue,
       CASE WHEN code IS NOT NULL AND (SELECT count(*) FROM r WHERE country_code = code AND year > order_year AND year <= base_year) = base_year - order_year
            THEN revenue * coalesce((SELECT product(1 + rate / 100) FROM r WHERE country_code = code AND year > order_year AND year <= base_year), 1) END AS real_revenue
FROM s CROSS JOIN b LEFT JOIN c ON c.country_name = s.Country
"""
