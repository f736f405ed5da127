"""Sales CSV: parsing and binding by header name, checked against Python's csv module."""

from __future__ import annotations

import csv
import re
import tempfile
from collections import Counter

import pytest

from quarry.jobs import sales as jobs
from quarry.plans import sales
from quarry.schemas import SALES_COLUMNS, SALES_RENAMED_HEADERS
from tests.compare import assert_same_rows, duckdb_tables, rows_of_duckdb, rows_of_spark
from tests.helpers import write_table

INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def brute_force(lines):
    """Parse (file, line_no, line) rows one by one with the csv module."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    exported, loaded, rejects = [], [], []
    for f, rows in by_file.items():
        rows.sort()
        text = {n: line[:-1] if line.endswith("\r") else line for n, line in rows}
        header = [h.replace(" ", "_") if h in SALES_RENAMED_HEADERS else h for h in next(csv.reader([text[1]]))]
        for n, line in rows:
            if n == 1 or text[n] == "":
                continue
            fields = next(csv.reader([text[n]]))
            if len(fields) != len(header):
                rejects.append((f, n, line, "field_count"))
                continue
            record = dict(zip(header, fields))
            values = tuple(record.get(c) for c in SALES_COLUMNS)
            exported.append(values)
            ok = all(INTEGER.match(record.get(c) or "") for c in ("Order_ID", "Units_Sold")) and all(
                DECIMAL.match(record.get(c) or "") for c in ("Unit_Price", "Unit_Cost", "Total_Revenue",
                                                             "Total_Cost", "Total_Profit"))
            if ok:
                loaded.append(values)
            else:
                rejects.append((f, n, line, "bad_number"))
    return exported, loaded, rejects


# Invented export lines, made up for the test: reordered headers, quotes, a stray comma,
# 'N/A' units, a carriage return and a blank line.
LINES = [
    ("a.csv", 1, "Region,Country,Item Type,Sales Channel,Order Priority,Order Date,Order ID,Ship Date,Units Sold,"
                 "Unit Price,Unit Cost,Total Revenue,Total Cost,Total Profit"),
    ("a.csv", 2, 'Europe,"Nod, Isles","Baby ""Food""",Online,H,1/2/2010,100000001,1/9/2010,5,1.50,1.00,7.50,5.00,2.50'),
    ("a.csv", 3, "Asia,Kor,Snacks,Offline,L,1/2/2010,100000002,1/9/2010,N/A,1.50,1.00,7.50,5.00,2.50"),
    ("a.csv", 4, "Asia,Kor,Snacks,Offline,L,1/2/2010,100000003,1/9/2010,5,1.50,1.00,7.50,5.00,2.50,"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "Asia, Kor ,Snacks,Offline,L,1/2/2010,100000004,1/9/2010,5,1.50,1.00,7.50,5.00,2.50\r"),
    ("b.csv", 1, "Order ID,Units Sold,Unit Price,Unit Cost,Total Revenue,Total Cost,Total Profit,Region,Country,"
                 "Item Type,Sales Channel,Order Priority,Order Date,Ship Date"),
    ("b.csv", 2, "100000005,3,2.00,1.00,6.00,3.00,3.00,Africa,Mali,Fruits,Online,M,2/2/2012,2/5/2012"),
]


def test_small_files_against_brute_force(spark, table_dir, workspace):
    write_table(spark.createDataFrame(LINES, "file_name string, line_no bigint, line string"), table_dir,
                "sales_csv_text")
    exported, loaded, rejects = brute_force(LINES)
    got_export = [tuple(r) for r in jobs.export_csv(spark, table_dir, workspace).collect()]
    assert Counter(got_export) == Counter(exported)
    got_rejects = [tuple(r) for r in jobs.quarantine_rejects(spark, table_dir, workspace).collect()]
    assert sorted(got_rejects) == sorted(rejects)
    got_load = jobs.load_sales(spark, table_dir, workspace).collect()
    assert len(got_load) == len(loaded) == 3
    mali = [r for r in got_load if r.Country == "Mali"][0]
    assert (mali.Order_ID, mali.Units_Sold, mali.Total_Profit, mali.Region) == (100000005, 3, 3.0, "Africa")
    assert {r.Country for r in got_load} == {"Nod, Isles", "Mali", " Kor "}


def test_export_files_have_one_header(spark, table_dir, workspace):
    write_table(spark.createDataFrame(LINES, "file_name string, line_no bigint, line string"), table_dir,
                "sales_csv_text")
    jobs.export_csv(spark, table_dir, workspace)
    texts = spark.read.text(workspace.path("sales_csv_clean")).collect()
    headers = [r.value for r in texts if r.value.startswith("Region,Country,Item_Type")]
    files = spark.read.text(workspace.path("sales_csv_clean")).selectExpr("input_file_name() AS f").distinct().count()
    assert len(headers) == files


def test_full_scale_against_brute_force(spark, sf01, workspace):
    lines = [tuple(r) for r in spark.read.parquet(f"{sf01}/sales_csv_text.parquet").collect()]
    exported, loaded, rejects = brute_force(lines)
    assert Counter(tuple(r) for r in jobs.export_csv(spark, sf01, workspace).collect()) == Counter(exported)
    assert sorted(tuple(r) for r in sales.rejects(jobs._bound(spark, sf01)).collect()) == sorted(rejects)
    assert jobs.load_sales(spark, sf01, workspace).count() == len(loaded)
    assert {r[3] for r in rejects} == {"field_count", "bad_number"}


def test_summary_against_brute_force(spark, sf01):
    lines = [tuple(r) for r in spark.read.parquet(f"{sf01}/sales_csv_text.parquet").collect()]
    _, loaded, _ = brute_force(lines)
    index = {c: i for i, c in enumerate(SALES_COLUMNS)}
    expected = {}
    for row in loaded:
        key = (row[index["Region"]], row[index["Item_Type"]])
        acc = expected.setdefault(key, [set(), 0, 0.0, 0.0, 0.0])
        acc[0].add(int(row[index["Order_ID"]]))
        acc[1] += int(row[index["Units_Sold"]])
        acc[2] += float(row[index["Total_Revenue"]])
        acc[3] += float(row[index["Total_Cost"]])
        acc[4] += float(row[index["Total_Profit"]])
    got = {(r.Region, r.Item_Type): r for r in jobs.sales_summary(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for key, (orders, units, revenue, cost, profit) in expected.items():
        r = got[key]
        assert (r.orders, r.units) == (len(orders), units)
        assert abs(r.revenue - revenue) < 1e-6 * max(1, revenue) and abs(r.profit - profit) < 1e-6 * max(1, abs(profit))
        assert abs(r.margin - profit / revenue) < 1e-9


def test_two_loads_store_every_line_once_and_keep_both_rejects(spark, workspace, scratch):
    header = "Region,Country,Item Type,Sales Channel,Order Priority,Order Date,Order ID,Ship Date,Units Sold,Unit Price,Unit Cost,Total Revenue,Total Cost,Total Profit"
    for name, order in (("a.csv", 111111111), ("b.csv", 222222222)):
        # Order lines made up for this test; the second one has too few fields.
        lines = [header, f"Asia,Nepal,Snacks,Online,M,1/2/2014,{order},1/9/2014,3,2.5,1.5,7.5,4.5,3.0", "Asia,Nepal"]
        folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
        write_table(spark.createDataFrame([(name, i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string"),
                    folder, "sales_csv_text")
        jobs.load_sales(spark, folder, workspace=workspace)
    assert spark.read.parquet(workspace.path("sales")).count() == 2
    assert spark.read.parquet(workspace.path("sales_csv_rejects")).count() == 2


def test_text_lines_are_not_shuffled_to_meet_their_headers(spark, sf001, workspace):
    """The threshold lies between the stored headers and the text lines."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "25000")
    try:
        plan = jobs._bound(spark, sf001, workspace)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_real_revenue_matches_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    con = duckdb_tables(data_dir, ["inflation_observations"])
    loaded = jobs.load_sales(spark, data_dir).toPandas()
    con.register("sales", loaded)
    assert_same_rows(rows_of_spark(jobs.real_revenue(spark, data_dir)), rows_of_duckdb(con, sales.REAL_REVENUE_SQL))


def test_real_revenue_needs_every_rate(spark):
    # Invented countries and orders.
    columns = sales.SALES_SCHEMA.fieldNames()
    orders = [("A", "1/2/2010", 100.0), ("A", "1/2/2010", 100.0), ("A", "12/31/2012", 10.0), ("A", "2/30/2011", 5.0), ("B", "1/1/2010", 7.0), ("C", "1/1/2012", 1.0)]
    rows = spark.createDataFrame([tuple({"Country": c, "Order_Date": d, "Total_Revenue": r}.get(x) for x in columns) for c, d, r in orders], sales.SALES_SCHEMA)
    rates = [("a", "A", 2011, 10.0), ("a", "A", 2011, 0.0), ("a", "a", 2012, 100.0), ("b", "B", 2011, 3.0), ("b", "B", 2012, 0.0)]
    observed = spark.createDataFrame([(*r, "CPI.ANNUAL.PCT") for r in rates], "country_code string, country_name string, year int, inflation_rate double, indicator_code string")
    got = {(r.Country, r.order_year): (r.revenue, r.real_revenue and round(r.real_revenue, 9)) for r in sales.real_revenue(rows, observed).collect()}
    assert got == {("A", 2010): (100.0, 220.0), ("A", 2012): (10.0, 10.0), ("A", None): (5.0, None), ("B", 2010): (7.0, None), ("C", 2012): (1.0, None)}
