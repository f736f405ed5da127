"""Physical plans: filters reach the scan, only needed columns are read, partitions are pruned."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.jobs import trips as jobs
from quarry.plans import lakehouse
from quarry.schemas import TRIP_SCHEMA


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_gold_reads_only_its_columns_with_pushed_filters(spark, sf001, capsys):
    gold = lakehouse.gold(lakehouse.silver(jobs._trips(spark, sf001, 2025, "04")))
    plan = plan_of(gold, capsys)
    read_schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "tpep_pickup_datetime" not in read_schema and "fare_amount" in read_schema
    assert "GreaterThan(trip_distance,0.0)" in plan and "GreaterThan(fare_amount,0.0)" in plan
    assert "partial_sum" in plan


def test_month_read_prunes_lake_partitions(spark, sf0001, workspace, capsys):
    raw = jobs.read_raw_trips(spark, sf0001)
    raw.write.partitionBy("year", "month").parquet(workspace.path("lake"))
    month = spark.read.schema(TRIP_SCHEMA).parquet(workspace.path("lake")).where(
        (F.col("year") == 2025) & (F.col("month") == "04"))
    plan = plan_of(month, capsys)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    assert month.count() == raw.where((F.col("year") == 2025) & (F.col("month") == "04")).count()


def test_month_partitions_keep_declared_types(spark, sf0001, workspace):
    raw = jobs.read_raw_trips(spark, sf0001)
    raw.write.partitionBy("year", "month").parquet(workspace.path("lake"))
    back = spark.read.schema(TRIP_SCHEMA).parquet(workspace.path("lake"))
    assert dict(back.dtypes)["month"] == "string" and dict(back.dtypes)["year"] == "bigint"
    assert {r.month for r in back.select("month").distinct().collect()} == {
        r.month for r in raw.select("month").distinct().collect()}
