"""Trip lake: month parsing from object keys, month arithmetic, backfill and the monthly loader."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.functions.dates import months_before
from tests.helpers import trip, trips_df, write_table

LISTING_SCHEMA = "bucket string, key string, size bigint, last_modified timestamp_ntz, etag string"
T = dt.datetime(2025, 1, 1)


def listing(spark, rows):
    """An object listing of invented keys, made up for the test."""
    return spark.createDataFrame([(b, k, 1, T, "e") for b, k in rows], LISTING_SCHEMA)


@pytest.mark.parametrize("day, expected", [(dt.date(2025, 1, 31), (2024, 11)), (dt.date(2025, 2, 15), (2024, 12)),
                                           (dt.date(2025, 3, 1), (2025, 1))])
def test_month_two_months_back(day, expected):
    assert months_before(day, 2) == expected


def _lake_inputs(spark, folder):
    rows = [("lake", "yellow_tripdata/year=2024/month=12/yellow_tripdata_2024-12.parquet"),
            ("trip-data", "yellow_tripdata_2024-12.parquet"), ("trip-data", "yellow_tripdata_2025-01.parquet"),
            ("trip-data", "yellow_tripdata_2025-02.parquet")]
    write_table(listing(spark, rows), folder, "lake_objects")
    trips = [trip(year=2024, month="12"), trip(year=2025, month="01"), trip(year=2025, month="01"),
             trip(year=2025, month="02")]
    write_table(trips_df(spark, trips), folder, "trip_records")


def _update_inputs(spark, folder, etags, trips):
    files = [("trip-data", f"yellow_tripdata_{m}.parquet", 1, dt.datetime(2025, 3, 1), etag) for m, etag in etags.items()]
    write_table(spark.createDataFrame(files, "bucket string, key string, size bigint, last_modified timestamp_ntz, etag string"), folder, "lake_objects")
    write_table(trips_df(spark, trips), folder, "trip_records")
