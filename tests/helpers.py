"""Building small input tables in the raw layouts, for tests.

Every row built here is made up for the tests: invented trips, messages and keys.
"""

from __future__ import annotations

import datetime as dt
import json

from quarry.schemas import MESSAGE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA


def trip(**values):
    """A trip row with plausible defaults; keyword arguments override columns."""
    base = {
        "VendorID": 1, "tpep_pickup_datetime": dt.datetime(2025, 4, 3, 8, 0, 0),
        "tpep_dropoff_datetime": dt.datetime(2025, 4, 3, 8, 10, 0), "passenger_count": 1,
        "trip_distance": 2.5, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 132,
        "DOLocationID": 7, "payment_type": 1, "fare_amount": 12.0, "extra": 0.0, "mta_tax": 0.5,
        "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 15.5,
        "congestion_surcharge": 2.5, "Airport_fee": 0.0, "cbd_congestion_fee": 0.75, "month": "04", "year": 2025,
    }
    base.update(values)
    return tuple(base[c] for c in TRIP_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def write_table(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def message(value, partition=0, offset=0, key=None, topic="users_created",
            timestamp=dt.datetime(2024, 1, 1, 0, 0)):
    """A message row; dict values are serialised to JSON text."""
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, dict):
        key = json.dumps(key)
    if isinstance(key, str):
        key = key.encode("utf-8")
    return (None if key is None else bytearray(key), None if value is None else bytearray(value),
            topic, partition, offset, timestamp, 0)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
