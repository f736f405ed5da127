"""User records: flattening, rejects, enrichment, publishing and the topic streams."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from quarry.functions.dates import parse_iso_instant
from tests.helpers import messages_df

UTC = dt.timezone.utc
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")

# A person made up for these tests.
PERSON = {
    "gender": "male", "nat": "NO", "phone": "55-01-77-20", "email": "odd.fjelltun@mail.test",
    "name": {"title": "Mr", "first": "Oddvar", "last": "Fjelltun"},
    "login": {"uuid": "7d0c", "username": "greenheron41"},
    "location": {"street": {"number": 803, "name": "Nedre Bakkevei"}, "city": "Vassenden", "state": "Vestland",
                 "country": "Norway", "postcode": "6847"},
    "dob": {"date": "1971-11-23T04:15:09.118Z", "age": 53}, "registered": {"date": "2011-06-02T17:40:51.002Z", "age": 13},
    "picture": {"medium": "https://pictures.test/m/41.jpg"},
}


def responses(spark, rows):
    return spark.createDataFrame([(i, dt.datetime(2025, 1, 1), s, b) for i, (s, b) in enumerate(rows)],
                                 "response_id bigint, fetched_at timestamp_ntz, status int, body string")


def body(user):
    return json.dumps({"results": [user], "info": {"page": 1}})


def _topic(spark, folder, batches):
    """Writes each list of messages as its own file, so a stream sees them as separate micro-batches."""
    for i, rows in enumerate(batches):
        messages_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/part{i}")


def test_a_time_without_a_date_is_no_birth_date(spark):
    rows = spark.createDataFrame([("12:30",), ("1971-11-23T04:15:09.118Z",)], "dob string")
    assert [r.born is None for r in rows.select(parse_iso_instant("dob").alias("born")).collect()] == [True, False]


def test_live_message_times_become_utc_whatever_the_session_zone(spark):
    from quarry.functions.dates import utc_wall_to_instant
    from quarry.sources.topics import utc_wall_times

    # 02:30 UTC on this day is a wall time that clocks in Los Angeles skip.
    seconds = 1710037800
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        live = utc_wall_times(spark.range(1).select(F.timestamp_seconds(F.lit(seconds)).alias("timestamp")))
        row = live.select(F.col("timestamp").cast("string").alias("wall"), F.unix_seconds(utc_wall_to_instant("timestamp")).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert live.schema["timestamp"].dataType.typeName() == "timestamp_ntz"
    assert (row.wall, row.back) == ("2024-03-10 02:30:00", seconds)
