"""Declared schemas of the raw tables and of the records the jobs parse out of text."""

from __future__ import annotations

from pyspark.sql import types as T

# --- Taxi trips -----------------------------------------------------------------------

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)
TRIP_COLUMNS = TRIP_SCHEMA.fieldNames()
SILVER_EXTRA_COLUMNS = ["trip_duration_minutes", "fare_category", "trip_date"]
SILVER_COLUMNS = TRIP_COLUMNS + SILVER_EXTRA_COLUMNS
GOLD_KEYS = ["VendorID", "PULocationID", "payment_type"]
GOLD_MEASURES = ["trip_count", "avg_trip_distance", "total_fare", "total_tip"]

# --- Inflation ------------------------------------------------------------------------

INFLATION_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sub_region", T.StringType()),
        T.StructField("intermediate_region", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("inflation_rate", T.DoubleType()),
    ]
)
STG_INFLATION_COLUMNS = [c for c in INFLATION_SCHEMA.fieldNames() if c != "country_name"]

# --- Message topics (the column layout of a Kafka source) -----------------------------

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# --- Users ----------------------------------------------------------------------------


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Every leaf is read as text: a JSON number then keeps its literal digits.
API_USER_SCHEMA = T.StructType(
    [
        T.StructField("gender", T.StringType()),
        T.StructField("name", _strings("title", "first", "last")),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("street", _strings("number", "name")),
                    T.StructField("city", T.StringType()),
                    T.StructField("state", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("postcode", T.StringType()),
                ]
            ),
        ),
        T.StructField("email", T.StringType()),
        T.StructField("login", _strings("uuid", "username")),
        T.StructField("dob", _strings("date", "age")),
        T.StructField("registered", _strings("date", "age")),
        T.StructField("phone", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("picture", _strings("large", "medium", "thumbnail")),
        T.StructField("nat", T.StringType()),
    ]
)
API_RESPONSE_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(API_USER_SCHEMA))])

FLAT_USER_COLUMNS = [
    "id", "first_name", "last_name", "gender", "address", "post_code",
    "email", "username", "dob", "registered_date", "phone", "picture",
]
# The user table fed by the message stream carries every flat field except dob.
STREAM_USER_COLUMNS = [c for c in FLAT_USER_COLUMNS if c != "dob"]
STREAM_USER_SCHEMA = _strings(*FLAT_USER_COLUMNS)
# Only the id of a user message, for counts of distinct users.
USER_ID_SCHEMA = _strings("id")
ENRICHED_USER_COLUMNS = ["id", "first_name", "last_name", "gender", "email", "age", "dob", "created_at"]

# --- Change feed envelope -------------------------------------------------------------

ROW_IMAGE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
CHANGE_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("before", ROW_IMAGE),
        T.StructField("after", ROW_IMAGE),
        T.StructField(
            "source",
            T.StructType(
                [
                    T.StructField("version", T.StringType()),
                    T.StructField("connector", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("ts_ms", T.LongType()),
                    T.StructField("snapshot", T.StringType()),
                    T.StructField("db", T.StringType()),
                    T.StructField("schema", T.StringType()),
                    T.StructField("table", T.StringType()),
                    T.StructField("txId", T.LongType()),
                    T.StructField("lsn", T.LongType()),
                ]
            ),
        ),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)
CHANGE_KEY_SCHEMA = T.StructType([T.StructField("id", T.LongType())])

# --- Sales CSV --------------------------------------------------------------------------

# Header names of the sales export whose spaces become underscores when loaded.
SALES_RENAMED_HEADERS = [
    "Item Type", "Sales Channel", "Order Priority", "Order Date", "Order ID", "Ship Date",
    "Units Sold", "Unit Price", "Unit Cost", "Total Revenue", "Total Cost", "Total Profit",
]
SALES_COLUMNS = ["Region", "Country"] + [h.replace(" ", "_") for h in SALES_RENAMED_HEADERS]
SALES_INTEGER_COLUMNS = ["Order_ID", "Units_Sold"]
SALES_MONEY_COLUMNS = ["Unit_Price", "Unit_Cost", "Total_Revenue", "Total_Cost", "Total_Profit"]
SALES_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.LongType() if c in SALES_INTEGER_COLUMNS
            else T.DoubleType() if c in SALES_MONEY_COLUMNS
            else T.StringType(),
        )
        for c in SALES_COLUMNS
    ]
)
SALES_TEXT_SCHEMA = _strings(*SALES_COLUMNS)
