"""Raw tables: one Parquet dataset per table name below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from quarry.schemas import TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; a declared schema skips footer inference."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, path: str, year: int | None = None,
               month: str | None = None) -> DataFrame:
    """Trip records at ``path``, optionally one file month.

    On a lake laid out as ``year=/month=`` folders the filter prunes partitions; on a
    flat file it is pushed into the Parquet scan and skips row groups by statistics.
    """
    trips = spark.read.schema(TRIP_SCHEMA).parquet(path)
    if year is not None:
        trips = trips.where(F.col("year") == F.lit(int(year)).cast("bigint"))
    if month is not None:
        trips = trips.where(F.col("month") == F.lit(str(month)))
    return trips


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """A table or view registered in the session catalog, by name (models published as views)."""
    return spark.table(name)
