"""Table writers over Parquet folders, and session views over them.

A table is the Parquet folder ``workspace.path(name)``. After every write the table is
read back with its declared schema and registered as a temporary view of the same name,
so later SQL in the session can refer to it by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import Workspace, setting


def read_back(workspace: Workspace, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` with its declared column types and order; registered as a view."""
    table = workspace.spark.read.schema(schema).parquet(workspace.path(name)).select(schema.fieldNames())
    table.createOrReplaceTempView(name)
    return table


def replace_table(df: DataFrame, workspace: Workspace, name: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the whole table with ``df`` (materialized as a table, not a view)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(workspace.path(name))
    return read_back(workspace, name, df.schema)


# Upper bound on rows per written file, so a large partition is split into several files.
MAX_RECORDS_PER_FILE = 5_000_000

# How many partitions' files a task fills at once.
OPEN_FILES = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def several_open_files(spark: SparkSession) -> AbstractContextManager:
    """Partitioned writes that start in this block fill the files of several partitions at once.

    By default a task sorts all its rows by partition first, which takes memory for each of them. With
    open files it only keeps their encoded columns. Rows of partitions beyond ``OPEN_FILES`` are still sorted.
    A number that the session sets itself is kept.
    """
    own = int(spark.conf.get(OPEN_FILES_SETTING, "0"))
    return setting(spark, OPEN_FILES_SETTING, str(own or OPEN_FILES))


def append_table(df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append ``df`` to the table, creating it when missing."""
    df.write.mode("append").parquet(workspace.path(name))
    return read_back(workspace, name, df.schema)


def write_sorted_table(df: DataFrame, workspace: Workspace, name: str,
                       sort_keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Store ``df`` ordered by ``sort_keys``.

    Rows are range-partitioned on the keys and sorted within each partition, so file i
    holds keys no greater than file i+1 and each file is sorted: readers skip row groups
    by min/max statistics on the keys. Repeated rows are kept; their order is open.
    """
    # The input partition id is the last range key, so rows with equal sort keys (even a
    # large group of copies) spread over adjacent output partitions instead of one task.
    spread = df.withColumn("_spread", F.spark_partition_id())
    range_keys = [*sort_keys, "_spread"]
    ranged = (spread.repartitionByRange(num_partitions, *range_keys) if num_partitions
              else spread.repartitionByRange(*range_keys))
    (ranged.drop("_spread").sortWithinPartitions(*sort_keys)
     .write.mode("overwrite").parquet(workspace.path(name)))
    return read_back(workspace, name, df.schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a view: it is re-evaluated each time it is read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append ``df`` to a database table over JDBC, one connection per task.

    At-least-once when used from a stream: pair it with a target that deduplicates, or
    with :func:`quarry.operators.keyed.merge_keyed` on Parquet for idempotent replays.
    """
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).save())
