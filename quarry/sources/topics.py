"""Message topics, read with the column layout of Spark's Kafka source.

A topic is either a Kafka subscription or a folder of landed messages (Parquet files
holding key, value, topic, partition, offset, timestamp and timestampType). Both give the
same columns, so the plans that parse messages do not care which one feeds them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.dates import instant_to_utc_wall
from quarry.schemas import MESSAGE_SCHEMA

# File streams read every file that arrives, however old its modification time: Spark's
# default skips files more than 7 days older than the newest one seen, which would drop a
# late-landed file copied with its original timestamp.
KEEP_EVERY_FILE = "36500d"


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages come from.

    ``folder`` (plus an optional file-name ``glob``) names landed message files;
    ``kafka_options`` (``kafka.bootstrap.servers`` and ``subscribe``) names a live topic.
    """

    folder: str | None = None
    glob: str | None = None
    kafka_options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    @classmethod
    def landed(cls, path: str, max_files_per_trigger: int | None = None) -> Topic:
        """A topic landed as one Parquet file or as a folder of files.

        A local path is checked on disk; a URI (``s3a://``, ``hdfs://``) names a dataset
        folder, which is how a lake stores tables.
        """
        local = path[len("file:"):] if path.startswith("file:") else path
        if "://" not in path and os.path.isfile(local):
            return cls(folder=os.path.dirname(path), glob=os.path.basename(path),
                       max_files_per_trigger=max_files_per_trigger)
        return cls(folder=path, max_files_per_trigger=max_files_per_trigger)


def utc_wall_times(messages: DataFrame) -> DataFrame:
    """A live topic's instants as zone-less UTC time, which is what landed messages hold."""
    return messages.withColumn("timestamp", instant_to_utc_wall("timestamp"))


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of the topic as a batch DataFrame, earliest offset first."""
    if topic.kafka_options:
        return utc_wall_times(spark.read.format("kafka").options(**topic.kafka_options)
                              .option("startingOffsets", "earliest").load())
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.parquet(topic.folder)


def stream_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a stream, starting from the earliest offset."""
    if topic.kafka_options:
        return utc_wall_times(spark.readStream.format("kafka").options(**topic.kafka_options)
                              .option("startingOffsets", "earliest").load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", KEEP_EVERY_FILE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    return reader.parquet(topic.folder)
