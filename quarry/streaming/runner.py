"""Starting stream queries and running them over everything available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from quarry.sources.tables import read_if_exists
from quarry.sources.topics import KEEP_EVERY_FILE


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_EVERY_FILE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def require_own_checkpoint(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Refuse to start a stream anew over a table whose rows carry batch numbers.

    A new checkpoint counts batches from 0 again, so its rows would lose against the stored ones
    or replace those of other messages.
    """
    anything = T.StructType()
    if read_if_exists(spark, table_path, anything) is not None and read_if_exists(spark, f"{checkpoint}/metadata", anything) is None:
        raise ValueError(f"{table_path} was filled by a stream with another checkpoint than {checkpoint}; use that one or a new table")


def run_available(writer: DataStreamWriter, checkpoint: str, available_now: bool = True):
    """Start the query with ``checkpoint``; with ``available_now`` process all input, then stop.

    A failure inside the query is raised here, so a scheduler sees the run fail and the
    next run resumes from the checkpoint instead of skipping the batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for starting a stream, with the parent's SQL settings.

    A stateful stream fixes its number of state partitions (and its state store) when its
    checkpoint is created, from ``spark.sql.shuffle.partitions``. The child session sets
    that to ``state_partitions``, or to the cluster's default parallelism (one state
    partition per core), and uses the RocksDB state store unless the caller's session names
    one, without changing the caller's session.
    """
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and value is not None:
            try:
                child.conf.set(key, value)
            except Exception:  # static settings are shared already and cannot be set per session
                continue
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(partitions))
    # Keyed state (ids, windows) grows with the topic; RocksDB keeps it off the JVM heap on
    # local disk and checkpoints it incrementally. A store named by the caller is kept.
    if STATE_STORE_PROVIDER_KEY not in spark.conf.getAll:
        child.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    return child
