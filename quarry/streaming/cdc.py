"""Change-feed streams: the raw log landing and the continuously merged state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.keyed import merge_batch, read_keyed
from quarry.plans import cdc
from quarry.streaming.runner import run_available

STATE_EVENTS = "id bigint, message bigint, op string, ts_ms bigint, name string, offset bigint"
EVENT_KEYS, FIRST_COPY = ["id", "message"], "-offset"


def land_raw(messages: DataFrame, table_path: str, checkpoint: str, topic: str = cdc.STUDENT_TOPIC,
             available_now: bool = True):
    """Append each message value of ``topic``, unparsed, to the one-column table ``raw``.

    Tombstones are skipped. The file sink's commit log makes the landing exactly-once
    across restarts from the checkpoint.
    """
    writer = (cdc.raw_values(messages, topic).writeStream.format("parquet").outputMode("append")
              .option("path", table_path))
    return run_available(writer, checkpoint, available_now)


def maintain_state(messages: DataFrame, table_path: str, checkpoint: str, topic: str = cdc.STUDENT_TOPIC,
                   available_now: bool = True, compact_every: int = 50):
    """Merge each micro-batch's changes into the keyed state table, for :func:`read_state`.

    The table keeps distinct events, deletes too, each with the offset of its first copy. So an old event
    that is delivered again in a later batch never rolls a row back, not even if a newer one has the same
    ts_ms, and a replayed batch changes nothing. Compaction leaves only the events of each id's last ts_ms.
    """
    events = cdc.student_events(messages, topic)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(cdc.named_events(batch), batch_id, table_path, EVENT_KEYS, FIRST_COPY, compact_every, cdc.newest_events)

    return run_available(events.writeStream.foreachBatch(upsert), checkpoint, available_now)


def read_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The live rows (id, name) of a table that :func:`maintain_state` keeps."""
    schema = spark.createDataFrame([], STATE_EVENTS).schema
    return cdc.live_rows(cdc.last_events(read_keyed(spark, table_path, schema, EVENT_KEYS, FIRST_COPY)))
