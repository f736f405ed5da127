"""Incremental trip layers: silver appended from arriving files, gold kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keyed import merge_batch
from quarry.plans import lakehouse
from quarry.schemas import GOLD_KEYS
from quarry.sinks.tables import several_open_files
from quarry.streaming.runner import require_own_checkpoint, run_available

NEWEST_BATCH = "_batch"  # the order of the keyed gold table


def append_silver(trips_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append the silver rows of each micro-batch to a Parquet table partitioned by file month.

    The file sink commits each batch in its log, so a restart neither loses nor repeats rows.
    """
    writer = (lakehouse.silver(trips_stream).writeStream.format("parquet").outputMode("append")
              .partitionBy("year", "month").option("path", table_path))
    with several_open_files(trips_stream.sparkSession):  # a query keeps the settings that it starts with
        return run_available(writer, checkpoint, available_now)


def maintain_gold(trips_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep gold totals current in a keyed table.

    The streaming aggregate keeps one state row per gold key (checkpointed) and emits the
    keys a batch changed; they replace the stored rows, newest batch winning. No watermark
    is set, so late rows always count.
    """
    require_own_checkpoint(trips_stream.sparkSession, table_path, checkpoint)
    totals = lakehouse.gold_totals(lakehouse.silver(trips_stream))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.withColumn("_batch", F.lit(batch_id)), batch_id, table_path, GOLD_KEYS, NEWEST_BATCH)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert)
    return run_available(writer, checkpoint, available_now)
