"""Change-feed jobs over the student table's topic and its snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import UTC, epoch_millis
from quarry.operators.keyed import merge_keyed, read_keyed
from quarry.plans import cdc
from quarry.plans.cdc_history import history
from quarry.session import Workspace, resolve
from quarry.sinks.tables import append_table
from quarry.sources.tables import read_table
from quarry.sources.topics import Topic, read_messages, stream_messages
from quarry.streaming import cdc as cdc_streams
from quarry.streaming.runner import stream_session

CHANGES = "student_changes"
SNAPSHOTS = "student_snapshots"
# Moments at which the full snapshots of the student table were taken.
SNAPSHOT_MOMENTS = {
    1: dt.datetime(2024, 9, 30, 23, 0, tzinfo=UTC),
    2: dt.datetime(2025, 3, 31, 23, 0, tzinfo=UTC),
}
DEFAULT_AS_OF_MS = epoch_millis(dt.datetime(2025, 1, 1, tzinfo=UTC))
STATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("version", T.StructType([T.StructField("ts_ms", T.LongType()),
                                           T.StructField("offset", T.LongType())])),
])


def _topic(data_dir: str) -> Topic:
    return Topic.landed(f"{data_dir.rstrip('/')}/{CHANGES}.parquet")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.student_events(read_messages(spark, _topic(data_dir)))


def _snapshot(spark: SparkSession, data_dir: str, snapshot_id: int) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOTS).where(F.col("snapshot_id") == snapshot_id)


def snapshot_events(spark: SparkSession, data_dir: str, snapshot_id: int = 1) -> DataFrame:
    """Initial read events ('r') for every row of a snapshot."""
    return cdc.snapshot_events(_snapshot(spark, data_dir, snapshot_id))


def capture_changes(spark: SparkSession, data_dir: str, old_snapshot: int = 1, new_snapshot: int = 2) -> DataFrame:
    """Insert, update and delete events between two snapshots."""
    return cdc.snapshot_diff(_snapshot(spark, data_dir, old_snapshot), _snapshot(spark, data_dir, new_snapshot))


def route_tables(spark: SparkSession, data_dir: str, allow_list: Sequence[str] = cdc.DEFAULT_ALLOW_LIST) -> DataFrame:
    """Events of allow-listed tables with their topic route."""
    return cdc.route_tables(read_messages(spark, _topic(data_dir)), allow_list)


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of every student change event."""
    return cdc.envelope_columns(_events(spark, data_dir))


def current_state(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Merge the whole change log into the keyed state table and return its live rows.

    Re-applying the same log leaves the table unchanged.
    """
    ws = resolve(spark, data_dir, workspace)
    path = ws.path("student_state")
    merge_keyed(cdc.state_rows(_events(spark, data_dir)), path, ["id"], "version")
    return cdc.live_rows(read_keyed(spark, path, STATE_SCHEMA, ["id"], "version"))


def state_at_time(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The student table as it stood at ``as_of_ms`` (epoch milliseconds)."""
    return cdc.state_at(_events(spark, data_dir), as_of_ms)


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each student has been in, with the time span in which it held."""
    return history(_events(spark, data_dir))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail over all captured tables: which field changed when, from which value to which."""
    return cdc.field_changes(read_messages(spark, _topic(data_dir)))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of change events and ids per operation."""
    return cdc.daily_counts(_events(spark, data_dir))


def snapshot_reconcile(spark: SparkSession, data_dir: str, snapshot_id: int = 2) -> DataFrame:
    """Ids whose replayed state at a snapshot's moment differs from that snapshot."""
    cut = epoch_millis(SNAPSHOT_MOMENTS[snapshot_id])
    return cdc.reconcile(cdc.state_at(_events(spark, data_dir), cut), _snapshot(spark, data_dir, snapshot_id))


def raw_landing(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Stream the student topic into the append-only raw table; returns the landed rows."""
    ws = resolve(spark, data_dir, workspace)
    path = ws.path("student_changes_raw")
    cdc_streams.land_raw(stream_messages(stream_session(spark), _topic(data_dir)), path, ws.checkpoint("student_changes_raw"))
    return spark.read.schema("raw string").parquet(path)


def stream_current_state(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Stream the change log, merging each micro-batch into the keyed state table."""
    ws = resolve(spark, data_dir, workspace)
    path = ws.path("student_state_stream")
    cdc_streams.maintain_state(stream_messages(stream_session(spark), _topic(data_dir)), path, ws.checkpoint("student_state"))
    return cdc_streams.read_state(spark, path)


def change_log_from_snapshots(spark: SparkSession, data_dir: str, old_snapshot: int = 1, new_snapshot: int = 2,
                              allow_list: Sequence[str] = cdc.DEFAULT_ALLOW_LIST,
                              workspace: Workspace | None = None) -> DataFrame:
    """The change pipeline from table snapshots to the raw change log.

    The old snapshot becomes read events stamped with its moment, and the difference to
    the new snapshot becomes insert, update and delete events stamped with the new
    moment. Both are serialised as JSON change messages, routed by the allow list, and
    appended unparsed to table ``student_change_log`` (topic, key, raw). Returns this
    run's landed rows.
    """
    ws = resolve(spark, data_dir, workspace)
    old = _snapshot(spark, data_dir, old_snapshot)
    new = _snapshot(spark, data_dir, new_snapshot)
    reads = cdc.change_messages(cdc.snapshot_events(old), F.lit(epoch_millis(SNAPSHOT_MOMENTS[old_snapshot])))
    changes = cdc.change_messages(cdc.snapshot_diff(old, new), F.lit(epoch_millis(SNAPSHOT_MOMENTS[new_snapshot])))
    landed = cdc.land_change_log(reads.unionByName(changes), allow_list)
    append_table(landed, ws, "student_change_log")
    return landed
