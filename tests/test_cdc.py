"""Change feed: snapshot events, diffs, envelope parsing, state replay and the streaming merge."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from quarry.jobs import cdc as jobs
from quarry.plans import cdc
from quarry.plans.cdc_history import history
from quarry.sources.topics import Topic, stream_messages
from quarry.streaming import cdc as streams
from tests.compare import assert_same_rows, duckdb_tables, rows_of_duckdb, rows_of_spark
from tests.helpers import message, messages_df

TOPIC = "dbserver1.public.student"


def change(op, before, after, ts_ms, offset, table="student", partition=0):
    """A change message with the envelope of the student topic, made up for the test."""
    source = {"name": "dbserver1", "schema": "public", "table": table, "ts_ms": ts_ms - 5,
              "snapshot": "true" if op == "r" else "false"}
    img = (lambda x: None if x is None else {"id": x[0], "name": x[1]})
    key_id = (after or before)[0]
    value = {"before": img(before), "after": img(after), "source": source, "op": op, "ts_ms": ts_ms}
    return message(value, partition=partition, offset=offset, key={"id": key_id},
                   topic=f"dbserver1.public.{table}")


def tombstone(key_id, offset):
    return message(None, offset=offset, key={"id": key_id}, topic=TOPIC)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id int, id bigint, name string")


def test_diff_events_and_replay_law(spark):
    old = [(1, 1, "a"), (1, 2, "b"), (1, 3, None), (1, 4, "d"), (1, 5, "")]
    new = [(2, 1, "a"), (2, 2, "B"), (2, 3, ""), (2, 6, "f"), (2, 5, None)]
    snaps = snapshots(spark, old + new)
    o, n = snaps.where("snapshot_id = 1"), snaps.where("snapshot_id = 2")
    events = {r.id: r.op for r in cdc.snapshot_diff(o, n).collect()}
    assert events == {2: "u", 3: "u", 4: "d", 6: "c", 5: "u"}
    replayed = (o.select("id", "name").join(cdc.snapshot_diff(o, n), "id", "left_anti")
                .unionByName(cdc.snapshot_diff(o, n).where("op != 'd'").select("after.id", "after.name")))
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, n.select("id", "name").collect()), key=str)


def test_state_ignores_old_redeliveries_and_recreates(spark):
    rows = [change("r", None, (1, "a"), 100, 0), change("u", (1, "a"), (1, "b"), 200, 1),
            change("d", (1, "b"), None, 300, 2), tombstone(1, 3), change("c", None, (1, "new"), 400, 4),
            change("u", (1, "a"), (1, "b"), 200, 5),
            change("r", None, (2, "x"), 100, 6), change("d", (2, "x"), None, 150, 7),
            change("c", None, (3, "z"), 100, 8, table="course")]
    events = cdc.student_events(messages_df(spark, rows))
    assert {(r.id, r.name) for r in cdc.live_rows(cdc.state_rows(events)).collect()} == {(1, "new")}
    assert {(r.id, r.name) for r in cdc.state_at(events, 250).collect()} == {(1, "b")}


def test_parse_and_route(spark):
    rows = [change("r", None, (1, "a"), 100, 0), change("c", None, (3, "z"), 100, 1, table="course"),
            tombstone(1, 2)]
    parsed = cdc.envelope_columns(cdc.student_events(messages_df(spark, rows))).collect()
    assert [(r.offset, r.op, r.after_id, r.is_snapshot, r.before_id) for r in parsed] == [(0, "r", 1, True, None)]
    routes = cdc.route_tables(messages_df(spark, rows), ["public.course"]).collect()
    assert [(r.offset, r.route) for r in routes] == [(1, "dbserver1.public.course")]


def test_streamed_state_equals_batch_state_and_survives_restart(spark, table_dir, workspace):
    first = [change("r", None, (1, "a"), 100, 0), change("r", None, (2, "b"), 100, 1)]
    second = [change("u", (1, "a"), (1, "a2"), 500, 2), change("d", (2, "b"), None, 600, 3), tombstone(2, 4)]
    third = [change("u", (2, "b"), (2, "b-old"), 100, 5), change("r", None, (1, "a"), 100, 6)]
    folder = f"{table_dir}/topic"
    path, ck = workspace.path("state"), workspace.checkpoint("state")
    topic = Topic(folder=f"{folder}/*", max_files_per_trigger=1)
    for i, batch in enumerate([first, second, third]):
        messages_df(spark, batch).coalesce(1).write.parquet(f"{folder}/b{i}")
        streams.maintain_state(stream_messages(spark, topic), path, ck)
    streams.maintain_state(stream_messages(spark, topic), path, ck)
    assert {(r.id, r.name) for r in streams.read_state(spark, path).collect()} == {(1, "a2")}


@pytest.mark.parametrize("compact_every", [1, 50])
def test_late_copy_of_an_event_in_the_same_millisecond_changes_nothing(spark, table_dir, workspace, compact_every):
    older, newer = change("u", None, (1, "older"), 500, 1), change("u", None, (1, "newer"), 500, 2)
    late = [change("u", None, (1, "older"), 500, 3), change("c", None, (2, "b"), 600, 4)]
    path, ck = workspace.path("late"), workspace.checkpoint("late")
    for i, batch in enumerate([[change("c", None, (1, "first"), 400, 0), older, newer], late, [change("d", (2, "b"), None, 700, 5)]]):
        messages_df(spark, batch).coalesce(1).write.parquet(f"{table_dir}/late/b{i}")
        streams.maintain_state(stream_messages(spark, Topic(folder=f"{table_dir}/late/*")), path, ck, compact_every=compact_every)
        assert (1, "newer") in {tuple(r) for r in streams.read_state(spark, path).collect()}
    assert {tuple(r) for r in streams.read_state(spark, path).collect()} == {(1, "newer")}


def test_current_state_rerun_is_idempotent(spark, sf0001, workspace):
    once = rows_of_spark(jobs.current_state(spark, sf0001, workspace))
    twice = rows_of_spark(jobs.current_state(spark, sf0001, workspace))
    assert sorted(once, key=str) == sorted(twice, key=str)


def test_raw_landing_restart(spark, sf0001, workspace):
    first = jobs.raw_landing(spark, sf0001, workspace).count()
    again = jobs.raw_landing(spark, sf0001, workspace).count()
    assert first == again > 0


def _structs(rows):
    return [tuple(tuple(v.values()) if isinstance(v, dict) else (tuple(v) if hasattr(v, "__fields__") else v)
                  for v in r) for r in rows]


CASES = [
    (jobs.snapshot_events, cdc.CDC_SNAPSHOT_SQL, False), (jobs.capture_changes, cdc.CDC_CAPTURE_CHANGES_SQL, False),
    (jobs.route_tables, cdc.CDC_ROUTE_TABLES_SQL, False), (jobs.parse_envelope, cdc.CDC_PARSE_ENVELOPE_SQL, False),
    (jobs.current_state, cdc.CDC_CURRENT_STATE_SQL, True), (jobs.state_at_time, cdc.CDC_STATE_AT_TIME_SQL, False),
    (jobs.change_counts, cdc.CDC_CHANGE_COUNTS_SQL, False), (jobs.field_changes, cdc.CDC_FIELD_CHANGES_SQL, False),
    (jobs.snapshot_reconcile, cdc.CDC_SNAPSHOT_RECONCILE_SQL, False),
    (jobs.raw_landing, cdc.CDC_RAW_LANDING_SQL, True), (jobs.stream_current_state, cdc.CDC_CURRENT_STATE_SQL, True),
]


@pytest.mark.parametrize("job, sql, writes", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_sql(spark, request, workspace, job, sql, writes, scale):
    data_dir = request.getfixturevalue(scale)
    con = duckdb_tables(data_dir, ["student_changes", "student_snapshots"])
    result = job(spark, data_dir, workspace=workspace) if writes else job(spark, data_dir)
    assert_same_rows(_structs(rows_of_spark(result)), _structs(rows_of_duckdb(con, sql)))


def test_change_log_replays_to_the_new_snapshot(spark, sf001, workspace):
    landed = jobs.change_log_from_snapshots(spark, sf001, workspace=workspace)
    as_messages = landed.select(F.encode("key", "UTF-8").alias("key"), F.encode("raw", "UTF-8").alias("value"),
                                "topic", F.lit(0).alias("partition"),
                                F.monotonically_increasing_id().alias("offset"))
    replayed = cdc.live_rows(cdc.state_rows(cdc.student_events(as_messages)))
    new = spark.read.parquet(f"{sf001}/student_snapshots.parquet").where("snapshot_id = 2").select("id", "name")
    assert replayed.exceptAll(new).isEmpty() and new.exceptAll(replayed).isEmpty()
    assert landed.where(~F.col("topic").eqNullSafe(F.lit(TOPIC))).isEmpty()


def test_late_copy_of_an_event_at_the_same_moment_changes_nothing(spark):
    older, newer = change("u", (1, "a"), (1, "b"), 500, 1), change("u", (1, "b"), (1, "c"), 500, 2)
    copy = change("u", (1, "a"), (1, "b"), 500, 9)
    events = cdc.student_events(messages_df(spark, [older, newer, copy]))
    assert [(r.id, r.name) for r in cdc.live_rows(cdc.state_rows(events)).collect()] == [(1, "c")]
    assert [(r.name, r.valid_from_ms, r.valid_to_ms) for r in history(events).collect()] == [("c", 500, None)]


def test_field_changes_need_no_declared_columns(spark):
    # Invented rows of two tables.
    events = [{"before": None, "after": {"id": 1, "new column": {"a": [1, None]}, "gone": None}, "op": "c", "ts_ms": 5},
              {"before": {"id": 1, "old": "A"}, "after": {"id": 1, "old": "", "flag": True}, "op": "u", "ts_ms": 6},
              {"before": {"id": 1, "old": "x"}, "after": {"id": 1, "old": "x"}, "op": "u", "ts_ms": 7},
              {"before": {"id": 1}, "after": None, "op": "d", "ts_ms": 8}]
    rows = [message(e, offset=k, key={"id": 1}, topic=f"t{k % 2}") for k, e in enumerate(events)] + [message(events[0], offset=9, key={"id": 1}, topic="t0")]
    got = {(r.offset, r.row_key, r.op, r.field, r.old_value, r.new_value) for r in cdc.field_changes(messages_df(spark, rows)).collect()}
    key = '{"id": 1}'
    assert got == {(0, key, "c", "id", None, "1"), (0, key, "c", "new column", None, '{"a":[1,null]}'), (1, key, "u", "old", "A", ""),
                   (1, key, "u", "flag", None, "true"), (3, key, "d", "id", "1", None)}


def test_only_ranges_that_differ_are_joined(spark):
    names = {i: f"n{i}" for i in range(5000)}
    changed = {**names, 2000: None, 4999: "", 70_000: "new"}
    del changed[2001]
    old, new = (spark.createDataFrame([*rows.items(), (None, "lost")], "id long, name string") for rows in (names, changed))
    assert {r.range for r in cdc.differing_ranges(old, new).collect()} == {1, 4, 68, None}
    events = cdc.snapshot_diff(old, new).collect()
    assert sorted((r.op, r.id) for r in events if r.id is not None) == [("c", 70_000), ("d", 2001), ("u", 2000), ("u", 4999)]
    assert cdc.snapshot_diff(old.where("id is not null"), old.where("id is not null")).isEmpty()
