"""Streams that fail after writing a batch but before committing it: the replay repeats nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from quarry.jobs import cdc as cdc_jobs
from quarry.sources.topics import Topic, stream_messages
from quarry.streaming import cdc as cdc_streams


class CrashOnce:
    """Wraps a function: the first call does its work and then fails, as if the process died."""

    def __init__(self, write):
        self.write, self.calls = write, 0

    def __call__(self, *args, **kwargs):
        self.calls += 1
        self.write(*args, **kwargs)
        if self.calls == 1:
            raise RuntimeError("simulated crash after the write, before the commit")


def test_state_merge_replayed_after_crash_is_unchanged(spark, sf0001, workspace, monkeypatch):
    topic = Topic.landed(f"{sf0001}/student_changes.parquet")
    path, ck = workspace.path("state"), workspace.checkpoint("state")
    monkeypatch.setattr(cdc_streams, "merge_batch", CrashOnce(cdc_streams.merge_batch))
    with pytest.raises(StreamingQueryException):
        cdc_streams.maintain_state(stream_messages(spark, topic), path, ck)
    monkeypatch.undo()
    cdc_streams.maintain_state(stream_messages(spark, topic), path, ck)
    streamed = {tuple(r) for r in cdc_streams.read_state(spark, path).collect()}
    batch = {tuple(r) for r in cdc_jobs.state_at_time(spark, sf0001, as_of_ms=2**62).collect()}
    assert streamed == batch
