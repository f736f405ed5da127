"""Structured Streaming runs of the batch plans: same transforms, checkpointed sinks.

Every run uses a checkpoint location, so a stopped query resumes from the last committed
offsets. Sinks are either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` writer that is idempotent on the batch id, so a retried micro-batch
writes the same result again instead of adding rows.
"""
