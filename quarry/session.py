"""Spark session settings and the workspace that jobs write their tables into."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for instants, adaptive execution for
# partition coalescing and skewed joins, and dynamic partition overwrite so that a
# partitioned write replaces only the partitions it produces.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints that cut lineage are removed once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """What runs in this block finds the session's setting ``key`` at ``value``; afterwards it is as before."""
    before = spark.conf.getAll.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables.

    This is ``spark.checkpoint.dir`` when the cluster names one, else the folder holding
    the context's checkpoint directory when one was set in code, else the warehouse
    directory. When the context has no checkpoint folder yet, one is set below the root.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or (context_dir.rstrip("/").rsplit("/", 1)[0] if context_dir else None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    root = root.rstrip("/")
    if context_dir is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


class Workspace:
    """A folder of tables, topics and stream checkpoints written by jobs.

    Every table is Parquet at ``<root>/<name>``; names are plain words such as
    ``silver_trips``. Jobs receive a workspace so tests and schedulers decide where
    output goes; :meth:`for_run` gives each run its own folder below the shared root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        shared_root(spark)

    @classmethod
    def for_run(cls, spark: SparkSession, data_dir: str) -> Workspace:
        """A new folder for one run over the tables in ``data_dir``."""
        tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
        run = f"{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{shared_root(spark)}/quarry/{tag}/{run}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        """Checkpoint location of the stream that feeds ``name``."""
        return f"{self.root}/_checkpoints/{name}"


def resolve(spark: SparkSession, data_dir: str, workspace: Workspace | None) -> Workspace:
    return workspace if workspace is not None else Workspace.for_run(spark, data_dir)


def s3a_settings(endpoint: str | None = None, path_style: bool = False,
                 secure: bool = True) -> dict[str, str]:
    """Session settings for reading and writing ``s3a://`` paths, for :func:`build_session`.

    ``endpoint`` names an S3-compatible store (for example an object store inside the
    cluster); ``path_style`` addresses buckets as path segments, as such stores often need.
    Credentials are left to the cluster's configured credential providers.
    """
    settings = {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
                "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
                "spark.hadoop.fs.s3a.connection.ssl.enabled": str(secure).lower()}
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return settings
