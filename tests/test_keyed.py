"""Keyed merges: the winning row per key, null keys, and replays that change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import quality

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("ver", T.LongType())])


def test_failures_and_null_counts(spark):
    df = spark.createDataFrame([(1, None), (0, 2.0), (None, float("nan"))], "a int, b double")
    counts = {r.test_name: r.failures for r in quality.count_failures(df, {"pos": F.col("a") > 0}).collect()}
    assert counts == {"pos": 1}
    nulls = {r.column_name: (r.null_rows, r.passed) for r in quality.null_counts(df).collect()}
    assert nulls == {"a": (1, False), "b": (1, False)}


def test_new_keys_check_refuses_repeats_and_stored_keys(spark):
    import pytest

    batch = spark.createDataFrame([("a",), ("b",)], "id string")
    quality.check_new_keys(batch, ["id"])
    with pytest.raises(quality.DuplicateKeyError):
        quality.check_new_keys(batch.unionByName(spark.createDataFrame([("a",)], "id string")), ["id"])
    with pytest.raises(quality.DuplicateKeyError):
        quality.check_new_keys(batch, ["id"], spark.createDataFrame([("b",), ("z",)], "id string"))
    quality.check_new_keys(batch, ["id"], spark.createDataFrame([("z",)], "id string"))


def test_new_checkpoint_over_a_filled_table_is_refused(spark, workspace):
    import pytest

    from quarry.streaming.runner import require_own_checkpoint

    path, checkpoint = workspace.path("totals"), workspace.checkpoint("totals")
    require_own_checkpoint(spark, path, checkpoint)
    spark.range(1).write.parquet(path)
    with pytest.raises(ValueError, match="another checkpoint"):
        require_own_checkpoint(spark, path, checkpoint)
    spark.range(1).write.parquet(f"{checkpoint}/metadata")
    require_own_checkpoint(spark, path, checkpoint)
