"""History of the student table: every state an id has been in, with the time span in which it held.

An id may hold a large share of the whole change log. Events are therefore compared with their
neighbours day by day, and only the last event of each day is compared across days, so such an id's
history is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.plans.cdc import CDC_EVENTS_SQL, distinct_events

DAY_MS = 86_400_000


def _with_previous(rows: DataFrame, order: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the id's row before this one by ``order`` (milliseconds, no ties)."""
    dated = rows.withColumn("_order", order).withColumn("_day", F.floor(order / DAY_MS))
    lasts = dated.groupBy("id", "_day").agg(F.max_by(value, "_order").alias("_last"))
    days = Window.partitionBy("id").orderBy("_day")
    earlier = lasts.select("id", "_day", F.lag("_last").over(days).alias("_earlier"))
    within = F.lag(value).over(Window.partitionBy("id", "_day").orderBy("_order"))
    return (dated.withColumn("_within", within).join(earlier, ["id", "_day"])
            .withColumn(name, F.coalesce("_within", "_earlier")).drop("_order", "_day", "_within", "_earlier"))


def history(events: DataFrame) -> DataFrame:
    """Parsed change events -> one row per id and unbroken span under one name.

    The span runs from ``valid_from_ms`` to before ``valid_to_ms``, which is null while it holds.
    Of an id's events at one moment the one with the largest offset counts, as in
    :func:`quarry.plans.cdc.state_at`. An update that keeps the name starts no new span; a created
    id starts one even under its old name. Events without an id or a time are left out.
    """
    present = F.col("op").isNull() | (F.col("op") != "d")
    state = F.struct(present.alias("present"), F.when(present, F.col("name")).alias("name"))
    moments = (distinct_events(events).where(F.col("ts_ms").isNotNull())
               .groupBy("id", "ts_ms").agg(F.max_by(state, F.col("offset")).alias("state")))
    absent = F.struct(F.lit(False).alias("present"), F.lit(None).cast("string").alias("name"))
    changes = (_with_previous(moments, F.col("ts_ms"), "state", "before")
               .where(~F.col("state").eqNullSafe(F.coalesce("before", absent))).drop("before"))
    return (_with_previous(changes, -F.col("ts_ms"), "ts_ms", "valid_to_ms").where("state.present")
            .select("id", "state.name", F.col("ts_ms").alias("valid_from_ms"), "valid_to_ms"))


# A DuckDB statement of the same result over the view ``student_changes``, for tests.
CDC_HISTORY_SQL = f"""
WITH moments AS (SELECT id, ts_ms, arg_max_null(op, "offset") = 'd' AS gone, arg_max_null(after_name, "offset") AS name
                 FROM {CDC_EVENTS_SQL} WHERE id IS NOT NULL GROUP BY ALL),
     compared AS (SELECT *, lag(gone, 1, true) OVER w AS was_gone, lag(name) OVER w AS old_name
                  FROM moments WINDOW w AS (PARTITION BY id ORDER BY ts_ms)),
     changes AS (SELECT * FROM compared WHERE gone <> was_gone OR NOT gone AND name IS DISTINCT FROM old_name)
SELECT id, name, valid_from_ms, valid_to_ms
FROM (SELECT *, ts_ms AS valid_from_ms, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS valid_to_ms FROM changes)
WHERE NOT gone
"""
