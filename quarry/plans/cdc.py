"""Change data capture: snapshot events, snapshot diffs, envelope parsing, state replay.

Change messages carry a JSON envelope {before, after, source, op, ts_ms} with op 'r'
(snapshot read), 'c', 'u' or 'd'. The table's state at any point is the last event per id
(ordered by envelope ts_ms, then offset): a delete removes the id, anything else sets it
to the after image. "Last event per id" is a grouped ``max_by`` over a version struct,
which aggregates partially on each task, so an id with a very long history costs one
partial row per task rather than one task holding all its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date_of_millis
from quarry.functions.json import is_json_object, utf8_text, with_parsed_json
from quarry.schemas import CHANGE_ENVELOPE_SCHEMA, CHANGE_KEY_SCHEMA

SERVER = "dbserver1"
SCHEMA = "public"
TABLE = "student"
STUDENT_TOPIC = f"{SERVER}.{SCHEMA}.{TABLE}"
IDS_PER_RANGE = 1024
DEFAULT_ALLOW_LIST = (f"{SCHEMA}.{TABLE}",)


def topic_name(server: str = SERVER, schema: str = SCHEMA, table: str = TABLE) -> str:
    return f"{server}.{schema}.{table}"


def image(id_col: Column, name_col: Column) -> Column:
    return F.struct(id_col.cast("bigint").alias("id"), name_col.cast("string").alias("name"))


def snapshot_events(snapshot: DataFrame, topic: str = STUDENT_TOPIC) -> DataFrame:
    """One read event ('r') per snapshot row: no before image, the row as after image."""
    return snapshot.select(
        F.col("id").cast("bigint").alias("id"), F.lit("r").alias("op"),
        F.lit(None).cast("struct<id:bigint,name:string>").alias("before"),
        image(F.col("id"), F.col("name")).alias("after"), F.lit(topic).alias("topic"))


def _range_digests(snapshot: DataFrame, name: str) -> DataFrame:
    """One row per range of ids: how many rows it has, and two sums over hashes of them."""
    return (snapshot.groupBy(id_range("id").alias(f"{name}_range"))
            .agg(F.struct(F.count("*"), F.bit_xor(F.xxhash64("id", "name", F.isnull("name"))), F.sum(F.hash("name", "id").cast("long"))).alias(name)))


def id_range(column: str | Column) -> Column:
    return F.floor((F.col(column) if isinstance(column, str) else column) / IDS_PER_RANGE)


def differing_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ranges of ids in which the snapshots differ. Ids that are null match nothing, so theirs always does."""
    o, n = _range_digests(old, "old"), _range_digests(new, "new")
    joined = o.join(n, F.col("old_range") == F.col("new_range"), "full_outer")
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.coalesce("old_range", "new_range").alias("range")).distinct()


def snapshot_diff(old: DataFrame, new: DataFrame, topic: str = STUDENT_TOPIC) -> DataFrame:
    """Insert, update and delete events that turn snapshot ``old`` into ``new``.

    Digests per range of ids are compared first, and only rows of ranges that differ are joined. That is a full
    outer join on id; names compare null-safely, so null vs '' is a change and an unchanged id gives no row.
    """
    ranges = differing_ranges(old, new)
    old, new = (table.join(ranges, id_range(table["id"]).eqNullSafe(ranges["range"]), "left_semi") for table in (old, new))
    o = old.select(F.col("id").alias("o_id"), F.col("name").alias("o_name"))
    n = new.select(F.col("id").alias("n_id"), F.col("name").alias("n_name"))
    joined = o.join(n, o["o_id"] == n["n_id"], "full_outer")
    op = (F.when(F.col("o_id").isNull(), "c").when(F.col("n_id").isNull(), "d")
          .when(~F.col("o_name").eqNullSafe(F.col("n_name")), "u"))
    return (joined.withColumn("op", op).where(F.col("op").isNotNull())
            .select(F.coalesce("n_id", "o_id").cast("bigint").alias("id"), "op",
                    F.when(F.col("o_id").isNotNull(), image(F.col("o_id"), F.col("o_name"))).alias("before"),
                    F.when(F.col("n_id").isNotNull(), image(F.col("n_id"), F.col("n_name"))).alias("after"),
                    F.lit(topic).alias("topic")))


def parse_changes(messages: DataFrame) -> DataFrame:
    """Messages with a value, parsed: the envelope columns plus ``id`` and ``version``.

    ``id`` is after.id, else before.id, else the message key's id. ``version`` orders a
    key's events: (envelope ts_ms, offset).
    """
    with_values = messages.where(F.col("value").isNotNull())
    parsed = with_parsed_json(with_values, utf8_text("value"), CHANGE_ENVELOPE_SCHEMA, "_e")
    parsed = with_parsed_json(parsed, utf8_text("key"), CHANGE_KEY_SCHEMA, "_key").withColumn("_k", F.col("_key.id"))
    return parsed.select(
        "key", "value", "topic", "partition", "offset",
        F.col("_e.op").alias("op"),
        F.col("_e.before").alias("before"), F.col("_e.after").alias("after"),
        F.col("_e.source").alias("source"), F.col("_e.ts_ms").alias("ts_ms"),
        F.coalesce(F.col("_e.after.id"), F.col("_e.before.id"), F.col("_k")).alias("id"),
    ).withColumn("version", F.struct("ts_ms", "offset"))


def student_events(messages: DataFrame, topic: str = STUDENT_TOPIC) -> DataFrame:
    """Parsed events of the student topic; tombstones (null values) are skipped."""
    return parse_changes(messages.where(F.col("topic") == topic))


def envelope_columns(events: DataFrame) -> DataFrame:
    """Typed event columns of parsed student events."""
    return events.select(
        "partition", "offset", "op",
        F.col("before.id").alias("before_id"), F.col("before.name").alias("before_name"),
        F.col("after.id").alias("after_id"), F.col("after.name").alias("after_name"),
        F.col("source.ts_ms").alias("source_ts_ms"), "ts_ms",
        F.coalesce(F.col("source.snapshot").isin("true", "last"), F.lit(False)).alias("is_snapshot"))


def route_tables(messages: DataFrame, allow_list: Sequence[str] = DEFAULT_ALLOW_LIST) -> DataFrame:
    """Events of allow-listed ``schema.table`` names, with their topic route server.schema.table."""
    events = parse_changes(messages)
    qualified = F.concat(F.col("source.schema"), F.lit("."), F.col("source.table"))
    return (events.where(qualified.isin(list(allow_list)))
            .select("partition", "offset", "op",
                    F.concat(F.col("source.name"), F.lit("."), qualified).alias("route")))


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with an id, exact copies as one that stands at its first offset: id, op, ts_ms, name, offset."""
    return named_events(events).groupBy("id", "op", "ts_ms", "name", "message").agg(F.min("offset").alias("offset")).drop("message")


def named_events(events: DataFrame) -> DataFrame:
    """What decides an id's state, of every event with an id; ``message`` is equal for exact copies only."""
    return events.where(F.col("id").isNotNull()).select(
        "id", F.xxhash64("key", "value").alias("message"), "op", "ts_ms", F.col("after.name").alias("name"), "offset")


def newest_events(once: DataFrame) -> DataFrame:
    """Distinct events with the greatest ts_ms of their id; all others can't decide its state any more."""
    newest = once.groupBy(F.col("id").alias("of_id")).agg(F.max("ts_ms").alias("newest"))
    return once.join(newest, F.expr("id = of_id AND ts_ms <=> newest"), "left_semi")


def state_rows(events: DataFrame) -> DataFrame:
    """The last event per id as a state row: id, name, deleted flag and its version.

    Rows keep deletes (as ``deleted``) so a later, older redelivery can never bring a
    deleted id back when the rows are merged into a stored state table.
    """
    return last_events(distinct_events(events))


def last_events(once: DataFrame) -> DataFrame:
    """State rows of events that hold no copies any more."""
    once = once.withColumn("version", F.struct("ts_ms", "offset"))
    return (once.groupBy("id").agg(F.max_by(F.struct("op", "name"), "version").alias("_l"), F.max("version").alias("version"))
            .select("id", F.col("_l.name").alias("name"), (F.col("_l.op") == "d").alias("deleted"), "version"))


def live_rows(state: DataFrame) -> DataFrame:
    """Ids whose last event is not a delete: id, name."""
    return state.where(~F.col("deleted")).select("id", "name")


def state_at(events: DataFrame, as_of_ms: int) -> DataFrame:
    """The table as it stood at ``as_of_ms``: only events with envelope ts_ms <= as_of_ms count."""
    return live_rows(state_rows(events.where(F.col("ts_ms") <= F.lit(as_of_ms))))


def daily_counts(events: DataFrame) -> DataFrame:
    """Per (UTC day of ts_ms, op): distinct events (exact copies once) and distinct ids."""
    distinct_events = events.dropDuplicates(["key", "value"])
    event_id = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
    return (distinct_events.groupBy(utc_date_of_millis("ts_ms").alias("day"), "op")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(event_id).alias("ids")))


def reconcile(replayed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Ids whose presence or name differs between the replayed state and a snapshot."""
    log = replayed.select(F.col("id").alias("l_id"), F.col("name").alias("log_name"))
    snap = snapshot.select(F.col("id").cast("bigint").alias("s_id"), F.col("name").alias("snapshot_name"))
    joined = log.join(snap, log["l_id"] == snap["s_id"], "full_outer")
    differs = (F.col("l_id").isNull() | F.col("s_id").isNull()
               | ~F.col("log_name").eqNullSafe(F.col("snapshot_name")))
    return joined.where(differs).select(
        F.coalesce("l_id", "s_id").alias("id"), F.col("l_id").isNotNull().alias("in_log"),
        F.col("s_id").isNotNull().alias("in_snapshot"), "log_name", "snapshot_name")


def raw_values(messages: DataFrame, topic: str = STUDENT_TOPIC) -> DataFrame:
    """The topic's non-null values as text, unparsed, in the single column ``raw``."""
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select(F.col("value").cast("string").alias("raw")))


def field_changes(messages: DataFrame) -> DataFrame:
    """Every field that an event changed, whatever its table: old and new value beside the event's place and key.

    Rows are read as maps from field name to text, so tables need no declared columns: strings are
    decoded, other values keep their JSON text, and a missing field counts as null. Exact copies of a
    message count once, at their first place.
    """
    once = (messages.where(F.col("value").isNotNull()).groupBy("topic", "key", "value")
            .agg(F.min(F.struct("partition", "offset")).alias("first")).where(is_json_object(utf8_text("value"))))
    rows = "map<string, string>"
    parsed = with_parsed_json(once, utf8_text("value"), f"before {rows}, after {rows}, op string, ts_ms bigint", "e").where("e.op is not null")
    none = F.expr("cast(map() as map<string, string>)")
    images = parsed.select("topic", "first.*", utf8_text("key").alias("row_key"), "e.op", "e.ts_ms",
                           F.coalesce("e.before", none).alias("before"), F.coalesce("e.after", none).alias("after"))
    fields = images.withColumn("field", F.explode(F.array_union(F.map_keys("before"), F.map_keys("after"))))
    return (fields.select("topic", "partition", "offset", "row_key", "op", "ts_ms", "field", F.expr("before[field]").alias("old_value"),
                          F.expr("after[field]").alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


# DuckDB statements over the views ``student_changes`` and ``student_snapshots``, for tests.
CDC_EVENTS_SQL = """(SELECT "partition", "offset", "key", "value", topic, j,
    CAST(j->>'$.op' AS VARCHAR) AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
    CAST(j->>'$.before.id' AS BIGINT) AS before_id, j->>'$.before.name' AS before_name,
    CAST(j->>'$.after.id' AS BIGINT) AS after_id, j->>'$.after.name' AS after_name,
    coalesce(CAST(j->>'$.after.id' AS BIGINT), CAST(j->>'$.before.id' AS BIGINT), CAST(CAST(decode("key") AS JSON)->>'$.id' AS BIGINT)) AS id
  FROM (SELECT *, CAST(decode(value) AS JSON) AS j FROM student_changes
        WHERE topic = 'dbserver1.public.student' AND value IS NOT NULL))"""
CDC_PARSE_ENVELOPE_SQL = f"""
SELECT "partition", "offset", op, before_id, before_name, after_id, after_name,
       CAST(j->>'$.source.ts_ms' AS BIGINT) AS source_ts_ms, ts_ms,
       coalesce(j->>'$.source.snapshot' IN ('true', 'last'), false) AS is_snapshot
FROM {CDC_EVENTS_SQL}
"""
_STATE = f"""(SELECT id, arg_max_null(after_name, (ts_ms, "offset")) AS name, arg_max_null(op, (ts_ms, "offset")) AS last_op
  FROM {CDC_EVENTS_SQL} {{where}} GROUP BY id)"""
CDC_CURRENT_STATE_SQL = "SELECT id, name FROM " + _STATE.format(where="") + " WHERE last_op <> 'd'"
CDC_STATE_AT_TIME_SQL = ("SELECT id, name FROM " + _STATE.format(where="WHERE ts_ms <= 1735689600000")
                         + " WHERE last_op <> 'd'")
CDC_CHANGE_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(ts_ms / 1000) AS DATE) AS day, op, count(*) AS events,
       count(DISTINCT CASE WHEN op = 'd' THEN before_id ELSE after_id END) AS ids
FROM (SELECT DISTINCT ON ("key", "value") * FROM {CDC_EVENTS_SQL}) GROUP BY ALL
"""
CDC_FIELD_CHANGES_SQL = """
WITH once AS (SELECT topic, "key", value, min(("partition", "offset")) AS first FROM student_changes WHERE value IS NOT NULL GROUP BY ALL),
     e AS (SELECT topic, first[1] AS "partition", first[2] AS "offset", decode("key") AS row_key, CAST(decode(value) AS JSON) AS j FROM once),
     f AS (SELECT *, unnest(list_distinct(coalesce(json_keys(j, '$.before'), []) || coalesce(json_keys(j, '$.after'), []))) AS field FROM e),
     v AS (SELECT topic, "partition", "offset", row_key, j->>'$.op' AS op, CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms, field,
                  j->'before'->>field AS old_value, j->'after'->>field AS new_value FROM f)
SELECT * FROM v WHERE old_value IS DISTINCT FROM new_value
"""
CDC_RAW_LANDING_SQL = """
SELECT decode(value) AS raw FROM student_changes WHERE topic = 'dbserver1.public.student' AND value IS NOT NULL
"""
CDC_ROUTE_TABLES_SQL = """
SELECT "partition", "offset", CAST(j->>'$.op' AS VARCHAR) AS op,
       (j->>'$.source.name') || '.' || (j->>'$.source.schema') || '.' || (j->>'$.source.table') AS route
FROM (SELECT *, CAST(decode(value) AS JSON) AS j FROM student_changes WHERE value IS NOT NULL)
WHERE (j->>'$.source.schema') || '.' || (j->>'$.source.table') = 'public.student'
"""
CDC_SNAPSHOT_SQL = """
SELECT id, 'r' AS op, NULL::STRUCT(id BIGINT, name VARCHAR) AS before, {'id': id, 'name': name} AS after,
       'dbserver1.public.student' AS topic
FROM student_snapshots WHERE snapshot_id = 1
"""
CDC_CAPTURE_CHANGES_SQL = """
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.id IS NOT NULL THEN {'id': o.id, 'name': o.name} END AS before,
       CASE WHEN n.id IS NOT NULL THEN {'id': n.id, 'name': n.name} END AS after,
       'dbserver1.public.student' AS topic
FROM (SELECT * FROM student_snapshots WHERE snapshot_id = 1) o
FULL OUTER JOIN (SELECT * FROM student_snapshots WHERE snapshot_id = 2) n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
"""
CDC_SNAPSHOT_RECONCILE_SQL = """
WITH l AS (SELECT id, name FROM """ + _STATE.format(where="WHERE ts_ms <= 1743462000000") + """ WHERE last_op <> 'd'),
     s AS (SELECT id, name FROM student_snapshots WHERE snapshot_id = 2)
SELECT coalesce(l.id, s.id) AS id, l.id IS NOT NULL AS in_log, s.id IS NOT NULL AS in_snapshot,
       l.name AS log_name, s.name AS snapshot_name
FROM l FULL OUTER JOIN s ON l.id = s.id
WHERE l.id IS NULL OR s.id IS NULL OR l.name IS DISTINCT FROM s.name
"""


def change_messages(events: DataFrame, ts_ms: Column, server: str = SERVER, schema: str = SCHEMA,
                    table: str = TABLE, db: str = "postgres") -> DataFrame:
    """Events (id, op, before, after) as change messages of topic server.schema.table.

    ``key`` is the JSON object {"id": n}; ``value`` is the JSON envelope {before, after,
    source, op, ts_ms} with null images written as JSON null, as a schema-less converter
    writes them. ``ts_ms`` stamps each event (for example the moment of its snapshot).
    """
    source = F.struct(F.lit(server).alias("name"), F.lit(db).alias("db"), F.lit(schema).alias("schema"),
                      F.lit(table).alias("table"), ts_ms.alias("ts_ms"),
                      F.when(F.col("op") == "r", "true").otherwise("false").alias("snapshot"))
    envelope = F.struct("before", "after", source.alias("source"), "op", ts_ms.alias("ts_ms"))
    return events.select(
        F.lit(topic_name(server, schema, table)).alias("topic"),
        F.to_json(F.struct(F.col("id").alias("id"))).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
        F.lit(f"{schema}.{table}").alias("qualified_table"))


def land_change_log(messages: DataFrame, allow_list: Sequence[str] = DEFAULT_ALLOW_LIST) -> DataFrame:
    """Keep messages of allow-listed tables and land their values unparsed: topic, key, raw."""
    return (messages.where(F.col("qualified_table").isin(list(allow_list)) & F.col("value").isNotNull())
            .select("topic", "key", F.col("value").alias("raw")))
