"""Secret scans with an incremental blob ledger, in DataFrame functions only.

Texts are content-addressed by SHA-256: however many documents and historical versions share a
text, it is one blob. The ledger records which rule versions have scanned which blob, and what
they found. A scan reads only blobs that some rule version has not seen, appends the new findings,
and joins the ledger back to every document (path) that holds the blob.

The ledger is a Parquet table. Rows are appended in one commit per scan; if a crash makes a scan
run twice, both runs record the same findings and readers keep one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shared_root
from quarry.sources.tables import read_if_exists

# A private-use character that marks matches; texts holding it have it replaced, which moves nothing.
_MARK, _MARK_STAND_IN = "\ue000", "\ue001"
LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, begins: int, ends: int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern (Java syntax) and the least length of its group ``measured``. A new pattern needs a new version."""

    kind: str
    pattern: str
    min_chars: int
    measured: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)


def _marked_pieces(text: Column, rule: Rule) -> Column:
    """The text cut at the rule's matches, as (length, found); matches are the pieces at odd places."""
    pieces = F.split(F.regexp_replace(text, rule.pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)
    return F.transform(pieces, lambda piece, i: F.struct(
        F.char_length(piece).alias("chars"),
        ((i % 2 == 1) & (F.char_length(F.regexp_extract(piece, rule.pattern, rule.measured)) >= rule.min_chars)).alias("found")))


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    ledger = read_if_exists(spark, path, spark.createDataFrame([], LEDGER_SCHEMA).schema)
    return ledger if ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)


def scan_new_blobs(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts of ``docs`` that some rule version has not seen, and record the findings in the ledger."""
    spark = docs.sparkSession
    shared_root(spark)
    seen = (_read_ledger(spark, ledger_path).select("blob", F.explode("rules").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    every_rule = F.array(*[F.lit(r.key) for r in rules])
    blobs = (docs.select(_blob(F.col("text")).alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .dropDuplicates(["blob"]).join(seen, "blob", "left")
             .withColumn("due", F.when(F.col("seen").isNull(), every_rule).otherwise(F.array_except(every_rule, F.col("seen"))))
             .where(F.size("due") > 0)
             .withColumn("text", F.replace("text", F.lit(_MARK), F.lit(_MARK_STAND_IN))))
    scans = blobs.select("blob", "due", *[F.when(F.array_contains("due", r.key), _marked_pieces(F.col("text"), r)).alias(f"r{k}")
                                          for k, r in enumerate(rules)]).checkpoint()
    pieces = None
    for k, rule in enumerate(rules):
        own = (scans.where(F.size(f"r{k}") > 1)
               .select("blob", F.lit(rule.key).alias("rule"), F.posexplode(f"r{k}").alias("place", "piece")))
        pieces = own if pieces is None else pieces.unionByName(own)
    findings = (pieces.withColumn("ends", F.expr("sum(piece.chars) over (partition by blob, rule order by place)").cast("int"))
                .where("piece.found")
                .select("blob", F.struct("rule", (F.col("ends") - F.col("piece.chars")).alias("begins"), "ends").alias("finding"))
                .groupBy("blob").agg(F.collect_list("finding").alias("findings")))
    (scans.select("blob", F.col("due").alias("rules")).join(findings, "blob", "left")
     .write.mode("append").parquet(ledger_path))


def _findings(docs: DataFrame, ledger_path: str | None, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan what is new in ``docs`` and read the ledger: (blob, spans) for every blob with findings of ``rules``."""
    spark = docs.sparkSession
    ledger_path = ledger_path or f"{shared_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    scan_new_blobs(docs, ledger_path, rules)
    place, kind = (F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.key, (k, r.kind)[column])])[F.col("f.rule")]
                   for column in (0, 1))
    return (_read_ledger(spark, ledger_path).where("findings is not null").select("blob", F.explode("findings").alias("f"))
            .where(F.col("f.rule").isin([r.key for r in rules]))
            .select("blob", F.struct("f.begins", place.alias("place"), "f.ends", kind.alias("kind")).alias("span"))
            .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def secret_spans(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``docs`` (doc_id, text; more columns are ignored) and join all findings back to them.

    Returns doc_id and spans, an array of (begins, place, ends, kind) in order of begin and then of
    the rules; positions are code points, the end exclusive. Null and empty texts have no spans (an
    empty array). Repeated rows each keep a row. An empty table gives an empty table. Without
    ``ledger_path``, the scan starts a ledger of its own in the shared folder.
    """
    none = F.expr("cast(array() as array<struct<begins: int, place: int, ends: int, kind: string>>)")
    return (docs.select("doc_id", _blob(F.col("text")).alias("blob")).join(_findings(docs, ledger_path, rules), "blob", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))


def redact_secrets(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``; overlapping secrets share one.

    All rows, columns (whatever their names) and texts without secrets stay as they are.
    """
    text = F.col("text")
    clean = F.expr(f"""aggregate(spans, struct('' as done, 0 as at), (a, s) -> if(s.begins >= a.at,
        struct(a.done || substring(text, a.at + 1, s.begins - a.at) || '{mask}' as done, s.ends as at),
        struct(a.done as done, greatest(a.at, s.ends) as at)), a -> a.done || substring(text, a.at + 1))""")
    joined = (docs.select(F.struct("*").alias("row"), text, _blob(text).alias("blob"))
              .join(_findings(docs, ledger_path, rules), "blob", "left"))
    return joined.select(*[(F.when(F.col("spans").isNull(), text).otherwise(clean) if c == "text" else F.col("row")[c]).alias(c)
                           for c in docs.columns])
