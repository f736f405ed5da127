"""Repeated lines over a corpus: keep bitmaps per document, computed with DataFrame functions only.

Long lines are reduced to hashes, range-partitioned by hash with documents and positions in order
below it, so a line that very many documents share spreads over several partitions. Streaming
through a partition meets each line's first occurrence in every document; those give the number
of documents that hold the line, the one that keeps it, and the ranges where it lies. A repeated
line's verdict goes back to each of these ranges, so no task meets all copies of a common line. The
result is a bitmap of kept lines per document; no text moves until a caller applies the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["line_hash", "line_check"]


def _texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` beside its text and the text's hash."""
    return (docs.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("whole_text"))
            .withColumn("text_hash", F.xxhash64("whole_text")))


def _lines() -> Column:
    return F.split("whole_text", "\n", -1)


def keep_bitmaps(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text; more columns are ignored) stay when repeated lines go.

    Lines are equal if they are equal without ASCII white space at both ends and with A-Z
    lower-cased. A line of at least ``min_chars`` code points found in at least ``min_docs``
    documents stays only in the largest doc_id holding it, there with all its repetitions.

    Returns doc_id, text_hash (xxhash64 of the text, which tells rows with the same id apart),
    n_dropped and keep_bits: line i stays if bit ``i % 64`` of ``keep_bits[i / 64]`` is set or that
    element is missing. Documents that lose no line have no row, and neither have rows without an
    id, whose lines aren't counted either.
    """
    shared_root(docs.sparkSession)
    key = F.translate(F.btrim("line", F.lit(_BLANKS)), _UPPER, _LOWER)
    # Written once: choosing the ranges reads all hashes before they are dealt, and shouldn't split the texts again.
    lines = (_texts(docs.where("doc_id is not null"), F.col("doc_id"))
             .select("doc_id", "text_hash", F.posexplode(_lines()).alias("position", "line"))
             .where(F.char_length("line") >= min_chars).withColumn("key", key).where(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("line_hash"), F.hash("key").alias("line_check"), "doc_id", "text_hash", "position").checkpoint())
    ranged = (lines.repartitionByRange("line_hash", "doc_id").sortWithinPartitions(*LINE, "doc_id", "position")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    first_occurrences = ranged.groupBy(*LINE, "doc_id").agg(F.first("range").alias("range"))
    repeated = (first_occurrences.groupBy(*LINE)
                .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"), F.min("range").alias("low"), F.max("range").alias("high"))
                .where(F.col("n_docs") >= min_docs)
                .select(*LINE, "keeper", F.explode(F.sequence("low", "high")).alias("range")))
    dropped = ranged.join(repeated, [*LINE, "range"]).where("doc_id <> keeper")
    word = (dropped.groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits")))
    # Between stored words, all lines stay: the gaps are filled with words of ones.
    filled = F.expr("""flatten(transform(words, (w, i) -> concat(
        array_repeat(-1L, w.word - if(i = 0, 0, get(words, i - 1).word + 1)), array(~w.bits))))""")
    return (word.groupBy("doc_id", "text_hash")
            .agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select("doc_id", "text_hash", "n_dropped", filled.alias("keep_bits")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, with_counts: bool = True) -> DataFrame:
    """``docs`` with every text reduced to the lines that :func:`keep_bitmaps` keeps, joined by newlines.

    A null or empty text is one empty line and becomes an empty text. All other columns and rows stay as
    they are, whatever their names. A document whose lines all go stays with an empty text. ``with_counts``
    adds n_lines (before dropping) and n_dropped; only then may ``docs`` not have columns of these names.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars).withColumnsRenamed({"doc_id": "losing_id", "text_hash": "losing_hash"})
    joined = (_texts(docs, F.struct("*").alias("row"), F.col("doc_id"))
              .join(bitmaps, F.expr("doc_id = losing_id and text_hash = losing_hash"), "left"))
    kept = F.array_join(F.filter(_lines(), lambda line, i: F.expr("1") == F.getbit(
        F.coalesce(F.get("keep_bits", F.floor(i / 64).cast("int")), F.lit(-1).cast("long")), i % 64)), "\n")
    text = F.when(F.col("keep_bits").isNull(), F.col("whole_text")).otherwise(kept)
    counts = [F.size(_lines()).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")]
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns], *(counts if with_counts else []))
