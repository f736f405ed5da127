"""CSV files held as text lines: one row per physical line with its file and line number.

Parsing stays in built-in expressions, so it runs in generated code on the executors:
a trailing carriage return is removed, fields are split at commas outside double quotes,
and a quoted field loses its outer quotes with ``""`` turned into ``"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma is a separator when an even number of quote characters follows it on the line.
SEPARATOR_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def strip_line_end(line: str | Column) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: str | Column) -> Column:
    """The fields of one CSV line, quotes decoded, values untrimmed."""
    line = F.col(line) if isinstance(line, str) else line
    raw = F.split(line, SEPARATOR_OUTSIDE_QUOTES, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2),
                      F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def parse_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split text lines into (headers, records).

    ``headers`` has one row per file: its file name and header field list (from line 1).
    ``records`` has one row per other non-empty line: file, line number, the stored line
    and its field list. Empty lines (after removing a trailing carriage return) are skipped.
    """
    cleaned = lines.select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).alias("line_no"),
        F.col(line_col).alias("line"),
        strip_line_end(line_col).alias("_text"),
    )
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", split_fields("_text").alias("header"))
    records = cleaned.where((F.col("line_no") > 1) & (F.col("_text") != "")).select(
        "file_name", "line_no", "line", split_fields("_text").alias("fields"))
    return headers, records
