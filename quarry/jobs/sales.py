"""Sales CSV jobs: write cleaned CSV files, load them by header name, quarantine bad lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import sales
from quarry.schemas import SALES_COLUMNS, SALES_TEXT_SCHEMA
from quarry.session import Workspace, resolve
from quarry.sinks.tables import append_table, replace_table
from quarry.sources.tables import read_table

LINES = "sales_csv_text"

# CSV dialect of the exports: comma separated, '"' quotes with '""' inside, values untrimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _bound(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, LINES)
    headers = sales.header_positions(lines)
    path = resolve(spark, data_dir, workspace).path(f"sales_csv_headers/run-{uuid.uuid4().hex}")
    headers.write.parquet(path)
    return sales.bind_lines(lines, spark.read.schema(headers.schema).parquet(path))


def write_clean_csv(bound: DataFrame, path: str) -> None:
    """Write the exportable lines as CSV under ``path``, one folder per source file.

    Every written file starts with one header line of the cleaned names. Rows keep their
    line order within each task; no repartition is needed, so a large file is written by
    several tasks in parallel.
    """
    rows = sales.export_rows(bound).sortWithinPartitions("file_name", "line_no").drop("line_no")
    rows.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("file_name").csv(path)


def _new_export(ws: Workspace) -> str:
    """A new folder for one run's cleaned files, so no run reads or replaces another's."""
    return ws.path(f"sales_csv_clean/run-{uuid.uuid4().hex}")


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned CSV files back; header names are checked against the 14 sales columns."""
    return (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
            .schema(SALES_TEXT_SCHEMA).csv(path).select(SALES_COLUMNS))


def export_csv(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write every sales file again with underscore headers to a new path; returns what was written."""
    ws = resolve(spark, data_dir, workspace)
    path = _new_export(ws)
    write_clean_csv(_bound(spark, data_dir, ws), path)
    return read_clean_csv(spark, path)


def load_sales(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Clean and load all sales files into table ``sales`` by column name.

    Steps: cleaned CSV written to a new path (the input is kept); the written files are
    read back by header name, numbers checked and cast, and appended to ``sales``; lines
    that cannot be loaded are appended to ``sales_csv_rejects``. Returns the rows this run appended.
    """
    ws = resolve(spark, data_dir, workspace)
    # Parsed once: the good and the bad lines are both taken from the stored result.
    bound = _bound(spark, data_dir, ws).checkpoint()
    path = _new_export(ws)
    write_clean_csv(bound, path)
    append_table(sales.rejects(bound), ws, "sales_csv_rejects")
    text = read_clean_csv(spark, path)
    batch = sales.typed_sales(text.where(sales.numbers_ok()))
    append_table(batch, ws, "sales")
    return batch


def quarantine_rejects(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the lines of ``data_dir`` that cannot be loaded, with their reason, to table ``sales_csv_unloadable``.

    The table describes one set of files and is replaced by each run; ``sales_csv_rejects`` is the
    history that :func:`load_sales` appends to.
    """
    ws = resolve(spark, data_dir, workspace)
    return replace_table(sales.rejects(_bound(spark, data_dir, ws)), ws, "sales_csv_unloadable")


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, cost, profit and margin per region and item type over loadable lines."""
    return sales.summary(sales.typed_sales(sales.loadable(_bound(spark, data_dir))))


def real_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country and order year over loadable lines, in constant prices too."""
    rows = sales.typed_sales(sales.loadable(_bound(spark, data_dir)))
    return sales.real_revenue(rows, read_table(spark, data_dir, "inflation_observations"))
