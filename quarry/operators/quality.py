"""Data tests. A test selects offending rows; an empty selection means it passes.

Row tests are counted in a single aggregation pass over the tested table (each test is a
``count_if``), and the one-row result is turned into one row per test with ``inline``.
Key tests (repeated values) are grouped aggregations with partial, map-side counting, so a
value held by a large share of rows does not load one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false. A null comparison is not a failure."""
    return df.where(~predicate)


def _rows_per_name(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    pairs = [F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").alias(value_col)) for n in names]
    return one_row.select(F.inline(F.array(*pairs)))


def count_failures(df: DataFrame, tests: Mapping[str, Column]) -> DataFrame:
    """One row per test: ``test_name`` and ``failures`` = rows where its predicate is false."""
    counts = df.agg(*[F.count_if(~pred).alias(name) for name, pred in tests.items()])
    return _rows_per_name(counts, list(tests), "test_name", "failures")


def observe_failures(df: DataFrame, tests: Mapping[str, Column]) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Count failures while ``df`` is written, without reading it again.

    Returns the rows to write and a function that gives the same table as :func:`count_failures` once they are written.
    """
    seen = Observation()

    def report() -> DataFrame:
        return df.sparkSession.createDataFrame([(name, seen.get[name]) for name in tests], "test_name string, failures bigint")

    return df.observe(seen, *[F.count_if(~pred).alias(name) for name, pred in tests.items()]), report


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows`` and ``passed`` (no nulls). NaN is not null."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return (_rows_per_name(counts, columns, "column_name", "null_rows")
            .withColumn("passed", F.col("null_rows") == 0))


def repeated_values(df: DataFrame, columns: Sequence[str], count_name: str = "n_records",
                    skip_nulls: bool = True) -> DataFrame:
    """Values (or combinations) of ``columns`` held by more than one row, with their counts.

    ``skip_nulls`` ignores rows with a null in any of the columns (a uniqueness test);
    otherwise nulls are grouped like values (a combination test).
    """
    rows = df
    if skip_nulls:
        for c in columns:
            rows = rows.where(F.col(c).isNotNull())
    return (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def with_status(results: DataFrame, failures_col: str = "failures") -> DataFrame:
    """Adds ``status``: 'pass' when there are no failures, else 'fail'."""
    return results.withColumn("status", F.when(F.col(failures_col) == 0, "pass").otherwise("fail"))


class DataTestFailure(RuntimeError):
    """Raised when a run's data tests report failures; carries the failing test names."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"data tests failed: {', '.join(failed)}")
        self.failed = list(failed)


def raise_on_failures(report: DataFrame, name_col: str = "test_name",
                      failures_col: str = "failures") -> DataFrame:
    """Fail the run when any test failed. The report has one row per test, so it is small."""
    failed = [r[0] for r in report.where(F.col(failures_col) > 0).select(name_col).collect()]
    if failed:
        raise DataTestFailure(failed)
    return report


class DuplicateKeyError(RuntimeError):
    """A batch repeats a key, or holds a key already stored; nothing was written."""


def check_new_keys(batch: DataFrame, keys: Sequence[str], stored: DataFrame | None = None) -> None:
    """Raise :class:`DuplicateKeyError` when ``batch`` repeats a key or holds a key of ``stored``.

    Both checks are distributed (a grouped count and a semi-join) and stop at the first
    offending row; only a yes/no answer reaches the driver.
    """
    if not repeated_values(batch, keys, "n", skip_nulls=False).isEmpty():
        raise DuplicateKeyError(f"a key ({', '.join(keys)}) repeats within the batch")
    if stored is not None and not batch.join(stored.select(*keys), list(keys), "left_semi").isEmpty():
        raise DuplicateKeyError(f"a key ({', '.join(keys)}) is already stored")
