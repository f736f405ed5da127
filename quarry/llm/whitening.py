"""Whitening of embeddings: equal vectors are grouped, and their counts weigh the covariance.

Entries become whole numbers first, so equal vectors are found exactly and sums are exact. Each
distinct vector enters the centred product once, weighted by its count, is whitened once, and is
joined back to all rows that hold it. Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root

SCALE, SHIFT = 1024, 100_000
ROWS_AT_ONCE = 4096
KEY = ["key", "check"]


def _whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(table: DataFrame, column: str, kind: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum over all rows: ``part`` turns some rows' vectors and copies into an array, and Spark adds the tasks' arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else float)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                total += part(_matrix(rows.column(0)), rows.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = table.select(column, "copies").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, sums["value"].to_numpy().dtype)
    total.ravel()[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def _covariance(table: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance about ``mean`` of the vectors in ``column``, each weighted by its copies; the divisor is ``n``."""
    return _summed(table, column, "double", lambda x, copies: ((x - mean) * copies).T @ (x - mean), (len(mean), len(mean))) / n


def _whiten(distinct: DataFrame, components: int) -> DataFrame | None:
    """Whitened values of each distinct vector, all of one size, with the figures of the fit; None without variance."""
    n, size = distinct.agg(F.sum("copies"), F.max(F.size("x"))).first()
    sums = _summed(distinct, "x", "long", lambda x, copies: (x * copies).sum(axis=0), (size,))
    covariance = _covariance(distinct, "x", sums / n, n)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    # Beyond the rank of the covariance, eigenvalues are rounding errors.
    order = order[values[order] > size * np.finfo(float).eps * values.max()]
    if not len(order):
        return None
    projection = vectors[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                off = n * _matrix(rows.column("x")) - sums  # n times the centred vector, in whole numbers
                safe = (off.astype(float) ** 2).sum(axis=1) < 2**62
                deviation = [int(d) if s else _exact_square(o) for d, s, o in zip((off * off).sum(axis=1), safe, off)]
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in (*KEY, "copies")], pa.array(deviation, pa.int64()),
                     pa.array(list(off / n @ projection), pa.list_(pa.float64()))], [*KEY, "copies", "deviation", "whitened"])

    found = distinct.mapInArrow(project, "key long, check int, copies long, deviation long, whitened array<double>").checkpoint()
    mean = _summed(found, "whitened", "double", lambda z, copies: (z * copies).sum(axis=0), (len(order),)) / n
    error = np.abs(_covariance(found, "whitened", mean, n) - np.eye(len(order))).max()
    explained = F.array(*[F.lit(float(e)) for e in values[order] / np.trace(covariance)])
    return found.select(*KEY, F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def _exact_square(off: np.ndarray) -> int | None:
    """Sum of squares in Python integers; None if it does not fit into 64 bits."""
    total = sum(int(o) ** 2 for o in off)
    return total if total < 2**63 else None


def whiten_embeddings(rows: DataFrame, components: int = 8) -> DataFrame:
    """Whitened principal components of ``rows`` (vec_id, embedding; more columns are ignored).

    An entry c counts as the whole number floor(1024 c) + 100000. Returns, for each row and
    component: vec_id, component (from 1, by falling variance), n (vectors in the fit), deviation
    (the squared distance of n times the vector from the sum of all; null beyond 64 bits), whitened,
    explained (the component's share of the variance) and identity_error (how far the covariance of
    the whitened values is from the identity).

    Rows without a vector, or with a null or non-finite entry, are left out. Repeated rows and null
    ids count and keep their rows. Vectors of different sizes are whitened apart. Components without
    any variance cannot be whitened and have no rows, so a table of equal vectors gives none.
    """
    shared_root(rows.sparkSession)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    vectors = (rows.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
               .select(F.col("vec_id").cast("long").alias("vec_id"), _whole_numbers(F.col("embedding")).alias("x")))
    key = [F.xxhash64("x").alias("key"), F.hash("x").alias("check")]
    distinct = vectors.groupBy("x").agg(F.count("*").alias("copies")).select(*key, "x", "copies").checkpoint()
    found = None
    for (size,) in distinct.where(F.size("x") > 0).select(F.size("x")).distinct().collect():
        own = _whiten(distinct.where(F.size("x") == size), components)
        if own is not None:
            found = own if found is None else found.unionByName(own)
    if found is None:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    # A vector that very many rows share makes one large partition here, which adaptive execution splits.
    return (vectors.select("vec_id", *key).join(found, KEY)
            .select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "own"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error"))
