"""Nearest vectors by inner product: a block matrix join with int8 tiles and exact confirmation.

Base vectors and queries are dealt into bands, and every pair of bands is one tile. A tile
multiplies int8 versions of its vectors. The length of what rounding cut off bounds the error of
each product, so only pairs that may still be among the query's best are recomputed from the
original vectors in double precision. Each tile keeps its best per query; heaps merge the tiles.
The result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_BAND, QUERY_BAND = 65_536, 16_384  # most rows of a tile's sides, on average
QUERIES_AT_ONCE, BASE_AT_ONCE = 256, 8192


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers up to 127 (held as float32, where their products are exact), scale, length and rounding loss."""
    scale = np.abs(x).max(axis=1) / 127
    whole = np.rint(x / scale[:, None])
    near = whole * scale[:, None]
    return whole.astype(np.float32), scale, np.sqrt((near**2).sum(axis=1)), np.sqrt(((x - near) ** 2).sum(axis=1))


def tile_best(query_ids: np.ndarray, queries: np.ndarray, base_ids: np.ndarray, base: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best base vectors in this tile: query id, vector ids and scores, best first."""
    base_parts = [(base_ids[i:i + BASE_AT_ONCE], base[i:i + BASE_AT_ONCE], *_quantised(base[i:i + BASE_AT_ONCE]))
                  for i in range(0, len(base), BASE_AT_ONCE)]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        ids, x = query_ids[start:start + QUERIES_AT_ONCE], queries[start:start + QUERIES_AT_ONCE]
        whole, scale, length, loss = _quantised(x)
        least = np.full(len(ids), -np.inf)  # a query's k-th best so far is at least this
        found = []
        for part_ids, part, part_whole, part_scale, part_length, part_loss in base_parts:
            near = (whole @ part_whole.T).astype(np.float64) * np.outer(scale, part_scale)
            error = np.outer(length + loss, part_length + part_loss) - np.outer(length, part_length)
            error += 1e-9 * np.outer(length + loss, part_length + part_loss)
            near[ids[:, None] == part_ids[None, :]] = -np.inf
            if near.shape[1] > k:
                least = np.maximum(least, np.partition(near - error, -k, axis=1)[:, -k])
            q, v = np.nonzero((near + error >= least[:, None]) & (near > -np.inf))
            for i in range(0, len(q), 1 << 18):
                some_q, some_v = q[i:i + (1 << 18)], v[i:i + (1 << 18)]
                found.append((some_q, part_ids[some_v], (x[some_q] * part[some_v]).sum(axis=1)))
        if not found:  # no vectors here but the queries' own
            continue
        q, v, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((v, -score, q))
        q, v, score = q[order], v[order], score[order]
        cut = np.searchsorted(q, np.arange(len(ids) + 1))
        for i, query in enumerate(ids):
            best = slice(cut[i], min(cut[i] + k, cut[i + 1]))
            yield int(query), v[best], score[best]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest(base: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``base`` with the largest inner product for each row of ``queries``.

    Both have vec_id (unique) and embedding; more columns are ignored. Returns query_id, rank (from
    1), vec_id and score in double precision; ties go to the smaller vec_id. A query is no neighbour
    of itself. Rows with a null id or an unusable vector take no part, and vectors of different
    sizes never meet. A query without candidates has no rows.
    """

    def tidy(df: DataFrame) -> DataFrame:
        return (df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                .withColumn("size", F.size("vector")))

    base, queries = tidy(base), tidy(queries)
    cores = base.sparkSession.sparkContext.defaultParallelism
    base_bands = max(cores, math.ceil(base.count() / BASE_BAND))
    query_bands = max(1, math.ceil(queries.count() / QUERY_BAND))

    def dealt(df: DataFrame, own: str, own_bands: int, other: str, other_bands: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_bands)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_bands - 1)))))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = list(tile_best(*_matrix(left), *_matrix(right), k)) if len(left) and len(right) else []
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()), "ids": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
                         "scores": pa.array([r[2] for r in rows], pa.list_(pa.float64()))})

    keys = ["base_band", "query_band", "size"]
    tiles = (dealt(queries, "query_band", query_bands, "base_band", base_bands).groupBy(*keys)
             .cogroup(dealt(base, "base_band", base_bands, "query_band", query_bands).groupBy(*keys))
             .applyInArrow(tile, "query_id long, ids array<long>, scores array<double>"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, float]] = []
            for query, lists in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ranked = heapq.merge(*[[(-s, v) for s, v in zip(x["scores"], x["ids"])] for x in lists])
                out += [(query, rank, v, -s) for rank, (s, v) in zip(range(1, k + 1), ranked)]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                                             ["query_id", "rank", "vec_id", "score"])

    return (tiles.groupBy("query_id").agg(F.collect_list(F.struct("ids", "scores")).alias("lists"))
            .mapInArrow(merge, "query_id long, rank int, vec_id long, score double"))
