"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Documents of one length are interchangeable, and so are sequences with the same gap. Packing
therefore goes in supersteps over length classes, longest first: the class looks up its successor,
the smallest gap that holds it, the document of rank k takes the k-th sequence with that gap, the
gaps shrink, and the class repeats until all its documents are placed. A superstep handles a whole
class at once, and there are at most ``capacity`` classes, however many documents there are.

Spark does the work that grows with the data: tokenizing, counting classes per partition, giving
every document its rank in its class, and placing it.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.token_ids import encoder, text_groups
from quarry.session import shared_root

PIECE_COLUMNS = "doc_id long, piece int, start long, length int, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) -> pieces of at most ``capacity`` tokens, each document closed by ``end_id``.

    Only longer documents are cut; their first piece takes the remainder, so all others are full.
    Columns: doc_id, piece, start, length, ids_crc32, the task and the piece's rank among pieces of
    its length in that task, and the ids themselves on request.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1)):
                doc_ids = batch.column(0)[at:at + len(texts)].to_pylist()
                at += len(texts)
                rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids")}
                for doc_id, ids in zip(doc_ids, encoder(tokenizer_file).encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    first = (n - 1) % capacity + 1
                    for piece, stop in enumerate(range(first, n + 1, capacity)):
                        start = max(0, stop - capacity) if piece else 0
                        own = ids[4 * start:4 * stop]
                        values = (doc_id, piece, start, stop - start, zlib.crc32(own), task, int(seen[stop - start]),
                                  np.frombuffer(own, "<i4") if with_ids else None)
                        seen[stop - start] += 1
                        for column, value in zip(rows.values(), values):
                            column.append(value)
                arrays = [pa.array(rows[k], t) for k, t in
                          (("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                           ("ids_crc32", pa.int64()), ("task", pa.int32()), ("rank", pa.int64()))]
                if with_ids:
                    arrays.append(pa.array(rows["ids"], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, [*rows][:len(arrays)])

    schema = f"{PIECE_COLUMNS}, task int, rank long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def place_classes(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Best-fit over classes: ``counts`` documents of each length -> placements and the number of sequences.

    A placement (length, first rank, how many, first sequence, offset) puts consecutive ranks of a
    class into consecutive sequences, one in each.
    """
    placements: list[tuple[int, int, int, int, int]] = []
    open_gaps: list[int] = []  # sorted sizes of the gaps that some sequence has
    runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, how many)
    sequences = 0

    def reopen(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in runs:
                bisect.insort(open_gaps, gap)
            runs.setdefault(gap, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect.bisect_left(open_gaps, length)
            if successor < len(open_gaps):
                gap = open_gaps[successor]
                first, many = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], open_gaps[successor]
            else:
                gap, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            # The tightest gap stays the tightest: a sequence takes documents of this class while they fit.
            each = gap // length
            used = min(many, -(-left // each))
            reopen(gap, first + used, many - used)
            full = used if used * each <= left else used - 1
            for run_first, run_many, depth in ((first, full, each), (first + full, used - full, left - full * each)):
                if run_many:
                    for k in range(depth):
                        placements.append((length, rank, run_many, run_first, capacity - gap + k * length))
                        rank += run_many
                    left -= run_many * depth
                    reopen(gap - depth * length, run_first, run_many)
    return placements, sequences


def _place(placements: list[tuple[int, int, int, int, int]], extra: list[str]):
    table = np.array(sorted(placements), np.int64).reshape(-1, 5)
    keys = table[:, 0] << 40 | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy().astype(np.int64), batch.column("rank").to_numpy()
            row = table[np.searchsorted(keys, length << 40 | rank, "right") - 1] if len(table) else np.zeros((0, 5), np.int64)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4].astype(np.int32)),
                 *[batch.column(n) for n in extra]], [*names, "sequence_id", "offset", *extra])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text; more columns are ignored) into few sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, on
    request, ids. Null and empty texts are documents of one token, ``end_id``. Repeated rows and
    null ids are packed like any others. An empty table gives an empty table.
    """
    shared_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, end_id, capacity, with_ids).checkpoint()
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placements, _ = place_classes(counts, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_task.select("task", "length", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "task")
    extra = ["ids"] if with_ids else []
    schema = f"{PIECE_COLUMNS}, sequence_id long, offset int" + ", ids array<int>" * with_ids
    return ranked.mapInArrow(_place(placements, extra), schema)
