"""Token ids of a corpus as wavelet matrices: one compressed file per shard of consecutive documents.

A wavelet matrix stores a sequence of ids as one bit plane per bit of an id. Rank and select on the
planes answer which token stands at a place, how often a token occurs in a range, and where its
k-th occurrence is, without unpacking the ids.

Shard files are rows of a Parquet table, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.token_ids import encoder, text_groups
from quarry.session import shared_root

SHARD_TOKENS = 1 << 21
GROUP_BYTES = 4 << 20  # texts encoded at once; larger groups repeat more of their words


class WaveletMatrix:
    """A sequence of ids in bit planes, from the highest bit down; ``zeros`` counts each plane's zeros."""

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros = [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> ids.dtype.type(bit) & ids.dtype.type(1)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            zeros.append(len(ids) - int(np.count_nonzero(ones)))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, zeros)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        out = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << bit)
            out = above
        return out.astype(np.uint32)

    def _rank1(self, level: int, at: int) -> int:
        """Ones before place ``at``, from a running count per byte and the bits of one byte."""
        if level not in self._ones:
            self._ones[level] = np.concatenate([[0], np.cumsum(np.bitwise_count(self.planes[level]), dtype=np.int64)])
        byte, rest = divmod(at, 8)
        return int(self._ones[level][byte]) + (int(self.planes[level][byte] & ((1 << rest) - 1)).bit_count() if rest else 0)

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            one, ones = self.planes[level][at >> 3] >> (at & 7) & 1, self._rank1(level, at)
            token, at = token << 1 | int(one), zeros + ones if one else at - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before place ``end`` lie after the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank1(level, start), self._rank1(level, end)
            start, end = (zeros + a, zeros + b) if token >> (len(self.planes) - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before place ``end`` (default: in all)."""
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int, k: int) -> int:
        """Place of the ``k``-th occurrence (from 0) of ``token``; IndexError if there are fewer."""
        start, end = self._range(token, self.size)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if one else at
            low, high = 0, self.size  # the place before which there are ``wanted`` such bits and that has one more
            while low < high:
                middle = (low + high) // 2
                ones = self._rank1(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            at = low
        return at


def write_shard(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One compressed file: a JSON line with documents, lengths and plane sizes, then the planes."""
    matrix = WaveletMatrix.build(ids)
    head = json.dumps({"size": matrix.size, "zeros": matrix.zeros, "doc_ids": doc_ids, "lengths": lengths}).encode()
    return zstandard.compress(b"\n".join([head, b"".join(p.tobytes() for p in matrix.planes)]), 1)


def read_shard(file: bytes) -> tuple[list[int | None], list[int], WaveletMatrix]:
    """Documents, their lengths and the wavelet matrix of all their ids, in order."""
    data = zstandard.decompress(file)
    cut = data.index(b"\n")
    head = json.loads(data[:cut])
    step = -(-head["size"] // 8)
    planes = [np.frombuffer(data, np.uint8, step, cut + 1 + k * step) for k in range(len(head["zeros"]))]
    return head["doc_ids"], head["lengths"], WaveletMatrix(head["size"], planes, head["zeros"])


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text; more columns are ignored) and write their ids in ascending doc_id order.

    Null and empty texts are documents of one token, ``end_id``. Null ids come first. A shard ends
    after about two million tokens; no document is split.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, found, size = [], [], 0

        def file() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), "<u4")
            ids = ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([size], pa.int64()),
                 pa.array([write_shard(doc_ids, [len(x) // 4 for x in found], ids)], pa.binary())], ["part", "shard", "n_tokens", "file"])

        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1), GROUP_BYTES):
                doc_ids += batch.column(0)[at:at + len(texts)].to_pylist()
                at += len(texts)
                new = [ids + end for ids in encoder(tokenizer_file).encode(texts)]
                found += new
                size += sum(map(len, new)) // 4
                if size >= SHARD_TOKENS:
                    yield file()
                    shard, doc_ids, found, size = shard + 1, [], [], 0
        if found:
            yield file()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "part int, shard int, n_tokens long, file binary").write.parquet(path))


def read_token_store(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids on request."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, file in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, matrix = read_shard(file.as_py())
                ids, ends = matrix.ids().astype("<u4"), np.cumsum(lengths)
                own = [ids[e - n:e] for n, e in zip(lengths, ends)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(before + ends - lengths), pa.array(lengths, pa.int64()),
                           pa.array([zlib.crc32(x) for x in own], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.view("<i4") for x in own], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    store = spark.read.schema("part int, shard int, n_tokens long, file binary").parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Ids before a shard: those of earlier partitions (one row per partition), then of earlier shards in its own.
    parts = (store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before_part")))
    shards = store.select("part", "shard", F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0)).alias("before_shard"))
    starts = shards.join(parts, "part").select("part", "shard", (F.col("before_part") + F.col("before_shard")).alias("before"))
    return (store.join(starts, ["part", "shard"]).select("before", "file")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids))


def new_store_path(spark: SparkSession) -> str:
    """A new folder for a store below the cluster's shared folder."""
    return f"{shared_root(spark)}/token-store-{uuid.uuid4().hex}"
