"""Near-duplicate groups by SimHash: generalised pigeonhole search over unequal bit partitions.

Two fingerprints within ``max_distance`` bits must be close in at least one of a few bit
partitions, whose thresholds may differ as long as the thresholds plus one add up to
``max_distance + 1``. Correlated bits are grouped into one partition, and dynamic programming
over expected candidate counts chooses how many partitions there are and which thresholds they
get. Fingerprints that meet in a partition are compared on all bits, so the links are exact.

Equal fingerprints are merged before the search, so a group of copies of any size costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import shared_root

BITS = 64
# Relative costs of shuffling one row and of comparing one pair of fingerprints.
ROW_COST, PAIR_COST = 1.0, 0.005
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Majority bits of the shingles' XXH64 (seed 42) as an unsigned 64-bit number; no words: 0."""
    w = (text or "").encode("utf-8").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[k:] for k in range(shingle_words)))) if len(w) >= shingle_words else [b" ".join(w)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, fingerprint as a signed long), one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together (a 64 x 64 table)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        table = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(table)], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in cells:
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into ``parts`` near-equal groups, each grown with its most correlated bits."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        rest = sorted(free)
        group = [max(rest, key=lambda b: related[b, rest].sum())]
        free.remove(group[0])
        while len(group) < (BITS + k) // parts:
            best = max(sorted(free), key=lambda b: related[b, group].sum())
            group.append(best)
            free.remove(best)
        groups.append(group)
    return groups


def _chance_within(differs: np.ndarray, threshold: int) -> float:
    """Probability that two random fingerprints differ in at most ``threshold`` of these bits."""
    at = np.zeros(threshold + 1)
    at[0] = 1
    for p in differs:
        at[1:] = at[1:] * (1 - p) + at[:-1] * p
        at[0] *= 1 - p
    return float(at.sum())


def plan_partitions(n: int, together: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and the radius of changed bits under which each fingerprint is filed in them.

    Filing both fingerprints under every value within radius r finds all pairs within 2r bits, so
    a partition has threshold 0 (r = 0), 2 (r = 1), 4 (r = 2) and so on.
    """
    share = np.diag(together) / max(n, 1)
    differs = 2 * share * (1 - share)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, max_distance + 2):
        groups = group_bits(n, together, parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by the sum of thresholds plus one
        for group in groups:
            grown: dict[int, tuple[float, list]] = dict(plans)  # a partition may also stay unused
            for radius in range(max_distance // 2 + 2):
                filed = sum(_choose(len(group), k) for k in range(radius + 1))
                cost = ROW_COST * n * filed + PAIR_COST * n * n / 2 * _chance_within(differs[group], 2 * radius)
                for had, (before, chosen) in plans.items():
                    now = min(max_distance + 1, had + 2 * radius + 1)
                    if before + cost < grown.get(now, (np.inf,))[0]:
                        grown[now] = (before + cost, [*chosen, (group, radius)])
            plans = grown
        best = min(best, plans.get(max_distance + 1, (np.inf, [])), key=lambda x: x[0])
    return best[1]


def _choose(n: int, k: int) -> int:
    return 1 if k == 0 else n * _choose(n - 1, k - 1) // k


def _masks(group: list[int], radius: int) -> np.ndarray:
    """All changes of at most ``radius`` of the group's bits, as 64-bit masks."""
    masks, level = [0], [(0, 0)]
    for _ in range(radius):
        level = [(m | 1 << group[i], i + 1) for m, start in level for i in range(start, len(group))]
        masks += [m for m, _ in level]
    return np.array(masks, np.uint64)


def _file_prints(plan: list[tuple[list[int], int]]):
    """(fingerprint, id) -> a row for every partition value that the fingerprint is filed under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, ids = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for part, (group, radius) in enumerate(plan):
                own = np.uint64(sum(1 << b for b in group))
                for change in _masks(group, radius):
                    values = ((prints ^ change) & own).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), part, np.int32)), pa.array(values), pa.array(prints.view(np.int64)), pa.array(ids)],
                        ["part", "value", "fingerprint", "id"])

    return run


def _close(prints: np.ndarray, to: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(prints ^ to) <= max_distance


def links_in_run(prints: np.ndarray, ids: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within one partition value: fewer links than rows.

    Each search step takes a reached fingerprint and claims all unclaimed ones near it, so a dense
    group is used up after a few steps instead of being compared pair by pair.
    """
    a, b = [], []
    left = np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = _close(prints[left], prints[x], max_distance)
            found, left = left[near], left[~near]
            a.append(np.full(len(found), ids[x]))
            b.append(ids[found])
            reached.extend(found)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


SHORT_RUN = 64


def _find_links(max_distance: int):
    """Rows sorted by (part, value) -> links between ids whose fingerprints are near on all bits."""

    def search(part, value, prints, ids) -> pa.RecordBatch:
        n = len(ids)
        cut = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (value[1:] != value[:-1]), [True]]))
        run_of = np.repeat(np.arange(len(cut) - 1), np.diff(cut))
        long = np.diff(cut) > SHORT_RUN
        a, b = [], []
        for k in np.flatnonzero(long):
            x, y = links_in_run(prints[cut[k]:cut[k + 1]], ids[cut[k]:cut[k + 1]], max_distance)
            a.append(x)
            b.append(y)
        short = np.flatnonzero(~long[run_of]) if n else np.empty(0, np.int64)
        for step in range(1, SHORT_RUN):
            short = short[short + step < n]
            short = short[run_of[short + step] == run_of[short]]
            if not len(short):
                break
            near = short[_close(prints[short], prints[short + step], max_distance)]
            a.append(ids[near])
            b.append(ids[near + step])
        none = np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *a])), pa.array(np.concatenate([none, *b]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None  # the last value's rows may go on in the next batch
        for batch in batches:
            cols = [batch.column(k).to_numpy() for k in range(4)]
            if kept is not None:
                cols = [np.concatenate([x, y]) for x, y in zip(kept, cols)]
            if not len(cols[0]):
                continue
            same = (cols[0] == cols[0][-1]) & (cols[1] == cols[1][-1])
            tail = len(same) - int(same.sum())
            kept = [c[tail:] for c in cols]
            yield search(cols[0][:tail], cols[1][:tail], cols[2][:tail].view(np.uint64), cols[3][:tail])
        if kept is not None:
            yield search(kept[0], kept[1], kept[2].view(np.uint64), kept[3])

    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text; more columns are ignored).

    Returns doc_id, fingerprint (signed long) and component_id, the smallest doc_id reachable over
    links of at most ``max_distance`` differing bits, itself included. A text without words (null,
    empty or blank) has fingerprint 0 and is linked like any other. Repeated rows each keep a row.
    Rows with a null doc_id get the component of their fingerprint (null if no row with an id has
    it) and never name one. An empty table gives an empty table.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    plan = plan_partitions(*_bit_counts(nodes), max_distance)
    filed = nodes.mapInArrow(_file_prints(plan), "part int, value long, fingerprint long, id long")
    links = (filed.repartition("part", "value").sortWithinPartitions("part", "value")
             .mapInArrow(_find_links(max_distance), "a long, b long"))
    component = connected_components(links)
    named = (nodes.join(component, "id", "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with the smallest doc_id of every group of :func:`simhash_groups`; columns are unchanged.

    Rows that share a doc_id are one document and stay or go together; rows with a null doc_id stay.
    """
    gone = (simhash_groups(docs, shingle_words, max_distance).where("doc_id <> component_id")
            .select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
