"""Repeated phrases over a corpus: find recurring passages by their hashes, then cut them.

A phrase is a window of consecutive words. Every window has an anchor, the least hash of the short
word runs inside it, and neighbouring windows mostly share it, so one row per anchor carries
several windows. Rows are range-partitioned and sorted by anchor and document: streaming through
them, the first sight of a window is its earliest document, and all later ones are confirmed
repeats. A frequent anchor may fill several partitions; what a partition can't tell about
the anchors at its borders is settled by an aggregate and a join.

The confirmed windows come with their places, so each document's repeated words are known, and these
words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import Block, Words, iter_blocks, mix, window_hashes, words
from quarry.session import shared_root

ANCHOR_WORDS = 3
# Bytes kept of a window's hash; it is only compared with windows of the same 64-bit anchor.
CHECK_BYTES = 6
SHARD_BYTES = 4 << 20
CUT, OPEN, BORDER = 0, 1, 2


def _text_marks(found: Words) -> np.ndarray:
    """16 bits per row that tell texts apart which share a doc_id."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes, dtype=np.uint64)])
    return (mix(sums[found.bounds[1:]] - sums[found.bounds[:-1]]) >> np.uint64(48)).astype(np.int64)


def _anchored_windows(size: int):
    """(doc_id, text) -> anchor, doc_id, place of the first window, and the checks of consecutive windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in iter_blocks(batch.column(1)):
                found = words(block)
                n = len(found.hashes) - size + 1
                if n <= 0:
                    continue
                row = np.repeat(np.arange(len(block)), np.diff(found.bounds))
                runs = window_hashes(found.hashes, ANCHOR_WORDS)
                least, at = runs[:n].copy(), np.arange(n)
                for k in range(1, size - ANCHOR_WORDS + 1):
                    lower = runs[k:k + n] < least
                    least[lower] = runs[k:k + n][lower]
                    at[lower] = np.flatnonzero(lower) + k
                whole = np.flatnonzero(row[:n] == row[size - 1:])  # windows within one text
                if not len(whole):
                    continue
                at, own_row = at[whole], row[whole]
                cut = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (own_row[1:] != own_row[:-1]), [True]]))
                first = whole[cut[:-1]]
                checks = window_hashes(found.hashes, size)[whole].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CHECK_BYTES]
                place = _text_marks(found)[row[first]] << 32 | (first - found.bounds[row[first]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[first].view(np.int64)), pa.array(ids[block.first_row + row[first]]), pa.array(place),
                     pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((cut * CHECK_BYTES).astype(np.int32)),
                                                                     pa.py_buffer(np.ascontiguousarray(checks))])],
                    ["anchor", "doc_id", "place", "checks"])

    return run


def _explode_windows(checks: pa.Array, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: its key (anchor and check), its row, and its number within the row."""
    offsets = np.frombuffer(checks.buffers()[1], np.int32)[checks.offset:checks.offset + len(checks) + 1].astype(np.int64)
    raw = np.frombuffer(checks.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, CHECK_BYTES)
    padded = np.zeros((len(raw), 8), np.uint8)
    padded[:, :CHECK_BYTES] = raw
    many = np.diff(offsets) // CHECK_BYTES
    row = np.repeat(np.arange(len(many)), many)
    return mix(anchors.view(np.uint64))[row] ^ padded.view("<u8").ravel(), row, np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)


def _confirm_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (anchor, doc_id) -> windows with an earlier document, as bits of their row.

    The partition's first anchor may have begun in an earlier one, so its windows without an earlier
    document here are passed on open; the windows of its last anchor are passed on too, since the
    next partition may go on with it.
    """

    def out(kind: int, key, doc_id, place, windows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_id), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(doc_id),
                                           pa.array(place), pa.array(windows.astype(np.int32))], ["kind", "key", "doc_id", "place", "windows"])

    none = np.empty(0, np.int64)
    opening, last, known, known_doc = None, None, none.view(np.uint64), none
    for batch in batches:
        if not len(batch):
            continue
        anchor, doc_id, place = (batch.column(k).to_numpy() for k in range(3))
        opening = anchor[0] if opening is None else opening
        key, row, number = _explode_windows(batch.column(3), anchor)
        go_on = last is not None and anchor[0] == last
        all_keys = np.concatenate([known, key]) if go_on else key
        all_docs = np.concatenate([known_doc, doc_id[row]]) if go_on else doc_id[row]
        keys, first, same = np.unique(all_keys, return_index=True, return_inverse=True)
        earliest = all_docs[first]
        repeat = earliest[same[len(all_keys) - len(key):]] < doc_id[row]
        is_open = ~repeat & (anchor[row] == opening)
        yield out(OPEN, key[is_open], doc_id[row[is_open]], place[row[is_open]], np.left_shift(1, number[is_open]))
        bits = np.bincount(row[repeat], np.left_shift(1, number[repeat]), len(doc_id)).astype(np.int64)
        hit = np.flatnonzero(bits)
        yield out(CUT, np.zeros(len(hit), np.int64), doc_id[hit], place[hit], bits[hit])
        last = anchor[-1]
        of_last = np.unique(np.concatenate([known if go_on and anchor[-1] == anchor[0] else known[:0], key[anchor[row] == last]]))
        known, known_doc = of_last, earliest[np.searchsorted(keys, of_last)]
    if last is not None and last != opening:
        yield out(BORDER, known, known_doc, np.zeros(len(known), np.int64), np.zeros(len(known), np.int64))


def _passages(block: Block, found: Words, cuts: list, size: int) -> np.ndarray:
    """Which words of the block lie in a confirmed repeat."""
    steps = np.zeros(len(found.hashes) + 1, np.int64)
    marks = _text_marks(found)
    for row, own in enumerate(cuts):
        if own is None:
            continue
        place, bits = own
        mine = place >> 32 == marks[row]
        starts = found.bounds[row] + (place[mine] & 0xFFFFFFFF)
        for k in range(size):
            at = starts[bits[mine] >> k & 1 == 1] + k
            np.add.at(steps, at, 1)
            np.add.at(steps, at + size, -1)
    return np.cumsum(steps[:-1]) > 0


def _kept_texts(block: Block, found: Words, keep: np.ndarray) -> pa.Array:
    """Kept words of each row, joined by one space."""
    steps = np.zeros(len(block.data) + 1, np.int8)
    steps[found.starts[keep]] = 1
    steps[found.ends[keep] + 1] -= 1  # one byte of white space follows every word and goes with it
    data = block.data.copy()
    data[found.ends] = 0x20
    taken = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
    ends = np.concatenate([[0], np.cumsum(taken)])[block.offsets]
    text = data[taken].tobytes()
    return pa.array([text[a:max(a, b - 1)].decode("utf-8") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def _cut_phrases(size: int):
    """(doc_id, text, cuts) -> doc_id, n_words, n_removed and the text that stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in iter_blocks(batch.column(1), SHARD_BYTES):
                found = words(block)
                mine = batch.column(2).slice(block.first_row, len(block))
                cuts = [None if x is None else (np.array([c["place"] for c in x], np.int64), np.array([c["windows"] for c in x], np.int64))
                        for x in mine.to_pylist()]
                gone = np.zeros(len(found.hashes), bool)
                if any(x is not None for x in cuts):
                    gone = _passages(block, found, cuts, size)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.first_row, len(block)), pa.array(np.diff(found.bounds)), pa.array(removed), _kept_texts(block, found, ~gone)],
                    ["doc_id", "n_words", "n_removed", "text"])

    return run


def cut_repeated_phrases(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) in a window of ``size`` words that starts in an earlier document too.

    Earlier means a smaller doc_id; windows are judged on the texts as given. Returns doc_id,
    n_words, n_removed and text, the remaining words joined by single spaces. Texts that are null,
    empty or shorter than a window lose nothing. Rows with a null doc_id keep all their words and
    count for no other. Rows that share a doc_id are one document. More columns are ignored.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (texts.where("doc_id is not null").mapInArrow(_anchored_windows(size), "anchor long, doc_id long, place long, checks binary")
            .repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor", "doc_id"))
    found = rows.mapInArrow(_confirm_repeats, "kind int, key long, doc_id long, place long, windows int").checkpoint()
    earliest = found.where(f"kind <> {CUT}").groupBy("key").agg(F.min("doc_id").alias("first"))
    # One row per window and document, so a window repeated all through a long text doesn't fill one task.
    unsettled = found.where(f"kind = {OPEN}").groupBy("key", "doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("at"))
    settled = unsettled.join(earliest, "key").where("first < doc_id").select("doc_id", F.inline("at"))
    cuts = (found.where(f"kind = {CUT}").select("doc_id", "place", "windows").unionByName(settled.select("doc_id", "place", "windows"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("cuts")))
    return texts.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts").mapInArrow(
        _cut_phrases(size), "doc_id long, n_words long, n_removed long, text string")
