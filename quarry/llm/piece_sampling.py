"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

All ways to cut a word into pieces form a lattice. Forward filtering sums the probability of every
path to each place in the word; backward sampling then walks from the word's end to its start and
draws each piece in proportion to the paths through it, which samples whole segmentations exactly.
The draws are hashes of a seed, the row's key and the word's number, so a row is always segmented
alike, wherever and whenever it runs.

Lattices are built once per distinct word of a block, for all of them at a time, and all
occurrences of all words walk back together; there is no Python step per word or piece.

Spaces become the piece sign U+2581, with one in front of the text. A character that no piece
covers (such as a line break, or that sign itself) is written as its UTF-8 bytes, so decoding
returns every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import mix

SPACE = "▁"
BLOCK_CHARS = 2 << 20
# Pieces carry merge ranks; by Zipf's law the piece of rank r is used in proportion to 1 / (r + offset).
ZIPF_OFFSET = 10.0
_STEP = np.uint64(0x100000001B3)
_LITERAL_SPACE_SIGN = 0x110000  # beyond Unicode: matches no piece


class PieceModel:
    """Pieces of a SentencePiece file, by hash and length, with log probabilities."""

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(model.get_piece_size())
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {i: model.id_to_piece(i) for i in ordinary}
        # Runs of spaces are cut into single ones, as every space starts a word of its own.
        pieces = {i: p for i, p in pieces.items() if SPACE not in p[1:]}
        rank = {i: k for k, i in enumerate(sorted(pieces, key=lambda i: (-model.get_score(i), i)))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.rare = -sharpness * np.log(len(pieces) + ZIPF_OFFSET)
        self.text = {i: p.replace(SPACE, " ").encode() for i, p in pieces.items()} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # sorted hashes, ids, log probabilities
        self.prefixes: list[np.ndarray] = []  # hashes that longer pieces start with
        for length in range(1, max(map(len, pieces.values())) + 1):
            own = [i for i, p in pieces.items() if len(p) == length]
            hashes = self._hash([pieces[i] for i in own], length)
            order = np.argsort(hashes)
            self.by_length.append((hashes[order], np.array(own, np.int32)[order],
                                   -sharpness * np.log(np.array([rank[i] for i in own], float) + ZIPF_OFFSET)[order]))
            self.prefixes.append(np.unique(self._hash([p[:length] for p in pieces.values() if len(p) > length], length)))

    @staticmethod
    def _hash(texts: list[str], length: int) -> np.ndarray:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(len(texts), length).astype(np.uint64)
        out = np.zeros(len(texts), np.uint64)
        for k in range(length):
            out = grow_hash(out, codes[:, k])
        return out


def grow_hash(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of texts with one more character."""
    return (hashes + codes + np.uint64(1)) * _STEP ^ (hashes >> np.uint64(29))


@lru_cache(maxsize=4)
def piece_model(path: str, sharpness: float) -> PieceModel:
    """The model of this Python worker for a file."""
    return PieceModel(path, sharpness)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


class Lattice:
    """All segmentations of many words. Word w has the nodes ``first[w]`` to ``last[w]``, one around each character."""

    def __init__(self, model: PieceModel, codes: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(lengths)), lengths)
        self.first = ends - lengths + np.arange(len(lengths))
        self.last = self.first + lengths
        end_of = ends[word]
        alive, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        starts, sizes, pieces, logs = [], [], [], []
        covered = np.zeros(len(codes), bool)
        for k, ((table, ids, log), prefixes) in enumerate(zip(model.by_length, model.prefixes)):
            hashes = grow_hash(hashes, codes[alive + k].astype(np.uint64))
            at, known = _find(table, hashes)
            starts.append(alive[known])
            sizes.append(np.full(int(known.sum()), k + 1))
            pieces.append(ids[at[known]])
            logs.append(log[at[known]])
            if k == 0:
                covered[alive[known]] = True
            go_on = _find(prefixes, hashes)[1] & (alive + k + 1 < end_of[alive])
            alive, hashes = alive[go_on], hashes[go_on]
        bare = np.flatnonzero(~covered)  # written as bytes: the piece is minus the character, minus one
        start = np.concatenate([*starts, bare])
        size = np.concatenate([*sizes, np.ones(len(bare), np.int64)])
        piece = np.concatenate([*pieces, -codes[bare].astype(np.int64) - 1])
        log = np.concatenate([*logs, np.full(len(bare), model.rare)])
        node = start + word[start]
        place = start + size - (ends - lengths)[word[start]]  # the end's place in its word
        order = np.lexsort((node + size, place))
        self._filter(node[order], (node + size)[order], place[order], piece[order], log[order], len(codes) + len(lengths))

    def _filter(self, start, end, place, piece, log, n_nodes) -> None:
        """Forward pass over all words at once, place by place; keeps each node's pieces with running shares."""
        total = np.full(n_nodes, -np.inf)
        total[self.first] = 0
        share = np.empty(len(log))
        cuts = np.searchsorted(place, np.arange(1, (place[-1] if len(place) else 0) + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            path, to = total[start[a:b]] + log[a:b], end[a:b]
            group = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
            total[to[group]] = np.logaddexp.reduceat(path, group)
            share[a:b] = np.exp(path - total[to])
        order = np.argsort(end, kind="stable")
        self.start, self.piece, end, share = start[order], piece[order], end[order], share[order]
        running = np.cumsum(share)
        first = np.searchsorted(end, end)
        # The node's number plus the share of its pieces up to this one: one sorted list to search in.
        self.running = end + np.minimum(running - running[first] + share[first], 1.0)
        self.edges = np.searchsorted(end, np.arange(n_nodes + 1))

    def sample(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a segmentation of each word given; returns all pieces in order, and how many each word has."""
        node, walking = self.last[words].copy(), np.arange(len(words))
        many, seen = np.zeros(len(words), np.int64), []
        step = 0
        while True:
            walking = walking[node[walking] > self.first[words[walking]]]
            if not len(walking):
                break
            step += 1
            draw = (mix(keys[walking] + np.uint64(step)) >> np.uint64(11)).astype(float) / 2**53
            at = node[walking]
            edge = np.clip(np.searchsorted(self.running, at + draw, "right"), self.edges[at], self.edges[at + 1] - 1)
            seen.append((walking, self.piece[edge]))
            many[walking] = step
            node[walking] = self.start[edge]
        out, ends = np.empty(int(many.sum()), np.int64), np.cumsum(many)
        for k, (who, piece) in enumerate(seen):
            # Words are walked from their end, so the k-th piece drawn is the k-th last.
            out[ends[who] - 1 - k] = piece
        return out, many


def _expand_bytes(pieces: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace bare characters by byte pieces; also returns how many ids each piece became."""
    bare = np.flatnonzero(pieces < 0)
    many = np.ones(len(pieces), np.int64)
    if not len(bare):
        return pieces.astype(np.int32), many
    codes = -pieces[bare] - 1
    codes[codes == _LITERAL_SPACE_SIGN] = ord(SPACE)
    kinds, which = np.unique(codes, return_inverse=True)
    spelled = [byte_ids[np.frombuffer(chr(c).encode("utf-8"), np.uint8)] for c in kinds.tolist()]
    many[bare] = np.array([len(s) for s in spelled])[which]
    out = np.repeat(pieces, many).astype(np.int32)
    first = np.cumsum(many)[bare] - many[bare]
    for k, own in enumerate(spelled):
        for i, byte_id in enumerate(own):
            out[first[which == k] + i] = byte_id
    return out, many


def sample_ids(texts: pa.Array, keys: np.ndarray, model: PieceModel, seed: int = 0) -> list[np.ndarray]:
    """Sampled piece ids of each text; ``keys`` and ``seed`` alone decide the draws."""
    split = pc.split_pattern(texts.cast(pa.large_string()), " ")
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    coded = split.flatten().dictionary_encode()
    joined = pc.binary_join_element_wise(*[pa.scalar(x, pa.large_string()) if x != "w" else coded.dictionary for x in ("", "w", SPACE)])
    codes = np.frombuffer("".join(joined.to_pylist()).encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(joined).to_numpy()
    starts = np.cumsum(lengths) - lengths
    codes = np.where(codes == ord(SPACE), _LITERAL_SPACE_SIGN, codes)
    codes[starts] = ord(SPACE)
    lattice = Lattice(model, codes, lengths)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    number = np.arange(len(row)) - bounds[row]
    draws = mix(mix(keys.view(np.uint64) + np.uint64(seed))[row] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    pieces, per_word = lattice.sample(coded.indices.to_numpy().astype(np.int64), draws)
    ids, many = _expand_bytes(pieces, model.byte_ids)
    ends = np.concatenate([[0], np.cumsum(many)])[np.concatenate([[0], np.cumsum(per_word)])[bounds]]
    return np.split(ids, ends[1:-1])


def decode_ids(ids: np.ndarray, model: PieceModel) -> str:
    """The text that the ids were sampled from."""
    return b"".join(map(model.text.__getitem__, ids.tolist())).decode("utf-8")[1:]


def sample_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every text of ``docs`` (doc_id, text; more columns are ignored).

    Returns doc_id, n_pieces, ids and lossless, which tells that decoding the ids gives the text
    again. A higher ``sharpness`` prefers frequent and long pieces; 0 finds all segmentations equally
    likely. Null and empty texts are one space piece. Repeated rows get the same ids; rows with a
    null doc_id share one key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file, sharpness)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            keys = pc.fill_null(batch.column(0), -1).to_numpy()
            sizes, start = np.cumsum(pc.binary_length(texts).to_numpy()), 0
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BLOCK_CHARS, "right")))
                own = texts.slice(start, end - start)
                ids = sample_ids(own, keys[start:end], model, seed)
                lossless = [decode_ids(x, model) == t for x, t in zip(ids, own.to_pylist())]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.diff(offsets).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(lossless)], ["doc_id", "n_pieces", "ids", "lossless"])
                start = end

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, n_pieces long, ids array<int>, lossless boolean"))


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) -> (doc_id, text); null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file, 1.0)
        for batch in batches:
            texts = [None if x is None else decode_ids(np.array(x, np.int64), model) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")
