"""Words of whole Arrow string columns as numpy arrays: no Python object per word.

``iter_blocks`` turns the texts of a record batch into byte buffers of bounded size, and
``words`` finds word boundaries and 64-bit word hashes in such a buffer. A word's hash is a
polynomial over its bytes modulo 2**64 with random byte weights, passed through a mixing step,
so equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything ASCII that is not a letter or digit; bytes of other scripts count as letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Texts of consecutive rows: text i is ``data[offsets[i]:offsets[i + 1] - 1]``, then one space."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column (null: empty text) into blocks of about ``block_bytes``; no text is split."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    start, sizes = 0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1)
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + block_bytes, "right")))
        part = pc.fill_null(texts.slice(start, end - start).cast(pa.large_string()), "")
        part = pc.binary_join_element_wise(part, *[pa.scalar(x, pa.large_string()) for x in ("", " ")])
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        yield Block(start, data, offsets - offsets[0])
        start = end


@dataclass
class Words:
    """Words of a block: byte ranges, 64-bit hashes, and ``bounds[i]:bounds[i + 1]`` for row i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(block: Block, separators: np.ndarray = WHITESPACE, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of non-separator bytes; ``fold`` maps bytes (for example to lower case) before hashing."""
    gap = np.concatenate([[True], separators[block.data]])
    change = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = change[::2], change[1::2]
    return Words(starts, ends, hash_ranges(block.data, starts, ends, fold), np.searchsorted(starts, block.offsets))


def hash_ranges(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the byte ranges ``starts[i]:ends[i]``, which are in order and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        data = buffer[base:ends[j - 1]]
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_WEIGHTS[data if fold is None else fold[data]] * up[:len(data)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def gather_ranges(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The ranges ``pool[starts[w]:starts[w] + sizes[w]]`` for every w in ``which``, one after another."""
    own = sizes[which]
    ends = np.cumsum(own)
    at = np.repeat(starts[which] - (ends - own), own)
    at += np.arange(len(at))
    return pool[at]
