"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once.

The tokenizers served here split texts at white space before merging, so the ids of a text are
those of its space-separated words, each encoded with the space before it. Words come back often;
their ids are remembered per Python worker, over batches and tasks: as they stand in the texts, in
Arrow columns that are searched for all words of many texts at once, and without case and marks, so
that each word is merged once. Both are bounded; what was not used for a while is forgotten.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarry.llm.text_arrays import gather_ranges

REMEMBERED_WORDS = 400_000
# A space or line break amid or at the end of other white space may share a token with it.
_SPACES = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_SHARED_SPACE = rf"\x00|[{_SPACES}][ \n](?:[{_SPACES}]|\z)"
# A run of these after a word is encoded on its own. An apostrophe may belong to the word.
_MARKS = string.punctuation.replace("'", "")
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# How byte-level tokenizers write bytes as characters: printable ones as they are, others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLED = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Texts to ids, as little-endian unsigned 32-bit bytes. Special tokens' strings count as ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        # Chunks of text as they were met, their ids one after another, and which came back since some were last forgotten.
        self._chunks = pa.array([], pa.large_string())
        self._ids, self._sizes, self._used = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, bool)
        # Words that were merged, whatever stood around them.
        self._new: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        # A word of letters is one unit to merge, so it can go to the model directly, if this tokenizer
        # either keeps case and the space before the word, or drops both.
        whole = self._tokenizer.encode(" Word", add_special_tokens=False).ids
        self._direct = next((way for way in (("\u0120", False), ("", True)) if self._merge("word" if way[1] else "Word", way[0]) == self._join(whole)), None)

    def _join(self, ids: list[int]) -> bytes:
        return b"".join([self._bytes[i] for i in ids])

    def _merge(self, word: str, space: str) -> bytes:
        if not word.isascii():
            word = word.encode("utf-8").decode("latin-1").translate(_SPELLED)
        return self._join([token.id for token in self._tokenizer.model.tokenize(space + word)])

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """Encode new chunks: words of letters by merging alone, everything else by the whole tokenizer."""
        if len(self._new) > REMEMBERED_WORDS:
            self._old, self._new = self._new, {}
        found, others, known, marks = [], [], self._new, {"": b""}
        spaced, lower = self._direct or ("", False)
        for chunk in chunks:
            word = chunk.rstrip(_MARKS)
            after, before = chunk[len(word):], word[:1]
            if before == " " or before == "\n":
                word = word[1:]
            else:
                before = ""
            # Lower case of a capital sigma depends on its place in the word.
            plain = word.isascii() or not lower or "\u03a3" not in word and unicodedata.is_normalized("NFC", word)
            word = word.lower() if lower else word
            if not (self._direct and plain and word.isalpha()):
                others.append(len(found))
                found.append(b"")
                continue
            # Where the space is dropped, a word has the same ids with and without it.
            space = spaced if before == " " else ""
            key = " " + word if space else word
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self._old.get(key) or self._merge(word, space)
            if after or before == "\n":
                for mark in (before.strip(" "), after):
                    if mark not in marks:
                        marks[mark] = self._join(self._tokenizer.encode(mark, add_special_tokens=False).ids)
                ids = marks[before.strip(" ")] + ids + marks[after]
            found.append(ids)
        for k, encoding in zip(others, self._tokenizer.encode_batch_fast([chunks[k] for k in others], add_special_tokens=False)):
            found[k] = self._join(encoding.ids)
        return found

    def _recall(self, chunks: pa.Array) -> np.ndarray:
        """Where each chunk stands among the remembered ones; new ones are encoded and join them."""
        if len(self._chunks) > REMEMBERED_WORDS:
            self._ids = self._ids[np.repeat(self._used, self._sizes)]
            self._chunks, self._sizes = self._chunks.filter(pa.array(self._used)), self._sizes[self._used]
            self._used = np.zeros(len(self._sizes), bool)
        place = pc.index_in(chunks, value_set=self._chunks)
        missing = chunks.filter(pc.is_null(place))
        place = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        self._used[place[place >= 0]] = True
        if len(missing):
            new = missing.unique()
            place[place < 0] = pc.index_in(missing, value_set=new).to_numpy() + len(self._chunks)
            ids = self._learn(new.to_pylist())
            self._chunks = pa.concat_arrays([self._chunks, new])
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), "<u4")])
            self._sizes = np.concatenate([self._sizes, np.fromiter(map(len, ids), np.int64, len(ids)) // 4])
            self._used = np.concatenate([self._used, np.zeros(len(ids), bool)])
        return place

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without special tokens added."""
        column = pa.array(texts, pa.large_string())
        shared = pc.match_substring_regex(column, _SHARED_SPACE)
        # Elsewhere, every word but the first keeps the one space or line break before it.
        marked = column.filter(pc.invert(shared))
        for space in " \n":
            marked = pc.replace_substring(marked, space, "\0" + space)
        whole = iter(self._encode_chunks(pc.split_pattern(marked, "\0")))
        rest = iter(self._encode_chunks(pa.array([_CHUNK.findall(text) for text in column.filter(shared).to_pylist()], pa.list_(pa.large_string()))))
        return [next(rest if alone else whole) for alone in shared.to_pylist()]

    def _encode_chunks(self, texts: pa.Array) -> list[bytes]:
        """Ids of texts that are lists of chunks."""
        place = self._recall(texts.flatten())
        ids = gather_ranges(self._ids, np.cumsum(self._sizes) - self._sizes, self._sizes, place)
        ends = np.concatenate([[0], np.cumsum(self._sizes[place])])[texts.offsets.to_numpy() - texts.offsets[0].as_py()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    return WordEncoder(path)


def text_groups(texts: pa.Array, size: int = 1 << 20):
    """Consecutive texts (null: empty) in groups of about ``size`` bytes; no text is split."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield [text or "" for text in texts.slice(start, end - start).to_pylist()]
        start = end
