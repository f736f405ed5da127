"""Collocations: phrases of two to four words that occur far more often than chance, per language.

Every word opens a window of up to four words, padded where its piece of text ends. Only these longest
windows are counted; ROLLUP then sums them over ever shorter beginnings, which gives the counts of all
shorter phrases and single words at once.

Most windows of a large corpus occur once and cannot matter. Two passes therefore count runs of
words by hash: first single words and pairs, then longer runs whose parts are frequent. The counters
are a table of fixed size, spread over the tasks, and the frequent runs are marked in a small bitmap. Windows end
where no marked run goes on. The bitmap never misses a frequent run, so the counts that matter are
exact; when it fills up, it only spares less work.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import ASCII_LOWER, Block, gather_ranges, iter_blocks, mix, words
from quarry.session import shared_root

WINDOW = 4
# Runs fall into 2**32 counters by their hash. The first ten bits name the share that one task counts.
COUNTER_BITS, SHARE_BITS, BITMAP_BITS = 32, 10, 26
BLOCK_BYTES = 4 << 20
WINDOWS_AT_ONCE = 1 << 20
PARTS_AT_ONCE = 8
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[[0x20, 0x09]] = True


def _marks(counter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places in the bitmap that mark a counter, both in the part of its share. Few other runs have both marked."""
    own, step = np.uint64((1 << COUNTER_BITS - SHARE_BITS) - 1), np.uint64(COUNTER_BITS - BITMAP_BITS)
    return counter >> step, (counter & ~own | (counter & own) * np.uint64(0x9E3779B1) & own) >> step


class _Pieces:
    """Words of a block: byte ranges, hashes that differ by language, and which words the next one follows."""

    def __init__(self, block: Block, langs: pa.Array):
        found = words(block, SEPARATORS, ASCII_LOWER)
        self.starts, self.sizes, self.data = found.starts, found.ends - found.starts, block.data
        coded = langs.slice(block.first_row, len(block)).dictionary_encode()
        self.langs, row = coded.dictionary, np.repeat(np.arange(len(block)), np.diff(found.bounds))
        self.lang = coded.indices.to_numpy()[row]
        self.seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs.to_pylist()], np.uint64)
        self.hashes = mix(found.hashes ^ self.seeds[self.lang])
        ended = np.cumsum(PIECE_ENDS[block.data])[self.starts]
        self.goes_on = np.zeros(len(row), bool)
        self.goes_on[:-1] = (ended[1:] == ended[:-1]) & (row[1:] == row[:-1])

    def runs(self, longest: int, bitmap: np.ndarray | None = None, marked: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each size up to ``longest``: where a run of so many words begins, and the run's hash at every word.

        Of the runs up to size ``marked``, only those in the bitmap count, and a longer run only if both runs
        that are one word shorter do.
        """
        begins, run, found = np.ones(len(self.hashes), bool), self.hashes, []
        for size in range(1, longest + 1):
            if size > 1:
                both = begins[:-1] & begins[1:] & self.goes_on[:-1]
                begins = np.append(both, False)[:len(run)]
                run = mix(run * np.uint64(5) + np.append(self.hashes[size - 1:], np.zeros(size - 1, np.uint64))[:len(run)])
            if size <= marked:
                for slot in _marks(run >> np.uint64(64 - COUNTER_BITS)):
                    begins = begins & (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            found.append((begins, run))
        return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Pieces]:
    for batch in batches:
        langs = pc.fill_null(batch.column(0), "und")
        for block in iter_blocks(batch.column(1), BLOCK_BYTES):
            yield _Pieces(block, langs)


def _count_runs(sizes: range, bitmap):
    """(lang, text) -> counts of the runs of these sizes in each block, as one row per share of the counters.

    Counters are written as steps from one to the next, byte by byte, which Spark's shuffle packs well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _blocks(batches):
            runs = found.runs(sizes[-1], bitmap and bitmap.value, sizes[0] - 1)[sizes[0] - 1:]
            counter, n = np.unique(np.concatenate([h[begins] for begins, h in runs]) >> np.uint64(64 - COUNTER_BITS), return_counts=True)
            cuts = np.searchsorted(counter, np.arange((1 << SHARE_BITS) + 1, dtype=np.uint64) << np.uint64(COUNTER_BITS - SHARE_BITS))
            steps = np.diff(counter.astype(np.int64), prepend=0)
            rows = []
            for share, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if b > a:
                    own = steps[a:b].copy()
                    own[0] = int(counter[a]) - (share << COUNTER_BITS - SHARE_BITS)
                    rows.append((share, np.stack([own, n[a:b]]).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["share", "counts"])

    return run


def _mark_frequent(least: int):
    """Rows in order of their share -> each share's part of the bitmap, set where a counter reaches ``least``."""
    counters = 1 << COUNTER_BITS - SHARE_BITS

    def part(share: int, total: np.ndarray) -> pa.RecordBatch:
        marked = np.zeros(1 << BITMAP_BITS - SHARE_BITS, bool)
        for place in _marks(np.flatnonzero(total >= least).astype(np.uint64)):
            marked[place] = True
        bits = np.packbits(marked, bitorder="little")
        return pa.RecordBatch.from_arrays([pa.array([share], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["share", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            for share, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if share != current:
                    if current is not None:
                        yield part(current, total)
                    current, total = share, np.zeros(counters, np.int64)
                steps, n = np.frombuffer(counts.as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(2, -1)
                total[np.cumsum(steps, dtype=np.int64)] += n
        if current is not None:
            yield part(current, total)

    return run


def _frequent_runs(texts: DataFrame, least: int, sizes: range, bitmap=None) -> np.ndarray:
    """Bitmap over hashes, set for every run of these sizes that occurs at least ``least`` times."""
    counts = texts.mapInArrow(_count_runs(sizes, bitmap), "share int, counts binary").repartition("share").sortWithinPartitions("share")
    found = np.zeros((1 << SHARE_BITS, 1 << BITMAP_BITS - SHARE_BITS - 3), np.uint8)
    for share, bits in counts.mapInArrow(_mark_frequent(least), "share int, bits binary").collect():
        found[share] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _window_words(found: _Pieces, first: np.ndarray, length: np.ndarray) -> list[pa.Array]:
    """The language and the words of the windows that begin at words ``first``; empty words pad them. All words end with a space."""
    word = np.minimum(first[:, None] + np.arange(WINDOW), len(found.hashes) - 1).ravel()
    sizes = np.where(length[:, None] > np.arange(WINDOW), found.sizes[word].reshape(-1, WINDOW), 0).ravel()
    ends = np.cumsum(sizes + 1)
    text = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    spaces = np.zeros(len(text), bool)
    spaces[ends - 1] = True
    text[~spaces] = ASCII_LOWER[gather_ranges(found.data, found.starts[word], sizes, np.arange(len(word)))]
    offsets = np.concatenate([[0], ends[WINDOW - 1::WINDOW]]).astype(np.int64)
    windows = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    return [found.langs.take(pa.array(found.lang[first])).cast(pa.string()), windows.cast(pa.string())]


def _padded_windows(bitmap, at_once: int = WINDOWS_AT_ONCE):
    """(lang, text) -> lang, the window's words as one text, and how often it occurs in the texts of this task.

    A task holds about ``at_once`` windows. When they are more, the rarer ones leave with their counts so far.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place, counts, rows = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), []

        def table(leave: np.ndarray) -> Iterator[pa.RecordBatch]:
            yield from pa.Table.from_batches(rows).append_column("n", pa.array(counts)).filter(pa.array(leave)).combine_chunks().to_batches() if rows else ()

        for found in _blocks(batches):
            # A word that is not frequent only counts for its language's total.
            window, length = mix(found.seeds + np.uint64(1))[found.lang], np.zeros(len(found.hashes), np.int64)
            for begins, run in found.runs(WINDOW, bitmap.value, WINDOW):
                window[begins] = run[begins]
                length += begins
            keys, first, n = np.unique(window, return_index=True, return_counts=True)
            at = np.searchsorted(known, keys)
            old = np.zeros(len(keys), bool)
            old[at < len(known)] = known[at[at < len(known)]] == keys[at < len(known)]
            counts[place[at[old]]] += n[old]
            new = ~old
            rows.append(pa.RecordBatch.from_arrays(_window_words(found, first[new], length[first[new]]), ["lang", "words"]))
            known, place = np.insert(known, at[new], keys[new]), np.insert(place, at[new], len(counts) + np.arange(new.sum()))
            counts = np.concatenate([counts, n[new]])
            if len(counts) > at_once:
                stay = counts > np.median(counts)
                yield from table(~stay)
                rows = pa.Table.from_batches(rows).filter(pa.array(stay)).combine_chunks().to_batches()
                known, place = known[stay[place]], (np.cumsum(stay) - 1)[place[stay[place]]]
                counts = counts[stay]
        yield from table(np.ones(len(counts), bool))

    return run


def _window_counts(texts: DataFrame, bitmap) -> DataFrame:
    """Counts of the padded windows, still to be summed: one row for each task that meets a window.

    Frequent windows occur in nearly every part of the texts, so the rows grow with the windows times the tasks.
    Each task therefore counts several parts: as many as leave work for every core, but no more than PARTS_AT_ONCE.
    """
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, -(-texts.rdd.getNumPartitions() // PARTS_AT_ONCE))
    return texts.coalesce(tasks).mapInArrow(_padded_windows(bitmap), "lang string, words string, n long")


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """Counts of all phrases of one to four words that occur at least ``least`` times, per language.

    ``docs`` has lang (null: ``und``) and text (null: empty). A-Z is lower-cased; phrases don't reach
    over line breaks or the marks ``.,;:!?``. Returns lang, phrase (its words joined by spaces), n_words
    and n. The row with an empty phrase counts all words of its language.
    """
    spark = docs.sparkSession
    shared_root(spark)
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    short = _frequent_runs(texts, least, range(1, 3))
    bitmap = spark.sparkContext.broadcast(short | _frequent_runs(texts, least, range(3, WINDOW + 1), spark.sparkContext.broadcast(short)))
    longest = _window_counts(texts, bitmap).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    word = F.split("words", " ")
    windows = longest.select("lang", *[F.get(word, F.lit(k)).alias(f"w{k + 1}") for k in range(WINDOW)], "n")
    summed = spark.sql("""
        SELECT lang, w1, w2, w3, w4, 4 - bit_count(grouping_id()) AS n_words, sum(n) AS n
        FROM {windows} GROUP BY lang, ROLLUP (w1, w2, w3, w4)""", windows=windows)
    # A beginning that ends with padding is the same phrase as the shorter one.
    whole = F.col("n_words") == F.size(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w != ""))
    return summed.where(whole & ((F.col("n") >= least) | (F.col("n_words") == 0))).select("lang", F.concat_ws(" ", "w1", "w2", "w3", "w4").alias("phrase"), "n_words", "n")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (lang, text; more columns are ignored).

    Candidates are phrases of two to four words that occur at least ``least`` times. A candidate is
    cut in two where that scores lowest: floor(2000000 a / (l + r)), with a, l and r the counts of the
    phrase and its parts; ties go to the shorter first part. Candidates go if a longer phrase holds their words and
    occurs at least 0.8 times as often. Returns lang, rank (by score, count and phrase), phrase, a, l, r, n
    (all words of the language) and score. Repeated rows count each time; an empty table gives an empty table.
    """
    counts = phrase_counts(docs, least).checkpoint()
    phrases = counts.where("n_words > 0").select("lang", "phrase", "n")
    candidates = counts.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    cuts = (candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("first"),
                    F.expr("array_join(slice(words, cut + 1, 4), ' ')").alias("rest")))
    # Products may pass 64 bits, so they are decimal.
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a AS decimal(20, 0)) * 2000000 div (cast(l AS decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    inner = F.expr("""flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1),
        place -> array_join(slice(words, place, size), ' '))))""")
    held = (candidates.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(held, ["lang", "phrase"], "left").where("longer is null or 100 * cast(longer AS decimal(20, 0)) < 80 * cast(a AS decimal(20, 0))")
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    # Each share of a language's phrases is ranked first, so that no task sorts them all.
    shares = kept.sparkSession.sparkContext.defaultParallelism
    order = "ORDER BY score DESC, a DESC, phrase"
    near = (kept.withColumn("place", F.expr(f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {shares}) {order})"))
            .where(F.col("place") <= top))
    return (near.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
