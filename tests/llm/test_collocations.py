"""Collocations against a brute-force count, on made-up texts with frequent phrases and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from quarry.llm import collocations as steps
from quarry.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, w1 string, score string"
PIECE_END, WORD = re.compile("[.,;:!?\n-\r]"), re.compile(r"[^ \t]+")


def expected(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in PIECE_END.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = WORD.findall(piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    result = []
    for lang, found in counts.items():
        held = {p[i:i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                if 100 * a >= 80 * found[p[i:i + size]]}
        ranked = []
        for p, a in found.items():
            if len(p) > 1 and a >= least and p not in held:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, k, p.decode(), -a, left, right, words[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def test_collocations_match_a_brute_force_count(spark):
    rng = random.Random(7)
    parts = ["New York", "new  york City", "machine\tlearning", "é à", "a", "b", "the", "of the", "x.", "y,\n", "deep machine learning model", "🙂"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " \t\n", "a " * 30_000, "one"] + ["exactly the same text, many times over"] * 40
    rows = [(i % 250, t, ("en", "de", None, "und", "english-1", "english-2")[i % 6], i, "w", "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in ((30, 2000), (5, 7)):
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == expected(rows, least, top)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_pairs_rarely_pass_for_frequent_ones(spark):
    # 60,000 frequent words, and 200,000 pairs of them that occur once each.
    rng = random.Random(3)
    often = [" . ".join([f"w{i}"] * 5) for i in range(60_000)]
    once = [f"w{rng.randrange(60_000)} w{rng.randrange(60_000)}" for _ in range(200_000)]
    texts = spark.createDataFrame([("en", " . ".join(often)), ("en", " . ".join(once))], "lang string, text string")
    bitmap = spark.sparkContext.broadcast(steps._frequent_runs(texts, 5, range(1, 3)))
    windows = texts.mapInArrow(steps._padded_windows(bitmap), "lang string, words string, n long")
    assert windows.where("split(words, ' ')[1] <> ''").count() < 20


def test_window_rows_do_not_grow_with_the_parts_of_the_texts(spark):
    # The same 100 words in each of 40 partitions, which are at most 8 to a task.
    text = " . ".join(f"w{i}" for i in range(100))
    texts = spark.createDataFrame([("en", text)] * 40, "lang string, text string").repartition(40)
    bitmap = spark.sparkContext.broadcast(steps._frequent_runs(texts, 5, range(1, 3)))
    windows = steps._window_counts(texts, bitmap)
    assert windows.count() <= 100 * max(5, spark.sparkContext.defaultParallelism)
    assert {(r.words.strip(), r.n) for r in windows.groupBy("lang", "words").sum("n").toDF("lang", "words", "n").collect()} == {(f"w{i}", 40) for i in range(100)}


def test_frequent_windows_stay_when_a_task_meets_too_many():
    # Every batch repeats 50 words and brings 100 new ones; all runs pass for frequent.
    every = SimpleNamespace(value=np.full(1 << steps.BITMAP_BITS - 3, 255, np.uint8))
    texts = [" . ".join([f"often{i}" for i in range(50)] * 2 + [f"new{k}-{i}" for i in range(100)]) for k in range(20)]
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"], "text": [t]}) for t in texts]
    rows = [(r["words"].strip(), r["n"]) for b in steps._padded_windows(every, at_once=120)(iter(batches)) for r in b.to_pylist()]
    assert sorted(rows) == sorted([(f"often{i}", 40) for i in range(50)] + [(f"new{k}-{i}", 1) for k in range(20) for i in range(100)])
