"""Toxicity grades by cumulative-link ordinal regression over sparse words.

Labelled documents get a severity grade: 0 if clean, else 1 to 3 by how densely they use the words
that mark toxic documents. One weight vector scores a text; ordered thresholds on that score
separate the grades, so all grades share their evidence. The prediction is the expected severity,
the sum over grades of the probability to reach them.

Words and word stems come from the labelled documents of the corpus itself, in any language. Fitting reads at
most ``max_labels`` labelled documents; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import ASCII_LOWER, NOT_ALPHANUMERIC, Block, hash_ranges, iter_blocks, mix, words

GRADES = 3
MAX_LABELS = 20_000
MAX_FEATURES = 4096
# Beginnings of longer words are features too: inflected and compound forms of an insult share its stem.
STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word hashes with their weights, and the score thresholds of grades 1, 2, ... (ascending)."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each text to reach each grade from 1 on."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _block_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, the row of each, and the number of words per row."""
    found = words(block, NOT_ALPHANUMERIC, ASCII_LOWER)
    row = np.repeat(np.arange(len(block)), np.diff(found.bounds))
    hashes, rows = [found.hashes], [row]
    for size in STEM_BYTES:
        long = np.flatnonzero(found.ends - found.starts > size)
        starts = found.starts[long]
        hashes.append(mix(hash_ranges(block.data, starts, starts + size, ASCII_LOWER) + np.uint64(size)))
        rows.append(row[long])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows), np.diff(found.bounds)


def _word_rates(row: np.ndarray, feature: np.ndarray, n_features: int, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse matrix (row, feature, value) with log(1 + occurrences per hundred words) as values.

    Short texts count as having fifty words, so one chance word does not dominate them.
    """
    cell, n = np.unique(row * np.int64(max(n_features, 1)) + feature, return_counts=True)
    row, feature = np.divmod(cell, max(n_features, 1))
    return row, feature, np.log1p(100 * n / np.maximum(n_words[row], 50))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(toxic, text) -> (word, toxic documents, clean documents with it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for block in iter_blocks(batch.column(1)):
                hashes, row, _ = _block_features(block)
                word, at = np.unique(hashes, return_inverse=True)
                at, row = np.divmod(np.unique(at * np.int64(len(block)) + row), len(block))
                is_toxic = toxic[block.first_row + row].astype(np.int64)
                with_it = np.bincount(at, minlength=len(word))
                in_toxic = np.bincount(at, weights=is_toxic, minlength=len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(in_toxic), pa.array(with_it - in_toxic)], ["word", "toxic", "clean"])

    return (labelled.select("toxic", "text").mapInArrow(run, "word long, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _labelled_rates(labelled: DataFrame, features: np.ndarray) -> DataFrame:
    """(toxic, text) -> a row per document: toxic, the features it has and their values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch.column(1)):
                row, feature, value = _rates(block, features)
                cut = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, len(block)), pa.ListArray.from_arrays(cut, feature.astype(np.int32)),
                     pa.ListArray.from_arrays(cut, value)], ["toxic", "features", "rates"])

    return labelled.select("toxic", "text").mapInArrow(run, "toxic int, features array<int>, rates array<double>")


def _rates(block: Block, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, row, n_words = _block_features(block)
    at = np.minimum(np.searchsorted(features, hashes), max(len(features) - 1, 0))
    known = features[at] == hashes if len(features) else np.zeros(len(hashes), bool)
    return _word_rates(row[known].astype(np.int64), at[known], len(features), n_words)


def fit_severity(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit the model on ``labels`` (doc_id, toxic 0/1) and the texts of ``docs`` (doc_id, text).

    If there are more than ``max_labels`` labelled documents, those with the smallest hash of their
    id are used; unlabelled rows and null labels take no part. Without toxic labels, the model finds
    every text clean.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    labelled = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .join(F.broadcast(chosen), "doc_id").select("toxic", "text").persist())
    try:
        n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
        n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
        # How much likelier the word is in toxic documents, in standard errors: rare words need a clearer case.
        odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
        error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
        best = (_word_counts(labelled).where("toxic + clean >= 3").withColumn("odds", odds).withColumn("sure", odds / error)
                .orderBy(F.abs("sure").desc(), "word").limit(max_features).select("word", "odds", "sure").collect())
        best.sort(key=lambda r: r["word"])
        features = np.array([r["word"] for r in best], np.int64)
        marks = np.array([r["odds"] > 2 and r["sure"] > 2 for r in best], bool)
        rows = _labelled_rates(labelled, features).collect()
    finally:
        labelled.unpersist()
    if not n_toxic or not len(features):
        return SeverityModel(features, np.zeros(len(features)), np.full(GRADES, 40.0))
    toxic = np.array([r["toxic"] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r["features"]) for r in rows])
    feature = np.array([f for r in rows for f in r["features"]], np.int64)
    value = np.array([v for r in rows for v in r["rates"]])
    density = np.bincount(row, value * marks[feature], len(rows))
    cuts = np.quantile(density[toxic == 1], [g / GRADES for g in range(1, GRADES)])
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, density, "left"), 0)
    weights, thresholds = fit_cumulative_link(row, feature, value, grade, len(features), GRADES)
    return SeverityModel(features, weights, thresholds)


def fit_cumulative_link(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, n_features: int, n_grades: int,
                        steps: int = 400, rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and ascending thresholds of P(grade >= g) = logistic(score - threshold g).

    Adam over the whole sparse matrix (row, feature, value). Thresholds are the first one plus
    positive gaps, which keeps them in order.
    """
    n = len(grade)
    weights = np.zeros(n_features)
    share = np.array([np.clip(np.mean(grade >= g), 1e-4, 1 - 1e-4) for g in range(1, n_grades + 1)])
    start = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-2 * np.arange(n_grades))
    shape = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    params, first, second = np.concatenate([weights, shape]), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, shape = params[:n_features], params[n_features:]
        gaps = np.exp(shape[1:])
        thresholds = shape[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, value * weights[feature], n)
        # P(grade = k) is the difference of two neighbouring curves, with 1 before and 0 after them all.
        reach = _logistic(score[:, None] - thresholds[None, :])
        curve = np.concatenate([np.ones((n, 1)), reach, np.zeros((n, 1))], axis=1)
        slope = curve * (1 - curve)
        at = np.arange(n)
        exact = np.maximum(curve[at, grade] - curve[at, grade + 1], 1e-9)
        by_score = (slope[at, grade] - slope[at, grade + 1]) / exact
        by_threshold = np.zeros((n, n_grades + 2))
        by_threshold[at, grade] -= slope[at, grade] / exact
        by_threshold[at, grade + 1] += slope[at, grade + 1] / exact
        to_threshold = by_threshold[:, 1:-1].sum(0) / n
        gradient = np.concatenate([
            np.bincount(feature, value * by_score[row], n_features) / n - ridge * weights,
            [to_threshold.sum()], np.cumsum(to_threshold[::-1])[::-1][1:] * gaps])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    shape = params[n_features:]
    return params[:n_features], shape[0] + np.concatenate([[0.0], np.cumsum(np.exp(shape[1:]))])


def _block_reach(model: SeverityModel, texts: pa.Array) -> np.ndarray:
    """Probabilities to reach grades 1, 2, ... for a whole column of texts."""
    reach = [np.empty((0, len(model.thresholds)))]
    for block in iter_blocks(texts):
        row, feature, value = _rates(block, model.features)
        reach.append(model.reach(np.bincount(row, value * model.weights[feature], len(block))))
    return np.concatenate(reach)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` (doc_id, text; more columns are ignored) -> doc_id, severity, toxic_chance, toxic.

    ``severity`` is the expected grade (0 to 3), ``toxic_chance`` the probability of any grade above
    0, and ``toxic`` tells if it is at least one half. Null and empty texts have no words and score
    like a text without any known word. Every row keeps a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = _block_reach(model, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reach.sum(1)), pa.array(reach[:, 0]), pa.array(reach[:, 0] >= 0.5)],
                                             ["doc_id", "severity", "toxic_chance", "toxic"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, severity double, toxic_chance double, toxic boolean"))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the rows whose text the model finds toxic; rows and columns that stay are unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_block_reach(model, batch.column(at))[:, 0] < 0.5))

    return docs.mapInArrow(run, docs.schema)
