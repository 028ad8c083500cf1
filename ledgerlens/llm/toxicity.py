"""Toxicity scores from a character n-gram classifier with naive Bayes feature scaling.

Each n-gram that a text holds counts as its naive Bayes log-count ratio, and a
logistic regression weighs these. The classifier is fitted on a bounded sample
of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import LOWER, bytes_hasher, text_runs

#: Labelled documents that the classifier is fitted on, at most.
MAX_TRAINING_DOCS = 12_000
#: n-grams with a weight of their own.
MAX_FEATURES = 1_000
#: Lengths in bytes of the UTF-8 text.
NGRAM_SIZES = (4, 5, 6)
MIN_DOCS = 5
THRESHOLD = 0.7
_SMOOTHING = 1.0
_PENALTY = 0.2


class Model(NamedTuple):
    """Sorted n-gram hashes, the weight of each (its log-count ratio included) and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the row and the hash of every n-gram of a run of texts, upper case A to Z lowered."""
    hasher = bytes_hasher(LOWER[data])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for n in NGRAM_SIZES:
        starts = np.arange(max(len(data) - n + 1, 0))
        within = row[starts] == row[starts + n - 1] if len(starts) else starts.astype(bool)
        starts = starts[within]
        yield row[starts], hasher.spans(starts, starts + n)


def _ngram_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per n-gram and class, summed over each run of texts."""
    for part in parts:
        label = np.asarray(part.column(1)).astype(np.int64)
        for first, data, offsets in text_runs(part.column(0)):
            for row, ngram in ngram_hashes(data, offsets):
                order = np.lexsort((row, ngram))
                row, ngram = row[order], ngram[order]
                new = np.append(True, (row[1:] != row[:-1]) | (ngram[1:] != ngram[:-1]))[: len(row)]
                row, ngram = row[new], ngram[new]
                if len(row):
                    start = np.flatnonzero(np.append(True, ngram[1:] != ngram[:-1]))
                    toxic = np.add.reduceat(label[first + row], start)
                    total = np.diff(np.append(start, len(row)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ngram[start].view(np.int64)), pa.array(toxic), pa.array(total)], ["ngram", "toxic", "docs"])


def _present(column: pa.Array, ngrams: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each run: first row, rows, and each (row, feature) that occurs, once."""
    likely = np.zeros(1 << 16, bool)
    likely[(ngrams & np.uint64(0xFFFF)).astype(np.int64)] = True
    for first, data, offsets in text_runs(column):
        found = [np.zeros(0, np.int64)]
        for row, ngram in ngram_hashes(data, offsets):
            hit = np.flatnonzero(likely[(ngram & np.uint64(0xFFFF)).astype(np.int64)])
            row, ngram = row[hit], ngram[hit]
            at = np.minimum(np.searchsorted(ngrams, ngram), max(len(ngrams) - 1, 0))
            exact = ngrams[at] == ngram if len(ngrams) else np.zeros(len(ngram), bool)
            found.append(row[exact] * len(ngrams) + at[exact])
        pairs = np.unique(np.concatenate(found))
        yield first, len(offsets) - 1, pairs // max(len(ngrams), 1), pairs % max(len(ngrams), 1)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    At most ``MAX_TRAINING_DOCS`` of them are used, chosen by a hash of their id.
    Null labels and texts are left out. Without both classes the model gives
    every text the share of toxic labels.
    """
    chosen = (
        labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TRAINING_DOCS)
    )
    # Bounded by MAX_TRAINING_DOCS rows of two numbers.
    training = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    totals = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, clean = totals[0], totals[1] - totals[0]
    prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0), prior)
    p, n = F.col("toxic") + _SMOOTHING, F.col("docs") - F.col("toxic") + _SMOOTHING
    ratio = F.log(p / (toxic + 2 * _SMOOTHING)) - F.log(n / (clean + 2 * _SMOOTHING))
    features = (
        training.mapInArrow(_ngram_counts, "ngram long, toxic long, docs long")
        .groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= MIN_DOCS)
        .select("ngram", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt("docs")).alias("evidence"))
        .orderBy(F.desc("evidence"), "ngram").limit(MAX_FEATURES)
        .toPandas()
    )
    order = np.argsort(features["ngram"].to_numpy().view(np.uint64))
    ngrams = features["ngram"].to_numpy().view(np.uint64)[order]
    ratios = features["ratio"].to_numpy()[order]

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, size, row, feature in _present(part.column(0), ngrams):
                cuts = np.searchsorted(row, np.arange(size + 1))
                held = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(1).slice(first, size), held], ["toxic", "held"])

    table = training.mapInArrow(rows, "toxic long, held array<int>").groupBy("toxic", "held").count().toPandas()
    x = np.zeros((len(table), len(ngrams)), np.float32)
    for i, held in enumerate(table["held"]):
        x[i, held] = ratios[held]
    # Repeated texts count by the logarithm of their number, so that copies don't outweigh the rest.
    weight = 1 + np.log(table["count"].to_numpy(np.float64))
    coefficients, intercept = logistic_regression(x, table["toxic"].to_numpy(np.float64), weight)
    return Model(ngrams, coefficients * ratios, intercept)


def logistic_regression(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weighted logistic regression with an L2 penalty, by accelerated gradient steps of fixed length."""
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x1.shape[1], np.float32)
    for _ in range(12):
        v = x1.T @ (weight.astype(np.float32) * (x1 @ v))
        v /= np.linalg.norm(v)
    rate = 1 / (0.3 * float(v @ (x1.T @ (weight.astype(np.float32) * (x1 @ v)))) + _PENALTY)
    penalty = np.append(np.full(x.shape[1], _PENALTY), 0)
    w = ahead = np.zeros(x1.shape[1])
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ ahead.astype(np.float32), -30, 30)))
        new = ahead - rate * (x1.T @ (weight * (p - y)).astype(np.float32) + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1 and ``predicted``, 1 from ``THRESHOLD`` on.

    Null and empty texts get the score of a text without any known n-gram.
    Repeated rows give repeated results; further columns are ignored.
    """
    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, size, row, feature in _present(part.column(1), model.ngrams):
                total = model.intercept + np.bincount(row, model.weights[feature], size)
                score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, size), pa.array(score)], ["doc_id", "score"])

    scored = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scores, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in three, by the CRC-32 of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text scores below ``THRESHOLD``."""
    def clean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, size, row, feature in _present(part.column(text), model.ngrams):
                total = model.intercept + np.bincount(row, model.weights[feature], size)
                yield part.slice(first, size).filter(pa.array(total < np.log(THRESHOLD / (1 - THRESHOLD))))

    text = docs.columns.index("text")
    return docs.mapInArrow(clean, docs.schema)
