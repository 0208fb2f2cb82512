"""Document quality as an ordinal grade: cumulative-link regression on hashed text.

One weight per hashed text feature gives a document's score s. Ordered
thresholds t1 < t2 < ... cut the scores into grades: P(grade < k) is the
logistic function of tk - s. The model is fitted on a bounded sample of graded
documents and applied to all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.words import U64, Words, column_words, mix

FEATURES = 1 << 18
#: Factor of features that occur in good and bad texts alike, where only their share may tell.
LEAST_FACTOR = 0.2


class OrdinalModel(NamedTuple):
    """Feature weights and the thresholds between grades, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, P(grade >= 1), P(grade >= 2), ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def features(words: Words) -> np.ndarray:
    """Three feature numbers for each word: the word, its last two bytes, its case and length."""
    last = words.data[words.last - 1].astype(U64)
    before = words.data[np.maximum(words.last - 2, words.first)].astype(U64)
    ending = mix(last * U64(256) + before + U64(1 << 20))
    size = np.minimum(words.last - words.first, 24).astype(U64)
    upper = (before >= 65) & (before <= 90)
    shape = mix(size * U64(2) + upper + U64(1 << 30))
    return (np.stack([words.hashes, ending, shape]) & U64(FEATURES - 1)).astype(np.int64)


def _scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum of a row's weights over the square root of its length; 0 without words."""
    total = np.concatenate([[0], np.cumsum(weights[features(words)].sum(axis=0))])
    n = np.diff(words.offsets)
    return np.diff(total[words.offsets]) / np.sqrt(np.maximum(n, 1))


def _telling(row: np.ndarray, feature: np.ndarray, best: np.ndarray) -> np.ndarray:
    """A factor for each feature: the more its odds to occur differ between the best texts and the rest, the larger.

    Few telling words then outweigh the many that chance puts in a single text.
    """
    with_best = np.bincount(feature, best[row], FEATURES) + 0.5
    with_rest = np.bincount(feature, 1 - best[row], FEATURES) + 0.5
    odds = np.log(with_best / (best.sum() + 1)) - np.log(with_rest / ((1 - best).sum() + 1))
    return LEAST_FACTOR + np.abs(odds)


def counted_features(docs: DataFrame) -> DataFrame:
    """(doc_id, grade, feature, value): each text's features and their weight in it, as 32-bit values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(2), lower=True):
                n = np.diff(words.offsets)
                own = np.repeat(np.arange(end - row), n)
                key, count = np.unique((own * FEATURES + features(words)).ravel(), return_counts=True)
                value = (count / np.sqrt(n[key // FEATURES])).astype("<f4")
                ends = np.searchsorted(key, np.arange(end - row + 1) * FEATURES)
                parts = [((key[a:b] % FEATURES).astype("<i4").tobytes(), value[a:b].tobytes())
                         for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row),
                     *(pa.array(x, pa.binary()) for x in zip(*parts, strict=True))],
                    names=["doc_id", "grade", "feature", "value"])

    return docs.select("doc_id", "grade", "text").mapInArrow(run, "doc_id long, grade int, feature binary, value binary")


def fit(docs: DataFrame, grades: DataFrame, most: int = 6000, steps: int = 150, penalty: float = 1e-4) -> OrdinalModel:
    """Fit on at most ``most`` documents of ``docs`` (doc_id, text) that have a grade.

    ``grades`` holds doc_id and a grade from 0 up; rows without either are left
    out, and of several grades of a document the lowest counts. The sample is chosen
    from them before any text is read: the ids with the least hash, so it's the same in
    every run. Only the features of the chosen texts reach the driver, at most 2**18
    for each, however long a text is. With fewer than two grades, all weights are 0.
    """
    sample = (grades.where("doc_id is not null and grade is not null").groupBy("doc_id")
              .agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = counted_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).toArrow().sort_by(
        [("doc_id", "ascending"), ("feature", "ascending")])
    grade = rows.column("grade").to_numpy().astype(np.int64)
    top = int(grade.max()) if len(grade) else 0
    if len(np.unique(grade)) < 2:
        return OrdinalModel(np.zeros(FEATURES), np.arange(max(top, 1), dtype=float))
    found = rows.column("feature").to_pylist()
    owner = np.repeat(np.arange(len(grade)), [len(x) // 4 for x in found])
    feature = np.frombuffer(b"".join(found), "<i4").astype(np.int64)
    value = np.frombuffer(b"".join(rows.column("value").to_pylist()), "<f4").astype(float)
    factor = _telling(owner, feature, (grade == top).astype(float))
    value *= factor[feature]

    weights, steps_between = np.zeros(FEATURES), np.zeros(top)
    share = np.clip([np.mean(grade >= k) for k in range(1, top + 1)], 0.01, 0.99)
    thresholds = -np.log(share / (1 - share))
    steps_between[0], steps_between[1:] = thresholds[0], np.log(np.maximum(np.diff(thresholds), 0.05))
    slope, spread = np.zeros(FEATURES + top), np.zeros(FEATURES + top)
    for step in range(1, steps + 1):
        gaps = np.exp(steps_between[1:])
        thresholds = np.cumsum(np.concatenate([steps_between[:1], gaps]))
        score = np.bincount(owner, weights[feature] * value, len(grade))
        # P(grade < k) for k = 0 ... top + 1, and its slope by the threshold.
        below = np.column_stack([np.zeros(len(grade)), 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -50, 50))),
                                 np.ones(len(grade))])
        steep = below * (1 - below)
        each = np.arange(len(grade))
        chance = np.maximum(below[each, grade + 1] - below[each, grade], 1e-9)
        by_score = (steep[each, grade + 1] - steep[each, grade]) / chance / len(grade)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade + 1, -steep[each, grade + 1] / chance / len(grade))
        np.add.at(by_threshold, grade, steep[each, grade] / chance / len(grade))
        later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(feature, by_score[owner] * value, FEATURES) + penalty * weights,
                                   later[:1], later[1:] * gaps])
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        move = 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights -= move[:FEATURES]
        steps_between -= move[FEATURES:]
    return OrdinalModel(weights * factor, np.cumsum(np.concatenate([steps_between[:1], np.exp(steps_between[1:])])))


def grade(docs: DataFrame, model: OrdinalModel, least: float = 0.6) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, kept) for every row of ``docs`` (doc_id, text).

    tail_probability is that of the highest grade; a document is kept from
    ``least`` on. Null and empty texts have a score of 0. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), lower=True):
                tails = model.tails(_scores(words, model.weights))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]),
                     pa.array(tails[:, -1] >= least)], names=["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, expected_grade double, tail_probability double, kept boolean")


def document_grades(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) of rated documents: 2 for good ones, one less if of low quality, one less if toxic."""
    return labels.where("quality is not null and toxic is not null").select(
        "doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, from the rated ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return grade(docs, fit(docs, document_grades(spark.read.parquet(f"{folder}/labels.parquet"))))
