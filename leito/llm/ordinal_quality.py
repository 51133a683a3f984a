"""Quality grades by ordinal regression on hashed text.

A cumulative-link model: one weight per hashed character n-gram, shared by all
grades, and ordered thresholds between neighbouring grades. A text's position on
that single scale gives the probability of every grade, hence an expected grade
to rank by and the probability of reaching the top to select by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import labelled_sample, map_rows
from leito.llm.subwords import WITH_SYMBOLS, Bag, bags_of_common, batch_of, labelled_bags, subword_buckets

BITS = 20
LENGTHS = range(3, 6)
#: Rated documents that the model is fitted on at most.
SAMPLE_ROWS = 10_000
#: Share of the texts that must hold an n-gram for it to be learnt.
MIN_SHARE = 0.001
#: A text is selected when it reaches SELECT_GRADE with at least this probability.
SELECT_GRADE = 1
SELECT_PROBABILITY = 0.5


def _buckets(text: str) -> np.ndarray:
    return subword_buckets(text, BITS, LENGTHS, WITH_SYMBOLS)


@dataclass(frozen=True)
class GradeModel:
    """Weights per bucket and the ordered thresholds between the grades 0 to ``len(thresholds)``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, text: str | None) -> np.ndarray:
        """Probability of reaching grade 1, 2 and so on; null counts as an empty text."""
        found = _buckets(text or "")
        position = float(self.weights[found].mean()) if len(found) else 0.0
        return 1 / (1 + np.exp(-np.clip(position - self.thresholds, -40, 40)))


def fit(texts: list[str], grades: list[float], top: int) -> GradeModel:
    """Train on texts at hand."""
    return fit_bags(*bags_of_common(_buckets, texts, BITS, MIN_SHARE), grades, top)


def fit_bags(
    common: np.ndarray, bags: list[Bag], grades: list[float], top: int, epochs: int = 8, rate: float = 20.0
) -> GradeModel:
    """Maximise the likelihood of grades 0 to ``top`` by AdaGrad over mini-batches.

    The thresholds start at the grades' smoothed shares and stay in order because
    the steps between them are kept positive. Without rows every grade is
    equally likely.
    """
    y = np.asarray(grades, np.int64)
    reached = np.array([(np.sum(y >= k) + top + 1 - k) / (len(y) + top + 1) for k in range(1, top + 1)])
    thresholds = -np.log(reached / (1 - reached))
    if len(np.unique(y)) < 2:
        return GradeModel(np.zeros(1 << BITS, np.float32), thresholds)
    random = np.random.default_rng(11)
    weights, seen = np.zeros(len(common), np.float32), np.full(len(common), 1e-4, np.float32)
    first, steps = thresholds[:1].copy(), np.log(np.maximum(np.diff(thresholds), 1e-3))
    moved = np.full(top, 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            buckets, shares, owner = batch_of([bags[i] for i in rows])
            position = np.bincount(owner, weights[buckets] * shares, len(rows))
            slope, threshold_slope = _slopes(position, thresholds, y[rows])
            change = np.bincount(buckets, slope[owner] * shares, len(common)).astype(np.float32)
            seen += change**2
            weights += rate * change / np.sqrt(seen)
            later = np.cumsum(threshold_slope[::-1])[::-1]
            inner = np.concatenate([later[:1], later[1:] * np.exp(steps)])
            moved += inner**2
            inner *= 0.2 / np.sqrt(moved)
            first, steps = first + inner[:1], steps + inner[1:]
            thresholds = np.cumsum(np.concatenate([first, np.exp(steps)]))
    by_bucket = np.zeros(1 << BITS, np.float32)
    by_bucket[common] = weights
    return GradeModel(by_bucket, thresholds)


def _slopes(position: np.ndarray, thresholds: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood in each text's position and in each threshold."""
    reach = 1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -40, 40)))
    reach = np.concatenate([np.ones((len(position), 1)), reach, np.zeros((len(position), 1))], 1)
    rows = np.arange(len(position))
    lower, upper = reach[rows, grades], reach[rows, grades + 1]
    chance = np.maximum(lower - upper, 1e-9)
    from_lower, from_upper = lower * (1 - lower) / chance, upper * (1 - upper) / chance
    by_threshold = np.bincount(grades, -from_lower, len(thresholds) + 1)[1:]
    by_threshold += np.bincount(grades, from_upper, len(thresholds) + 1)[:-1]
    return from_lower - from_upper, by_threshold


def train(documents: DataFrame, ratings: DataFrame, top: int) -> GradeModel:
    """Fit on a bounded sample of rated documents (``ratings``: doc_id, grade from 0 to ``top``)."""
    graded = ratings.where(F.col("grade").between(0, top)).select("doc_id", F.col("grade").alias("label"))
    sample = labelled_sample(documents, graded, SAMPLE_ROWS)
    return fit_bags(*labelled_bags(sample, _buckets, BITS, MIN_SHARE), top)


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Expected grade and tail probability of every whole text.

    Gives doc_id, expected_grade, tail_probability (of reaching SELECT_GRADE) and
    kept. A null text is graded as an empty one, which stands at the middle of
    the scale; repeated rows are each graded; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def grade(columns: dict) -> dict:
        tails = [shared.value.tail(text) for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "expected_grade": [float(tail.sum()) for tail in tails],
            "tail_probability": [float(tail[SELECT_GRADE - 1]) for tail in tails],
        }

    return map_rows(
        documents.select("doc_id", "text"), grade, f"doc_id {kind}, expected_grade double, tail_probability double"
    ).withColumn("kept", F.col("tail_probability") >= SELECT_PROBABILITY)
