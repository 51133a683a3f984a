"""Toxicity scores from averaged subword embeddings and a linear softmax.

A document is the average of the embeddings of its words' character n-grams; a
linear softmax over that average gives the probability of the toxic class.
Embeddings and softmax are trained together, so a misspelt or inflected insult
that no training text holds still scores through the n-grams it shares with
known ones. Because the softmax is linear, a trained model collapses to one
number per n-gram bucket, which is all that scoring needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leito.llm.common import id_remainder, labelled_sample, map_rows
from leito.llm.subwords import WORDS_ONLY, Bag, bags_of_common, batch_of, labelled_bags, subword_buckets

BITS = 21
LENGTHS = range(3, 6)
#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 10_000
#: Share of the texts that must hold an n-gram for it to be learnt.
MIN_SHARE = 0.002
THRESHOLD = 0.3
#: Texts in a training step, and passes over the training texts at most.
BATCH = 32
MAX_PASSES = 40


def _buckets(text: str) -> np.ndarray:
    return subword_buckets(text.lower(), BITS, LENGTHS, WORDS_ONLY)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds per n-gram bucket and the log-odds of a text without any n-gram."""

    bucket_scores: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; null counts as empty."""
        found = _buckets(text or "")
        mean = float(self.bucket_scores[found].mean()) if len(found) else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -40, 40))))


def fit(texts: list[str], labels: list[float]) -> ToxicityModel:
    """Train on texts at hand."""
    return fit_bags(*bags_of_common(_buckets, texts, BITS, MIN_SHARE), labels)


def fit_bags(
    common: np.ndarray,
    bags: list[Bag],
    labels: list[float],
    updates: int = 2_500,
    width: int = 8,
    rate: float = 0.2,
    damping: float = 3e-4,
) -> ToxicityModel:
    """Train embeddings and softmax together with AdaGrad over mini-batches.

    The rows are passed over until about ``updates`` steps are taken, but no more
    than MAX_PASSES times: few rows need more passes to be learnt at all.

    N-grams that fewer than two texts or MIN_SHARE of them hold keep a zero
    score, and ``damping`` slows the steps of the other rare ones, so that the
    model doesn't learn single texts by heart.

    With no rows, or rows of one class only, the model gives every text the
    same probability: the share of toxic rows, smoothed by one row of each class.
    """
    y = np.asarray(labels, np.float64)
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), bias)
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (len(common), width)).astype(np.float32)
    softmax = random.normal(0, 0.3, (width, 2)).astype(np.float32)
    offsets = np.array([0.0, bias])
    seen, softmax_seen, offsets_seen = np.full(len(common), damping, np.float32), np.full((width, 2), 1e-9), np.full(2, 1e-9)
    for _ in range(min(MAX_PASSES, -(-updates * BATCH // len(bags)))):
        order = random.permutation(len(bags))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            buckets, shares, owner = batch_of([bags[i] for i in rows])
            direction = softmax[:, 1] - softmax[:, 0]
            logits = np.bincount(owner, (embeddings[buckets] @ direction) * shares, len(rows)) + offsets[1] - offsets[0]
            error = 1 / (1 + np.exp(-np.clip(logits, -40, 40))) - y[rows]
            slope = np.bincount(buckets, error[owner] * shares, len(common)).astype(np.float32)
            toward = slope @ embeddings
            seen += slope**2
            embeddings -= (rate * slope / np.sqrt(seen))[:, None] * direction
            for values, past, step in (
                (softmax, softmax_seen, np.stack([-toward, toward], 1)),
                (offsets, offsets_seen, np.array([-error.sum(), error.sum()])),
            ):
                past += step**2
                values -= rate / 2 * step / np.sqrt(past)
    scores = np.zeros(1 << BITS, np.float32)
    scores[common] = embeddings @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(scores, float(offsets[1] - offsets[0]))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents (``labels``: doc_id, toxic)."""
    sample = labelled_sample(documents, labels.select("doc_id", F.col("toxic").alias("label")), SAMPLE_ROWS)
    return fit_bags(*labelled_bags(sample, _buckets, BITS, MIN_SHARE))


def training_rows(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from; the others are held out."""
    return id_remainder(doc_id, 4) != 2


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, held_out, score and predicted (1 from ``threshold``).

    Only ``text`` is read for the score. A null text scores as an empty one, and
    an empty text gets the probability of a text without words. Repeated rows
    are each scored; further columns of ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(columns: dict) -> dict:
        return columns | {"score": [shared.value.score(text) for text in columns["text"]]}

    held_out = (~training_rows(F.col("doc_id"))).alias("held_out")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(
        documents.select("doc_id", held_out, "text"), score, f"doc_id {kind}, held_out boolean, score double"
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            scores = [shared.value.score(text) for text in batch.column("text").to_pylist()]
            yield batch.filter(np.array(scores) < threshold)

    return documents.mapInArrow(keep, documents.schema)
