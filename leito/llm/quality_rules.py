"""Quality rules: fixed checks, then gradient-boosted trees over text statistics.

Every document is described by a few statistics of its words, lines and symbols.
Documents that are too short or repeat themselves too much are rejected by fixed
checks; boosted regression trees, trained on labelled documents, judge the rest.
Statistics for which more can only be worse carry a monotonic constraint: the
trees' sum never rises with them. A trained ensemble is flattened into node
arrays, so that a batch of documents descends all trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import labelled_sample, map_rows

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 20_000
#: Share of the labelled good documents that the trees may reject.
GOOD_LOSS = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Inputs of the trees; +1: the judgement never falls, -1: never rises with it, 0: free.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "repeated_share": -1,
    "duplicate_line_share": -1,
    "distinct_share": 0,
    "capital_share": -1,
    "digit_share": 0,
    "punctuation_per_word": 0,
    "words_per_line": 0,
}

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(_SYMBOLS, np.uint8))
_IS_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?'\"()-", np.uint8))
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
_IS_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    places = len(words) - window + 1
    if places < 2:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    size = len(number)
    keys, width = codes, 1
    while width < window:  # keys of longer and longer windows, numbered anew so that they stay exact
        step = min(width, window - width)
        pairs = keys[: len(words) - width - step + 1] * np.int64(size) + keys[step : len(words) - width + 1]
        values, keys = np.unique(pairs, return_inverse=True)
        size, width = len(values), width + step
    starts = np.bincount(keys)[keys] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:places] += starts
    edges[window : window + places] -= starts
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of COUNTS and the values of FEATURES for a whole text; null has no words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    octets = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_words = len(words)
    word_chars = len(text) - int(octets[_IS_SPACE].sum())
    symbols = int(octets[_IS_SYMBOL].sum())
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    per_word = 1 / max(1, n_words)
    capitals = sum(1 for word in text.split() if word.isupper() and len(word) > 1)
    return [n_words, word_chars, symbols, duplicates, repeated], [
        float(np.log1p(n_words)),
        word_chars * per_word,
        symbols * per_word,
        repeated * per_word,
        duplicates / max(1, len(lines)),
        len(set(words)) * per_word,
        capitals * per_word,
        float(octets[_IS_DIGIT].sum()) / max(1, word_chars),
        float(octets[_IS_PUNCTUATION].sum()) * per_word,
        n_words / max(1, len(lines)),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees as node arrays: one row per tree, one column per node.

    Node ``i`` has the children ``2 * i + 1`` (value at or below the threshold)
    and ``2 * i + 2``; all trees have the same depth.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    cutoff: float = -np.inf

    def score(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of ``features``."""
        trees = np.arange(len(self.feature))
        depth = int(np.log2(self.value.shape[1] + 1)) - 1
        node = np.zeros((len(features), len(trees)), np.int64)
        for _ in range(depth):
            goes_right = features[np.arange(len(features))[:, None], self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + goes_right
        return self.start + self.value[trees, node].sum(1)


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Second-order gradient boosting on the logistic loss, with the constraints of FEATURES.

    A split on a constrained feature must order its two sides as the constraint
    says, and both sides' subtrees stay on their side of the middle between
    them, which makes each tree monotonic. Without rows of both classes, every
    document gets the same score.
    """
    signs = list(FEATURES.values())
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    nodes = 2 ** (depth + 1) - 1
    feature = np.zeros((n_trees, nodes), np.int64)
    threshold = np.full((n_trees, nodes), np.inf)
    value = np.zeros((n_trees, nodes))
    if len(np.unique(labels)) < 2:
        return Trees(feature, threshold, value, start)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)], 1)
    score = np.full(len(labels), start)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        waiting = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while waiting:
            node, rows, low, high = waiting.pop()
            value[tree, node] = np.clip(slope[rows].sum() / (curve[rows].sum() + 1), low, high)
            split = _best_split(binned[rows], slope[rows], curve[rows], signs, low, high) if node < nodes // 2 else None
            if split is None:
                _fill_down(value[tree], node)
                score[rows] += rate * value[tree, node]
                continue
            column, cut, left, right = split
            feature[tree, node], threshold[tree, node] = column, cuts[column][cut]
            middle = (left + right) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                signs[column], ((low, high), (low, high))
            )
            below = binned[rows, column] <= cut
            waiting.append((2 * node + 1, rows[below], *bounds[0]))
            waiting.append((2 * node + 2, rows[~below], *bounds[1]))
    return Trees(feature, threshold, rate * value, start)


def _fill_down(values: np.ndarray, node: int) -> None:
    """Give a leaf's value to all nodes below it, so that every descent ends there."""
    for child in (2 * node + 1, 2 * node + 2):
        if child < len(values):
            values[child] = values[node]
            _fill_down(values, child)


def _best_split(binned, slope, curve, signs, low, high, least: int = 20):
    """Feature, bin and the two sides' values of the allowed split that gains most, or None."""
    best, found = 1e-6, None
    total, weight = slope.sum(), curve.sum() + 1
    for column, sign in enumerate(signs):
        counts = np.cumsum(np.bincount(binned[:, column]))[:-1]
        left_slope = np.cumsum(np.bincount(binned[:, column], slope))[:-1]
        left_curve = np.cumsum(np.bincount(binned[:, column], curve))[:-1]
        left = np.clip(left_slope / (left_curve + 1), low, high)
        right = np.clip((total - left_slope) / (weight - left_curve), low, high)
        gain = left * left_slope + right * (total - left_slope) - (left**2 * (left_curve + 1) + right**2 * (weight - left_curve)) / 2
        gain -= total**2 / weight / 2
        allowed = (counts >= least) & (len(binned) - counts >= least) & (sign * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        if len(gain) and gain.max() > best:
            cut = int(gain.argmax())
            best, found = float(gain[cut]), (column, cut, float(left[cut]), float(right[cut]))
    return found


def fails_checks(n_words: int, n_repeat_words: int) -> bool:
    """The fixed checks: fewer than 20 words, or more than 30 % of them in repeated windows."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def train(documents: DataFrame, labels: DataFrame) -> Trees:
    """Fit on the statistics of a bounded sample of labelled documents (doc_id, quality).

    Documents that fail the fixed checks take no part. The cut-off is set so that
    at most GOOD_LOSS of the sample's good documents score below it.
    """
    sample = labelled_sample(documents, labels.select("doc_id", F.col("quality").alias("label")), SAMPLE_ROWS)

    def describe(columns: dict) -> dict:
        found = [text_statistics(text) for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "label": columns["label"],
            "failed": [fails_checks(counts[0], counts[4]) for counts, _ in found],
            "features": [features for _, features in found],
        }

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = map_rows(sample, describe, f"doc_id {kind}, label double, failed boolean, features array<double>")
    rows = sorted(rows.where("not failed").drop("failed").collect())
    if not rows:
        return fit_trees(np.zeros((0, len(FEATURES))), np.zeros(0))
    features, good = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    trees = fit_trees(features, good)
    if len(np.unique(good)) < 2:
        return trees
    cutoff = float(np.quantile(trees.score(features[good == 1]), GOOD_LOSS))
    return Trees(trees.feature, trees.threshold, trees.value, trees.start, min(cutoff, 0.0))


def judge_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """Statistics and verdict of every whole text.

    Gives doc_id, the counts of COUNTS, base_failed, quality_score (log-odds) and
    kept. A null text has no words and fails; repeated rows are each judged;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def judge(columns: dict) -> dict:
        counts, failed, scores, kept = _verdicts(columns["text"], shared.value)
        made = {"doc_id": columns["doc_id"], "base_failed": failed, "quality_score": scores, "kept": kept}
        return made | {name: counts[:, i] for i, name in enumerate(COUNTS)}

    schema = ", ".join(f"{name} long" for name in COUNTS)
    return map_rows(
        documents.select("doc_id", "text"),
        judge,
        f"doc_id {kind}, {schema}, base_failed boolean, quality_score double, kept boolean",
    )


def _verdicts(texts: list[str | None], trees: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    found = [text_statistics(text) for text in texts]
    counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
    features = np.array([f for _, f in found], float).reshape(-1, len(FEATURES))
    failed = np.array([fails_checks(c[0], c[4]) for c in counts.tolist()], bool)
    scores = trees.score(features)
    return counts, failed, scores, ~failed & (scores >= trees.cutoff)


def drop_low_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """The rows of ``documents`` whose text is kept, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def keep(batches):
        for batch in batches:
            yield batch.filter(_verdicts(batch.column("text").to_pylist(), shared.value)[3])

    return documents.mapInArrow(keep, documents.schema)
