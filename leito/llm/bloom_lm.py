"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Counts of words and word pairs over the training documents are rounded to powers
of two. An n-gram with count level ``k`` is put into one Bloom filter together with
each of the levels 1 to ``k``; a worker finds the level again by probing 1, 2, 3 ...
until a probe misses. Word-pair and word probabilities are interpolated, so unseen
pairs fall back to the word and unseen words share the probability left over.

Every counted n-gram is in the filter, so the filter grows with the corpus. It is
made of slices of bounded size, and a worker holds one slice at a time: it looks up
the n-grams of many texts together, slice by slice. Counts that a result states
exactly don't come from the filter: they are joined from the full table of word
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store

#: N-grams in a slice of the filter, about.
SLICE_ENTRIES = 1 << 23
#: Bytes of text whose n-grams are looked up together; each time, every slice is read once.
TEXT_AT_ONCE = 6 << 20
#: N-grams that are worked on together: few enough to stay in a processor's cache.
GRAMS_AT_ONCE = 1 << 16
#: Words with exact counts that every worker holds; the counts of the others are joined.
MAX_COMMON_WORDS = 1 << 20
BITS_PER_LEVEL = 10
PROBES = 5
#: Segments of a slice; the n-grams of a segment share its bits.
SEGMENTS = 256
PAIR_WEIGHT = 0.4

_END = np.uint64(0x5851F42D4C957F2D)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: The highest bit of a key: 1 for word pairs, 0 for words.
_PAIR = np.uint64(1 << 63)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_keys(text: str | None) -> np.ndarray:
    """64-bit keys of a text's tokens: its words, A-Z lower-cased, then one end token."""
    words = (text or "").encode().lower().split()
    keys = np.empty(len(words) + 1, np.uint64)
    keys[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    keys[-1] = _END
    return keys & ~_PAIR


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; the first follows an end token."""
    before = np.concatenate([[_END], keys[:-1]])
    return _mixed(before * np.uint64(3) + _mixed(keys * _PRIME)) | _PAIR


def count_grams(documents: DataFrame) -> DataFrame:
    """Counts of all words and word pairs of the texts: key (negative for pairs), n."""

    def count(columns: dict) -> dict:
        words = [word_keys(text) for text in columns["text"]]
        counted = [np.unique(np.concatenate(part or [np.zeros(0, np.uint64)]), return_counts=True) for part in (words, [pair_keys(t) for t in words])]
        keys, counts = (np.concatenate(part) for part in zip(*counted))
        return {"key": keys.view(np.int64), "n": counts}

    return map_rows(documents.select("text"), count, "key long, n long", rows_at_once=2_000).groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class CountFilter:
    """Bloom filter of (n-gram, level) entries; ``means`` has the mean count of each level, from 1.

    ``places`` tells where each segment is: its slice times SEGMENTS plus its place there.
    """

    slices: list[Broadcast]
    places: np.ndarray
    segment_bits: int
    means: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Rounded count of each key, 0 if it isn't held."""
        return self.means[self.levels(keys)]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Count level of each key, 0 if it isn't held. Keys are looked up segment by segment."""
        levels = np.zeros(len(keys), np.uint8)
        places = self.places[(keys & np.uint64(len(self.places) - 1)).view(np.int64)]
        order = np.argsort(places, kind="stable")
        ends = np.searchsorted(places, np.arange(1, len(self.slices) + 1) * SEGMENTS, sorter=order)
        for part, start, end in zip(self.slices, [0, *ends], ends):
            if start < end:
                bits = part.value
                for at in range(start, end, GRAMS_AT_ONCE):
                    rows = order[at : min(at + GRAMS_AT_ONCE, end)]
                    levels[rows] = self._levels(bits, keys[rows], places[rows].astype(np.int64) % SEGMENTS * self.segment_bits)
                if len(self.slices) > 1:
                    vars(part).pop("_value", None)  # or the worker would keep every slice; it is read again from disk
        return levels

    def _levels(self, bits: np.ndarray, keys: np.ndarray, base: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.uint8)
        alive = np.arange(len(keys))
        for level in range(1, len(self.means)):
            mixed, step = _hashes(keys, level)
            for _ in range(PROBES):
                at = base + _position(mixed, self.segment_bits)
                hit = np.flatnonzero((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1)
                alive, keys, base, step = alive[hit], keys[hit], base[hit], step[hit]
                mixed = mixed[hit] + step
            if not len(alive):
                break
            levels[alive] = level
        return levels


def _hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First hash of each entry and the step to the next one."""
    mixed = _mixed(keys + np.uint64(level * int(_PRIME) % (1 << 64)))
    return mixed, (mixed >> np.uint64(32)) | np.uint64(1)


def _position(mixed: np.ndarray, bits: int) -> np.ndarray:
    """Place of a hash among ``bits`` bits, by its lower half."""
    return (((mixed & np.uint64(0xFFFFFFFF)) * np.uint64(bits)) >> np.uint64(32)).view(np.int64)


def build_filter(counts: DataFrame, slice_entries: int = SLICE_ENTRIES) -> tuple[CountFilter, int, int]:
    """Filter of all n-grams of ``counts`` (key, n), which is read twice.

    Each segment is filled by one task from the keys that fall in it. The driver
    passes the segments on slice by slice, in the order in which they come. Also
    gives how many n-grams are held and the sum of their counts.
    """
    leveled = counts.select("key", "n", (F.floor(F.log2("n") + 1e-9) + 1).cast("int").alias("level"))
    by_level = {r["level"]: r for r in leveled.groupBy("level").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n")).collect()}
    means = 1.5 * 2.0 ** np.arange(-1, max(by_level, default=0))  # stands for levels that no n-gram has
    means[0] = 0
    for number, row in by_level.items():
        means[number] = row["n"] / row["k"]
    held = sum(row["k"] for row in by_level.values())
    entries = sum(number * row["k"] for number, row in by_level.items())
    segments = SEGMENTS
    while segments // SEGMENTS * slice_entries < held:
        segments *= 2  # a power of two divides 2**64, so that a key's sign doesn't matter
    segment_bits = 8 * max(8, -(-BITS_PER_LEVEL * entries // segments // 8) * 5 // 4)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, on = {}, np.zeros(0, np.uint8)
        for batch in batches:
            keys, levels = batch.column("key").to_numpy().view(np.uint64), batch.column("level").to_numpy()
            found, which = np.unique(keys % np.uint64(segments), return_inverse=True)
            base = np.array([rows.setdefault(int(segment), len(rows)) for segment in found], np.int64)[which] * segment_bits
            if len(on) < len(rows) * segment_bits:
                on = np.concatenate([on, np.zeros(len(rows) * segment_bits - len(on), np.uint8)])
            for number in range(1, levels.max(initial=0) + 1):
                reached = levels >= number
                mixed, step = _hashes(keys[reached], number)
                for probe in range(PROBES):
                    on[base[reached] + _position(mixed + np.uint64(probe) * step, segment_bits)] = 1
        for segment, row in rows.items():
            bits = np.packbits(on[row * segment_bits : (row + 1) * segment_bits], bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int64()), pa.array([bits], pa.binary())], ["segment", "bits"])

    dealt = leveled.select("key", "level").repartition(F.pmod("key", F.lit(segments)))
    filled = store(dealt.mapInArrow(fill, "segment long, bits binary"), "segments")
    context = counts.sparkSession.sparkContext
    slices, waiting, places = [], [], np.full(segments, segments, np.int32)  # beyond all slices: nothing is held there
    for number, row in enumerate(filled.toLocalIterator()):
        places[row["segment"]] = number
        waiting.append(row["bits"])
        if len(waiting) == SEGMENTS:
            slices.append(context.broadcast(np.frombuffer(b"".join(waiting), np.uint8)))
            waiting = []
    if waiting:
        slices.append(context.broadcast(np.frombuffer(b"".join(waiting), np.uint8)))
    return CountFilter(slices, places, segment_bits, means), held, sum(row["n"] for row in by_level.values())


@dataclass(frozen=True)
class LanguageModel:
    """What scoring needs on every worker; ``common`` has keys and exact counts of the common words."""

    grams: CountFilter
    tokens: int
    types: int
    common: Broadcast

    def log_probabilities(self, keys: np.ndarray, distinct: np.ndarray, place: np.ndarray) -> np.ndarray:
        """log10 probability of each token given the one before it; texts follow each other.

        ``distinct`` has the different keys and ``place`` each token's position there.
        """
        looked_up = self.grams.levels(np.concatenate([[_END], distinct, pair_keys(keys)]))
        words = np.concatenate([looked_up[:1], looked_up[1 : len(distinct) + 1][place]])
        pairs = looked_up[len(distinct) + 1 :]
        result = np.empty(len(keys))
        for at in range(0, len(keys), GRAMS_AT_ONCE):
            counts = self.grams.means[words[at : at + GRAMS_AT_ONCE + 1]]
            before, alone = counts[:-1], (counts[1:] + 1) / (self.tokens + self.types + 1)
            together = np.minimum(self.grams.means[pairs[at : at + GRAMS_AT_ONCE]], before)
            weight = np.where(before > 0, PAIR_WEIGHT, 0)
            result[at : at + GRAMS_AT_ONCE] = np.log10(weight * together / np.maximum(before, 1) + (1 - weight) * alone)
        return result

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Training count of each common word, 0 for the others."""
        common_keys, common_counts = self.common.value
        if not len(common_keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(common_keys, keys), len(common_keys) - 1)
        return np.where(common_keys[at] == keys, common_counts[at], 0)


def train(documents: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Count the texts' words and word pairs; also gives the exact word counts (key, n)."""
    grams = store(count_grams(documents), "grams")
    held, _, _ = build_filter(grams)
    counted = grams.where("key >= 0")
    types, tokens = counted.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = counted.where(F.col("n") * MAX_COMMON_WORDS >= tokens).toPandas().sort_values("key")
    shared = documents.sparkSession.sparkContext.broadcast((common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    return LanguageModel(held, tokens, types, shared), counted


_SCORED = ("n_tokens", "n_known", "base_score", "score", "rare")


def score_texts(documents: DataFrame, model: LanguageModel, counted: DataFrame) -> DataFrame:
    """Score every whole text with the model and with smoothed exact word counts.

    Gives doc_id, held_out if ``documents`` has it, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (from single words with one added
    to every count) and score, both log10 probabilities. A null text counts as
    empty: its only token is the end. Repeated rows are each scored, other columns ignored.
    """
    others = [f for f in documents.schema if f.name in ("doc_id", "held_out")]
    total = float(model.tokens + model.types + 1)

    def score(columns: dict) -> dict:
        texts = [word_keys(text) for text in columns.pop("text")]
        if not texts:
            return {name: [] for name in (*columns, *_SCORED)}
        sizes = np.array([len(keys) for keys in texts])
        starts = np.cumsum(sizes) - sizes
        keys = np.concatenate(texts)
        del texts
        distinct, place = np.unique(keys, return_inverse=True)
        counts = model.exact_counts(distinct.view(np.int64))
        common = (counts > 0)[place]
        base = np.where(counts > 0, np.log10((counts + 1) / total), 0)[place]
        rare = keys.view(np.int64)[~common]
        n_common = np.add.reduceat(common.astype(np.int64), starts)
        return columns | {
            "n_tokens": sizes,
            "n_known": n_common,
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(model.log_probabilities(keys, distinct, place), starts),
            "rare": np.split(rare, np.cumsum(sizes - n_common)[:-1]),
        }

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    scored = map_rows(
        documents.select("text", *(f.name for f in others)),
        score,
        f"{kept}n_tokens long, n_known long, base_score double, score double, rare array<long>",
        text_at_once=TEXT_AT_ONCE,
    )
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    seen = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(counted, "key", "left")
        .groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10((seen + 1) / total)).alias("rare_score"))
    )
    return scored.join(rare, "row", "left").select(
        *(f.name for f in others),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
