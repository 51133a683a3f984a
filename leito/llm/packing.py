"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths, which has at most one entry per length,
reaches the driver. There, patterns of a few lengths that fill a sequence
exactly are enumerated, the number of times to use each is fitted to the
histogram by non-negative least squares and rounded down, and what remains is
packed best-fit, again as patterns with a repeat count. The plan's size depends
on the sequence size alone. Every task then looks up the place of its pieces
from their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store
from leito.llm.tokenizer import load_tokenizer

CAPACITY = 2048
#: Pieces of one length that are ranked together in one task, on average.
RANKED_TOGETHER = 1 << 16


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    Gives doc_id, piece, start, length and ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit integers). Each document ends with ``end_id``,
    so an empty or null text is one piece of length 1. Of a cut document only
    the first piece can be shorter than ``capacity``. Repeated rows are packed
    as often as they occur.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(columns: dict) -> dict:
        tokenizer = load_tokenizer(shared.value)
        rows: list[tuple] = []
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            ids = np.append(tokenizer.encode(text or ""), np.uint32(end_id)).astype("<u4")
            edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            rows += (
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                for piece, (start, end) in enumerate(zip(edges, edges[1:]))
            )
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows) if rows else [()] * 5))

    return map_rows(
        documents.select("doc_id", "text"),
        cut,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long",
    )


def _exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of the given lengths that fill ``capacity``; rows padded with 0."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    largest, second = (part.ravel() for part in np.meshgrid(lengths, lengths, indexing="ij"))
    rest = capacity - largest - second
    fits = (largest >= second) & (rest >= 0) & (rest <= second)
    largest, second, rest = largest[fits], second[fits], rest[fits]
    full = (rest == 0) | present[rest]
    return np.stack([largest, second, rest], 1)[full]


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeat counts that bring the patterns' lengths closest to ``counts``.

    Non-negative least squares by multiplicative updates, which keep every
    repeat count at or above zero.
    """
    size = len(counts)
    used = patterns > 0

    def spread(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), np.repeat(repeats, 3), size) * (np.arange(size) > 0)

    wanted = (counts[patterns] * used).sum(1)
    repeats = wanted / 3 / max(1, len(patterns)) + 1e-9
    for _ in range(rounds):
        repeats *= wanted / np.maximum((spread(repeats)[patterns] * used).sum(1), 1e-12)
    return repeats


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths with repeat counts that hold exactly ``counts[length]`` pieces of each length."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []

    def use(pattern: list[int], repeats: int) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        repeats = int(min(repeats, (left[lengths] // times).min()))
        if repeats > 0:
            left[lengths] -= repeats * times
            plan.append((pattern, repeats))

    use([capacity], int(left[capacity]))
    patterns = _exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = np.floor(_fit_repeats(patterns, left.astype(float)))
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            use([int(v) for v in patterns[i] if v], int(repeats[i]))
    while left.any():
        pattern: list[int] = []
        space, spare = capacity, left.copy()
        while (fitting := np.flatnonzero(spare[: space + 1])).size:
            length = int(fitting[-1])
            pattern.append(length)
            spare[length] -= 1
            space -= length
        use(pattern, int(left.max()))
    return plan


@dataclass(frozen=True)
class Places:
    """For one length: from which rank on a pattern's slot is filled, its first sequence and offset."""

    first_rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places_by_length(plan: list[tuple[list[int], int]]) -> dict[int, Places]:
    """The plan as a lookup from a piece's length and rank to its place."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return {length: Places(*np.array(entries, np.int64).T) for length, entries in slots.items()}


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``rank``, counting from 0 within each length.

    Pieces of one length are split by a hash of their key, ranked within each
    part, and moved up by the size of the parts before it, so that a length that
    many pieces share is not ranked in one task.
    """
    parts = total // RANKED_TOGETHER + 16
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        split.groupBy("length", "part")
        .count()
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (
        split.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    A sequence's pieces lie one after another from offset 0 without a gap. No
    piece is cut further or left out. An empty table gives an empty result.
    """
    pieces = store(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = places_by_length(plan_patterns(counts, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    def place(columns: dict) -> dict:
        lengths, ranks = np.array(columns["length"], np.int64), np.array(columns.pop("rank"), np.int64)
        sequences, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for length in np.unique(lengths):
            rows, slots = lengths == length, shared.value[int(length)]
            at = np.searchsorted(slots.first_rank, ranks[rows], side="right") - 1
            sequences[rows] = slots.sequence[at] + ranks[rows] - slots.first_rank[at]
            offsets[rows] = slots.offset[at]
        return columns | {"sequence_id": sequences, "offset": offsets}

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = _ranked(pieces, int(counts.sum())).select(*pieces.columns, "rank")
    return map_rows(ranked, place, f"{schema}, sequence_id long, offset long")
