"""Hashed character n-grams of words, computed for a whole text at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store

_SPACE = 32

#: Byte tables for ``bytes.translate``: ASCII letters and digits only, and all visible ASCII.
WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else _SPACE for b in range(256))
WITH_SYMBOLS = bytes(b if b > _SPACE else _SPACE for b in range(256))


def subword_buckets(text: str, bits: int, lengths: range, table: bytes) -> np.ndarray:
    """Buckets (0 to ``2**bits - 1``) of the character n-grams of every word of ``text``.

    N-grams of each length in ``lengths`` are taken over UTF-8 bytes. A word's
    edges count as a space, so a prefix, a suffix and the same letters inside a
    word fall in different buckets. ``table`` maps the bytes that separate words
    to spaces. A text without an n-gram gives an empty array.
    """
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace").translate(table), np.uint8)
    gap = data == _SPACE
    wide = data.astype(np.uint32)
    rolled, inside, found = wide, np.ones(len(data), bool), []
    for n in range(2, lengths.stop):
        size = len(data) - n + 1
        if size <= 0:
            break
        if n > 2:
            inside = inside[:size] & ~gap[n - 2 : n - 2 + size]
        rolled = rolled[:size] * np.uint32(0x01000193) + wide[n - 1 :]
        if n in lengths:
            keep = rolled[inside[:size]]
            found.append((keep * np.uint32(2654435769)) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


#: Positions in the list of common n-grams, how often each occurs, and the number of all n-grams of the text.
Bag = tuple[np.ndarray, np.ndarray, int]


def bags_of_common(buckets_of: Callable[[str], np.ndarray], texts: list[str], bits: int, min_share: float) -> tuple[np.ndarray, list[Bag]]:
    """Texts as bags of the n-grams that at least two texts and ``min_share`` of them hold.

    Gives the common buckets in ascending order and a bag for each text.
    """
    spread = np.zeros(1 << bits, np.int32)
    for text in texts:
        spread[np.unique(buckets_of(text))] += 1
    common = np.flatnonzero(spread >= max(2, min_share * len(texts)))
    place = np.full(1 << bits, -1, np.int32)
    place[common] = np.arange(len(common))
    return common, [_bag(buckets_of(text), place) for text in texts]


def _bag(found: np.ndarray, place: np.ndarray) -> Bag:
    """The bag of a text's n-grams, in the smallest types that hold its numbers."""
    values, counts = np.unique(place[found], return_counts=True)
    values, counts = values[values >= 0], counts[values >= 0]
    return values.astype(_smallest(values)), counts.astype(_smallest(counts)), len(found)


def _smallest(values: np.ndarray) -> np.dtype:
    return np.min_scalar_type(int(values.max(initial=0)))


def labelled_bags(
    sample: DataFrame, buckets_of: Callable[[str], np.ndarray], bits: int, min_share: float
) -> tuple[np.ndarray, list[Bag], list[float]]:
    """What ``bags_of_common`` gives for the texts of ``sample`` (doc_id, text, label), and their labels.

    The texts stay on the workers: only bags are collected, which a long text
    fills no further than with each common n-gram once.
    """
    sample = store(sample, "labelled")

    def spread(columns: dict) -> dict:
        found = [np.unique(buckets_of(text)) for text in columns["text"]]
        buckets, texts = np.unique(np.concatenate(found or [np.zeros(0, np.uint32)]), return_counts=True)
        return {"bucket": buckets.astype(np.int64), "texts": texts}

    spreads = map_rows(sample.select("text"), spread, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    held = spreads.where(F.col("texts") >= max(2, min_share * sample.count())).select("bucket").toPandas()
    common = np.sort(held["bucket"].to_numpy(np.int64))
    shared = sample.sparkSession.sparkContext.broadcast(common)

    def fill(columns: dict) -> dict:
        place = np.full(1 << bits, -1, np.int32)
        place[shared.value] = np.arange(len(shared.value))
        bags = [_bag(buckets_of(text), place) for text in columns.pop("text")]
        return columns | {
            "size": [len(places) for places, _, _ in bags],
            "places": [places.tobytes() for places, _, _ in bags],
            "counts": [counts.tobytes() for _, counts, _ in bags],
            "total": [total for _, _, total in bags],
        }

    kind = sample.schema["doc_id"].dataType.simpleString()
    filled = map_rows(sample, fill, f"doc_id {kind}, label double, size long, places binary, counts binary, total long")
    rows = sorted(filled.toLocalIterator(), key=lambda r: (r["doc_id"], r["places"], r["counts"]))
    bags = [(_read(r["places"], r["size"]), _read(r["counts"], r["size"]), r["total"]) for r in rows]
    return common, bags, [r["label"] for r in rows]


def _read(values: bytes, size: int) -> np.ndarray:
    """Unsigned numbers whose type follows from how many bytes ``size`` of them take."""
    return np.frombuffer(values, f"u{len(values) // size}" if size else np.uint8)


def batch_of(bags: list[Bag]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Several bags as one list of entries: position, share and the bag it is from."""
    owner = np.repeat(np.arange(len(bags)), [len(places) for places, _, _ in bags])
    totals = np.array([max(1, total) for _, _, total in bags])
    shares = np.concatenate([counts for _, counts, _ in bags]) / totals[owner]
    return np.concatenate([places for places, _, _ in bags]).astype(np.int64), shares.astype(np.float32), owner
