"""Document fingerprints that add up paragraph by paragraph.

A paragraph is hashed to a wide vector of whole numbers, and a document's
fingerprint is the sum of its paragraphs' vectors, each number modulo a power of
two. The sum doesn't depend on the order of the paragraphs, and a paragraph can
be inserted or deleted by adding or subtracting its vector. The vector has two
parts: numbers modulo 2**64 drawn from the hash of the whole paragraph, which
tell texts apart, and numbers modulo 2**32 that count the paragraph's word pairs
with a sign from their hash, whose differences measure how much two documents
have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import map_rows

EXACT_LANES = 4
COUNT_LANES = 128

_EDGE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class MultisetHash:
    """A fingerprint under construction; equal contents give equal ``hex()``."""

    def __init__(self) -> None:
        self.exact = np.zeros(EXACT_LANES, np.uint64)
        self.counts = np.zeros(COUNT_LANES, np.uint32)

    def insert(self, paragraphs: str) -> MultisetHash:
        """Add every paragraph (line) of a text."""
        return self._add(paragraphs, 1)

    def delete(self, paragraphs: str) -> MultisetHash:
        """Take away every paragraph of a text inserted before."""
        return self._add(paragraphs, -1)

    def _add(self, text: str, sign: int) -> MultisetHash:
        raw = text.encode()
        lines = raw.split(b"\n")
        exact = np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(line, seed) for line in lines for seed in range(EXACT_LANES // 2)), "<u8"
        )
        self.exact += exact.reshape(-1, EXACT_LANES).sum(0, dtype=np.uint64) * np.uint64(sign % (1 << 64))
        pairs = _word_pairs(lines)
        lanes = (pairs >> np.uint64(33)) % np.uint64(COUNT_LANES)
        signs = 1.0 - 2.0 * ((pairs >> np.uint64(32)) & np.uint64(1)).astype(float)
        change = np.bincount(lanes.astype(np.int64), signs, COUNT_LANES).astype(np.int64) * sign
        self.counts += change.astype(np.uint32)
        return self

    def hex(self) -> str:
        return (self.exact.astype("<u8").tobytes() + self.counts.astype("<u4").tobytes()).hex()

    def likeness(self, other: MultisetHash) -> float:
        """Estimated share of word pairs that two documents have in common, 0 to 1."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        mine, theirs = self.counts.view(np.int32).astype(float), other.counts.view(np.int32).astype(float)
        total = float(mine @ mine + theirs @ theirs)
        return float(np.clip(2 * (mine @ theirs) / total, 0, 1)) if total else 0.0


def _word_pairs(lines: list[bytes]) -> np.ndarray:
    """Hashes of neighbouring words of each line, its edges counting as words."""
    digest = xxhash.xxh3_64_intdigest
    hashes, edge = [int(_EDGE)], int(_EDGE)
    for line in lines:
        words = line.split()
        if words:
            hashes += map(digest, words)
            hashes.append(edge)
    values = np.array(hashes, np.uint64)
    mixed = (values[:-1] * np.uint64(3) + values[1:]) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every whole text; null counts as empty."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def hashed(columns: dict) -> dict:
        texts = [text or "" for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "n_chars": [len(text) for text in texts],
            "fingerprint": [MultisetHash().insert(text).hex() for text in texts],
        }

    return map_rows(documents.select("doc_id", "text"), hashed, f"doc_id {kind}, n_chars long, fingerprint string")


def replace_tail(text: str, mark: MultisetHash, source: str) -> tuple[str, MultisetHash]:
    """Replace the last quarter of ``text`` by the start of ``source``.

    ``mark`` is the fingerprint of ``text``. The result's fingerprint is derived
    from it by deleting and inserting only the paragraphs from the cut on.
    """
    size = len(text) // 4
    cut = len(text) - size
    edited = text[:cut] + source[:size]
    line = text.rfind("\n", 0, cut) + 1
    changed = MultisetHash()
    changed.exact, changed.counts = mark.exact.copy(), mark.counts.copy()
    return edited, changed.delete(text[line:]).insert(edited[line:])


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and compare both with it.

    The edit replaces the last quarter of the text by the start of the next
    document in ascending doc_id; the last document is followed by the first.
    Gives doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. A null text is empty, rows without a doc_id come
    last, and rows with the same doc_id follow each other by text.

    The table is shuffled once, into ranges of doc_id that are sorted and read
    through one row after another. The first document of each range is also sent
    to the range before it, and the very first to the last range.
    """
    spark = documents.sparkSession
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(parts)], 1 / (4 * parts))
    starts = _range_starts(docs, np.unique(np.array([min(int(cut), (1 << 63) - 1) for cut in cuts], np.int64)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.mapInArrow(
        lambda batches: (_dealt(batch, starts) for batch in batches),
        f"doc_id {kind}, text string, range int, borrowed boolean, after_last boolean",
    )
    ordered = dealt.repartitionById(len(starts) + 1, F.col("range")).sortWithinPartitions(
        "after_last", F.col("doc_id").asc_nulls_last(), "text"
    )
    return ordered.mapInArrow(
        _compared,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _range_starts(docs: DataFrame, cuts: np.ndarray) -> np.ndarray:
    """The smallest doc_id of each range that has any.

    ``cuts`` are quantiles, which Spark gives as doubles: beyond 2**53 they need not
    be ids of the table.
    """

    def least(columns: dict) -> dict:
        ids = np.sort(np.array(columns["doc_id"], np.int64))
        ranges, first = np.unique(np.searchsorted(cuts, ids, side="right"), return_index=True)
        return {"range": ranges, "start": ids[first]}

    found = map_rows(docs.select("doc_id").where("doc_id is not null"), least, "range long, start long", rows_at_once=100_000)
    return np.sort(np.array([r["start"] for r in found.groupBy("range").agg(F.min("start").alias("start")).collect()], np.int64))


def _dealt(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    """Rows with the number of their range, and copies of each range's first rows for the range before."""
    ids = batch.column("doc_id")
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    values = ids.fill_null(0).to_numpy().astype(np.int64)
    ranges = np.where(known, np.searchsorted(starts, values, side="right"), len(starts))
    first = np.flatnonzero(known & np.isin(values, starts[:1]))
    lent = np.flatnonzero(known & np.isin(values, starts[1:]))
    rows = np.concatenate([np.arange(len(values)), lent, first])
    number = np.concatenate([ranges, ranges[lent] - 1, np.full(len(first), len(starts))])
    own = len(values)
    return pa.RecordBatch.from_arrays(
        [
            *(column.take(pa.array(rows)) for column in batch.columns),
            pa.array(number, pa.int32()),
            pa.array(np.arange(len(rows)) >= own),
            pa.array(np.arange(len(rows)) >= own + len(lent)),
        ],
        ["doc_id", "text", "range", "borrowed", "after_last"],
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Report on each row once the row after it is known; borrowed rows only serve the row before.

    Without any doc_id there is one range and nothing is borrowed: its last row is
    followed by its first.
    """
    names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    first = held = schema = None

    def report(last: tuple, text: str, mark: MultisetHash) -> tuple:
        last_id, last_text, last_mark = last
        edited, changed = replace_tail(last_text, last_mark, text)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        alike = last_mark.likeness(changed), last_mark.likeness(mark)
        return last_id, len(last_text), digest, last_mark.hex(), changed.hex(), *alike

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        types = (schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        rows, schema = [], batch.schema
        for doc_id, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "borrowed"))):
            mark = MultisetHash().insert(text)
            first = first or (text, mark)
            if held is not None:
                rows.append(report(held, text, mark))
            held = None if borrowed else (doc_id, text, mark)
        yield made(rows)
    if held is not None:
        yield made([report(held, *first)])
