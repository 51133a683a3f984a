"""Ranked search with exact scores, found through bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms. A block of documents stores the
signatures by bit position: one row of bits per position, one bit per document. The
rows of a term's positions, combined, tell which documents may hold it. A term is
also entered once for each count level that it reaches in the document (twice, three
times and so on), so the rows bound its count too. Since signatures err only
upwards, weighted sums over them are upper bounds of the scores.

The best bounds name a few documents per query whose exact scores set a bar. Every
document whose bound reaches the bar is then scored exactly; all others are proven
to rank lower.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store

TOP = 20
#: Queries that are answered together.
QUERIES_AT_ONCE = 500
#: Documents in a block at most, and bits of its slices.
BLOCK_DOCUMENTS = 512
BLOCK_BITS = 1 << 25
BITS_PER_ENTRY = 16
MAX_SIGNATURE_BITS = 1 << 22
PROBES = 6
#: Cells of the tables of counts that a task works on at a time.
CELLS = 1 << 22
#: Candidates that are sent to every task; more are joined with a shuffle.
MAX_BROADCAST_ROWS = 100_000
#: Parts that the candidates of one query are first ranked in.
RANK_PARTS = 64

#: Counts from which a term is entered again: 1, 2, 3 ... 16, 18, 20 ... 32, 36, 40 ...
LEVELS = np.array(sorted(set(range(1, 8)) | {base << k for k in range(38) for base in range(8, 16)}), np.int64)

#: Maps A-Z to lower case and every ASCII character but letters and digits to a space.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _places(hashes: np.ndarray, levels: np.ndarray | int, n_bits: int) -> np.ndarray:
    """Positions of (term, level) entries in a signature: a row of PROBES for each."""
    mixed = hashes + np.asarray(levels).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return ((mixed[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(n_bits)).astype(np.int64)


def build_index(documents: DataFrame) -> DataFrame:
    """Signatures of all documents that have a term, in blocks.

    A row has the block's ``ids`` and ``lengths`` (terms with repeats), its highest
    count level, the number of bits of a signature and the ``slices``. Documents of
    about the same size share a block, so that short ones don't take the space of long ones.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def build(columns: dict) -> dict:
        made = []
        for doc_id, text in zip(columns["doc_id"], columns["text"]):
            counts = Counter(terms_of(text))
            if counts:
                tf = np.fromiter(counts.values(), np.int64, len(counts))
                made.append((_hashes(counts), np.searchsorted(LEVELS, tf, "right"), doc_id, int(tf.sum())))
        made.sort(key=lambda document: int(document[1].sum()), reverse=True)
        blocks, done = [], 0
        while done < len(made):
            n_bits = min(max(64, BITS_PER_ENTRY * int(made[done][1].sum())), MAX_SIGNATURE_BITS)
            block = made[done : done + min(BLOCK_DOCUMENTS, BLOCK_BITS // n_bits // 8 * 8)]
            done += len(block)
            blocks.append(_block(block, n_bits))
        return {name: [block[name] for block in blocks] for name in ("ids", "lengths", "levels", "n_bits", "slices")}

    return map_rows(
        documents.select("doc_id", "text"),
        build,
        f"ids array<{kind}>, lengths array<long>, levels int, n_bits int, slices binary",
        rows_at_once=10_000,
    )


def _block(documents: list[tuple], n_bits: int) -> dict:
    on = np.zeros((n_bits, -(-len(documents) // 8) * 8), bool)
    for column, (hashes, reached, _, _) in enumerate(documents):
        last = np.cumsum(reached)
        levels = np.arange(last[-1]) - np.repeat(last - reached, reached) + 1
        on[_places(np.repeat(hashes, reached), levels, n_bits), column] = True
    return {
        "ids": [doc_id for _, _, doc_id, _ in documents],
        "lengths": [length for *_, length in documents],
        "levels": max(int(reached.max()) for _, reached, _, _ in documents),
        "n_bits": n_bits,
        "slices": np.packbits(on, axis=1, bitorder="little").tobytes(),
    }


@dataclass(frozen=True)
class Queries:
    """Term weights of a list of queries and the sizes of the collection they are put to.

    ``weights`` has, per query, each of its terms with its weight times its repeats.
    """

    weights: list[dict[bytes, int]]
    n_documents: int
    n_terms: int

    def damping(self, length):
        """How much a document's length slows the growth of a term's part."""
        return 75 + 25 * length * self.n_documents // self.n_terms

    def score(self, query: int, counts: Counter, length: int) -> int:
        """Exact score of a document with these term counts."""
        damping = self.damping(length)
        return sum(
            weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * damping))
            for term, weight in self.weights[query].items()
            if term in counts
        )


class Bounds:
    """Upper bounds of all queries' scores for the documents of a block."""

    def __init__(self, queries: Queries) -> None:
        self.queries = queries
        place = {term: i for i, term in enumerate(sorted({t for w in queries.weights for t in w}))}
        self.hashes = _hashes(place)
        self.asked = np.array([i for i, weights in enumerate(queries.weights) if weights], np.int64)
        sizes = [len(queries.weights[i]) for i in self.asked]
        self.starts = np.cumsum([0, *sizes[:-1]])
        self.terms = np.array([place[t] for w in queries.weights for t in w], np.int64)
        self.weights = np.array([v for w in queries.weights for v in w.values()], np.int64)[:, None]

    def counts(self, slices: np.ndarray, levels: int) -> np.ndarray:
        """The most that each term (row) can occur in each document (column)."""
        n_bits, width = slices.shape
        most = np.zeros((len(self.hashes), 8 * width), np.int64)
        alive, before = np.arange(len(self.hashes)), np.uint8(255)
        for level in range(1, levels + 1):
            rows = np.bitwise_and.reduce(slices[_places(self.hashes[alive], level, n_bits)], axis=1) & before
            held = rows.any(1)
            alive, before = alive[held], rows[held]
            if not len(alive):
                break
            on = np.unpackbits(before, axis=1, bitorder="little").astype(bool)
            most[alive] = np.where(on, LEVELS[level] - 1, most[alive])
        return most

    def of_block(self, slices: np.ndarray, levels: int, lengths: np.ndarray) -> np.ndarray:
        """One row per query with terms, one column per document."""
        step = max(1, CELLS // len(self.terms) // 8)
        parts = []
        for at in range(0, slices.shape[1], step):
            tf = self.counts(slices[:, at : at + step], levels)[:, : len(lengths) - 8 * at]
            damping = self.queries.damping(lengths[8 * at : 8 * (at + step)])
            shares = 1_000_000_000 * tf // (1000 * tf + 12 * damping)
            parts.append(np.add.reduceat(shares[self.terms] * self.weights, self.starts, axis=0))
        return np.concatenate(parts, axis=1)


def _bounded(index: DataFrame, shared: Broadcast, bars: list[int] | None) -> DataFrame:
    """Documents whose bound reaches the query's bar: query, doc_id, bound.

    Without ``bars`` each task sets its own while it reads: the bound that TOP of
    its documents reach.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(shared.value)
        if not len(bounds.asked):
            return
        best = np.zeros((len(bounds.asked), TOP), np.int64)
        bar = np.zeros(len(bounds.asked), np.int64) if bars is None else np.array(bars, np.int64)[bounds.asked]
        for batch in batches:
            for block in range(batch.num_rows):
                row = {name: batch.column(name)[block] for name in batch.schema.names}
                slices = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(row["n_bits"].as_py(), -1)
                found = bounds.of_block(slices, row["levels"].as_py(), row["lengths"].values.to_numpy())
                if bars is None:
                    best = -np.partition(-np.concatenate([best, found], axis=1), TOP - 1, axis=1)[:, :TOP]
                    bar = best[:, -1]
                query, document = np.nonzero((found >= bar[:, None]) & (found > 0))
                columns = [
                    pa.array(bounds.asked[query], pa.int32()),
                    row["ids"].values.take(pa.array(document)),
                    pa.array(found[query, document], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "bound"])

    return index.mapInArrow(search, f"query int, doc_id {kind}, bound long")


def _best(rows: DataFrame, value: str) -> DataFrame:
    """The TOP rows of each query by ``value``, then doc_id, with their rank.

    They are chosen within parts first, so that no task sees all rows of a query.
    """
    order = (F.desc(value), F.asc_nulls_last("doc_id"))
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS))], ["query"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= TOP)
    return rows


def _scored(documents: DataFrame, candidates: DataFrame, shared: Broadcast) -> DataFrame:
    """Exact scores of pairs ``query``, ``doc_id``; each row that has the id is scored."""
    wanted = store(candidates.groupBy(F.col("doc_id").alias("wanted")).agg(F.collect_set("query").alias("queries")), "wanted")
    chosen = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_ROWS else wanted
    texts = documents.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("wanted")))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(columns: dict) -> dict:
        made = {"query": [], "doc_id": [], "score": []}
        for doc_id, text, numbers in zip(columns["doc_id"], columns["text"], columns["queries"]):
            counts = Counter(terms_of(text))
            length = counts.total()
            made["query"] += numbers
            made["doc_id"] += [doc_id] * len(numbers)
            made["score"] += [shared.value.score(number, counts, length) for number in numbers]
        return made

    return store(map_rows(texts.select("doc_id", "text", "queries"), score, f"query int, doc_id {kind}, score long"), "scores")


def _weighted(documents: DataFrame, asked: list[Counter]) -> Queries:
    """Weigh the terms of the queries by how many documents hold them."""
    context = documents.sparkSession.sparkContext
    vocabulary = sorted({term for terms in asked for term in terms})
    shared = context.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(shared.value)}
        wanted, holding = frozenset(place), np.zeros(len(place) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                terms = terms_of(text)
                holding[[place[term] for term in wanted.intersection(terms)]] += 1
                holding[-2:] += (len(terms) > 0, len(terms))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(holding[held], pa.int64())], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row["term"]: row["n"] for row in counted.collect()}
    n_documents, n_terms = (found.get(len(vocabulary) + i, 0) for i in (0, 1))
    weight = {
        term: floor(1000 * log((2 * n_documents + 2) / (2 * found.get(i, 0) + 1))) for i, term in enumerate(vocabulary)
    }
    return Queries([{term: n * weight[term] for term, n in terms.items()} for terms in asked], n_documents, max(1, n_terms))


def rank_documents(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The TOP highest-scoring documents of each query: item_id, rank, doc_id, score.

    ``queries`` has item_id and text, and each of its rows is a query. A term adds
    to the score by its rarity and, ever more slowly, by its count in the document,
    the more slowly the longer the document. Only scores above 0 are ranked; equal
    scores stand in the order of doc_id, rows without one last. Null and empty texts
    have no terms: as a query they find nothing, as a document they aren't found.
    Documents that share a doc_id are ranked each; other columns are ignored.
    """
    index = store(build_index(documents), "index")
    kind = queries.schema["item_id"].dataType.simpleString()
    rows = queries.select("item_id", "text").toLocalIterator()
    ranked = documents.sparkSession.createDataFrame(
        [], f"item_id {kind}, rank int, doc_id {documents.schema['doc_id'].dataType.simpleString()}, score long"
    )
    while asked := list(islice(rows, QUERIES_AT_ONCE)):
        found = _answers(documents, index, [Counter(terms_of(row["text"])) for row in asked])
        names = documents.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], f"query int, item_id {kind}")
        ranked = ranked.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return ranked


def _answers(documents: DataFrame, index: DataFrame, asked: list[Counter]) -> DataFrame:
    """The best documents of a bounded list of queries: query, rank, doc_id, score."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(_weighted(documents, asked))
    likely = store(_best(_bounded(index, shared, None), "bound").select("query", "doc_id"), "likely")
    first = _scored(documents, likely, shared)
    bars = {row["query"]: row for row in _best(first, "score").where(F.col("rank") == TOP).collect()}
    reached = [bars[i]["score"] if i in bars else 0 for i in range(len(asked))]
    last = spark.createDataFrame(
        [(i, row["score"], row["doc_id"]) for i, row in bars.items()],
        f"query int, bar long, last_id {documents.schema['doc_id'].dataType.simpleString()}",
    )
    # A document with the bar's own score ranks below it if its id is larger.
    open_ = (
        _bounded(index, shared, reached)
        .join(F.broadcast(last), "query", "left")
        .where("bar is null or bound > bar or last_id is null or doc_id <= last_id")
        .select("query", "doc_id")
    )
    known = likely.select(F.col("query").alias("q"), F.col("doc_id").alias("d"))
    rest = open_.join(known, F.col("query").eqNullSafe(F.col("q")) & F.col("doc_id").eqNullSafe(F.col("d")), "left_anti")
    scores = first.union(_scored(documents, rest, shared))
    return _best(scores.where("score > 0"), "score").select("query", "rank", "doc_id", "score")
