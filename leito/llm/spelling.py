"""Group spelling variants of words by a trie over their letter counts.

Words that differ by one inserted, deleted or replaced character have almost the same
letters: of one kind at most one more, of another at most one fewer. All words stand in
a trie whose levels are the counts of successive letter groups. A depth-first search
with a word's counts follows every branch that stays within a surplus of one and a
deficit of one in all; the words at the leaves it reaches are then compared.

The trie is cut into subtrees of bounded size, which are searched in parallel. The
same search over the cut tells which other subtrees a word must be looked for in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form must be this many times as frequent.
FORM_RATIO = 5
#: One in so many runs of letters loses a letter before it is counted.
SLIP_RATE = 199
#: Levels of the trie: letters are grouped by the low five bits of their code points.
GROUPS = 32
MAX_GROUP_COUNT = 100
#: Words of a subtree, and of a leaf, at most; words with the same counts are never parted.
SUBTREE_WORDS = 5_000
LEAF_WORDS = 64
#: Letters of a word that are compared together with those of many others; longer words are compared one by one.
ROW_LETTERS = 32
#: Different words that a task counts before it passes them on.
WORDS_HELD = 200_000

#: Maps A-Z to lower case and all Latin-1 characters but A-Z, a-z and U+00C0 to U+00FF to a space.
_RUN_BYTES = bytes(b if b >= 0xC0 else ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 for b in range(256))


def add_words(words: dict[bytes, int], doc_id, text: str | None) -> None:
    """Count the long runs of letters of a text, A-Z lower-cased, some with a letter left out.

    Letters are those of Latin-1, so a word is kept as one byte for each. Which run
    loses which letter follows from a checksum of the document's id and the run: a
    typing slip hits all its occurrences in a document alike.
    """
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    runs = Counter((text or "").encode("latin-1", "replace").translate(_RUN_BYTES).split())
    for run, n in runs.items():
        if len(run) >= MIN_LETTERS:
            check = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
            if check % SLIP_RATE == 0:
                at = check % len(run)
                run = run[:at] + run[at + 1 :]
            words[run] = words.get(run, 0) + n


def count_words(documents: DataFrame) -> DataFrame:
    """Words of MIN_LETTERS characters with MIN_COUNT occurrences or more: word, n, letters."""

    def counted(held: dict[bytes, int]) -> pa.RecordBatch:
        kept = {word.decode("latin-1"): n for word, n in held.items() if len(word) >= MIN_LETTERS}
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                add_words(held, doc_id, text)
                if len(held) > WORDS_HELD:
                    yield counted(held)
                    held = {}
        yield counted(held)

    counts = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    frequent = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)

    def describe(columns: dict) -> dict:
        return columns | {"letters": [row.tobytes() for row in letter_counts(columns["word"])]}

    return map_rows(frequent, describe, "word string, n long, letters binary", rows_at_once=10_000)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has letters of each group, up to MAX_GROUP_COUNT."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % GROUPS
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(owner * GROUPS + codes, minlength=len(words) * GROUPS)
    return np.minimum(counts, MAX_GROUP_COUNT).astype(np.int8).reshape(-1, GROUPS)


class LetterTrie:
    """A trie over rows of counts; rows may end early, but none is the start of another.

    The rows are sorted, so that a node is a range of them and needs no memory.
    """

    def __init__(self, counts: np.ndarray, depths: np.ndarray | None = None) -> None:
        self.order = np.lexsort(counts.T[::-1])
        self.counts = counts[self.order]
        inside = np.ones((len(counts), GROUPS), bool) if depths is None else np.arange(GROUPS) < depths[self.order, None]
        self.inside = inside.astype(np.float32)
        self.values = self.counts.astype(np.float32)
        self.sums, self.squares = self.values.sum(1), (self.values**2).sum(1)

    def near(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a row of the trie and a row of ``wanted`` within the budget.

        All of ``wanted`` goes down the trie together; at each branch those stay
        that have at most one letter more and one letter fewer than the path so far.
        """
        waiting = [(0, len(self.counts), 0, np.arange(len(wanted)), np.zeros((2, len(wanted)), np.int8))]
        while waiting:
            start, end, depth, rows, spent = waiting.pop()
            if end - start <= LEAF_WORDS or depth == GROUPS:
                yield from self._leaf(start, end, wanted, rows)
                continue
            column = self.counts[start:end, depth]
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(column)]):
                more = wanted[rows, depth] - column[low]
                now = spent + np.maximum(np.stack([more, -more]), 0)
                kept = (now <= 1).all(0)
                if kept.any():
                    waiting.append((start + low, start + high, depth + 1, rows[kept], now[:, kept]))

    def _leaf(self, start: int, end: int, wanted: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """One letter more and one fewer: sums differ by at most 1, and squared differences add up to at most 2."""
        for low in range(start, end, LEAF_WORDS):
            leaf = slice(low, min(end, low + LEAF_WORDS))
            for at in range(0, len(rows), 8192):
                asked = wanted[rows[at : at + 8192]].astype(np.float32)
                apart = asked**2 @ self.inside[leaf].T - 2 * asked @ self.values[leaf].T + self.squares[leaf]
                row, word = np.nonzero((apart <= 2) & (np.abs(asked @ self.inside[leaf].T - self.sums[leaf]) <= 1))
                yield self.order[low + word], rows[at + row]


class Words:
    """Words as rows of characters, from the left and from the right, to compare many pairs at once."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.sizes = np.array([len(word) for word in words], np.int64)
        self.left = self._rows([word[:ROW_LETTERS] for word in words])
        self.right = self._rows([word[: -ROW_LETTERS - 1 : -1] for word in words])

    @staticmethod
    def _rows(words: list[str]) -> np.ndarray:
        joined = "".join(word.ljust(ROW_LETTERS, "\0") for word in words)
        return np.frombuffer(joined.encode("latin-1"), np.uint8).reshape(-1, ROW_LETTERS)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one inserted, deleted or replaced character makes word ``a`` into word ``b``, for pairs of different words.

        It does if what they share at the start and at the end leaves out one character of the longer.
        """
        longer = np.maximum(self.sizes[a], self.sizes[b])
        shared = sum((rows[a] == rows[b]).argmin(1) for rows in (self.left, self.right))
        close = (np.abs(self.sizes[a] - self.sizes[b]) <= 1) & (shared >= longer - 1)
        for i in np.flatnonzero(longer >= ROW_LETTERS).tolist():
            close[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        return close


def one_edit_apart(a: str, b: str) -> bool:
    """What ``Words`` finds for many pairs, for two words of any length."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :]


def cut_trie(words: DataFrame, most: int = SUBTREE_WORDS) -> list[bytes]:
    """The paths of the highest nodes with at most ``most`` words below them.

    Only nodes with more words are followed down, level by level. Paths grow in number
    with the words, by about one for every ``most``, so the driver can hold them.
    """
    cut, large, depth = [], [b""], 0
    spark = words.sparkSession
    if words.count() <= most:
        return large
    while large:
        above = F.broadcast(spark.createDataFrame(pa.table({"above": pa.array(large, pa.binary())})))
        inside = words.join(above, F.substring("letters", 1, depth) == F.col("above"))
        depth += 1
        rows = inside.groupBy(F.substring("letters", 1, depth).alias("path")).count().collect()
        cut += [bytes(row["path"]) for row in rows if row["count"] <= most or depth == GROUPS]
        large = [bytes(row["path"]) for row in rows if row["count"] > most and depth < GROUPS]
    return sorted(cut)


def near_words(words: DataFrame, most: int = SUBTREE_WORDS) -> DataFrame:
    """For words with a near word: word, n_near, and the most frequent near word with its n.

    ``words`` has word, n and letters. Of two subtrees that may hold near words, the
    words of the higher one are sent to the lower one, so that what a subtree
    receives is bounded as well, and each pair is compared in one place.
    """
    cut = cut_trie(words, most)
    shared = words.sparkSession.sparkContext.broadcast(cut)

    def send(columns: dict) -> dict:
        counts = np.frombuffer(b"".join(columns["letters"]), np.int8).reshape(-1, GROUPS)
        paths = shared.value
        depths = np.array([len(path) for path in paths])
        table = np.frombuffer(b"".join(path.ljust(GROUPS, b"\0") for path in paths), np.int8).reshape(-1, GROUPS)
        found = list(LetterTrie(table, depths).near(counts))
        path, word = (np.concatenate([pair[i] for pair in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        own = ((table[path] == counts[word]) | (np.arange(GROUPS) >= depths[path, None])).all(1)
        home = np.zeros(len(counts), np.int64)
        home[word[own]] = path[own]
        rank = depths * len(paths) + np.arange(len(paths))
        kept = own | (rank[path] > rank[home[word]])
        path, word, own = path[kept], word[kept].tolist(), own[kept]
        return {"subtree": path, "own": own, "word": [columns["word"][i] for i in word], "n": [columns["n"][i] for i in word]}

    sent = map_rows(words, send, "subtree long, own boolean, word string, n long", rows_at_once=10_000)
    found = sent.groupBy("subtree").applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def _compare(sent: pa.Table) -> pa.Table:
    """Near words within a subtree and between it and the words sent to it."""
    sent = sent.sort_by("word")
    words, own = sent["word"].to_pylist(), sent["own"].to_numpy()
    n = sent["n"].to_numpy()
    held = np.flatnonzero(own)
    counts = letter_counts(words)
    compared, found = Words(words), [np.zeros((2, 0), np.int64)]
    for row, word in LetterTrie(counts[held]).near(counts) if len(held) else ():
        pairs = np.stack([word, held[row]])
        pairs = pairs[:, pairs[0] != pairs[1]]
        pairs = pairs[:, compared.one_edit_apart(*pairs)]
        found += [pairs, pairs[::-1, ~own[pairs[0]]]]  # for two words of the subtree, the search finds both directions
    word, near = np.concatenate(found, axis=1)
    order = np.lexsort((near, -n[near], word))  # words are sorted, so the smaller of equally frequent ones is first
    word, near = word[order], near[order]
    _, first, n_near = np.unique(word, return_index=True, return_counts=True)
    text = sent["word"].combine_chunks()
    return pa.table(
        {"word": text.take(pa.array(word[first])), "n_near": n_near, "form": text.take(pa.array(near[first])), "form_n": n[near[first]]}
    )


def group_spellings(documents: DataFrame) -> DataFrame:
    """Every frequent word with the word that it is probably a variant of.

    Gives word, form, root, n (occurrences), n_near (words one edit away) and form_n.
    ``form`` is the most frequent near word, the smallest in code-point order of
    several, if it is FORM_RATIO times as frequent; ``root`` is what following the
    forms leads to. Null texts have no words, a null id counts as empty text, repeated
    rows count each, and other columns are ignored.
    """
    words = store(count_words(documents), "words")
    near = words.select("word", "n").join(near_words(words), "word", "left")
    close = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = store(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(close, F.col("form")).alias("form"), F.when(close, F.col("form_n")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow links (word, root) to their ends.

    Every step doubles the distance covered. A form is several times as frequent as its
    variant, so chains are short and have no circles.
    """
    links = store(links, "roots")
    while True:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = store(links.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
