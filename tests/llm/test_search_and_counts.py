"""Token counts, ranked search and spelling variants against plain versions written out here.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from leito.llm import signature_search, spelling, token_counts
from leito.llm.queries import TOKENIZER_FILE, tokenizer_definition
from leito.session import scratch_dir

ODD = [None, "", " \n", "Ünï çode", "<|endoftext|> inside", "x" * 50_000, "- - -", "same words here", "same words here"]


def document_rows(count: int, seed: int) -> list[tuple]:
    """Documents over a small vocabulary, so that words repeat, with copies and odd texts."""
    chooser = random.Random(seed)
    letters = "abcdeéß"
    words = ["".join(chooser.choices(letters, k=chooser.randint(1, 9))) for _ in range(150)]
    rows = [(i, " ".join(chooser.choices(words, k=int(chooser.paretovariate(0.7)) % 400))) for i in range(count)]
    rows += [(1000 + i, text) for i, text in enumerate(ODD)]
    rows += [(2000 + i, rows[5][1].upper()) for i in range(60)]
    return [*rows, rows[0], (None, rows[3][1]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(doc_id, text, "clash", 1) for doc_id, text in document_rows(400, 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens int").repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


# Token counts


def test_token_counts_are_those_of_the_tokenizers_library(spark, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text, *_ in documents.collect():
        n_tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n_tokens, n_tokens > 50] += 1
    cache = scratch_dir(spark, "test-cache")
    found = token_counts.count_tokens(documents, tokenizer_definition(), cache, limit=50)
    assert Counter(map(tuple, found.collect())) == expected
    again = token_counts.count_tokens(documents, tokenizer_definition(), cache, limit=50)
    assert Counter(map(tuple, again.collect())) == expected


def test_each_new_text_is_encoded_once_and_kept_per_tokenizer(spark):
    cache, definition = scratch_dir(spark, "test-cache"), tokenizer_definition()

    def cached() -> int:
        return spark.read.parquet(cache).count()

    def count(texts: list[str]) -> list[int]:
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        return [r["n_tokens"] for r in token_counts.count_tokens(rows, definition, cache).orderBy("doc_id").collect()]

    assert count(["one two"] * 50 + ["three"]) == [2] * 50 + [1]
    assert cached() == 2
    assert count(["three", "four", "one two"]) == [1, 1, 2]
    assert cached() == 3
    definition += "\n"  # another version of the file: nothing counted before holds for it
    assert count(["three"]) == [1]
    assert cached() == 4


def test_few_new_texts_are_chosen_before_the_shuffle(spark, documents):
    missing = spark.range(0).select(token_counts.content_digest(token_counts.F.lit("x")).alias("content"))
    texts = documents.groupBy(token_counts.content_digest(documents["text"]).alias("content"))
    plan = texts.agg(token_counts.F.max("text")).join(missing, "content", "left_semi")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def test_no_documents_have_no_counts(spark, no_documents):
    assert token_counts.count_tokens(no_documents, tokenizer_definition(), scratch_dir(spark, "test-cache")).count() == 0


# Ranked search


def plain_ranking(rows: list[tuple], queries: list[tuple]) -> Counter:
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    n_documents = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    ranked = Counter()
    for item_id, query in queries:
        scores = []
        for doc_id, counts in counted:
            damping = 75 + (25 * counts.total() * n_documents) // total
            score = 0
            for term in terms(query):
                weight = floor(1000 * log((2 * n_documents + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * ((1000000000 * counts[term]) // (1000 * counts[term] + 12 * damping))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:20], 1):
            ranked[item_id, rank, None if missing else doc_id, -score] += 1
    return ranked


def test_ranking_equals_scoring_every_document(spark, documents, monkeypatch):
    monkeypatch.setattr(signature_search, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(signature_search, "BITS_PER_ENTRY", 4)  # many false hits: bounds get loose, ranks must not change
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    chooser = random.Random(6)
    vocabulary = " ".join(text for _, text in rows[:100] if text).split()
    queries = [(i, ", ".join(chooser.choices(vocabulary, k=chooser.randint(1, 12)))) for i in range(9)]
    queries += [(20, rows[5][1].title()), (21, None), (22, ""), (23, "unknownword"), (20, "same WORDS same"), (None, "same")]
    asked = spark.createDataFrame([(*query, 0) for query in queries], "item_id long, text string, rank int")
    found = signature_search.rank_documents(documents, asked)
    assert Counter(map(tuple, found.collect())) == plain_ranking(rows, queries)


def test_signatures_never_bound_a_count_too_low():
    chooser = random.Random(2)
    texts = [Counter({f"w{chooser.randrange(80)}".encode(): chooser.randint(1, 70) for _ in range(chooser.randint(1, 30))}) for _ in range(21)]
    made = [(signature_search._hashes(c), np.searchsorted(signature_search.LEVELS, list(c.values()), "right"), i, c.total()) for i, c in enumerate(texts)]
    block = signature_search._block(made, 3_000)
    vocabulary = sorted({term for c in texts for term in c} | {b"absent"})
    bounds = signature_search.Bounds(signature_search.Queries([dict.fromkeys(vocabulary, 1)], 21, 5_000))
    slices = np.frombuffer(block["slices"], np.uint8).reshape(3_000, -1)
    most = bounds.counts(slices, block["levels"])[:, :21]
    real = np.array([[c[term] for c in texts] for term in vocabulary])
    assert (most >= real).all()
    assert (most <= 1.13 * real).mean() > 0.9


def test_search_with_empty_tables(spark, documents, no_documents):
    asked = spark.createDataFrame([(1, "same words")], "item_id long, text string")
    assert signature_search.rank_documents(no_documents, asked).count() == 0
    assert signature_search.rank_documents(documents, asked.where("false")).count() == 0


# Spelling variants


def plain_words(rows: list[tuple]) -> dict[str, int]:
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            check = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if check % 199 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            words[run] += 1
    return {word: n for word, n in words.items() if len(word) >= 6 and n >= 5}


def plain_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(words: dict[str, int]) -> set[tuple]:
    near = {w: sorted((v for v in words if plain_near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: vs[0] if vs and words[vs[0]] >= 5 * words[w] else None for w, vs in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def variant_rows(seed: int) -> list[tuple]:
    """Documents whose words are misspelt now and then, in chains and with accents."""
    chooser = random.Random(seed)
    texts = [["x" * 300] * 6, ["x" * 301] * 40, ["word" + "s" * 5] * 5]
    for _ in range(40):
        word = "".join(chooser.choices("abcdé", k=chooser.randint(5, 9)))
        for n in (700, 60, 9, 6):
            texts.append([word] * n)
            at = chooser.randrange(len(word))
            word = word[:at] + chooser.choice(["", "a", "ß", "zz"[:1] + word[at]]) + word[at + 1 :]
    words = [word for text in texts for word in text]
    chooser.shuffle(words)
    return [(i, chooser.choice([" ", "-", "1"]).join(words[i::90]).title()) for i in range(90)] + [(None, "abcabcabc " * 9), (7, None), (8, "")]


def test_spelling_groups_equal_comparing_all_words(spark):
    rows = variant_rows(3)
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, word string").repartition(4)
    found = {tuple(r) for r in spelling.group_spellings(frame).collect()}
    expected = plain_groups(plain_words(rows))
    assert found == expected
    assert sum(1 for _, form, root, *_ in expected if form != root and form) > 5  # chains of forms occur


def test_cut_trie_finds_the_same_near_words(spark):
    chooser = random.Random(12)
    words = {"".join(chooser.choices("abcdefg", k=chooser.choice([6, 7]))): chooser.randint(5, 30) for _ in range(3_000)}
    words |= {"".join(chooser.sample("abcdef", 6)): 5 for _ in range(300)}  # many words of the same letters
    letters = [row.tobytes() for row in spelling.letter_counts(list(words))]
    table = spark.createDataFrame([(w, n, bytearray(l)) for (w, n), l in zip(words.items(), letters)], "word string, n long, letters binary")
    assert len(spelling.cut_trie(table, 60)) > 50
    found = {tuple(r) for r in spelling.near_words(table, 60).collect()}
    expected = set()
    for word in words:
        variants = {word[:i] + c + word[i + cut :] for i in range(len(word) + 1) for c in ("", *"abcdefg") for cut in (0, 1)}
        near = sorted((v for v in variants - {word} if v in words), key=lambda v: (-words[v], v))
        if near:
            expected.add((word, len(near), near[0], words[near[0]]))
    assert found == expected


def test_no_documents_have_no_spellings(no_documents):
    assert spelling.group_spellings(no_documents).count() == 0
