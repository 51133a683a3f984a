"""Operators over whole tables, with odd rows, against plain versions written out here.

All rows are made up for these tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leito.llm import bloom_lm, bpe, fingerprints, ordinal_quality, packing, quality_rules, secret_scan, simhash, toxicity, warc
from leito.llm.components import connected_components
from leito.llm.queries import tokenizer_definition
from leito.llm.tokenizer import load_tokenizer
from leito.session import scratch_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    "plain words in a row", "plain words in a row", None, "", " \n\t", "é", "x" * 70_000, "again and again " * 2_000,
    "password = 'abcdef123456'", "last one",
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls in every column, repeated rows, empty and long texts, and a column named like a result."""
    rows = [(i, text, "en", None, 3) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[0], (None, "no id", None, None, None), (None, None, None, None, None), (4, "same id", "en", "s", 1)]
    return spark.createDataFrame([(*row, "kept", 7, 8) for row in rows], f"{DOCUMENTS}, score string, n_tokens int, rare int")


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def operators():
    empty_trees = quality_rules.fit_trees(np.zeros((0, len(quality_rules.FEATURES))), np.zeros(0))
    network = secret_scan.fit_network(np.zeros((0, 96), np.uint8), np.zeros(0))
    grades = ordinal_quality.fit([], [], top=2)
    return {
        "near_duplicates": simhash.near_duplicates,
        "bpe": lambda d: bpe.decode_documents(bpe.encode_documents(d, tokenizer_definition()), tokenizer_definition()),
        "quality": lambda d: quality_rules.judge_quality(d, empty_trees),
        "secrets": lambda d: secret_scan.scan_secrets(d, network),
        "fingerprints": fingerprints.compare_with_next,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit([], [])),
        "grades": lambda d: ordinal_quality.grade_documents(d, grades),
        "language": lambda d: bloom_lm.score_texts(d, *bloom_lm.train(d)),
    }


@pytest.mark.parametrize("name", sorted(operators()))
def test_odd_rows_each_give_one_row(odd_documents, name):
    result = operators()[name](odd_documents)
    ids = Counter(r["doc_id"] for r in result.collect())
    assert ids == Counter(r["doc_id"] for r in odd_documents.collect())


@pytest.mark.parametrize("name", sorted(operators()))
def test_empty_table_gives_no_rows(no_documents, name):
    assert operators()[name](no_documents).count() == 0


def test_connected_components_against_search(spark):
    chooser = random.Random(8)
    links = [(chooser.randrange(300), chooser.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)] + [(7, 7)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    expected = {}
    for node in sorted(near):
        waiting = [node] if node not in expected else []
        while waiting:
            at = waiting.pop()
            if at not in expected:
                expected[at] = node
                waiting += near[at]
    result = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    found = {r["node"]: r["component"] for r in result.collect()}
    assert found == {node: c for node, c in expected.items() if near[node] != {node}}


def test_close_links_connect_exactly_the_close_fingerprints(spark):
    chooser = random.Random(9)
    values = set()
    for _ in range(60):
        value = chooser.getrandbits(64)
        for _ in range(12):
            values.add(value - (value >> 63 << 64))
            for _ in range(chooser.randint(1, 3)):
                value ^= 1 << chooser.randrange(64)
    values = sorted(values)

    def grouped(pairs):
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {v: find(v) for v in values}

    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert all(((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= 2 for r in links)
    assert grouped((r["a"], r["b"]) for r in links) == grouped(close)


def test_fingerprints_are_spread_out_before_they_multiply(spark):
    distinct = spark.range(10).select(F.col("id").alias("fingerprint")).groupBy("fingerprint").count().select("fingerprint")
    plan = simhash.close_links(distinct)._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" in plan


def test_near_duplicates_name_the_smallest_reachable_document(spark):
    rows = [(5, "one two three four"), (3, "ONE two  three\nfour"), (9, "other words here now"), (8, None), (2, " ")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, 9: 9, 8: 2, 2: 2}
    assert {r["fingerprint"] for r in found if r["component_id"] == 2} == {"0" * 16}


def test_archives_round_trip_with_revisits(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "x\r\ny", "WARC/1.1\r\n")]
    pages += [(None, "u", "<p>é</p>"), (6, "u", "y" * 300_000)]
    path = scratch_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, archive_bytes=500)
    records = warc.read_archives(spark, path, with_payload=True).where("record_type <> 'warcinfo'").collect()
    assert len(records) == len(pages)
    for record in records:
        html = next(h for i, _, h in pages if i == record["page_id"]) or ""
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (record["payload_bytes"], record["payload_digest"]) == (len(html.encode()), digest)
        assert record["record_type"] == "revisit" or record["payload"] == html.encode()
    assert {r["page_id"]: r["refers_to"] for r in records} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: 2, 6: None}


def test_small_payloads_are_never_revisits(spark):
    path = scratch_dir(spark, "test-archives")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, path, min_bytes=3)
    records = warc.read_archives(spark, path).where("record_type <> 'warcinfo'").collect()
    assert {r["page_id"]: r["refers_to"] for r in records} == {1: None, 2: None, 3: 4, 4: None}


def test_salvage_recovers_records_around_damage():
    records = [warc.page_record(i, "http://a.example/", b"payload %d" % i, None, warc.WARC_DATE) for i in range(5)]
    damaged = records[1].replace(b"payload 1", b"pay!oad 1")
    data = records[0] + damaged + gzip.compress(records[2]) + b"\x1f\x8b\x08junk" + records[3] + records[4][:-20]
    found = list(warc.salvage(data))
    assert [f.payload for f in found if f.kind == "response"] == [b"payload 0", b"payload 2", b"payload 3"]
    gaps = [data[f.offset : f.offset + f.length] for f in found if f.kind == "gap"]
    assert gaps == [damaged, b"\x1f\x8b\x08junk", records[4][:-20]]
    assert sum(f.length for f in found) == len(data)
    assert list(warc.salvage(b"")) == []


def test_salvage_recovers_records_inside_a_damaged_member():
    # The archives are damaged on purpose.
    chooser = random.Random(15)
    payloads = [chooser.randbytes(3000) for _ in range(40)]
    records = [warc.page_record(i, "http://a.example/", payload, None, warc.WARC_DATE) for i, payload in enumerate(payloads)]

    def read(data):
        return [f.payload for f in warc.salvage(data) if f.kind == "response"]

    bad_digest = gzip.compress(b"".join([*records[:5], records[5].replace(payloads[5], payloads[6]), *records[6:]]))
    assert read(bad_digest) == payloads[:5] + payloads[6:]
    assert [f.kind for f in warc.salvage(bad_digest)].count("gap") == 1
    whole = gzip.compress(b"".join(records))
    cut = read(whole[: len(whole) // 2])
    assert len(cut) >= 18 and cut == payloads[: len(cut)]
    assert read(whole[: len(whole) // 2] + gzip.compress(records[39])) == [*cut, payloads[39]]


def test_salvage_reads_headers_of_any_length():
    record = warc.page_record(1, "http://a.example/" + "x" * 100_000, b"payload", None, warc.WARC_DATE)
    assert [f.payload for f in warc.salvage(record)] == [b"payload"]


def test_packing_places_every_piece_without_gaps(spark, odd_documents):
    tokenizer = load_tokenizer(tokenizer_definition())
    packed = packing.pack(packing.token_pieces(odd_documents, tokenizer_definition(), capacity=64), capacity=64).collect()
    expected = Counter()
    for row in odd_documents.collect():
        ids = np.append(tokenizer.encode(row["text"] or ""), 0).astype("<u4")
        expected[row["doc_id"], len(ids)] += len(ids)
    assert sum(r["length"] for r in packed) == sum(expected.values())
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(expected.values()) // 64) + 2
    (last,) = [r for r in packed if r["doc_id"] == 9]
    assert last["ids_crc32"] == zlib.crc32(np.append(tokenizer.encode("last one"), 0).astype("<u4").tobytes())


def test_only_first_pieces_are_short(spark):
    pieces = packing.token_pieces(spark.createDataFrame([(1, "a b c " * 50)], "doc_id long, text string"), tokenizer_definition(), 32)
    rows = sorted(pieces.collect(), key=lambda r: r["piece"])
    assert all(r["length"] == 32 for r in rows[1:]) and 0 < rows[0]["length"] <= 32
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["length"] for r in rows])[:-1]]


def test_pattern_plan_uses_each_piece_once():
    counts = np.random.default_rng(3).integers(0, 500, 129)
    counts[0] = 0
    used = np.zeros(129, int)
    sequences = 0
    for pattern, repeats in packing.plan_patterns(counts, 128):
        assert sum(pattern) <= 128
        np.add.at(used, pattern, repeats)
        sequences += repeats
    assert np.array_equal(used, counts)
    alone = counts[65:].sum()  # no two of these fit in one sequence
    assert sequences <= 1.03 * max(alone, (counts @ np.arange(129)) / 128) + 1


def test_next_document_follows_by_id_across_ranges(spark):
    chooser = random.Random(2)
    rows = [(i * i, "".join(chooser.choice("ab \n") for _ in range(chooser.randint(0, 40)))) for i in range(120)]
    result = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    found = {r["doc_id"]: r for r in result.collect()}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        size = len(text) // 4
        edited = text[: len(text) - size] + after[:size]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id]["n_chars"] == len(text)


@pytest.mark.parametrize("kind", ["hashed", "null"])
def test_large_and_missing_ids_lose_no_document(spark, kind):
    chooser = random.Random(12)
    ids = sorted(chooser.randrange(-(2**63), 2**63) for _ in range(400)) if kind == "hashed" else [None] * 40
    rows = [(doc_id, f"text {i:04} of some words") for i, doc_id in enumerate(ids)]
    result = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    expected = Counter()
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        size = len(text) // 4
        expected[doc_id, hashlib.sha256((text[: len(text) - size] + after[:size]).encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["edited_sha256"]) for r in result) == expected


def test_language_model_base_score_is_exact_and_filter_helps(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "MAX_COMMON_WORDS", 20)
    chooser = random.Random(5)
    texts = [" ".join(chooser.choice(["The cat", "a dog", "sat down", f"w{chooser.randrange(300)}"]) for _ in range(30)) for _ in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counted = bloom_lm.train(documents.where("doc_id < 60"))
    tokens = Counter(w for t in texts[:60] for w in [*t.lower().split(), None])
    total = sum(tokens.values())
    scored = {r["doc_id"]: r for r in bloom_lm.score_texts(documents, model, counted).collect()}
    for doc_id, text in enumerate(texts):
        words = [*text.lower().split(), None]
        row = scored[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in tokens for w in words), total)
        assert row["base_score"] == pytest.approx(sum(log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in words))
    held = range(60, 80)
    assert sum(scored[i]["score"] for i in held) > sum(scored[i]["base_score"] for i in held)


def test_language_scores_equal_a_plain_count_of_words_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "BITS_PER_LEVEL", 20_000)  # so many that chance hits don't disturb the comparison
    chooser = random.Random(6)
    texts = [" ".join(chooser.choices(["a", "B", "c", "the", "cat", f"w{i}"], [9, 5, 3, 2, 1, 1], k=i % 23)) for i in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[*text.lower().split(), None] for text in texts]
    words = Counter(word for row in tokens[:40] for word in row)
    pairs = Counter(pair for row in tokens[:40] for pair in zip([None, *row], row))
    levels = defaultdict(list)
    for count in [*words.values(), *pairs.values()]:
        levels[count.bit_length()].append(count)
    rounded = {0: 0.0} | {level: sum(counts) / len(counts) for level, counts in levels.items()}
    total = sum(words.values()) + len(words) + 1

    def chance(before, word):
        held = rounded[words[before].bit_length()]
        alone = (rounded[words[word].bit_length()] + 1) / total
        together = min(rounded[pairs[before, word].bit_length()], held)
        return 0.4 * together / held + 0.6 * alone if held else alone

    model, counted = bloom_lm.train(documents.where("doc_id < 40"))
    scores = {r["doc_id"]: r["score"] for r in bloom_lm.score_texts(documents, model, counted).collect()}
    expected = {doc_id: sum(log10(chance(*pair)) for pair in zip([None, *row], row)) for doc_id, row in enumerate(tokens)}
    assert scores == pytest.approx(expected)


def test_filter_finds_every_count_it_holds(spark):
    counts = {int(k): int(n) for k, n in zip(np.random.default_rng(1).integers(-(2**62), 2**62, 3000), range(1, 3001))}
    table = spark.createDataFrame(list(counts.items()), "key long, n long")
    held, entries, total = bloom_lm.build_filter(table, sum(counts.values()))
    assert (entries, total) == (len(counts), sum(counts.values()))
    keys = np.array(list(counts), np.int64).view(np.uint64)
    ratio = held.counts(keys) / np.array(list(counts.values()))
    assert ratio.min() >= 0.5 and np.mean((ratio > 0.5) & (ratio < 2)) > 0.95
    assert np.mean(held.counts(keys + np.uint64(1)) > 0) < 0.03


def test_filter_holds_rare_pairs_of_a_large_corpus(spark):
    keys = np.random.default_rng(4).integers(-(2**62), 2**62, 5000)
    table = spark.createDataFrame([(int(k), 1 if i else 1 << 40) for i, k in enumerate(keys)], "key long, n long")
    for slice_entries in (1 << 40, 700):
        held, entries, _ = bloom_lm.build_filter(table, slice_entries)
        assert entries == len(keys)
        assert np.all(held.counts(keys.view(np.uint64)) >= 1)
        assert np.mean(held.counts(keys.view(np.uint64) + np.uint64(1)) > 0) < 0.03
    assert len(held.slices) == 8


def test_secrets_are_learnt_from_all_documents(spark):
    # The keys are made up for this test.
    text = "concat('see entry', id, ' of the list', if(id % 40000 = 7, concat(' token=k3y', sha1(string(id))), ''))"
    documents = spark.range(80_000).selectExpr("id as doc_id", f"{text} as text")
    found = secret_scan.labelled_findings(documents, 100)
    assert found.where("label = 1").count() == 6  # in two documents, each with the whole token, its value and the digest
    assert secret_scan.train(documents).threshold <= 1


def test_long_labelled_texts_leave_room_for_the_others(spark):
    rows = [(i, f"{'grumbo' if i % 2 else 'lovely'} words {i}", i % 2) for i in range(60)]
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    documents = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    long = documents.selectExpr("doc_id", "if(doc_id < 20, concat(text, repeat(' and so on', 200000)), text) as text")
    model = toxicity.train(long, labels)
    assert model.score("grumbo words") > 0.6 > 0.4 > model.score("lovely words")
    plain = toxicity.fit([text for _, text, _ in rows], [float(toxic) for *_, toxic in rows])
    assert np.allclose(toxicity.train(documents, labels).bucket_scores, plain.bucket_scores, atol=1e-4)


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    chooser = random.Random(7)
    words = ["".join(chooser.choice("aeiourstlnm") for _ in range(5)) for _ in range(500)]
    texts = [" ".join(chooser.choice(words) for _ in range(60)) for _ in range(41)]
    texts = [*texts[:40], texts[3], texts[40] + " password=abc123abc123", None, "short"]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    folder = str(tmp_path)
    documents = spark.createDataFrame(rows, DOCUMENTS)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns, name
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(range(40)) <= set(found) and not {40, 42, 43} & set(found)
    assert "abc123" not in found[41]["text"] and found[41]["n_chars"] == len(found[41]["text"])
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(found)
