"""The corpus operators applied to the named tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns the operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.llm import (
    bloom_lm, bpe, fingerprints, ordinal_quality, packing, quality_rules, secret_scan, signature_search, simhash, spelling,
    token_counts, toxicity, warc,
)
from leito.llm.common import id_remainder
from leito.llm.tokenizer import read_definition
from leito.session import scratch_dir
from leito.sources.catalog import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_definition() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list what reading them back finds."""
    path = scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; about a seventh of them is held out of training."""
    held_out = (id_remainder(F.col("doc_id"), 7) == 2).alias("held_out")
    documents = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    model, counted = bloom_lm.train(documents.where("not held_out"))
    return bloom_lm.score_texts(documents, model, counted)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    definition = tokenizer_definition()
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), definition)
    return bpe.decode_documents(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for junk, 1 for usable but toxic text, 2 for clean text."""
    documents = read_table(spark, data_dir, "documents")
    grade = F.col("quality") * (2 - F.col("toxic"))
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return ordinal_quality.grade_documents(documents, ordinal_quality.train(documents, ratings, top=2))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    trees = quality_rules.train(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(documents, trees)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what the patterns find, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = secret_scan.scan_secrets(documents, secret_scan.train(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_definition()))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and how alike they are."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(toxicity.training_rows(F.col("doc_id")))
    return toxicity.score_toxicity(documents, toxicity.train(documents, labels))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, from a cache of this run's own."""
    cache = scratch_dir(spark, "token-counts")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition(), cache)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return signature_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents and the word that it is probably a variant of."""
    return spelling.group_spellings(read_table(spark, data_dir, "documents"))
