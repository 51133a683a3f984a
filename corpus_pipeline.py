"""Prepare a document table for training: filter, deduplicate, mask secrets, pack.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and is written to the shared folder before the next one
reads it. All but the last return the columns of ``docs``. Models are trained on
the labelled documents of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leito.llm import packing, quality_rules, secret_scan, simhash, toxicity
from leito.llm.common import store
from leito.llm.queries import tokenizer_definition
from leito.sources.catalog import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed checks or that the boosted trees reject."""
    trees = quality_rules.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return quality_rules.drop_low_quality(docs, trees)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document is dropped."""
    return secret_scan.redact_secrets(docs, secret_scan.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document's pieces their place in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_definition()))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is the packed sequences' table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
