"""Token counts of texts from a cache that grows with every new text.

How many tokens a text has depends on its content and on the tokenizer only, so the
count is stored under a digest of each. Texts are looked up by digest; those that
the cache doesn't hold are encoded, each different text once, and appended to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store
from leito.llm.tokenizer import load_tokenizer
from leito.sources.tables import table_exists

CACHE_COLUMNS = "content binary, n_tokens long, tokenizer string"
#: Texts with more tokens than this are marked.
TOKEN_LIMIT = 1024


def content_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def tokenizer_digest(definition: str) -> str:
    """Names the tokenizer's version: any change of its file gives another one."""
    return hashlib.sha256(definition.encode()).hexdigest()


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """What the cache at ``cache`` holds for one tokenizer: content, n_tokens.

    Runs at the same time may have appended the same text; it is returned once.
    """
    if not table_exists(spark, cache):
        return spark.createDataFrame([], "content binary, n_tokens long")
    rows = spark.read.schema(CACHE_COLUMNS).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, definition: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token count of every whole text: doc_id, n_bytes, n_tokens, over_limit.

    ``definition`` is the text of the tokenizer's JSON file, ``cache`` a folder that
    runs share; it is made if missing. A null text counts as an empty one, with no
    tokens; repeated rows each get their count; other columns are ignored.

    Only digests are compared with the cache. New texts are reduced to one copy of
    each within every task before they are shuffled, so a text that a third of all
    rows repeat isn't gathered; when they are few, only they are shuffled at all.
    """
    spark = documents.sparkSession
    tokenizer = tokenizer_digest(definition)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = content_digest(F.col("text")).alias("content")
    digests = store(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest), "digests")
    wanted = digests.select("content").distinct()
    missing = store(wanted.join(cached_counts(spark, cache, tokenizer), "content", "left_anti"), "missing")
    if not missing.isEmpty():
        # max() is any copy: all texts of a group are equal. Unlike first(), it lets Spark drop known texts beforehand.
        different = texts.groupBy(digest).agg(F.max("text").alias("text")).join(missing, "content", "left_semi")
        counted = _encoded_sizes(different, definition).withColumn("tokenizer", F.lit(tokenizer))
        counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    # Stored, so that the join with the documents can split what copies of one text fill.
    counts = store(wanted.join(cached_counts(spark, cache, tokenizer), "content"), "counts")
    return digests.join(counts, "content", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def _encoded_sizes(texts: DataFrame, definition: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def encode(columns: dict) -> dict:
        tokenizer = load_tokenizer(shared.value)
        return {"content": columns["content"], "n_tokens": [len(tokenizer.encode(text)) for text in columns["text"]]}

    return map_rows(texts.select("content", "text"), encode, "content binary, n_tokens long")
