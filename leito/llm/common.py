"""Helpers shared by the corpus operators: batches, stored tables, samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leito.session import scratch_dir


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows no longer depends on the tasks that made the rows, so a lost
    executor costs no recomputation and a retried task sees the same rows.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame, function: Callable[[dict], dict], schema: str, rows_at_once: int = 500, text_at_once: int | None = None
) -> DataFrame:
    """Apply a function of column lists to ``df``, a limited number of rows at a time.

    ``function`` gets ``{column: list}`` and returns ``{column: list or array}``
    for the columns of ``schema`` (DDL); the number of rows may change. With
    ``text_at_once`` the rows are counted by the bytes of their ``text`` instead.
    """
    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            starts = range(0, batch.num_rows, rows_at_once)
            if text_at_once:
                sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
                starts = np.unique(np.cumsum(sizes) // text_at_once, return_index=True)[1].tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                made = function(batch.slice(start, end - start).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(batches, target)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents: doc_id, text, label.

    ``labels`` has doc_id and label. The rows taken are those with the smallest
    hash of the id, so the choice is the same in every run and independent of
    how the tables are stored. Rows without an id, a label or a text are left out.
    """
    order = (F.xxhash64("doc_id"), F.col("doc_id"), F.col("label"))
    chosen = (
        labels.select("doc_id", F.col("label").cast("double").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .orderBy(*order)
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
