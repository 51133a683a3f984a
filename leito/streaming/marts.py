"""Marts maintained continuously over landed records read as a stream.

The streaming aggregate keeps one state row per group, the same additive sums
as the batch marts, so the state grows with the number of groups and never
with the number of records. Every trigger writes the complete, updated group
values to a table (replaced per batch); the checkpoint holds the state and
the source offsets, so a restart resumes without counting a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leito.operators import marts as M
from leito.operators import staging as S
from leito.schemas import ADMISSION_SCHEMA, MART_KEYS
from leito.sources import tables
from leito.sources.chapters import ChapterLookup


def stream_admissions(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed admission records (Parquet) read as a stream of appended files."""
    reader = spark.readStream.schema(ADMISSION_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables.stream_source_path(spark, path))


def _replace_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(aggregated: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_mortality_mart_stream(
    records: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the mortality-mart sums per (year, state, diag_princ) up to date.

    The output table holds the raw sums; :func:`mortality_mart_from_sums`
    turns them into the mart.
    """
    staged = S.stage_admissions(records)
    sums = staged.groupBy("year", "state", "diag_princ").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("morte").alias("morte_sum"),
        F.count("morte").alias("morte_n"),
    )
    return _start(sums, output, checkpoint, available_now)


def mortality_mart_from_sums(sums: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """The mortality mart from the streamed sums, chapter attached per group."""
    return sums.select(
        "year", "state", "diag_princ", lookup.description("diag_princ").alias("description"),
        "cases", "morte_sum", "morte_n",
    ).select(
        *MART_KEYS,
        M.round_half_away(M.mortality_pct()).alias("avg_morte"),
        F.col("cases").alias("count_cases"),
    )


def start_partition_count_stream(
    records: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep running record counts per (year, state, source_key).

    Counting per file rather than per partition keeps the distinct-file count
    exact: the state has one row per landed file, a small, bounded number.
    """
    per_file = records.groupBy("year", "state", "source_key").agg(F.count(F.lit(1)).alias("records"))
    return _start(per_file, output, checkpoint, available_now)


def partition_counts_from_files(per_file: DataFrame) -> DataFrame:
    """Records and distinct files per (year, state) from the per-file counts."""
    return per_file.groupBy("year", "state").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).alias("files")
    )
