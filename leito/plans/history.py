"""Every version of corrected monthly files, with the time in which it was valid.

The first version of a file is what was landed of it. Each time the source republishes
the file, its new records are added to a history table, under the time of the
republication; nothing stored before is changed. A version ends when the next one of
the same file begins, so figures can be worked out again as they stood at any time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leito.functions.filenames import is_monthly_file
from leito.plans.ingest import MAX_BROADCAST_KEYS, spread_files
from leito.schemas import ADMISSION_COLUMNS, PARTITION_COLUMNS
from leito.sources import archives, landing, tables
from leito.sources.archives import Decoder, read_gzip_csv

HISTORY_SCHEMA = T.StructType([*archives.DECODE_REPORT_SCHEMA.fields, T.StructField("valid_from", T.TimestampType())])


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The stored corrections: a status row per republished file, and its records."""
    if not tables.table_exists(spark, history_root):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_root)


def record_corrections(
    spark: SparkSession, landed: DataFrame, listing: DataFrame, history_root: str, decoder: Decoder = read_gzip_csv
) -> DataFrame:
    """Add the republished files of ``listing`` to the history, each publication once.

    A file is republished when its source_key is among ``landed``; files of any year
    count. All new publications are added in one commit. Returns the quarantine: path,
    source_key and decode_error of all files in the history that don't decode.
    """
    named = landing.manifest(listing.where(is_monthly_file("file_name")))
    times = listing.select("path", F.col("modification_time").alias("valid_from"))
    known = read_history(spark, history_root).where("not is_record").select("path", "valid_from")
    new = (
        named.select("path", "source_key", *PARTITION_COLUMNS)
        .join(landing.landed_keys(landed), "source_key", "left_semi")
        .join(times, "path")
        .join(known, ["path", "valid_from"], "left_anti")
        .checkpoint(eager=True)
    )
    if not new.isEmpty():
        files = new.drop("valid_from").join(listing.select("path", "content"), "path")
        decoded = archives.decode_archives_with_report(spread_files(files), decoder)
        # One row per file, whose records share its path: broadcast, so that a large file isn't gathered.
        published = new.select("path", "valid_from")
        if published.count() <= MAX_BROADCAST_KEYS:
            published = F.broadcast(published)
        decoded.join(published, "path").select(*HISTORY_SCHEMA.names).write.mode("append").parquet(history_root)
    failed = read_history(spark, history_root).where(F.col("decode_error").isNotNull())
    return failed.select("path", "source_key", "decode_error")


def admissions_history(spark: SparkSession, landed: DataFrame, history_root: str) -> DataFrame:
    """The records of every version: the admission columns, valid_from and valid_to.

    ``valid_from`` is null for landed rows, ``valid_to`` for versions still current.
    Repeated records are kept.
    """
    stored = read_history(spark, history_root)
    starts = stored.where("not is_record and decode_error is null").select("source_key", "valid_from").distinct()
    first = starts.groupBy("source_key").agg(F.lit(None).cast("timestamp").alias("valid_from"), F.min("valid_from").alias("valid_to"))
    following = F.lead("valid_from").over(Window.partitionBy("source_key").orderBy("valid_from"))
    versions = first.union(starts.select("source_key", "valid_from", following.alias("valid_to"))).checkpoint(eager=True)
    if versions.count() <= MAX_BROADCAST_KEYS:
        versions = F.broadcast(versions)
    unversioned = F.lit(None).cast("timestamp").alias("valid_from")
    records = landed.select(*ADMISSION_COLUMNS, unversioned).union(
        stored.where("is_record").select(*ADMISSION_COLUMNS, "valid_from")
    )
    ends = versions.select(F.col("source_key").alias("key"), F.col("valid_from").alias("start"), "valid_to")
    same = (F.col("source_key") == F.col("key")) & F.col("valid_from").eqNullSafe(F.col("start"))
    return records.join(ends, same, "left").select(*ADMISSION_COLUMNS, "valid_from", "valid_to")


def admissions_as_of(history: DataFrame, time: datetime | None) -> DataFrame:
    """The admission table as it stood at ``time``; None stands for before all corrections."""
    if time is None:
        return history.where("valid_from is null").select(*ADMISSION_COLUMNS)
    at = F.lit(time)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*ADMISSION_COLUMNS)
