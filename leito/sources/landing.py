"""The landing directory: listing, manifest, eligibility and reconciliation.

A listing has one row per file: ``path, file_name, modification_time, length,
content``. It comes either from a ``binaryFile`` scan of the directory
(:func:`list_directory`) or from a stored listing table. Only the file names
decide eligibility; ``content`` is read only for files that are decoded, and
Catalyst prunes it from every manifest query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.functions.filenames import file_state, file_year, is_monthly_file, source_key

DEFAULT_MIN_YEAR = 2025

# Keep every file whatever its age (the file source skips old files by default).
MAX_FILE_AGE = "36500d"


def list_directory(spark: SparkSession, directory: str) -> DataFrame:
    """A listing of every file under ``directory`` via the ``binaryFile`` source.

    Empty files are not listed by that source; they cannot hold records.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(directory)
    return _normalize(files)


def stream_directory(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing directory as a stream of arriving files, of any age."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _normalize(reader.load(directory))


def _normalize(files: DataFrame) -> DataFrame:
    return files.select(
        "path",
        F.regexp_extract("path", r"([^/]*)\z", 1).alias("file_name"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def manifest(listing: DataFrame) -> DataFrame:
    """Every listed file with its parsed state, year and target source_key.

    Names not of the monthly form get null state, year and source_key.
    """
    return listing.select(
        "path",
        "file_name",
        file_state("file_name").alias("state"),
        file_year("file_name").alias("year"),
        source_key("file_name").alias("source_key"),
    )


def filter_file_names(listing: DataFrame) -> DataFrame:
    """Files whose whole name has the monthly form, letter case ignored."""
    return listing.where(is_monthly_file("file_name")).select("path", "file_name")


def filter_min_year(entries: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Manifest entries of the monthly form whose parsed year is at least ``min_year``."""
    return entries.where(F.col("year").isNotNull() & (F.col("year") >= F.lit(min_year)))


def eligible_files(listing: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    return filter_min_year(manifest(listing), min_year)


def count_eligible_files(listing: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """One row: files passing the name and year filters, landed or not."""
    return eligible_files(listing, min_year).agg(F.count(F.lit(1)).alias("eligible_files"))


def landed_keys(table: DataFrame, min_year: int | None = None) -> DataFrame:
    """Distinct source_key values of the landed table.

    With ``min_year`` only partitions of that year or later are read, which is
    all an ingestion with the same minimum year can match.
    """
    if min_year is not None:
        table = table.where(F.col("year") >= F.lit(min_year))
    return table.select("source_key").distinct()


def pending_files(eligible: DataFrame, landed: DataFrame) -> DataFrame:
    """Eligible entries whose source_key is not landed yet (exact, case-sensitive)."""
    return eligible.join(landed.select("source_key"), "source_key", "left_anti")


def landing_reconciliation(listing: DataFrame, landed: DataFrame, min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Classify each listed file: bad_name, too_old, landed or pending."""
    names = ("file_name", "modification_time")
    entries = listing.select(
        "path", *names, file_year("file_name").alias("year"), source_key("file_name").alias("source_key")
    )
    keys = landed_keys(landed, min_year).withColumn("_landed", F.lit(True))
    marked = entries.join(keys, "source_key", "left")
    status = (
        F.when(F.col("year").isNull(), F.lit("bad_name"))
        .when(F.col("year") < F.lit(min_year), F.lit("too_old"))
        .when(F.col("_landed"), F.lit("landed"))
        .otherwise(F.lit("pending"))
    )
    return marked.select("path", *names, status.alias("status"))
