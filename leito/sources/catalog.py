"""Named tables in a data folder, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leito.schemas import ADMISSION_SCHEMA, CHAPTER_SCHEMA, LISTING_SCHEMA

ADMISSIONS = "admission_records"
LANDING = "landing_files"
NATIVE = "native_archives"
CHAPTERS = "cid10_chapters"

_SCHEMAS = {ADMISSIONS: ADMISSION_SCHEMA, CHAPTERS: CHAPTER_SCHEMA, LANDING: LISTING_SCHEMA, NATIVE: LISTING_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; known tables are read with their declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed admission records: source_key, year, state and 25 raw columns."""
    return read_table(spark, data_dir, ADMISSIONS)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored landing-directory listing with file contents."""
    return read_table(spark, data_dir, LANDING)


def native_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing of files in the source's native format, with their contents."""
    return read_table(spark, data_dir, NATIVE)


def chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diagnosis-chapter range table."""
    return read_table(spark, data_dir, CHAPTERS)
