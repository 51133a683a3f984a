"""Landing as a restartable Structured Streaming job.

Each micro-batch of arriving files is landed exactly like a batch run: the
batch's eligible names are anti-joined against the admission table as it
stands and only pending files are decoded and appended. The stream checkpoint
records which listed files were handed out; the anti join makes a replayed
batch, a restart, or a batch run in between land nothing twice.

Files are taken whatever their age: the file source's ``maxFileAge`` is set
far beyond any real archive, since a monthly file may be published late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leito.plans import ingest
from leito.schemas import LISTING_SCHEMA
from leito.sources import landing, tables
from leito.sources.archives import Decoder, read_gzip_csv


def land_batch(
    batch: DataFrame,
    base: DataFrame | None,
    target_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Land the pending files of one micro-batch against the current table."""
    spark = batch.sparkSession
    landed = tables.landed_table(spark, base, target_root)
    return ingest.land_pending(spark, batch, landed, target_root, min_year, decoder)


def start_landing_stream(
    listing_stream: DataFrame,
    base: DataFrame | None,
    target_root: str,
    checkpoint: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing a stream of listed files (``path, file_name, ..., content``).

    ``available_now`` processes every file present and stops, which is how a
    scheduled run uses it; otherwise the query keeps watching for new files.
    """
    writer = (
        listing_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: land_batch(batch, base, target_root, min_year, decoder))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_stored_listing(spark: SparkSession, listing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored listing table (Parquet files of listing rows) read as a stream."""
    reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFileAge", landing.MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables.stream_source_path(spark, listing_root))
