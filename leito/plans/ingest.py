"""Landing monthly archives into the partitioned admission table.

One landing run is a single Spark job: list the landing directory, keep the
eligible monthly names, anti-join them against the source keys already landed,
decode only the pending files on the executors and append the records under
their ``year=/state=`` folders. The file is the unit of work: it is decoded by
one task and written by the same task, so it lands wholly or not at all, and
a rerun finds its key and skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.functions.filenames import source_key
from leito.schemas import ADMISSION_COLUMNS, ADMISSION_SCHEMA, PARTITION_COLUMNS, RAW_COLUMNS
from leito.session import scratch_dir
from leito.sources import archives, landing, tables
from leito.sources.archives import Decoder, read_gzip_csv

def spread_files(files: DataFrame) -> DataFrame:
    """Spread file rows over tasks by path so that files decode in parallel.

    A stored listing may keep all rows in a few row groups; hashing by path
    gives each task a share of the files (adaptive execution merges the
    partitions again when the files are few and small).
    """
    return files.repartition(F.col("path"))


def pending_names(listing: DataFrame, landed: DataFrame, min_year: int) -> DataFrame:
    """Eligible, not yet landed files, found from names alone: path, source_key, year and state."""
    eligible = landing.eligible_files(listing, min_year)
    pending = landing.pending_files(eligible, landing.landed_keys(landed, min_year))
    return pending.select("path", "source_key", "year", "state")


def with_content(names: DataFrame, listing: DataFrame) -> DataFrame:
    """The named files with their contents; no other file's content is read into the decoder."""
    return listing.select("path", "content").join(names, "path")


def convert_archives(
    listing: DataFrame,
    landed: DataFrame,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Records of every pending file, tagged with its source_key, year and state.

    Lazy: a file that does not decode fails the action that consumes it.
    """
    pending = with_content(pending_names(listing, landed, min_year), listing)
    return archives.decode_archives(spread_files(pending), decoder)


def land_pending(
    spark: SparkSession,
    listing: DataFrame,
    landed: DataFrame,
    target_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Append the records of every pending file to the table at ``target_root``.

    ``landed`` holds every row already landed (including ``target_root``'s own
    rows); a file whose source_key occurs there is skipped, so a rerun adds
    nothing. Returns the files landed by this run (path, source_key, year and
    state), a table stored before anything lands. A file that does not decode
    fails the run before anything is committed.
    """
    names = pending_names(listing, landed, min_year)
    path = scratch_dir(spark, "pending")
    names.write.parquet(path)
    names = spark.read.schema(names.schema).parquet(path)
    if not names.isEmpty():
        records = archives.decode_archives(spread_files(with_content(names, listing)), decoder)
        tables.write_partitioned(records, target_root)
    return names


# Most file keys shipped to every task by a broadcast join; a longer key list is
# joined with a shuffle instead.
MAX_BROADCAST_KEYS = 100_000


def rows_for_keys(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """Rows of the table at ``root`` that came from the files in ``names``.

    Only the years and states of those files are read.
    """
    touched = tables.partitions_of(names)
    if not touched or not tables.table_exists(spark, root):
        return spark.createDataFrame([], ADMISSION_SCHEMA)
    wanted = names.select("source_key").distinct()
    if wanted.count() <= MAX_BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    rows = tables.only_partitions(tables.scan_partitioned(spark, root), touched)
    return rows.join(wanted, "source_key", "left_semi")


def incremental_ingest(
    spark: SparkSession,
    listing: DataFrame,
    base: DataFrame | None,
    target_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Land every new eligible file once and return the rows this run added.

    The admission table is ``base`` (rows landed elsewhere, may be None) plus
    the partitioned table at ``target_root``, which receives the new files.
    """
    landed = tables.landed_table(spark, base, target_root)
    names = land_pending(spark, listing, landed, target_root, min_year, decoder)
    return rows_for_keys(spark, target_root, names).select(*ADMISSION_COLUMNS)


def validate_archives(listing: DataFrame, landed: DataFrame, decoder: Decoder = read_gzip_csv) -> DataFrame:
    """Monthly-form files (any year) whose content does not decode.

    Columns: path, file_name, length and ``landed`` (its source_key is in the
    landed table). Every file is decoded in full on the executors; only the
    corrupt ones are returned.
    """
    named = listing.where(landing.is_monthly_file("file_name"))
    status = archives.archive_status(spread_files(named.select("path", "content")), decoder)
    corrupt = status.where(F.col("decode_error").isNotNull()).select("path")
    entries = named.select("path", "file_name", "length", source_key("file_name").alias("source_key"))
    keys = landed.select("source_key").distinct().withColumn("landed", F.lit(True))
    out = entries.join(corrupt, "path", "left_semi").join(keys, "source_key", "left")
    return out.select("path", "file_name", "length", F.coalesce("landed", F.lit(False)).alias("landed"))


def republished_decodes(
    listing: DataFrame,
    landed: DataFrame,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Decode report (status row per file plus its records) of republished files.

    Republished files are eligible files whose source_key is already landed.
    """
    eligible = landing.eligible_files(listing, min_year).select("path", "source_key", "year", "state")
    republished = eligible.join(landing.landed_keys(landed, min_year), "source_key", "left_semi")
    return archives.decode_archives_with_report(spread_files(with_content(republished, listing)), decoder)


def content_marks(rows: DataFrame, prefix: str) -> DataFrame:
    """For each file, its number of records and two sums of their hashes.

    They are equal for files with the same records in any order. Rows are summed up
    in every task first, so a file's records are never gathered.
    """
    values = [F.col(c) for c in RAW_COLUMNS]
    hashes = (F.xxhash64(*values), F.xxhash64(F.lit("again"), *values))
    return rows.groupBy("source_key").agg(
        F.count(F.lit(1)).alias(f"{prefix}_records"),
        *(F.sum(h.cast("decimal(20,0)")).alias(f"{prefix}_hash_{i}") for i, h in enumerate(hashes)),
    )


def corrected_files(decoded: DataFrame, table: DataFrame) -> DataFrame:
    """Files of a decode report whose records differ from those that ``table`` has of them.

    Gives source_key, year and state. Files that didn't decode are left out.
    """
    good = decoded.where(~F.col("is_record") & F.col("decode_error").isNull()).select("source_key", *PARTITION_COLUMNS).distinct()
    new = content_marks(archives.records_only(decoded), "new")
    old = content_marks(tables.only_partitions(table, tables.partitions_of(good)), "old")
    both = good.join(new, "source_key", "left").join(old, "source_key", "left")
    same = [F.col(c).eqNullSafe(F.col(c.replace("new", "old", 1))) for c in new.columns[1:]]
    return both.where(~(same[0] & same[1] & same[2])).select("source_key", *PARTITION_COLUMNS)


def reload_republished_files(
    spark: SparkSession,
    table_root: str,
    listing: DataFrame,
    work_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
    outdated_root: str | None = None,
) -> DataFrame:
    """Replace the rows of every republished, decodable file with its current content.

    Steps: decode the republished files once into ``work_root/decoded``
    (status rows and records), list the undecodable ones in
    ``work_root/quarantine`` and those whose records have changed in
    ``work_root/corrected``, build the new contents of only the (year, state)
    partitions with changed files in ``work_root/staged`` and swap them in with a
    dynamic partition overwrite. A partition is replaced in one commit, so a
    file's old and new rows never coexist, and other partitions' files are
    not rewritten. Rows of undecodable files stay as they are. Returns the
    quarantine report (path, source_key, decode_error).

    With ``outdated_root``, the partitions about to change are first added to the
    table there, for those who keep figures worked out from them.
    """
    table = tables.scan_partitioned(spark, table_root)
    report = republished_decodes(listing, table, min_year, decoder)
    report.write.mode("overwrite").parquet(f"{work_root}/decoded")
    decoded = spark.read.schema(report.schema).parquet(f"{work_root}/decoded")
    failed = decoded.where(F.col("decode_error").isNotNull()).select("path", "source_key", "decode_error")
    failed.write.mode("overwrite").parquet(f"{work_root}/quarantine")
    corrected_files(decoded, table).write.mode("overwrite").parquet(f"{work_root}/corrected")
    corrected = spark.read.schema("source_key string, year long, state string").parquet(f"{work_root}/corrected")

    touched = tables.partitions_of(corrected)
    if touched:
        if outdated_root:
            corrected.select(*PARTITION_COLUMNS).distinct().write.mode("append").parquet(outdated_root)
        # Corrected file keys are one row per file; broadcasting them keeps the
        # table's rows from shuffling by file, where one large file would meet in
        # a single task.
        old = tables.only_partitions(table, touched)
        keys = corrected.select("source_key")
        if keys.count() <= MAX_BROADCAST_KEYS:
            keys = F.broadcast(keys)
        new_rows = archives.records_only(decoded).join(keys, "source_key", "left_semi")
        kept = old.join(keys, "source_key", "left_anti")
        staged = kept.select(*ADMISSION_COLUMNS).unionByName(new_rows.select(*ADMISSION_COLUMNS))
        staged.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(f"{work_root}/staged")
        fresh = tables.scan_partitioned(spark, f"{work_root}/staged")
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(table_root)
        )
        for year, state in sorted(set(touched) - set(tables.partitions_of(fresh))):
            tables.empty_partition(spark, table_root, year, state)
    return spark.read.schema(failed.schema).parquet(f"{work_root}/quarantine")
