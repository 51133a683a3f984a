"""The monthly refresh: land new files, rebuild the models, publish, then check.

``refresh_models`` is the whole pipeline as one driver function: ingestion,
staging and enrichment published as SQL views, the three marts replaced in
full, and the fourteen data-quality checks evaluated over what was published.
``refresh_touched_marts`` is the incremental variant that recomputes only the
(year, state) partitions that received new files. ``initial_load`` starts from
nothing but files, and ``dashboard_refresh_changes`` shows what a refresh changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.operators import marts as M
from leito.operators import quality as Q
from leito.operators import staging as S
from leito.plans import ingest
from leito.schemas import MART_KEYS, PARTITION_COLUMNS, QUALITY_REPORT_SCHEMA
from leito.sources import landing, tables
from leito.sources.archives import Decoder, read_gzip_csv
from leito.sources.chapters import ChapterLookup, read_chapter_csv
from leito.sources.native import read_native

OUTDATED_COLUMNS = "year long, state string"


def build_stats(landed: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """The shared mart aggregate over every landed row."""
    return M.mart_stats(S.stage_admissions(landed), lookup)


def materialize_marts(landed: DataFrame, lookup: ChapterLookup, mart_root: str) -> None:
    """Rebuild the three marts from every landed row and replace each table in full.

    The admissions are aggregated once; the aggregate (one row per group) is
    checkpointed to the shared folder and projected three ways, so the
    landed table is scanned once for all three marts.
    """
    stats = build_stats(landed, lookup).checkpoint(eager=True)
    tables.write_marts(M.combined_marts(stats), mart_root, partitions="all")


def refresh_touched_marts(
    landed: DataFrame, lookup: ChapterLookup, mart_root: str, touched: list[tuple[int, str]]
) -> None:
    """Recompute the marts of the given (year, state) partitions from all their rows.

    Only those partitions are read from the landed table and only their mart
    folders are replaced; every other partition keeps its files. A partition that has
    no rows left is emptied in every mart.
    """
    if not touched:
        return
    spark = landed.sparkSession
    stats = build_stats(tables.only_partitions(landed, touched), lookup).checkpoint(eager=True)
    tables.write_marts(M.combined_marts(stats), mart_root, partitions="touched")
    for year, state in sorted(set(touched) - set(tables.partitions_of(stats))):
        for name, schema in tables.MART_SCHEMAS.items():
            tables.empty_partition(spark, tables.mart_path(mart_root, name), year, state, schema)


def outdated_path(mart_root: str) -> str:
    """Where partitions wait whose landed rows were corrected since the marts were computed."""
    return f"{mart_root.rstrip('/')}/outdated"


def corrected_partitions(spark: SparkSession, mart_root: str) -> list[tuple[int, str]]:
    """Partitions that wait for a refresh after corrections."""
    path = outdated_path(mart_root)
    if not tables.table_exists(spark, path):
        return []
    return tables.partitions_of(spark.read.schema(OUTDATED_COLUMNS).parquet(path))


def refresh_outdated(spark: SparkSession, landed: DataFrame, lookup: ChapterLookup, mart_root: str) -> None:
    """Refresh the mart partitions with corrected rows or with another number of rows than landed.

    The list of corrected partitions is emptied last, so a run that stops before that
    leaves them to the next one.
    """
    corrected = corrected_partitions(spark, mart_root)
    outdated = outdated_partitions(landed, tables.read_mart(spark, mart_root, "mart_mortality_rate"))
    refresh_touched_marts(landed, lookup, mart_root, sorted({*corrected, *outdated}))
    if corrected:
        spark.createDataFrame([], OUTDATED_COLUMNS).write.mode("overwrite").parquet(outdated_path(mart_root))


def outdated_partitions(landed: DataFrame, mart: DataFrame) -> list[tuple[int, str]]:
    """Partitions whose landed rows aren't as many as the cases that the stored mart counts."""
    rows = landed.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("landed"))
    cases = mart.groupBy(*PARTITION_COLUMNS).agg(F.sum("count_cases").alias("counted"))
    both = rows.join(cases, PARTITION_COLUMNS, "left")
    return tables.partitions_of(both.where(~F.col("landed").eqNullSafe(F.col("counted"))))


def incremental_mart_refresh(
    spark: SparkSession,
    listing: DataFrame,
    base: DataFrame | None,
    table_root: str,
    lookup: ChapterLookup,
    mart_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Land new files, then refresh only the mart partitions that are out of date.

    These are found by comparing row counts, so files that an interrupted run
    landed without refreshing the marts are caught up with, and from the list that
    reloads of corrected files leave. Returns the combined
    marts read back; they equal a full rebuild over all landed rows.
    """
    landed_before = tables.landed_table(spark, base, table_root)
    ingest.land_pending(spark, listing, landed_before, table_root, min_year, decoder)
    landed = tables.landed_table(spark, base, table_root)
    refresh_outdated(spark, landed, lookup, mart_root)
    return tables.read_marts_combined(spark, mart_root)


def refresh_corrected_marts(
    spark: SparkSession,
    table_root: str,
    listing: DataFrame,
    work_root: str,
    lookup: ChapterLookup,
    mart_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Take over corrected files and refresh only the mart partitions that they change.

    A file counts as corrected when any value of its records differs, even if there
    are as many as before. Undecodable files are listed in ``work_root/quarantine``.
    Returns the combined marts read back; they equal a full rebuild.
    """
    ingest.reload_republished_files(
        spark, table_root, listing, work_root, min_year, decoder, outdated_root=outdated_path(mart_root)
    )
    refresh_outdated(spark, tables.scan_partitioned(spark, table_root), lookup, mart_root)
    return tables.read_marts_combined(spark, mart_root)


def published_relations(spark: SparkSession, staged: DataFrame, enriched: DataFrame, mart_root: str) -> dict:
    """The five checked relations: the two views and the three stored marts."""
    return {
        "stg_sih_rd": staged,
        "int_internacoes": enriched,
        **{name: tables.read_mart(spark, mart_root, name) for name in tables.MART_NAMES},
    }


def evaluate_checks(spark: SparkSession, relations: dict, raise_on_failure: bool = True) -> DataFrame:
    """Run the fourteen checks; raise after reporting when any fails (unless disabled).

    The report has one row per check, so it is collected and returned as a
    small in-memory table.
    """
    # Staging is a projection of enrichment, so one pass over the enriched
    # rows evaluates the checks of both views.
    merged = dict(relations)
    if "int_internacoes" in merged:
        merged["stg_sih_rd"] = merged["int_internacoes"]
    rows = Q.quality_report(merged).collect()
    order = {(c.relation, c.column, c.name): i for i, c in enumerate(Q.PROJECT_CHECKS)}
    rows = sorted(rows, key=lambda r: order.get((r.relation, r.column_name, r.check_name), len(order)))
    report = spark.createDataFrame([tuple(r) for r in rows], QUALITY_REPORT_SCHEMA)
    if raise_on_failure:
        Q.raise_on_failures(rows)
    return report


def refresh_models(
    spark: SparkSession,
    listing: DataFrame,
    base: DataFrame | None,
    table_root: str,
    lookup: ChapterLookup,
    mart_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    raise_on_failure: bool = True,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Ingest, rebuild and publish the models, then evaluate the checks.

    Order matters and follows the monthly run: pending files land first; the
    views ``stg_sih_rd`` and ``int_internacoes`` are registered over every
    landed row; the marts are replaced; only then are the checks evaluated,
    over the published views and the stored marts. A failed check raises
    after everything is published unless ``raise_on_failure`` is false.
    """
    landed_before = tables.landed_table(spark, base, table_root)
    ingest.land_pending(spark, listing, landed_before, table_root, min_year, decoder)
    landed = tables.landed_table(spark, base, table_root)
    staged = S.stage_admissions(landed)
    enriched = S.enrich_admissions(staged, lookup)
    S.register_views(staged, enriched)
    materialize_marts(landed, lookup, mart_root)
    relations = published_relations(spark, spark.table("stg_sih_rd"), spark.table("int_internacoes"), mart_root)
    return evaluate_checks(spark, relations, raise_on_failure)


def initial_load(
    spark: SparkSession,
    directory: str,
    chapter_file: str,
    table_root: str,
    mart_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_native,
) -> DataFrame:
    """Set everything up from a folder of monthly files and the chapter CSV.

    Lands every eligible file of ``directory`` in the table at ``table_root``, builds
    the marts at ``mart_root`` and returns them side by side. Run again, it lands
    only files that are new and gives the same marts if there are none.
    """
    lookup = ChapterLookup.from_dataframe(read_chapter_csv(spark, chapter_file))
    landed_before = tables.landed_table(spark, None, table_root)
    ingest.land_pending(spark, landing.list_directory(spark, directory), landed_before, table_root, min_year, decoder)
    materialize_marts(tables.landed_table(spark, None, table_root), lookup, mart_root)
    return tables.read_marts_combined(spark, mart_root)


def cached_top_charts(spark: SparkSession, mart_root: str) -> DataFrame:
    """The dashboard's lists of at most ten rows each, worked out now from the cached marts."""
    cache = tables.MartCache.open(spark, mart_root)
    marts = (cache.get(f"mart_{name}") for name in ("avg_length_of_stay", "total_cost", "mortality_rate"))
    return M.dashboard_top_charts(*marts).checkpoint(eager=True)


def dashboard_refresh_changes(
    spark: SparkSession,
    listing: DataFrame,
    base: DataFrame | None,
    table_root: str,
    lookup: ChapterLookup,
    mart_root: str,
    min_year: int = landing.DEFAULT_MIN_YEAR,
    decoder: Decoder = read_gzip_csv,
) -> DataFrame:
    """Land new files, rebuild the marts, and set the dashboard's lists before and after side by side.

    One row per chart and group on either list; rank and value are null on the side
    where the group isn't on it. Rebuilding the marts drops their cached copy, so the
    second answer comes from the new tables and one copy is left.
    """
    landed = tables.landed_table(spark, base, table_root)
    materialize_marts(landed, lookup, mart_root)
    before = cached_top_charts(spark, mart_root)
    ingest.land_pending(spark, listing, landed, table_root, min_year, decoder)
    materialize_marts(tables.landed_table(spark, base, table_root), lookup, mart_root)
    after = cached_top_charts(spark, mart_root)
    keys = ["chart", *MART_KEYS]
    both = before.select(*keys, F.col("rank").alias("prev_rank"), F.col("value").alias("prev_value")).unionByName(
        after.select(*keys, "rank", "value"), allowMissingColumns=True
    )
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("prev_rank", "prev_value", "rank", "value")])
