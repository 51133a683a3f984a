"""Audits of the landed admission table: per-file checks and completeness.

All audits group by the file identity (``source_key``) or by small derived
keys, so each is one partially aggregated shuffle over the admissions. Exact
row repeats are found by grouping on a digest of every column: copies of one record
are combined on each task before the shuffle, so even a record copied into a
third of the table moves as one partial row per task, and no task holds whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.functions.digests import record_digest
from leito.functions.filenames import key_month
from leito.functions.measures import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    month_index,
    parse_decimal,
    parse_long,
    trimmed,
    yyyymmdd_date,
)
from leito.schemas import ADMISSION_COLUMNS
from leito.session import shared_dir

MEASURE_COLUMNS = [("DIAS_PERM", INTEGER_PATTERN), ("MORTE", INTEGER_PATTERN), ("IDADE", INTEGER_PATTERN),
                   ("VAL_TOT", DECIMAL_PATTERN)]


def unparseable_measure_report(raw: DataFrame) -> DataFrame:
    """Per measure column: nulls, and non-null values the strict conversion would reject."""
    aggs = []
    for name, pattern in MEASURE_COLUMNS:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}_nulls"))
        aggs.append(F.count_if(c.isNotNull() & ~trimmed(c).rlike(pattern)).alias(f"{name}_failures"))
    counts = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}_nulls").cast("long").alias("nulls"),
                F.col(f"{name}_failures").cast("long").alias("failures"),
            )
            for name, _ in MEASURE_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def cost_component_mismatch(raw: DataFrame) -> DataFrame:
    """Per file: records whose three costs parse, and those where parts do not add up."""
    sh, sp, tot = (parse_decimal(c, 30, 10) for c in ("VAL_SH", "VAL_SP", "VAL_TOT"))
    checked = sh.isNotNull() & sp.isNotNull() & tot.isNotNull()
    return raw.groupBy("source_key").agg(
        F.count_if(checked).alias("checked"),
        F.count_if(checked & ((sh + sp) != tot)).alias("mismatches"),
    )


def stay_date_mismatch(raw: DataFrame) -> DataFrame:
    """Per file: records with valid dates and stay, and those whose stay disagrees with the dates."""
    start, end, days = yyyymmdd_date("DT_INTER"), yyyymmdd_date("DT_SAIDA"), parse_long("DIAS_PERM")
    checked = start.isNotNull() & end.isNotNull() & days.isNotNull()
    wrong = (days != F.datediff(end, start)) | (end < start)
    return raw.groupBy("source_key").agg(
        F.count_if(checked).alias("checked"), F.count_if(checked & wrong).alias("mismatches")
    )


def late_presented_records(raw: DataFrame) -> DataFrame:
    """Per file: records discharged in a calendar month before the file's month."""
    discharge = yyyymmdd_date("DT_SAIDA")
    file_month = month_index(F.col("year"), key_month("source_key"))
    late = month_index(F.year(discharge), F.month(discharge)) < file_month
    g = raw.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )
    return g.select("source_key", "records", "late_records", (F.col("late_records") / F.col("records")).alias("late_share"))


def _copies(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct record (all columns, nulls equal): its file, ``columns`` and number of copies."""
    return raw.groupBy("source_key", *columns, record_digest(ADMISSION_COLUMNS).alias("record")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def file_row_counts(raw: DataFrame) -> DataFrame:
    """Per file: its year and state, rows, and distinct rows."""
    return _copies(raw, "year", "state").groupBy("source_key").agg(
        F.min("year").alias("year"),
        F.min("state").alias("state"),
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
    )


def duplicate_records_report(raw: DataFrame) -> DataFrame:
    """Files holding exact repeats: rows, distinct rows and extra copies."""
    g = _copies(raw).groupBy("source_key").agg(
        F.sum("copies").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    extra = F.col("records") - F.col("distinct_records")
    return g.where(extra > 0).select("source_key", "records", "distinct_records", extra.alias("extra_copies"))


def repeated_aih_numbers(raw: DataFrame) -> DataFrame:
    """Authorization numbers carried by two or more distinct records.

    Distinct records are counted per (number, file) first and then per
    number, so the file count needs no distinct aggregate: every step is a
    plain, partially aggregated sum, and a number spread over many files or
    copied many times still moves one partial row per task.
    """
    distinct = raw.where(F.col("N_AIH").isNotNull()).select(
        "N_AIH", "source_key", "IDENT", record_digest(ADMISSION_COLUMNS).alias("record")
    ).distinct()
    per_file = distinct.groupBy("N_AIH", "source_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("IDENT") == "5").alias("continuations"),
    )
    g = per_file.groupBy(F.col("N_AIH").alias("n_aih")).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.sum("continuations").alias("continuations"),
    )
    return g.where(F.col("records") >= 2)


def landed_months(raw: DataFrame) -> DataFrame:
    """Distinct (upper-cased state, year, month) of the landed files."""
    files = raw.select("source_key", "year", "state").distinct()
    return files.select(
        F.upper("state").alias("state"), "year", key_month("source_key").alias("month")
    ).where(F.col("month").isNotNull()).distinct()


def missing_monthly_files(raw: DataFrame) -> DataFrame:
    """State-months inside the landed period that have no landed file.

    The period and the state list come from one small aggregate over the
    landed files; each state's months are generated with ``sequence`` and the
    landed months removed with an anti join, so no cross product is formed.
    The landed months (at most states x months rows) are written to the shared
    folder once, so the admission table is scanned a single time.
    """
    shared_dir(raw.sparkSession)
    months = landed_months(raw).checkpoint(eager=True)
    idx = month_index(F.col("year"), F.col("month"))
    bounds = months.agg(
        F.collect_set("state").alias("states"), F.min(idx).alias("first"), F.max(idx).alias("last")
    )
    expected = bounds.select(F.explode("states").alias("state"), "first", "last").select(
        "state", F.explode(F.sequence("first", "last")).alias("m")
    )
    expected = expected.select(
        "state",
        F.floor(F.col("m") / 12).cast("long").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
    )
    return expected.join(months, ["state", "year", "month"], "left_anti")


def state_month_completeness(raw: DataFrame) -> DataFrame:
    """Per upper-cased state: first and last landed month, months landed, and gaps between them.

    Each state is measured over its own span, so a state that began landing
    late shows no gaps before its first month. The landed months are a small
    distinct aggregate (at most states x months rows); the per-state figures
    are one more aggregate over it.
    """
    idx = month_index(F.col("year"), F.col("month"))
    g = landed_months(raw).groupBy("state").agg(
        F.min(idx).alias("first"), F.max(idx).alias("last"), F.count(F.lit(1)).alias("landed_months")
    )

    def as_text(m: str):
        return F.format_string("%04d-%02d", F.floor(F.col(m) / 12), F.col(m) % 12 + 1)

    return g.select(
        "state",
        as_text("first").alias("first_month"),
        as_text("last").alias("last_month"),
        "landed_months",
        (F.col("last") - F.col("first") + 1 - F.col("landed_months")).alias("missing_months"),
    )
