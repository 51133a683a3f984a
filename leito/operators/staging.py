"""Staging and enrichment of landed admission records.

``stage_admissions`` narrows the raw table to nine typed columns;
``enrich_admissions`` adds cost per day, the length-of-stay category and the
chapter description. Both are pure projections: no row is dropped, nothing
shuffles, and Catalyst prunes every column a downstream query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.functions.measures import cost_per_day, length_category, strict_double, strict_long
from leito.schemas import ENRICHED_COLUMNS, STAGED_COLUMNS
from leito.sources.chapters import ChapterLookup


def staged_columns() -> list:
    """The nine staged columns as expressions over the raw admission table."""
    return [
        F.col("year").cast("long").alias("year"),
        F.col("state"),
        F.col("DIAG_PRINC").alias("diag_princ"),
        strict_long("DIAS_PERM", "DIAS_PERM").alias("dias_perm"),
        strict_double("VAL_TOT", "VAL_TOT").alias("val_tot"),
        strict_long("MORTE", "MORTE").alias("morte"),
        strict_long("IDADE", "IDADE").alias("idade"),
        F.col("SEXO").alias("sexo"),
        F.col("MUNIC_RES").alias("munic_res"),
    ]


def stage_admissions(raw: DataFrame) -> DataFrame:
    """stg_sih_rd: one row per landed record, nine typed, lower-case columns.

    Measures convert strictly: surrounding spaces and leading zeros are
    accepted, any other malformed text fails the job.
    """
    return raw.select(*staged_columns())


TYPED_MEASURES = {
    "DIAS_PERM": ("dias_perm", strict_long),
    "VAL_TOT": ("val_tot", strict_double),
    "MORTE": ("morte", strict_long),
    "IDADE": ("idade", strict_long),
}


def with_typed_measures(raw: DataFrame) -> DataFrame:
    """Raw records with the four measures replaced by their typed, lower-case forms.

    For summaries that group on raw columns. Column names resolve without
    regard to case, so each raw measure gives way to its typed column.
    """
    cols = []
    for c in raw.columns:
        if c in TYPED_MEASURES:
            name, convert = TYPED_MEASURES[c]
            cols.append(convert(c, c).alias(name))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def chapter_range_join(staged: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """Attach chapter and description of the range holding each code's prefix.

    Unmatched and null codes keep null chapter and description; because the
    ranges are disjoint, the row count is unchanged.
    """
    m = lookup.match("diag_princ")
    return staged.select(
        *STAGED_COLUMNS, m.getField("chapter").alias("chapter"), m.getField("description").alias("description")
    )


def enrich_admissions(staged: DataFrame, lookup: ChapterLookup) -> DataFrame:
    """int_internacoes: staged columns plus cost_per_day, length_category, description."""
    return staged.select(
        *STAGED_COLUMNS,
        cost_per_day("val_tot", "dias_perm").alias("cost_per_day"),
        length_category("dias_perm").alias("length_category"),
        lookup.description("diag_princ").alias("description"),
    ).select(*ENRICHED_COLUMNS)


def register_views(staged: DataFrame, enriched: DataFrame) -> None:
    """Publish staging and enrichment as SQL views ``stg_sih_rd`` and ``int_internacoes``."""
    staged.createOrReplaceTempView("stg_sih_rd")
    enriched.createOrReplaceTempView("int_internacoes")
