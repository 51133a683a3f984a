"""Data-quality checks over staging, enrichment and the marts.

A check is a predicate that marks violating rows; it passes when no row
violates it. ``quality_report`` evaluates any number of checks on a relation
in a single aggregation (``count_if`` per check), so the fourteen project
checks cost one pass per distinct input rather than one query each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leito.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, STAGED_COLUMNS


@dataclass(frozen=True)
class Check:
    """One named check of one column of one relation."""

    relation: str
    column: str
    name: str
    values: tuple = ()

    def violation(self) -> Column:
        """True for a violating row; null never counts as a violation except for not_null."""
        c = F.col(self.column)
        if self.name == "not_null":
            return c.isNull()
        if self.name == "accepted_values":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.name == "positive_values":
            return c < 0
        if self.name == "strictly_positive":
            return c <= 0
        raise ValueError(f"unknown check {self.name}")


# The project's fourteen checks, in report order.
PROJECT_CHECKS = [
    Check("stg_sih_rd", "diag_princ", "not_null"),
    Check("stg_sih_rd", "morte", "not_null"),
    Check("stg_sih_rd", "morte", "accepted_values", (0, 1)),
    Check("int_internacoes", "description", "not_null"),
    Check("int_internacoes", "length_category", "accepted_values", ("short", "medium", "long")),
    Check("int_internacoes", "cost_per_day", "positive_values"),
    Check("mart_avg_length_of_stay", "diag_princ", "not_null"),
    Check("mart_avg_length_of_stay", "description", "not_null"),
    Check("mart_mortality_rate", "diag_princ", "not_null"),
    Check("mart_mortality_rate", "description", "not_null"),
    Check("mart_mortality_rate", "count_cases", "strictly_positive"),
    Check("mart_total_cost", "diag_princ", "not_null"),
    Check("mart_total_cost", "description", "not_null"),
    Check("mart_total_cost", "sum_totalval", "positive_values"),
]


def failure_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows (relation, column_name, check_name, failures, passed) for checks on one input."""
    counts = df.agg(*[F.count_if(c.violation()).alias(f"failures_{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.relation).alias("relation"),
                F.lit(c.column).alias("column_name"),
                F.lit(c.name).alias("check_name"),
                F.col(f"failures_{i}").cast("long").alias("failures"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("failures") == 0)


def quality_report(relations: Mapping[str, DataFrame], checks: Sequence[Check] = PROJECT_CHECKS) -> DataFrame:
    """Evaluate ``checks`` over the named relations; one row per check.

    Relations given as the same DataFrame object are evaluated together in one
    aggregation. Enrichment keeps every staged row and column unchanged, so
    passing the enriched DataFrame for ``stg_sih_rd`` checks staging in the
    same pass over the admissions.
    """
    groups: list[tuple[DataFrame, list[Check]]] = []
    for check in checks:
        df = relations[check.relation]
        for existing, members in groups:
            if existing is df:
                members.append(check)
                break
        else:
            groups.append((df, [check]))
    parts = [failure_counts(df, members) for df, members in groups]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityCheckFailed(RuntimeError):
    """Raised by a refresh when at least one check fails and raising is on."""


def raise_on_failures(report_rows: Sequence) -> None:
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['relation']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data-quality checks failed: {names}")


def check_not_null(staged: DataFrame, columns: Sequence[str] = ("diag_princ", "morte")) -> DataFrame:
    """One row per (row, null column): ``column_name`` then the staged columns.

    Single pass: each row carries the names of its null columns and is
    exploded once per name, so a row null in two columns appears twice.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    failing = F.filter(names, lambda x: x.isNotNull())
    return staged.select(F.explode(failing).alias("column_name"), *STAGED_COLUMNS)


def check_accepted_values(df: DataFrame, column: str = "morte", values: Sequence = (0, 1)) -> DataFrame:
    """Each distinct non-null value outside ``values`` with its row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def check_non_negative(df: DataFrame, column: str = "cost_per_day") -> DataFrame:
    """Rows whose value is below zero; zero and null pass."""
    return df.where(F.col(column) < 0)


def check_strictly_positive(df: DataFrame, column: str = "dias_perm") -> DataFrame:
    """Rows whose value is zero or negative; null passes."""
    return df.where(F.col(column) <= 0)


def row_checks() -> list[tuple[str, Column]]:
    """Row-level checks applied before publishing enriched rows, in reason order."""
    return [
        ("diag_princ_null", F.col("diag_princ").isNull()),
        ("morte_null", F.col("morte").isNull()),
        ("morte_not_accepted", F.col("morte").isNotNull() & ~F.col("morte").isin(0, 1)),
        ("description_null", F.col("description").isNull()),
        ("cost_per_day_negative", F.col("cost_per_day") < 0),
    ]


def with_reasons(enriched: DataFrame) -> DataFrame:
    """Enriched rows plus ``reasons``: the names of the row checks each fails."""
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in row_checks()])
    return enriched.select(*ENRICHED_COLUMNS, F.filter(names, lambda x: x.isNotNull()).alias("reasons"))


def split_quarantine(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(publishable rows, quarantined rows with reasons); every row lands in exactly one."""
    tagged = with_reasons(enriched)
    bad = F.size("reasons") > 0
    return tagged.where(~bad).select(*ENRICHED_COLUMNS), tagged.where(bad)


# Folders of the split table: rows passed on and rows held back.
PASSED = "passed"
QUARANTINED = "quarantined"

SPLIT_SCHEMA = T.StructType(
    [*ENRICHED_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("status", T.StringType())]
)


def write_quarantine_split(enriched: DataFrame, root: str) -> None:
    """Write publishable rows and the quarantine (with reasons) as two tables.

    One job evaluates the checks once per row and writes every row under
    ``root/status=passed`` or ``root/status=quarantined``, so the admissions
    are read a single time and a row can only land in one of the two tables.
    Read them with :func:`read_passed` and :func:`read_quarantine`.
    """
    tagged = with_reasons(enriched)
    bad = F.size("reasons") > 0
    tagged.select(
        *ENRICHED_COLUMNS,
        F.when(bad, F.col("reasons")).alias("reasons"),
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(PASSED)).alias("status"),
    ).write.mode("overwrite").partitionBy("status").parquet(root)


def _split_part(spark: SparkSession, root: str, status: str) -> DataFrame:
    return spark.read.schema(SPLIT_SCHEMA).parquet(root).where(F.col("status") == F.lit(status))


def read_passed(spark: SparkSession, root: str) -> DataFrame:
    """The publishable rows of a split table (only that folder is read)."""
    return _split_part(spark, root, PASSED).select(*ENRICHED_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows of a split table with their reasons."""
    return _split_part(spark, root, QUARANTINED).select(*ENRICHED_COLUMNS, "reasons")
