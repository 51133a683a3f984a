"""Distinct counts for any span of months from stored sketches.

Distinct counts can't be added up over months, as one authorization may be billed in
several. A sketch per state and month can be merged, so a new span costs a read of some
kilobytes a month instead of a scan of the records. Merging a sketch twice changes
nothing: new records are sketched by themselves and appended, also when some of them
were there before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leito.functions.measures import trimmed, yyyymmdd_date
from leito.operators.summaries import upper_state

#: Binary logarithm of a sketch's registers: 16,384 of them err by about 0.8 %.
REGISTERS_LOG2 = 14


def monthly_sketches(records: DataFrame, column: str = "N_AIH") -> DataFrame:
    """One sketch of the distinct values of ``column`` per state and month of discharge.

    Records without a discharge date, and null or blank values, are left out.
    """
    value = F.when(trimmed(column) != "", trimmed(column)).alias("value")
    months = records.select(upper_state(), F.trunc(yyyymmdd_date("DT_SAIDA"), "month").alias("month"), value)
    return (
        months.dropna(subset=["month", "value"])
        .groupBy("state", "month")
        .agg(F.hll_sketch_agg("value", REGISTERS_LOG2).alias("sketch"))
    )


def add_sketches(records: DataFrame, root: str, column: str = "N_AIH") -> None:
    """Append the sketches of ``records`` to the stored ones; nothing earlier is read or rewritten."""
    monthly_sketches(records, column).write.mode("append").parquet(root)


def distinct_between(spark: SparkSession, root: str, first: date, last: date) -> DataFrame:
    """Estimated distinct values per state over the months from ``first`` to ``last``, both included."""
    stored = spark.read.parquet(root).where(F.col("month").between(first.replace(day=1), last))
    return stored.groupBy("state").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_distinct"))


def trailing_distinct(spark: SparkSession, root: str, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Estimated distinct values per state over the last 1, 3 and 12 months, for every month.

    A span has a row if any of its months has records and it ends no later than the
    newest month of all states.
    """
    stored = spark.read.parquet(root)
    merged = stored.groupBy("state", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    ends = F.array(*[F.struct(F.lit(span).alias("months"), F.lit(ahead).alias("ahead")) for span in spans for ahead in range(span)])
    parts = merged.select("state", "month", "sketch", F.explode(ends).alias("end")).select(
        "state", "end.months", F.add_months("month", F.col("end.ahead")).alias("last_month"), "sketch"
    )
    newest = stored.select(F.max("month")).scalar()
    return (
        parts.where(F.col("last_month") <= newest)
        .groupBy("state", "months", "last_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_distinct"))
        .select("state", F.date_format("last_month", "yyyyMM").alias("last_month"), "months", "est_distinct")
    )
