"""The stay, cost and mortality marts and the dashboard rankings over them.

All three marts share one grain (year, state, diagnosis code, chapter) and are
projections of a single aggregate, ``mart_stats``. The aggregate groups by
(year, state, diag_princ) and attaches the chapter description afterwards:
the description is a function of the code, so the result is the same as
grouping by all four keys, while the lookup runs once per group instead of
once per admission. Partial aggregation before the shuffle absorbs hot
diagnosis codes, so a code holding a third of all rows costs one partial row
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leito.functions.measures import from_cents, round_half_away, to_cents
from leito.schemas import MART_KEYS
from leito.sources.chapters import ChapterLookup

DEFAULT_MIN_CASES = 100
DEFAULT_TOP_K = 10

MART_STAT_COLUMNS = [
    "cases", "days_sum", "days_n", "cost_cents", "cost_n", "morte_sum", "morte_n",
]


def measure_aggregates(cost_scale: int = 2) -> list[Column]:
    """Additive per-group sums from which every mart and summary measure derives."""
    return [
        F.count(F.lit(1)).alias("cases"),
        F.sum("dias_perm").alias("days_sum"),
        F.count("dias_perm").alias("days_n"),
        F.sum(to_cents("val_tot", cost_scale)).alias("cost_cents"),
        F.count("val_tot").alias("cost_n"),
        F.sum("morte").alias("morte_sum"),
        F.count("morte").alias("morte_n"),
        F.count_if(F.col("morte") == 1).alias("deaths"),
    ]


def mean_of(total: str, n: str) -> Column:
    """Mean from a sum and a count, in double arithmetic; null when the count is 0."""
    return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))


def avg_days() -> Column:
    return mean_of("days_sum", "days_n")


def total_cost(cost_scale: int = 2) -> Column:
    return from_cents("cost_cents", cost_scale)


def mortality_pct() -> Column:
    """100 times the mean of non-null death flags, unrounded."""
    return mean_of("morte_sum", "morte_n") * F.lit(100.0)


def mart_stats(staged: DataFrame, lookup: ChapterLookup, cost_scale: int = 2) -> DataFrame:
    """One row per (year, state, diag_princ, description) with the additive sums."""
    grouped = staged.groupBy("year", "state", "diag_princ").agg(*measure_aggregates(cost_scale))
    return grouped.select(
        "year", "state", "diag_princ", lookup.description("diag_princ").alias("description"),
        *MART_STAT_COLUMNS, "deaths",
    )


def mart_avg_length_of_stay(stats: DataFrame) -> DataFrame:
    """Unrounded mean stay per group; null when every stay is null."""
    return stats.select(*MART_KEYS, avg_days().alias("avg_days"))


def mart_total_cost(stats: DataFrame, cost_scale: int = 2) -> DataFrame:
    """Exact total cost per group as a double; null when every cost is null."""
    return stats.select(*MART_KEYS, total_cost(cost_scale).alias("sum_totalval"))


def mart_mortality_rate(stats: DataFrame) -> DataFrame:
    """Death percentage rounded to cents (halves away from zero) and case count."""
    return stats.select(
        *MART_KEYS,
        round_half_away(mortality_pct()).alias("avg_morte"),
        F.col("cases").alias("count_cases"),
    )


def combined_marts(stats: DataFrame, cost_scale: int = 2) -> DataFrame:
    """The three marts side by side, one row per group."""
    return stats.select(
        *MART_KEYS,
        avg_days().alias("avg_days"),
        total_cost(cost_scale).alias("sum_totalval"),
        round_half_away(mortality_pct()).alias("avg_morte"),
        F.col("cases").alias("count_cases"),
    )


def filter_min_cases(mortality: DataFrame, min_cases: int = DEFAULT_MIN_CASES) -> DataFrame:
    """Mortality mart groups with at least ``min_cases`` cases."""
    return mortality.where(F.col("count_cases") >= F.lit(min_cases))


def ranking_order(metric: str, ties: Sequence[str] = MART_KEYS) -> list[Column]:
    """Metric descending with NaN treated as null, then ties ascending, nulls last."""
    m = F.col(metric)
    key = F.when(~F.isnan(m), m)
    return [key.desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]]


def top_k(
    df: DataFrame,
    metric: str,
    k: int = DEFAULT_TOP_K,
    ties: Sequence[str] = MART_KEYS,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest metric, numbered 1..k in ranking order.

    Planned as a per-task top-k followed by a merge of at most ``k`` rows per
    task (``TakeOrderedAndProject``); nothing else reaches a single task.
    """
    order = ranking_order(metric, ties)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_length_of_stay(avg_los: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_k(avg_los, "avg_days", k).select("rank", *MART_KEYS, "avg_days")


def top_total_cost(total: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_k(total, "sum_totalval", k).select("rank", *MART_KEYS, "sum_totalval")


def top_mortality_rate(mortality: DataFrame, min_cases: int = DEFAULT_MIN_CASES, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Threshold first, then the ``k`` highest already-rounded rates."""
    return top_k(filter_min_cases(mortality, min_cases), "avg_morte", k).select(
        "rank", *MART_KEYS, "avg_morte", "count_cases"
    )


def dashboard_top_charts(
    avg_los: DataFrame,
    total: DataFrame,
    mortality: DataFrame,
    min_cases: int = DEFAULT_MIN_CASES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """The dashboard's three ranked lists in one long table."""
    no_count = F.lit(None).cast("long").alias("count_cases")
    charts = [
        top_length_of_stay(avg_los, k).select(
            F.lit("avg_length_of_stay").alias("chart"), "rank", *MART_KEYS,
            F.col("avg_days").alias("value"), no_count,
        ),
        top_total_cost(total, k).select(
            F.lit("total_cost").alias("chart"), "rank", *MART_KEYS,
            F.col("sum_totalval").alias("value"), no_count,
        ),
        top_mortality_rate(mortality, min_cases, k).select(
            F.lit("mortality_rate").alias("chart"), "rank", *MART_KEYS,
            F.col("avg_morte").alias("value"), "count_cases",
        ),
    ]
    out = charts[0]
    for c in charts[1:]:
        out = out.unionByName(c)
    return out


def mortality_yoy_change(mortality: DataFrame) -> DataFrame:
    """Change of the rounded rate against the same state, code and chapter a year earlier.

    A window over (state, diag_princ, description) ordered by year replaces a
    self-join: one shuffle, and each window partition holds one row per year.
    """
    w = Window.partitionBy("state", "diag_princ", "description").orderBy("year")
    prev = mortality.select(
        *MART_KEYS, "avg_morte", "count_cases",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("avg_morte").over(w).alias("prev_avg_morte"),
        F.lag("count_cases").over(w).alias("prev_count_cases"),
    )
    return prev.where(F.col("prev_year") == F.col("year") - 1).select(
        *MART_KEYS,
        "avg_morte",
        "prev_avg_morte",
        (F.col("avg_morte") - F.col("prev_avg_morte")).alias("change"),
        "count_cases",
        "prev_count_cases",
    )
