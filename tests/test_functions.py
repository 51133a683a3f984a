"""Column functions and the enrichment/mart path on small, made-up admissions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leito.functions.measures import strict_double, strict_long
from leito.functions.ranges import KeyRange, RangeTableError, check_disjoint
from leito.operators import marts as M
from leito.operators import quality as Q
from leito.operators import staging as S
from leito.schemas import CHAPTER_SCHEMA, MART_KEYS
from leito.sources import tables
from leito.sources.chapters import ChapterLookup
from tests.conftest import as_bag
from tests.helpers import landed_rows, record

# A made-up chapter table: five inclusive prefix ranges, with gaps between them.
CHAPTERS = [
    ("I", "A00", "B99", "Infectious"),
    ("II", "C00", "D48", "Neoplasms"),
    ("IX", "I00", "I99", "Circulatory"),
    ("X", "J00", "J99", "Respiratory"),
    ("XV", "O00", "O99", "Pregnancy"),
]


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_strict_integer_accepts_spaces_and_leading_zeros(spark):
    got = [r[0] for r in one_column(spark, [" 5 ", "007", None, "-3"]).select(strict_long("v", "v")).collect()]
    assert got == [5, 7, None, -3]


@pytest.mark.parametrize("text", ["", "  ", "5.0", "1e3", "5a"])
def test_strict_integer_fails_on_other_text(spark, text):
    with pytest.raises(PySparkException):
        one_column(spark, [text]).select(strict_long("v", "v")).collect()


def test_strict_decimal_accepts_plain_numbers(spark):
    got = [r[0] for r in one_column(spark, ["  12.50", "0012", ".5", None]).select(strict_double("v", "v")).collect()]
    assert got == [12.5, 12.0, 0.5, None]


@pytest.mark.parametrize("text", ["", "1,5", "NaN", "1e3"])
def test_strict_decimal_fails_on_other_text(spark, text):
    with pytest.raises(PySparkException):
        one_column(spark, [text]).select(strict_double("v", "v")).collect()


def test_overlapping_or_inverted_ranges_are_refused():
    with pytest.raises(RangeTableError):
        check_disjoint([KeyRange("A00", "B99", ("I",)), KeyRange("B50", "C10", ("II",))])
    with pytest.raises(RangeTableError):
        check_disjoint([KeyRange("C00", "B00", ("I",))])


@pytest.mark.parametrize(
    "code, chapter",
    [
        ("B", "I"), ("A1", "I"), ("AZZ", "I"), ("B99", "I"), ("J1X", "X"), ("D489", "II"), ("D490", None),
        ("", None), ("A", None), ("A0", None), ("j18", None), (" J1", None), ("000", None), (None, None),
    ],
)
def test_chapter_of_prefix_compares_binary_strings(spark, code, chapter):
    lookup = ChapterLookup(CHAPTERS)
    got = spark.createDataFrame([(code,)], "c string").select(lookup.chapter("c")).collect()[0][0]
    assert got == chapter


# Made-up edge-case admissions: (year, state, DIAG_PRINC, DIAS_PERM, VAL_TOT, MORTE) and the
# expected (cost_per_day, length_category, description).
EDGE_ROWS = [
    ((2025, "SP", "J189", "0", "100.00", "0"), (None, "short", "Respiratory")),
    ((2025, "SP", "J189", "2", "250.50", "1"), (125.25, "short", "Respiratory")),
    ((2025, "SP", "J189", "3", "100.00", "0"), (33.33, "medium", "Respiratory")),
    ((2025, "SP", "I64", "10", "1000.00", "1"), (100.0, "medium", "Circulatory")),
    ((2025, "SP", "I64", "11", "0.00", "1"), (0.0, "long", "Circulatory")),
    ((2025, "RJ", "J189", "8", "1.00", "0"), (0.13, "medium", "Respiratory")),
    ((2026, "SP", "J189", "2", "2.01", "0"), (1.0, "short", "Respiratory")),
    ((2025, "SP", "D489", None, "50.00", "0"), (None, "long", "Neoplasms")),
    ((2025, "SP", "D490", "1", "-5.00", "0"), (-5.0, "short", None)),
    ((2025, "SP", None, "4", "40.00", "2"), (10.0, "medium", None)),
    ((2025, "SP", "O800", "2", None, None), (None, "short", "Pregnancy")),
    ((2025, "SP", "O800", " 4 ", None, "1"), (None, "medium", "Pregnancy")),
]


def edge_table(spark):
    rows = []
    for (year, state, code, days, cost, died), _ in EDGE_ROWS:
        rec = record(DIAG_PRINC=code, DIAS_PERM=days, VAL_TOT=cost, MORTE=died, IDADE="40")
        rows.append((f"year={year}/state={state}/RD{state}2501.parquet", year, state, rec))
    return landed_rows(spark, rows)


def test_enrichment_of_edge_cases(spark):
    lookup = ChapterLookup(CHAPTERS)
    enriched = S.enrich_admissions(S.stage_admissions(edge_table(spark)), lookup)
    got = [(r.cost_per_day, r.length_category, r.description) for r in enriched.collect()]
    assert got == [want for _, want in EDGE_ROWS]


def test_marts_of_edge_cases(spark):
    lookup = ChapterLookup(CHAPTERS)
    combined = M.combined_marts(M.mart_stats(S.stage_admissions(edge_table(spark)), lookup))
    got = {(r.year, r.state, r.diag_princ): (r.avg_days, r.sum_totalval, r.avg_morte, r.count_cases)
           for r in combined.collect()}
    assert got == {
        (2025, "RJ", "J189"): (8.0, 1.0, 0.0, 1),
        (2025, "SP", "D489"): (None, 50.0, 0.0, 1),
        (2025, "SP", "D490"): (1.0, -5.0, 0.0, 1),
        (2025, "SP", "I64"): (10.5, 1000.0, 100.0, 2),
        (2025, "SP", "J189"): (5 / 3, 450.5, 33.33, 3),
        (2025, "SP", "O800"): (3.0, None, 100.0, 2),
        (2025, "SP", None): (4.0, 40.0, 200.0, 1),
        (2026, "SP", "J189"): (2.0, 2.01, 0.0, 1),
    }


def test_quality_report_of_edge_cases(spark):
    lookup = ChapterLookup(CHAPTERS)
    staged = S.stage_admissions(edge_table(spark))
    enriched = S.enrich_admissions(staged, lookup)
    combined = M.combined_marts(M.mart_stats(staged, lookup))
    relations = {"stg_sih_rd": enriched, "int_internacoes": enriched, "mart_avg_length_of_stay": combined,
                 "mart_mortality_rate": combined, "mart_total_cost": combined}
    failures = {(r.relation, r.column_name, r.check_name): r.failures for r in Q.quality_report(relations).collect()}
    assert [failures[(c.relation, c.column, c.name)] for c in Q.PROJECT_CHECKS] == [1, 1, 1, 2, 0, 1, 1, 2, 1, 2, 0, 1, 2, 1]


def test_marts_do_not_depend_on_partitioning(spark):
    lookup = ChapterLookup(CHAPTERS)
    raw = edge_table(spark)
    base = M.combined_marts(M.mart_stats(S.stage_admissions(raw), lookup)).collect()
    for n in (1, 3, 7):
        shuffled = raw.repartition(n, F.rand(seed=n))
        again = M.combined_marts(M.mart_stats(S.stage_admissions(shuffled), lookup)).collect()
        assert as_bag(again) == as_bag(base)


def test_aggregating_before_the_lookup_equals_grouping_enriched_rows(spark):
    lookup = ChapterLookup(CHAPTERS)
    staged = S.stage_admissions(edge_table(spark))
    first = M.mart_mortality_rate(M.mart_stats(staged, lookup))
    enriched = S.enrich_admissions(staged, lookup)
    later = enriched.groupBy(*MART_KEYS).agg(
        M.round_half_away(F.avg("morte") * 100).alias("avg_morte"), F.count(F.lit(1)).alias("count_cases")
    )
    assert as_bag(first.collect()) == as_bag(later.collect())
    counts = first.agg(F.sum("count_cases")).collect()[0][0]
    assert counts == enriched.count() == len(EDGE_ROWS)


def test_chapter_lookup_collects_the_whole_table(spark):
    df = spark.createDataFrame(CHAPTERS, CHAPTER_SCHEMA)
    assert ChapterLookup.from_dataframe(df).rows == CHAPTERS


def test_stored_marts_hold_one_file_per_partition_folder(spark, scratch):
    lookup = ChapterLookup(CHAPTERS)
    spread = edge_table(spark).repartition(4, F.rand(seed=3))
    stats = M.mart_stats(S.stage_admissions(spread), lookup)
    # Keep the aggregate split over all shuffle partitions, as it is on a cluster.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tables.write_marts(M.combined_marts(stats), scratch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name in tables.MART_NAMES:
        folders = {}
        for f in Path(tables.mart_path(scratch, name)).rglob("*.parquet"):
            folders[f.parent.relative_to(scratch)] = folders.get(f.parent.relative_to(scratch), 0) + 1
        assert sorted(str(k).split("/", 1)[1] for k in folders) == [
            "year=2025/state=RJ", "year=2025/state=SP", "year=2026/state=SP"]
        assert set(folders.values()) == {1}
    back = tables.read_marts_combined(spark, scratch)
    assert as_bag(back.collect()) == as_bag(M.combined_marts(stats).select(*back.columns).collect())
