"""Views, rankings, checks and the monthly refresh on a few made-up rows with answers worked out by hand."""

from __future__ import annotations

import pytest

from leito.operators import marts as M
from leito.operators import quality as Q
from leito.operators import staging as S
from leito.plans import refresh
from leito.schemas import ENRICHED_COLUMNS
from leito.sources import landing
from leito.sources.chapters import ChapterLookup
from tests.helpers import archive, landed_rows, listing, record

LOOKUP = ChapterLookup([("IX", "I00", "I99", "Circulatory"), ("X", "J00", "J99", "Respiratory")])


def landed(spark, records: list[dict]):
    return landed_rows(spark, [("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record(**r)) for r in records])


def test_views_answer_sql_by_name(spark):
    staged = S.stage_admissions(landed(spark, [
        dict(DIAG_PRINC="J18", DIAS_PERM=" 004", VAL_TOT="10.00", MORTE="1", IDADE="070"),
        dict(DIAG_PRINC="j18", DIAS_PERM="0", VAL_TOT="10", MORTE=None, IDADE=None),
        dict(DIAG_PRINC=None, DIAS_PERM=None, VAL_TOT="-1", MORTE="0"),
    ]))
    S.register_views(staged, S.enrich_admissions(staged, LOOKUP))
    assert spark.sql("select count(*), sum(dias_perm), max(idade) from stg_sih_rd").first()[:] == (3, 4, 70)
    rows = spark.sql("select diag_princ, cost_per_day, length_category, description from int_internacoes order by 1 nulls last").collect()
    assert [tuple(r) for r in rows] == [("J18", 2.5, "medium", "Respiratory"), ("j18", None, "short", None), (None, None, "long", None)]
    assert spark.table("int_internacoes").columns == ENRICHED_COLUMNS


# Rankings

GROUPS = [  # state, code, value, cases
    ("SP", "J1", 50.0, 100), ("SP", "J2", 50.0, 99), ("RJ", "J1", 50.0, 500), ("RJ", None, 75.0, 100), ("SP", None, None, 900),
    (None, "J9", 75.0, 101), ("AC", "J3", 0.0, 100), ("SP", "J4", float("nan"), 200),
]


def mart(spark, value: str):
    rows = [(2025, state, code, "Respiratory", number, cases) for state, code, number, cases in GROUPS]
    return spark.createDataFrame(rows, f"year long, state string, diag_princ string, description string, {value} double, count_cases long")


def test_enough_cases_means_at_least_the_minimum(spark):
    kept = M.filter_min_cases(mart(spark, "avg_morte"), 100).collect()
    assert sorted(r.count_cases for r in kept) == [100, 100, 100, 101, 200, 500, 900]


def test_rankings_order_ties_by_group_and_missing_values_last(spark):
    def ranked(df) -> list[tuple]:
        rows = df.collect()
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        return [(r.state, r.diag_princ) for r in rows]

    ordered = [("RJ", None), (None, "J9"), ("RJ", "J1"), ("SP", "J1"), ("SP", "J2"), ("AC", "J3")]
    assert ranked(M.top_length_of_stay(mart(spark, "avg_days"), k=6)) == ordered
    assert ranked(M.top_total_cost(mart(spark, "sum_totalval"), k=8))[6:] == [("SP", "J4"), ("SP", None)]
    assert ranked(M.top_mortality_rate(mart(spark, "avg_morte"), 100, k=5)) == [o for o in ordered if o != ("SP", "J2")]
    assert ranked(M.top_mortality_rate(mart(spark, "avg_morte"), 1000)) == []


def test_eligible_files_are_counted_whether_landed_or_not(spark):
    names = ["RDSP2501.dbc", "rdrj2612.DBC", "RDSP2412.dbc", "RDSP2501a.dbc", "ERSP2501.dbc", "RDSP25011.dbc", "notes.txt", ""]
    files = listing(spark, dict.fromkeys(names, b""))
    assert landing.count_eligible_files(files, 2025).first().eligible_files == 2
    assert landing.count_eligible_files(files, 2024).first().eligible_files == 3
    assert landing.count_eligible_files(files.where("false"), 2025).first().eligible_files == 0


# Checks


def test_checks_return_each_violation(spark):
    staged = S.stage_admissions(landed(spark, [
        dict(DIAG_PRINC=None, MORTE=None, DIAS_PERM="0", VAL_TOT="1"),
        dict(DIAG_PRINC="", MORTE="2", DIAS_PERM="-3", VAL_TOT="9"),
        dict(DIAG_PRINC="J18", MORTE=" 2", DIAS_PERM=None, VAL_TOT="-9"),
        dict(DIAG_PRINC="J18", MORTE="-1", DIAS_PERM="2", VAL_TOT="-1"),
        dict(DIAG_PRINC="J18", MORTE="1", DIAS_PERM="2", VAL_TOT="0"),
    ]))
    missing = Q.check_not_null(staged).collect()
    assert sorted((r.column_name, r.val_tot) for r in missing) == [("diag_princ", 1.0), ("morte", 1.0)]
    assert {tuple(r) for r in Q.check_accepted_values(staged, "morte", (0, 1)).collect()} == {(2, 2), (-1, 1)}
    assert sorted(r.dias_perm for r in Q.check_strictly_positive(staged).collect()) == [-3, 0]
    negative = Q.check_non_negative(S.enrich_admissions(staged, LOOKUP)).collect()
    assert sorted(r.cost_per_day for r in negative) == [-3.0, -0.5]


def test_refresh_publishes_first_and_then_fails_on_a_failed_check(spark, scratch):
    files = listing(spark, {"RDSP2502.dbc": archive([record(DIAG_PRINC="Z99")])})  # in no chapter
    base = landed(spark, [dict()])
    run = (spark, files, base, f"{scratch}/admissions", LOOKUP, f"{scratch}/marts")
    with pytest.raises(Q.QualityCheckFailed, match="description not_null"):
        refresh.refresh_models(*run)
    assert spark.sql("select count(*) from int_internacoes").first()[0] == 2
    report = {(r.relation, r.column_name, r.check_name): (r.failures, r.passed) for r in refresh.refresh_models(*run, raise_on_failure=False).collect()}
    failed = {k: n for k, (n, passed) in report.items() if not passed}
    assert failed == {(name, "description", "not_null"): 1 for name in ("int_internacoes", "mart_avg_length_of_stay", "mart_mortality_rate", "mart_total_cost")}
    assert len(report) == 14


def test_refresh_without_failures_returns_its_report(spark, scratch):
    report = refresh.refresh_models(spark, listing(spark, {"notes.txt": b""}), landed(spark, [dict()]), f"{scratch}/a", LOOKUP, f"{scratch}/m")
    assert [r.passed for r in report.collect()] == [True] * 14
