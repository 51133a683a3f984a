"""Summaries and landing-health reports on small, made-up admissions with odd rows."""

from __future__ import annotations

import pytest

from leito.operators import audits as A
from leito.operators import hospital_care as H
from leito.operators import staging as S
from leito.operators import summaries as U
from leito.sources.chapters import ChapterLookup
from tests.helpers import landed_rows, record

# A made-up chapter table with two disjoint prefix ranges.
CHAPTERS = [
    ("IX", "I00", "I99", "Circulatory"),
    ("X", "J00", "J99", "Respiratory"),
]


def table(spark, rows):
    """(year, state, file stem, record fields) tuples as a landed admission table."""
    return landed_rows(
        spark,
        [(f"year={year}/state={state}/{stem}.parquet", year, state, record(**fields))
         for year, state, stem, fields in rows],
    )


def test_icu_mortality_splits_each_chapter_by_intensive_care(spark):
    rows = [
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J189", UTI_MES_TO="3", MORTE="1", DIAS_PERM="10")),
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J180", UTI_MES_TO=" 2 ", MORTE="0", DIAS_PERM="4")),
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J189", UTI_MES_TO="0", MORTE="0", DIAS_PERM="2")),
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J189", UTI_MES_TO=None, MORTE="1", DIAS_PERM="6")),
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J189", UTI_MES_TO="x", MORTE="0", DIAS_PERM="1")),
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J189", UTI_MES_TO="-1", MORTE=None, DIAS_PERM=None)),
        (2025, "RJ", "RDRJ2501", dict(DIAG_PRINC="I64", UTI_MES_TO="5", MORTE="1", DIAS_PERM="8")),
        (2025, "RJ", "RDRJ2501", dict(DIAG_PRINC="Z999", UTI_MES_TO="0", MORTE="0", DIAS_PERM="3")),
        (2025, "RJ", "RDRJ2501", dict(DIAG_PRINC=None, UTI_MES_TO="0", MORTE="0", DIAS_PERM="3")),
        (2026, "RJ", "RDRJ2601", dict(DIAG_PRINC="I64", UTI_MES_TO="1", MORTE="0", DIAS_PERM="2")),
    ]
    typed = S.with_typed_measures(table(spark, rows))
    got = {(r.year, r.chapter, r.icu): (r.cases, r.deaths, r.mortality_pct, r.avg_days)
           for r in U.icu_mortality_by_chapter(typed, ChapterLookup(CHAPTERS)).collect()}
    assert got == {
        (2025, "X", True): (2, 1, 50.0, 7.0),
        (2025, "X", False): (4, 1, pytest.approx(100 / 3), 3.0),
        (2025, "IX", True): (1, 1, 100.0, 8.0),
        (2025, None, False): (2, 0, 0.0, 3.0),
        (2026, "IX", True): (1, 0, 0.0, 2.0),
    }


def test_complexity_profile_costs_only_billed_days(spark):
    rows = [
        (2025, "SP", "RDSP2501", dict(COMPLEX="02", DIAS_PERM="4", VAL_TOT="100.00", MORTE="0")),
        (2025, "sp", "RDsp2501", dict(COMPLEX="02", DIAS_PERM="1", VAL_TOT="50.01", MORTE="1")),
        (2025, "SP", "RDSP2501", dict(COMPLEX="02", DIAS_PERM="0", VAL_TOT="70.00", MORTE="0")),
        (2025, "SP", "RDSP2501", dict(COMPLEX="02", DIAS_PERM="3", VAL_TOT=None, MORTE="0")),
        (2025, "SP", "RDSP2501", dict(COMPLEX="03", DIAS_PERM=None, VAL_TOT="10.00", MORTE="0")),
        (2025, "SP", "RDSP2501", dict(COMPLEX=None, DIAS_PERM="0", VAL_TOT="5.00", MORTE="0")),
    ]
    typed = S.with_typed_measures(table(spark, rows))
    got = {(r.state, r.complex): (r.cases, r.deaths, r.avg_days, r.total_cost, r.cost_per_patient_day)
           for r in U.complexity_cost_profile(typed).collect()}
    assert got == {
        ("SP", "02"): (4, 1, 2.0, 220.01, pytest.approx(150.01 / 5)),
        ("SP", "03"): (1, 0, None, 10.0, None),
        ("SP", None): (1, 0, 0.0, 5.0, None),
    }


def test_month_completeness_counts_gaps_inside_each_state_span(spark):
    rows = [
        (2025, "SP", "RDSP2501", {}),
        (2025, "SP", "RDSP2501", {}),
        (2025, "SP", "RDSP2503", {}),
        (2025, "sp", "RDsp2505", {}),
        (2024, "MG", "RDMG2412", {}),
        (2025, "MG", "RDMG2502", {}),
        (2025, "RJ", "RDRJ2507", {}),
        (2025, "BA", "notes", {}),
    ]
    got = {r.state: (r.first_month, r.last_month, r.landed_months, r.missing_months)
           for r in A.state_month_completeness(table(spark, rows)).collect()}
    assert got == {
        "SP": ("2025-01", "2025-05", 3, 2),
        "MG": ("2024-12", "2025-02", 2, 1),
        "RJ": ("2025-07", "2025-07", 1, 0),
    }


def test_chapter_seasonality_shares_sum_to_one_per_chapter_year(spark):
    rows = [
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J189", DT_SAIDA="20250115", MORTE="1")),
        (2025, "SP", "RDSP2501", dict(DIAG_PRINC="J180", DT_SAIDA=" 20250130 ", MORTE="0")),
        (2025, "RJ", "RDRJ2507", dict(DIAG_PRINC="J189", DT_SAIDA="20250702", MORTE="0")),
        (2025, "RJ", "RDRJ2507", dict(DIAG_PRINC="J189", DT_SAIDA="20251302", MORTE="0")),
        (2025, "RJ", "RDRJ2507", dict(DIAG_PRINC="J189", DT_SAIDA="2025-07-02", MORTE="1")),
        (2025, "RJ", "RDRJ2507", dict(DIAG_PRINC="I64", DT_SAIDA=None, MORTE="1")),
        (2025, "RJ", "RDRJ2507", dict(DIAG_PRINC="Z999", DT_SAIDA="20250703", MORTE="0")),
        (2026, "RJ", "RDRJ2601", dict(DIAG_PRINC="J189", DT_SAIDA="20260101", MORTE="0")),
    ]
    typed = S.with_typed_measures(table(spark, rows))
    got = {(r.year, r.chapter, r.month): (r.cases, r.deaths, r.mortality_pct, r.share_of_chapter_year)
           for r in U.chapter_seasonality(typed, ChapterLookup(CHAPTERS)).collect()}
    assert got == {
        (2025, "X", 1): (2, 1, 50.0, 0.4),
        (2025, "X", 7): (1, 0, 0.0, 0.2),
        (2025, "X", None): (2, 1, 50.0, 0.4),
        (2025, "IX", None): (1, 1, 100.0, 1.0),
        (2025, None, 7): (1, 0, 0.0, 1.0),
        (2026, "X", 1): (1, 0, 0.0, 1.0),
    }


def test_hospital_volume_bands_place_each_hospital_by_its_yearly_cases(spark):
    # Bands 0-1, 2-2 and 3 and more; hospital H3 has 3 cases in 2025 but 1 in 2026.
    rows = [
        (2025, "SP", "RDSP2501", dict(CNES="H1", MORTE="1", DIAS_PERM="2")),
        (2025, "SP", "RDSP2501", dict(CNES="H2", MORTE="0", DIAS_PERM="4")),
        (2025, "SP", "RDSP2501", dict(CNES="H2", MORTE=None, DIAS_PERM=None)),
        (2025, "SP", "RDSP2501", dict(CNES="H3", MORTE="0", DIAS_PERM="1")),
        (2025, "RJ", "RDRJ2501", dict(CNES="H3", MORTE="1", DIAS_PERM="3")),
        (2025, "RJ", "RDRJ2501", dict(CNES="H3", MORTE=None, DIAS_PERM=" 5 ")),
        (2025, "RJ", "RDRJ2501", dict(CNES="H4", MORTE="0", DIAS_PERM="6")),
        (2025, "RJ", "RDRJ2501", dict(CNES=None, MORTE="1", DIAS_PERM="7")),
        (2025, "RJ", "RDRJ2501", dict(CNES=None, MORTE="0", DIAS_PERM="9")),
        (2026, "RJ", "RDRJ2601", dict(CNES="H3", MORTE="0", DIAS_PERM="2")),
    ]
    typed = S.with_typed_measures(table(spark, rows))
    got = {(r.year, r.band_min_cases, r.band_max_cases): (r.hospitals, r.cases, r.deaths, r.mortality_pct, r.avg_days)
           for r in U.hospital_volume_outcome(typed, starts=(2, 3)).collect()}
    assert got == {
        (2025, 0, 1): (2, 2, 1, 50.0, 4.0),
        (2025, 2, 2): (1, 2, 0, 0.0, 4.0),
        (2025, 3, None): (1, 3, 1, 50.0, 3.0),
        (2025, None, None): (0, 2, 1, 50.0, 8.0),
        (2026, 0, 1): (1, 1, 0, 0.0, 2.0),
    }


def test_occupancy_counts_beds_across_months_and_picks_the_earliest_fullest_day(spark):
    def stay(cnes, first, until):
        return (2025, "SP", "RDSP2501", dict(CNES=cnes, DT_INTER=first, DT_SAIDA=until))

    raw = table(spark, [
        stay("H1", "20250130", "20250202"),
        stay("H1", " 20250131", "20250203 "),
        stay("H1", "20250131", "20250131"),
        stay("H1", "20250205", "20250204"),
        stay("H1", "20250230", "20250301"),
        stay("H1", None, "20250301"),
        stay(None, "20250101", "20250105"),
    ])
    got = {(r.cnes, r.month): (r.patient_days, r.peak_patients, str(r.peak_day)) for r in H.hospital_peak_occupancy(raw).collect()}
    assert got == {("H1", "202501"): (3, 2, "2025-01-31"), ("H1", "202502"): (3, 2, "2025-02-01")}


def test_surge_compares_with_the_same_month_of_earlier_years(spark):
    def month(code, day, cases):
        return [(2025, "SP", "RDSP2501", dict(DIAG_PRINC=code, DT_SAIDA=day))] * cases

    raw = table(spark, [
        *month("A90", "20220110", 1), *month("J18", "20220111", 3),
        *month("J18", "20230110", 4),
        *month(" a901", "20240110", 3), *month("J189", "20240110", 1), *month("J1", "20240110", 5),
        *month("A90", "20240210", 9),
    ])
    got = {(r.code, r.month): r for r in H.diagnosis_surge_alerts(raw, min_cases=2).collect()}
    assert set(got) == {("A90", "202401"), ("J18", "202401")}
    surge = got["A90", "202401"]
    assert (surge.cases, surge.share, surge.expected, surge.alert) == (3, 0.75, 0.125, True)
    assert surge.upper_limit == pytest.approx(0.125 + 1.96 * 0.125 * 2**0.5)
    assert not got["J18", "202401"].alert


def test_split_stays_are_joined_and_repeats_count_once(spark):
    first = dict(N_AIH="7", IDENT="1", DT_INTER="20250101", DT_SAIDA="20250131", DIAS_PERM="30", VAL_TOT="10.10", MORTE="0")
    more = dict(N_AIH="7", IDENT="5", DT_INTER="20250131", DT_SAIDA="x", DIAS_PERM="5", VAL_TOT=None, MORTE="1")
    rows = [(2025, "SP", "RDSP2501", first), (2025, "SP", "RDSP2501", first), (2025, "SP", "RDSP2502", more)]
    (stay,) = H.whole_stays(table(spark, [*rows, (2025, "SP", "RDSP2501", dict(N_AIH=None))])).collect()
    assert (stay.records, stay.continuations, stay.days, stay.total_cost, stay.died) == (2, 1, 35, 10.1, True)
    assert (str(stay.admitted), str(stay.discharged)) == ("2025-01-01", "2025-01-31")
