"""Reports on persons, hospitals over time and regions, against worked values and plain versions.

All records are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log

import pytest

from leito.operators import hospital_care as H
from leito.operators import patients, privacy, regions, risk
from leito.operators import staging as S
from leito.operators import summaries as U
from leito.sources.chapters import ChapterLookup
from tests.helpers import landed_rows, record

LOOKUP = ChapterLookup([("IX", "I00", "I99", "Circulatory"), ("X", "J00", "J99", "Respiratory")])


def table(spark, records: list[dict], year: int = 2025):
    return landed_rows(spark, [(f"year={r.get('year', year)}/state=SP/x.parquet", r.pop("year", year), r.pop("state", "SP"), record(**r)) for r in records])


def stay(number: str, first: str, last: str, **values) -> dict:
    person = dict(NASC="19600131", SEXO="1", CEP="01310100", MUNIC_RES="355030", CNES="A")
    return dict(N_AIH=number, DT_INTER=first, DT_SAIDA=last, **(person | values))


# Persons


def test_readmissions_link_persons_despite_one_wrong_digit(spark):
    stays = [
        stay("first", "20250101", "20250105"),
        stay("again", "20250104", "20250110", CEP="01310109"),  # overlaps the first, so it follows nothing
        stay("after", "20250120", "20250121", NASC="19600181"),  # two digits from the one before, one from the first
        stay("late", "20250221", "20250222"),  # 31 days after the last discharge
        stay("31 days", "20250325", "20250326"),
        stay("two wrong", "20250122", "20250123", CEP="01310111"),
        stay("woman", "20250122", "20250123", SEXO="3"),
        stay("elsewhere", "20250122", "20250123", MUNIC_RES="330455"),
        stay("no code", "20250122", "20250123", CEP=None),
        stay("backwards", "20250122", "20250120"),
        stay("dies", "20250601", "20250603", NASC="20000101", MORTE=" 1 "),
        stay("follows a death", "20250605", "20250606", NASC="20000101"),
        stay("same day", "20250606", "20250608", NASC="20000101"),
        stay("next day", "20250607", "20250608", NASC="20000101"),
        stay(None, "20250610", "20250611", NASC="20000101"),
    ]
    found = {(r.n_aih, r.previous_aih, r.days) for r in patients.patient_readmissions(table(spark, stays)).collect()}
    assert found == {("after", "first", 15), ("next day", "follows a death", 1)}
    assert patients.patient_readmissions(table(spark, [])).count() == 0


def test_readmissions_equal_comparing_all_stays(spark):
    chooser = random.Random(5)
    stays = []
    for i in range(400):
        first = chooser.randint(1, 28)
        stays.append(stay(
            f"{i:03}", f"2025{chooser.choice(['01', '02'])}{first:02}", f"202502{chooser.randint(1, 28):02}",
            NASC=f"1960010{chooser.randint(1, 4)}", CEP=f"0131{chooser.randint(0, 2)}00{chooser.randint(0, 2)}",
        ))

    def day(date: str) -> int:
        return int(date[6:]) + (31 if date[4:6] == "02" else 0)

    expected = set()
    valid = [s for s in stays if s["DT_INTER"] <= s["DT_SAIDA"]]
    for b in valid:
        earlier = []
        for a in valid:
            wrong = sum(x != y for x, y in zip(a["NASC"] + a["CEP"], b["NASC"] + b["CEP"]))
            gap = day(b["DT_INTER"]) - day(a["DT_SAIDA"])
            if wrong <= 1 and 1 <= gap <= 30:
                earlier.append((gap, -day(a["DT_INTER"]), a["N_AIH"]))
        if earlier:
            gap, _, number = min(earlier)
            expected.add((b["N_AIH"], number, gap))
    found = {tuple(r) for r in patients.patient_readmissions(table(spark, stays)).collect()}
    assert found == expected and len(found) > 50


def test_transfers_count_the_latest_stay_elsewhere_once(spark):
    stays = [
        stay("1", "20250101", "20250105", CNES="A"),
        stay("2", "20250102", "20250105", CNES="C"),
        stay("3", "20250102", "20250105", CNES="B"),  # began as late as C, with the smaller code
        stay("4", "20250106", "20250109", CNES="D", MORTE="1"),
        stay("4", "20250106", "20250109", CNES="D", MORTE="1"),  # the same record again
        stay("5", "20250106", "20250109", CNES="D"),
        stay("6", "20250111", "20250112", CNES="E"),  # two days after
        stay("7", "20251231", "20251231", CNES="A", NASC="1"),
        stay("8", "20251231", "20260103", CNES="B", NASC="1"),  # neither began earlier
        stay("9", "20260103", "20260104", CNES="A", NASC="1"),
        stay("10", "20260104", "20260105", CNES="B", NASC="1", MORTE=None),
        stay("11", "20260106", "20260107", CNES="C", NASC="1"),  # the stay before has no known end
        stay("12", "20260105", "20260105", CNES=None, NASC="1"),
    ]
    found = {tuple(r) for r in patients.hospital_transfers(table(spark, stays)).collect()}
    assert found == {(2025, "B", "D", 2, 1), (2026, "B", "A", 1, 0), (2026, "A", "B", 1, 0)}


def test_transfers_of_records_that_come_more_than_once(spark):
    stays = 3 * [
        ("1", "20250101", "20250105", dict(CNES="A")),
        ("2", "20250105", "20250109", dict(CNES="B", MORTE="1")),
        ("2", "20250105", "20250109", dict(CNES="B", MORTE="1", VAL_TOT="7")),  # another record of the same stay
        ("3", "20250105", "20250109", dict(CNES="C", MORTE=None)),
        ("3", "20250105", "20250109", dict(CNES="C", CEP=None)),
        (None, "20250105", "20250109", dict(CNES="C")),
    ]
    found = {tuple(r) for r in patients.hospital_transfers(table(spark, [stay(*s[:3], **s[3]) for s in stays])).collect()}
    assert found == {(2025, "A", "B", 2, 2), (2025, "A", "C", 1, 0)}
    assert patients.hospital_transfers(table(spark, [])).count() == 0


# Hospitals


def risk_rows(seed: int) -> list[dict]:
    chooser = random.Random(seed)
    return [
        dict(
            year=chooser.choice([2024, 2025]), state=chooser.choice(["SP", "sp"]), CNES=chooser.choice(["A", "B", None]),
            MORTE=chooser.choice(["0", "0", "1", "2", None]), IDADE=chooser.choice(["5", "9", "70", None]), SEXO=chooser.choice(["1", "3"]),
            DIAG_PRINC=chooser.choice(["I10", "J18", "Z99", None]),
            DT_SAIDA=chooser.choice(["20240131", "20241201", " 20250115", "20250230", None]),
        )
        for _ in range(300)
    ]


def plain_risks(rows: list[dict]) -> list[tuple[dict, float]]:
    def group(r):
        chapter = {"I": "IX", "J": "X"}.get((r["DIAG_PRINC"] or "-")[0])
        return r["year"], r["IDADE"] and int(r["IDADE"]) // 10, r["SEXO"], chapter

    counted = [r for r in rows if r["CNES"] and r["MORTE"] in ("0", "1")]
    deaths, cases = Counter(), Counter()
    for r in counted:
        cases[group(r)] += 1
        deaths[group(r)] += r["MORTE"] == "1"
    return [(r, deaths[group(r)] / cases[group(r)]) for r in counted]


def test_standardized_mortality_compares_with_like_patients(spark):
    rows = risk_rows(1)
    expected = defaultdict(lambda: [0, 0, 0.0])
    for r, chance in plain_risks(rows):
        sums = expected[r["year"], "SP", r["CNES"]]
        sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + (r["MORTE"] == "1"), sums[2] + chance
    typed = S.with_typed_measures(table(spark, [dict(r) for r in rows]))
    found = {(r.year, r.state, r.cnes): (r.cases, r.deaths, r.expected_deaths, r.smr) for r in H.hospital_standardized_mortality(typed, LOOKUP).collect()}
    assert found == {k: (c, d, pytest.approx(e), pytest.approx(d / e)) for k, (c, d, e) in expected.items()}


def test_drift_adds_up_over_months_and_never_falls_below_zero(spark):
    rows = risk_rows(2)
    months = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r, chance in plain_risks(rows):
        date = (r["DT_SAIDA"] or "").strip()
        if date and date != "20250230":
            sums = months[r["CNES"], date[:6]]
            died = r["MORTE"] == "1"
            for i, value in enumerate((1, died, chance, died * log(2) - log(1 + chance))):
                sums[i] += value
    expected, level = {}, Counter()
    for (cnes, month), (cases, deaths, chance, score) in sorted(months.items()):
        level[cnes] = max(0.0, level[cnes] + score)
        expected[cnes, month] = (cases, deaths, pytest.approx(chance), pytest.approx(score), pytest.approx(level[cnes], abs=1e-9), level[cnes] >= 0.5)
    typed = S.with_typed_measures(table(spark, [dict(r) for r in rows]))
    found = {(r.cnes, r.month): tuple(r)[2:] for r in H.hospital_mortality_cusum(typed, LOOKUP, limit=0.5).collect()}
    assert found == expected and len(found) == 6


def test_patient_flows_share_out_each_municipality(spark):
    rows = [dict(MUNIC_RES=a, MUNIC_MOV=b, VAL_TOT=cost, MORTE=died) for a, b, cost, died in [
        ("1", "1", "10.10", "0"), (" 1", "1 ", "0.20", "1"), ("1", "2", None, None), ("2", "2", "5", "2"), ("1", None, "9", "0"), (None, "1", "9", "0"),
    ]] + [dict(year=2024, MUNIC_RES="1", MUNIC_MOV="3", VAL_TOT="1", MORTE="0")]
    found = {tuple(r) for r in H.patient_flows(S.with_typed_measures(table(spark, rows))).collect()}
    assert found == {
        (2025, "1", "1", 2, 1, 10.3, 2 / 3), (2025, "1", "2", 1, 0, None, 1 / 3), (2025, "2", "2", 1, 0, 5.0, 1.0), (2024, "1", "3", 1, 0, 1.0, 1.0),
    }


# Regions


def plain_regions(flows: list[tuple]) -> dict[str, str]:
    region = {m: m for a, b, _ in flows for m in (a, b)}
    while True:
        cases, kept = Counter(), Counter()
        for a, b, n in flows:
            cases[region[a], region[b]] += n
        for (a, b), n in cases.items():
            kept[a] += n if a == b else 0
        weak = [r for r in set(region.values()) if (total := sum(n for (a, _), n in cases.items() if a == r)) and kept[r] * 100 < 80 * total]
        if not weak:
            return region
        joins = [{r, min((-n, b) for (a, b), n in cases.items() if a == r != b)[1]} for r in weak]
        for r in set(region.values()):  # grow the group of r until no join touches it
            group = {r}
            while more := [j for j in joins if j & group and not j <= group]:
                group = group.union(*more)
            for munic, name in region.items():
                if name in group:
                    region[munic] = min(group)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_regions_join_until_each_treats_its_own(spark, seed):
    chooser = random.Random(seed)
    codes = [f"{chooser.randrange(10**6):06}" for _ in range(40)]
    flows = [(a, chooser.choice(codes[i // 4 * 4 : i // 4 * 4 + 6]), chooser.randint(1, 30)) for i, a in enumerate(codes) for _ in range(4)]
    flows += [(a, a, 40) for a in codes[::3]]
    found = regions.catchment_regions(spark.createDataFrame(flows, "munic_res string, munic_mov string, cases long")).collect()
    expected = plain_regions(flows)
    assert {r.munic: r.region for r in found} == expected
    assert 1 < len(set(expected.values())) < len(codes)
    for r in found:
        own = [(b, n) for a, b, n in flows if expected[a] == r.region]
        assert r.region_cases == sum(n for _, n in own)
        assert r.kept_share == (sum(n for b, n in own if expected[b] == r.region) / r.region_cases if own else None)


def test_a_municipality_without_residents_cases_stays_alone(spark):
    flows = spark.createDataFrame([("1", "1", 9), ("1", "2", 1)], "munic_res string, munic_mov string, cases long")
    assert {tuple(r) for r in regions.catchment_regions(flows).collect()} == {("1", "1", 10, 0.9), ("2", "2", 0, None)}
    assert regions.catchment_regions(flows.where("false")).count() == 0


def test_preventable_diagnoses_at_the_bounds_of_their_ranges(spark):
    yes = ["A00", "a099", " A19 ", "J45", "J13", "J14", "J153", "J181", "O23", "O239", "P350", "G000", "I691"]
    no = ["A10", "A20", "J15", "J150", "J180", "J18", "P35", "G00", "I68", "O24", "", "A0", "é00", None]
    rows = [dict(MUNIC_RES=" 1", DIAG_PRINC=c) for c in yes + no] + [dict(MUNIC_RES=None, DIAG_PRINC=c) for c in (yes[0], None)]
    found = {tuple(r) for r in regions.preventable_admissions(table(spark, rows)).collect()}
    assert found == {(2025, "1", 27, 13, 13 / 27), (2025, None, 2, 1, 0.5)}


# Summaries and extracts


def test_cube_tells_missing_values_from_subtotals(spark):
    rows = [
        dict(DIAG_PRINC="J18", SEXO="1", MORTE="1", DIAS_PERM="2", VAL_TOT="0.10"),
        dict(DIAG_PRINC="J20", SEXO=None, MORTE="0", DIAS_PERM=None, VAL_TOT="0.20", state="sp"),
        dict(DIAG_PRINC=None, SEXO=None, MORTE=None, DIAS_PERM="4", VAL_TOT=None),
    ]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in U.admissions_cube(S.stage_admissions(table(spark, rows)), LOOKUP).collect()}
    assert found["", None, None, None, None] == (3, 1, 50.0, 3.0, 0.3)
    assert found["sexo", None, None, None, None] == (2, 0, 0.0, 4.0, 0.2)
    assert found["state,description", None, "SP", "Respiratory", None] == (2, 1, 50.0, 2.0, 0.3)
    assert found["year,state,description,sexo", 2025, "SP", None, None] == (1, 0, None, 4.0, None)
    totals = Counter()
    for (split, *_), (cases, *_) in found.items():
        totals[split] += cases
    assert len(totals) == 16 and set(totals.values()) == {3}


def test_extract_coarsens_places_until_five_share_them(spark):
    def people(count: int, munic: str | None, **values) -> list[dict]:
        return [dict(MUNIC_RES=munic, IDADE="34", SEXO="1", N_AIH=f"{munic}-{i}-{values}", **values) for i in range(count)]

    rows = people(5, "351") + people(4, "352") + people(1, "353") + people(3, "331") + people(2, None)  # 5 keep their place
    rows += people(4, "351", year=2024) + people(6, None, year=2023)
    rows += [rows[0]]  # an exact repeat counts once
    found = Counter((r.year, r.place) for r in privacy.deidentified_extract(table(spark, [dict(r) for r in rows])).collect())
    assert found == {(2025, "351"): 5, (2025, "35"): 5, (2025, None): 5, (2023, None): 6}


def risk_table(spark, seed: int, **changed):
    chooser = random.Random(seed)
    rows = []
    for i in range(1_500):
        code = chooser.choice(["I21", "J18", "O80", None])
        dies = chooser.random() < {"I21": 0.4, "J18": 0.2}.get(code, 0.02)
        rows.append(dict(year=chooser.choice([2023, 2024, 2025]), N_AIH=str(i), DIAG_PRINC=code, MORTE=str(int(dies)), IDADE=chooser.choice(["1", "80", "x"])))
        if rows[-1]["year"] == 2025:
            rows[-1].update(changed)
    return table(spark, rows)


def test_risks_are_learned_from_earlier_years_only(spark):
    found = {r.n_aih: r for r in risk.death_risk_scores(risk_table(spark, 4)).collect()}
    assert all(0 < r.risk < 1 for r in found.values())
    share = 0.155
    loss = sum(-log(r.risk if r.morte else 1 - r.risk) for r in found.values())
    assert loss < 0.9 * sum(-log(share if r.morte else 1 - share) for r in found.values())
    other = risk.death_risk_scores(risk_table(spark, 4, MORTE="1", DT_SAIDA="20251231", VAL_TOT="1")).collect()
    assert {r.n_aih: r.risk for r in other} == pytest.approx({n: r.risk for n, r in found.items()}, abs=1e-9)


def test_risks_without_a_past_or_without_deaths(spark):
    rows = [dict(year=2025, MORTE="0"), dict(year=2025, MORTE="1"), dict(year=2025, MORTE=None)]
    assert [r.risk for r in risk.death_risk_scores(table(spark, rows)).collect()] == [0.5, 0.5]
    rows = [dict(year=2024, MORTE="0"), dict(year=2024, MORTE="0"), dict(year=2025, MORTE="0")]
    assert [r.risk for r in risk.death_risk_scores(table(spark, rows)).collect()] == [0.25]
    assert risk.death_risk_scores(table(spark, [])).count() == 0
