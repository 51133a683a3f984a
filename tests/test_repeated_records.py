"""Exact repeats are found without holding whole records, and stays are linked without pairs."""

from __future__ import annotations

import pytest

from leito.functions.digests import record_digest
from leito.operators import audits, hospital_care, patients, privacy
from leito.schemas import ADMISSION_SCHEMA
from leito.sources.chapters import ChapterLookup

# Columns that no report here needs; a printed plan leaves out three at most.
UNUSED = ("RACA_COR", "COMPLEX", "ESPEC", "PROC_REA", "VAL_SH")


def plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_digest_tells_nulls_and_adjoining_values_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("1", "23"), ("12", "3"), ("1,1:", ""), ("a", None)]
    table = spark.createDataFrame(rows, "x string, y string")
    assert table.select(record_digest(table.columns)).distinct().count() == 7


def test_readmissions_form_no_pairs_of_stays(spark):
    raw = spark.createDataFrame([], ADMISSION_SCHEMA)
    assert not [line for line in plan(patients.patient_readmissions(raw)) if "Join" in line]


@pytest.mark.parametrize("report", [
    audits.repeated_aih_numbers,
    hospital_care.whole_stays,
    lambda raw: hospital_care.stay_survival_curves(raw, ChapterLookup([("I", "I00", "I99", "Heart")])),
    audits.file_row_counts,
    patients.hospital_transfers,
    audits.duplicate_records_report,
    privacy.deidentified_extract,
])
def test_no_aggregate_holds_whole_records(spark, report):
    aggregates = [line for line in plan(report(spark.createDataFrame([], ADMISSION_SCHEMA))) if "Aggregate" in line]
    assert aggregates and not [line for line in aggregates if any(c in line for c in UNUSED)]


def test_counting_copies_holds_only_the_file_and_the_digest(spark):
    report = audits.duplicate_records_report(spark.createDataFrame([], ADMISSION_SCHEMA))
    aggregates = [line for line in plan(report) if "Aggregate" in line]
    assert aggregates and not [line for line in aggregates if "year#" in line or "state#" in line]


def test_transfers_are_linked_before_repeated_records_are_sorted_out(spark):
    lines = plan(patients.hospital_transfers(spark.createDataFrame([], ADMISSION_SCHEMA)))
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    earlier = [line for line in lines[join + 1 :] if "Aggregate" in line]
    assert len(earlier) == 1 and "record#" not in earlier[0]
