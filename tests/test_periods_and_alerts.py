"""Survival curves, distinct counts over periods and late-file alerts. All records are made up."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone

import pytest

from leito.operators import sketches
from leito.operators.hospital_care import stay_survival_curves
from leito.schemas import LISTING_SCHEMA
from leito.sources.chapters import ChapterLookup
from leito.streaming.alerts import start_late_file_alerts
from leito.streaming.landing import stream_stored_listing
from tests.helpers import landed_rows, record

LOOKUP = ChapterLookup([("IX", "I00", "I99", "Circulatory"), ("X", "J00", "J99", "Respiratory")])


def table(spark, records: list[dict]):
    return landed_rows(spark, [("year=2025/state=SP/x.parquet", 2025, r.pop("state", "SP"), record(**r)) for r in records])


def stay(number: int | None, days: int | None, death: str | None, **values) -> dict:
    return dict(N_AIH=number and str(number), DIAS_PERM=None if days is None else str(days), MORTE=death, DT_INTER="20250101", **values)


def test_curves_follow_patients_until_their_end_or_last_known_day(spark):
    stays = [
        stay(1, 1, "0"), stay(2, 1, "1"), stay(3, 2, None), stay(4, 3, "2"),
        # One stay in two records, the later one of another chapter; its exact repeat counts once.
        stay(5, 3, "0", DIAG_PRINC="J18"), *[stay(5, 2, "1", IDENT="5", DIAG_PRINC="I21") | {"DT_INTER": "20250104"}] * 2,
        stay(6, None, "0"), stay(7, -1, "0"), stay(None, 1, "1"), stay(8, 0, "0", DIAG_PRINC="X99"),
    ]
    found = {(r.description, r.day): tuple(r)[2:] for r in stay_survival_curves(table(spark, [dict(s) for s in stays]), LOOKUP).collect()}
    expected = {
        ("Respiratory", 1): (5, 1, 1, 0.6, 0.2, 0.2),
        ("Respiratory", 2): (3, 0, 0, 0.6, 0.2, 0.2),
        ("Respiratory", 3): (2, 0, 0, 0.6, 0.2, 0.2),
        ("Respiratory", 5): (1, 1, 0, 0.0, 0.8, 0.2),
        (None, 0): (1, 0, 1, 0.0, 0.0, 1.0),
    }
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key
    assert stay_survival_curves(table(spark, []), LOOKUP).count() == 0


def test_sketches_count_any_span_and_bear_repeated_records(spark, scratch):
    chooser = random.Random(7)
    records = [
        dict(N_AIH=str(chooser.randrange(400)), DT_SAIDA=f"2025{chooser.randint(1, 6):02d}15", state=chooser.choice(["SP", "sp", "RJ"]))
        for _ in range(900)
    ]
    odd = [dict(N_AIH=None, DT_SAIDA="20250115"), dict(N_AIH=" ", DT_SAIDA="20250115"), dict(N_AIH="9999", DT_SAIDA="2025")]
    root = f"{scratch}/sketches"
    sketches.add_sketches(table(spark, [dict(r) for r in records[:600] + odd]), root)
    sketches.add_sketches(table(spark, [dict(r) for r in records[300:]]), root)

    def exact(state: str, first: int, last: int) -> int:
        return len({r["N_AIH"] for r in records if r["state"].upper() == state and first <= int(r["DT_SAIDA"][4:6]) <= last})

    for first, last in ((1, 6), (2, 3), (4, 4)):
        found = sketches.distinct_between(spark, root, date(2025, first, 9), date(2025, last, 20)).collect()
        assert {r.state for r in found} == {"SP", "RJ"}
        for row in found:
            assert row.est_distinct == pytest.approx(exact(row.state, first, last), rel=0.03)
    trailing = sketches.trailing_distinct(spark, root).collect()
    assert len(trailing) == 2 * 6 * 3
    for row in trailing:
        last = int(row.last_month[4:])
        assert row.est_distinct == pytest.approx(exact(row.state, last - row.months + 1, last), rel=0.03)


@pytest.mark.parametrize("batches", [1, 3])
def test_alerts_name_each_late_month_once_however_files_arrive(spark, scratch, batches):
    arrivals = [
        ("RDSP2501.dbc", (2025, 2, 20)),
        ("rdsp2503.dbc", (2025, 4, 20)),
        ("RDRJ2502.dbc", (2025, 4, 28)),
        ("RDSP2502.dbc", (2025, 5, 3)),  # due on April 30
        ("ERSP2504.dbc", (2025, 5, 4)),
        ("RDSP2513.dbc", (2025, 5, 4)),
        ("RDRJ2505.dbc", (2025, 7, 20)),
    ]
    rows = [(f"/landing/{n}", n, datetime(*day, tzinfo=timezone.utc), 1, b"x") for n, day in arrivals]
    places = [f"{scratch}/{name}" for name in ("listing", "alerts", "checkpoint")]
    size = -(-len(rows) // batches)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at : at + size], LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(places[0])
        stream = stream_stored_listing(spark, places[0])
        start_late_file_alerts(stream, {"RJ": [12 * 2025]}, *places[1:], first_month=12 * 2025).awaitTermination()
    found = sorted((r.state, r.month, str(r.due)) for r in spark.read.parquet(places[1]).collect())
    # The newest file is of July 20, so that all before July 13 is settled: April was due on June 30, May on July 31.
    assert found == [("RJ", "202503", "2025-05-31"), ("RJ", "202504", "2025-06-30"), ("SP", "202502", "2025-04-30"), ("SP", "202504", "2025-06-30")]
