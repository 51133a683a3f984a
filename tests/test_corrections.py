"""Corrected monthly files: what changes, what stays, and the figures as they stood before.

All records are made up for these tests.
"""

from __future__ import annotations

import gzip
import os
import subprocess
import sys
from datetime import datetime, timezone
from pathlib import Path

import pytest

from leito.plans import history, ingest, refresh
from leito.schemas import ADMISSION_COLUMNS, LISTING_SCHEMA, RAW_COLUMNS
from leito.sources import archives, tables
from leito.sources.chapters import ChapterLookup
from tests.helpers import archive, csv_bytes, landed_rows, listing, record

LOOKUP = ChapterLookup([("X", "J00", "J99", "Respiratory")])


def key(stem: str, year: int = 2025) -> str:
    return f"year={year}/state={stem[2:4]}/{stem}.parquet"


def part_files(root: str) -> dict[str, float]:
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in Path(root).rglob("part-*")}


@pytest.fixture()
def landed(spark, scratch):
    """Two files of SP, one of RJ and one of MG, with the marts over them."""
    rows = [
        (key("RDSP2501"), 2025, "SP", record(N_AIH="1", VAL_TOT="100.00")),
        (key("RDSP2501"), 2025, "SP", record(N_AIH="2", VAL_TOT="50.00")),
        (key("RDSP2502"), 2025, "SP", record(N_AIH="3", DIAG_PRINC="J20")),
        (key("RDRJ2501"), 2025, "RJ", record(N_AIH="4")),
        (key("RDMG2501"), 2025, "MG", record(N_AIH="5")),
    ]
    root, marts = f"{scratch}/admissions", f"{scratch}/marts"
    tables.write_partitioned(landed_rows(spark, rows), root)
    refresh.materialize_marts(tables.scan_partitioned(spark, root), LOOKUP, marts)
    return root, marts


def rebuilt(spark, root, scratch) -> set[tuple]:
    refresh.materialize_marts(tables.scan_partitioned(spark, root), LOOKUP, f"{scratch}/rebuilt")
    return {tuple(r) for r in tables.read_marts_combined(spark, f"{scratch}/rebuilt").collect()}


def test_corrected_values_refresh_only_the_marts_they_touch(spark, scratch, landed):
    root, marts = landed
    files = listing(spark, {
        "RDSP2501.dbc": archive([record(N_AIH="2", VAL_TOT="50.00"), record(N_AIH="1", VAL_TOT="300.00")]),  # as many records
        "RDRJ2501.dbc": archive([record(N_AIH="4")]),  # published again, unchanged
        "RDMG2501.dbc": archive([record()])[:-9],
    })
    before = part_files(marts)
    found = {tuple(r) for r in refresh.refresh_corrected_marts(spark, root, files, f"{scratch}/work", LOOKUP, marts).collect()}
    assert found == rebuilt(spark, root, scratch)
    assert (2025, "SP", "J18", "Respiratory", 4.0, 350.0, 0.0, 2) in found
    after = part_files(marts)
    assert {f: t for f, t in before.items() if "state=SP" not in f} == {
        f: t for f, t in after.items() if "state=SP" not in f and not f.startswith("outdated")
    }
    assert [r.path for r in spark.read.parquet(f"{scratch}/work/quarantine").collect()] == ["/landing/RDMG2501.dbc"]
    refresh.refresh_corrected_marts(spark, root, files, f"{scratch}/again", LOOKUP, marts)
    assert part_files(marts) == after


def test_groups_and_partitions_without_records_leave_the_marts(spark, scratch, landed):
    root, marts = landed
    files = listing(spark, {"RDSP2502.dbc": archive([]), "RDRJ2501.dbc": archive([])})
    found = {tuple(r) for r in refresh.refresh_corrected_marts(spark, root, files, f"{scratch}/work", LOOKUP, marts).collect()}
    assert found == rebuilt(spark, root, scratch)
    assert {(state, code) for _, state, code, *_ in found} == {("SP", "J18"), ("MG", "J18")}


def test_a_reload_without_refresh_is_caught_up_with(spark, scratch, landed):
    root, marts = landed
    files = listing(spark, {"RDRJ2501.dbc": archive([record(N_AIH="4", DIAS_PERM="9")])})
    ingest.reload_republished_files(spark, root, files, f"{scratch}/work", outdated_root=refresh.outdated_path(marts))
    assert refresh.corrected_partitions(spark, marts) == [(2025, "RJ")]
    none = listing(spark, {"notes.txt": b""})
    found = refresh.incremental_mart_refresh(spark, none, None, root, LOOKUP, marts)
    assert {tuple(r) for r in found.collect()} == rebuilt(spark, root, scratch)
    assert refresh.corrected_partitions(spark, marts) == []


@pytest.mark.parametrize(
    "text",
    [
        csv_bytes([record()]).replace(b'","', b'", "', 1),
        csv_bytes([record()]).replace(b"\n", b"\n\n", 1),
        csv_bytes([record()]) + b"\n",
        b"x" * 200_000,
    ],
    ids=["space-in-header", "blank-line", "blank-line-at-end", "long-header"],
)
def test_archives_with_a_padded_header_or_blank_lines_are_corrupt(spark, scratch, landed, text):
    with pytest.raises(archives.ArchiveError):
        archives.decode_gzip_csv(gzip.compress(text))
    files = listing(spark, {"RDSP2501.dbc": gzip.compress(text)})
    assert ingest.validate_archives(files, tables.scan_partitioned(spark, landed[0])).count() == 1
    before = part_files(landed[0])
    assert ingest.reload_republished_files(spark, landed[0], files, f"{scratch}/work").count() == 1
    assert part_files(landed[0]) == before


# Every version of a file


def published(spark, files: list[tuple[str, int, bytes]]):
    """A listing of files with the day of June 2025 on which each was published."""
    rows = [(f"/landing/{day}/{name}", name, datetime(2025, 6, day, tzinfo=timezone.utc), len(c), c) for name, day, c in files]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_history_gives_the_table_as_of_any_time(spark, scratch):
    rows = [
        (key("RDSP2501"), 2025, "SP", record(N_AIH="a")),
        (key("RDSP2501"), 2025, "SP", record(N_AIH="a")),
        (key("RDRJ1901", 2019), 2019, "RJ", record(N_AIH="old")),
        (key("RDMG2501"), 2025, "MG", record(N_AIH="stays")),
    ]
    landed = landed_rows(spark, rows)
    first = [("RDSP2501.dbc", 3, archive([record(N_AIH="b")])), ("RDRJ1901.dbc", 5, archive([])), ("RDMG2501.dbc", 5, b"broken")]
    second = [("RDSP2501.dbc", 9, archive([record(N_AIH="c"), record(N_AIH="d")])), ("RDAC2501.dbc", 9, archive([record()]))]
    root = f"{scratch}/history"
    for files in (first, first + second, second):
        quarantine = history.record_corrections(spark, landed, published(spark, files), root).collect()
        assert [r.path for r in quarantine] == ["/landing/5/RDMG2501.dbc"]
    versions = history.admissions_history(spark, landed, root)
    days = [(r.N_AIH, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.collect()]
    assert sorted(days, key=str) == sorted(
        [("a", None, 3), ("a", None, 3), ("b", 3, 9), ("c", 9, None), ("d", 9, None), ("old", None, 5), ("stays", None, None)], key=str
    )

    def numbers(day: int | None) -> list[str]:
        time = day and datetime(2025, 6, day, tzinfo=timezone.utc)
        return sorted(r.N_AIH for r in history.admissions_as_of(versions, time).collect())

    assert numbers(None) == ["a", "a", "old", "stays"]
    assert numbers(2) == ["a", "a", "old", "stays"]
    assert numbers(3) == ["b", "old", "stays"]
    assert numbers(8) == ["b", "stays"]
    assert numbers(30) == ["c", "d", "stays"]
    assert versions.columns == [*ADMISSION_COLUMNS, "valid_from", "valid_to"]


def test_history_without_corrections_is_the_landed_table(spark, scratch):
    landed = landed_rows(spark, [(key("RDSP2501"), 2025, "SP", record(N_AIH="a"))])
    assert history.record_corrections(spark, landed, published(spark, []), f"{scratch}/history").count() == 0
    row = history.admissions_history(spark, landed, f"{scratch}/history").first()
    assert (row.N_AIH, row.valid_from, row.valid_to) == ("a", None, None)


# Cached marts

TWO_SESSIONS = """
import sys
from leito.session import build_session
from leito.sources import tables
for _ in range(2):
    spark = build_session("local[2]", conf={"spark.ui.enabled": "false"})
    mart = tables.MartCache.open(spark, sys.argv[1]).get("mart_total_cost")
    print("rows", mart.count(), tables.MartCache.open(spark, sys.argv[1]).get("mart_total_cost") is mart)
    spark.stop()
"""


def test_cached_marts_survive_a_new_session_in_the_same_process(landed):
    env = os.environ | {"PYTHONPATH": str(Path(tables.__file__).resolve().parent.parent.parent)}
    done = subprocess.run([sys.executable, "-c", TWO_SESSIONS, landed[1]], env=env, capture_output=True, text=True, timeout=300)
    assert [line for line in done.stdout.splitlines() if line.startswith("rows")] == ["rows 4 True"] * 2, done.stderr[-2000:]


def test_a_record_without_values_is_no_blank_line():
    empty = dict.fromkeys(RAW_COLUMNS)
    table = archives.decode_gzip_csv(archive([record(), empty, record(CEP="a\n\nb")]))
    assert table["CEP"].to_pylist() == ["1", None, "a\n\nb"]
