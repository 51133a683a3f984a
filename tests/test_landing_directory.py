"""Landing from a real folder, the chapter CSV, and repairs after interrupted or empty files.

All records are made up for these tests.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leito.functions.measures import from_cents, strict_double, strict_long
from leito.operators import marts as M
from leito.plans import ingest, refresh
from leito.sources import archives, landing, tables
from leito.sources.chapters import ChapterLookup, load_chapter_seed, read_chapter_csv
from leito.streaming import landing as stream_landing
from tests.helpers import archive, csv_bytes, landed_rows, listing, record

CHAPTERS = [("X", "J00", "J99", "Respiratory, all kinds"), ("I", "A00", "B99", "Infections")]


def put_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_folder_lands_in_batch_and_as_a_stream(spark, tmp_path):
    files = {"RDSP2501.dbc": archive([record(N_AIH="a")]), "rdrj2502.dbc": archive([record(N_AIH="b")]), "notes.txt": b"x"}
    folder = put_files(tmp_path / "landing", files)
    added = ingest.incremental_ingest(spark, landing.list_directory(spark, folder), None, f"{tmp_path}/batch")
    assert sorted(r["N_AIH"] for r in added.collect()) == ["a", "b"]
    query = stream_landing.start_landing_stream(
        landing.stream_directory(spark, folder), None, f"{tmp_path}/stream", f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    landed = tables.scan_partitioned(spark, f"{tmp_path}/stream").collect()
    assert sorted(r["source_key"] for r in landed) == [
        "year=2025/state=SP/RDSP2501.parquet", "year=2025/state=rj/rdrj2502.parquet",
    ]


def test_chapter_csv_keeps_quoted_commas(spark, tmp_path):
    path = tmp_path / "chapters.csv"
    path.write_text('chapter,range_start,range_end,description\nX,J00,J99,"Respiratory, all kinds"\nI,A00,B99,Infections\n')
    assert sorted(tuple(r) for r in load_chapter_seed(read_chapter_csv(spark, str(path))).collect()) == sorted(CHAPTERS)


def test_long_range_tables_are_searched(spark):
    ranges = [(str(i), f"{i:05d}0"[:6], f"{i:05d}8"[:6], f"range {i}") for i in range(5000)]
    lookup = ChapterLookup(ranges)
    short = ChapterLookup(ranges[:100])
    codes = spark.createDataFrame([("000",), ("zzz",), (None,), ("",)], "diag_princ string")
    assert [r[0] for r in codes.select(lookup.chapter()).collect()] == [r[0] for r in codes.select(short.chapter()).collect()]
    wide = ChapterLookup([(f"c{a}", f"{a:03x}", f"{a:03x}", "d") for a in range(4096)] + [("last", "zz0", "zz9", "end")])
    found = spark.createDataFrame([("0ff1",), ("zz5",), ("zza",), (None,)], "diag_princ string").select(wide.chapter())
    assert [r[0] for r in found.collect()] == ["c255", "last", None, None]


def test_line_breaks_inside_quoted_values_survive_in_a_large_file():
    records = [record(N_AIH=f"{i}", DIAG_PRINC="J1\n8") for i in range(20_000)]
    content = csv_bytes(records)
    assert len(content) > 1 << 20
    table = archives.decode_gzip_csv(archive(records))
    assert table.num_rows == 20_000 and set(table.column("DIAG_PRINC").to_pylist()) == {"J1\n8"}


def test_text_ending_in_a_line_break_is_not_well_formed(spark):
    row = spark.createDataFrame([("RDSP2501.dbc\n", "5\n")], "file_name string, n string")
    assert landing.filter_file_names(row.withColumn("path", F.lit("p"))).count() == 0
    for convert in (strict_long, strict_double):
        with pytest.raises(Exception, match="is not a"):
            row.select(convert("n", "n")).collect()
        assert spark.createDataFrame([(" 007 ",), (None,)], "n string").select(convert("n", "n")).collect() == [(7,), (None,)]


def test_very_large_totals_round_once(spark):
    totals = [2**53 + 1, 9_007_199_254_740_993_3, 123_456_789_012_345_678, -(2**60) - 7, 5, None]
    found = spark.createDataFrame([(t,) for t in totals], "t long").select(from_cents("t")).collect()
    assert [r[0] for r in found] == [None if t is None else t / 100 for t in totals]


def test_marts_catch_up_after_a_run_that_stopped_before_them(spark, tmp_path):
    lookup, root, marts = ChapterLookup(CHAPTERS), f"{tmp_path}/table", f"{tmp_path}/marts"
    base = landed_rows(spark, [("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record())])
    refresh.materialize_marts(base, lookup, marts)
    files = listing(spark, {"RDSP2502.dbc": archive([record(), record()]), "RDRJ2501.dbc": archive([record()])})
    ingest.land_pending(spark, files, base, root)  # and no marts: the run stops here
    refreshed = refresh.incremental_mart_refresh(spark, files, base, root, lookup, marts).collect()
    assert {(r["state"], r["count_cases"]) for r in refreshed} == {("SP", 3), ("RJ", 1)}


def test_only_touched_partitions_are_read(spark, tmp_path):
    rows = [(f"year={y}/state=SP/x.parquet", y, "SP", record()) for y in (2023, 2024, 2025)]
    tables.write_partitioned(landed_rows(spark, rows), f"{tmp_path}/table")
    wanted = tables.only_partitions(tables.scan_partitioned(spark, f"{tmp_path}/table"), [(2024, "SP")])
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("PushedFilters")[0]
    assert "2024" in filters and "SP" in filters
    assert [r["year"] for r in wanted.collect()] == [2024]


def test_republished_file_without_records_removes_the_old_ones(spark, tmp_path):
    root = f"{tmp_path}/table"
    keys = [("year=2025/state=SP/RDSP2501.parquet", "SP"), ("year=2025/state=RJ/RDRJ2501.parquet", "RJ")]
    tables.write_partitioned(landed_rows(spark, [(key, 2025, state, record()) for key, state in keys]), root)
    files = listing(spark, {"RDSP2501.dbc": archive([])})
    for run in range(2):
        ingest.reload_republished_files(spark, root, files, f"{tmp_path}/work{run}")
        assert [r["state"] for r in tables.scan_partitioned(spark, root).collect()] == ["RJ"]


def test_rebuilding_the_marts_renews_the_cached_answers(spark, tmp_path):
    lookup, marts = ChapterLookup(CHAPTERS), f"{tmp_path}/marts"
    one = ("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record())
    for count in (1, 3):
        refresh.materialize_marts(landed_rows(spark, [one] * count), lookup, marts)
        cached = tables.MartCache.open(spark, marts).get("mart_mortality_rate")
        assert [r["count_cases"] for r in M.filter_min_cases(cached, 1).collect()] == [count]
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    for name in ("a", "b"):
        refresh.materialize_marts(landed_rows(spark, [one]), lookup, f"{tmp_path}/{name}")
        tables.MartCache.open(spark, f"{tmp_path}/{name}").get("mart_mortality_rate").count()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before
