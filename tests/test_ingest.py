"""Landing: file names, pending files, exactly-once appends, corrupt and republished files."""

from __future__ import annotations

import gzip

import pytest

from leito.plans import ingest
from leito.sources import archives, landing, tables
from leito.streaming import landing as stream_landing
from tests.helpers import archive, csv_bytes, landed_rows, listing, record


def test_manifest_parses_names_as_the_monthly_form(spark):
    files = {
        "RDSP2501.dbc": b"x",
        "rdrj2502.DBC": b"x",
        "RDsp2503.dbc": b"x",
        "RDSP9912.dbc": b"x",
        "RDSP6801.dbc": b"x",
        "RDSP2501a.dbc": b"x",
        "ERSP2501.dbc": b"x",
        "RDSP25X1.dbc": b"x",
        "notes.txt": b"x",
    }
    got = {r.file_name: (r.state, r.year, r.source_key) for r in landing.manifest(listing(spark, files)).collect()}
    assert got["RDSP2501.dbc"] == ("SP", 2025, "year=2025/state=SP/RDSP2501.parquet")
    assert got["rdrj2502.DBC"] == ("rj", 2025, "year=2025/state=rj/rdrj2502.DBC.parquet")
    assert got["RDsp2503.dbc"] == ("sp", 2025, "year=2025/state=sp/RDsp2503.parquet")
    assert got["RDSP9912.dbc"][1] == 1999
    assert got["RDSP6801.dbc"][1] == 2068
    for bad in ("RDSP2501a.dbc", "ERSP2501.dbc", "RDSP25X1.dbc", "notes.txt"):
        assert got[bad] == (None, None, None)
    names = {r.file_name for r in landing.filter_file_names(listing(spark, files)).collect()}
    assert names == {"RDSP2501.dbc", "rdrj2502.DBC", "RDsp2503.dbc", "RDSP9912.dbc", "RDSP6801.dbc"}
    eligible = {r.file_name for r in landing.eligible_files(listing(spark, files), 2025).collect()}
    assert eligible == {"RDSP2501.dbc", "rdrj2502.DBC", "RDsp2503.dbc", "RDSP6801.dbc"}


def test_decoder_keeps_text_exactly_and_reads_empty_fields_as_null():
    recs = [record(DIAG_PRINC=" j18 ", DIAS_PERM=None, VAL_TOT="0012.50"), record(CEP="")]
    table = archives.decode_gzip_csv(archive(recs))
    assert table.num_rows == 2
    assert table.column("DIAG_PRINC").to_pylist()[0] == " j18 "
    assert table.column("DIAS_PERM").to_pylist()[0] is None
    assert table.column("VAL_TOT").to_pylist()[0] == "0012.50"
    assert table.column("CEP").to_pylist()[1] == ""


@pytest.mark.parametrize(
    "content",
    [
        archive([record()])[:-10],
        b"plain text, not gzip",
        gzip.compress(csv_bytes([record()], header=["N_AIH"] + ["X"] * 24)),
        gzip.compress(csv_bytes([record()]) + b'"1","2"\n'),
        gzip.compress(b"\xff\xfe" + csv_bytes([record()])),
    ],
    ids=["truncated", "not-gzip", "header", "field-count", "not-utf8"],
)
def test_decoder_rejects_corrupt_archives(content):
    with pytest.raises(archives.ArchiveError):
        archives.decode_gzip_csv(content)


def _table_rows(spark, root):
    return sorted(tuple(r) for r in tables.scan_partitioned(spark, root).collect())


def test_incremental_ingest_lands_each_pending_file_once(spark, scratch):
    base = landed_rows(spark, [("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record(N_AIH="old"))])
    files = {
        # Already landed: new content must not be read.
        "RDSP2501.dbc": archive([record(N_AIH="changed")]),
        # Pending: two identical records are both kept.
        "RDSP2502.dbc": archive([record(N_AIH="a"), record(N_AIH="a")]),
        "rdrj2502.DBC": archive([record(N_AIH="b", DIAG_PRINC=None)]),
        # Too old, and not of the monthly form.
        "RDSP2412.dbc": archive([record(N_AIH="c")]),
        "RDSP2502a.dbc": archive([record(N_AIH="d")]),
    }
    root = f"{scratch}/admissions"
    added = ingest.incremental_ingest(spark, listing(spark, files), base, root, 2025).collect()
    assert sorted((r.source_key, r.N_AIH) for r in added) == [
        ("year=2025/state=SP/RDSP2502.parquet", "a"),
        ("year=2025/state=SP/RDSP2502.parquet", "a"),
        ("year=2025/state=rj/rdrj2502.DBC.parquet", "b"),
    ]
    assert [r.DIAG_PRINC for r in added if r.N_AIH == "b"] == [None]
    before = _table_rows(spark, root)
    again = ingest.incremental_ingest(spark, listing(spark, files), base, root, 2025)
    assert again.count() == 0
    assert _table_rows(spark, root) == before
    # A later month of a landed partition is appended beside the earlier one.
    files["RDSP2503.dbc"] = archive([record(N_AIH="e")])
    ingest.incremental_ingest(spark, listing(spark, files), base, root, 2025)
    keys = {r.source_key for r in tables.scan_partitioned(spark, root).collect()}
    assert keys == {
        "year=2025/state=SP/RDSP2502.parquet",
        "year=2025/state=SP/RDSP2503.parquet",
        "year=2025/state=rj/rdrj2502.DBC.parquet",
    }
    # Backfill: an earlier minimum year picks up the old month.
    ingest.incremental_ingest(spark, listing(spark, files), base, root, 2019)
    assert "year=2024/state=SP/RDSP2412.parquet" in {r.source_key for r in tables.scan_partitioned(spark, root).collect()}


def test_a_corrupt_pending_file_fails_the_run_and_commits_nothing(spark, scratch):
    files = {
        "RDSP2501.dbc": archive([record(N_AIH="a")]),
        "RDSP2502.dbc": archive([record(N_AIH="b")])[:-10],
    }
    root = f"{scratch}/admissions"
    with pytest.raises(Exception):
        ingest.incremental_ingest(spark, listing(spark, files), None, root, 2025)
    assert not tables.table_exists(spark, root) or tables.scan_partitioned(spark, root).count() == 0
    # Once the file is republished intact, a rerun lands both files once.
    files["RDSP2502.dbc"] = archive([record(N_AIH="b")])
    added = ingest.incremental_ingest(spark, listing(spark, files), None, root, 2025)
    assert sorted(r.N_AIH for r in added.collect()) == ["a", "b"]
    assert ingest.incremental_ingest(spark, listing(spark, files), None, root, 2025).count() == 0


def test_validate_archives_reports_only_corrupt_monthly_files(spark):
    files = {
        "RDSP2501.dbc": archive([record()]),
        "RDSP2502.dbc": archive([record()])[:-10],
        "RDSP1901.dbc": b"not gzip",
        "notes.txt": b"not gzip either",
    }
    landed = landed_rows(spark, [("year=2025/state=SP/RDSP2502.parquet", 2025, "SP", record())])
    got = {(r.file_name, r.landed) for r in ingest.validate_archives(listing(spark, files), landed).collect()}
    assert got == {("RDSP2502.dbc", True), ("RDSP1901.dbc", False)}


def test_reload_republished_files_replaces_decodable_files_only(spark, scratch):
    root = f"{scratch}/admissions"
    rows = [
        ("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record(N_AIH="old1")),
        ("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record(N_AIH="old1b")),
        ("year=2025/state=SP/RDSP2502.parquet", 2025, "SP", record(N_AIH="keep")),
        ("year=2025/state=RJ/RDRJ2501.parquet", 2025, "RJ", record(N_AIH="bad-stays")),
    ]
    tables.write_partitioned(landed_rows(spark, rows), root)
    files = {
        "RDSP2501.dbc": archive([record(N_AIH="new1")]),
        "RDRJ2501.dbc": archive([record()])[:-10],
        "RDSP2503.dbc": archive([record(N_AIH="not-landed")]),
    }
    for run in range(2):
        quarantine = ingest.reload_republished_files(spark, root, listing(spark, files), f"{scratch}/work{run}")
        assert [r.path for r in quarantine.collect()] == ["/landing/RDRJ2501.dbc"]
        got = sorted(r.N_AIH for r in tables.scan_partitioned(spark, root).collect())
        assert got == ["bad-stays", "keep", "new1"]


def test_landing_stream_lands_each_file_once_across_restarts_and_batch_runs(spark, scratch):
    listing_root = f"{scratch}/listing"
    root = f"{scratch}/admissions"
    checkpoint = f"{scratch}/checkpoint"
    first = {"RDSP2501.dbc": archive([record(N_AIH="a")])}
    listing(spark, first).write.mode("append").parquet(listing_root)
    q = stream_landing.start_landing_stream(
        stream_landing.stream_stored_listing(spark, listing_root), None, root, checkpoint, 2025
    )
    q.awaitTermination()
    # A batch run in between lands a second file.
    second = {"RDSP2502.dbc": archive([record(N_AIH="b")])}
    ingest.incremental_ingest(spark, listing(spark, {**first, **second}), None, root, 2025)
    # New listing files arrive: the second is listed again, a third is new.
    listing(spark, {**second, "RDSP2503.dbc": archive([record(N_AIH="c")])}).write.mode("append").parquet(
        listing_root
    )
    q = stream_landing.start_landing_stream(
        stream_landing.stream_stored_listing(spark, listing_root), None, root, checkpoint, 2025
    )
    q.awaitTermination()
    got = sorted(r.N_AIH for r in tables.scan_partitioned(spark, root).collect())
    assert got == ["a", "b", "c"]
    # Replaying a batch (the same listing again) lands nothing.
    stream_landing.land_batch(listing(spark, {**first, **second}), None, root, 2025)
    assert tables.scan_partitioned(spark, root).count() == 3


def test_pending_files_compare_source_keys_exactly(spark):
    files = {"RDSP2501.dbc": b"x", "RDsp2501.dbc": b"x"}
    landed = landed_rows(spark, [("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record())])
    eligible = landing.eligible_files(listing(spark, files), 2025)
    got = [r.file_name for r in landing.pending_files(eligible, landing.landed_keys(landed)).collect()]
    assert got == ["RDsp2501.dbc"]
    status = {
        r.file_name: r.status
        for r in landing.landing_reconciliation(listing(spark, files), landed, 2025).collect()
    }
    assert status == {"RDSP2501.dbc": "landed", "RDsp2501.dbc": "pending"}
