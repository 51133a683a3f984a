"""Files in the source's native format, and loading everything from files. All records are made up."""

from __future__ import annotations

from pathlib import Path

import pytest

from leito.plans import refresh
from leito.schemas import RAW_COLUMNS
from leito.sources import tables
from leito.sources.archives import ArchiveError
from leito.sources.native import explode, read_native
from tests.helpers import archive, landed_rows, listing, record

WIDTH = 14
NUMBERS = {"VAL_TOT", "DIAS_PERM", "MORTE", "IDADE"}
# The end of imploded data: a copy's flag bit, the last length code and its eight extra bits.
END = "1" + "0000000" + "11111111"


def implode(data: bytes) -> bytes:
    """Imploded data made of literals only."""
    bits = "".join("0" + f"{byte:08b}"[::-1] for byte in data) + END
    bits += "0" * (-len(bits) % 8)
    return bytes([0, 6]) + bytes(int(bits[i : i + 8][::-1], 2) for i in range(0, len(bits), 8))


def native(records: list[dict], deleted: tuple[int, ...] = (), columns=("UF_ZI", *reversed(RAW_COLUMNS))) -> bytes:
    fields = b"".join(
        name.encode().ljust(11, b"\0") + (b"N" if name in NUMBERS else b"C") + bytes(4) + bytes([WIDTH]) + bytes(15)
        for name in columns
    )
    size = 1 + WIDTH * len(columns)
    head = b"\3\x19\1\1" + len(records).to_bytes(4, "little") + (33 + len(fields)).to_bytes(2, "little")
    body = b""
    for i, values in enumerate(records):
        body += b"*" if i in deleted else b" "
        for name in columns:
            text = values.get(name) or ""
            body += (text.rjust(WIDTH) if name in NUMBERS else text.ljust(WIDTH)).encode()
    return head + size.to_bytes(2, "little") + bytes(20) + fields + b"\r" + b"sum!" + implode(body + b"\x1a")


def test_copies_that_overlap_themselves_are_expanded():
    data = bytes.fromhex("00048224258f807f")
    assert b"".join(explode(data)) == b"AIAIAIAIAIAIA"
    with pytest.raises(ArchiveError):
        list(explode(data[:4]))


def test_long_data_come_in_blocks():
    data = bytes(range(256)) * 100
    blocks = list(explode(implode(data), block_bytes=1000))
    assert len(blocks) > 3 and b"".join(blocks) == data


def test_records_keep_their_text_without_the_padding():
    rows = [record(DIAG_PRINC=" J18", VAL_TOT="7.50"), record(), record(CNES=None, MORTE=None, VAL_TOT="1.00 ")]
    (table,) = read_native(native(rows, deleted=(1,)))
    assert table.column_names == RAW_COLUMNS
    assert table.to_pylist() == [rows[0], rows[2] | {"VAL_TOT": "1.00 "}]


def test_damaged_files_are_refused():
    whole = native([record(), record()])
    wrong_count = whole[:4] + b"\3" + whole[5:]
    for content in (b"", whole[:200], whole[:-40], wrong_count, native([record()], columns=("N_AIH",)), archive([record()])):
        with pytest.raises(ArchiveError):
            list(read_native(content))


def test_everything_is_set_up_from_files_and_a_rerun_lands_nothing(spark, scratch):
    folder = Path(scratch) / "files"
    folder.mkdir()
    (folder / "RDSP2501.dbc").write_bytes(native([record(), record(MORTE="1")]))
    (folder / "rdrj2502.dbc").write_bytes(native([record(DIAG_PRINC="Z99", VAL_TOT="5.25")]))
    for name in ("RDSP2412.dbc", "ERSP2501.dbc"):
        (folder / name).write_bytes(native([record()]))
    chapters = Path(scratch) / "chapters.csv"
    chapters.write_text('chapter,range_start,range_end,description\nX,J00,J99,"Lungs, ""airways"""\n')
    places = [str(folder), str(chapters), f"{scratch}/admissions", f"{scratch}/marts"]
    expected = {(2025, "SP", "J18", 'Lungs, "airways"', 4.0, 200.0, 50.0, 2), (2025, "rj", "Z99", None, 4.0, 5.25, 0.0, 1)}
    for _ in range(2):
        assert {tuple(r) for r in refresh.initial_load(spark, *places).collect()} == expected
        assert tables.scan_partitioned(spark, places[2]).count() == 3


def test_refresh_shows_how_the_dashboard_changes(spark, scratch):
    from leito.sources.chapters import ChapterLookup

    base = landed_rows(spark, [("year=2025/state=SP/RDSP2501.parquet", 2025, "SP", record(DIAG_PRINC="J18", VAL_TOT="10.00"))])
    files = {"RDSP2502.dbc": archive([record(DIAG_PRINC="A90", VAL_TOT="30.00")])}
    lookup = ChapterLookup([("X", "J00", "J99", "Lungs")])
    changes = refresh.dashboard_refresh_changes(
        spark, listing(spark, files), base, f"{scratch}/admissions", lookup, f"{scratch}/marts"
    )
    got = {r.diag_princ: (r.prev_rank, r.prev_value, r["rank"], r.value) for r in changes.where("chart = 'total_cost'").collect()}
    assert got == {"J18": (1, 10.0, 2, 10.0), "A90": (None, None, 1, 30.0)}
    assert list(tables.MartCache._open) == [f"{scratch}/marts"]
