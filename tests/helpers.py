"""Builders of small, made-up landing listings and admission rows for tests."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone

from leito.schemas import ADMISSION_SCHEMA, LISTING_SCHEMA, RAW_COLUMNS


def record(**values) -> dict:
    """One raw record: every raw column as text, defaults for the unnamed ones."""
    row = {c: "1" for c in RAW_COLUMNS}
    row.update(N_AIH="3525100000001", DIAG_PRINC="J18", DIAS_PERM="4", VAL_TOT="100.00", MORTE="0")
    row.update(values)
    return row


def csv_bytes(records: list[dict], header: list[str] | None = None) -> bytes:
    """Records as the source files write them: quoted values, null as an empty field."""
    lines = [",".join(f'"{h}"' for h in (header or RAW_COLUMNS))]
    for r in records:
        lines.append(",".join("" if r[c] is None else f'"{r[c]}"' for c in RAW_COLUMNS))
    return "\n".join(lines).encode("utf-8") + b"\n"


def archive(records: list[dict]) -> bytes:
    return gzip.compress(csv_bytes(records))


def listing_rows(files: dict[str, bytes]) -> list[tuple]:
    """Listing rows (path, file_name, modification_time, length, content)."""
    when = datetime(2025, 6, 1, tzinfo=timezone.utc)
    return [(f"/landing/{name}", name, when, len(content), content) for name, content in files.items()]


def listing(spark, files: dict[str, bytes]):
    return spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)


def landed_rows(spark, rows: list[tuple[str, int, str, dict]]):
    """An admission table from (source_key, year, state, record) tuples."""
    data = [(key, year, state, *[rec[c] for c in RAW_COLUMNS]) for key, year, state, rec in rows]
    return spark.createDataFrame(data, ADMISSION_SCHEMA)
