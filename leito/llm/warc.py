"""Write web pages as WARC archives, and read archives back past damage.

A payload that several pages share is stored once, in a response record; the
other pages become revisit records that point to it. The reader checks each
record's framing, length and payload digest. Where a check fails it searches for
the next place at which a whole record (or a gzip member with records) can be read,
goes on from there, and reports the bytes in between as a quarantined gap. A damaged
or truncated gzip member still gives its good records; gaps inside a member have the
member's place.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leito.llm.common import store

#: Bytes after which a writer closes an archive; a larger record has one of its own.
ARCHIVE_BYTES = 16 << 20
WARC_DATE = "2024-01-01T00:00:00Z"

_VERSION = b"WARC/1.1\r\n"
_START = re.compile(rb"(?=WARC/\d\.\d\r\n|\x1f\x8b\x08)")
_PAGE = "urn:page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC headers carry it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    head = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {re.sub(r'[\r\n]+', ' ', value)}\r\n" for name, value in head.items())
    return b"".join((_VERSION, lines.encode(), b"\r\n", block, b"\r\n\r\n"))


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names another page."""
    headers = {
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _record("response", headers, b"%sContent-Length: %d\r\n\r\n%s" % (_HTTP, len(payload), payload))
    headers |= {
        "WARC-Refers-To": f"<{_PAGE}{refers_to}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
    }
    return _record("revisit", headers, b"%sContent-Length: %d\r\n\r\n" % (_HTTP, len(payload)))


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: str = WARC_DATE
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under the new folder ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least ``min_bytes`` the one with the largest page_id is the
    response; smaller payloads are all responses. Rows that repeat that page_id
    are responses too; a row without a page_id is a response unless another page
    has its payload. Other columns are ignored.
    """
    docs = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    hashed = docs.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = (
        hashed.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
    )
    # Stored, so that Spark knows the table's size and doesn't shuffle the pages to join a small one.
    shared = store(repeated.drop("pages"), "payloads")
    decided = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("response_id").eqNullSafe(F.col("page_id")), F.col("response_id")).alias("refers_to")
    )

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if not held:
                    held.append(_record("warcinfo", {"WARC-Record-ID": "<urn:archive>", "WARC-Date": date}, b"format: WARC File Format 1.1\r\n"))
                held.append(page_record(page_id, url, html.encode(), refers_to, date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield _archive(held)
                    held, size = [], 0
        if held:
            yield _archive(held)

    decided.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string").alias("value")).write.option(
        "maxRecordsPerFile", 1
    ).option("lineSep", "\n").text(path)


def _archive(records: list[bytes]) -> pa.RecordBatch:
    """One row with a whole archive; the text writer adds the last line feed itself."""
    return pa.RecordBatch.from_arrays([pa.array([b"".join(records)[:-1]], pa.binary())], ["archive"])


@dataclass(frozen=True)
class Found:
    """A record read, or the bytes passed over (``kind`` is ``gap``)."""

    offset: int
    length: int
    kind: str
    headers: dict[str, str]
    payload: bytes = b""


def _read_record(data: bytes, at: int) -> Found | None:
    """The record that starts at ``at``, or None if any of its checks fails."""
    if not re.match(rb"WARC/\d\.\d\r\n", data[at : at + 10]):
        return None
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None
    headers = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        headers[name.decode("utf-8", "replace").lower()] = value.strip().decode("utf-8", "replace")
    size, start = headers.get("content-length", ""), head_end + 4
    if not (size.isascii() and size.isdigit()) or data[start + int(size) : start + int(size) + 4] != b"\r\n\r\n":
        return None
    block, kind = data[start : start + int(size)], headers.get("warc-type", "")
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    digest = headers.get("warc-payload-digest", "")
    if kind != "revisit" and digest.startswith("sha1:") and payload_digest(payload) != digest[5:]:
        return None
    if kind == "revisit":
        length = re.search(rb"(?i)^content-length:\s*(\d+)", block, re.M)
        headers["full-length"] = length[1].decode() if length else "0"
    return Found(at, start + int(size) + 4 - at, kind, headers, payload)


def _decompress(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` yields up to its end or to damage, where that is, and whether it is whole."""
    member, parts, size = zlib.decompressobj(31), [], 1 << 16
    while at < len(data) and not member.eof:
        before = member.copy()
        try:
            parts.append(member.decompress(data[at : at + size]))
            at = min(at + size, len(data))
        except zlib.error:
            if size == 1:
                break
            member, size = before, size // 16  # smaller steps get closer to the damage
    return b"".join(parts), at - len(member.unused_data), member.eof


def _read_at(data: bytes, at: int) -> tuple[list[Found], int] | None:
    """Records of the version line or gzip member at ``at`` and where they end, or None."""
    if data[at : at + 3] != b"\x1f\x8b\x08":
        record = _read_record(data, at)
        return ([record], at + record.length) if record else None
    inner, end, whole = _decompress(data, at)
    found = list(salvage(inner))
    if all(r.kind == "gap" for r in found):
        return None
    if not whole:  # damage can hide a member's end, so that the next one is taken for a part of it
        later = (m.start() for m in _START.finditer(data, at + 1, end))
        end = next((start for start in later if _read_at(data, start)), end)
    return [Found(at, end - at, r.kind, r.headers, r.payload) for r in found], end


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive that pass their checks, and the gaps between them."""
    at, lost = 0, 0
    while at < len(data):
        read = _read_at(data, at)
        if read is None:
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost < at:
            yield Found(lost, at - lost, "gap", {})
        yield from read[0]
        at = lost = read[1]
    if lost < len(data):
        yield Found(lost, len(data) - lost, "gap", {})


_RECORDS = (
    "archive string, offset long, length long, record_type string, page_id long, url string, "
    "refers_to long, payload_digest string, payload_bytes long"
)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records and gaps of every archive under ``path``, one row each.

    ``record_type`` is the WARC type, or ``gap`` for quarantined bytes, of which
    ``offset`` and ``length`` tell the place. Digest and size are those of the full
    payload, for revisits too. ``with_payload`` adds the bytes themselves. An
    empty archive gives no rows.
    """
    schema = _RECORDS + (", payload binary" if with_payload else "")

    def number(value: str) -> int | None:
        digits = value.strip("<>").removeprefix(_PAGE)
        return int(digits) if re.fullmatch(r"-?\d+", digits) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for r in salvage(content.as_py()):
                    size = None if r.kind == "gap" else int(r.headers.get("full-length", len(r.payload)))
                    digest = r.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    page_id, refers_to = (number(r.headers.get(h, "")) for h in ("warc-record-id", "warc-refers-to"))
                    row = (archive, r.offset, r.length, r.kind, page_id, r.headers.get("warc-target-uri"), refers_to, digest, size)
                    rows.append((*row, r.payload) if with_payload else row)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow
                    )

    target = StructType.fromDDL(schema)
    arrow = to_arrow_schema(target)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, target)
