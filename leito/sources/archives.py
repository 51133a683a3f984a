"""Decoding of monthly admission archives into raw text records.

A monthly file holds gzip-compressed CSV: a header naming the 25 raw columns
in table order, comma-separated, every value double-quoted, and a null
written as an empty unquoted field. Decoding runs on the executors through
``mapInArrow``: each task decompresses its files and parses them a block at a
time, so that a large file never stands decompressed in memory as a whole. No
file is split or shuffled between decoding and writing, and every file's records
land together.

A decoder is a plain function from a file's bytes to tables of records, one after
another. :mod:`leito.sources.native` has the one for the source's native format.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leito.schemas import ADMISSION_SCHEMA, RAW_COLUMNS

Decoder = Callable[[bytes], Iterator[pa.Table]]

# The decoding functions run in Python workers, which need not have this
# package installed: ship their code with each task instead of a reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveError(ValueError):
    """Raised when a file's content is not a decodable monthly archive."""


_STRING_TYPES = {c: pa.string() for c in RAW_COLUMNS}

#: Decompressed bytes that are parsed at a time.
BLOCK_BYTES = 8 << 20


def read_gzip_csv(content: bytes) -> Iterator[pa.Table]:
    """Decode one archive into tables of the 25 raw columns as text.

    Values keep their spaces; an empty unquoted field is null and a quoted
    empty field is an empty string. Raises ``ArchiveError``, maybe after some
    tables, for truncated or non-gzip content, text that is not UTF-8, a header
    other than exactly the 25 column names in order, or a record with another number
    of fields, such as a blank line.
    """
    try:
        header = gzip.GzipFile(fileobj=io.BytesIO(content)).readline().decode("utf-8")
        if next(csv.reader([header]), None) != RAW_COLUMNS:
            raise ArchiveError(f"unexpected header: {header[:200]!r}")
        reader = pacsv.open_csv(
            gzip.GzipFile(fileobj=io.BytesIO(content)),
            read_options=pacsv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES),
            parse_options=pacsv.ParseOptions(delimiter=",", quote_char='"', double_quote=True, newlines_in_values=True, ignore_empty_lines=False),
            convert_options=pacsv.ConvertOptions(
                column_types=_STRING_TYPES,
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
                check_utf8=True,
            ),
        )
        for batch in reader:
            # A blank line is read as a record without values, which may also be a line of commas only.
            if all(column.null_count for column in batch.columns) and _has_blank_line(content):
                raise ArchiveError("a blank line among the records")
            yield pa.Table.from_batches([batch])
    except UnicodeDecodeError as exc:
        raise ArchiveError(f"not UTF-8: {exc}") from exc
    except csv.Error as exc:
        raise ArchiveError(f"malformed header: {exc}") from exc
    except pa.ArrowInvalid as exc:
        raise ArchiveError(f"malformed CSV: {exc}") from exc
    except (OSError, EOFError, zlib.error) as exc:
        raise ArchiveError(f"not complete gzip data: {exc}") from exc


def _has_blank_line(content: bytes) -> bool:
    lines = io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(content)), "utf-8", newline="")
    return any(not fields for fields in csv.reader(lines))


def decode_gzip_csv(content: bytes) -> pa.Table:
    """All records of one archive as a single table."""
    empty = pa.schema(list(_STRING_TYPES.items())).empty_table()
    return pa.concat_tables([empty, *read_gzip_csv(content)])


_RECORD_ARROW_SCHEMA = pa.schema(
    [("source_key", pa.string()), ("year", pa.int64()), ("state", pa.string())]
    + [(c, pa.string()) for c in RAW_COLUMNS]
)

_REPORT_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("decode_error", pa.string()), ("is_record", pa.bool_())]
    + list(_RECORD_ARROW_SCHEMA)
)

_STATUS_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("decode_error", pa.string())])

DECODE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("decode_error", T.StringType()),
        T.StructField("is_record", T.BooleanType()),
    ]
    + list(ADMISSION_SCHEMA.fields)
)

FILE_STATUS_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("decode_error", T.StringType())]
)


def _tagged(table: pa.Table, key, year, state) -> pa.Table:
    n = table.num_rows
    cols = [
        pa.array([key] * n, pa.string()),
        pa.array([year] * n, pa.int64()),
        pa.array([state] * n, pa.string()),
        *[table.column(c).cast(pa.string()) for c in RAW_COLUMNS],
    ]
    return pa.Table.from_arrays(cols, schema=_RECORD_ARROW_SCHEMA)


def _decode_error(decoder: Decoder, content: bytes) -> str | None:
    """What keeps a file from decoding to its end, or None."""
    try:
        for _ in decoder(content):
            pass
    except ArchiveError as exc:
        return str(exc)
    return None


def _records(decoder: Decoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            for path, key, year, state, content in zip(
                rows["path"], rows["source_key"], rows["year"], rows["state"], rows["content"]
            ):
                try:
                    for table in decoder(content):
                        yield from _tagged(table, key, year, state).to_batches()
                except ArchiveError as exc:
                    raise ArchiveError(f"{path}: {exc}") from exc

    return run


def _report(decoder: Decoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            for path, key, year, state, content in zip(
                rows["path"], rows["source_key"], rows["year"], rows["state"], rows["content"]
            ):
                error = _decode_error(decoder, content)
                status = {name: [None] for name in _REPORT_ARROW_SCHEMA.names}
                status.update(path=[path], decode_error=[error], is_record=[False],
                              source_key=[key], year=[year], state=[state])
                yield pa.RecordBatch.from_pydict(status, schema=_REPORT_ARROW_SCHEMA)
                for table in decoder(content) if error is None else ():
                    n = table.num_rows
                    extra = [pa.array([path] * n, pa.string()), pa.nulls(n, pa.string()),
                             pa.array([True] * n, pa.bool_())]
                    columns = _tagged(table, key, year, state).columns
                    yield from pa.Table.from_arrays(extra + columns, schema=_REPORT_ARROW_SCHEMA).to_batches()

    return run


def _status(decoder: Decoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            paths = rows["path"]
            errors = [_decode_error(decoder, content) for content in rows["content"]]
            yield pa.RecordBatch.from_pydict({"path": paths, "decode_error": errors}, schema=_STATUS_ARROW_SCHEMA)

    return run


_FILE_INPUT = ["path", "source_key", "year", "state", "content"]


def decode_archives(files: DataFrame, decoder: Decoder = read_gzip_csv) -> DataFrame:
    """Records of every file: source_key, year, state and the 25 raw columns.

    ``files`` needs path, source_key, year, state and content. A file that
    does not decode fails the job, so a write of the result commits all
    files or none.
    """
    return files.select(*_FILE_INPUT).mapInArrow(_records(decoder), ADMISSION_SCHEMA)


def decode_archives_with_report(files: DataFrame, decoder: Decoder = read_gzip_csv) -> DataFrame:
    """Like :func:`decode_archives` but never failing.

    Each file yields one status row (``is_record`` false, ``decode_error``
    null when it decoded) followed by its records (``is_record`` true) when
    it decoded.
    """
    return files.select(*_FILE_INPUT).mapInArrow(_report(decoder), DECODE_REPORT_SCHEMA)


def archive_status(files: DataFrame, decoder: Decoder = read_gzip_csv) -> DataFrame:
    """(path, decode_error) for every file; ``decode_error`` is null when it decodes."""
    return files.select("path", "content").mapInArrow(_status(decoder), FILE_STATUS_SCHEMA)


def records_only(report: DataFrame) -> DataFrame:
    return report.where(F.col("is_record")).select(*[f.name for f in ADMISSION_SCHEMA.fields])
