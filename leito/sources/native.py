"""Decoding of monthly files in the source's native format.

A file is a dBase III table whose header stands as it is, followed by a four-byte
checksum and the records, compressed with the implode method of the PKWARE Data
Compression Library: literals and copies from a window of at most 4,096 bytes. The
records are decompressed and parsed a block at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from leito.schemas import RAW_COLUMNS
from leito.sources.archives import BLOCK_BYTES, ArchiveError

# As in leito.sources.archives: Python workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bits of each symbol's code, as (bits, number of symbols) in symbol order.
_LENGTH_CODE = ((2, 1), (3, 3), (4, 3), (5, 4), (6, 3), (7, 2))
_DISTANCE_CODE = ((2, 1), (4, 2), (5, 4), (6, 15), (7, 26), (8, 16))
# Extra bits of each length symbol. Symbol 0 stands for length 3 and symbol 1 for 2.
_EXTRA_BITS = (0,) * 8 + (1, 2, 3, 4, 5, 6, 7, 8)
_SHORTEST = (3, 2, *accumulate((1 << bits for bits in _EXTRA_BITS[2:-1]), initial=4))
_END_LENGTH = 519
_WINDOW = 4096
# Compressed bytes whose words are made together.
_PIECE = 1 << 16
_DELETED = ord("*")


def _lookup(code: tuple[tuple[int, int], ...], width: int) -> list[tuple[int, int]]:
    """(symbol, bits used) for every value of the next ``width`` bits, lowest first.

    The code is canonical, sent first bit first and with every bit inverted.
    """
    table = [(0, 0)] * (1 << width)
    word, symbol = 0, 0
    for bits, symbols in code:
        for _ in range(symbols):
            start = word >> (width - bits)
            sent = int(f"{start:0{bits}b}"[::-1], 2) ^ ((1 << bits) - 1)
            for rest in range(1 << (width - bits)):
                table[rest << bits | sent] = (symbol, bits)
            word, symbol = word + (1 << (width - bits)), symbol + 1
    return table


def _copy_lengths() -> list[tuple[int, int]]:
    """(length, bits used) of the literal or copy in the next 16 bits; a literal byte stands as 0 or less."""
    steps = [(0, 0)] * (1 << 16)
    steps[::2] = [(-(bits >> 1 & 255), 9) for bits in range(0, 1 << 16, 2)]
    symbols = _lookup(_LENGTH_CODE, 7)
    for bits in range(1, 1 << 16, 2):
        symbol, used = symbols[bits >> 1 & 127]
        more = _EXTRA_BITS[symbol]
        steps[bits] = (_SHORTEST[symbol] + (bits >> used + 1 & (1 << more) - 1), 1 + used + more)
    return steps


def _distances(low: int) -> list[tuple[int, int]]:
    """(distance, bits used) for every value of the next bits, of which the ``low`` last ones aren't coded."""
    symbols = _lookup(_DISTANCE_CODE, 8)
    coded = (symbols[bits & 255] for bits in range(1 << 8 + low))
    return [((symbol << low | bits >> used & (1 << low) - 1) + 1, used + low) for bits, (symbol, used) in enumerate(coded)]


_STEPS = _copy_lengths()
_DISTANCES = {low: _distances(low) for low in (2, 4, 5, 6)}


def _words(data: bytes, start: int, count: int) -> list[int]:
    """The 40 bits that begin at each of ``count`` bytes; zeros follow the end of the data."""
    octets = np.frombuffer(data[start : start + count + 4].ljust(count + 4, b"\0"), np.uint8).astype(np.int64)
    return sum(octets[i : i + count] << 8 * i for i in range(5)).tolist()


def explode(data: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Decompress imploded data, about ``block_bytes`` at a time.

    A literal or copy takes 30 bits at most, so one word holds all of it wherever in a
    byte it begins, and two lookups give a copy's length and distance.
    """
    if len(data) < 2 or data[0] != 0 or data[1] not in (4, 5, 6):
        raise ArchiveError("not imploded data with plain literals")
    steps, near, far = _STEPS, _DISTANCES[2], _DISTANCES[data[1]]
    far_mask = len(far) - 1
    out, sent, at, length = bytearray(), 0, 16, 0
    while length != _END_LENGTH:
        first = at >> 3
        count = min(_PIECE, block_bytes, len(data) - first)
        if count <= 0:
            raise ArchiveError("compressed data end too early")
        words, at, end = _words(data, first, count), at & 7, 8 * count
        while at < end:
            word = words[at >> 3] >> (at & 7)
            length, used = steps[word & 65535]
            at += used
            if length <= 0:
                out.append(-length)
                continue
            if length == _END_LENGTH:
                break
            word >>= used
            distance, used = near[word & 1023] if length == 2 else far[word & far_mask]
            at += used
            start = len(out) - distance
            if start < 0:
                raise ArchiveError("a copy reaches before the start of the data")
            if distance >= length:
                out += out[start : start + length]
            else:
                out += (out[start:] * (length // distance + 1))[:length]
        at += 8 * first
        if len(out) - sent >= block_bytes + _WINDOW:
            yield bytes(out[sent:])
            out = out[-_WINDOW:]
            sent = len(out)
    if at > 8 * len(data):
        raise ArchiveError("compressed data end too early")
    yield bytes(out[sent:])


def _fields(header: bytes) -> dict[str, tuple[str, int, int]]:
    """Type, first byte and end of every field in a record."""
    fields, start = {}, 1
    for at in range(32, len(header) - 31, 32):
        if header[at] == 0x0D:
            break
        name = header[at : at + 11].split(b"\0")[0].decode("ascii", "replace")
        fields[name] = (chr(header[at + 11]), start, start + header[at + 16])
        start += header[at + 16]
    return fields


def read_native(content: bytes) -> Iterator[pa.Table]:
    """Decode one native file into tables of the 25 raw columns as text.

    Text loses the spaces that fill it up on the right, a number those on its
    left, and a field of spaces only is null. Deleted records are left out, as are
    other columns. Raises ``ArchiveError``, maybe after some tables, for content
    that is not such a file, lacks a column, or has not as many records as its header says.
    """
    count, header_size, size = (int.from_bytes(content[a:b], "little") for a, b in ((4, 8), (8, 10), (10, 12)))
    fields = _fields(content[:header_size])
    missing = [c for c in RAW_COLUMNS if c not in fields]
    if len(content) < header_size + 6 or missing or size != max(end for _, _, end in fields.values()):
        raise ArchiveError(f"not a native admission file; missing columns: {missing}")
    rest = b""
    for block in explode(content[header_size + 4 :]):
        block = rest + block
        whole = min(len(block) // size, count)
        count -= whole
        rest = block[whole * size :]
        rows = np.frombuffer(block, np.uint8, whole * size).reshape(whole, size)
        rows = rows[rows[:, 0] != _DELETED]
        if len(rows):
            yield pa.table({name: _text(rows, *fields[name]) for name in RAW_COLUMNS})
    if count or rest not in (b"", b"\x1a"):
        raise ArchiveError("not as many records as the header says")


def _text(rows: np.ndarray, kind: str, start: int, end: int) -> pa.Array:
    values = pa.py_buffer(np.ascontiguousarray(rows[:, start:end]))
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(end - start), len(rows), [None, values])
    try:
        text = fixed.cast(pa.binary()).cast(pa.string())
    except pa.ArrowInvalid as exc:
        raise ArchiveError(f"text is not ASCII: {exc}") from exc
    text = pc.utf8_ltrim(text, " ") if kind == "N" else pc.utf8_rtrim(text, " ")
    return pc.if_else(pc.equal(text, ""), pa.scalar(None, pa.string()), text)
