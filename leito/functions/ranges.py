"""Lookup of a string key in a small table of disjoint, inclusive ranges.

The diagnosis-chapter table has a couple of dozen rows and does not grow. It is
collected once, checked to be disjoint and compiled into a balanced comparison
tree: each row costs about log2(ranges) string comparisons inside generated
code, with no join, no shuffle and no broadcast of the fact side. A table too
long for generated code is searched by a vectorised function instead. Comparisons are binary string comparisons, so lower-case or
padded codes match nothing, and short or malformed prefixes match whatever
range they sort into.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from leito.functions._util import col


# Ranges up to which the comparison tree is compiled.
MAX_COMPILED_RANGES = 4096


@dataclass(frozen=True)
class KeyRange:
    """One inclusive range ``[start, end]`` and the values it assigns."""

    start: str
    end: str
    values: tuple


class RangeTableError(ValueError):
    """Raised for a range table that is inverted or overlapping."""


def _utf8(s: str) -> bytes:
    return s.encode("utf-8")


def check_disjoint(ranges: Sequence[KeyRange]) -> list[KeyRange]:
    """Return the ranges sorted by start; raise if any is inverted or two overlap.

    Ordering is by UTF-8 bytes, which is how Spark compares strings.
    """
    for r in ranges:
        if r.start is None or r.end is None:
            raise RangeTableError(f"range with a missing bound: {r}")
        if _utf8(r.start) > _utf8(r.end):
            raise RangeTableError(f"inverted range {r.start!r} > {r.end!r}")
    ordered = sorted(ranges, key=lambda r: _utf8(r.start))
    for prev, nxt in zip(ordered, ordered[1:]):
        if _utf8(nxt.start) <= _utf8(prev.end):
            raise RangeTableError(
                f"overlapping ranges [{prev.start!r}, {prev.end!r}] and [{nxt.start!r}, {nxt.end!r}]"
            )
    return ordered


def range_lookup(key, ranges: Sequence[KeyRange], fields: Sequence[str]) -> Column:
    """Struct of ``fields`` from the range holding ``key``; null when none does.

    ``ranges`` must be disjoint (see :func:`check_disjoint`). The expression is
    a binary search: at each node the key is compared with the start of the
    middle range, so its depth is logarithmic in the number of ranges.
    """
    ordered = check_disjoint(ranges)
    key = col(key)
    if not ordered:
        return F.lit(None).cast(
            "struct<" + ",".join(f"{f}:string" for f in fields) + ">"
        )

    if len(ordered) > MAX_COMPILED_RANGES:
        return _searched(key, ordered, fields)

    def leaf(r: KeyRange) -> Column:
        value = F.struct(*[F.lit(v).cast("string").alias(f) for f, v in zip(fields, r.values)])
        return F.when((key >= F.lit(r.start)) & (key <= F.lit(r.end)), value)

    def build(lo: int, hi: int) -> Column:
        if hi - lo == 1:
            return leaf(ordered[lo])
        mid = (lo + hi) // 2
        return F.when(key < F.lit(ordered[mid].start), build(lo, mid)).otherwise(build(mid, hi))

    return build(0, len(ordered))


def _searched(key: Column, ordered: list[KeyRange], fields: Sequence[str]) -> Column:
    """The same lookup by binary search over the sorted starts, once per distinct key of a batch."""
    starts = [_utf8(r.start) for r in ordered]
    ends = [_utf8(r.end) for r in ordered]
    values = [r.values for r in ordered]

    def find(text: str | None) -> int:
        code = _utf8(text) if text is not None else b""
        at = bisect_right(starts, code) - 1
        return at if text is not None and at >= 0 and code <= ends[at] else -1

    @F.pandas_udf("int")
    def position(keys: pd.Series) -> pd.Series:
        return keys.map({k: find(k) for k in keys.unique()}).fillna(-1).astype("int32")

    @F.pandas_udf(", ".join(f"{f} string" for f in fields))
    def described(at: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([values[i] for i in at], columns=list(fields))

    at = position(key)
    return F.when(at >= 0, described(F.greatest(at, F.lit(0))))
