"""The compiled range lookup against a brute-force search, on generated tables."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from leito.functions.ranges import KeyRange, check_disjoint, range_lookup

ALPHABET = string.ascii_uppercase[:6] + string.digits[:4]
codes = st.text(alphabet=ALPHABET, min_size=0, max_size=4)


@st.composite
def disjoint_ranges(draw):
    """Sorted distinct bounds paired up into disjoint inclusive ranges, gaps allowed."""
    bounds = sorted(set(draw(st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=3), min_size=2, max_size=16))))
    pairs = []
    i = 0
    while i + 1 < len(bounds):
        pairs.append((bounds[i], bounds[i + 1]))
        i += draw(st.integers(min_value=2, max_value=3))
    return [KeyRange(a, b, (f"r{k}",)) for k, (a, b) in enumerate(pairs)]


def brute_force(key, ranges):
    if key is None:
        return None
    hits = [r.values[0] for r in ranges if r.start.encode() <= key.encode() <= r.end.encode()]
    return hits[0] if hits else None


@settings(max_examples=25, deadline=None)
@given(ranges=disjoint_ranges(), keys=st.lists(st.one_of(st.none(), codes), min_size=1, max_size=30))
def test_lookup_equals_brute_force(spark, ranges, keys):
    ordered = check_disjoint(ranges)
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(range_lookup("k", ordered, ("name",)).getField("name")).collect()]
    assert got == [brute_force(k, ordered) for k in keys]
