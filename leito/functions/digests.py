"""Digests that stand for whole records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of all values of a record: equal only for records equal in every column, nulls included.

    Each value's length stands before the text, so that neither nulls nor values that
    run into each other can make two records look alike. Finding exact repeats by the digest
    and the few columns a report needs takes a fraction of the memory that whole records take.
    """
    values = [F.col(c).cast("string") for c in columns]
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(v), F.lit(-1)).cast("string") for v in values])
    return F.unhex(F.sha2(F.concat_ws("", lengths, F.lit(":"), *values), 256))
