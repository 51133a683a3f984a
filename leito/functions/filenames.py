"""Parsing of monthly admission-file names.

A monthly file is named ``RD`` + state + ``YYMM`` + ``.dbc``. The name decides
whether a file is eligible, which ``year=/state=`` partition it lands in and
its identity (``source_key``) in the landed table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leito.functions._util import col

# Whole name: RD, two letters, four digits, .dbc; letter case ignored everywhere.
MONTHLY_FILE_PATTERN = r"(?i)^RD[A-Z]{2}[0-9]{4}\.dbc\z"

# Two-digit years up to this value are 20xx, later ones 19xx.
YEAR_PIVOT = 68


def is_monthly_file(file_name="file_name") -> Column:
    """True when the whole name has the monthly admission-file form."""
    return col(file_name).rlike(MONTHLY_FILE_PATTERN)


def file_state(file_name="file_name") -> Column:
    """Characters 3-4 of a monthly name, case as written; null for other names."""
    name = col(file_name)
    return F.when(is_monthly_file(name), F.substring(name, 3, 2))


def expand_two_digit_year(yy) -> Column:
    """00-68 become 2000-2068 and 69-99 become 1969-1999."""
    yy = col(yy)
    return yy + F.when(yy <= YEAR_PIVOT, F.lit(2000)).otherwise(F.lit(1900))


def file_year(file_name="file_name") -> Column:
    """Year from characters 5-6 of a monthly name; null for other names."""
    name = col(file_name)
    yy = F.substring(name, 5, 2).try_cast("long")
    return F.when(is_monthly_file(name), expand_two_digit_year(yy)).cast("long")


def file_month(file_name="file_name") -> Column:
    """Month digits (characters 7-8) of a monthly name, unvalidated."""
    name = col(file_name)
    return F.when(is_monthly_file(name), F.substring(name, 7, 2).try_cast("int"))


def file_stem(file_name="file_name") -> Column:
    """The name with every lower-case '.dbc' removed; '.DBC' stays."""
    return F.replace(col(file_name), F.lit(".dbc"), F.lit(""))


def source_key(file_name="file_name") -> Column:
    """``year=<year>/state=<state>/<stem>.parquet`` for a monthly name, else null."""
    name = col(file_name)
    return F.when(
        is_monthly_file(name),
        F.format_string("year=%d/state=%s/%s.parquet", file_year(name), file_state(name), file_stem(name)),
    )


KEY_SUFFIX = ".parquet"


def key_stem(source_key_col="source_key") -> Column:
    """The file name inside a source_key without its '.parquet' suffix; '' without one.

    Plain string functions (last path element, then a fixed-length cut) keep
    this cheap enough to evaluate on every landed row.
    """
    name = F.substring_index(col(source_key_col), "/", -1)
    return F.when(
        name.endswith(KEY_SUFFIX), F.left(name, F.length(name) - F.lit(len(KEY_SUFFIX)))
    ).otherwise(F.when(name.isNotNull(), F.lit("")))


def key_month(source_key_col="source_key") -> Column:
    """Month of a landed file: characters 7-8 of its stem, null unless 1-12."""
    m = F.substring(key_stem(source_key_col), 7, 2).try_cast("int")
    return F.when(m.between(1, 12), m)
