"""Column expressions for typing and deriving admission measures.

Every function returns a native ``Column`` so the work stays inside Spark's
generated code; none of them runs Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from leito.functions._util import col

# Plain integer and plain decimal forms accepted by the strict conversions,
# applied after surrounding spaces are removed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trimmed(c) -> Column:
    """Text with surrounding spaces removed."""
    return F.trim(col(c))


def is_plain_integer(c) -> Column:
    """True when the trimmed text is an optional sign and digits; null for null."""
    return trimmed(c).rlike(INTEGER_PATTERN)


def is_plain_decimal(c) -> Column:
    """True when the trimmed text is an optional sign and a decimal number."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def parse_long(c) -> Column:
    """Lenient integer: trimmed text as a 64-bit integer, null when not plain."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_double(c) -> Column:
    """Lenient decimal: trimmed text as a double, null when not a plain number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """Lenient exact decimal: trimmed text as ``decimal(precision, scale)``."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def strict_long(c, name: str) -> Column:
    """Trimmed text as a 64-bit integer; any other non-null text fails the job.

    Leading zeros are accepted ('004' is 4) and null stays null. The error is
    raised on the executors, so a bad value stops the query wherever it runs.
    """
    return _strict(c, INTEGER_PATTERN, "long", f"{name} is not an integer")


def strict_double(c, name: str) -> Column:
    """Trimmed text as a double; text that is not a plain decimal fails the job."""
    return _strict(c, DECIMAL_PATTERN, "double", f"{name} is not a decimal number")


def _strict(c, pattern: str, kind: str, message: str) -> Column:
    """The text converted if it matches, null for null, an error for all else; it is matched once."""
    raw = col(c)
    text = F.trim(raw)
    error = F.raise_error(F.concat(F.lit(f"{message}: '"), raw, F.lit("'")))
    return F.when(text.rlike(pattern), F.coalesce(text.try_cast(kind), error)).when(raw.isNotNull(), error)


def round_half_away(x, digits: int = 2) -> Column:
    """``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` in double arithmetic.

    Halves round away from zero, and the result is the same on every engine
    that follows IEEE doubles, unlike ``round`` on a double.
    """
    x = col(x)
    scale = float(10**digits)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / F.lit(scale)


def cost_per_day(val_tot="val_tot", dias_perm="dias_perm") -> Column:
    """Cost over days, rounded to cents; null for a zero stay or a null input."""
    days = col(dias_perm)
    return F.when(days != 0, round_half_away(col(val_tot) / days))


def length_category(dias_perm="dias_perm") -> Column:
    """'short' under 3 days, 'medium' for 3 to 10, otherwise 'long' (null included)."""
    d = col(dias_perm)
    return (
        F.when(d < 3, F.lit("short"))
        .when(d.between(3, 10), F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def diagnosis_prefix(diag_princ="diag_princ") -> Column:
    """First three characters of the code, untrimmed and case as stored."""
    return F.substring(col(diag_princ), 1, 3)


def to_cents(value, scale: int = 2) -> Column:
    """A double cost with at most ``scale`` decimals as an exact whole number of units.

    Summing these 64-bit integers is exact and independent of row order; an
    overflow raises under ANSI arithmetic instead of silently wrapping.
    """
    return F.round(col(value) * F.lit(float(10**scale))).cast("long")


def from_cents(total, scale: int = 2) -> Column:
    """Exact cent total back to the double nearest to its decimal value.

    The point is moved in decimal arithmetic, so only the last step rounds.
    """
    return (col(total).cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast("double")


def age_band(idade="idade", width: int = 10) -> Column:
    """Lower bound of the ten-year band holding the age; null for null."""
    return (F.floor(col(idade) / F.lit(width)) * F.lit(width)).cast("long")


def yyyymmdd_date(c) -> Column:
    """A trimmed ``YYYYMMDD`` text as a date; null when absent or not a real date."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def month_index(year, month) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return col(year) * F.lit(12) + col(month) - F.lit(1)
