"""Native column expressions used by the operators."""

from leito.functions.filenames import (
    expand_two_digit_year,
    file_month,
    file_state,
    file_stem,
    file_year,
    is_monthly_file,
    key_month,
    key_stem,
    source_key,
)
from leito.functions.measures import (
    age_band,
    cost_per_day,
    diagnosis_prefix,
    from_cents,
    is_plain_decimal,
    is_plain_integer,
    length_category,
    parse_decimal,
    parse_double,
    parse_long,
    round_half_away,
    strict_double,
    strict_long,
    to_cents,
    yyyymmdd_date,
)
from leito.functions.ranges import KeyRange, RangeTableError, check_disjoint, range_lookup

__all__ = [
    "KeyRange",
    "RangeTableError",
    "age_band",
    "check_disjoint",
    "cost_per_day",
    "diagnosis_prefix",
    "expand_two_digit_year",
    "file_month",
    "file_state",
    "file_stem",
    "file_year",
    "from_cents",
    "is_monthly_file",
    "is_plain_decimal",
    "is_plain_integer",
    "key_month",
    "key_stem",
    "length_category",
    "parse_decimal",
    "parse_double",
    "parse_long",
    "range_lookup",
    "round_half_away",
    "source_key",
    "strict_double",
    "strict_long",
    "to_cents",
    "yyyymmdd_date",
]
