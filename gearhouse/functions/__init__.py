"""Column expressions shared by the cleansing rules, reports and checks.

Every function takes and returns :class:`pyspark.sql.Column` objects built from
Spark built-ins, so they stay inside whole-stage code generation.
"""

from gearhouse.functions.text import (
    decode,
    join_key,
    remove_char,
    space_concat,
    standardize_country,
    strip_long_prefix,
    trim_spaces,
    untrimmed,
)
from gearhouse.functions.dates import months_between_calendar, parse_yyyymmdd, years_between_calendar
from gearhouse.functions.numbers import round_half_away, truncating_div

__all__ = [
    "decode",
    "join_key",
    "remove_char",
    "space_concat",
    "standardize_country",
    "strip_long_prefix",
    "trim_spaces",
    "untrimmed",
    "months_between_calendar",
    "parse_yyyymmdd",
    "years_between_calendar",
    "round_half_away",
    "truncating_div",
]
