"""Date rules: integer ``yyyymmdd`` parsing and calendar-boundary differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearhouse.functions.text import ColumnOrName, _col


def parse_yyyymmdd(c: ColumnOrName) -> Column:
    """Turn a ``yyyymmdd`` number into a date.

    NULL when the number is NULL, 0, not exactly eight characters as text
    (negative numbers included) or not a real calendar date.
    """
    # Eight characters as text means 10000000..99999999 (negatives fail the
    # parse anyway).  The digits are split arithmetically and the day is
    # checked against the month's length, so no string is built or parsed.
    n = _col(c)
    year = F.call_function("div", n, F.lit(10000))
    month = F.call_function("div", n, F.lit(100)) % 100
    day = n % 100
    month_ok = (n >= 10000000) & (n <= 99999999) & month.between(1, 12)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(month_ok, F.when(day.between(1, month_end), F.make_date(year, month, day)))


def months_between_calendar(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    a, b = _col(start), _col(end)
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def years_between_calendar(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries crossed from ``start`` to ``end``."""
    return F.year(_col(end)) - F.year(_col(start))
