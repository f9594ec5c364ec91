"""Integer arithmetic with the warehouse's truncating semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearhouse.functions.text import ColumnOrName, _col


def truncating_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division truncated toward zero, as ``bigint``.

    NULL when either side is NULL or the divisor is 0 (the guard also keeps
    ANSI mode from raising).
    """
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    return F.when(d != F.lit(0), F.call_function("div", n, d))


def round_half_away(c: ColumnOrName, scale: int = 1) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero.

    The value is first fixed to six decimals so that last-bit noise from
    summation order cannot flip a half.
    """
    return F.round(_col(c).cast("decimal(18,6)"), scale).cast("double")
