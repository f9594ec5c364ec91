"""Text rules of the warehouse.

The source systems compare text ignoring case and trailing spaces, and their
trim removes only the space character.  These helpers reproduce that with
Spark built-ins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove the space character (only) from both ends; NULL stays NULL."""
    return F.trim(_col(c))


def untrimmed(c: ColumnOrName) -> Column:
    """True when the value has a leading or trailing space; NULL for NULL."""
    c = _col(c)
    return c != F.trim(c)


def join_key(c: ColumnOrName) -> Column:
    """Normalise a text key for matching: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = "unknown") -> Column:
    """Decode a code by ``upper(trim(c))``; NULL and unmatched codes give ``default``.

    ``mapping`` keys are compared in upper case, so ``{'Female': ...}`` also
    matches ``' female '``.
    """
    probe = F.upper(F.trim(_col(c)))
    out = None
    for code, label in mapping.items():
        cond = probe == F.lit(code.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def standardize_country(c: ColumnOrName, mapping: Mapping[str, str], missing: str = "unknown") -> Column:
    """Map country codes and names to one spelling.

    Values are compared trimmed and upper-cased against ``mapping``; blank or
    NULL gives ``missing``; anything else is kept, trimmed, in its own case.
    """
    c = _col(c)
    probe = F.upper(F.trim(c))
    out = F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(missing))
    for code, label in mapping.items():
        out = out.when(probe == F.lit(code.upper()), F.lit(label))
    return out.otherwise(F.trim(c))


def strip_long_prefix(c: ColumnOrName, max_len: int = 10, drop: int = 3) -> Column:
    """Drop the first ``drop`` characters of values longer than ``max_len``.

    Length ignores trailing spaces; the rule looks at length only, whatever the
    prefix is.
    """
    c = _col(c)
    return F.when(F.length(F.rtrim(c)) > max_len, F.substring(c, drop + 1, 1 << 30)).otherwise(c)


def remove_char(c: ColumnOrName, char: str = "-") -> Column:
    """Remove every occurrence of ``char``."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def space_concat(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first + ' ' + last`` with NULL parts taken as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
