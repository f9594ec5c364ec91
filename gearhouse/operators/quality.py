"""Generic data-quality checks.

Each returns the offending rows (or the value domain, for profiles) as a
distributed DataFrame; an empty result means the check passed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize

from gearhouse.functions import untrimmed as _untrimmed

DUPLICATE_COUNT = "duplicate_count"


def duplicate_keys(df: DataFrame, key: Column | str, name: str | None = None, include_null: bool = True) -> DataFrame:
    """Key values held by more than one row, with their row counts.

    With ``include_null`` a NULL key is reported whatever its count; otherwise
    NULL keys are ignored.  Partial aggregation runs before the shuffle, so a
    hot key costs one row per task.
    """
    k = F.col(key) if isinstance(key, str) else key
    out = name or (key if isinstance(key, str) else "key")
    grouped = df.groupBy(k.alias(out)).agg(F.count(F.lit(1)).alias(DUPLICATE_COUNT))
    if include_null:
        return grouped.filter((F.col(DUPLICATE_COUNT) > 1) | F.col(out).isNull())
    return grouped.filter((F.col(DUPLICATE_COUNT) > 1) & F.col(out).isNotNull())


def untrimmed(df: DataFrame, cols: Sequence[str], select: Sequence[str] | None = None) -> DataFrame:
    """Rows where any of ``cols`` has a leading or trailing space (NULLs never match)."""
    cond = None
    for c in cols:
        cond = _untrimmed(c) if cond is None else cond | _untrimmed(c)
    out = df.filter(cond)
    return out.select(*select) if select else out


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, NULL included, for a person to review."""
    return df.select(col).distinct()


def null_or_negative(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that are below 0 or NULL, one row per offending row."""
    c = F.col(col)
    return df.filter(c.isNull() | (c < 0)).select(col)


def after_any(earlier: str, later: Sequence[str]) -> Column:
    """Whether ``earlier`` is after any of ``later``; NULL comparisons never match."""
    return F.greatest(*[F.coalesce(F.col(earlier) > F.col(c), F.lit(False)) for c in later], F.lit(False))


def dates_out_of_order(df: DataFrame, earlier: str, later: Sequence[str]) -> DataFrame:
    """Whole rows where ``earlier`` is after any of ``later``."""
    return df.filter(after_any(earlier, later))


def outside(col: str, lo: int, hi: int) -> Column:
    """Whether a number lies outside ``[lo, hi]``; NULL does not."""
    return F.coalesce(~F.col(col).between(lo, hi), F.lit(False))


def invalid_int_dates(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """``yyyymmdd`` numbers outside ``[lo, hi]``; NULLs are not reported, and 0 is returned as NULL."""
    return df.filter(outside(col, lo, hi)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def inconsistent(sales: str, qty: str, price: str) -> Column:
    """Whether any of the three is NULL or at most 0, or sales != quantity x price, in 64 bits."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    sound = (s > 0) & (q > 0) & (p > 0) & (s.cast("bigint") == q.cast("bigint") * p.cast("bigint"))
    return ~F.coalesce(sound, F.lit(False))


def inconsistent_amounts(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Distinct (sales, quantity, price) that are :func:`inconsistent`."""
    return df.filter(inconsistent(sales, qty, price)).select(sales, qty, price).distinct()


def out_of_range(df: DataFrame, col: str, lo: object, hi: object) -> DataFrame:
    """Distinct values outside ``[lo, hi]``; NULLs are not reported."""
    c = F.col(col)
    return df.filter((c < F.lit(lo)) | (c > F.lit(hi))).select(col).distinct()


def orphans(fact: DataFrame, links: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Fact rows whose key has no row in a dimension, with one flag per link.

    ``links`` holds ``(fact_key, dimension, dimension_key, flag_name)``.  Only
    the distinct keys of the fact are compared with a dimension; those that it
    lacks, mostly none, are stored, so that Spark need not move the fact to
    find their rows.  ``fact`` is read once for each link and once more.  A
    NULL fact key is always missing.  A row is reported once even when several
    links are missing.
    """
    out = fact
    flags = []
    for fact_key, dim, dim_key, flag in links:
        unknown = f"__unknown_{flag}"
        keys = fact.select(F.col(fact_key).alias(unknown)).where(F.col(unknown).isNotNull()).distinct()
        lacking = materialize(keys.join(dim.select(F.col(dim_key).alias("__key")), F.col(unknown) == F.col("__key"), "left_anti"))
        out = out.join(lacking, F.col(fact_key) == F.col(unknown), "left")
        flags.append((F.col(fact_key).isNull() | F.col(unknown).isNotNull()).alias(flag))
    names = [flag for *_, flag in links]
    return out.select(*fact.columns, *flags).where(F.greatest(*names) if len(names) > 1 else F.col(names[0]))
