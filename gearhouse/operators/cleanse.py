"""Row-level cleansing operators.

Each takes a DataFrame plus column names and rules, and returns a DataFrame
with the same rows (except the two filters).  They are projections and
filters only, so Spark fuses them into the scan's generated code and pushes
the filters down.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import (
    decode,
    parse_yyyymmdd,
    remove_char,
    standardize_country as _standardize_country,
    strip_long_prefix,
    trim_spaces,
)

# Code tables of the source systems (code -> label).
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes and names folded to one spelling.
COUNTRY = {"US": "United States", "USA": "United States", "DE": "Germany", "GERMANY": "Germany"}


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, every expression reading the input values."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip spaces from both ends of the given text columns."""
    return _replace(df, {c: trim_spaces(c) for c in cols})


def map_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "unknown") -> DataFrame:
    """Decode ``upper(trim(col))`` through ``mapping``; NULL and unmatched give ``default``."""
    return _replace(df, {col: decode(col, mapping, default)})


def standardize_country(df: DataFrame, col: str, mapping: Mapping[str, str] = COUNTRY) -> DataFrame:
    """Fold country codes and names to one spelling; blank or NULL becomes ``unknown``."""
    return _replace(df, {col: _standardize_country(col, mapping)})


def category_code(key: Column) -> Column:
    """``CC_SS`` from a product key ``CC-SS-rest``: first five characters, dashes as underscores."""
    return F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_"))


def product_number(key: Column) -> Column:
    """The product number of a key ``CC-SS-rest``: character 7 onwards (empty if shorter)."""
    return F.substring(key, 7, 1 << 30)


def split_product_key(df: DataFrame, col: str = "prd_key", cat_col: str = "cat_id") -> DataFrame:
    """Split ``CC-SS-rest`` into ``cat_id`` (``CC_SS``) and the product number ``rest``.

    ``cat_id`` is inserted right after the first column.
    """
    cat = category_code(F.col(col)).alias(cat_col)
    rest = product_number(F.col(col)).alias(col)
    cols = [F.col(c) if c != col else rest for c in df.columns]
    return df.select(cols[0], cat, *cols[1:])


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column; other values, negatives included, stay."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn ``yyyymmdd`` numbers into dates (NULL for 0, wrong length or impossible dates)."""
    return _replace(df, {c: parse_yyyymmdd(c) for c in cols})


def repair_amounts(df: DataFrame, sales: str = "sls_sales", qty: str = "sls_quantity", price: str = "sls_price") -> DataFrame:
    """Repair sales amounts and prices from each other; both rules read the raw values.

    * sales that are NULL, at most 0, or differ from ``qty * abs(price)`` become
      ``qty * price`` (so they can turn negative or NULL);
    * a price that is NULL or 0 becomes ``sales div qty`` (NULL if ``qty`` is 0);
      a negative price is negated.

    Products are taken in 64 bits so that they cannot overflow; a rebuilt
    value that does not fit the 32-bit column becomes NULL (and is then
    reported by the amount check) instead of failing the whole load.
    """
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return _replace(df, {sales: repaired_sales(s, q, p), price: repaired_price(s, q, p)})


def repaired_sales(s: Column, q: Column, p: Column) -> Column:
    """Sales amount rebuilt as ``q * p`` when missing, not positive or not ``q * abs(p)``."""
    q64, p64 = q.cast("bigint"), p.cast("bigint")
    return F.when(s.isNull() | (s <= 0) | (s.cast("bigint") != q64 * F.abs(p64)), (q64 * p64).try_cast("int")).otherwise(s)


def repaired_price(s: Column, q: Column, p: Column) -> Column:
    """Price rebuilt as ``s div q`` when missing or 0; negative prices negated."""
    return (
        F.when(p.isNull() | (p == 0), F.when(q != 0, F.call_function("div", s, q)).try_cast("int"))
        .when(p < 0, (-p.cast("bigint")).try_cast("int"))
        .otherwise(p)
    )


def strip_key_prefix(df: DataFrame, col: str, max_len: int = 10, drop: int = 3) -> DataFrame:
    """Drop the first ``drop`` characters of ids longer than ``max_len`` (trailing spaces ignored)."""
    return _replace(df, {col: strip_long_prefix(col, max_len, drop)})


def remove_separator(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """Remove every ``sep`` from an id."""
    return _replace(df, {col: remove_char(col, sep)})


def null_out_of_range(df: DataFrame, col: str, lo: object, hi: object) -> DataFrame:
    """Keep values within ``[lo, hi]``; others become NULL, the row stays."""
    c = F.col(col)
    return _replace(df, {col: F.when(c.between(F.lit(lo), F.lit(hi)), c)})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (pushed down to the scan)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep rows whose validity end is NULL."""
    return df.filter(F.col(end_col).isNull())


def prefer_source(primary: Column, fallback: Column, missing: str = "unknown") -> Column:
    """Primary value unless it is ``missing``; then the fallback; then ``missing``."""
    return F.when(primary != F.lit(missing), primary).otherwise(F.coalesce(fallback, F.lit(missing)))


def assign_segments(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label by the first rule whose condition is true; unknown comparisons fall through."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
