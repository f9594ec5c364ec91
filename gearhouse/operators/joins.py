"""Joins of sales lines to large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys looked for, and the share of all rows from which on a key is joined apart.
MOST = 100
SHARE = 1 / 1000


def frequent_keys(df: DataFrame, key: str) -> list:
    """Values of ``key`` that hold a large share of the rows, from a sketch of bounded size."""
    found = df.agg(F.expr(f"approx_top_k({key}, {MOST}, 10000)").alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [item["item"] for item in found["top"] or [] if item["item"] is not None and item["count"] >= SHARE * found["n"]]


def left_join(df: DataFrame, table: DataFrame, key: str, often: list | None = None) -> DataFrame:
    """``df.join(table, key, "left")`` in which no key's rows meet in one task.

    A shuffle would send all rows of a frequent key, such as a reseller's
    account, and all without a key to one task.  These rows stay where they
    are: the few partners of frequent keys are broadcast to them.  ``often``
    are the frequent keys, if they are known; else ``df`` is read for them.
    """
    often = frequent_keys(df, key) if often is None else often
    if not often:
        return df.join(table, key, "left")
    apart = F.coalesce(F.col(key).isin(often), F.lit(True))
    few = F.broadcast(table.where(F.col(key).isin(often)))
    return df.where(~apart).join(table, key, "left").unionByName(df.where(apart).join(few, key, "left"))
