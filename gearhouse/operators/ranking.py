"""Top-k and ranked bottom-k over aggregated groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order_by``.

    Planned as a per-task top-n followed by a merge of at most ``n`` rows per
    task, so no task holds more than ``n`` rows of the sort.
    """
    return df.orderBy(*order_by).limit(n)


def ranked(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str) -> DataFrame:
    """``top_k`` plus a 1..n position column; the window runs over ``n`` rows only."""
    top = top_k(df, order_by, n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
