"""Grouped aggregates that need several exact distinct counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """``groupBy(keys).agg(*aggregates, count(distinct col) per output name)``, exactly.

    Spark plans several distinct counts in one aggregation as an Expand that
    copies every input row once per distinct column.  Here each distinct count
    is its own de-duplication of (keys, value) pairs, with partial
    de-duplication before the shuffle, and the per-group results (one row per
    group each) are joined on the keys, NULL keys matching NULL keys.  A hot
    group is spread over many tasks because the shuffle hashes the value too.

    Groups are joined by all keys in one struct, which is never NULL and unique
    among the counts.  So Spark leaves out counts that the caller does not read,
    with all that leads to them.
    """
    out = df.groupBy(*keys).agg(*aggregates)
    for i, (name, col) in enumerate(distinct.items()):
        group = f"__d{i}_group"
        counts = (
            df.select(*keys, F.col(col).alias(f"__d{i}_v"))
            .distinct()
            .groupBy(F.struct(*keys).alias(group))
            .agg(F.count(f"__d{i}_v").alias(name))
        )
        out = out.join(counts, F.struct(*[out[k] for k in keys]) == F.col(group), "left").drop(group)
    return out
