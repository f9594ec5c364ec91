"""Window operators: newest row per key, version validity, dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize

_RANK = "__rank"
_PART = "__part"
_POS = "__pos"
_TIMES = "__times"
_COPY = "__copy"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first whole row per key under ``order_by``.

    Written as ``row_number() == 1`` so that Spark plans a group limit: each
    map task keeps only its best row per key before the shuffle, so a key that
    holds a large share of the rows shrinks to one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def derive_end_dates(
    df: DataFrame,
    history_key: Column,
    start: str,
    tiebreak: str,
    end: str,
) -> DataFrame:
    """Rebuild validity intervals from start dates.

    Versions with the same ``history_key`` form one history, ordered by
    ``start`` (NULL first) and then ``tiebreak`` (NULL first).  Each version
    ends the day before the next version starts; the last version's end is
    NULL.  Any end date already in ``df`` is replaced.

    This equals ``date_sub(lead(start) over (partition by history order by
    start, tiebreak), 1)`` but never puts a whole history in one task.  Within
    a (history, start) group every version but the last is followed by one
    with the same start, so it ends the day before its own start; only the
    group's last version needs the next distinct start.  So:

    1. one aggregate per (history, start) finds the group's last version,
       the greatest (tiebreak, row tag) pair, with partial aggregation before
       the shuffle;
    2. a window over those groups, one row per distinct start, finds the next
       start; a history has at most one group per calendar day;
    3. each version is joined to its group and takes its end.

    The row tag is ``monotonically_increasing_id`` of the input, which is stable
    when a lost partition is recomputed as long as ``df`` is read from files or
    a stored table, as silver inputs are.
    """
    cols = [c for c in df.columns if c != end]
    tagged = df.select(*cols, history_key.alias("__vh"), F.monotonically_increasing_id().alias("__vrow"))
    groups = tagged.groupBy(F.col("__vh").alias("__vgroup"), F.col(start).alias("__vstart")).agg(
        F.max(F.struct(F.col(tiebreak), F.col("__vrow")))["__vrow"].alias("__vlast")
    )
    by_start = Window.partitionBy("__vgroup").orderBy(F.col("__vstart").asc_nulls_first())
    groups = groups.withColumn("__vnext", F.lead("__vstart").over(by_start))
    joined = tagged.join(
        groups,
        F.col("__vh").eqNullSafe(F.col("__vgroup")) & F.col(start).eqNullSafe(F.col("__vstart")),
    )
    end_col = F.when(F.col("__vrow") == F.col("__vlast"), F.date_sub(F.col("__vnext"), 1)).otherwise(
        F.date_sub(F.col(start), 1)
    )
    return joined.select(*cols, end_col.alias(end))


def add_surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Number rows 1..n without gaps in ``order_by`` order, as ``bigint`` first column.

    Equivalent to ``row_number() over (order by ...)`` but without pulling all
    rows into one partition:

    1. identical rows are counted and told apart by a number of their own, then
       a global sort range-partitions the rows by ``order_by``, all columns and
       that number: no two rows tie, so even a group of identical rows spreads
       over tasks, and a recomputed task sends each row where it went before;
    2. each row records its partition and its position in it, and the result
       is materialised, because range bounds are sampled and a recomputed
       partition must not move rows;
    3. rows per partition are counted on the stored table (reading only the
       partition column) and turned into offsets, as ``zipWithIndex`` does: one
       number per partition, so their size is bounded by the partition count,
       not by the data;
    4. key = offset of the partition + position + 1, a projection over the
       stored table, so readers see a plain scan with file statistics.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_TIMES))
    single = counted.select(*cols, F.explode(F.sequence(F.lit(1), _TIMES)).alias(_COPY))
    ordered = single.orderBy(*order_by, *cols, _COPY)
    tagged = materialize(
        ordered.select(
            *cols,
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_POS),
        )
    )
    counts = dict(tagged.groupBy(_PART).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    if not offsets:
        return tagged.select(F.lit(None).cast("bigint").alias(name), *cols)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(_PART) + 1)
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return tagged.select((offset + position + F.lit(1)).cast("bigint").alias(name), *cols)
