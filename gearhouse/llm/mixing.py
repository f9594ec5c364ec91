"""Mix the documents of many sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of tokens its source has sent by then,
divided by the source's target, so that at any time all sources have sent the
same part of their targets.  Sorting all documents by that time and cutting
where the total budget is spent gives the mix; small sources queue again, up
to a set number of times.

Running totals are taken over range partitions, so a source with most of the
rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TOKEN = r"[^\x20\x09-\x0D]+"


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to and including each row, per group, in the given order.

    ``order`` should have no ties.  No task sees more than one range partition,
    however large a group is.
    """
    part, before = f"{name}_part", f"{name}_before"
    ranged = df.repartitionByRange(*groups, *order).withColumn(part, F.spark_partition_id())
    # Stored, so that a lost task cannot draw other range bounds than its neighbours.
    ranged = materialize(ranged)
    earlier = Window.partitionBy(*groups, F.lit(0)).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(part, *groups).agg(F.sum(value).alias(before))
    parts = parts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    renamed = parts.select(*(F.col(c).alias(f"{name}_{i}") for i, c in enumerate([part, *groups])), before)
    same = F.lit(True)
    for i, c in enumerate([part, *groups]):
        same = same & F.col(c).eqNullSafe(F.col(f"{name}_{i}"))
    within = Window.partitionBy(part, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn(name, F.sum(value).over(within))
        .join(renamed, same)
        .withColumn(name, F.col(name) + F.col(before))
        .select(*df.columns, name)
    )


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS) -> dict[str | None, float]:
    """Tokens to take from each source.

    Sources in code point order, NULL last, get the weights in turn and share
    the total size.  A share above ``most`` times its source's size stops
    there, and the excess is shared again by weight among the others.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    result: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), ordered
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        if not full:
            return result | {s: weight[s] * unit for s in open_}
        result |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in result]
    return result


def mix(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, source``.

    ``size`` counts the text's tokens between white space, 0 for NULL and empty
    texts; ``taken`` counts the tokens the mix takes, repeats included, and is
    0 for documents left out.  The same rows give the same mix.  Rows that
    agree in id, source and size come back as one, with what is taken of all.
    One number per source passes through the driver.
    """
    size = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(TOKEN)), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), size.alias("size")))
    sizes = {row["source"]: row["n"] for row in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    goals = targets(sizes, weights, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], goals[s]) for s in sizes], "plan_source string, source_size long, target double"
    )
    queue = running_total(
        sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")), ["source"], ["place", "doc_id", "size"], "size", "sent"
    ).join(plan, F.col("source").eqNullSafe(F.col("plan_source")))

    # A queue is sent again while its target is not reached; one more turn can fill what others leave.
    turns: Column = F.least(F.lit(max_repeats - 1), F.floor(F.try_divide("target", "source_size")))
    turns = F.coalesce(turns, F.lit(0)).cast("int")
    timed = queue.withColumn("turn", F.explode(F.sequence(F.lit(0), turns))).withColumn(
        "finish", F.coalesce(F.try_divide(F.col("turn") * F.col("source_size") + F.col("sent"), F.col("target")), F.lit(0.0))
    )
    budget = sum(sizes.values())
    spent = running_total(
        timed.drop("plan_source", "place", "sent"), [], ["finish", "doc_id", "turn", "source", "size"], "size", "total"
    )
    taken = F.sum(F.when(F.col("total") <= budget, F.col("size")).otherwise(0)).alias("taken")
    return (
        spent.groupBy("doc_id", "source", "size", "source_size", "target")
        .agg(taken)
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )
