"""Connected components of large graphs by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at
the smallest node known around it; the number of rounds grows with the
logarithm of the longest chain.  Every step is a grouped minimum and a join,
so a node with very many links is no task's burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with a link to another; the component is its smallest node."""
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    )
    state = _state(edges)
    while state[0]:
        # Larger neighbours point at the smallest node among a node and its neighbours.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        edges = both.join(least, F.col("u") == F.col("n")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.where("u <> v").distinct()
        # Smaller neighbours, and the node itself, point at the smallest of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "n")
        near = edges.join(least, F.col("u") == F.col("n")).select("v", "m").where("v <> m")
        edges = materialize(near.toDF("u", "v").union(least.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct())
        before, state = state, _state(edges)
        if before == state:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]
