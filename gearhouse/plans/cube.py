"""Sales totals at every level of time, product group and country, for dashboards that drill down."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.sources.store import materialize

#: What a row of the cube stands for.
LEVEL = ["time_level", "period", "product_level", "category", "subcategory", "country_level", "country"]
CELL = ["month", "category", "subcategory", "country"]


def _levels(weights: list[int]) -> Column:
    """The 18 levels that a cell with the columns of ``CELL`` counts in, each with its number."""
    month, category, subcategory, country = (F.col(c) for c in CELL)
    no_text = F.lit(None).cast("string")
    times = [("month", month), ("year", F.trunc(month, "year")), ("all", F.lit(None).cast("date"))]
    products = [("subcategory", category, subcategory), ("category", category, no_text), ("all", no_text, no_text)]
    countries = [("country", country), ("all", no_text)]
    rows = [
        [F.lit(t), period, F.lit(p), of_category, of_subcategory, F.lit(c), of_country]
        for (t, period), (p, of_category, of_subcategory), (c, of_country) in product(times, products, countries)
    ]
    named = zip(rows, _numbers(F.col("cell"), weights), strict=True)
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip([*row, at], [*LEVEL, "level"], strict=True)]) for row, at in named]))


def _numbers(cell: Column, weights: list[int]) -> list[Column]:
    """What is left of a cell's number in each of its levels, in the order of :func:`_levels`."""
    above = [None, *weights]
    year, month, category, subcategory, country = (
        (cell % a if a else cell) - cell % b for a, b in zip(above, weights, strict=False)
    )
    nothing = F.lit(0).cast("bigint")
    return [
        t + p + c
        for t, p, c in product([year + month, year, nothing], [category + subcategory, category, nothing], [country, nothing])
    ]


def _numbered(cells: DataFrame) -> tuple[DataFrame, list[int]]:
    """``cells`` with a number each, ``cell``: the places of its year, month and other values, times their weights.

    Places count from 1, NULL first, so that 0 is left for what a level does not use.
    """
    places = [F.coalesce(F.year("month") + 1, F.lit(1)), F.coalesce(F.month("month"), F.lit(1))]
    places += [F.dense_rank().over(Window.orderBy(F.col(c).asc_nulls_first())) for c in CELL[1:]]
    placed = materialize(cells.select("*", F.array(*[p.cast("bigint") for p in places]).alias("places")))
    most = placed.agg(*[F.coalesce(F.max(F.col("places")[i]), F.lit(0)) for i in range(1, len(places))]).first()
    weights = [1]
    for n in reversed(most):
        weights.insert(0, weights[0] * (n + 1))
    cell = F.lit(0).cast("bigint")
    for i, weight in enumerate(weights):
        cell += F.col("places")[i] * weight
    return placed.select(*cells.columns, cell.alias("cell")), weights


def sales_cube(lines: DataFrame) -> DataFrame:
    """One row per level and combination of its values: lines, sums, and distinct orders and customers.

    ``lines`` is the sales fact with ``country``, ``category`` and
    ``subcategory``.  NULL is a value like any other; columns that a level does
    not use are NULL.

    Sums are taken per month, subcategory and country first and carried up from
    there.  Distinct counts do not add up between levels, so each order and
    each customer is first reduced to the numbers of the cells it has lines in,
    one row in all; from these follow the levels where it counts, once each,
    which are summed before they move.
    """
    columns = ["order_number", "customer_key", "sales_amount", "quantity"]
    lines = materialize(lines.select(F.trunc("order_date", "month").alias("month"), *CELL[1:], *columns))
    sums = lines.groupBy(*CELL).agg(
        F.count("*").alias("lines"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    measures = ["lines", "total_sales", "total_quantity"]
    cells, weights = _numbered(sums)
    cube = cells.select(_levels(weights), *measures).groupBy("level", *LEVEL).agg(*[F.sum(m).alias(m) for m in measures])
    known = cells.select("cell", *[F.col(c).alias(f"of_{c}") for c in CELL])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in CELL])
    for name, column in (("total_orders", "order_number"), ("total_customers", "customer_key")):
        held = lines.where(F.col(column).isNotNull()).join(known, same).groupBy(column).agg(F.collect_set("cell").alias("cells"))
        levels = F.array_distinct(F.flatten(F.transform("cells", lambda cell: F.array(*_numbers(cell, weights)))))
        counts = held.select(F.explode(levels).alias("level")).groupBy("level").agg(F.count("*").alias(name))
        cube = cube.join(counts, "level", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return cube.drop("level")
