"""Trend queries on small hand-made fact rows."""

from __future__ import annotations

import datetime as dt

from gearhouse.plans import explore

D = dt.date
FACT = "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int"


def test_customer_retention(spark):
    rows = [
        ("SO1", 1, 1, D(2020, 1, 5), 10, 1),
        ("SO2", 1, 1, D(2020, 6, 5), 10, 1),
        ("SO3", 1, 1, D(2021, 2, 1), 10, 1),
        ("SO4", 1, 2, D(2020, 3, 1), 10, 1),
        ("SO5", 1, 2, D(2022, 3, 1), 10, 1),
        ("SO6", 1, 3, D(2021, 3, 1), 10, 1),
        ("SO7", 1, None, D(2020, 3, 1), 10, 1),
        ("SO8", 1, 3, None, 10, 1),
    ]
    got = {r.order_year: tuple(r)[1:] for r in explore.customer_retention(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {2020: (2, 1, 0.5), 2021: (2, 0, 0.0), 2022: (1, 0, 0.0)}


def test_yearly_category_trend(spark):
    fact = spark.createDataFrame(
        [("SO1", 1, 1, D(2020, 1, 5), 10, 1), ("SO2", 2, 1, D(2020, 6, 5), 5, 2), ("SO3", None, 2, D(2020, 2, 1), 7, 1),
         ("SO4", 1, 2, D(2021, 2, 1), None, 1), ("SO5", 1, 2, None, 100, 1)],
        FACT,
    )
    dim = spark.createDataFrame([(1, "Bikes"), (2, "Bikes")], "product_key bigint, category string")
    got = {(r.order_year, r.category): tuple(r)[2:] for r in explore.yearly_category_trend(fact, dim).collect()}
    assert got == {(2020, "Bikes"): (15, 3, 1), (2020, None): (7, 1, 1), (2021, "Bikes"): (None, 1, 1)}


def test_with_distinct_counts_matches_count_distinct(spark):
    from pyspark.sql import functions as F

    from gearhouse.operators.aggregates import with_distinct_counts

    rows = [("a", "o1", 1, 5), ("a", "o1", 2, 5), ("a", None, None, 1), (None, "o2", 1, 2), (None, "o2", None, 2), ("b", "o3", 3, None)]
    df = spark.createDataFrame(rows, "k string, o string, c bigint, v int")
    got = with_distinct_counts(df, ["k"], [F.sum("v").alias("s")], {"orders": "o", "buyers": "c"})
    want = df.groupBy("k").agg(F.sum("v").alias("s"), F.count_distinct("o").alias("orders"), F.count_distinct("c").alias("buyers"))
    assert sorted(map(tuple, got.select("k", "s", "orders", "buyers").collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )


def test_with_distinct_counts_two_keys(spark):
    from pyspark.sql import functions as F

    from gearhouse.operators.aggregates import with_distinct_counts

    rows = [("a", 1, "o1", 5), ("a", 1, "o1", 6), ("a", None, "o2", 1), (None, None, "o2", 2), (None, None, None, 3), ("a", 2, "o3", None)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, o string, v int")
    got = with_distinct_counts(df, ["k1", "k2"], [F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")], {"orders": "o"})
    want = df.groupBy("k1", "k2").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"), F.count_distinct("o").alias("orders"))
    assert sorted(map(tuple, got.select("k1", "k2", "s", "n", "orders").collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )
