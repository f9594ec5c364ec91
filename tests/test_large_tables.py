"""Ways of joining and counting that keep frequent keys and many levels from filling a task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gearhouse.operators.aggregates import with_distinct_counts
from gearhouse.operators.joins import frequent_keys, left_join
from gearhouse.plans import gold
from gearhouse.plans.cube import CELL, sales_cube


def test_left_join_keeps_rows_of_frequent_keys_apart(spark):
    keys = [7] * 500 + [8] * 40 + [None] * 30 + list(range(1000, 3000))
    lines = spark.createDataFrame(list(enumerate(keys)), "line int, k bigint")
    table = spark.createDataFrame([(7, "a"), (7, "b"), (1000, "c"), (None, "d"), (5, "e")], "k bigint, name string")
    assert sorted(frequent_keys(lines, "k")) == [7, 8]
    want = sorted(map(str, lines.join(table, "k", "left").select("line", "k", "name").collect()))
    assert sorted(map(str, left_join(lines, table, "k").select("line", "k", "name").collect())) == want
    assert left_join(lines.where("line < 0"), table, "k").count() == 0


def test_lines_move_to_their_customers_with_short_product_keys(spark):
    day = dt.date(2023, 5, 3)
    sales = spark.createDataFrame(
        [("o1", "P-1 ", 1, day, day, day, 6, 2, 3), ("o1", "p-1", 9, day, day, day, 6, 2, 3), ("o2", None, None, None, day, day, 5, 1, 5)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date,"
        "sls_sales int, sls_quantity int, sls_price int",
    )
    customers = spark.createDataFrame([(1, 1), (2, 1)], "customer_key bigint, customer_id bigint")
    products = spark.createDataFrame([(4, "P-1")], "product_key bigint, product_number string")
    fact = gold.fact_sales(sales, customers, products)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "sls_cust_id" in last and "__pnum" not in last
    got = [(r.order_number, r.product_key, r.customer_key) for r in fact.collect()]
    assert sorted(got, key=str) == sorted([("o1", 4, 1), ("o1", 4, 2), ("o1", 4, None), ("o2", None, None)], key=str)


def test_distinct_counts_that_nobody_reads_are_left_out(spark):
    lines = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (None, "b", 3), (None, None, 4), (2, None, 5)], "k bigint, o string, v int")
    counted = with_distinct_counts(lines, ["k"], [F.sum("v").alias("total")], {"orders": "o", "values": "v"})
    assert sorted(map(tuple, counted.collect()), key=str) == [(1, 3, 1, 2), (2, 5, 0, 1), (None, 7, 1, 2)]
    summary = counted.agg(F.sum("total"), F.count("k"))
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and summary.first()[:] == (15, 2)


def test_cube_counts_an_order_once_in_each_level(spark):
    day, later = dt.date(2023, 5, 3), dt.date(2024, 5, 9)
    rows = [
        ("o1", 1, day, 5, 1, "Bikes", "Road", "France"),
        ("o1", 1, day, 5, 1, "Bikes", "Mountain", "France"),
        ("o1", 1, later, 5, 1, "Bikes", "Road", "France"),
        ("o2", 1, None, None, 1, None, None, None),
        ("o2", None, day, 2, 1, None, "Road", "France"),
        (None, 2, day, 2, 1, "Bikes", "Road", None),
    ]
    columns = "order_number string, customer_key bigint, order_date date, sales_amount int, quantity int, category string, subcategory string, country string"
    lines = spark.createDataFrame(rows, columns)
    cube = sales_cube(lines)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not any("order_number" in line and "time_level" in line for line in plan.splitlines() if "Aggregate" in line)
    got = {tuple(r[:7]): tuple(r[7:]) for r in cube.collect()}
    want = {}
    for order, customer, date, amount, quantity, category, subcategory, country in rows:
        month = date and date.replace(day=1)
        for time in (("month", month), ("year", month and month.replace(month=1)), ("all", None)):
            for group in (("subcategory", category, subcategory), ("category", category, None), ("all", None, None)):
                for place in (("country", country), ("all", None)):
                    want.setdefault((*time, *group, *place), []).append((order, customer, amount, quantity))
    assert len(CELL) == 4 and got == {
        level: (
            len(held),
            sum(a for *_, a, _ in held if a is not None) if any(a is not None for *_, a, _ in held) else None,
            sum(q for *_, q in held),
            len({o for o, *_ in held} - {None}),
            len({c for _, c, *_ in held} - {None}),
        )
        for level, held in want.items()
    }
