"""Forecasts against what happened, and against leaks from after their first day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearhouse.plans import forecasts, jobs

START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def run(request, spark, data_dir):
    return jobs.WarehouseRun(spark, str(data_dir / request.param))


def test_category_forecast_is_no_worse_than_last_year(run):
    got = forecasts.category_sales(run.stored_fact, run.dim_products, START).collect()
    lines = run.stored_fact.join(run.dim_products.select("product_key", "category"), "product_key", "left")
    month = F.trunc("order_date", "month").alias("month")
    sold = {(r.category, r.month): r.s for r in lines.groupBy("category", month).agg(F.sum("sales_amount").alias("s")).collect()}
    known = {c for c, m in sold if m is not None and m < START}
    assert {(r.category, r.forecast_month) for r in got} == {(c, START.replace(month=m)) for c in known for m in range(1, 7)}
    ours = naive = 0
    for r in got:
        now, before = sold.get((r.category, r.forecast_month)), sold.get((r.category, r.forecast_month.replace(year=2023)))
        if now is not None and before is not None:
            ours, naive = ours + abs(r.forecast_sales - now), naive + abs(before - now)
    assert ours <= 1.1 * naive


def test_repeat_orders_rank_and_are_calibrated(run):
    got = {r.customer_key: r.repeat_probability for r in forecasts.repeat_orders(run.stored_fact, START).collect()}
    lines = run.stored_fact.where("customer_key is not null and order_date is not null")
    orders = {r.customer_key: r.n for r in lines.where(F.col("order_date") < START).groupBy("customer_key").agg(F.count_distinct("order_number").alias("n")).collect()}
    after = {r.customer_key for r in lines.where(F.col("order_date").between(START, dt.date(2024, 6, 30))).select("customer_key").distinct().collect()}
    assert got.keys() == orders.keys() and all(0 <= p <= 1 for p in got.values())

    def ranked(score: dict) -> float:
        yes, no = ([v for k, v in score.items() if (k in after) == wanted] for wanted in (True, False))
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))

    assert ranked(got) >= ranked(orders) - 0.03
    assert abs(sum(got.values()) / len(got) - len(after & got.keys()) / len(got)) <= 0.1


def test_later_lines_change_nothing(spark):
    fact = "customer_key bigint, product_key bigint, order_number string, order_date date, sales_amount int"
    days = [dt.date(2021 + i // 12, i % 12 + 1, 5) for i in range(36)]
    rows = [(i % 7, i % 3, f"SO{i}", d, 100 + i) for i, d in enumerate(days)]
    rows += [(None, None, "SO90", days[5], None), (8, 1, None, days[30], -5), (9, 2, "SO91", None, 7), (1, 1, "SO1", days[1], 3)]
    later = [(3, 1, "SO99", dt.date(2024, 2, 1), 10**6), (11, 5, "SO98", START, 5)]
    products = spark.createDataFrame([(0, "Bikes"), (1, "Parts"), (2, None)], "product_key bigint, category string")
    results = []
    for lines in (rows, rows + later):
        df = spark.createDataFrame(lines, fact)
        sales = forecasts.category_sales(df, products, START).collect()
        results.append((sorted(map(repr, sales)), sorted(map(tuple, forecasts.repeat_orders(df, START).collect()))))
    assert results[0] == results[1]
    assert len(results[0][0]) == 18 and [k for k, _ in results[0][1]] == [*range(7), 8]
    empty = spark.createDataFrame([], fact)
    assert forecasts.category_sales(empty, products, START).count() == forecasts.repeat_orders(empty, START).count() == 0
