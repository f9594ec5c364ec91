"""Approximate queries against exact brute-force answers over the whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gearhouse.plans import explore, jobs


def test_approx_distinct_within_five_percent(spark, data_dir):
    run = jobs.WarehouseRun(spark, str(data_dir / "sf0.01"))
    fact = run.fact
    exact = {
        r.product_key: r.n
        for r in fact.groupBy("product_key").agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    approx = {r.product_key: r.approx_customers for r in explore.approx_product_reach(fact).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert (approx[key] == 0) if n == 0 else abs(approx[key] - n) <= 0.05 * n

    dated = fact.filter(F.col("order_date").isNotNull())
    exact_m = {
        r.m: r.n
        for r in dated.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    approx_m = {r.order_month: r.approx_customers for r in explore.approx_monthly_customers(fact).collect()}
    assert set(exact_m) == set(approx_m)
    for m, n in exact_m.items():
        assert abs(approx_m[m] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, data_dir):
    run = jobs.WarehouseRun(spark, str(data_dir / "odd"))
    lines = run.fact.select("product_key", "sales_amount").join(
        run.dim_products.select("product_key", "category"), "product_key", "left"
    )
    amounts: dict = {}
    for r in lines.filter(F.col("sales_amount").isNotNull()).collect():
        amounts.setdefault(r.category, []).append(r.sales_amount)
    got = {r.category: r for r in explore.approx_sales_quantiles(run.fact, run.dim_products).collect()}
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        n = len(values)
        for q, v in ((0.5, got[cat].median_sales), (0.9, got[cat].p90_sales)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_small_groups_are_within_five_percent(spark):
    fact = spark.range(60_000).selectExpr("id % 4000 as product_key", "id * 7919 as customer_key")
    off = explore.approx_product_reach(fact).where("abs(approx_customers - 15) > 0.05 * 15")
    assert off.count() == 0
