"""Plan properties: no Python in the hot path, nothing funnelled into one partition,
filters and projections pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from gearhouse.plans import jobs

# Queries whose sort or window legitimately runs over a bounded handful of rows.
BOUNDED_SINGLE_PARTITION = {"bottom_products"}
QUERIES = [
    "silver_customers", "silver_products", "silver_sales", "dim_customers", "dim_products", "fact_sales",
    "report_customers", "report_products", "revenue_by_category", "revenue_by_country", "monthly_sales_trend",
    "key_measures", "top_customers", "bottom_products", "quality_audit", "customer_retention",
]


def plan_text(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    built = {name: getattr(jobs, name)(spark, str(data_dir / "sf0.001")) for name in QUERIES}
    return {name: (plan_text(df, "formatted"), plan_text(df, "simple")) for name, df in built.items()}


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_single_partition(plans, name):
    formatted, simple = plans[name]
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in formatted
    if name in BOUNDED_SINGLE_PARTITION:
        return
    lines = simple.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate may gather into one partition, and then
            # only its partial results: one row per task.
            assert "partial_" in lines[i + 1], line


def test_sales_scan_prunes_columns_and_pushes_filters(plans):
    formatted, simple = plans["monthly_sales_trend"]
    scan = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "sls_ord_num" in line]
    assert scan and "sls_ship_dt" not in scan[0] and "sls_due_dt" not in scan[0]
    # The dated-lines filter runs on the scan output, below both dimension joins.
    lines = simple.splitlines()
    first_join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    date_filter = next(i for i, line in enumerate(lines) if "Filter" in line and "sls_order_dt" in line)
    assert date_filter > first_join


def test_customer_ids_filtered_at_the_scan(plans):
    assert "PushedFilters: [IsNotNull(cst_id)]" in plans["silver_customers"][0]


def test_small_dimensions_are_broadcast(plans):
    assert plans["fact_sales"][0].count("BroadcastHashJoin") >= 2


def test_product_report_looks_customers_up_once(spark, data_dir):
    # Both distinct counts and the sums read lines that have their customers already.
    report = jobs.report_products(spark, str(data_dir / "sf0.001"))
    assert "sls_cust_id" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_baskets_are_told_apart_after_customers_are_found(spark, data_dir, monkeypatch):
    given = []
    monkeypatch.setattr(jobs.insights, "products_bought_together", lambda lines, products: given.append(lines))
    jobs.products_bought_together(spark, str(data_dir / "sf0.001"))
    assert "Join" not in given[0]._jdf.queryExecution().optimizedPlan().toString()
