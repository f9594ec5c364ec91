"""Margins at past costs, shared baskets and source gaps, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gearhouse.plans import insights

D = dt.date


def test_margin_at_the_cost_of_the_order_date(spark):
    versions = spark.createDataFrame(
        [
            (1, "AA-BB-X-1", 5, dt.datetime(2020, 1, 10, 8)),
            (2, "AA-BB-x-1 ", 6, dt.datetime(2020, 1, 10, 20)),  # later on the same day
            (3, "AA-BB-X-1", 9, dt.datetime(2021, 1, 1)),
            (4, "AA-BB-X-1", 7, dt.datetime(2021, 1, 1)),  # same start, higher id
            (9, "AA-BB-X-1", 99, None),
            (5, "AA-BB-Y-1", None, dt.datetime(2020, 1, 1)),  # no cost counts as 0
        ],
        "prd_id bigint, prd_key string, prd_cost int, prd_start_dt timestamp_ntz",
    )
    sales = spark.createDataFrame(
        [
            ("X-1", D(2020, 1, 9), 10, 1),  # before the first version
            ("x-1 ", D(2020, 1, 10), 10, 1),
            ("X-1", D(2020, 12, 31), 20, 2),
            ("X-1", D(2020, 12, 31), 20, 2),  # a repeated line counts again
            ("X-1", D(2020, 12, 31), None, 2),
            ("X-1", D(2021, 1, 1), 10, 1),
            ("X-1", None, 10, 1),
            ("Y-1", D(2020, 5, 1), 3, 1),
            (None, D(2020, 5, 1), 3, 1),
        ],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int",
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in insights.historical_margin(sales, versions).collect()}
    assert got == {
        ("X-1", 2020): (5, 2, 50, 30, 20),
        ("X-1", 2021): (1, 0, 10, 7, 3),
        ("X-1", None): (1, 1, None, None, None),
        ("Y-1", 2020): (1, 0, 3, 0, 3),
        (None, 2020): (1, 1, None, None, None),
    }


def test_products_bought_together(spark):
    orders = {"A": [1, 2, 2], "B": [1, 2, 3], "C": [1], "D": [3], None: [1, 3], "a": [None, 2]}
    fact = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_number string, product_key bigint")
    dim = spark.createDataFrame([(1, "one"), (2, None), (3, "three")], "product_key bigint, product_name string")
    for lines in (fact, fact.union(fact)):
        got = {tuple(r)[:2]: tuple(r)[2:] for r in insights.products_bought_together(lines, dim).collect()}
        assert set(got) == {(1, 2), (1, 3), (2, 3)}
        assert got[1, 2] == ("one", None, 2, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(2 * 5 / 9))
        assert got[1, 3] == ("one", "three", 1, pytest.approx(1 / 3), 0.5, pytest.approx(5 / 6))


def test_source_gaps(spark):
    silver = {
        "crm_cust_info": spark.createDataFrame(
            [("C1", "Male"), ("c2 ", "Female"), ("C2", "unknown"), ("C3", "Male"), (None, "Male")], "cst_key string, cst_gndr string"
        ),
        "erp_cust_az12": spark.createDataFrame([("C1", "Male"), ("C2", "Male"), ("C9", "Male"), ("C9", None)], "cid string, gen string"),
        "erp_loc_a101": spark.createDataFrame([("C1",), ("c3",), ("C8",), (None,)], "cid string"),
        "crm_prd_info": spark.createDataFrame([("AA",), ("BB ",), ("bb",), (None,)], "cat_id string"),
        "erp_px_cat_g1v2": spark.createDataFrame([("aa",), ("CC",)], "id string"),
    }
    got = sorted(tuple(r) for r in insights.reconcile_sources(silver).collect())
    assert got == [
        ("gender_conflict", "C2"),
        ("no_demographics", "C3"),
        ("no_location", "C2"),
        ("unknown_category", "BB"),
        ("unknown_demographics", "C9"),
        ("unknown_location", "C8"),
    ]
