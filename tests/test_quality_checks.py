"""Every check must be seen to fail: each is run on rows seeded with the fault it looks for."""

from __future__ import annotations

import datetime as dt

from gearhouse.operators import quality
from gearhouse.plans import checks

D = dt.date


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "cst_id bigint")
    got = sorted((r.cst_id or 0, r.duplicate_count) for r in checks.check_customer_id(df).collect())
    assert got == [(0, 1), (1, 2)]
    dim = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, None)], "customer_key bigint, customer_id bigint")
    assert [tuple(r) for r in checks.check_customer_id_repeats(dim).collect()] == [(5, 2)]
    assert checks.check_customer_surrogate(dim).count() == 0


def test_product_number_repeats_ignore_case_and_padding(spark):
    dim = spark.createDataFrame([(1, "ab-1"), (2, "AB-1 "), (3, "AB-2"), (4, None), (5, None)], "product_key bigint, product_number string")
    assert [tuple(r) for r in checks.check_product_number_repeats(dim).collect()] == [("AB-1", 2)]


def test_untrimmed_both_ends(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("a b",)], "cst_key string")
    assert sorted(r.cst_key for r in checks.check_customer_key_spaces(df).collect()) == [" a", "a "]


def test_category_spaces(spark):
    df = spark.createDataFrame(
        [("X", " C", "S", "No"), ("Y", "C", "S ", "No"), ("Z", "C", "S", None), ("W", "C", "S", " Yes")],
        "id string, cat string, subcat string, maintenance string",
    )
    assert sorted(r.id for r in checks.check_category_spaces(df).collect()) == ["W", "X", "Y"]


def test_cost_dates_and_amounts(spark):
    p = spark.createDataFrame(
        [(1, -1, D(2001, 1, 1), D(2000, 1, 1)), (2, None, D(2001, 1, 1), None), (3, 5, D(2001, 1, 1), D(2001, 1, 1))],
        "prd_id bigint, prd_cost int, prd_start_dt date, prd_end_dt date",
    )
    assert sorted((r.prd_cost is None, r.prd_cost) for r in checks.check_product_cost(p).collect()) == [(False, -1), (True, None)]
    assert [r.prd_id for r in checks.check_product_dates(p).collect()] == [1]
    s = spark.createDataFrame(
        [(10, 2, 5), (10, 2, 5), (11, 2, 5), (None, 1, 1), (0, 1, 0), (2_000_000_000, 2, 1_000_000_000)],
        "sls_sales int, sls_quantity int, sls_price int",
    )
    got = [tuple(r) for r in checks.check_sales_amounts(s).collect()]
    assert got == [(None, 1, 1), (0, 1, 0), (11, 2, 5)]


def test_sales_dates_and_raw_due_dates(spark):
    s = spark.createDataFrame(
        [(1, D(2001, 1, 5), D(2001, 1, 4), D(2001, 1, 9)), (2, D(2001, 1, 5), None, D(2001, 1, 4)),
         (3, D(2001, 1, 5), None, None), (4, D(2001, 1, 1), D(2001, 1, 2), D(2001, 1, 3))],
        "n int, sls_order_dt date, sls_ship_dt date, sls_due_dt date",
    )
    assert sorted(r.n for r in checks.check_sales_dates(s).collect()) == [1, 2]
    raw = spark.createDataFrame([(0,), (-5,), (2024011,), (20600101,), (18991231,), (20240101,), (None,)], "sls_due_dt int")
    assert sorted((r.sls_due_dt is None, r.sls_due_dt) for r in checks.check_raw_due_dates(raw).collect()) == [
        (False, -5), (False, 2024011), (False, 18991231), (False, 20600101), (True, None),
    ]


def test_birthdates(spark):
    d = spark.createDataFrame([(D(1923, 12, 31),), (D(1923, 12, 31),), (D(1924, 1, 1),), (D(2025, 1, 2),), (None,)], "bdate date")
    assert sorted(r.bdate for r in checks.check_birthdates(d, D(2025, 1, 1)).collect()) == [D(1923, 12, 31), D(2025, 1, 2)]


def test_orphans_reported_once(spark):
    fact = spark.createDataFrame([(1, 1), (None, 1), (1, None), (None, None), (9, 1)], "customer_key bigint, product_key bigint")
    cust = spark.createDataFrame([(1,), (1,)], "customer_key bigint")
    prod = spark.createDataFrame([(1,)], "product_key bigint")
    got = sorted(
        (str(r.customer_key), str(r.product_key), r.missing_customer, r.missing_product)
        for r in checks.check_orphan_sales(fact, cust, prod).collect()
    )
    assert got == [
        ("1", "None", False, True), ("9", "1", True, False), ("None", "1", True, False), ("None", "None", True, True),
    ]


def test_audit_counts_and_flags(spark):
    bad = spark.createDataFrame([(1,), (1,)], "cst_id bigint")
    good = spark.createDataFrame([(1,)], "cst_id bigint")
    rows = {
        r.check_name: (r.result_rows, r.passed)
        for r in checks.audit(
            {
                "check_customer_id": checks.check_customer_id(bad),
                "check_product_id": quality.duplicate_keys(good, "cst_id"),
                "profile_gender": quality.value_domain(bad, "cst_id"),
            }
        ).collect()
    }
    assert rows == {"check_customer_id": (1, False), "check_product_id": (0, True), "profile_gender": (1, None)}
