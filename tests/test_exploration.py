"""Exploratory queries on a few hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gearhouse.plans import explore

D = dt.date

# One repeated line, one line without product and customer, one without date and amount.
FACT = [
    ("O1", 1, 1, D(2020, 1, 31), 100, 2, 50),
    ("O1", 2, 1, D(2020, 1, 31), 30, 1, 30),
    ("O2", 2, 2, D(2020, 3, 1), 30, 1, 31),
    ("O2", 2, 2, D(2020, 3, 1), 30, 1, 31),
    ("O3", None, None, D(2020, 3, 15), 7, 1, 7),
    ("O4", 3, 2, None, None, 4, None),
]
CUSTOMERS = [
    (1, "Ann", "Lee", "Germany", "Female", D(1970, 5, 5)),
    (2, "Bob", None, None, "Male", None),
    (3, "Cy", "Ray", "Germany", "n/a", D(1990, 1, 1)),
]
PRODUCTS = [
    (1, "Road", "Bikes", "Road Bikes", "Road", 7),
    (2, "Cap", "Clothing", "Caps", None, 2),
    (3, "Cap", "Clothing", "Caps", None, 5),
    (4, "Bolt", None, None, "Other", None),
]
# key, segment, age band, sales
REPORT = [(1, "VIP", "40-49", 10), (2, "VIP", "20-29", None), (None, "New", "above 50", 5)]

EXPECTED = {
    "revenue_by_category": [("Bikes", 100), ("Clothing", 90), (None, 7)],
    "revenue_by_subcategory": [("Bikes", "Road Bikes", 100, 2), ("Clothing", "Caps", 90, 7), (None, None, 7, 1)],
    "revenue_by_product_line": [("Road", 100, 2), (None, 97, 8)],
    "revenue_by_country": [("Germany", 130, 1, 3), (None, 67, 3, 7)],
    "monthly_sales_trend": [(D(2020, 1, 1), 130, 3, 1, 1), (D(2020, 3, 1), 67, 3, 2, 1)],
    "key_measures": [
        ("Total Sales", 197), ("Total quantity", 10), ("Average Price", 29), ("Total Nr. Orders", 4),
        ("Total Nr. Products", 4), ("Total Nr. Customers", 3),
    ],
    "top_products": [("Road", 100), ("Cap", 90)],
    "bottom_products": [(None, 7, 1), ("Cap", 90, 2)],
    "top_customers": [(1, "Ann", "Lee", 130), (2, "Bob", None, 60)],
    "order_date_range": [(D(2020, 1, 31), D(2020, 3, 15), 2)],
    "birthdate_range": [(D(1970, 5, 5), D(1990, 1, 1))],
    "distinct_countries": [("Germany",), (None,)],
    "category_hierarchy": [(None, None), ("Bikes", "Road Bikes"), ("Clothing", "Caps")],
    "customers_by_country": [("Germany", 2), (None, 1)],
    "customers_by_gender": [("Female", 1), ("Male", 1), ("n/a", 1)],
    "products_by_category": [("Clothing", 2), ("Bikes", 1), (None, 1)],
    "avg_cost_by_category": [("Bikes", 7), ("Clothing", 3), (None, None)],
    "orphan_sales_summary": [(False, False, 5, 190), (True, True, 1, 7)],
    "customer_segment_summary": [("VIP", 2, 10), ("New", 0, 5)],
    "age_group_summary": [("40-49", 1, 10), ("20-29", 1, None), ("above 50", 0, 5)],
    "product_segment_summary": [("VIP", 2, 10), ("New", 0, 5)],
}
INPUTS = {
    "fact": "revenue_by_category revenue_by_subcategory revenue_by_product_line revenue_by_country monthly_sales_trend "
    "key_measures top_products bottom_products top_customers order_date_range orphan_sales_summary",
    "customers": "revenue_by_country key_measures top_customers birthdate_range distinct_countries customers_by_country customers_by_gender",
    "products": "revenue_by_category revenue_by_subcategory revenue_by_product_line key_measures top_products bottom_products "
    "category_hierarchy products_by_category avg_cost_by_category",
    "report": "customer_segment_summary age_group_summary product_segment_summary",
}


@pytest.fixture(scope="module")
def tables(spark):
    kinds = {
        "fact": (FACT, "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int, price int"),
        "products": (PRODUCTS, "product_key bigint, product_name string, category string, subcategory string, line string, cost int"),
        "customers": (CUSTOMERS, "customer_key bigint, first_name string, last_name string, country string, gender string, birthdate date"),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in kinds.items()}


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(spark, tables, name):
    if name in INPUTS["report"].split():
        key = "product" if name.startswith("product") else "customer"
        schema = f"{key}_key bigint, {key}_segments string, age_groups string, total_sales bigint"
        inputs = [spark.createDataFrame(REPORT, schema)]
    else:
        inputs = [tables[t] for t in ("fact", "products", "customers") if name in INPUTS[t].split()]
    more = {"n": 2} if name.startswith(("top_", "bottom_")) else {}
    got = [tuple(r) for r in getattr(explore, name)(*inputs, **more).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)
