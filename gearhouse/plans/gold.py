"""Gold layer: customer and product dimensions with dense surrogate keys, and the sales fact.

All joins are left outer equi-joins.  Text keys are matched ignoring case and
trailing spaces.  A repeated ERP customer number or product number multiplies
rows, as in the source model; the quality checks report such repeats.

Join strategy is left to Spark: with adaptive execution on, a side that turns
out small at run time is broadcast.  Sales lines of frequent customers (the
reseller account) and those without one are joined apart from the others, so
that they do not meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import join_key
from gearhouse.operators.cleanse import current_versions, prefer_source
from gearhouse.operators.joins import frequent_keys, left_join
from gearhouse.operators.windows import add_surrogate_key

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "gender",
    "birthdate", "create_date",
]
#: Dimension columns of the flat sales table.
FLAT_ATTRIBUTES = [
    "customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birthdate",
    "product_number", "product_name", "category", "subcategory", "maintenance", "cost", "line",
]
DIM_PRODUCT_COLUMNS = [
    "product_id", "product_number", "product_name", "category_id", "category", "subcategory", "maintenance",
    "cost", "line", "start_date",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension's rows before numbering (every column but ``customer_key``).

    Queries that only read attributes use these directly and skip the global
    sort that numbering needs.
    """
    c = customers.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
        join_key("cst_key").alias("__ckey"),
    )
    d = demographics.select(join_key("cid").alias("__dkey"), "bdate", "gen")
    loc = locations.select(join_key("cid").alias("__lkey"), "cntry")
    joined = (
        c.join(d, F.col("__ckey") == F.col("__dkey"), "left")
        .join(loc, F.col("__ckey") == F.col("__lkey"), "left")
    )
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return rows


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, numbered by customer id and then every other column, NULLs first."""
    rows = customer_rows(customers, demographics, locations)
    return add_surrogate_key(rows, "customer_key", [F.col(c).asc_nulls_first() for c in DIM_CUSTOMER_COLUMNS])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension's rows before numbering: current versions with category names."""
    p = current_versions(products, "prd_end_dt").select(
        "prd_id", "prd_key", "prd_nm", "cat_id", "prd_cost", "prd_line", "prd_start_dt",
    )
    cat = categories.select(join_key("id").alias("__catkey"), "cat", "subcat", "maintenance")
    joined = p.join(cat, join_key("cat_id") == F.col("__catkey"), "left")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return rows


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions, numbered by start date, product id, then the rest."""
    rows = product_rows(products, categories)
    order = ["start_date", "product_id"] + [c for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_id")]
    return add_surrogate_key(rows, "product_key", [F.col(c).asc_nulls_first() for c in order])


def with_product_keys(sales: DataFrame, products_dim: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Sales lines with the surrogate key, and the given attributes, of their product instead of its number."""
    dp = products_dim.select("product_key", join_key("product_number").alias("__pnum"), *attributes)
    return sales.join(dp, join_key("sls_prd_key") == F.col("__pnum"), "left").drop("sls_prd_key", "__pnum")


def fact_sales(
    sales: DataFrame, customers_dim: DataFrame, products_dim: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Sales lines with natural references swapped for surrogate keys; orphans keep NULL keys.

    ``attributes`` are dimension columns to add to each line; they come through
    the joins that find the keys, so no line is joined to a dimension twice.
    """
    of_customer = [a for a in attributes if a in customers_dim.columns]
    of_product = [a for a in attributes if a in products_dim.columns]
    s = sales.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        "sls_sales", "sls_quantity", "sls_price",
    )
    dc = customers_dim.select("customer_key", F.col("customer_id").alias("sls_cust_id"), *of_customer)
    # Products first: they are fewer, and a line is shorter with their surrogate key when it moves to its customer.
    lines = with_product_keys(s, products_dim, of_product)
    joined = left_join(lines, dc, "sls_cust_id", frequent_keys(s, "sls_cust_id"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *attributes,
    )


def enrich(lines: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach dimension attributes to rows keyed by a surrogate key (left join).

    Rows whose key is NULL or unknown keep NULL attributes, so orphans later
    form one NULL group.  Only the key and the requested attributes of the
    dimension are read; rows that carry the attributes already stay as they are.
    """
    if set(cols) <= set(lines.columns):
        return lines
    return lines.join(dim.select(key, *cols), key, "left")


@dataclass(frozen=True)
class Star:
    """The three star-schema relations of one run, so keys agree between them."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build(silver: dict[str, DataFrame]) -> Star:
    """Dimensions (materialised once, numbered) and the fact over them.

    The two dimensions do not depend on each other, so their numbering jobs
    are submitted at the same time and share the cluster.
    """
    c, d, loc = silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
    p, cat, s = silver["crm_prd_info"], silver["erp_px_cat_g1v2"], silver["crm_sales_details"]
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers_job = pool.submit(dim_customers, c, d, loc)
        products_job = pool.submit(dim_products, p, cat)
        customers_dim, products_dim = customers_job.result(), products_job.result()
    return Star(customers_dim, products_dim, fact_sales(s, customers_dim, products_dim))
