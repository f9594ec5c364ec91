"""Declared schemas of the six feeds and of the silver and gold relations.

Every column is nullable: the feeds declare no key and no NOT NULL, and
integrity is checked afterwards by the quality checks.  Schemas are always
given explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import StructType


def ddl(text: str) -> StructType:
    """Parse a Spark DDL column list into a ``StructType``."""
    return StructType.fromDDL(text)


# Feed (bronze) columns in CSV order.
BRONZE_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

FEEDS: tuple[str, ...] = tuple(BRONZE_DDL)

SILVER_DDL: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz",
}

GOLD_DDL: dict[str, str] = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, birthdate date, "
        "create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, cost int, "
        "line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
    "report_customers": (
        "customer_key bigint, customer_number string, customer_name string, age int, "
        "age_groups string, customer_segments string, recency int, total_orders bigint, "
        "total_sales bigint, total_quantity bigint, total_products bigint, last_order_date date, "
        "lifespan int, avg_order_value bigint, avg_monthly_spend bigint"
    ),
    "report_products": (
        "product_key bigint, product_name string, category string, subcategory string, "
        "product_segments string, total_orders bigint, total_sales bigint, total_profit bigint, "
        "total_quantity bigint, total_customers bigint, avg_selling_price double, "
        "last_order_date date, product_lifespan int, recency int, avg_order_revenue bigint, "
        "avg_monthly_revenue bigint"
    ),
}

GOLD_RELATIONS: tuple[str, ...] = tuple(GOLD_DDL)


def bronze_schema(table: str) -> StructType:
    return ddl(BRONZE_DDL[table])


def silver_schema(table: str) -> StructType:
    return ddl(SILVER_DDL[table])


def gold_schema(relation: str) -> StructType:
    return ddl(GOLD_DDL[relation])
