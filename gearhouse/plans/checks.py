"""Data-quality checks of the warehouse, bound to its tables.

Silver checks read the silver tables (one reads bronze sales, as the raw due
dates are only there); gold checks read the star schema.  ``audit`` runs them
all and returns one row per check with its row count, as one Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import join_key
from gearhouse.operators import quality

#: Birth-date floor of the check (one year below the load's own floor, as the project has it).
BIRTHDATE_CHECK_FLOOR = dt.date(1924, 1, 1)
#: Accepted range of raw ``yyyymmdd`` due dates.
DUE_DATE_RANGE = (19000101, 20500101)


def check_customer_id(customers: DataFrame) -> DataFrame:
    return quality.duplicate_keys(customers, "cst_id")


def check_customer_key_spaces(customers: DataFrame) -> DataFrame:
    return quality.untrimmed(customers, ["cst_key"], ["cst_key"])


def profile_marital_status(customers: DataFrame) -> DataFrame:
    return quality.value_domain(customers, "cst_marital_status")


def check_product_id(products: DataFrame) -> DataFrame:
    return quality.duplicate_keys(products, "prd_id")


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    return quality.untrimmed(products, ["prd_nm"], ["prd_nm"])


def check_product_cost(products: DataFrame) -> DataFrame:
    return quality.null_or_negative(products, "prd_cost")


def profile_product_line(products: DataFrame) -> DataFrame:
    return quality.value_domain(products, "prd_line")


def check_product_dates(products: DataFrame) -> DataFrame:
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_raw_due_dates(bronze_sales: DataFrame) -> DataFrame:
    return quality.invalid_int_dates(bronze_sales, "sls_due_dt", *DUE_DATE_RANGE)


def check_sales_dates(sales: DataFrame) -> DataFrame:
    return quality.dates_out_of_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_amounts(sales: DataFrame) -> DataFrame:
    return quality.inconsistent_amounts(sales, "sls_sales", "sls_quantity", "sls_price").orderBy(
        F.col("sls_sales").asc_nulls_first(),
        F.col("sls_quantity").asc_nulls_first(),
        F.col("sls_price").asc_nulls_first(),
    )


def check_birthdates(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    return quality.out_of_range(demographics, "bdate", BIRTHDATE_CHECK_FLOOR, as_of)


def profile_gender(demographics: DataFrame) -> DataFrame:
    return quality.value_domain(demographics, "gen")


def profile_country(locations: DataFrame) -> DataFrame:
    return quality.value_domain(locations, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return quality.untrimmed(categories, ["cat", "subcat", "maintenance"])


def profile_maintenance(categories: DataFrame) -> DataFrame:
    return quality.value_domain(categories, "maintenance")


def check_customer_surrogate(customers_dim: DataFrame) -> DataFrame:
    return quality.duplicate_keys(customers_dim, "customer_key", include_null=False)


def check_product_surrogate(products_dim: DataFrame) -> DataFrame:
    return quality.duplicate_keys(products_dim, "product_key", include_null=False)


def check_orphan_sales(fact: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    return quality.orphans(
        fact,
        [
            ("customer_key", customers_dim, "customer_key", "missing_customer"),
            ("product_key", products_dim, "product_key", "missing_product"),
        ],
    )


def check_customer_id_repeats(customers_dim: DataFrame) -> DataFrame:
    """Customer ids held by several dimension rows (each would multiply the customer's sales)."""
    return quality.duplicate_keys(customers_dim, "customer_id", include_null=False)


def check_product_number_repeats(products_dim: DataFrame) -> DataFrame:
    """Product numbers, as the fact matches them, held by several current product rows."""
    return quality.duplicate_keys(
        products_dim, join_key("product_number"), name="product_number", include_null=False
    )


# --- audits ---------------------------------------------------------------------

#: Checks that list values for a person to review rather than report faults.
PROFILES = ("profile_marital_status", "profile_product_line", "profile_gender", "profile_country", "profile_maintenance")


def silver_checks(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The checks of a silver load, bound to its tables."""
    c, p, s = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    d, loc, cat = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    return {
        "check_customer_id": check_customer_id(c),
        "check_customer_key_spaces": check_customer_key_spaces(c),
        "profile_marital_status": profile_marital_status(c),
        "check_product_id": check_product_id(p),
        "check_product_name_spaces": check_product_name_spaces(p),
        "check_product_cost": check_product_cost(p),
        "profile_product_line": profile_product_line(p),
        "check_product_dates": check_product_dates(p),
        "check_raw_due_dates": check_raw_due_dates(bronze["crm_sales_details"]),
        "check_sales_dates": check_sales_dates(s),
        "check_sales_amounts": quality.inconsistent_amounts(s, "sls_sales", "sls_quantity", "sls_price"),
        "check_birthdates": check_birthdates(d, as_of),
        "profile_gender": profile_gender(d),
        "profile_country": quality.value_domain(loc, "cntry"),
        "check_category_spaces": check_category_spaces(cat),
        "profile_maintenance": profile_maintenance(cat),
    }


def gold_checks(customers_dim: DataFrame, products_dim: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """The checks of a published star schema."""
    return {
        "check_customer_surrogate": check_customer_surrogate(customers_dim),
        "check_product_surrogate": check_product_surrogate(products_dim),
        "check_orphan_sales": check_orphan_sales(fact, customers_dim, products_dim),
        "check_customer_id_repeats": check_customer_id_repeats(customers_dim),
        "check_product_number_repeats": check_product_number_repeats(products_dim),
    }


def audit(checks: dict[str, DataFrame], profiles: tuple[str, ...] = PROFILES) -> DataFrame:
    """One row per check: ``check_name``, ``result_rows`` and ``passed``.

    ``passed`` is NULL for profiles, which list values for a person to read.
    Each check is reduced to a one-row count and the counts are unioned, so the
    whole audit is one Spark job in which identical sub-plans (the silver and
    gold inputs) are computed once and their shuffles reused.
    """
    rows = []
    for name, df in checks.items():
        passed = F.lit(None).cast("boolean") if name in profiles else (F.col("result_rows") == 0)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("result_rows")).select(
                F.lit(name).alias("check_name"), "result_rows", passed.alias("passed")
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


BRONZE_CHECKS = (
    "check_customer_id", "check_customer_key_spaces", "check_product_id", "check_product_name_spaces",
    "check_product_cost", "check_product_dates", "check_raw_due_dates", "check_sales_dates",
    "check_sales_amounts", "check_birthdates", "check_category_spaces",
)


def bronze_checks(bronze: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The row-level checks applied to the raw tables, before any cleansing.

    Raw column names and values; sales dates are compared as numbers and product
    validity as stored timestamps.
    """
    c, p, s = bronze["crm_cust_info"], bronze["crm_prd_info"], bronze["crm_sales_details"]
    d, cat = bronze["erp_cust_az12"], bronze["erp_px_cat_g1v2"]
    return {
        "check_customer_id": check_customer_id(c),
        "check_customer_key_spaces": check_customer_key_spaces(c),
        "check_product_id": check_product_id(p),
        "check_product_name_spaces": check_product_name_spaces(p),
        "check_product_cost": check_product_cost(p),
        "check_product_dates": check_product_dates(p),
        "check_raw_due_dates": check_raw_due_dates(s),
        "check_sales_dates": check_sales_dates(s),
        "check_sales_amounts": quality.inconsistent_amounts(s, "sls_sales", "sls_quantity", "sls_price"),
        "check_birthdates": check_birthdates(d, as_of),
        "check_category_spaces": check_category_spaces(cat),
    }

