"""Sales lines that fail a quality check, set aside with the reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.functions import join_key
from gearhouse.operators import quality
from gearhouse.operators.joins import left_join
from gearhouse.plans import checks, silver
from gearhouse.sources.store import Warehouse, materialize, stamp_load


def judge(raw: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Each raw sales line as ``raw`` and ``cleansed`` structs, with the names of the checks it fails.

    Customers and products are looked up among the distinct keys of the
    dimensions, so that a repeated key repeats no line.
    """
    cleansed = silver.sales_columns()
    customers = customers_dim.select(F.col("customer_id").alias("sls_cust_id"), F.col("customer_id").alias("known_customer")).distinct()
    products = products_dim.select(join_key("product_number").alias("known_product")).distinct()
    # Lines move as they came; their cleansed form follows where they end.
    found = left_join(raw, customers, "sls_cust_id").join(products, join_key("sls_prd_key") == F.col("known_product"), "left")
    found = found.select(
        F.struct(*raw.columns).alias("raw"), F.struct(*cleansed).alias("cleansed"), *cleansed, "known_customer", "known_product"
    )
    failed = {
        "check_orphan_sales": F.col("known_customer").isNull() | F.col("known_product").isNull(),
        "check_raw_due_dates": quality.outside("raw.sls_due_dt", *checks.DUE_DATE_RANGE),
        "check_sales_amounts": quality.inconsistent("sls_sales", "sls_quantity", "sls_price"),
        "check_sales_dates": quality.after_any("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
    }
    names = F.array(*[F.when(bad, name) for name, bad in failed.items()])
    return found.select("raw", "cleansed", F.array_compact(names).alias("failed_checks"))


def quarantine_sales(
    spark: SparkSession, wh: Warehouse, raw: DataFrame, customers_dim: DataFrame, products_dim: DataFrame, loaded_at: dt.datetime
) -> DataFrame:
    """Part raw sales lines into two tables and return the first.

    ``quarantine.sales`` holds the lines that fail a check, as they came,
    with ``failed_checks``; ``quarantine.passed_sales`` all others, cleansed as
    in silver.  Together they hold every line once.  A rerun replaces both at once.
    """
    judged = materialize(judge(raw, customers_dim, products_dim))
    with wh.change(spark):
        wh.write(judged.where(F.size("failed_checks") > 0).select("raw.*", "failed_checks"), "quarantine", "sales")
        passed = judged.where(F.size("failed_checks") == 0).select("cleansed.*")
        wh.write(stamp_load(passed, loaded_at), "quarantine", "passed_sales")
    return wh.read(spark, "quarantine", "sales")
