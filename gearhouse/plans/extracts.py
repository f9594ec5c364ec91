"""New sales for a published warehouse, without loading everything again.

The extract's lines are cleansed, given their surrogate keys and added to
silver sales and the sales fact as further files; what is stored there is not
rewritten.  Both KPI reports follow from stored totals, to which the totals
of the new lines are added.  The extract's id is noted in the same change that
makes the new tables visible: a stopped run leaves no trace and can start
again, and an id that is noted already changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gearhouse.plans import gold, reports, silver, warehouse
from gearhouse.sources.schemas import GOLD_RELATIONS
from gearhouse.sources.store import Warehouse, load_time


def apply_sales_extract(
    spark: SparkSession,
    wh: Warehouse,
    extract: DataFrame,
    extract_id: str,
    as_of: dt.date,
    loaded_at: dt.datetime | None = None,
    namespace: str = "gold",
) -> DataFrame:
    """Add raw sales lines to silver sales, the fact and both reports; return the customer report.

    Afterwards these tables hold the rows that a full load of all lines gives,
    load stamps apart.  Dimensions stay as they are.  Repeated lines
    are sales of their own.  Raises if the warehouse has no published gold layer.
    """
    if extract_id not in wh.extracts(spark):
        customers, products, fact, of_customers, of_products = (
            wh.read(spark, "gold", t)
            for t in ("dim_customers", "dim_products", "fact_sales", "customer_totals", "product_totals")
        )
        with wh.change(spark, load=True):
            cleansed = wh.add(silver.sales(extract, loaded_at or load_time()), "silver", "crm_sales_details")
            lines = wh.add(gold.fact_sales(cleansed, customers, products), "gold", "fact_sales")
            wh.write(reports.add_customer_totals(of_customers, lines), "gold", "customer_totals")
            wh.write(reports.add_product_totals(of_products, fact, lines), "gold", "product_totals")
            warehouse.store_reports(spark, wh, as_of)
            wh.extracts(spark).append(extract_id)
            wh.register(spark, namespace, "gold", GOLD_RELATIONS)
    return wh.read(spark, "gold", "report_customers")
