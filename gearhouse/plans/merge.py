"""Upsert of a new CRM customer extract into the stored silver customer table.

The merged table is what the silver customer rules give over the old and the
new raw rows together: one row per customer id, the newest record winning.
Ties between records of one date are decided on raw values, which cleansing
changes; so the warehouse keeps, beside silver customers, the raw record that
each row comes from.  An extract competes with those records:

* where a new record wins, it is cleansed and takes the row's place;
* all other rows stay as they are, with their load stamp; on a full tie the
  stored record wins, so merging the same extract twice changes nothing.

The merge is one union and one per-id top-1 window (planned as a group limit,
so each map task forwards at most one row per id).  Both tables change together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.plans import silver
from gearhouse.sources.store import Warehouse, load_time, materialize

CUSTOMERS = "crm_cust_info"
#: The raw record behind each row of silver customers.
RECORDS = "crm_cust_info_records"


def store_customers(spark: SparkSession, wh: Warehouse, bronze: DataFrame, loaded_at: dt.datetime) -> None:
    """Replace silver customers, and the raw records that they come from, in full."""
    with wh.change(spark):
        wh.write(silver.newest_customers(bronze.select(*silver.CUSTOMER_COLUMNS)), "silver", RECORDS)
        wh.write(silver.clean_customers(wh.read(spark, "silver", RECORDS), loaded_at), "silver", CUSTOMERS)


def merge_customer_feed(
    spark: SparkSession, wh: Warehouse, extract: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Merge raw customer rows into the silver customers of a warehouse; return the merged table."""
    with wh.change(spark, load=True):
        stored = wh.read(spark, "silver", CUSTOMERS)
        records = wh.read(spark, "silver", RECORDS).withColumn("from_extract", F.lit(0))
        incoming = extract.select(*silver.CUSTOMER_COLUMNS, F.lit(1).alias("from_extract"))
        merged = materialize(silver.newest_customers(records.unionByName(incoming)))
        won = merged.where("from_extract = 1").drop("from_extract")
        kept = stored.join(won.select("cst_id"), "cst_id", "left_anti")
        new = silver.clean_customers(won, loaded_at or load_time())
        wh.write(kept.select(*new.columns).unionByName(new), "silver", CUSTOMERS)
        wh.write(merged.drop("from_extract"), "silver", RECORDS)
    return wh.read(spark, "silver", CUSTOMERS)
