"""Streaming ingestion with restarts, running daily totals, and the customer merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gearhouse.plans import merge, silver
from gearhouse.sources import store
from gearhouse.streaming import sales as streaming

# Made-up sales lines for the test.
SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)
BATCHES = [
    [("SO1", "P-1", 1, 20210105, 20210110, 20210115, 10, 1, 10), ("SO1", "P-1", 1, 20210105, 20210110, 20210115, 10, 1, 10)],
    [("SO2", "P-2", 2, 20210201, 20210202, 20210203, None, 2, 7), ("SO3", "P-3", 3, 0, 1, 2, 5, 1, None)],
    # Arrives late: its day was seen two files earlier.
    [("SO4", "P-1", 1, 20210105, 20210106, 20210107, 3, 1, 3), ("SO5", "P-1", 4, None, None, None, None, None, None)],
]
COLS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def land(spark, landing: str, i: int) -> None:
    spark.createDataFrame(BATCHES[i], SALES).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))


def test_ingest_resumes_without_loss_or_repeat(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    land(spark, landing, 0)
    land(spark, landing, 1)
    streaming.ingest_sales(spark, landing + "/*", table, ckpt, "*.parquet", max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(table).count()
    assert first == 4
    # Restart with nothing new: nothing is repeated.
    streaming.ingest_sales(spark, landing + "/*", table, ckpt, "*.parquet").awaitTermination()
    assert spark.read.parquet(table).count() == 4
    land(spark, landing, 2)
    streaming.ingest_sales(spark, landing + "/*", table, ckpt, "*.parquet").awaitTermination()
    got = sorted(map(repr, spark.read.parquet(table).select(*COLS).collect()))
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SALES)
    want = sorted(map(repr, silver.sales(everything, dt.datetime(2025, 1, 1)).select(*COLS).collect()))
    assert got == want


def test_daily_totals_count_late_lines_in_their_day(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    land(spark, landing, 0)
    land(spark, landing, 1)
    streaming.daily_sales_totals(spark, landing + "/*", table, ckpt, "*.parquet", max_files_per_trigger=1).awaitTermination()
    land(spark, landing, 2)
    streaming.daily_sales_totals(spark, landing + "/*", table, ckpt, "*.parquet").awaitTermination()
    got = {r.order_date: (r.lines, r.total_sales, r.total_quantity) for r in spark.read.parquet(table).collect()}
    assert got == {
        dt.date(2021, 1, 5): (3, 23, 3),
        dt.date(2021, 2, 1): (1, 14, 2),
        None: (2, 5, 1),
    }


CUST = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)


def test_merge_customer_feed(spark, scratch):
    d = dt.date
    # Made-up customers for the test.
    old_rows = [
        (1, "CU1", "Ann", "Lee", "M", "F", d(2019, 1, 1)),
        (2, "CU2", "Bob", "Ray", "S", "M", d(2018, 1, 1)),
        (3, "CU3", "Cy", "Day", "S", "M", d(2020, 6, 1)),
    ]
    new_rows = [
        (1, "CU1", "Ann", "Lee-Park", "M", "F", d(2022, 1, 1)),
        (3, "CU3", "Cy", "Other", "M", "M", None),
        (4, "CU4", " Di ", "Fox", "x", "f", d(2023, 1, 1)),
        (None, "CU5", "No", "Id", "M", "M", d(2023, 1, 1)),
    ]
    wh = store.Warehouse(scratch)
    first_stamp, second_stamp = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    merge.store_customers(spark, wh, spark.createDataFrame(old_rows, CUST), first_stamp)
    merged = merge.merge_customer_feed(spark, wh, spark.createDataFrame(new_rows, CUST), second_stamp)
    cols = [c for c in merged.columns if c != "dwh_create_date"]
    want = silver.customers(spark.createDataFrame(old_rows + new_rows, CUST), second_stamp)
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    stamps = {r.cst_id: r.dwh_create_date for r in merged.collect()}
    assert stamps == {1: second_stamp, 2: first_stamp, 3: first_stamp, 4: second_stamp}

    before = sorted(map(tuple, merged.collect()))
    again = merge.merge_customer_feed(spark, wh, spark.createDataFrame(new_rows, CUST), dt.datetime(2026, 1, 1))
    assert sorted(map(tuple, again.collect())) == before
    assert again.filter(F.col("cst_id").isNull()).count() == 0


def test_stream_adds_to_a_loaded_table_from_a_file_or_a_folder(spark, scratch, data_dir):
    extract = spark.read.parquet(str(data_dir / "sf0.001" / "crm_sales_details.parquet"))
    folder = f"{scratch}/extract"
    extract.repartition(3).write.parquet(f"{folder}/crm_sales_details.parquet")
    n = extract.count()
    assert streaming.stream_sales_ingest(spark, str(data_dir / "sf0.001")).count() == n
    root = f"{scratch}/warehouse"
    table = f"{root}/silver/crm_sales_details"
    silver.sales(extract.limit(50), dt.datetime(2025, 1, 1)).write.parquet(table)
    assert streaming.stream_sales_ingest(spark, folder, root).count() == n + 50
    assert streaming.stream_sales_ingest(spark, folder, root).count() == n + 50
    totals = streaming.stream_daily_sales(spark, folder)
    assert totals.agg({"lines": "sum"}).first()[0] == n


def test_append_once_survives_a_stop_between_files(spark, scratch):
    rows = spark.range(40).repartition(4)
    store.append_once(rows, f"{scratch}/staged", f"{scratch}/table")
    store.append_once(rows, f"{scratch}/staged", f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").count() == 40


def test_merge_decides_ties_on_raw_values(spark, scratch):
    day = dt.date(2020, 1, 1)
    # Made-up records of one day: cleansing trims the names and so turns their order round.
    records = [(1, "CU1", "Ann", "Lee", "M", "F", day), (1, "CU1", " Bea", "Lee", "S", "F", day), (2, "CU2", None, "Day", "S", "M", None)]
    for old, new in ((records[:1], records[1:]), (records[1:], records[:1])):
        wh = store.Warehouse(f"{scratch}/{len(old)}")
        merge.store_customers(spark, wh, spark.createDataFrame(old, CUST), dt.datetime(2024, 1, 1))
        merged = merge.merge_customer_feed(spark, wh, spark.createDataFrame(new, CUST), dt.datetime(2024, 1, 2))
        assert {r.cst_id: (r.cst_firstname, r.cst_marital_status) for r in merged.collect()} == {1: ("Bea", "Single"), 2: (None, "Single")}
