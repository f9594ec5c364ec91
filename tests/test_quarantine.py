"""Sales lines set aside: reasons, and every line in one part exactly once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from gearhouse.plans import jobs, quarantine, silver
from gearhouse.sources.schemas import bronze_schema
from gearhouse.sources.store import Warehouse

STAMP = dt.datetime(2025, 1, 1)


def test_reasons_of_single_lines(spark, scratch):
    good = ("SO1", "P-1", 1, 20210105, 20210110, 20210115, 20, 2, 10)
    # Made-up lines, each with its own faults.
    lines = {
        good: [],
        ("SO2", "p-1 ", 1, 0, None, None, None, 2, 10): [],
        ("SO3", "P-1", None, 20210105, 20210110, 20210115, 20, 2, 10): ["check_orphan_sales"],
        ("SO4", "P-1", 1, 20210105, 20210110, 20600101, 20, 2, 10): ["check_raw_due_dates"],
        ("SO5", "P-1", 1, 20210205, 20210110, 20210215, 20, None, 10): ["check_sales_amounts", "check_sales_dates"],
        ("SO6", "P-9", 9, 20210105, 20210110, 0, 0, 0, 0): ["check_orphan_sales", "check_raw_due_dates", "check_sales_amounts"],
    }
    raw = spark.createDataFrame([*lines, good], bronze_schema("crm_sales_details"))
    customers = spark.createDataFrame([(1,), (1,), (2,)], "customer_id bigint")
    products = spark.createDataFrame([("P-1",), ("P-1",), (None,)], "product_number string")
    wh = Warehouse(scratch)
    for _ in range(2):
        failed = quarantine.quarantine_sales(spark, wh, raw, customers, products, STAMP)
        assert {tuple(r)[:-1]: r.failed_checks for r in failed.collect()} == {k: v for k, v in lines.items() if v}
        assert wh.read(spark, "quarantine", "passed_sales").count() == 3


def test_both_parts_hold_every_line_once(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    failed = jobs.quarantine_sales(spark, folder, root=scratch)
    passed = Warehouse(scratch).read(spark, "quarantine", "passed_sales").drop("dwh_create_date")
    raw = jobs.WarehouseRun(spark, folder).bronze["crm_sales_details"]
    both = silver.sales(failed, STAMP).drop("dwh_create_date").unionByName(passed)
    assert Counter(map(tuple, both.collect())) == Counter(map(tuple, silver.sales(raw, STAMP).drop("dwh_create_date").collect()))
    due = failed.where(F.array_contains("failed_checks", "check_raw_due_dates")).count()
    assert due == jobs.check_raw_due_dates(spark, folder).count() > 0
