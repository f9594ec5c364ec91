"""Versioned storage, sales extracts on a published warehouse, and undone loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.plans import extracts, warehouse
from gearhouse.sources.feeds import read_extracts
from gearhouse.sources.store import Warehouse

AS_OF = dt.date(2025, 1, 1)
TABLES = [("silver", "crm_sales_details"), ("gold", "fact_sales"), ("gold", "report_customers"), ("gold", "report_products")]


def rows(df: DataFrame) -> list[str]:
    return sorted(map(repr, df.drop("dwh_create_date").collect()))


def test_a_change_shows_all_its_tables_or_none(spark, scratch):
    wh, reader = Warehouse(scratch), Warehouse(scratch)
    wh.write(spark.range(3), "silver", "a")
    wh.write(spark.range(5), "silver", "b")
    with pytest.raises(Exception, match="stop"):
        with wh.change(spark):
            wh.write(spark.range(30), "silver", "a")
            assert wh.read(spark, "silver", "a").count() == 30 and reader.read(spark, "silver", "a").count() == 3
            wh.write(spark.range(1).selectExpr("raise_error('stop') as x"), "silver", "b")
    assert [wh.read(spark, "silver", t).count() for t in "ab"] == [3, 5]
    with wh.change(spark):
        # A new version may be built from the old one.
        wh.write(wh.read(spark, "silver", "a").where("id > 0"), "silver", "a")
        wh.add(spark.range(7), "silver", "b")
        assert reader.read(spark, "silver", "b").count() == 5
    assert [reader.read(spark, "silver", t).count() for t in "ab"] == [2, 12]
    with pytest.raises(OSError, match="another change"):
        with wh.change(spark):
            reader.write(spark.range(1), "silver", "a")


def test_undo_goes_back_load_by_load(spark, scratch):
    wh = Warehouse(scratch)
    for n in (1, 2, 3):
        with wh.change(spark, load=True):
            wh.write(spark.range(n), "silver", "a")
    with pytest.raises(RuntimeError):
        with wh.change(spark, load=True):
            wh.write(spark.range(9), "silver", "a")
            raise RuntimeError
    left = []
    for _ in range(3):
        wh.undo(spark)
        left.append(wh.read(spark, "silver", "a").count())
    # The load that failed is undone first.
    assert left == [3, 2, 1]
    with pytest.raises(ValueError, match="no earlier"):
        wh.undo(spark)
    assert wh.read(spark, "silver", "a").count() == 1


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def bronze(request, spark, data_dir):
    return read_extracts(spark, str(data_dir / request.param))


def publish(spark, wh: Warehouse, bronze: dict, sales: DataFrame) -> None:
    with wh.change(spark, load=True):
        warehouse.load_silver(spark, bronze | {"crm_sales_details": sales}, wh, AS_OF)
        warehouse.publish_gold(spark, warehouse.read_layer(spark, wh, "silver"), wh, AS_OF, "gold_versions")


def test_extracts_in_any_order_equal_a_full_load(spark, scratch, bronze, monkeypatch):
    sales = bronze["crm_sales_details"]
    early = F.coalesce(F.col("sls_order_dt") < 20230101, F.lit(False))
    whole = Warehouse(f"{scratch}/whole")
    publish(spark, whole, bronze, sales)
    want = {t: rows(whole.read(spark, *t)) for t in TABLES}
    half = F.xxhash64(*sales.columns) % 2 == 0
    parts = {"even": sales.where(~early & half), "odd": sales.where(~early & ~half)}

    wh = Warehouse(f"{scratch}/parts")
    publish(spark, wh, bronze, sales.where(early))
    before = {t: rows(wh.read(spark, *t)) for t in TABLES}
    for order in (["even", "odd"], ["odd", "even"]):
        for name in order:
            extracts.apply_sales_extract(spark, wh, parts[name], name, AS_OF, namespace="gold_versions")
        assert {t: rows(wh.read(spark, *t)) for t in TABLES} == want
        assert spark.table("gold_versions.fact_sales").count() == len(want[("gold", "fact_sales")])
        # An id that was applied before changes nothing.
        paths = wh.paths(spark, "gold", "fact_sales")
        extracts.apply_sales_extract(spark, wh, parts["odd"], "odd", AS_OF, namespace="gold_versions")
        assert wh.paths(spark, "gold", "fact_sales") == paths
        for _ in order:
            warehouse.undo_load(spark, wh, "gold_versions")
        assert {t: rows(wh.read(spark, *t)) for t in TABLES} == before

    # A run that stops before its end leaves nothing behind and can start again.
    with monkeypatch.context() as m:
        m.setattr(warehouse, "store_reports", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            extracts.apply_sales_extract(spark, wh, sales.where(~early), "all", AS_OF, namespace="gold_versions")
    assert {t: rows(wh.read(spark, *t)) for t in TABLES} == before
    extracts.apply_sales_extract(spark, wh, sales.where(~early), "all", AS_OF, namespace="gold_versions")
    assert {t: rows(wh.read(spark, *t)) for t in TABLES} == want


def test_tables_are_stored_small(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    wh.write(spark.range(5), "gold", "numbers")
    files = wh.read(spark, "gold", "numbers").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
