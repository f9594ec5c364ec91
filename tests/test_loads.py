"""CSV feeds, the layer loads and the end-to-end refresh, on small hand-made feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gearhouse.plans import warehouse
from gearhouse.sources.feeds import read_feed
from gearhouse.sources.schemas import FEEDS
from gearhouse.sources.store import Warehouse

AS_OF = dt.date(2025, 1, 1)

# Made-up feed rows in the source systems' export format.
FEED_TEXT = {
    "crm_cust_info": (
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n"
        "1,CU00000001, Ann ,Lee,M,F,2020-01-01\r\n"
        "1,CU00000001,Ann,Lee,S,F,2021-01-01\r\n"
        ",CU00000002,Bob,,S,M,2020-01-01\r\n"
        "3,CU00000003 ,Cy,Ray,,x,"
    ),
    "crm_prd_info": (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "10,AB-CD-P-1,Wheel ,4,R ,2019-07-01,2018-01-01\n"
        "11,AB-CD-P-1,Wheel,5,R,2020-07-01 00:00:00,\n"
        "12,ZZ-ZZ-P-2,Pedal,,m,2020-07-01,\n"
    ),
    "crm_sales_details": (
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
        "SO1,P-1,1,20210105,20210110,20210115,10,1,10\n"
        "SO1,P-1,1,20210105,20210110,20210115,10,1,10\n"
        "SO2,p-2 ,3,0,20210110,20230231,,2,7\n"
        "SO3,P-9,99,20220301,20220305,20220310,-5,1,\n"
    ),
    "erp_cust_az12": "cid,bdate,gen\nNASCU00000001,1980-05-05, female \nCU00000003,1900-01-01,\n",
    "erp_loc_a101": "cid,cntry\nCU-00000001,USA\nCU-00000003,  \n",
    "erp_px_cat_g1v2": "ID,CAT,SUBCAT,MAINTENANCE\r\nAB_CD, Parts,Wheels,yes\r\nXX_YY,Bikes,Road ,No",
}


def write_feeds(folder: str, text: dict[str, str]) -> dict[str, str]:
    paths = {}
    for table, body in text.items():
        path = os.path.join(folder, f"{table}.csv")
        with open(path, "w", newline="") as fh:
            fh.write(body)
        paths[table] = path
    return paths


def test_read_feed_keeps_padding_and_reads_nulls(spark, scratch):
    paths = write_feeds(scratch, FEED_TEXT)
    cust = read_feed(spark, paths["crm_cust_info"], "crm_cust_info").collect()
    assert len(cust) == 4
    assert cust[0].cst_firstname == " Ann " and cust[2].cst_id is None and cust[2].cst_lastname is None
    assert cust[3].cst_key == "CU00000003 " and cust[3].cst_create_date is None
    prd = read_feed(spark, paths["crm_prd_info"], "crm_prd_info").collect()
    assert prd[1].prd_start_dt == dt.datetime(2020, 7, 1) and prd[2].prd_cost is None
    cat = read_feed(spark, paths["erp_px_cat_g1v2"], "erp_px_cat_g1v2").collect()
    assert [r.maintenance for r in cat] == ["yes", "No"] and cat[1].subcat == "Road "


def test_bad_line_fails_and_keeps_bronze(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    os.makedirs(os.path.join(scratch, "good"))
    good = write_feeds(os.path.join(scratch, "good"), FEED_TEXT)
    counts = {r.table_name: r.row_count for r in warehouse.load_bronze(spark, good, wh).collect()}
    assert counts == {
        "crm_cust_info": 4, "crm_prd_info": 3, "crm_sales_details": 4,
        "erp_cust_az12": 2, "erp_loc_a101": 2, "erp_px_cat_g1v2": 2,
    }
    # Made up for the test: a sales line whose customer id is not a number.
    broken = dict(FEED_TEXT)
    broken["erp_loc_a101"] = "cid,cntry\nCU-1,US\n"
    broken["crm_sales_details"] = FEED_TEXT["crm_sales_details"] + "SO9,P-1,not-a-number,1,1,1,1,1,1\n"
    os.makedirs(os.path.join(scratch, "bad"))
    bad = write_feeds(os.path.join(scratch, "bad"), broken)
    with pytest.raises(Exception):
        warehouse.load_bronze(spark, bad, wh)
    after = {t: wh.read(spark, "bronze", t).count() for t in FEEDS}
    assert after == counts


def test_refresh_is_repeatable(spark, scratch):
    feeds = write_feeds(scratch, FEED_TEXT)
    wh = Warehouse(os.path.join(scratch, "wh"))
    stamp = dt.datetime(2025, 1, 1, 6, 0)
    first = sorted(tuple(r) for r in warehouse.refresh(spark, feeds, wh, AS_OF, "gold_test", stamp).collect())
    assert len(first) == 17
    counts = {(layer, name): n for layer, name, n in first}
    assert counts[("silver", "crm_cust_info")] == 2
    assert counts[("gold", "fact_sales")] == 4
    gold_rows = {t: sorted(map(tuple, wh.read(spark, "gold", t).collect()), key=repr) for t in ("dim_customers", "fact_sales", "report_products")}

    # A run stopped after silver, then a full rerun, ends where one clean run ends.
    warehouse.load_bronze(spark, feeds, wh)
    warehouse.load_silver(spark, warehouse.read_layer(spark, wh, "bronze"), wh, AS_OF, stamp)
    again = sorted(tuple(r) for r in warehouse.refresh(spark, feeds, wh, AS_OF, "gold_test", stamp).collect())
    assert again == first
    for t, rows in gold_rows.items():
        assert sorted(map(tuple, wh.read(spark, "gold", t).collect()), key=repr) == rows

    assert spark.sql("SELECT count(*) FROM gold_test.report_customers").collect()[0][0] == counts[("gold", "report_customers")]
    audit = {r.check_name: r for r in wh.read(spark, "audit", "quality_audit").collect()}
    assert len(audit) == 21 and audit["check_customer_key_spaces"].result_rows == 1
    assert audit["profile_gender"].passed is None


def test_relation_reports(spark, scratch):
    feeds = write_feeds(scratch, FEED_TEXT)
    wh = Warehouse(os.path.join(scratch, "wh"))
    warehouse.refresh(spark, feeds, wh, AS_OF, "gold_rel")
    relations = warehouse.stored_relations(spark, wh)
    profile = {(r.layer, r.table_name, r.column_name): r for r in warehouse.column_profile(relations).collect()}
    assert profile[("bronze", "crm_cust_info", "cst_id")].null_count == 1
    assert profile[("bronze", "crm_cust_info", "cst_id")].data_type == "bigint"
    assert profile[("silver", "crm_sales_details", "dwh_create_date")].ordinal_position == 10
    assert profile[("gold", "report_products", "avg_selling_price")].data_type == "double"
    silver_tables = warehouse.read_layer(spark, wh, "silver")
    g = {t: wh.read(spark, "gold", t) for t in ("fact_sales", "report_customers", "report_products")}
    rec = {
        r.check_name: r
        for r in warehouse.reconcile_layers(
            warehouse.read_layer(spark, wh, "bronze"), silver_tables, g["fact_sales"], g["report_customers"], g["report_products"]
        ).collect()
    }
    assert len(rec) == 9 and all(r.passed for r in rec.values())
    assert rec["customers_rows"].expected == 2 and rec["fact_rows"].actual == 4


def test_each_load_leaves_an_audit(spark, scratch):
    feeds = write_feeds(scratch, FEED_TEXT)
    wh = Warehouse(os.path.join(scratch, "wh"))
    warehouse.load_bronze(spark, feeds, wh)
    warehouse.load_silver(spark, warehouse.read_layer(spark, wh, "bronze"), wh, AS_OF)
    silver = {r.check_name: r.result_rows for r in wh.read(spark, "audit", "silver").collect()}
    assert len(silver) == 16 and silver["check_customer_key_spaces"] == 1
    warehouse.publish_gold(spark, warehouse.read_layer(spark, wh, "silver"), wh, AS_OF, "gold_audit")
    gold = {r.check_name: r.passed for r in wh.read(spark, "audit", "gold").collect()}
    assert len(gold) == 5 and gold["check_customer_surrogate"] and not gold["check_orphan_sales"]


def test_flat_sales_and_stored_analyses(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    warehouse.refresh(spark, write_feeds(scratch, FEED_TEXT), wh, AS_OF, "gold_flat")
    flat = warehouse.publish_flat_sales(spark, wh, "gold_flat").collect()
    names = sorted((r.order_number, r.first_name, r.product_name, r.category) for r in flat if r.order_number != "SO3")
    assert names == [("SO1", "Ann", "Wheel", "Parts"), ("SO1", "Ann", "Wheel", "Parts"), ("SO2", "Cy", "Pedal", None)]
    orphan = next(r for r in flat if r.order_number == "SO3")
    assert orphan.customer_key is None and orphan.customer_number is None and orphan.product_name is None
    assert spark.table("gold_flat.flat_sales").count() == 4

    first = sorted(map(tuple, warehouse.explore_gold(spark, wh).collect()), key=repr)
    assert ("products_by_category", "Parts", 1) in first and ("products_by_category", None, 1) in first
    assert ("key_measures", "Total Nr. Orders", 3) in first and ("key_measures", "Total Nr. Customers", 2) in first
    # Analyses read the published relations alone, so an emptied silver layer changes nothing.
    wh.write(wh.read(spark, "gold", "dim_products").limit(0), "silver", "crm_prd_info")
    assert sorted(map(tuple, warehouse.explore_gold(spark, wh).collect()), key=repr) == first
    assert wh.read(spark, "explore", "distinct_countries").count() == 2


def test_flat_sales_and_fact_move_lines_to_customers_once(spark, scratch, monkeypatch):
    feeds = write_feeds(scratch, FEED_TEXT)
    wh = Warehouse(os.path.join(scratch, "wh"))
    warehouse.refresh(spark, feeds, wh, AS_OF, "gold_once")
    fact = sorted(map(repr, wh.read(spark, "gold", "fact_sales").collect()))
    flat = sorted(map(repr, warehouse.publish_flat_sales(spark, wh, "gold_once").collect()))

    joined = []
    join = warehouse.gold.left_join
    for module in (warehouse, warehouse.gold):
        monkeypatch.setattr(module, "left_join", lambda df, table, key, often=None: joined.append(key) or join(df, table, key, often))
    warehouse.publish_gold(spark, warehouse.read_layer(spark, wh, "silver"), wh, AS_OF, "gold_once", flat=True)
    assert joined == ["sls_cust_id", "product_key"]
    assert sorted(map(repr, wh.read(spark, "gold", "fact_sales").collect())) == fact
    assert sorted(map(repr, spark.table("gold_once.flat_sales").collect())) == flat
