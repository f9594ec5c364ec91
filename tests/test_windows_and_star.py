"""Windows, dense keys and the star schema on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gearhouse.operators.windows import add_surrogate_key
from gearhouse.plans import checks, gold, reports, silver

D = dt.date
STAMP = dt.datetime(2025, 1, 1, 6, 0, 0)
CUST = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)
PRD = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
)


def ts(y, m, d):
    return dt.datetime(y, m, d)


def test_newest_customer_record(spark):
    # Made-up customer versions for the test.
    rows = [
        (1, "CU1", "Jan", "A", "M", "M", D(2000, 1, 1)),
        (1, "CU1", "Feb", "A", "M", "M", D(2000, 2, 1)),
        (1, "CU1", "Nul", "A", "M", "M", None),
        (None, "CU9", "Gone", "A", "M", "M", D(2020, 1, 1)),
        (2, "CU2", "Bo", "B", "S", "F", D(2001, 1, 1)),
        (2, "CU2", "Al", "B", "S", "F", D(2001, 1, 1)),
        (2, "CU2", "Al", "B", "S", "F", D(2001, 1, 1)),
        (3, "CU3", " Cy ", None, "x", None, None),
    ]
    out = {r.cst_id: r for r in silver.customers(spark.createDataFrame(rows, CUST), STAMP).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1].cst_firstname == "Feb"
    assert out[2].cst_firstname == "Al"
    assert (out[3].cst_firstname, out[3].cst_lastname, out[3].cst_marital_status, out[3].cst_gndr) == (
        "Cy", None, "unknown", "unknown",
    )
    assert {r.dwh_create_date for r in out.values()} == {STAMP}


def test_product_histories(spark):
    rows = [
        (1, "AA-AA-X", "a", 1, "M", ts(1992, 7, 1), ts(1990, 1, 1)),
        (2, "AA-AA-X", "a", 1, "M", ts(1993, 7, 1), None),
        (3, "BB-BB-X", "b", None, "R", ts(1992, 7, 1), None),
        (4, "AB-CD-X", "c", 2, "S", ts(1992, 7, 1), None),
        (5, "ab-cd-x ", "c", 2, "S", ts(1993, 7, 1), None),
        (6, "CC-CC-Y", "d", 3, "T", ts(1995, 1, 1), None),
        (7, "CC-CC-Y", "d", 3, "T", ts(1995, 1, 1), None),
    ]
    out = {r.prd_id: r for r in silver.products(spark.createDataFrame(rows, PRD)).collect()}
    assert out[1].prd_end_dt == D(1993, 6, 30) and out[2].prd_end_dt is None
    assert out[3].prd_end_dt is None and out[3].prd_cost == 0
    assert out[4].prd_end_dt == D(1993, 6, 30) and out[5].prd_end_dt is None
    # Same key and start: the lower id ends the day before it starts, and is reported.
    assert out[6].prd_end_dt == D(1994, 12, 31) and out[7].prd_end_dt is None
    bad = [r.prd_id for r in checks.check_product_dates(silver.products(spark.createDataFrame(rows, PRD))).collect()]
    assert bad == [6]


def test_dense_keys_any_partitioning(spark):
    rows = [(1993, 1), (1992, 3), (1992, 2)]
    df = spark.createDataFrame(rows, "start int, id int")
    for parts in (1, 3, 7):
        keyed = add_surrogate_key(df.repartition(parts), "k", [F.col("start"), F.col("id")])
        assert {(r.start, r.id): r.k for r in keyed.collect()} == {(1993, 1): 3, (1992, 3): 2, (1992, 2): 1}


def test_dense_keys_many_partitions_and_duplicates(spark):
    n = 5000
    # Half of the rows are one repeated value: they must still get distinct keys.
    df = spark.range(n).select(F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")).alias("v"))
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        keyed = add_surrogate_key(df.repartition(16), "k", [F.col("v")])
        rows = keyed.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    keys = sorted(r.k for r in rows)
    assert keys == list(range(1, n + 1))
    by_key = sorted((r.k, r.v) for r in rows)
    values = [v for _, v in by_key]
    assert values == sorted(values)


def _star(spark):
    # A made-up one-customer, one-product warehouse for the test.
    customers = spark.createDataFrame(
        [(1, "CU1", "Ann", "Lee", "Married", "unknown", D(2000, 1, 1), STAMP)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz",
    )
    demographics = spark.createDataFrame([("cu1 ", D(1990, 5, 5), "Female", STAMP)], "cid string, bdate date, gen string, dwh_create_date timestamp_ntz")
    locations = spark.createDataFrame([("CU9", "Peru", STAMP)], "cid string, cntry string, dwh_create_date timestamp_ntz")
    products = spark.createDataFrame(
        [(10, "AB_CD", "P-1", "Wheel", 4, "Road", D(2000, 1, 1), None)],
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date",
    )
    categories = spark.createDataFrame([("AB_CD", "Parts", "Wheels", "No", STAMP)], "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz")
    sales = spark.createDataFrame(
        [
            ("SO1", "p-1 ", 1, D(2001, 1, 10), None, None, 10, 1, 10, STAMP),
            ("SO1", "P-1", 1, D(2001, 1, 10), None, None, 15, 1, 15, STAMP),
            ("SO2", "P-1", 7, D(2001, 3, 1), None, None, 30, 3, 10, STAMP),
            ("SO2", "P-1", 7, None, None, None, 5, 0, None, STAMP),
        ],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz",
    )
    return gold.build(
        {
            "crm_cust_info": customers,
            "erp_cust_az12": demographics,
            "erp_loc_a101": locations,
            "crm_prd_info": products,
            "erp_px_cat_g1v2": categories,
            "crm_sales_details": sales,
        }
    )


def test_star_and_reports(spark):
    star = _star(spark)
    dim = star.dim_customers.collect()
    assert len(dim) == 1 and dim[0].gender == "Female" and dim[0].country is None and dim[0].customer_key == 1
    fact = star.fact_sales.collect()
    assert len(fact) == 4 and all(r.product_key == 1 for r in fact)
    assert sorted((r.customer_key is None) for r in fact) == [False, False, True, True]

    rc = {r.customer_key: r for r in reports.report_customers(star.fact_sales, star.dim_customers, D(2002, 1, 1)).collect()}
    assert rc[1].total_orders == 2 and rc[1].avg_order_value == 12 and rc[1].avg_monthly_spend == 25
    assert rc[1].age == 12 and rc[1].recency == 12
    assert rc[None].customer_name == " " and rc[None].age_groups == "above 50" and rc[None].total_sales == 30

    rp = reports.report_products(star.fact_sales, star.dim_products, D(2002, 1, 1)).collect()
    assert len(rp) == 1
    p = rp[0]
    assert (p.total_orders, p.total_sales, p.total_profit, p.total_customers) == (2, 60, 44, 1)
    # Unit prices 10, 15 and 10; the zero-quantity line is skipped.
    assert p.avg_selling_price == 11.7 and p.product_lifespan == 2

    orphans = checks.check_orphan_sales(star.fact_sales, star.dim_customers, star.dim_products).collect()
    assert len(orphans) == 2 and all(r.missing_customer and not r.missing_product for r in orphans)


def test_report_products_profit_rule(spark):
    fact = spark.createDataFrame(
        [("SO1", 1, 5, D(2001, 1, 1), 30, 3), ("SO1", 1, 5, D(2001, 1, 1), 5, 0)],
        "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int",
    )
    dim = spark.createDataFrame([(1, "W", "C", "S", 4)], "product_key bigint, product_name string, category string, subcategory string, cost int")
    p = reports.report_products(fact, dim, D(2002, 1, 1)).collect()[0]
    assert (p.total_orders, p.total_profit, p.avg_selling_price) == (1, 27, 10.0)


def test_validity_on_one_hot_history_matches_lead(spark):
    import collections

    from pyspark.sql import Window

    from gearhouse.functions import join_key
    from gearhouse.operators.windows import derive_end_dates

    # One product key holds almost every version: same-day starts, NULL ids and starts, repeated rows.
    rows = spark.range(20000).select(
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 3000).alias("prd_id"),
        F.lit("AA-BB-HOT").alias("prd_key"),
        F.when(F.col("id") % 89 == 0, None).otherwise(F.expr("date_add(date'2000-01-01', cast(id % 200 as int))")).alias("s"),
    )
    rows = rows.union(spark.createDataFrame([(1, "x-y-1", None), (1, "X-Y-1 ", None), (2, "x-y-1", D(2001, 1, 1))], "prd_id bigint, prd_key string, s date"))
    got = derive_end_dates(rows, join_key("prd_key"), "s", "prd_id", "e")
    w = Window.partitionBy(join_key("prd_key")).orderBy(F.col("s").asc_nulls_first(), F.col("prd_id").asc_nulls_first())
    want = rows.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    key = [join_key("prd_key"), "s", "prd_id", "e"]
    assert collections.Counter(map(tuple, got.select(*key).collect())) == collections.Counter(
        map(tuple, want.select(*key).collect())
    )


def test_validity_with_null_keys_matches_lead(spark):
    import collections

    from pyspark.sql import Window

    from gearhouse.functions import join_key
    from gearhouse.operators.windows import derive_end_dates

    rows = spark.createDataFrame(
        [(1, None, D(2000, 1, 1)), (2, None, D(2001, 1, 1)), (3, None, None), (4, "A-B-1", D(2000, 1, 1)),
         (None, "a-b-1 ", D(2000, 1, 1)), (5, "A-B-1", None)],
        "prd_id bigint, prd_key string, s date",
    )
    got = derive_end_dates(rows, join_key("prd_key"), "s", "prd_id", "e")
    w = Window.partitionBy(join_key("prd_key")).orderBy(F.col("s").asc_nulls_first(), F.col("prd_id").asc_nulls_first())
    want = rows.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect()))


def test_versions_of_one_day_follow_their_time(spark):
    rows = spark.sql(
        "select * from values (2L, timestamp_ntz'2020-01-01 08:00'), (1L, timestamp_ntz'2020-01-01 20:00') as t(prd_id, prd_start_dt)"
    ).selectExpr(
        "prd_id", "'AA-BB-CC-0000001' as prd_key", "'x' as prd_nm", "1 as prd_cost", "'M' as prd_line", "prd_start_dt",
        "cast(null as timestamp_ntz) as prd_end_dt",
    )
    assert [r.prd_id for r in silver.products(rows).where("prd_end_dt is null").collect()] == [1]
