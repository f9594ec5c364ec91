"""Cleansing rules on small hand-made rows, expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gearhouse.functions import months_between_calendar, parse_yyyymmdd, years_between_calendar
from gearhouse.operators import cleanse
from gearhouse.plans import reports, silver

D = dt.date
STAMP = dt.datetime(2025, 1, 1, 6, 0, 0)


def test_repair_amounts(spark):
    # (sales, qty, price) -> (sales, price)
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((0, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((20, 2, -10), (20, 10)),
        ((25, 2, -10), (-20, 10)),
        ((25, 2, None), (25, 12)),
        ((20, 2, 0), (0, 10)),
        ((-25, 2, None), (None, -12)),
        ((None, 2, None), (None, None)),
        ((20, 0, None), (20, None)),
        ((None, None, 5), (None, 5)),
    ]
    rows = [(i, *inp) for i, (inp, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, sls_sales int, sls_quantity int, sls_price int")
    out = {r.i: (r.sls_sales, r.sls_price) for r in cleanse.repair_amounts(df).collect()}
    assert out == {i: exp for i, (_, exp) in enumerate(cases)}


def test_repair_amounts_does_not_overflow(spark):
    df = spark.createDataFrame(
        [(1, 2_000_000_000, 2, 1_000_000_000), (2, None, 3, 1_000_000_000), (3, 5, 1, -2_147_483_648)],
        "i int, sls_sales int, sls_quantity int, sls_price int",
    )
    rows = {r.i: (r.sls_sales, r.sls_price) for r in cleanse.repair_amounts(df).collect()}
    assert rows[1] == (2_000_000_000, 1_000_000_000)
    # A rebuilt value beyond 32 bits becomes NULL rather than failing the load.
    assert rows[2] == (None, 1_000_000_000)
    assert rows[3] == (-2_147_483_648, None)


def test_code_tables(spark):
    df = spark.createDataFrame(
        [(" f", "F"), ("Male", " female "), ("", "Male"), (None, " "), ("m ", None), ("X", "MALE")],
        "crm string, erp string",
    )
    crm = [r[0] for r in cleanse.map_codes(df, "crm", cleanse.CRM_GENDER).collect()]
    erp = [r[1] for r in cleanse.map_codes(df, "erp", cleanse.ERP_GENDER).collect()]
    assert crm == ["Female", "unknown", "unknown", "unknown", "Male", "unknown"]
    assert erp == ["Female", "Female", "Male", "unknown", "unknown", "Male"]


def test_product_line_and_marital_codes(spark):
    df = spark.createDataFrame([("M ",), ("r",), (" S",), ("t",), ("X",), (None,)], "c string")
    assert [r.c for r in cleanse.map_codes(df, "c", cleanse.PRODUCT_LINE).collect()] == [
        "Mountain", "Road", "Other sales", "Touring", "unknown", "unknown",
    ]
    assert [r.c for r in cleanse.map_codes(df, "c", cleanse.MARITAL_STATUS).collect()] == [
        "Married", "unknown", "Single", "unknown", "unknown", "unknown",
    ]


def test_standardize_country(spark):
    df = spark.createDataFrame(
        [("USA",), (" de ",), ("",), ("  ",), (None,), (" Peru ",), ("us",), ("germany",), ("Élan ",)], "c string"
    )
    got = [r.c for r in cleanse.standardize_country(df, "c").collect()]
    assert got == ["United States", "Germany", "unknown", "unknown", "unknown", "Peru", "United States", "Germany", "Élan"]


def test_split_product_key(spark):
    df = spark.createDataFrame([(1, "AB-CD-XY-100"), (2, "AB-CD"), (3, None)], "prd_id int, prd_key string")
    got = [tuple(r) for r in cleanse.split_product_key(df).collect()]
    assert got == [(1, "AB_CD", "XY-100"), (2, "AB_CD", ""), (3, None, None)]


def test_parse_int_dates(spark):
    df = spark.createDataFrame([(20000229,), (0,), (5489,), (None,), (20010230,), (-2023010,), (20240101,)], "d int")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [D(2000, 2, 29), None, None, None, None, None, D(2024, 1, 1)]


def test_key_prefix_and_separator(spark):
    df = spark.createDataFrame(
        [("NASCU00000007",), ("XYZCU00000007",), ("CU00000007",), ("CU00000007 ",), (None,)], "cid string"
    )
    assert [r.cid for r in cleanse.strip_key_prefix(df, "cid").collect()] == [
        "CU00000007", "CU00000007", "CU00000007", "CU00000007 ", None,
    ]
    sep = spark.createDataFrame([("CU-0000-0007",)], "cid string")
    assert cleanse.remove_separator(sep, "cid").collect()[0].cid == "CU00000007"


def test_birthdate_bounds(spark):
    df = spark.createDataFrame(
        [("a", D(1925, 1, 1), "F"), ("b", D(2002, 1, 1), "M"), ("c", D(1924, 12, 31), None), ("d", D(2002, 1, 2), " ")],
        "cid string, bdate date, gen string",
    )
    got = {r.cid: r.bdate for r in silver.demographics(df, D(2002, 1, 1), STAMP).collect()}
    assert got == {"a": D(1925, 1, 1), "b": D(2002, 1, 1), "c": None, "d": None}


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("unknown", "Female"), ("unknown", None)], "p string, f string")
    got = [r[0] for r in df.select(cleanse.prefer_source(F.col("p"), F.col("f"))).collect()]
    assert got == ["Male", "Female", "unknown"]


def test_calendar_differences(spark):
    df = spark.createDataFrame(
        [(D(2001, 1, 31), D(2001, 2, 1)), (D(2001, 1, 1), D(2001, 1, 31)), (D(1982, 12, 31), D(2002, 1, 1))],
        "a date, b date",
    )
    got = [tuple(r) for r in df.select(months_between_calendar("a", "b"), years_between_calendar("a", "b")).collect()]
    assert [g[0] for g in got[:2]] == [1, 0]
    assert got[2][1] == 20


@pytest.mark.parametrize(
    "age, band", [(19, "under 20"), (20, "20-29"), (49, "40-49"), (50, "above 50"), (None, "above 50")]
)
def test_age_bands(spark, age, band):
    df = spark.createDataFrame([(age,)], "age int")
    assert df.select(reports.age_band(F.col("age"))).collect()[0][0] == band


def test_segments(spark):
    cust = spark.createDataFrame([(12, 5001), (12, 5000), (11, 9999), (12, None)], "l int, s bigint")
    got = [r[0] for r in cust.select(reports.customer_segment(F.col("l"), F.col("s"))).collect()]
    assert got == ["VIP", "Regular", "New", "New"]
    prod = spark.createDataFrame([(9999,), (49001,), (50000,), (None,), (10000,), (49000,), (50001,)], "s bigint")
    got = [r[0] for r in prod.select(reports.product_segment(F.col("s"))).collect()]
    assert got == ["Low-Performer"] * 4 + ["Mid-Performer"] * 2 + ["High-Performer"]
