"""Silver layer: the six cleansed tables, each a function of its bronze table.

Only customers lose rows (NULL ids and older versions); the other five keep
one output row per input row.  Apart from the two windows (newest customer
record, product validity) every rule is a projection, so each table is one
scan plus generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import (
    decode,
    join_key,
    parse_yyyymmdd,
    remove_char,
    standardize_country,
    strip_long_prefix,
    trim_spaces,
)
from gearhouse.operators import cleanse
from gearhouse.operators.windows import derive_end_dates, latest_per_key
from gearhouse.sources.store import stamp_load

#: Earliest birth date the load accepts; later checks use their own floor.
BIRTHDATE_FLOOR = dt.date(1925, 1, 1)

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
]


def newest_customers(bronze: DataFrame) -> DataFrame:
    """The raw CRM record that counts for each non-NULL ``cst_id``.

    The newest one wins (NULL dates lose); ties go to the record that sorts
    first on the raw key, names and codes, NULLs first.  Further columns of
    ``bronze`` stay with their record and, in ascending order, decide what ties in all of these.
    """
    extra = [c for c in bronze.columns if c not in CUSTOMER_COLUMNS]
    return latest_per_key(
        cleanse.drop_missing(bronze.select(*CUSTOMER_COLUMNS, *extra), ["cst_id"]),
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last()]
        + [F.col(c).asc_nulls_first() for c in [*CUSTOMER_COLUMNS[1:6], *extra]],
    )


def customers(bronze: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Cleansed CRM customers, one row per non-NULL ``cst_id``: its newest record.

    Names are trimmed, marital status and gender decoded; ``cst_key`` is kept as is.
    """
    return clean_customers(newest_customers(bronze.select(*CUSTOMER_COLUMNS)), loaded_at)


def clean_customers(newest: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Cleansed form of raw customer records, one row each."""
    cleaned = newest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", cleanse.MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", cleanse.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )
    return stamp_load(cleaned, loaded_at)


def products(bronze: DataFrame) -> DataFrame:
    """Cleansed CRM product versions, one row per input row, no load stamp.

    Validity is rebuilt from start dates within each raw key (compared
    ignoring case and trailing spaces) before the key is split into its
    category and product-number parts; the stored end date is discarded.
    """
    start = F.col("prd_start_dt").cast("date")
    df = bronze.select(
        "prd_id",
        cleanse.category_code(F.col("prd_key")).alias("cat_id"),
        cleanse.product_number(F.col("prd_key")).alias("prd_key"),
        trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", cleanse.PRODUCT_LINE).alias("prd_line"),
        start.alias("prd_start_dt"),
        join_key("prd_key").alias("__history"),
        # Versions of one day follow their stored time of day.
        F.struct(F.col("prd_start_dt"), F.col("prd_id")).alias("__version"),
    )
    return derive_end_dates(df, F.col("__history"), "prd_start_dt", "__version", "prd_end_dt").drop("__history", "__version")


def sales_columns() -> list[Column]:
    """The columns of silver sales, load stamp apart, over raw sales lines."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        cleanse.repaired_sales(s, q, p).alias("sls_sales"),
        F.col("sls_quantity"),
        cleanse.repaired_price(s, q, p).alias("sls_price"),
    ]


def sales(bronze: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Cleansed sales lines: three ``yyyymmdd`` numbers become dates, amounts are repaired.

    A pure projection: no shuffle, one output row per input row.
    """
    return stamp_load(bronze.select(*sales_columns()), loaded_at)


def demographics(bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime | Column) -> DataFrame:
    """Cleansed ERP demographics: legacy prefix stripped, impossible birth dates blanked, gender decoded."""
    bdate = F.col("bdate")
    df = bronze.select(
        strip_long_prefix("cid", 10, 3).alias("cid"),
        F.when(bdate.between(F.lit(BIRTHDATE_FLOOR), F.lit(as_of)), bdate).alias("bdate"),
        decode("gen", cleanse.ERP_GENDER).alias("gen"),
    )
    return stamp_load(df, loaded_at)


def locations(bronze: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Cleansed ERP locations: dashes removed from ids, countries standardised."""
    df = bronze.select(
        remove_char("cid", "-").alias("cid"),
        standardize_country("cntry", cleanse.COUNTRY).alias("cntry"),
    )
    return stamp_load(df, loaded_at)


def categories(bronze: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Cleansed category lookup: category, subcategory and maintenance trimmed."""
    df = bronze.select(
        "id",
        trim_spaces("cat").alias("cat"),
        trim_spaces("subcat").alias("subcat"),
        trim_spaces("maintenance").alias("maintenance"),
    )
    return stamp_load(df, loaded_at)


BUILDERS = {
    "crm_cust_info": lambda df, as_of, stamp: customers(df, stamp),
    "crm_prd_info": lambda df, as_of, stamp: products(df),
    "crm_sales_details": lambda df, as_of, stamp: sales(df, stamp),
    "erp_cust_az12": lambda df, as_of, stamp: demographics(df, as_of, stamp),
    "erp_loc_a101": lambda df, as_of, stamp: locations(df, stamp),
    "erp_px_cat_g1v2": lambda df, as_of, stamp: categories(df, stamp),
}


def table(name: str, bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime | Column) -> DataFrame:
    """One silver table from its bronze table."""
    return BUILDERS[name](bronze, as_of, loaded_at)


def build(bronze: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, sharing one load stamp."""
    return {name: table(name, bronze[name], as_of, loaded_at) for name in BUILDERS}
