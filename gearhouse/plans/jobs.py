"""Runnable jobs: one function per warehouse query, taking ``(spark, source_dir)``.

``source_dir`` holds the six raw extracts as ``<table>.parquet``.  Each job
reads them as the bronze layer, derives silver, gold and the reports as far as
its query needs, and returns the result as a lazy DataFrame (jobs that build
dense surrogate keys materialise the numbered dimensions first).

``as_of`` is the reporting date that replaces "today" in every rule that
needs one (birth-date bounds, ages, recency).  The clock is never read for
it: the default is a fixed date so reruns give the same rows.  ``loaded_at``
is the load stamp of silver rows and defaults to the wall clock.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.plans import arrivals, checks, explore, forecasts, gold, insights, quarantine, reports, silver, warehouse
from gearhouse.sources.feeds import read_extracts, read_table
from gearhouse.sources.schemas import FEEDS
from gearhouse.sources.store import Warehouse, load_time, materialize, scratch_root

#: Default reporting date of the jobs.
REPORT_DATE = dt.date(2025, 1, 1)


class _Lazy(dict):
    """A mapping that builds each table on first access, so a job only reads what it uses."""

    def __init__(self, build) -> None:
        super().__init__()
        self._build = build

    def __missing__(self, key: str) -> DataFrame:
        value = self[key] = self._build(key)
        return value


class WarehouseRun:
    """Lazily derived layers of one run over raw extracts."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: dt.date = REPORT_DATE,
        loaded_at: dt.datetime | None = None,
    ) -> None:
        self.spark = spark
        self.as_of = as_of
        self.loaded_at = loaded_at or load_time()
        self.bronze = _Lazy(lambda t: read_table(spark, source_dir, t))
        self.silver = _Lazy(lambda t: silver.table(t, self.bronze[t], self.as_of, self.loaded_at))

    @cached_property
    def star(self) -> gold.Star:
        return gold.build(self.silver)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.star.dim_customers

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.star.dim_products

    @cached_property
    def fact(self) -> DataFrame:
        return self.star.fact_sales

    @cached_property
    def stored_fact(self) -> DataFrame:
        """The fact, computed once, for jobs that read it several times."""
        return materialize(self.fact)

    def stored_lines(self, *columns: str) -> DataFrame:
        """Some columns of the fact, computed once.

        Lines are joined to their customers in tasks of their own, which need
        not hold the groups of a later count as well.
        """
        return materialize(self.fact.select(*columns))

    def fact_with(self, *attributes: str) -> DataFrame:
        """The fact with dimension attributes on each line."""
        return gold.fact_sales(self.silver["crm_sales_details"], self.dim_customers, self.dim_products, attributes)

    @cached_property
    def report_customers(self) -> DataFrame:
        return reports.report_customers(self.fact, self.dim_customers, self.as_of)

    @cached_property
    def report_products(self) -> DataFrame:
        return reports.report_products(self.fact, self.dim_products, self.as_of)

    def relations(self) -> dict[tuple[str, str], DataFrame]:
        """The seventeen warehouse relations of this run, keyed by (layer, name)."""
        rel = {("bronze", t): self.bronze[t] for t in FEEDS}
        rel.update({("silver", t): self.silver[t] for t in FEEDS})
        rel.update(
            {
                ("gold", "dim_customers"): self.dim_customers,
                ("gold", "dim_products"): self.dim_products,
                ("gold", "fact_sales"): self.stored_fact,
                ("gold", "report_customers"): reports.report_customers(self.stored_fact, self.dim_customers, self.as_of),
                ("gold", "report_products"): reports.report_products(self.stored_fact, self.dim_products, self.as_of),
            }
        )
        return rel


def _numbered_customers(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """The customer dimension with its surrogate keys (and nothing else of the star built)."""
    r = WarehouseRun(spark, source_dir, as_of)
    s = r.silver
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def _numbered_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with its surrogate keys (and nothing else of the star built)."""
    r = WarehouseRun(spark, source_dir)
    s = r.silver
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def _customer_rows(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """Customer dimension rows without numbering, for queries that read attributes only."""
    s = WarehouseRun(spark, source_dir, as_of).silver
    return gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def _product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension rows without numbering, for queries that read attributes only."""
    s = WarehouseRun(spark, source_dir).silver
    return gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])


# --- silver -------------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleansed CRM customers: newest record per id, names trimmed, codes decoded."""
    return WarehouseRun(spark, source_dir, loaded_at=loaded_at).silver["crm_cust_info"]


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM product versions with rebuilt validity intervals."""
    return WarehouseRun(spark, source_dir).silver["crm_prd_info"]


def silver_sales(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleansed sales lines: dates parsed, amounts and prices repaired."""
    return WarehouseRun(spark, source_dir, loaded_at=loaded_at).silver["crm_sales_details"]


def silver_demographics(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Cleansed ERP demographics: prefix stripped, impossible birth dates blanked, gender decoded."""
    return WarehouseRun(spark, source_dir, as_of, loaded_at).silver["erp_cust_az12"]


def silver_locations(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleansed ERP locations: dashes removed, countries standardised."""
    return WarehouseRun(spark, source_dir, loaded_at=loaded_at).silver["erp_loc_a101"]


def silver_categories(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleansed category lookup with trimmed text."""
    return WarehouseRun(spark, source_dir, loaded_at=loaded_at).silver["erp_px_cat_g1v2"]


# --- gold ---------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    return _numbered_customers(spark, source_dir, as_of)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with a dense surrogate key."""
    return _numbered_products(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Sales fact with surrogate keys; orphan lines kept with NULL keys."""
    return WarehouseRun(spark, source_dir, as_of).fact


def report_customers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customer KPI report."""
    return WarehouseRun(spark, source_dir, as_of).report_customers


def report_products(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Product KPI report."""
    r = WarehouseRun(spark, source_dir, as_of)
    lines = r.stored_lines("product_key", "order_number", "customer_key", "order_date", "sales_amount", "quantity")
    return reports.report_products(lines, r.dim_products, as_of)


# --- exploration ----------------------------------------------------------------


def distinct_countries(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Distinct customer countries."""
    return explore.distinct_countries(_customer_rows(spark, source_dir, as_of))


def category_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category and subcategory pairs of current products."""
    return explore.category_hierarchy(_product_rows(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and the months between them."""
    sales = WarehouseRun(spark, source_dir).silver["crm_sales_details"]
    return explore.order_date_range(sales.select(F.col("sls_order_dt").alias("order_date")))


def birthdate_range(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Oldest and youngest customer birth dates."""
    return explore.birthdate_range(_customer_rows(spark, source_dir, as_of))


def key_measures(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Headline business measures as name and value rows."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.key_measures(r.fact, r.dim_products, r.dim_customers)


def customers_by_country(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers per country."""
    return explore.customers_by_country(_customer_rows(spark, source_dir, as_of))


def customers_by_gender(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers per resolved gender."""
    return explore.customers_by_gender(_customer_rows(spark, source_dir, as_of))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category."""
    return explore.products_by_category(_product_rows(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average unit cost of current products per category."""
    return explore.avg_cost_by_category(_product_rows(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue per product category."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.revenue_by_category(r.fact, r.dim_products)


def revenue_by_subcategory(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue and quantity per category and subcategory."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.revenue_by_subcategory(r.fact, r.dim_products)


def revenue_by_product_line(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue and quantity per product line."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.revenue_by_product_line(r.fact, r.dim_products)


def revenue_by_country(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue, orders and quantity per customer country."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.revenue_by_country(r.fact_with("country"), r.dim_customers)


def monthly_sales_trend(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue, quantity, orders and active customers per order month."""
    return explore.monthly_sales_trend(WarehouseRun(spark, source_dir, as_of).fact)


def orphan_sales_summary(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Lines and revenue by whether customer and product were found."""
    return explore.orphan_sales_summary(WarehouseRun(spark, source_dir, as_of).fact)


def top_products(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, n: int = 5) -> DataFrame:
    """The best-selling product names."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.top_products(r.fact, r.dim_products, n)


def bottom_products(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, n: int = 5) -> DataFrame:
    """The worst-selling product names, ranked."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.bottom_products(r.fact, r.dim_products, n)


def top_customers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, n: int = 10) -> DataFrame:
    """The customers with the highest revenue."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.top_customers(r.fact, r.dim_customers, n)


def customer_segment_summary(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers and sales per value segment."""
    return explore.customer_segment_summary(WarehouseRun(spark, source_dir, as_of).report_customers)


def age_group_summary(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers and sales per age band."""
    return explore.age_group_summary(WarehouseRun(spark, source_dir, as_of).report_customers)


def product_segment_summary(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Products and sales per performance segment."""
    return explore.product_segment_summary(WarehouseRun(spark, source_dir, as_of).report_products)


def approx_product_reach(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Approximate distinct customers per product."""
    return explore.approx_product_reach(WarehouseRun(spark, source_dir, as_of).fact)


def approx_monthly_customers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Approximate distinct active customers per order month."""
    return explore.approx_monthly_customers(WarehouseRun(spark, source_dir, as_of).fact)


def approx_sales_quantiles(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.approx_sales_quantiles(r.fact_with("category"), r.dim_products)


# --- checks -------------------------------------------------------------------


def check_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer ids that are NULL or repeated."""
    return checks.check_customer_id(WarehouseRun(spark, source_dir).silver["crm_cust_info"])


def check_customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer numbers with leading or trailing spaces."""
    return checks.check_customer_key_spaces(WarehouseRun(spark, source_dir).silver["crm_cust_info"])


def profile_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct silver marital status values."""
    return checks.profile_marital_status(WarehouseRun(spark, source_dir).silver["crm_cust_info"])


def check_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product version ids that are NULL or repeated."""
    return checks.check_product_id(WarehouseRun(spark, source_dir).silver["crm_prd_info"])


def check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product names with leading or trailing spaces."""
    return checks.check_product_name_spaces(WarehouseRun(spark, source_dir).silver["crm_prd_info"])


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product costs that are negative or missing."""
    return checks.check_product_cost(WarehouseRun(spark, source_dir).silver["crm_prd_info"])


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct silver product line values."""
    return checks.profile_product_line(WarehouseRun(spark, source_dir).silver["crm_prd_info"])


def check_product_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions that end before they start."""
    return checks.check_product_dates(WarehouseRun(spark, source_dir).silver["crm_prd_info"])


def check_raw_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw due-date numbers that cannot be valid dates in range."""
    return checks.check_raw_due_dates(WarehouseRun(spark, source_dir).bronze["crm_sales_details"])


def check_sales_dates(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Silver sales lines ordered after their ship or due date."""
    return checks.check_sales_dates(WarehouseRun(spark, source_dir, loaded_at=loaded_at).silver["crm_sales_details"])


def check_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct missing, non-positive or inconsistent amount combinations."""
    return checks.check_sales_amounts(WarehouseRun(spark, source_dir).silver["crm_sales_details"])


def check_birthdates(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Distinct silver birth dates outside the plausible range."""
    return checks.check_birthdates(WarehouseRun(spark, source_dir, as_of).silver["erp_cust_az12"], as_of)


def profile_gender(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Distinct silver ERP gender values."""
    return checks.profile_gender(WarehouseRun(spark, source_dir, as_of).silver["erp_cust_az12"])


def profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct silver country values."""
    return checks.profile_country(WarehouseRun(spark, source_dir).silver["erp_loc_a101"])


def check_category_spaces(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Silver category rows with untrimmed text."""
    return checks.check_category_spaces(WarehouseRun(spark, source_dir, loaded_at=loaded_at).silver["erp_px_cat_g1v2"])


def profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct silver maintenance flags."""
    return checks.profile_maintenance(WarehouseRun(spark, source_dir).silver["erp_px_cat_g1v2"])


def check_customer_surrogate(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Repeated customer surrogate keys."""
    return checks.check_customer_surrogate(_numbered_customers(spark, source_dir, as_of))


def check_product_surrogate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated product surrogate keys."""
    return checks.check_product_surrogate(_numbered_products(spark, source_dir))


def check_orphan_sales(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Fact lines without a customer or a product."""
    r = WarehouseRun(spark, source_dir, as_of)
    return checks.check_orphan_sales(r.stored_fact, r.dim_customers, r.dim_products)


def check_customer_id_repeats(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customer ids held by several dimension rows."""
    return checks.check_customer_id_repeats(_customer_rows(spark, source_dir, as_of))


def check_product_number_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers held by several current product rows."""
    return checks.check_product_number_repeats(_product_rows(spark, source_dir))


def quality_audit(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None
) -> DataFrame:
    """Row counts of every check with pass flags, stored as the audit table under ``root``."""
    r = WarehouseRun(spark, source_dir, as_of)
    wh = Warehouse(root or scratch_root(spark))
    found = checks.silver_checks(r.bronze, r.silver, as_of) | checks.gold_checks(r.dim_customers, r.dim_products, r.stored_fact)
    wh.write(checks.audit(found), "audit", warehouse.AUDIT_TABLE)
    return wh.read(spark, "audit", warehouse.AUDIT_TABLE)


def bronze_quality_audit(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Row counts of the row-level checks on the raw tables."""
    r = WarehouseRun(spark, source_dir, as_of)
    return checks.audit(checks.bronze_checks(r.bronze, as_of), profiles=())


# --- layer loads and relation reports -------------------------------------------


def load_silver(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None
) -> DataFrame:
    """Rebuild the six silver tables from the extracts as bronze; returns stored row counts.

    Tables are written under ``root`` (default: a fresh folder under the
    session's checkpoint folder).
    """
    wh = Warehouse(root or scratch_root(spark))
    return warehouse.load_silver(spark, read_extracts(spark, source_dir), wh, as_of)


def publish_gold(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None,
    namespace: str = "gold", flat: bool = False,
) -> DataFrame:
    """Load silver, then store and register the star schema and reports; returns stored row counts.

    With ``flat``, the flat sales table is among them.
    """
    wh = Warehouse(root or scratch_root(spark))
    warehouse.load_silver(spark, read_extracts(spark, source_dir), wh, as_of)
    return warehouse.publish_gold(spark, warehouse.read_layer(spark, wh, "silver"), wh, as_of, namespace, flat)


def flat_sales(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None,
    namespace: str = "gold",
) -> DataFrame:
    """Publish gold with the flat sales table: each line with its customer's and product's attributes."""
    wh = Warehouse(root or scratch_root(spark))
    publish_gold(spark, source_dir, as_of, wh.root, namespace, flat=True)
    return wh.read(spark, "gold", "flat_sales")


def sales_cube(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None,
    namespace: str = "gold",
) -> DataFrame:
    """Publish gold with sales totals at every level of time, product group and country."""
    wh = Warehouse(root or scratch_root(spark))
    publish_gold(spark, source_dir, as_of, wh.root, namespace)
    return warehouse.publish_sales_cube(spark, wh, namespace)


def quarantine_sales(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None
) -> DataFrame:
    """Set aside the sales lines that fail a quality check, with the reasons."""
    r = WarehouseRun(spark, source_dir, as_of)
    wh = Warehouse(root or scratch_root(spark))
    customers, products = _customer_rows(spark, source_dir, as_of), _product_rows(spark, source_dir)
    return quarantine.quarantine_sales(spark, wh, r.bronze["crm_sales_details"], customers, products, r.loaded_at)


def explore_gold(
    spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE, root: str | None = None,
    namespace: str = "gold",
) -> DataFrame:
    """Publish gold, then run and store the exploratory analyses on the published relations alone."""
    wh = Warehouse(root or scratch_root(spark))
    publish_gold(spark, source_dir, as_of, wh.root, namespace)
    return warehouse.explore_gold(spark, wh)


def table_inventory(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Row counts of the seventeen bronze, silver and gold relations."""
    return warehouse.table_inventory(WarehouseRun(spark, source_dir, as_of).relations())


def column_profile(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every column of every warehouse relation with position, type and NULL count."""
    return warehouse.column_profile(WarehouseRun(spark, source_dir, as_of).relations())


def reconcile_layers(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Row counts and sales totals reconciled between the layers and reports."""
    r = WarehouseRun(spark, source_dir, as_of)
    customers = reports.report_customers(r.stored_fact, r.dim_customers, as_of)
    products = reports.report_products(r.stored_fact, r.dim_products, as_of)
    return warehouse.reconcile_layers(r.bronze, r.silver, r.stored_fact, customers, products)


# --- trends ---------------------------------------------------------------------


def yearly_category_trend(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Revenue, quantity and distinct customers per order year and category."""
    r = WarehouseRun(spark, source_dir, as_of)
    return explore.yearly_category_trend(r.fact_with("category"), r.dim_products)


def customer_retention(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Customers active per order year and how many order again the next year."""
    return explore.customer_retention(WarehouseRun(spark, source_dir, as_of).fact)


# --- margins, baskets, source gaps ------------------------------------------------


def historical_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin per product and order year, at the unit cost in force when each line was ordered."""
    r = WarehouseRun(spark, source_dir)
    return insights.historical_margin(r.silver["crm_sales_details"], r.bronze["crm_prd_info"])


def products_bought_together(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    r = WarehouseRun(spark, source_dir, as_of)
    return insights.products_bought_together(r.stored_lines("order_number", "product_key"), r.dim_products)


def reconcile_sources(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Records on which CRM and ERP disagree or that one of them lacks, for data stewards."""
    return insights.reconcile_sources(WarehouseRun(spark, source_dir, as_of).silver)


# --- forecasts ------------------------------------------------------------------


def forecast_category_sales(
    spark: SparkSession, source_dir: str, first_month: dt.date = dt.date(2024, 1, 1), as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Monthly revenue per product category, forecast for the six months from ``first_month`` on."""
    r = WarehouseRun(spark, source_dir, as_of)
    return forecasts.category_sales(r.fact_with("category"), r.dim_products, first_month)


def predict_repeat_orders(
    spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 1, 1), as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Each customer's chance of a further order in the six months from ``cutoff`` on."""
    return forecasts.repeat_orders(WarehouseRun(spark, source_dir, as_of).fact, cutoff)


# --- arrivals -------------------------------------------------------------------


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, the sales lines that arrive after a line with a later order date."""
    return arrivals.late_arrivals(spark.read.parquet(f"{source_dir}/crm_sales_arrivals.parquet"))


def check_resent_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines that were sent more than once and the sales that this overstates."""
    return arrivals.check_resent_sales(spark.read.parquet(f"{source_dir}/crm_sales_arrivals.parquet"))
