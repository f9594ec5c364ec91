"""Exploratory queries, rankings and summaries over the star schema and reports.

Where a result groups sales by a product attribute, the fact is first
aggregated per product key (a small table: one row per product) and only
then joined to the product dimension, so the join never sees individual
sales lines.  Distinct counts cannot be pre-summed that way, so those
queries join first and let Spark's partial aggregation on (group, value)
shrink the data before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import truncating_div
from gearhouse.functions import months_between_calendar
from gearhouse.operators.aggregates import with_distinct_counts
from gearhouse.operators.ranking import ranked, top_k
from gearhouse.plans.gold import enrich


def _sum64(c: str) -> Column:
    return F.sum(c).cast("bigint")


# --- dimensions ---------------------------------------------------------------


def distinct_countries(customers_dim: DataFrame) -> DataFrame:
    """Distinct customer countries, NULL (no location) included."""
    return customers_dim.select("country").distinct()


def category_hierarchy(products_dim: DataFrame) -> DataFrame:
    """Distinct (category, subcategory) pairs of current products, ordered."""
    return (
        products_dim.select("category", "subcategory")
        .distinct()
        .orderBy(F.col("category").asc_nulls_first(), F.col("subcategory").asc_nulls_first())
    )


def birthdate_range(customers_dim: DataFrame) -> DataFrame:
    """Oldest (earliest) and youngest (latest) birth dates."""
    return customers_dim.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    )


def _count_by(dim: DataFrame, group: str, key: str, out: str) -> DataFrame:
    # Rows with a surrogate key; dimension rows read before numbering all get one, so they count as they are.
    counted = F.count(key) if key in dim.columns else F.count(F.lit(1))
    return dim.groupBy(group).agg(counted.alias(out)).orderBy(F.col(out).desc())


def customers_by_country(customers_dim: DataFrame) -> DataFrame:
    """Customers per country (rows of the dimension), NULL country as one group."""
    return _count_by(customers_dim, "country", "customer_key", "total_customers")


def customers_by_gender(customers_dim: DataFrame) -> DataFrame:
    """Customers per resolved gender."""
    return _count_by(customers_dim, "gender", "customer_key", "total_customers")


def products_by_category(products_dim: DataFrame) -> DataFrame:
    """Current products per category, NULL category as one group."""
    return _count_by(products_dim, "category", "product_key", "total_products")


def avg_cost_by_category(products_dim: DataFrame) -> DataFrame:
    """Average unit cost per category in whole units, truncated toward zero."""
    return (
        products_dim.groupBy("category")
        .agg(truncating_div(F.sum("cost"), F.count("cost")).alias("avg_cost"))
        .orderBy(F.col("avg_cost").desc())
    )


# --- sales by attribute -------------------------------------------------------


def _sales_per_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_key").agg(
        _sum64("sales_amount").alias("__sales"), _sum64("quantity").alias("__qty")
    )


def _by_product_attributes(fact: DataFrame, products_dim: DataFrame, attrs: list[str]) -> DataFrame:
    per_product = _sales_per_product(fact)
    return (
        enrich(per_product, products_dim, "product_key", attrs)
        .groupBy(*attrs)
        .agg(F.sum("__sales").alias("total_revenue"), F.sum("__qty").alias("total_quantity"))
    )


def revenue_by_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue per product category; unknown products and categories form the NULL group."""
    return (
        _by_product_attributes(fact, products_dim, ["category"])
        .select("category", "total_revenue")
        .orderBy(F.col("total_revenue").desc())
    )


def revenue_by_subcategory(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue and quantity per (category, subcategory)."""
    return _by_product_attributes(fact, products_dim, ["category", "subcategory"])


def revenue_by_product_line(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue and quantity per product line; unknown products form the NULL group."""
    return _by_product_attributes(fact, products_dim, ["line"])


def revenue_by_country(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Revenue, distinct orders and quantity per customer country."""
    return (
        enrich(fact, customers_dim, "customer_key", ["country"])
        .groupBy("country")
        .agg(
            _sum64("sales_amount").alias("total_revenue"),
            F.count_distinct("order_number").alias("total_orders"),
            _sum64("quantity").alias("total_quantity"),
        )
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Revenue, quantity, distinct orders and distinct customers per order month."""
    dated = fact.filter(F.col("order_date").isNotNull()).withColumn("order_month", F.trunc("order_date", "month"))
    return with_distinct_counts(
        dated,
        ["order_month"],
        [_sum64("sales_amount").alias("total_sales"), _sum64("quantity").alias("total_quantity")],
        {"total_orders": "order_number", "total_customers": "customer_key"},
    )


def order_date_range(sales: DataFrame) -> DataFrame:
    """First and last ``order_date`` of sales lines and the calendar months between them."""
    span = sales.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return span.select(
        "first_order_date",
        "last_order_date",
        months_between_calendar(F.col("first_order_date"), F.col("last_order_date"))
        .cast("int")
        .alias("order_range_months"),
    )


def orphan_sales_summary(fact: DataFrame) -> DataFrame:
    """Lines and revenue by whether the customer and the product were found."""
    return fact.groupBy(
        F.col("customer_key").isNull().alias("missing_customer"),
        F.col("product_key").isNull().alias("missing_product"),
    ).agg(F.count(F.lit(1)).alias("lines"), _sum64("sales_amount").alias("total_sales"))


def key_measures(fact: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Headline measures as (measure_name, measure_value) rows.

    The four fact measures come from one aggregation pass and are unpivoted;
    the two dimension counts are unioned on.
    """
    measures = [
        ("Total Sales", _sum64("sales_amount")),
        ("Total quantity", _sum64("quantity")),
        ("Average Price", truncating_div(F.sum("price"), F.count("price"))),
        ("Total Nr. Orders", F.count_distinct("order_number").cast("bigint")),
    ]
    fact_measures = fact.agg(*[expr.alias(f"__m{i}") for i, (_, expr) in enumerate(measures)])
    rows = fact_measures.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("measure_name"), F.col(f"__m{i}").alias("measure_value"))
                    for i, (name, _) in enumerate(measures)
                ]
            )
        )
    )
    products = products_dim.agg(F.count("product_name").alias("measure_value")).select(
        F.lit("Total Nr. Products").alias("measure_name"), "measure_value"
    )
    customers = customers_dim.agg(F.count("customer_key").alias("measure_value")).select(
        F.lit("Total Nr. Customers").alias("measure_name"), "measure_value"
    )
    return rows.unionByName(products).unionByName(customers)


# --- rankings -------------------------------------------------------------------


def _revenue_by_product_name(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_key").agg(_sum64("sales_amount").alias("__sales"))
    return (
        enrich(per_product, products_dim, "product_key", ["product_name"])
        .groupBy("product_name")
        .agg(F.sum("__sales").alias("total_revenue"))
    )


def top_products(fact: DataFrame, products_dim: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue (NULL revenue lowest, ties by name)."""
    return top_k(
        _revenue_by_product_name(fact, products_dim),
        [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
        n,
    )


def bottom_products(fact: DataFrame, products_dim: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue, ranked 1..n (NULL revenue lowest)."""
    return ranked(
        _revenue_by_product_name(fact, products_dim),
        [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        n,
        "rank_products",
    ).select("product_name", "total_revenue", F.col("rank_products").cast("int"))


def top_customers(fact: DataFrame, customers_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue; lines without a customer may rank as one group.

    Keys are unique in the dimension, so the top ``n`` keys are chosen first and
    only those ``n`` rows are joined to their names.
    """
    per_customer = fact.groupBy("customer_key").agg(_sum64("sales_amount").alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    best = top_k(per_customer, order, n)
    return enrich(best, customers_dim, "customer_key", ["first_name", "last_name"]).select(
        "customer_key", "first_name", "last_name", "total_revenue"
    )


# --- report summaries -----------------------------------------------------------


def _summarise(report: DataFrame, group: str, key: str, count_name: str) -> DataFrame:
    return report.groupBy(group).agg(
        F.count(key).alias(count_name), F.sum("total_sales").cast("bigint").alias("total_sales")
    )


def customer_segment_summary(report: DataFrame) -> DataFrame:
    """Customers and their sales per value segment."""
    return _summarise(report, "customer_segments", "customer_key", "total_customers")


def age_group_summary(report: DataFrame) -> DataFrame:
    """Customers and their sales per age band."""
    return _summarise(report, "age_groups", "customer_key", "total_customers")


def product_segment_summary(report: DataFrame) -> DataFrame:
    """Products and their sales per performance segment."""
    return _summarise(report, "product_segments", "product_key", "total_products")


# --- approximate ---------------------------------------------------------------

#: Log2 of the registers of a distinct-count sketch.  Small groups are counted from a short
#: exact list, which also keeps their sketches small in the shuffle.
SKETCH_SIZE = 12
#: Accuracy of the quantile sketches; the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _approx_customers() -> Column:
    sketch = F.hll_sketch_agg("customer_key", SKETCH_SIZE)
    return F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")


def approx_product_reach(fact: DataFrame) -> DataFrame:
    """Approximate distinct customers per product, from a mergeable sketch per group."""
    return fact.groupBy("product_key").agg(_approx_customers())


def approx_monthly_customers(fact: DataFrame) -> DataFrame:
    """Approximate distinct active customers per order month."""
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(_approx_customers())
    )


def approx_sales_quantiles(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    q = F.percentile_approx("sales_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        enrich(fact, products_dim, "product_key", ["category"])
        .groupBy("category")
        .agg(q.alias("__q"), F.count("sales_amount").alias("__n"))
        .filter(F.col("__n") > 0)
        .select(
            "category",
            F.col("__q")[0].cast("int").alias("median_sales"),
            F.col("__q")[1].cast("int").alias("p90_sales"),
        )
    )


# --- trends -----------------------------------------------------------------------


def yearly_category_trend(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue, quantity and distinct customers per order year and product category.

    Dated lines only; lines without a product, and products without a category,
    form the NULL category of their year.
    """
    lines = fact.filter(F.col("order_date").isNotNull())
    return (
        enrich(lines, products_dim, "product_key", ["category"])
        .groupBy(F.year("order_date").alias("order_year"), "category")
        .agg(
            _sum64("sales_amount").alias("total_revenue"),
            _sum64("quantity").alias("total_quantity"),
            F.count_distinct("customer_key").alias("total_customers"),
        )
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per order year: customers with a dated order, and how many of them order again the next year.

    ``retention_rate`` is retained over active, to four decimals.  The last year
    of the data has no following year yet, so its retained count is 0.
    A customer's years, one number per calendar year, are gathered once and
    looked up among themselves.
    """
    years = (
        fact.filter(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.collect_set(F.year("order_date")).alias("years"))
    )
    return (
        years.select("years", F.explode("years").alias("order_year"))
        .select("order_year", F.array_contains("years", F.col("order_year") + 1).alias("again"))
        .groupBy("order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.count_if("again").alias("retained_customers"))
        .select(
            "order_year",
            "active_customers",
            "retained_customers",
            F.round((F.col("retained_customers") / F.col("active_customers")).cast("decimal(18,6)"), 4)
            .cast("double")
            .alias("retention_rate"),
        )
    )


# --- analyses of the published layer ------------------------------------------------


def gold_analyses(fact: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> dict[str, DataFrame]:
    """The thirteen exploratory analyses over gold relations, by name."""
    return {
        "distinct_countries": distinct_countries(customers_dim),
        "category_hierarchy": category_hierarchy(products_dim),
        "order_date_range": order_date_range(fact),
        "birthdate_range": birthdate_range(customers_dim),
        "key_measures": key_measures(fact, products_dim, customers_dim),
        "customers_by_country": customers_by_country(customers_dim),
        "customers_by_gender": customers_by_gender(customers_dim),
        "products_by_category": products_by_category(products_dim),
        "avg_cost_by_category": avg_cost_by_category(products_dim),
        "revenue_by_category": revenue_by_category(fact, products_dim),
        "top_products": top_products(fact, products_dim),
        "bottom_products": bottom_products(fact, products_dim),
        "top_customers": top_customers(fact, customers_dim),
    }


#: For each analysis that lists numbers: the column that names a row and the column with its number.
LISTED = {
    "key_measures": ("measure_name", "measure_value"),
    "customers_by_country": ("country", "total_customers"),
    "customers_by_gender": ("gender", "total_customers"),
    "products_by_category": ("category", "total_products"),
    "avg_cost_by_category": ("category", "avg_cost"),
    "revenue_by_category": ("category", "total_revenue"),
    "top_products": ("product_name", "total_revenue"),
    "bottom_products": ("product_name", "total_revenue"),
    "top_customers": ("customer_key", "total_revenue"),
}
