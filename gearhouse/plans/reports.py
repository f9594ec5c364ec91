"""Customer and product KPI reports over the star schema.

Both aggregate the fact by surrogate key first and attach dimension
attributes afterwards: keys are unique in the dimensions, so this is the same
as grouping by key plus attributes, but the join then sees one row per key
instead of one per sales line.  Partial aggregation runs before the shuffle,
so a key that holds a large share of the lines (the reseller account, the
best-selling products, the NULL key of orphan lines) costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import months_between_calendar, round_half_away, space_concat, truncating_div
from gearhouse.functions import years_between_calendar
from gearhouse.operators.aggregates import with_distinct_counts
from gearhouse.operators.cleanse import assign_segments
from gearhouse.plans.gold import enrich


#: Distinct counts of the product report and the fact columns that they count.
DISTINCT = {"total_orders": "order_number", "total_customers": "customer_key"}


def age_band(age) -> F.Column:
    """Age bands; NULL ages fall through to the last band."""
    return assign_segments(
        [
            (age < 20, "under 20"),
            (age.between(20, 29), "20-29"),
            (age.between(30, 39), "30-39"),
            (age.between(40, 49), "40-49"),
        ],
        "above 50",
    )


def customer_segment(lifespan, total_sales) -> F.Column:
    """Value segment from months of activity and total sales."""
    return assign_segments(
        [
            ((lifespan >= 12) & (total_sales > 5000), "VIP"),
            ((lifespan >= 12) & (total_sales <= 5000), "Regular"),
        ],
        "New",
    )


def product_segment(total_sales) -> F.Column:
    """Performance segment from total sales (sales of 49001..50000 are low, as defined)."""
    return assign_segments(
        [
            (total_sales > 50000, "High-Performer"),
            (total_sales.between(10000, 49000), "Mid-Performer"),
        ],
        "Low-Performer",
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    """Sums over each customer's dated lines, from which its report row follows."""
    return (
        fact.filter(F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.count("order_number").alias("total_orders"),
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count("product_key").alias("total_products"),
            F.max("order_date").alias("last_order_date"),
            F.min("order_date").alias("first_order_date"),
        )
    )


def _merged(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Totals of two sets of lines together: sums add up, first and last dates compare."""
    how = {"last_order_date": F.max, "first_order_date": F.min}
    sums = [how.get(c, F.sum)(c).alias(c) for c in stored.columns if c != key]
    return stored.unionByName(new).groupBy(key).agg(*sums)


def add_customer_totals(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer totals after ``lines`` joined the fact that ``stored`` sums up."""
    return _merged(stored, customer_totals(lines), "customer_key")


def report_customers(fact: DataFrame, customers_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with dated sales; lines without a customer form one NULL-key row."""
    return customer_report(customer_totals(fact), customers_dim, as_of)


def customer_report(totals: DataFrame, customers_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """The customer report from :func:`customer_totals`."""
    as_of_col = F.lit(as_of)
    joined = enrich(totals, customers_dim, "customer_key", ["customer_number", "first_name", "last_name", "birthdate"])
    age = years_between_calendar(F.col("birthdate"), as_of_col).cast("int")
    lifespan = months_between_calendar(F.col("first_order_date"), F.col("last_order_date")).cast("int")
    staged = joined.select(
        "customer_key",
        "customer_number",
        space_concat("first_name", "last_name").alias("customer_name"),
        age.alias("age"),
        months_between_calendar(F.col("last_order_date"), as_of_col).cast("int").alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "last_order_date",
        lifespan.alias("lifespan"),
    )
    return staged.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_band(F.col("age")).alias("age_groups"),
        customer_segment(F.col("lifespan"), F.col("total_sales")).alias("customer_segments"),
        "recency",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "last_order_date",
        "lifespan",
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(truncating_div("total_sales", "total_orders"))
        .alias("avg_order_value"),
        F.when(F.col("lifespan") == 0, F.col("total_sales"))
        .otherwise(truncating_div("total_sales", "lifespan"))
        .alias("avg_monthly_spend"),
    )


def product_totals(fact: DataFrame) -> DataFrame:
    """Sums and distinct counts over each product's lines, from which its report row follows."""
    unit_price = F.when(F.col("quantity") != 0, F.col("sales_amount").cast("double") / F.col("quantity"))
    return with_distinct_counts(
        fact,
        ["product_key"],
        [
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum(unit_price).alias("unit_prices"),
            F.count(unit_price).alias("priced_lines"),
            F.count(F.lit(1)).alias("lines"),
            F.max("order_date").alias("last_order_date"),
            F.min("order_date").alias("first_order_date"),
        ],
        DISTINCT,
    )


def add_product_totals(stored: DataFrame, fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Product totals after ``lines`` joined ``fact``, which ``stored`` sums up.

    Orders and customers that a product had before do not count again.  They
    are looked up in the fact by a semi-join with the new lines, which Spark
    broadcasts while they are few, so that the fact is read but not shuffled.
    """
    new = product_totals(lines)
    for name, column in DISTINCT.items():
        pairs = lines.select("product_key", column).where(F.col(column).isNotNull()).distinct()
        known = pairs.select(F.col("product_key").alias("of_product"), F.col(column).alias("known"))
        before = fact.select("product_key", column).join(
            known, F.col("product_key").eqNullSafe(F.col("of_product")) & (F.col(column) == F.col("known")), "left_semi"
        )
        again = before.distinct().groupBy(F.col("product_key").alias("of_product")).agg(F.count("*").alias("again"))
        new = (
            new.join(again, F.col("product_key").eqNullSafe(F.col("of_product")), "left")
            .withColumn(name, F.col(name) - F.coalesce("again", F.lit(0)))
            .drop("of_product", "again")
        )
    return _merged(stored, new, "product_key")


def report_products(fact: DataFrame, products_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per product with sales, undated lines included; lines without a product form one NULL-key row."""
    return product_report(product_totals(fact), products_dim, as_of)


def product_report(totals: DataFrame, products_dim: DataFrame, as_of: dt.date) -> DataFrame:
    """The product report from :func:`product_totals`."""
    as_of_col = F.lit(as_of)
    joined = enrich(totals, products_dim, "product_key", ["product_name", "category", "subcategory", "cost"])
    lifespan = months_between_calendar(F.col("first_order_date"), F.col("last_order_date")).cast("int")
    staged = joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "total_orders",
        "total_sales",
        (F.col("total_sales") - F.col("cost").cast("bigint") * F.col("lines")).alias("total_profit"),
        "total_quantity",
        "total_customers",
        round_half_away(F.try_divide("unit_prices", "priced_lines"), 1).alias("avg_selling_price"),
        "last_order_date",
        lifespan.alias("product_lifespan"),
        months_between_calendar(F.col("last_order_date"), as_of_col).cast("int").alias("recency"),
    )
    return staged.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        product_segment(F.col("total_sales")).alias("product_segments"),
        "total_orders",
        "total_sales",
        "total_profit",
        "total_quantity",
        "total_customers",
        "avg_selling_price",
        "last_order_date",
        "product_lifespan",
        "recency",
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(truncating_div("total_sales", "total_orders"))
        .alias("avg_order_revenue"),
        F.when(F.col("product_lifespan") == 0, F.col("total_sales"))
        .otherwise(truncating_div("total_sales", "product_lifespan"))
        .alias("avg_monthly_revenue"),
    )
