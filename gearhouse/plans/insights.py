"""Analyses beyond the star schema's totals: margins at past costs, shared baskets, and gaps between the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.functions import join_key
from gearhouse.operators.cleanse import product_number
from gearhouse.sources.store import materialize


def historical_margin(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales, cost and margin per product and order year, at the unit cost in force on each order date.

    ``sales`` are silver sales lines, ``versions`` raw product versions, whose
    start still has its time of day.  Lines without a version that had started,
    an amount or a quantity only count in ``lines`` and ``lines_left_out``.

    Lines and versions are first reduced to one row per product and day, so the
    window that carries costs forward sees two rows per day at most, however
    often a product was sold.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    sold = sales.groupBy(join_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sls_sales"))).alias("sales"),
        F.sum(F.when(complete, F.col("sls_quantity"))).alias("quantity"),
    )
    started = versions.select(
        join_key(product_number(F.col("prd_key"))).alias("product_number"),
        F.col("prd_start_dt").cast("date").alias("day"),
        F.struct("prd_start_dt", "prd_id", F.coalesce("prd_cost", F.lit(0)).alias("cost")).alias("version"),
    ).where("product_number is not null and day is not null")
    costs = started.groupBy("product_number", "day").agg(F.max("version")["cost"].alias("cost"))

    # The frame includes all rows of the day, so a version counts from its first day on.
    so_far = Window.partitionBy("product_number").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = (
        sold.unionByName(costs, allowMissingColumns=True)
        .withColumn("cost", F.last("cost", ignorenulls=True).over(so_far))
        .where("lines is not null")
    )
    used = F.when(F.col("cost").isNotNull(), F.col("complete")).otherwise(0)
    return (
        priced.groupBy("product_number", F.year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.col("lines") - used).alias("lines_left_out"),
            F.sum(F.when(F.col("cost").isNotNull(), F.col("sales"))).alias("total_sales"),
            F.sum(F.col("quantity") * F.col("cost")).alias("total_cost"),
        )
        .withColumn("total_margin", F.col("total_sales") - F.col("total_cost"))
    )


def products_bought_together(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how much more often they do than by chance.

    A product counts once per order.  ``confidence_ab`` is the share of the
    orders with a that hold b too, ``lift`` the share of orders with both over
    that expected if products were bought independently.
    """
    baskets = materialize(
        fact.where("order_number is not null and product_key is not null").select("order_number", "product_key").distinct()
    )
    orders = baskets.select("order_number").distinct().count()
    sizes = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    sizes = materialize(sizes.join(products_dim.select("product_key", "product_name"), "product_key"))

    def side(name: str) -> DataFrame:
        return sizes.toDF(f"product_key_{name}", f"orders_{name}", f"product_name_{name}")

    first = baskets.withColumnRenamed("product_key", "product_key_a")
    second = baskets.withColumnRenamed("product_key", "product_key_b")
    together = (
        first.join(second, "order_number")
        .where("product_key_a < product_key_b")
        .groupBy("product_key_a", "product_key_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    both, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return together.join(side("a"), "product_key_a").join(side("b"), "product_key_b").select(
        "product_key_a",
        "product_key_b",
        "product_name_a",
        "product_name_b",
        "orders_together",
        (both / a).alias("confidence_ab"),
        (both / b).alias("confidence_ba"),
        (both * orders / (a * b)).alias("lift"),
    )


def _issues(**found: Column) -> Column:
    """One row for each condition that holds, by its name."""
    return F.explode(F.array_compact(F.array(*(F.when(held, F.lit(name)) for name, held in found.items())))).alias("issue")


def reconcile_sources(silver: dict[str, DataFrame]) -> DataFrame:
    """Keys on which CRM and ERP disagree or that one of them lacks, one row per issue and key.

    All tables of one kind of key meet in a single grouped aggregate, so
    repeated keys shrink before the shuffle and nothing is joined.
    """

    def rows(table: str, key: str, source: str, gender: str | None = None) -> DataFrame:
        says = F.col(gender) if gender else F.lit(None).cast("string")
        return silver[table].select(join_key(key).alias("record_key"), F.lit(source).alias("source"), says.alias("gender"))

    def has(source: str, gender: str | None = None) -> Column:
        held = F.col("source") == source
        return F.bool_or(held & F.col("gender").eqNullSafe(gender) if gender else held)

    people = (
        rows("crm_cust_info", "cst_key", "customer", "cst_gndr")
        .union(rows("erp_cust_az12", "cid", "demographics", "gen"))
        .union(rows("erp_loc_a101", "cid", "location"))
        .where("record_key is not null")
        .groupBy("record_key")
        .agg(
            has("customer").alias("customer"),
            has("demographics").alias("demographics"),
            has("location").alias("location"),
            (
                has("customer", "Male") & has("demographics", "Female") | has("customer", "Female") & has("demographics", "Male")
            ).alias("conflict"),
        )
    )
    customer, demographics, location = F.col("customer"), F.col("demographics"), F.col("location")
    of_people = people.select(
        _issues(
            no_demographics=customer & ~demographics,
            no_location=customer & ~location,
            unknown_demographics=demographics & ~customer,
            unknown_location=location & ~customer,
            gender_conflict=F.col("conflict"),
        ),
        "record_key",
    )
    categories = (
        rows("crm_prd_info", "cat_id", "product")
        .union(rows("erp_px_cat_g1v2", "id", "category"))
        .where("record_key is not null")
        .groupBy("record_key")
        .agg(has("product").alias("product"), has("category").alias("category"))
    )
    of_categories = categories.select(_issues(unknown_category=F.col("product") & ~F.col("category")), "record_key")
    return of_people.union(of_categories)
