"""Layer loads of the warehouse and reports about its stored relations.

``refresh`` runs the whole chain in dependency order:

1. ``load_bronze``   - parse all six CSV feeds in full and replace the bronze tables;
2. ``load_silver``   - rebuild the six silver tables from bronze with one load stamp;
3. ``publish_gold``  - store both dimensions, then the fact over the stored
   dimensions, then both reports, and register the five relations by name;
4. ``store_audit``   - put the audits that the silver and gold loads leave into one table.

Each step makes its tables visible together when it ends, and ``refresh`` those
of all steps; a run that stops part-way leaves everything as it was and can
start again, and two complete runs leave the same relations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.operators.joins import frequent_keys, left_join
from gearhouse.plans import checks, cube, explore, gold, merge, reports, silver
from gearhouse.sources.feeds import read_feeds
from gearhouse.sources.schemas import FEEDS, GOLD_RELATIONS, bronze_schema, gold_schema
from gearhouse.sources.store import Warehouse, load_time

SILVER_NAMES = FEEDS
AUDIT_TABLE = "quality_audit"


def _row_count(df: DataFrame, label_cols: Mapping[str, str]) -> DataFrame:
    labels = [F.lit(v).alias(k) for k, v in label_cols.items()]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(*labels, "row_count")


def _run_together(writes: list[Callable[[], None]]) -> None:
    """Submit independent writes at the same time so small tables share the cluster.

    Every write is waited for; the first failure is raised after all have ended.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored_counts(spark: SparkSession, wh: Warehouse, layer: str, tables: tuple[str, ...], name_col: str) -> DataFrame:
    """Row counts of stored tables, one row per table."""
    return _union([_row_count(wh.read(spark, layer, t), {name_col: t}) for t in tables])


# --- bronze -------------------------------------------------------------------


def load_bronze(spark: SparkSession, feed_paths: Mapping[str, str], wh: Warehouse) -> DataFrame:
    """Replace the six bronze tables with typed copies of the CSV feeds.

    A malformed line fails the load (``FAILFAST``), which then changes no bronze
    table.  Returns ``table_name, row_count`` of the stored tables.
    """
    feeds = read_feeds(spark, feed_paths)
    with wh.change(spark):
        _run_together([lambda t=t: wh.write(feeds[t], "bronze", t) for t in FEEDS])
    return stored_counts(spark, wh, "bronze", FEEDS, "table_name")


# --- silver -------------------------------------------------------------------


def read_layer(spark: SparkSession, wh: Warehouse, layer: str, tables: tuple[str, ...] = FEEDS) -> dict[str, DataFrame]:
    return {t: wh.read(spark, layer, t) for t in tables}


def load_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    wh: Warehouse,
    as_of: dt.date,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild all six silver tables from bronze, stamped with one load time, and audit them.

    Returns ``table_name, row_count`` of the stored silver tables.
    """
    stamp = loaded_at or load_time()
    tables = silver.build(dict(bronze), as_of, stamp)
    with wh.change(spark):
        _run_together(
            [lambda: merge.store_customers(spark, wh, bronze[merge.CUSTOMERS], stamp)]
            + [lambda n=n: wh.write(tables[n], "silver", n) for n in SILVER_NAMES if n != merge.CUSTOMERS]
        )
        # The feeds are complete again: earlier extracts are in them or can be added anew.
        wh.extracts(spark).clear()
        wh.write(checks.audit(checks.silver_checks(bronze, read_layer(spark, wh, "silver"), as_of)), "audit", "silver")
    return stored_counts(spark, wh, "silver", SILVER_NAMES, "table_name")


# --- gold ---------------------------------------------------------------------


def publish_gold(
    spark: SparkSession,
    silver_tables: Mapping[str, DataFrame],
    wh: Warehouse,
    as_of: dt.date,
    namespace: str = "gold",
    flat: bool = False,
) -> DataFrame:
    """Store the star schema and both reports from one run and register them by name.

    The dimensions are numbered and stored first; the fact is built over the
    stored dimensions, so its keys are exactly theirs; the reports and the
    audit read the stored fact and dimensions.  With ``flat``, the flat sales
    table is published as well, and the fact is taken from its columns: sales
    lines then move to their customers once for both.  Returns ``relation_name, row_count``.
    """
    s = dict(silver_tables)
    with wh.change(spark):
        _run_together(
            [
                lambda: wh.write(
                    gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]), "gold", "dim_customers"
                ),
                lambda: wh.write(gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), "gold", "dim_products"),
            ]
        )
        customers_dim = wh.read(spark, "gold", "dim_customers")
        products_dim = wh.read(spark, "gold", "dim_products")
        if flat:
            lines = publish_flat_sales(spark, wh, namespace, s["crm_sales_details"]).select(*gold_schema("fact_sales").names)
        else:
            lines = gold.fact_sales(s["crm_sales_details"], customers_dim, products_dim)
        wh.write(lines, "gold", "fact_sales")
        fact = wh.read(spark, "gold", "fact_sales")
        _run_together(
            [
                lambda: wh.write(reports.customer_totals(fact), "gold", "customer_totals"),
                lambda: wh.write(reports.product_totals(fact), "gold", "product_totals"),
                lambda: wh.write(checks.audit(checks.gold_checks(customers_dim, products_dim, fact)), "audit", "gold"),
            ]
        )
        store_reports(spark, wh, as_of)
        wh.register(spark, namespace, "gold", GOLD_RELATIONS)
    return stored_counts(spark, wh, "gold", GOLD_RELATIONS, "relation_name")


def store_reports(spark: SparkSession, wh: Warehouse, as_of: dt.date) -> None:
    """Write both KPI reports from the stored totals and dimensions."""

    def read(table: str) -> DataFrame:
        return wh.read(spark, "gold", table)

    customers = reports.customer_report(read("customer_totals"), read("dim_customers"), as_of)
    products = reports.product_report(read("product_totals"), read("dim_products"), as_of)
    with wh.change(spark):
        _run_together(
            [lambda: wh.write(customers, "gold", "report_customers"), lambda: wh.write(products, "gold", "report_products")]
        )


def store_audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One table with one row per check, from the audits of the last silver and gold loads."""
    wh.write(wh.read(spark, "audit", "silver").unionByName(wh.read(spark, "audit", "gold")), "audit", AUDIT_TABLE)
    return wh.read(spark, "audit", AUDIT_TABLE)


def publish_flat_sales(
    spark: SparkSession, wh: Warehouse, namespace: str = "gold", sales: DataFrame | None = None
) -> DataFrame:
    """Store every sales line with its customer's and product's attributes as ``flat_sales``, and register it.

    The lines are those of the stored fact, or of ``sales``: silver lines, whose
    customer attributes come through the join that finds their customer's key.
    """
    customers, products = wh.read(spark, "gold", "dim_customers"), wh.read(spark, "gold", "dim_products")
    of_customer = [a for a in gold.FLAT_ATTRIBUTES if a in customers.columns]
    of_product = [a for a in gold.FLAT_ATTRIBUTES if a in products.columns]
    # Frequent products are looked for before lines are joined to their customers.
    if sales is None:
        fact = wh.read(spark, "gold", "fact_sales")
        often = frequent_keys(fact, "product_key")
        lines = left_join(fact, customers.select("customer_key", *of_customer), "customer_key")
    else:
        often = frequent_keys(gold.with_product_keys(sales, products), "product_key")
        lines = gold.fact_sales(sales, customers, products, of_customer)
    flat = left_join(lines, products.select("product_key", *of_product), "product_key", often)
    wh.write(flat.select(*gold_schema("fact_sales").names, *gold.FLAT_ATTRIBUTES), "gold", "flat_sales")
    wh.register(spark, namespace, "gold", ("flat_sales",))
    return wh.read(spark, "gold", "flat_sales")


def publish_sales_cube(spark: SparkSession, wh: Warehouse, namespace: str = "gold") -> DataFrame:
    """Store the sales totals of all levels as ``sales_cube``, and register it."""
    lines = wh.read(spark, "gold", "fact_sales")
    lines = left_join(lines, wh.read(spark, "gold", "dim_customers").select("customer_key", "country"), "customer_key")
    lines = gold.enrich(lines, wh.read(spark, "gold", "dim_products"), "product_key", ["category", "subcategory"])
    wh.write(cube.sales_cube(lines), "gold", "sales_cube")
    wh.register(spark, namespace, "gold", ("sales_cube",))
    return wh.read(spark, "gold", "sales_cube")


def explore_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Run the exploratory analyses on the published gold relations and store each under its name.

    Returns ``analysis, item, value`` of those that list numbers.  Earlier
    results are replaced; bronze and silver are not read.
    """
    names = ("fact_sales", "dim_products", "dim_customers")
    found = explore.gold_analyses(*(wh.read(spark, "gold", n) for n in names))
    with wh.change(spark):
        _run_together([lambda n=n: wh.write(found[n], "explore", n) for n in found])
    return _union(
        [
            wh.read(spark, "explore", name).select(
                F.lit(name).alias("analysis"), F.col(item).cast("string").alias("item"), F.col(value).cast("bigint").alias("value")
            )
            for name, (item, value) in explore.LISTED.items()
        ]
    )


# --- end to end -----------------------------------------------------------------


def refresh(
    spark: SparkSession,
    feed_paths: Mapping[str, str],
    wh: Warehouse,
    as_of: dt.date,
    namespace: str = "gold",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """CSV feeds to bronze, silver, gold and reports, then the quality audit.

    ``as_of`` is always passed in; the clock only provides the load stamp.
    Returns ``layer, relation_name, row_count`` for the seventeen relations.
    """
    with wh.change(spark, load=True):
        load_bronze(spark, feed_paths, wh)
        load_silver(spark, read_layer(spark, wh, "bronze"), wh, as_of, loaded_at)
        publish_gold(spark, read_layer(spark, wh, "silver"), wh, as_of, namespace)
        store_audit(spark, wh)
    return stored_relation_counts(spark, wh)


def undo_load(spark: SparkSession, wh: Warehouse, namespace: str = "gold") -> None:
    """Put all relations of all layers back to what they were before the latest load, at once."""
    wh.undo(spark)
    wh.register(spark, namespace, "gold", GOLD_RELATIONS)


def stored_relations(spark: SparkSession, wh: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """The seventeen stored relations keyed by (layer, name)."""
    rel = {("bronze", t): wh.read(spark, "bronze", t) for t in FEEDS}
    rel.update({("silver", t): wh.read(spark, "silver", t) for t in FEEDS})
    rel.update({("gold", t): wh.read(spark, "gold", t) for t in GOLD_RELATIONS})
    return rel


def stored_relation_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return table_inventory(stored_relations(spark, wh)).withColumnRenamed("table_name", "relation_name")


# --- reports about relations -----------------------------------------------------


def table_inventory(relations: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """``layer, table_name, row_count`` for each relation (repeated rows counted)."""
    return _union([_row_count(df, {"layer": layer, "table_name": name}) for (layer, name), df in relations.items()])


def column_profile(relations: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per column of each relation: position, Spark SQL type and NULL count.

    Each relation is scanned once: all NULL counts come from one aggregation,
    which is then turned into rows.
    """
    frames = []
    for (layer, name), df in relations.items():
        fields = df.schema.fields
        counts = df.agg(
            *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__n{i}") for i, f in enumerate(fields)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("ordinal_position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"__n{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(
            counts.select(F.inline(rows)).select(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("ordinal_position").cast("int"),
                "data_type",
                F.col("null_count").cast("bigint"),
            )
        )
    return _union(frames)


def reconcile_layers(
    bronze: Mapping[str, DataFrame],
    silver_tables: Mapping[str, DataFrame],
    fact: DataFrame,
    report_customers_df: DataFrame,
    report_products_df: DataFrame,
) -> DataFrame:
    """Expected against actual row counts and sales totals between the layers.

    All figures of one relation come from one aggregate, tagged with their
    check and side; the tagged rows are unioned and folded into one row per check, so no join
    between the figures is needed.  ``passed`` treats two NULLs as equal.
    """
    def figures(df: DataFrame, *wanted: tuple[str, str, Column]) -> DataFrame:
        values = df.agg(*[value.cast("bigint").alias(f"v{i}") for i, (_, _, value) in enumerate(wanted)])
        tagged = [
            F.struct(F.lit(check).alias("check_name"), F.lit(side).alias("side"), F.col(f"v{i}").alias("value"))
            for i, (check, side, _) in enumerate(wanted)
        ]
        return values.select(F.inline(F.array(*tagged)))

    rows = F.count(F.lit(1))
    sales, dated = F.sum("sales_amount"), F.sum(F.when(F.col("order_date").isNotNull(), F.col("sales_amount")))
    parts = [
        figures(bronze["crm_cust_info"], ("customers_rows", "expected", F.count_distinct("cst_id"))),
        figures(silver_tables["crm_cust_info"], ("customers_rows", "actual", rows)),
        figures(bronze["crm_sales_details"], ("sales_rows", "expected", rows)),
        figures(silver_tables["crm_sales_details"], ("sales_rows", "actual", rows), ("fact_rows", "expected", rows)),
        figures(
            fact,
            ("fact_rows", "actual", rows),
            ("product_report_sales", "expected", sales),
            ("customer_report_sales", "expected", dated),
        ),
        figures(report_products_df, ("product_report_sales", "actual", F.sum("total_sales"))),
        figures(report_customers_df, ("customer_report_sales", "actual", F.sum("total_sales"))),
    ]
    for check, table in (
        ("products_rows", "crm_prd_info"),
        ("demographics_rows", "erp_cust_az12"),
        ("locations_rows", "erp_loc_a101"),
        ("categories_rows", "erp_px_cat_g1v2"),
    ):
        parts.append(figures(bronze[table], (check, "expected", rows)))
        parts.append(figures(silver_tables[table], (check, "actual", rows)))
    folded = _union(parts).groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"),
    )
    return folded.select("check_name", "expected", "actual", F.col("expected").eqNullSafe(F.col("actual")).alias("passed"))
