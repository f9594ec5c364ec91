"""Reports on the order in which sales lines reach the extract: late lines and lines sent twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gearhouse.functions import parse_yyyymmdd
from gearhouse.operators.cleanse import repaired_sales

#: Consecutive arrival numbers that one task looks at together.
BLOCK = 65_536


def _amount() -> Column:
    return repaired_sales(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per order month: its lines, and those that came after a line with a later order date.

    The latest date seen before a line is that of all earlier blocks of arrival
    numbers, or that of the earlier lines of its own block.  Only one row per
    block is ordered as a whole.  Lines without a valid date are left out.
    """
    lines = arrivals.select(
        "arrival_no",
        F.expr(f"arrival_no div {BLOCK}").alias("block"),
        parse_yyyymmdd("sls_order_dt").alias("order_date"),
        _amount().alias("sales"),
    ).where("order_date is not null")
    earlier = (Window.unboundedPreceding, -1)
    in_order = Window.orderBy("block").rowsBetween(*earlier)
    blocks = lines.groupBy("block").agg(F.max("order_date").alias("latest"))
    blocks = blocks.select("block", F.max("latest").over(in_order).alias("before"))
    in_block = Window.partitionBy("block").orderBy("arrival_no").rowsBetween(*earlier)
    seen = F.greatest("before", F.max("order_date").over(in_block))
    late = F.col("days") > 0
    return (
        lines.join(blocks, "block")
        .withColumn("days", F.date_diff(seen, "order_date"))
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(late).alias("late_lines"),
            F.sum(F.when(late, F.col("sales"))).alias("late_sales"),
            F.max(F.when(late, F.col("days"))).alias("max_days_late"),
        )
    )


def check_resent_sales(arrivals: DataFrame) -> DataFrame:
    """Order lines that arrived more than once, with the sales that all but the first arrival add.

    A line is known by its order and line number; equal purchases under
    different line numbers are not reported, nor are lines without either number.
    """
    per_line = (
        arrivals.where("sls_ord_num is not null and sls_line_no is not null")
        .select("sls_ord_num", "sls_line_no", "arrival_no", _amount().alias("sales"))
        .groupBy("sls_ord_num", "sls_line_no")
        .agg(
            F.count(F.lit(1)).alias("times_sent"),
            F.sum("sales").alias("total"),
            F.count("sales").alias("known"),
            F.min_by("sales", "arrival_no").alias("first"),
        )
    )
    others_known = F.col("known") > F.col("first").isNotNull().cast("int")
    excess = F.when(others_known, F.col("total") - F.coalesce("first", F.lit(0)))
    return per_line.where("times_sent > 1").select("sls_ord_num", "sls_line_no", "times_sent", excess.alias("excess_sales"))
