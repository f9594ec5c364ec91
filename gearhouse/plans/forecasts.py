"""Looking ahead from the sales fact: revenue per category, and customers likely to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.functions import months_between_calendar
from gearhouse.plans.gold import enrich
from gearhouse.sources.store import materialize

#: Months forecast, and over which a further order counts.
AHEAD = 6
#: How much of last year's growth a category may carry on; its past decides.
CARRIED = (0.0, 0.5, 1.0)


# --- revenue per category -----------------------------------------------------------


def _forecast(month: Column, origin: int, carried: float) -> Column:
    """Forecast of ``month`` from the months before ``origin``, both counted from the first month ahead.

    Last year's month, or the mean of the last twelve months where it had no
    sales, times the growth between the last two years as far as it is carried on.
    """

    def total(first: int) -> Column:
        months = F.sequence(F.lit(first), F.lit(first + 11))
        return F.aggregate(months, F.lit(0.0), lambda s, m: s + F.coalesce(F.col("revenue")[m], F.lit(0.0)))

    last, before = total(origin - 12), total(origin - 24)
    # A year that is missing or that grew out of all proportion says nothing about the next.
    growth = F.when((before > 0) & (last / before).between(0.5, 2), last / before).otherwise(1.0)
    return F.coalesce(F.col("revenue")[month - 12], last / 12) * (1 + carried * (growth - 1))


def category_sales(fact: DataFrame, products_dim: DataFrame, first_month: dt.date) -> DataFrame:
    """``category, forecast_month, forecast_sales`` for six months from ``first_month`` on.

    One row per month and category sold before; lines without a category form
    one of their own.  How much growth each category carries on is what would have forecast its last six months
    best.  Only sums per category and month are kept after one aggregation, so
    all else is small.  Lines from ``first_month`` on are not read.
    """
    earlier = enrich(fact, products_dim, "product_key", ["category"]).where(F.col("order_date") < F.lit(first_month))
    month = months_between_calendar(F.lit(first_month), F.col("order_date"))
    sums = earlier.groupBy("category", month.alias("month")).agg(F.sum("sales_amount").cast("double").alias("sales"))
    # NULL sums stand for months without any amount.
    entries = F.collect_list(F.when(F.col("sales").isNotNull(), F.struct("month", "sales")))
    history = sums.groupBy("category").agg(F.map_from_entries(entries).alias("revenue"))

    past = F.sequence(F.lit(-AHEAD), F.lit(-1))

    def missed(carried: float) -> Column:
        def error(s: Column, m: Column) -> Column:
            return s + F.abs(F.coalesce(F.col("revenue")[m], F.lit(0.0)) - _forecast(m, -AHEAD, carried))

        return F.aggregate(past, F.lit(0.0), error)

    tried = [F.struct(missed(c).alias("missed"), F.lit(c).alias("carried")) for c in CARRIED]
    fitted = history.withColumn("carried", F.array_min(F.array(*tried))["carried"])
    ahead = fitted.select("category", "revenue", "carried", F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1))).alias("month"))
    chosen = F.coalesce(*[F.when(F.col("carried") == c, _forecast(F.col("month"), 0, c)) for c in CARRIED])
    return ahead.select(
        "category",
        F.add_months(F.lit(first_month), F.col("month")).alias("forecast_month"),
        F.coalesce(chosen, F.lit(0.0)).alias("forecast_sales"),
    )


# --- repeat orders ------------------------------------------------------------------


def _habits(orders: DataFrame, until: Column) -> DataFrame:
    """What each customer's orders before a day say about the next one."""
    days = F.datediff(until, "day")
    totals = orders.where(F.col("day") < until).groupBy("customer_key").agg(
        F.log1p(F.count("order_number")).alias("orders"),
        F.log1p(F.count_if(days <= 365)).alias("orders_last_year"),
        F.log1p(F.min(days)).alias("since_last"),
        F.log1p(F.max(days)).alias("since_first"),
        F.log1p(F.greatest(F.sum("sales"), F.lit(0))).alias("sales"),
    )
    return totals.fillna(0.0, HABITS)


HABITS = ["orders", "orders_last_year", "since_last", "since_first", "sales"]


def repeat_orders(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """``customer_key, repeat_probability``: the chance of an order in the six months from ``cutoff`` on.

    One row per known customer with an order before ``cutoff``.  A logistic
    regression learns from what customers did in the six months before
    ``cutoff``, given their orders until then; later lines are not read.  If
    all or none of them ordered, or there were none, the share of those who did, one more of
    each kind counted in, is everybody's chance.
    """
    earlier = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    orders = materialize(
        earlier.groupBy("customer_key", "order_number").agg(F.min("order_date").alias("day"), F.sum("sales_amount").alias("sales"))
    )
    start = F.add_months(F.lit(cutoff), -AHEAD)
    again = orders.where(F.col("day") >= start).select("customer_key", F.lit(1.0).alias("label")).distinct()
    known = materialize(_habits(orders, start).join(again, "customer_key", "left").fillna(0.0, ["label"]))
    now = _habits(orders, F.lit(cutoff))
    seen = known.agg(F.count("*").alias("all"), F.sum("label").alias("again")).first()
    if not seen["all"] or seen["again"] in (0, seen["all"]):
        share = ((seen["again"] or 0) + 1) / (seen["all"] + 2)
        return now.select("customer_key", F.lit(share).alias("repeat_probability"))
    vectors = VectorAssembler(inputCols=HABITS, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(known))
    predicted = model.transform(vectors.transform(now))
    return predicted.select("customer_key", vector_to_array("probability")[1].alias("repeat_probability"))
