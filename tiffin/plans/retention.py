"""How customers stay: monthly cohorts, and the drivers of churn per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.expressions import parse_day
from tiffin.sources.tables import ORDERS, read_table


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Share of each monthly cohort that ordered again, per month since the first order.

    Orders shrink to one row per customer and month before anything else, so a
    customer with very many orders weighs no more than others.
    """
    months = (
        orders.select("customerid", F.trunc(parse_day("orderdate"), "month").alias("month"))
        .where("customerid is not null and month is not null")
        .groupBy("customerid").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    )
    active = (
        months.select("cohort_month", F.explode("months").alias("month"))
        .select("cohort_month", (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).alias("months_since"))
        .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Everyone orders in the month of their first order, so month 0 holds the whole cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_share"))


def _rating_trend(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Slope of ratings over order days per customer, in points per day.

    Equal (order, customer, day) rows and the ratings of an order are summed
    before they meet. The sums are whole numbers, so one day alone gives
    exactly 0 in the divisor and with that NULL.
    """
    placed = orders.groupBy("orderid", "customerid", "order_day").agg(F.count(F.lit(1)).alias("k"))
    rated = feedback.where(F.col("customerrating").isNotNull()).groupBy("orderid").agg(
        F.count(F.lit(1)).alias("m"), F.sum("customerrating").alias("points"))
    x, w = F.unix_date("order_day").cast("bigint"), F.col("k") * F.col("m")
    sums = placed.join(rated, "orderid").groupBy("customerid").agg(*[
        F.sum(v).cast("decimal(19,0)").alias(name) for name, v in (
            ("n", w), ("x", w * x), ("xx", w * x * x), ("y", F.col("k") * F.col("points")), ("xy", F.col("k") * F.col("points") * x))])
    across = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")).cast("double")
    spread = (F.col("n") * F.col("xx") - F.col("x") * F.col("x")).cast("double")
    return sums.select("customerid", F.try_divide(across, spread).alias("rating_trend"))


def churn_driver_features(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Recency, order frequency, lifetime value, basket volatility and rating trend per customer.

    Orders without a day are left out. Volatility is NULL for fewer than two
    amounts, the trend for ratings from fewer than two days.
    """
    dated = orders.select("orderid", "customerid", "finalamount", parse_day("orderdate").alias("order_day")).where(
        "order_day is not null and customerid is not null")
    latest = dated.agg(F.max("order_day").alias("latest"))
    each = dated.groupBy("customerid").agg(
        F.min("order_day").alias("first"), F.max("order_day").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("finalamount").cast("decimal(20,2)").alias("customer_lifetime_value"),
        F.stddev_samp(F.col("finalamount").cast("double")).alias("basket_value_volatility"))
    months = _month_number(F.col("latest")) - _month_number(F.col("first")) + 1
    return each.crossJoin(F.broadcast(latest)).join(_rating_trend(dated, feedback), "customerid", "left").select(
        "customerid", F.datediff("latest", "last").alias("recency_days"), (F.col("n") / months).alias("orders_per_month"),
        "customer_lifetime_value", "basket_value_volatility", "rating_trend")


def run_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(read_table(spark, root, ORDERS))


def run_churn_driver_features(spark: SparkSession, root: str) -> DataFrame:
    return churn_driver_features(read_table(spark, root, ORDERS), read_table(spark, root, "customer_feedback"))
