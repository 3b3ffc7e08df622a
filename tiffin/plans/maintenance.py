"""Maintained tables: the city KPI summary and customer order counters.

Parquet tables have no UPDATE: each refresh publishes a complete new snapshot
(see ``sources.storage``), so a table is never overwritten while a query may
be reading it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.expressions import mean_half_up
from tiffin.sources.storage import publish, table_folder
from tiffin.sources.tables import ORDERS, read_table

DEFAULT_REFRESHED_AT = "2025-01-01 00:00:00"
CITY_SUMS = {"orders": "bigint", "paid": "bigint", "revenue": "decimal(28,2)", "timed": "bigint", "minutes": "bigint"}


def city_kpis(restaurants: DataFrame, orders: DataFrame, refreshed_at=DEFAULT_REFRESHED_AT) -> DataFrame:
    """Orders, revenue and mean minutes per restaurant city, every status."""
    if isinstance(refreshed_at, dt.datetime):
        refreshed_at = refreshed_at.isoformat(sep=" ")
    per_r = orders.groupBy("restaurantid").agg(
        F.count("orderid").alias("n"), F.sum("finalamount").alias("r"),
        F.sum("deliverytimeminutes").alias("s"), F.count("deliverytimeminutes").alias("m"),
    )
    per_city = (
        restaurants.select("restaurantid", "city").join(per_r, "restaurantid").groupBy("city")
        .agg(F.sum("n").alias("n"), F.sum("r").alias("r"), F.sum("s").alias("s"), F.sum("m").alias("m"))
    )
    return per_city.select(
        "city", F.col("n").cast("bigint").alias("totalorders"), F.col("r").cast("decimal(20,2)").alias("totalrevenue"),
        mean_half_up("s", F.when(F.col("m") > 0, F.col("m"))).cast("decimal(6,2)").alias("avgdeliverytime"),
        F.lit(refreshed_at).cast("timestamp").alias("lastrefreshed"),
    )


def refresh_city_kpis(restaurants: DataFrame, orders: DataFrame, table_dir: str,
                      refreshed_at=DEFAULT_REFRESHED_AT) -> DataFrame:
    """Rebuild the city KPI summary table and return its current contents."""
    return publish(city_kpis(restaurants, orders, refreshed_at), table_dir)


def city_sums(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Sums per city that add up over any parts of the orders; ``cities`` is (restaurantid, city).

    An order counts once, or as often as a column ``sign`` says: -1 takes it back.
    """
    sign = F.col("sign") if "sign" in orders.columns else F.lit(1)
    given = lambda c: F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0))
    total = lambda c, kind: F.sum(sign * F.col(c).cast(kind))
    per_restaurant = orders.groupBy("restaurantid").agg(
        F.sum(sign).alias("orders"), given("finalamount").alias("paid"), total("finalamount", "decimal(20,2)").alias("revenue"),
        given("deliverytimeminutes").alias("timed"), total("deliverytimeminutes", "bigint").alias("minutes"))
    sums = per_restaurant.join(cities, "restaurantid").groupBy("city")
    return sums.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in CITY_SUMS.items()])


def add_city_increment(sums: DataFrame, folder: str, number: int) -> None:
    """Add the ``city_sums`` of new orders to the stored ones. Adding a ``number`` again changes nothing."""
    sums.withColumn("increment", F.lit(number).cast("bigint")).write.mode("append").parquet(folder)


def city_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and mean minutes per city from all stored increments."""
    schema = ", ".join(["city string", *[f"{c} {kind}" for c, kind in CITY_SUMS.items()], "increment bigint"])
    once = spark.read.schema(schema).parquet(folder).groupBy("increment", "city").agg(F.max(F.struct(*CITY_SUMS)).alias("s"))
    total = once.groupBy("city").agg(*[F.sum(f"s.{c}").alias(c) for c in CITY_SUMS]).where("orders > 0")
    return total.select("city", F.col("orders").alias("total_orders"), F.when(F.col("paid") > 0, F.col("revenue")).cast("decimal(20,2)").alias("total_revenue"),
                        F.try_divide("minutes", "timed").alias("avg_delivery_time"))


def customer_order_totals(customers: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Each customer row's stored counter plus the new orders of its id, as an
    insert trigger would leave it; NULL stays NULL, unknown ids change nothing."""
    added = new_orders.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(F.count(F.lit(1)).alias("_added"))
    return customers.select("customerid", "totalorders").join(added, "customerid", "left").select(
        "customerid", F.col("totalorders").alias("totalorders_before"),
        (F.col("totalorders") + F.coalesce(F.col("_added"), F.lit(0))).cast("bigint").alias("totalorders_after"),
    )


# ---------------------------------------------------------------- runners (spark, root)


def run_refresh_city_kpis(spark, root, table_dir: str | None = None):
    return refresh_city_kpis(read_table(spark, root, "restaurants"), read_table(spark, root, ORDERS),
                             table_dir or table_folder(spark, root, "city_kpi_summary"))


def run_customer_order_totals(spark, root, table_dir: str | None = None):
    totals = customer_order_totals(read_table(spark, root, "customers"), read_table(spark, root, ORDERS))
    return publish(totals, table_dir or table_folder(spark, root, "customer_totals"))
