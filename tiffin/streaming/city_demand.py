"""Hourly orders and revenue per city, kept current from a stream of orders.

State is one row per city, day and hour, without a watermark: an order that
arrives months late still corrects the hour in which it was placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.expressions import hms_hour, parse_day
from tiffin.plans.cleaning import restaurant_cities
from tiffin.session import fresh_output, written
from tiffin.sources.tables import ORDERS, read_table, table_path
from tiffin.streaming.order_totals import order_stream
from tiffin.streaming.running_totals import latest_totals, start_totals

KEYS = ["city", "order_day", "hour"]
SCHEMA = "city string, order_day date, hour int, order_count bigint, revenue decimal(20,2)"


def start_city_demand(orders_stream: DataFrame, cities: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Start the stream. ``cities`` is (restaurantid, city); orders without day, hour or restaurant are dropped."""
    placed = orders_stream.select(
        "restaurantid", parse_day("orderdate").alias("order_day"), hms_hour("ordertime").alias("hour"), "finalamount"
    ).where("order_day is not null and hour is not null")
    totals = placed.join(cities, "restaurantid").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("finalamount").cast("decimal(20,2)").alias("revenue"))
    return start_totals(totals, out_dir, checkpoint_dir, trigger_once)


def city_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """Demand per city, day and hour, as far as the stream has come."""
    return latest_totals(spark, out_dir, KEYS, SCHEMA)


def run_live_city_demand(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole orders table and return the demand it leaves."""
    cities = written(restaurant_cities(read_table(spark, root, "restaurants", position=True)), "restaurant-cities")
    folder = fresh_output(spark, "city-demand")
    # The brackets make the path a pattern: a stream takes a single file only through one.
    stored = table_path(root, ORDERS)
    orders = order_stream(spark, f"{stored[:-1]}[{stored[-1]}]")
    query = start_city_demand(orders, cities, f"{folder}/totals", f"{folder}/checkpoint")
    query.awaitTermination()
    return city_demand(spark, f"{folder}/totals")
