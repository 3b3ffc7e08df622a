"""Storage layouts that make common lookups cheap.

Rows are range-partitioned on the clustering keys before the write, so each
task writes one contiguous key range (no hot month or city lands in a single
task) and every file covers a narrow range whose Parquet min/max statistics
let scans skip the rest. Orders are also split into folders by order month,
which filters on the month prune.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.expressions import parse_day


def _clustered(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_clustered_orders(orders: DataFrame, weather: DataFrame, traffic: DataFrame, out_dir: str,
                           partitions: int | None = None) -> dict[str, str]:
    """Write orders by month sorted by customer and day, copies clustered by
    restaurant and by partner, and weather and traffic by city and day.
    Returns the written paths."""
    o = orders.withColumn("order_day", parse_day("orderdate")).withColumn("order_month", F.trunc("order_day", "month"))
    paths = {name: os.path.join(out_dir, name) for name in
             ("orders_by_customer", "orders_by_restaurant", "orders_by_partner", "weather", "traffic")}
    (_clustered(o, ["order_month", "customerid", "order_day"], partitions)
     .write.mode("overwrite").partitionBy("order_month").parquet(paths["orders_by_customer"]))
    _clustered(o.drop("order_month"), ["restaurantid", "order_day"], partitions).write.mode("overwrite").parquet(paths["orders_by_restaurant"])
    _clustered(o.drop("order_month"), ["deliverypartnerid", "order_day"], partitions).write.mode("overwrite").parquet(paths["orders_by_partner"])
    _clustered(weather, ["city", "date"], partitions).write.mode("overwrite").parquet(paths["weather"])
    _clustered(traffic, ["city", "date"], partitions).write.mode("overwrite").parquet(paths["traffic"])
    return paths


def read_clustered_orders(spark, path: str, columns: list[str]) -> DataFrame:
    """Orders as written by month; the month folder column is dropped."""
    return spark.read.parquet(path).select(*columns)


ORDER_COLUMNS = ["orderid", "customerid", "restaurantid", "deliverypartnerid", "orderdate", "ordertime",
                 "deliverytimeminutes", "foodcost", "deliveryfee", "discount", "couponcode", "gst", "finalamount",
                 "orderstatus", "paymentmethod", "order_day"]


def run_write_clustered_orders(spark, root, out_dir: str | None = None):
    from tiffin.session import fresh_output
    from tiffin.sources.tables import ORDERS, read_table

    paths = write_clustered_orders(read_table(spark, root, ORDERS), read_table(spark, root, "weather"),
                                   read_table(spark, root, "traffic"), out_dir or fresh_output(spark, "layout"))
    return read_clustered_orders(spark, paths["orders_by_customer"], ORDER_COLUMNS)
