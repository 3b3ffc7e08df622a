"""Profiles of the orders table month by month, kept as sketches that add up.

A month's profile holds, per column, exact counts and two sketches: one of the
different values, one of the distribution of amounts. Sketches of several
months merge into one of all of them, so figures to date come from the stored
profiles and the orders of past months are not read again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.expressions import parse_day
from tiffin.sources.storage import table_folder
from tiffin.sources.tables import ORDERS, read_table

AMOUNTS = ("deliverytimeminutes", "foodcost", "deliveryfee", "discount", "gst", "finalamount")
# Standard errors: 1.6 percent of the different values, 0.3 percent of the rank of a median.
DISTINCT_BITS = 12
QUANTILE_SIZE = 1000
PROFILE = "order_month date, column_name string, row_count bigint, filled bigint, different binary, amounts binary, loaded bigint"


def month_profiles(orders: DataFrame) -> DataFrame:
    """One profile per month with orders and column; orders without a day are left out."""
    columns = orders.columns
    parts = {}
    for c in columns:
        # The sketch skips empty text, which is a value here.
        parts[f"{c}_d"] = F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), DISTINCT_BITS)
        parts[f"{c}_n"] = F.count(c)
        parts[f"{c}_q"] = F.kll_sketch_agg_double(F.col(c).cast("double"), QUANTILE_SIZE) if c in AMOUNTS else F.max(F.lit(None).cast("binary"))
    months = orders.withColumn("order_month", F.trunc(parse_day("orderdate"), "month")).where("order_month is not null")
    wide = months.groupBy("order_month").agg(F.count(F.lit(1)).alias("row_count"), *[v.alias(k) for k, v in parts.items()])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("filled"), F.col(f"{c}_d").alias("different"),
                              F.col(f"{c}_q").alias("amounts")) for c in columns])
    return wide.select("order_month", "row_count", F.explode(rows).alias("p")).select("order_month", "p.column_name", "row_count", "p.filled",
                                                                                       "p.different", "p.amounts")


def store_profiles(profiles: DataFrame, folder: str) -> None:
    """Add profiles to ``folder``. A month that is loaded again replaces its earlier profile."""
    profiles.withColumn("loaded", F.lit(time.time_ns())).write.mode("append").parquet(folder)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Figures per month and column, for the month alone and to date, from stored profiles."""
    stored = spark.read.schema(PROFILE).parquet(folder)
    newest = F.max_by(F.struct("row_count", "filled", "different", "amounts"), "loaded").alias("p")
    last_load = stored.groupBy("order_month").agg(F.max("loaded").alias("loaded"))
    current = stored.join(last_load, ["order_month", "loaded"]).groupBy("order_month", "column_name").agg(newest).select("order_month", "column_name", "p.*")
    past = current.select(F.col("order_month").alias("past_month"), F.col("column_name").alias("past_column"), "different", "amounts")
    months = current.select("order_month", "column_name")
    to_date = months.join(past, (F.col("column_name") == F.col("past_column")) & (F.col("past_month") <= F.col("order_month"))).groupBy(
        "order_month", "column_name").agg(F.hll_union_agg("different").alias("all_different"), F.kll_merge_agg_double("amounts").alias("all_amounts"))
    median = lambda sketch: F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5).cast("double")))
    return current.join(to_date, ["order_month", "column_name"]).select(
        "order_month", "column_name", "row_count", (1 - F.col("filled") / F.col("row_count")).alias("null_share"),
        F.hll_sketch_estimate("different").alias("distinct_values"), F.hll_sketch_estimate("all_different").alias("distinct_to_date"),
        median("amounts").alias("median_value"), F.when(F.col("column_name").isin(*AMOUNTS), median("all_amounts")).alias("median_to_date"))


def run_orders_profile_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Profile all orders and return the history that the stored profiles give."""
    folder = folder or table_folder(spark, root, "order_profiles")
    store_profiles(month_profiles(read_table(spark, root, ORDERS)), folder)
    return profile_history(spark, folder)
