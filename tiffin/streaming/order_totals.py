"""Customer order counters kept current from a stream of new orders.

Each inserted order adds one to its customer's stored counter. The stream
keeps one running count per customer id in the state store. There is no
watermark: an order counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources.tables import RAW_SCHEMAS
from tiffin.streaming.running_totals import latest_totals, start_totals


def start_order_totals(orders_stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Start counting ``orders_stream`` (a streaming DataFrame with ``customerid``) into ``out_dir``."""
    counts = orders_stream.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("added"))
    return start_totals(counts, out_dir, checkpoint_dir, trigger_once)


def current_totals(spark: SparkSession, customers: DataFrame, out_dir: str) -> DataFrame:
    """Stored counters plus the latest running count written for each id."""
    added = latest_totals(spark, out_dir, ["customerid"], "customerid bigint, added bigint")
    return customers.select("customerid", "totalorders").join(added, "customerid", "left").select(
        "customerid", F.col("totalorders").alias("totalorders_before"),
        (F.col("totalorders") + F.coalesce(F.col("added"), F.lit(0))).cast("bigint").alias("totalorders_after"),
    )


def order_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """New orders arriving as Parquet files in ``folder``.

    Every batch has costs of its own, so it takes as many waiting files as
    ``bytes_per_batch`` allows, at least one.
    """
    return spark.readStream.schema(RAW_SCHEMAS["food_orders"]).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)
