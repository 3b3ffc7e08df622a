"""Totals per key, kept current by a stream.

Every micro-batch appends the absolute totals of the keys it touched, marked
with its number. A batch that is replayed after a restart appends the same
values again, so nothing is counted twice; the checkpoint holds the source's
offsets, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.sources.storage import exists


def start_totals(totals: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Start a stream of aggregated ``totals`` that appends every change to ``out_dir``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The last totals written for every key; no rows if the stream has written none yet.

    ``schema`` lists keys and totals. Storage that cannot be read raises an error.
    """
    if not exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(f"{schema}, batch bigint").parquet(out_dir)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_t")).select(*keys, "_t.*")
