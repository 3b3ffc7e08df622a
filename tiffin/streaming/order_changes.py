"""The orders table and its city figures, kept current from a stream of changed, deleted and new orders.

Per order the state store keeps the newest change and the order as it left it.
A newer change hands on both, the order before and after, so its former share is
taken back from its city and the new one added without reading the orders table.
A late older change alters nothing. Stored orders enter the same stream as changes
older than any other. Orders share their state in groups, since a call for every
single order would take most of the time.

Every batch writes its order versions and its change to the city sums under its
own number. A batch that is replayed after a restart writes the same again, and
readers count each number once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tiffin.operators.keys import first_rows
from tiffin.plans.cleaning import restaurant_cities
from tiffin.plans.maintenance import add_city_increment, city_figures, city_sums
from tiffin.session import fresh_output, written
from tiffin.sources.tables import ORDERS, read_table, table_path

ORDER = "customerid bigint, restaurantid bigint, orderstatus string, deliverytimeminutes smallint, finalamount decimal(10,2)"
CHANGE = f"changeid bigint, operation string, orderid bigint, {ORDER}"
VERSION = "orderid bigint, changeid bigint, before string, after string"
BEFORE_ALL_CHANGES = -(2**63)
# Orders are dealt over so many groups by id. A checkpoint stays bound to the number it began with.
STATE_GROUPS = 4096
NO_ID = -1


def as_changes(orders: DataFrame) -> DataFrame:
    """Stored orders, one row per id, in the form of changes."""
    return orders.withColumns({"changeid": F.lit(BEFORE_ALL_CHANGES), "operation": F.lit("insert")}).select(
        *[name.split()[0] for name in CHANGE.split(", ")])


def _packed(orders: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(orders, pa.schema([("orderid", pa.int64()), ("changeid", pa.int64()), ("content", pa.string())]), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _newest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The orders of one group before and after their newest change, where that is newer than what is known."""
    last = lambda rows: rows.sort_values("changeid", kind="stable").drop_duplicates("orderid", keep="last")
    new = last(pd.concat([last(frame[["orderid", "changeid", "content"]]) for frame in frames]))
    before = np.full(len(new), None, object)
    if state.exists:
        known = pa.ipc.open_stream(state.get[0]).read_pandas()
        at = pd.Index(known["orderid"]).get_indexer(new["orderid"])
        found = at >= 0
        before[found] = known["content"].to_numpy(object)[at[found]]
        newer = ~found
        newer[found] = new["changeid"].to_numpy()[found] > known["changeid"].to_numpy()[at[found]]
        new, before = new[newer], before[newer]
        kept = np.ones(len(known), bool)
        kept[at[found & newer]] = False
        known = pd.concat([known[kept], new])
    else:
        known = new
    if len(new):
        state.update((_packed(known),))
        ids = new["orderid"] if key[0] != NO_ID else [None] * len(new)
        yield pd.DataFrame({"orderid": ids, "changeid": new["changeid"], "before": before, "after": new["content"]})


def _orders(versions: DataFrame, *columns: str) -> DataFrame:
    fields = ", ".join(f.replace(" ", ": ", 1) for f in ORDER.split(", "))
    return versions.withColumn("o", F.from_json("content", f"struct<{fields}>")).select(*columns, "o.*")


def start_order_changes(changes: DataFrame, cities: DataFrame, folder: str, trigger_once: bool = True) -> StreamingQuery:
    """Start applying ``changes`` (a stream) to the tables under ``folder``. ``cities`` is (restaurantid, city)."""
    content = F.when(F.col("operation") != "delete", F.to_json(F.struct(*[f.split()[0] for f in ORDER.split(", ")])))
    group = F.when(F.col("orderid").isNull(), NO_ID).otherwise(F.pmod(F.xxhash64("orderid"), F.lit(STATE_GROUPS))).alias("group")
    # Orders without an id are one order. A number in place of NULL keeps the others whole numbers.
    versions = changes.select(group, F.coalesce("orderid", F.lit(0)).alias("orderid"), "changeid", content.alias("content")).groupBy(
        "group").applyInPandasWithState(_newest, VERSION, "orders binary", "update", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, number: int) -> None:
        part = f"{folder}/orders/{number:012d}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(part)
        moved = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("content")),
                                  F.struct(F.lit(1).alias("sign"), F.col("after").alias("content")))).alias("m")
        shares = batch.sparkSession.read.schema(VERSION).parquet(part).select(moved).select("m.*").where("content is not null")
        add_city_increment(city_sums(_orders(shares, "sign"), cities), f"{folder}/city-sums", number)

    writer = versions.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(apply)
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")).start()


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders as the newest changes left them, without deleted ones."""
    versions = spark.read.schema(VERSION).parquet(f"{folder}/orders/*")
    last = versions.groupBy("orderid").agg(F.max_by(F.struct("after"), "changeid").alias("last"))
    return _orders(last.select("orderid", F.col("last.after").alias("content")).where("content is not null"), "orderid")


def run_apply_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream all stored orders and their changes, and return the city figures they leave."""
    folder = fresh_output(spark, "order-changes")
    cities = written(restaurant_cities(read_table(spark, root, "restaurants", position=True)), "restaurant-cities")
    columns = ["orderid", *[f.split()[0] for f in ORDER.split(", ")]]
    first_rows(read_table(spark, root, ORDERS, position=True).select(*columns, "_pos"), ["orderid"]).write.parquet(f"{folder}/stored")
    stored = as_changes(spark.readStream.schema(f"orderid bigint, {ORDER}").parquet(f"{folder}/stored"))
    # The brackets make the path a pattern: a stream takes a single file only through one.
    log = table_path(root, "order_changes")
    changes = spark.readStream.schema(CHANGE).parquet(f"{log[:-1]}[{log[-1]}]")
    start_order_changes(stored.unionByName(changes), cities, folder).awaitTermination()
    return city_figures(spark, f"{folder}/city-sums")
