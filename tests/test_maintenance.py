"""Maintained tables, the order-counter stream and the clustered layout."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, reference_sql
from tests.conftest import data_dir
from tiffin.plans import maintenance
from tiffin.sources import layout
from tiffin.sources.tables import ORDERS, read_table
from tiffin.streaming.order_totals import current_totals, order_stream, start_order_totals


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_city_kpis_match_sql_and_refresh_replaces(spark, dataset, tmp_path):
    root = data_dir(dataset)
    table = str(tmp_path / "kpi")
    first = [tuple(r) for r in maintenance.run_refresh_city_kpis(spark, root, table).collect()]
    assert_same_rows(first, duck(root, reference_sql("refresh_city_kpis")))
    again = [tuple(r) for r in maintenance.run_refresh_city_kpis(spark, root, table).collect()]
    assert_same_rows(again, first)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_customer_totals_match_sql(spark, dataset, tmp_path):
    root = data_dir(dataset)
    got = [tuple(r) for r in maintenance.run_customer_order_totals(spark, root, str(tmp_path / "t")).collect()]
    assert_same_rows(got, duck(root, reference_sql("customer_order_totals")))


def test_trigger_rule(spark):
    customers = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "customerid bigint, totalorders int")
    orders = spark.createDataFrame([(1,), (1,), (2,), (2,), (9,)], "customerid bigint")
    got = {r.customerid: r.totalorders_after for r in maintenance.customer_order_totals(customers, orders).collect()}
    assert got == {1: 7, 2: None, 3: 1}


def test_stream_with_restart_equals_batch(spark, tmp_path):
    root = data_dir("odd")
    orders = read_table(spark, root, ORDERS)
    incoming = tmp_path / "incoming"
    pieces = orders.withColumn("_p", F.abs(F.xxhash64("orderid")) % 3)
    for i in range(3):
        pieces.where(F.col("_p") == i).drop("_p").write.parquet(str(tmp_path / f"piece{i}"))

    def deliver(i):
        os.makedirs(incoming, exist_ok=True)
        for f in os.listdir(tmp_path / f"piece{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"piece{i}" / f, incoming / f"p{i}-{f}")

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(0)
    start_order_totals(order_stream(spark, str(incoming)), out, ckpt).awaitTermination()
    deliver(1)
    deliver(2)
    start_order_totals(order_stream(spark, str(incoming)), out, ckpt).awaitTermination()
    # A rerun with nothing new must not change the totals.
    start_order_totals(order_stream(spark, str(incoming)), out, ckpt).awaitTermination()
    streamed = [tuple(r) for r in current_totals(spark, read_table(spark, root, "customers"), out).collect()]
    batch = [tuple(r) for r in maintenance.customer_order_totals(read_table(spark, root, "customers"), orders).collect()]
    assert_same_rows(streamed, batch)


def test_waiting_files_share_a_batch(spark, tmp_path):
    incoming, out = str(tmp_path / "incoming"), str(tmp_path / "out")
    read_table(spark, data_dir("sf0.001"), ORDERS).repartition(6).write.parquet(incoming)
    start_order_totals(order_stream(spark, incoming), out, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.batch for r in spark.read.parquet(out).select("batch").distinct().collect()] == [0]


def test_clustered_layout_round_trip(spark, tmp_path):
    root = data_dir("odd")
    got = layout.run_write_clustered_orders(spark, root, str(tmp_path / "layout"))
    orders = read_table(spark, root, ORDERS)
    from tiffin.functions.expressions import parse_day

    expected = orders.withColumn("order_day", parse_day("orderdate"))
    assert got.columns == expected.columns
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert os.path.isdir(tmp_path / "layout" / "orders_by_restaurant")
