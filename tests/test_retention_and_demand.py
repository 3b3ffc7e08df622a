"""Retention, baskets, trips and demand, against reference SQL and plainer versions."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, reference_sql
from tests.conftest import data_dir
from tiffin.functions.expressions import hms_hour, parse_day
from tiffin.plans import features, operations, retention
from tiffin.plans.cleaning import restaurant_cities, run_clean_restaurants
from tiffin.sources.tables import ORDERS, read_table
from tiffin.streaming.city_demand import city_demand, run_live_city_demand, start_city_demand
from tiffin.streaming.order_totals import order_stream

QUERIES = {
    "retention_cohorts": (retention.run_retention_cohorts, ("food_orders",)),
    "churn_driver_features": (retention.run_churn_driver_features, ("food_orders", "customer_feedback")),
    "frequently_bought_together": (operations.run_frequently_bought_together, ("order_items",)),
    "distance_prep_features": (features.run_distance_prep_features, ("food_orders", "delivery_trips")),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, dataset):
    run, tables = QUERIES[name]
    con = duckdb.connect()
    for table in tables:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir(dataset), table)}.parquet')")
    expected = [tuple(r) for r in con.execute(reference_sql(name)).fetchall()]
    assert_same_rows([tuple(r) for r in run(spark, data_dir(dataset)).collect()], expected, rel=1e-6)


def test_restaurant_cities_are_those_of_the_cleaned_table(spark):
    root = data_dir("odd")
    cleaned = run_clean_restaurants(spark, root).select("restaurantid", "city")
    cities = restaurant_cities(read_table(spark, root, "restaurants", position=True))
    assert cities.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(cities).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_is_about_as_good_as_the_weekday_mean(spark, dataset):
    root = data_dir(dataset)
    got = operations.run_demand_forecast(spark, root).toPandas()
    cities = restaurant_cities(read_table(spark, root, "restaurants", position=True))
    daily = read_table(spark, root, ORDERS).join(cities, "restaurantid").groupBy("city", parse_day("orderdate").alias("day")).count()
    counts = {(r.city, r.day): r["count"] for r in daily.where("day is not null").collect()}
    last = max(day for _, day in counts)
    first = min(got.order_day)
    assert (last - first).days == 27 and max(got.order_day) == last
    assert len(got) == 28 * len({c for c, day in counts if day < first})
    import datetime as dt

    def plain(city, day):
        back = [day - dt.timedelta(days=7 * k) for k in range(1, 9)]
        return sum(counts.get((city, d), 0) for d in back if first - dt.timedelta(days=28) <= d < first) / 4

    assert all(counts.get((r.city, r.order_day), 0) == r.actual_orders for r in got.itertuples())
    assert (got.forecast_orders >= 0).all()
    error = sum(abs(r.actual_orders - r.forecast_orders) for r in got.itertuples())
    assert error <= 1.1 * sum(abs(r.actual_orders - plain(r.city, r.order_day)) for r in got.itertuples())


def test_streamed_demand_equals_one_pass_over_all_orders(spark, tmp_path):
    root = data_dir("odd")
    orders = read_table(spark, root, ORDERS)
    cities = restaurant_cities(read_table(spark, root, "restaurants", position=True)).cache()
    expected = orders.join(cities, "restaurantid").select(
        "city", parse_day("orderdate").alias("order_day"), hms_hour("ordertime").alias("hour"), "finalamount",
    ).where("order_day is not null and hour is not null").groupBy("city", "order_day", "hour").agg(
        F.count("*").alias("order_count"), F.sum("finalamount").cast("decimal(20,2)").alias("revenue"))
    expected = [tuple(r) for r in expected.collect()]
    incoming, out, progress = (str(tmp_path / n) for n in ("incoming", "out", "progress"))
    for part in range(2):  # the second half arrives after a stop, with orders for hours already written
        orders.where(F.pmod(F.xxhash64("orderid"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(incoming)
        start_city_demand(order_stream(spark, incoming), cities, out, progress).awaitTermination()
    assert_same_rows([tuple(r) for r in city_demand(spark, out).collect()], expected)
    assert_same_rows([tuple(r) for r in run_live_city_demand(spark, root).collect()], expected)
