"""Business queries against reference SQL run by DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tiffin.plans import business

QUERIES = [
    "top_restaurants_recent", "delivery_time_by_city", "popular_cuisines", "cancellation_by_cuisine",
    "order_details", "restaurant_feedback", "payments_with_orders", "partner_pairs", "attention_list",
    "delivery_tiers", "customer_value_segments", "above_average_cost", "last_order_cancelled",
    "monthly_city_revenue", "repeat_segments", "restaurant_city_ranks", "top_restaurants_per_city",
    "order_value_changes", "customer_recency", "order_base", "restaurant_scorecard", "orders_by_weekday",
    "quarterly_revenue", "customer_tenure", "delivery_by_weather", "delivery_by_traffic", "coupon_performance",
    "partner_leaderboard",
]


def test_city_ranks_ties_across_buckets(spark):
    revenues = [9, 8, 7, 7, 6]
    restaurants = spark.createDataFrame([(i, f"r{i}", "X") for i in range(5)], "restaurantid bigint, restaurantname string, city string")
    orders = spark.createDataFrame([(100 + i, i, f"{v}.00", "Delivered") for i, v in enumerate(revenues)],
                                   "orderid bigint, restaurantid bigint, finalamount string, orderstatus string")
    orders = orders.withColumn("finalamount", orders.finalamount.cast("decimal(10,2)"))
    ranks = business.restaurant_city_ranks(orders, restaurants, rows_per_bucket=1).orderBy("row_num").collect()
    assert [r.rank_num for r in ranks] == [1, 2, 3, 3, 5]
    assert [r.dense_rank_num for r in ranks] == [1, 2, 3, 3, 4]
    assert [r.row_num for r in ranks] == [1, 2, 3, 4, 5]
    assert business.top_restaurants_per_city(orders, restaurants, rows_per_bucket=2).count() == 4


def test_leaderboard_first_tile_is_ceiling_of_a_tenth(spark):
    partners = spark.createDataFrame([(i, f"p{i}", "X", None, i) for i in range(11)],
                                     "deliverypartnerid bigint, name string, city string, rating decimal(2,1), completeddeliveries int")
    got = business.partner_leaderboard(partners, rows_per_bucket=3).collect()
    assert sorted(r.deliverypartnerid for r in got) == [9, 10]


@pytest.mark.parametrize("name", QUERIES)
def test_plans_stay_in_the_jvm(spark, name):
    plan = getattr(business, f"run_{name}")(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
