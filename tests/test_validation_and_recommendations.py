"""Cross-validation and recommendations. All rows but those of the odd tables are made up here."""

import random

import pytest

from tests.conftest import data_dir
from tiffin.ml import recommendations

SMALL = {"trees": 3, "depth": 3, "rounds": 2}


def test_recommends_what_similar_customers_order(spark):
    draw = random.Random(2)
    # Customers below 100 choose among restaurants 0 to 9, the others among 10 to 19; all are in one city.
    visits = [(c, r) for c in range(200) for r in draw.sample(range(10) if c < 100 else range(10, 20), 6)]
    orders = spark.createDataFrame([*visits, *visits[:50], (None, 3), (7, 999)], "customerid long, restaurantid long")
    places = spark.createDataFrame([(r, f"Kitchen {r}", "Pune" if r else None, r) for r in range(20)] + [(1, "Repeated", "Delhi", 50)],
                                   "restaurantid long, restaurantname string, city string, _pos int")
    got = recommendations.recommend_restaurants(orders, places, top=3, tastes=2).collect()
    tried = set(visits)
    assert not [r for r in got if (r.customerid, r.restaurantid) in tried]
    assert all((r.customerid < 100) == (r.restaurantid < 10) for r in got)
    assert len({r.customerid for r in got}) == 200
    assert {r.restaurantname for r in got if r.restaurantid == 1} == {"Kitchen 1"}


def test_recommendations_on_odd_and_empty_tables(spark):
    got = recommendations.run_restaurant_recommendations(spark, data_dir("odd"))
    assert got.groupBy("customerid", "restaurantid").count().where("count > 1").isEmpty()
    none = recommendations.recommend_restaurants(
        spark.createDataFrame([], "customerid long, restaurantid long"),
        spark.createDataFrame([], "restaurantid long, restaurantname string, city string, _pos int"))
    assert none.count() == 0 and none.dtypes == got.dtypes
