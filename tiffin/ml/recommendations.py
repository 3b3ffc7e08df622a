"""Restaurants that a customer has not tried yet, from what customers of similar taste order."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.ml.prepare import SEED
from tiffin.operators.keys import first_values
from tiffin.operators.ranking import global_position
from tiffin.session import written
from tiffin.sources.tables import ORDERS, read_table

RECOMMENDATIONS = "customerid bigint, rank int, restaurantid bigint, restaurantname string, similar_customers bigint, score double"


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def recommend_restaurants(orders: DataFrame, restaurants: DataFrame, top: int = 10, tastes: int = 8,
                          shortlist: int = 50, factors: int = 8) -> DataFrame:
    """Up to ``top`` restaurants per ordering customer, best first, none of which the customer has ordered from.

    Factorising who ordered where gives every customer and restaurant a vector
    of taste. Customers are grouped into ``tastes`` by it. The ``shortlist``
    restaurants with the most customers of a taste in a city are then scored
    for each such customer whose orders mostly go to that city, so the work
    grows with the customers, not with customers times restaurants.

    Orders without a customer or a known restaurant are left out. Of repeated
    restaurants the first stored row counts. ``similar_customers`` is how many
    of the same taste have ordered there.
    """
    places = first_values(restaurants, "restaurantid", ["restaurantname", "city"]).withColumn("city", F.coalesce("city", F.lit("")))
    visits = orders.where("customerid IS NOT NULL").groupBy("customerid", "restaurantid").agg(F.count(F.lit(1)).alias("visits"))
    visits = written(visits.join(places.select("restaurantid", "city"), "restaurantid"), "visits")
    if visits.isEmpty():
        return orders.sparkSession.createDataFrame([], RECOMMENDATIONS)
    # The factorisation wants small whole numbers as ids.
    for key, number in (("customerid", "_customer"), ("restaurantid", "_restaurant")):
        numbers = global_position(visits.select(key).distinct(), [key], number)
        visits = visits.join(numbers.withColumn(number, F.col(number).cast("int")), key)
    visits = written(visits.withColumn("_liking", F.log1p("visits")), "visits-numbered")
    model = ALS(rank=factors, implicitPrefs=True, userCol="_customer", itemCol="_restaurant", ratingCol="_liking", seed=SEED).fit(visits)

    direction = Normalizer(inputCol="_vector", outputCol="features").transform(
        model.userFactors.select(F.col("id").alias("_customer"), F.col("features").alias("taste"), array_to_vector("features").alias("_vector")))
    grouped = KMeans(k=tastes, seed=SEED, predictionCol="group").fit(direction).transform(direction)
    customers = written(grouped.select("_customer", "taste", "group"), "tastes")

    popular = visits.join(customers.select("_customer", "group"), "_customer").groupBy("group", "city", "restaurantid", "_restaurant").agg(
        F.count(F.lit(1)).alias("similar_customers"))
    order = Window.partitionBy("group", "city").orderBy(F.desc("similar_customers"), "restaurantid")
    best = popular.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= shortlist)
    described = best.join(model.itemFactors.withColumnRenamed("id", "_restaurant"), "_restaurant").join(
        places.select("restaurantid", "restaurantname"), "restaurantid")
    lists = described.groupBy("group", "city").agg(F.collect_list(F.struct(
        "restaurantid", "_restaurant", "restaurantname", "similar_customers", "features")).alias("listed"))

    per_city = visits.groupBy("customerid", "_customer", "city").agg(
        F.sum("visits").alias("n"), F.collect_list("_restaurant").alias("tried"))
    home = per_city.groupBy("customerid", "_customer").agg(F.max(F.struct("n", "city", "tried")).alias("home")).select(
        "customerid", "_customer", "home.city", "home.tried")
    scored = F.transform(F.filter("listed", lambda r: ~F.array_contains("tried", r["_restaurant"])), lambda r: F.struct(
        (-_dot(F.col("taste"), r["features"])).alias("below"), r["restaurantid"].alias("restaurantid"),
        r["restaurantname"].alias("restaurantname"), r["similar_customers"].alias("similar_customers")))
    chosen = home.join(customers, "_customer").join(lists, ["group", "city"]).select(
        "customerid", F.posexplode(F.slice(F.sort_array(scored), 1, top)).alias("_at", "r"))
    return chosen.select("customerid", (F.col("_at") + 1).alias("rank"), "r.restaurantid", "r.restaurantname",
                         "r.similar_customers", (-F.col("r.below")).alias("score"))


def run_restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommend_restaurants(read_table(spark, root, ORDERS), read_table(spark, root, "restaurants", position=True))
