"""Reports behind daily operations: menu sales, items bought together, courier scorecards, peak load, demand,
coupon use, subtotals, restaurants in reach and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.expressions import parse_day
from tiffin.operators.keys import first_values, join_null_safe
from tiffin.operators.places import Grid, distance_km, known_place
from tiffin.plans.cleaning import clean_customer_feedback, restaurant_cities, restaurant_groups
from tiffin.session import written
from tiffin.sources.tables import ORDERS, read_table

# So many basket lines meet in one task. Their pairs take far more memory than the items themselves.
BASKET_ROWS_PER_TASK = 500_000
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def menu_item_revenue(order_items: DataFrame, menu: DataFrame) -> DataFrame:
    """Order lines, quantity and revenue per menu item, name and category.

    Lines are summed per item before the join, so an item on a tenth of all
    lines is one row by then, and repeated menu rows multiply nothing.
    """
    sold = order_items.groupBy("fooditemid").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("totalprice").cast("decimal(20,2)").alias("revenue"))
    items = menu.select("fooditemid", "foodname", "category").distinct()
    return items.join(sold, "fooditemid")


def courier_utilisation(partners: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, mean delivery minutes and share cancelled per delivery partner and vehicle type.

    Partners without orders are included, and so are ids that only orders have.
    """
    done = orders.where("deliverypartnerid is not null").groupBy("deliverypartnerid").agg(
        F.count(F.lit(1)).alias("n"), F.avg("deliverytimeminutes").alias("avg_delivery_time"),
        F.count_if(F.col("orderstatus") == "Cancelled").alias("cancelled"))
    vehicles = partners.select("deliverypartnerid", "vehicletype").distinct()
    return vehicles.join(done, "deliverypartnerid", "full").select(
        "deliverypartnerid", "vehicletype", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count"),
        "avg_delivery_time", (F.col("cancelled") / F.col("n")).alias("cancellation_share"))


def delivery_time_by_hour(orders: DataFrame) -> DataFrame:
    """Order rows and mean delivery minutes per weekday (Monday is 1) and hour of day."""
    day = parse_day("orderdate")
    hour = F.when(F.col("ordertime").rlike(CLOCK), F.substring("ordertime", 1, 2).cast("int"))
    placed = orders.select((F.weekday(day) + 1).alias("weekday_number"), hour.alias("hour"), "deliverytimeminutes")
    return placed.where("weekday_number is not null and hour is not null").groupBy("weekday_number", "hour").agg(
        F.count(F.lit(1)).alias("order_count"), F.avg("deliverytimeminutes").alias("avg_delivery_time"))


def frequently_bought_together(order_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of items that share at least ``min_orders`` orders, with support and lift.

    An item in fewer orders than that cannot be part of such a pair, so it is
    left out before items meet. Nothing else is, however large a basket is.
    """
    baskets = written(order_items.select("orderid", "fooditemid").where("orderid is not null and fooditemid is not null").distinct(), "baskets")
    sold = baskets.groupBy("fooditemid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    frequent = baskets.join(sold, "fooditemid").repartition(baskets.count() // BASKET_ROWS_PER_TASK + 1, "orderid")
    a = frequent.select("orderid", F.col("fooditemid").alias("item_a"), F.col("n").alias("n_a"))
    b = frequent.select("orderid", F.col("fooditemid").alias("item_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "orderid").where("item_a < item_b").groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("orders_together"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"),
    ).where(F.col("orders_together") >= min_orders)
    orders = order_items.agg(F.count_distinct("orderid").alias("orders"))
    support = F.col("orders_together") / F.col("orders")
    expected = (F.col("n_a") / F.col("orders")) * (F.col("n_b") / F.col("orders"))
    return pairs.crossJoin(F.broadcast(orders)).select(
        "item_a", "item_b", "orders_together", support.alias("support"), (support / expected).alias("lift"))


def demand_forecast(orders: DataFrame, cities: DataFrame, days: int = 28) -> DataFrame:
    """Forecast of the last ``days`` days of orders per city from earlier orders, beside what happened.

    A city's own weekday mean over the ``days`` before (whole weeks) is noisy
    when orders are few. It is averaged with the city's level spread over the
    week as in all cities together. ``cities`` is (restaurantid, city).
    """
    placed = orders.select("restaurantid", parse_day("orderdate").alias("order_day")).where("order_day is not null")
    daily = placed.groupBy("restaurantid", "order_day").agg(F.count(F.lit(1)).alias("n")).join(cities, "restaurantid")
    daily = written(daily.groupBy("city", "order_day").agg(F.sum("n").alias("n")), "daily-orders")
    latest = daily.agg(F.max("order_day").alias("latest"))
    aged = daily.crossJoin(F.broadcast(latest)).select("city", "n", "latest", F.datediff("latest", "order_day").alias("age"))

    known = aged.where(F.col("age") >= days)
    recent = F.when(F.col("age") < 2 * days, F.col("n")).otherwise(0)
    by_weekday = known.groupBy("city", (F.col("age") % 7).alias("weekday")).agg(F.sum(recent).alias("own"))
    level = known.groupBy("city", "latest").agg(F.sum(recent).alias("level"))
    week = by_weekday.groupBy("weekday").agg(F.sum("own").alias("all_on_day"))
    everywhere = level.agg(F.sum("level").alias("everywhere"))

    ahead = level.select("city", "latest", "level", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age"))
    ahead = ahead.withColumn("weekday", F.col("age") % 7)
    happened = aged.where(F.col("age") < days).select("city", "age", F.col("n").alias("actual"))
    out = ahead.join(by_weekday, ["city", "weekday"], "left").join(week, "weekday", "left").join(happened, ["city", "age"], "left")
    shared = F.col("level") * F.try_divide(F.col("all_on_day"), F.col("everywhere"))
    weeks = days // 7
    return out.crossJoin(F.broadcast(everywhere)).select(
        "city", F.date_sub("latest", F.col("age")).alias("order_day"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_orders"),
        ((F.coalesce("own", F.lit(0)) + F.coalesce(shared, F.lit(0.0))) / (2 * weeks)).alias("forecast_orders"))


def coupon_validity(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Uses of every promotion's coupon inside and outside its validity dates, and its share of the orders of those days.

    Orders shrink to one row per day and one per coupon and day. The orders of a
    window are the difference of two running totals, so overlapping windows cost
    nothing extra, and no order is compared with a promotion it did not use.
    """
    placed = orders.select("couponcode", "discount", parse_day("orderdate").alias("day")).where("day is not null")
    edges = promotions.select(F.explode(F.array("startdate", F.date_add("enddate", 1))).alias("day"), F.lit(0).alias("n"))
    # One row per calendar day and window edge, however many orders there are.
    daily = placed.groupBy("day").agg(F.count(F.lit(1)).alias("n")).unionByName(edges).groupBy("day").agg(F.sum("n").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = daily.select("day", earlier.alias("n"))

    window = ["couponcode", "startdate", "enddate"]
    used = placed.where("couponcode is not null").groupBy("couponcode", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("discount").alias("d"))
    valid = F.coalesce(F.col("day").between(F.col("startdate"), F.col("enddate")), F.lit(False))
    uses = promotions.select(*window).distinct().join(used, "couponcode").groupBy(*window).agg(
        F.sum(F.when(valid, F.col("n"))).alias("valid"), F.sum(F.when(~valid, F.col("n"))).alias("invalid"), F.sum(F.when(~valid, F.col("d"))).alias("lost"))

    total = lambda edge: before.select(F.col("day").alias(f"{edge}_day"), F.col("n").alias(edge))
    out = join_null_safe(promotions.select("promotionid", *window), uses, window, "left")
    out = out.join(total("opened"), F.col("startdate") == F.col("opened_day"), "left").join(
        total("closed"), F.date_add("enddate", 1) == F.col("closed_day"), "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    # A promotion that ends before it starts has no valid day.
    out = out.withColumn("window_orders", count(F.greatest(F.col("closed") - F.col("opened"), F.lit(0)))).withColumn("valid_uses", count(F.col("valid")))
    return out.select("promotionid", "couponcode", "valid_uses", count(F.col("invalid")).alias("invalid_uses"),
                      F.coalesce("lost", F.lit(0)).cast("decimal(20,2)").alias("invalid_discount"), "window_orders",
                      F.try_divide("valid_uses", "window_orders").alias("uptake"))


def revenue_subtotals(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders, cancellations and delivered revenue for every subset of city, cuisine and quarter.

    ``restaurants`` is (restaurantid, city, cuisine). ``grouped_by`` names the
    columns of a row's subset, so a NULL city can be told from all cities.
    Orders are first summed per restaurant and quarter; only those sums are repeated per subset.
    """
    quarter = F.trunc(parse_day("orderdate"), "quarter").alias("order_quarter")
    sums = orders.groupBy("restaurantid", quarter).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("orderstatus") == "Cancelled").alias("c"),
        F.sum(F.when(F.col("orderstatus") == "Delivered", F.col("finalamount"))).alias("r"))
    cube = sums.join(restaurants, "restaurantid", "left").cube("city", "cuisine", "order_quarter").agg(
        F.grouping("city").alias("_city"), F.grouping("cuisine").alias("_cuisine"), F.grouping("order_quarter").alias("_quarter"),
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("r").alias("r"))
    named = F.concat_ws(",", *[F.when(F.col(f"_{name}") == 0, F.lit(name)) for name in ("city", "cuisine", "quarter")])
    return cube.select(named.alias("grouped_by"), "city", "cuisine", "order_quarter", F.col("n").cast("bigint").alias("order_count"),
                       F.col("c").cast("bigint").alias("cancelled_orders"), F.coalesce("r", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def restaurants_in_reach(trips: DataFrame, restaurants: DataFrame, reach_km: float = 5.0) -> DataFrame:
    """Restaurants within ``reach_km`` of every trip's drop-off point, and the nearest of them.

    ``restaurants`` has one row per id. Each is entered in the grid cells around
    it, so a drop looks into its own cell only, whichever side of a border or of
    the 180th meridian the restaurant is on. Drops at one point are looked up once.
    """
    grid, drop = Grid(reach_km), ["droplatitude", "droplongitude"]
    points = grid.with_cell(trips.where(known_place(*drop)).select(*drop).distinct(), *drop)
    near = grid.with_neighbours(restaurants.where(known_place("latitude", "longitude")).select("restaurantid", "latitude", "longitude"), "latitude", "longitude")
    found = points.join(near, ["band", "cell"]).withColumn("km", distance_km(*drop, "latitude", "longitude")).where(F.col("km") <= reach_km)
    counted = found.groupBy(*drop).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("km", "restaurantid")).alias("nearest"))
    return trips.select("tripid", "orderid", *drop).join(counted, drop, "left").select(
        "tripid", "orderid", F.when(known_place(*drop), F.coalesce("n", F.lit(0))).cast("bigint").alias("restaurants_in_reach"),
        F.col("nearest.restaurantid").alias("nearest_restaurantid"), F.col("nearest.km").alias("nearest_km"))


def complaint_words(reviews: DataFrame, orders: DataFrame, min_reviews: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` words that mark each restaurant's negative reviews most, against those of all restaurants.

    ``reviews`` has ``orderid`` and ``review``, ``orders`` one row per id with its
    ``restaurantid``. A word counts once per review. Words are counted per
    restaurant first, and the totals of all restaurants come from those counts.
    """
    pieces = F.transform(F.split(F.lower("review"), r"(?U)\s+"), lambda w: F.regexp_replace(w, r"^[.,!?]+|[.,!?]+$", ""))
    placed = reviews.where("review is not null").join(orders, "orderid").select(
        "restaurantid", F.filter(F.array_distinct(pieces), lambda w: w != "").alias("words"))
    placed = written(placed, "negative-reviews")
    own = placed.groupBy("restaurantid").agg(F.count(F.lit(1)).alias("reviews"))
    everywhere = own.agg(F.sum("reviews").alias("all_reviews"))
    with_word = written(placed.select("restaurantid", F.explode("words").alias("word")).groupBy("restaurantid", "word").agg(
        F.count(F.lit(1)).alias("reviews_with_word")), "review-words")
    totals = with_word.groupBy("word").agg(F.sum("reviews_with_word").alias("all_with_word"))
    frequent = with_word.where(F.col("reviews_with_word") >= min_reviews).join(totals, "word").join(own, "restaurantid").crossJoin(F.broadcast(everywhere))
    lift = (F.col("reviews_with_word") / F.col("reviews")) / (F.col("all_with_word") / F.col("all_reviews"))
    # Equal lifts are told by whole numbers, not by how a quotient was rounded.
    exact = (F.col("reviews_with_word") * F.col("all_reviews")).cast("decimal(38,18)") / (F.col("reviews") * F.col("all_with_word"))
    rank = F.row_number().over(Window.partitionBy("restaurantid").orderBy(F.desc("exact"), F.desc("reviews_with_word"), "word"))
    return frequent.withColumn("exact", exact).withColumn("word_rank", rank).where(F.col("word_rank") <= k).select(
        "restaurantid", "word_rank", "word", "reviews_with_word", lift.alias("lift"))


def run_coupon_validity(spark: SparkSession, root: str) -> DataFrame:
    return coupon_validity(read_table(spark, root, "promotions"), read_table(spark, root, ORDERS))


def run_revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return revenue_subtotals(read_table(spark, root, ORDERS), restaurant_groups(read_table(spark, root, "restaurants", position=True)))


def run_restaurants_in_reach(spark: SparkSession, root: str) -> DataFrame:
    places = first_values(read_table(spark, root, "restaurants", position=True), "restaurantid", ["latitude", "longitude"])
    return restaurants_in_reach(read_table(spark, root, "delivery_trips"), places)


def run_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    feedback = clean_customer_feedback(read_table(spark, root, "customer_feedback", position=True)).where("sentiment = 'Negative'")
    return complaint_words(feedback, first_values(read_table(spark, root, ORDERS, position=True), "orderid", ["restaurantid"]))


def run_frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return frequently_bought_together(read_table(spark, root, "order_items"))


def run_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    cities = restaurant_cities(read_table(spark, root, "restaurants", position=True))
    return demand_forecast(read_table(spark, root, ORDERS), cities)


def run_menu_item_revenue(spark: SparkSession, root: str) -> DataFrame:
    return menu_item_revenue(read_table(spark, root, "order_items"), read_table(spark, root, "menu"))


def run_courier_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return courier_utilisation(read_table(spark, root, "delivery_partners"), read_table(spark, root, ORDERS))


def run_delivery_time_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return delivery_time_by_hour(read_table(spark, root, ORDERS))
