"""Per-order features for the delivery-time and churn models.

Every feature function keeps exactly one row per stored order row: parent
attributes come from one-row-per-key lookups (the first stored parent row,
or the latest weather and traffic reading of the city-day) joined with left
joins, and group statistics are aggregated per key and joined back.
Running counts use the distributed ranking, so a restaurant or customer
holding a large share of all orders is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.expressions import clock_seconds, hms_hour, parse_day
from tiffin.operators.asof import with_last_event
from tiffin.operators.keys import first_values, join_null_safe
from tiffin.operators.places import distance_km, known_place
from tiffin.operators.ranking import DEFAULT_ROWS_PER_BUCKET, Key, ranked
from tiffin.plans.cleaning import restaurant_cities
from tiffin.session import cut_lineage, fresh_output
from tiffin.sources.tables import ORDERS, read_table

# Weather condition severity scores; any other condition, or none, scores 2.
WEATHER_SEVERITY = {"Clear": 0, "Sunny": 0, "Cloudy": 1, "Foggy": 3, "Rainy": 5, "Heavy Rain": 8, "Thunderstorm": 10}
# Traffic level scores; any other level, or none, scores 5.
TRAFFIC_SCORE = {"Low": 1, "Medium": 5, "Moderate": 5, "High": 8, "Heavy": 8, "Very High": 10}
PEAK_HOURS = ((12, 14), (19, 22))


def _lookup(mapping: dict, c: F.Column, default) -> F.Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, c), F.lit(default))


def with_order_day(orders: DataFrame) -> DataFrame:
    return orders if "order_day" in orders.columns else orders.withColumn("order_day", parse_day("orderdate"))


# ---------------------------------------------------------------- lookups


def latest_weather(weather: DataFrame) -> DataFrame:
    """One reading per (city, date): the highest weatherid."""
    return weather.groupBy("city", "date").agg(
        F.max_by(F.struct("rainfall", "weathercondition"), F.col("weatherid")).alias("_w")
    ).select("city", "date", "_w.rainfall", "_w.weathercondition")


def latest_traffic(traffic: DataFrame) -> DataFrame:
    """One reading per (city, date): the latest time text (NULL lowest), then highest id."""
    order = F.struct(F.col("time").isNotNull().alias("t0"), F.col("time").alias("t"), F.col("trafficid").alias("i"))
    return traffic.groupBy("city", "date").agg(F.max_by("trafficlevel", order).alias("trafficlevel"))


def enrich_orders(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, partners: DataFrame,
                  weather: DataFrame, traffic: DataFrame, keep: bool = False) -> DataFrame:
    """Each order with registration date, restaurant city and rating, partner
    rating and the city-day weather and traffic, never repeating an order.

    ``keep`` keeps every order column and adds the context columns; otherwise
    only the documented enrichment columns are returned.
    """
    o = with_order_day(orders)
    reg = first_values(customers, "customerid", ["registrationdate"])
    rest = first_values(restaurants, "restaurantid", ["city", "rating"]).select(
        "restaurantid", F.col("city").alias("restaurant_city"), F.col("rating").alias("restaurant_rating")
    )
    part = first_values(partners, "deliverypartnerid", ["rating"]).select(
        "deliverypartnerid", F.col("rating").alias("partner_rating")
    )
    w = latest_weather(weather).withColumnRenamed("city", "_wc").withColumnRenamed("date", "_wd")
    t = latest_traffic(traffic).withColumnRenamed("city", "_tc").withColumnRenamed("date", "_td")
    out = (
        o.join(reg, "customerid", "left")
        .join(rest, "restaurantid", "left")
        .join(part, "deliverypartnerid", "left")
        .join(w, (F.col("restaurant_city") == F.col("_wc")) & (F.col("order_day") == F.col("_wd")), "left")
        .join(t, (F.col("restaurant_city") == F.col("_tc")) & (F.col("order_day") == F.col("_td")), "left")
        .drop("_wc", "_wd", "_tc", "_td")
    )
    if keep:
        return out
    return out.select("orderid", "order_day", "registrationdate", "restaurant_city", "restaurant_rating", "partner_rating",
                      "rainfall", "weathercondition", "trafficlevel")


def traffic_at_order_time(orders: DataFrame, cities: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each order with the last traffic reading of its city when it was placed, never a later one.

    ``cities`` is (restaurantid, city). Orders without a moment or a restaurant,
    and those placed before the city's first reading, have no level and score 5.
    """
    moment = lambda day, time: F.unix_date(day).cast("long") * 86_400 + clock_seconds(time)
    placed = orders.select("orderid", "restaurantid", moment(parse_day("orderdate"), "ordertime").alias("at")).join(cities, "restaurantid", "left")
    readings = traffic.select("city", moment(F.col("date"), "time").alias("at"), "trafficid", "trafficlevel")
    known = with_last_event(placed, readings, "city", "at", "trafficid", ["trafficlevel"])
    return known.select("orderid", "trafficlevel", _lookup(TRAFFIC_SCORE, F.col("trafficlevel"), 5).alias("traffic_score"),
                        (F.col("at") - F.col("event_at")).alias("reading_age_seconds"))


def run_traffic_at_order_time(spark, root):
    cities = restaurant_cities(read_table(spark, root, "restaurants", position=True))
    return traffic_at_order_time(read_table(spark, root, ORDERS), cities, read_table(spark, root, "traffic"))


# ---------------------------------------------------------------- feature groups


def temporal_features(orders: DataFrame) -> DataFrame:
    """Hour, peak flag, weekday (Monday 0), weekend flags, month, day and quarter."""
    o = with_order_day(orders)
    hour = hms_hour("ordertime")
    peak = F.lit(False)
    for lo, hi in PEAK_HOURS:
        peak = peak | hour.between(lo, hi)
    dow = F.weekday("order_day")
    weekend = F.coalesce((dow >= 5).cast("int"), F.lit(0))
    return o.withColumns({
        "hour_of_day": hour,
        "peak_hour": F.coalesce(peak.cast("int"), F.lit(0)),
        "day_of_week": dow,
        "is_weekend": weekend,
        "weekend_order": weekend,
        "month": F.month("order_day"),
        "day_of_month": F.dayofmonth("order_day"),
        "quarter": F.quarter("order_day"),
    })


RUNNING_ORDER = [Key("order_day", nulls_first=False), Key("ordertime", nulls_first=False), Key("orderid")]
# Running counts are bucketed by order day: the day never decreases along the
# running order, so each (key, day) is numbered alone and earlier days' counts
# are added; orders without a day go last.
def day_bucket() -> F.Column:
    return F.coalesce(F.unix_date("order_day"), F.lit(2 ** 31 - 1))


def customer_features(orders: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Tenure at order time, mean basket, whole-history lifetime value and the
    running order count of the customer. Needs ``registrationdate`` (see
    ``enrich_orders``); all statuses count and a NULL customer is one group."""
    o = with_order_day(orders)
    per_customer = o.groupBy("customerid").agg(
        F.avg(F.col("finalamount").cast("double")).alias("average_basket_value"),
        F.sum("finalamount").cast("decimal(20,2)").alias("customer_lifetime_value"),
    )
    numbered = ranked(o, ["customerid"], RUNNING_ORDER, row_number="customer_order_count", bucket=day_bucket())
    return join_null_safe(numbered, per_customer, ["customerid"], "left").withColumn(
        "customer_tenure", F.greatest(F.datediff("order_day", "registrationdate"), F.lit(0))
    ).withColumn(
        # greatest() skips NULL, so a missing date must stay NULL explicitly.
        "customer_tenure", F.when(F.datediff("order_day", "registrationdate").isNotNull(), F.col("customer_tenure"))
    )


def restaurant_features(orders: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running order count of the restaurant, its rating, and its popularity:
    the competition rank of its order rows among restaurants of its city.
    Needs ``restaurant_city`` and ``restaurant_rating`` (see ``enrich_orders``)."""
    o = with_order_day(orders)
    per_restaurant = o.groupBy("restaurantid", "restaurant_city").agg(F.count(F.lit(1)).alias("_n"))
    popularity = ranked(per_restaurant, ["restaurant_city"], [Key("_n", desc=True)], rank="restaurant_popularity",
                        rows_per_bucket=rows_per_bucket).drop("_n")
    numbered = ranked(o, ["restaurantid"], RUNNING_ORDER, row_number="restaurant_order_count", bucket=day_bucket())
    return join_null_safe(numbered, popularity, ["restaurantid", "restaurant_city"], "left").withColumn(
        "restaurant_avg_rating", F.col("restaurant_rating").cast("double")
    )


def delivery_features(orders: DataFrame) -> DataFrame:
    """Partner's mean minutes, its ratio to the city mean (1.0 when either is
    missing or the city mean is 0), and the partner rating. Needs
    ``restaurant_city`` and ``partner_rating`` (see ``enrich_orders``)."""
    m = F.col("deliverytimeminutes").cast("double")
    per_partner = orders.groupBy("deliverypartnerid").agg(F.avg(m).alias("partner_avg_delivery_time"))
    per_city = orders.where(F.col("restaurant_city").isNotNull()).groupBy("restaurant_city").agg(F.avg(m).alias("_city_mean"))
    out = join_null_safe(orders, per_partner, ["deliverypartnerid"], "left").join(per_city, "restaurant_city", "left")
    ratio = F.when(F.col("_city_mean") != 0, F.col("partner_avg_delivery_time") / F.col("_city_mean"))
    return out.withColumns({
        "delivery_efficiency": F.coalesce(ratio, F.lit(1.0)),
        "partner_rating_impact": F.col("partner_rating").cast("double"),
    }).drop("_city_mean")


def weather_features(orders: DataFrame) -> DataFrame:
    """Rainfall (0 when missing), rain impact and weather severity. Needs
    ``rainfall`` and ``weathercondition`` (see ``enrich_orders``); without a
    condition column the severity equals the rain impact."""
    rain = F.coalesce(F.col("rainfall").cast("double"), F.lit(0.0))
    impact = F.when(rain < 2, 0).when(rain < 5, 3).when(rain < 10, 6).otherwise(10)
    out = orders.withColumns({"rainfall": rain, "rain_impact": impact})
    if "weathercondition" in orders.columns:
        return out.withColumn("weather_severity", _lookup(WEATHER_SEVERITY, F.col("weathercondition"), 2))
    return out.withColumn("weather_severity", F.col("rain_impact"))


def traffic_features(orders: DataFrame) -> DataFrame:
    """Traffic score by level (5 when unknown or missing) and its 0.8 impact."""
    level = F.col("trafficlevel") if "trafficlevel" in orders.columns else F.lit(None).cast("string")
    score = _lookup(TRAFFIC_SCORE, level, 5)
    return orders.withColumns({"traffic_score": score, "traffic_impact": score * 0.8})


def promotional_features(orders: DataFrame) -> DataFrame:
    """Discount as a percent of food cost, clipped to [0, 100], and coupon use."""
    d = F.coalesce(F.col("discount"), F.lit(0)).cast("double")
    cost = F.col("foodcost").cast("double")
    pct = (
        F.when(cost.isNull(), 0.0)
        .when(cost == 0, F.when(d > 0, 100.0).otherwise(0.0))
        .otherwise(F.least(F.greatest(d / cost * 100, F.lit(0.0)), F.lit(100.0)))
    )
    return orders.withColumns({
        "discount_percentage": pct,
        "promotion_used": F.col("couponcode").isNotNull().cast("int"),
    })


FEATURE_COLUMNS = [
    "hour_of_day", "peak_hour", "day_of_week", "is_weekend", "weekend_order", "month", "day_of_month", "quarter",
    "customer_tenure", "average_basket_value", "customer_lifetime_value", "customer_order_count",
    "restaurant_order_count", "restaurant_avg_rating", "restaurant_popularity",
    "partner_avg_delivery_time", "delivery_efficiency", "partner_rating_impact",
    "rainfall", "rain_impact", "weather_severity", "traffic_score", "traffic_impact",
    "discount_percentage", "promotion_used",
]


# The columns that a group of features reads, beside those it adds. No group reads what another one adds.
GROUPS = [
    (customer_features, ["orderid", "customerid", "order_day", "ordertime", "finalamount", "registrationdate"],
     ["customer_order_count", "average_basket_value", "customer_lifetime_value", "customer_tenure"]),
    (restaurant_features, ["orderid", "restaurantid", "order_day", "ordertime", "restaurant_city", "restaurant_rating"],
     ["restaurant_order_count", "restaurant_popularity", "restaurant_avg_rating"]),
    (delivery_features, ["deliverypartnerid", "deliverytimeminutes", "restaurant_city", "partner_rating"],
     ["partner_avg_delivery_time", "delivery_efficiency", "partner_rating_impact"]),
]


def engineer_all_features(enriched: DataFrame) -> DataFrame:
    """Temporal, customer, restaurant, delivery, weather, traffic and promotion
    features, in that order, on enriched orders (one row per order).

    The customer, restaurant and delivery groups shuffle their input several
    times (aggregates, numbering, joins back). They get only the columns that
    they read, and what they add is joined to the whole rows by a row number, so
    whole rows are shuffled once. The rows are written with that number first,
    since it would change if they were computed again.
    """
    whole = cut_lineage(with_order_day(enriched).withColumn("_row", F.monotonically_increasing_id()))
    out = temporal_features(whole)
    for group, reads, adds in GROUPS:
        out = out.join(group(whole.select("_row", *reads)).select("_row", *adds), "_row")
    out = out.transform(weather_features).transform(traffic_features).transform(promotional_features)
    return cut_lineage(out.select("restaurant_city", *[c for c in out.columns if c not in ("_row", "restaurant_city")]))


def featured_orders(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """Enriched orders with every feature; ``orders`` defaults to the raw table."""
    t = {n: read_table(spark, root, n, position=n != ORDERS) for n in
         ("customers", "restaurants", "delivery_partners", "weather", "traffic")}
    o = orders if orders is not None else read_table(spark, root, ORDERS)
    enriched = enrich_orders(o, t["customers"], t["restaurants"], t["delivery_partners"], t["weather"], t["traffic"], keep=True)
    return engineer_all_features(enriched)


def write_features(df: DataFrame, path: str) -> DataFrame:
    """Write the wide table and return it read back (the written copy cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- runners (spark, root)


def _parents(spark, root):
    return {n: read_table(spark, root, n, position=True) for n in ("customers", "restaurants", "delivery_partners")}


def run_enrich_orders(spark, root):
    p = _parents(spark, root)
    return enrich_orders(read_table(spark, root, ORDERS), p["customers"], p["restaurants"], p["delivery_partners"],
                         read_table(spark, root, "weather"), read_table(spark, root, "traffic"))


def run_temporal_features(spark, root):
    return temporal_features(read_table(spark, root, ORDERS)).select(
        "orderid", "hour_of_day", "peak_hour", "day_of_week", "is_weekend", "weekend_order", "month", "day_of_month", "quarter"
    )


def _context(spark, root):
    p = _parents(spark, root)
    return enrich_orders(read_table(spark, root, ORDERS), p["customers"], p["restaurants"], p["delivery_partners"],
                         read_table(spark, root, "weather"), read_table(spark, root, "traffic"), keep=True)


def run_customer_features(spark, root):
    return customer_features(_context(spark, root)).select(
        "orderid", "customerid", "customer_tenure", "average_basket_value", "customer_lifetime_value", "customer_order_count"
    )


def run_restaurant_features(spark, root):
    return restaurant_features(_context(spark, root)).select(
        "orderid", "restaurantid", "restaurant_order_count", "restaurant_avg_rating", "restaurant_popularity"
    )


def distance_prep_features(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Longest trip of each order and mean kitchen time of its restaurant.

    Trips shrink to one row per order and one per restaurant before the joins,
    so orders are neither repeated nor lost.
    """
    pickup, drop = ("pickuplatitude", "pickuplongitude"), ("droplatitude", "droplongitude")
    km = F.when(known_place(*pickup) & known_place(*drop), distance_km(*pickup, *drop))
    distance = trips.groupBy("orderid").agg(F.max(km).alias("distance_km"))
    kitchen = trips.groupBy("restaurantid").agg(F.avg("preparationminutes").alias("restaurant_prep_time"))
    return orders.select("orderid", "restaurantid").join(distance, "orderid", "left").join(
        kitchen, "restaurantid", "left").select("orderid", "restaurantid", "distance_km", "restaurant_prep_time")


def run_distance_prep_features(spark, root):
    return distance_prep_features(read_table(spark, root, ORDERS), read_table(spark, root, "delivery_trips"))


def run_delivery_features(spark, root):
    return delivery_features(_context(spark, root)).select(
        "orderid", "deliverypartnerid", "partner_avg_delivery_time", "delivery_efficiency", "partner_rating_impact"
    )


def run_weather_features(spark, root):
    return weather_features(_context(spark, root)).select("orderid", "rainfall", "rain_impact", "weather_severity")


def run_traffic_features(spark, root):
    return traffic_features(_context(spark, root)).select("orderid", "traffic_score", "traffic_impact")


def run_promotional_features(spark, root):
    return promotional_features(read_table(spark, root, ORDERS)).select("orderid", "discount_percentage", "promotion_used")


def run_engineer_all_features(spark, root, out_dir: str | None = None):
    return write_features(featured_orders(spark, root), out_dir or fresh_output(spark, "features"))
