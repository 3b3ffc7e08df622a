"""Business questions over the marketplace tables.

Revenue is ``sum(finalamount)``; "delivered" means ``orderstatus`` is exactly
``'Delivered'``. Each query keeps its own status filter: some count every
status. An order's city is its restaurant's city. Rows count as stored, so a
repeated order row or a restaurant id stored twice multiplies rows, as a join
over the raw tables would.

Orders are the fact table and can be skewed (one restaurant or customer may
hold a large share of them). Queries that group by a dimension therefore
pre-aggregate orders by the foreign key first: the partial aggregate runs
map-side, so no task ever receives a hot key's raw rows, and the join then
touches one row per key instead of one per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.expressions import mean_half_up, parse_day, pct_half_up
from tiffin.operators.keys import join_null_safe
from tiffin.operators.ranking import DEFAULT_ROWS_PER_BUCKET, Key, neighbours, ranked
from tiffin.sources.tables import ORDERS, read_table

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
DEFAULT_AS_OF = "2025-01-01"


def _date(value) -> F.Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("orderstatus") == DELIVERED)


def _money(c: str, scale: str = "decimal(20,2)") -> F.Column:
    return F.col(c).cast(scale)


# ---------------------------------------------------------------- revenue


def top_restaurants_recent(orders: DataFrame, restaurants: DataFrame, as_of=DEFAULT_AS_OF,
                           months: int = 6, k: int = 10) -> DataFrame:
    """Top ``k`` restaurants by delivered revenue from ``as_of - months`` on."""
    since = F.add_months(_date(as_of), -months)
    per_restaurant = (
        _delivered(orders)
        .where(parse_day("orderdate") >= since)
        .groupBy("restaurantid")
        .agg(F.sum("finalamount").alias("rev"), F.count("orderid").alias("n"))
    )
    grouped = (
        restaurants.select("restaurantid", "restaurantname", "city")
        .join(per_restaurant, "restaurantid")
        .groupBy("restaurantid", "restaurantname", "city")
        .agg(F.sum("rev").alias("total_revenue"), F.sum("n").alias("total_orders"))
    )
    return (
        grouped.select(
            "restaurantid", "restaurantname", "city",
            _money("total_revenue"), F.col("total_orders").cast("bigint"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "restaurantid",
                 F.col("restaurantname").asc_nulls_last(), F.col("city").asc_nulls_last())
        .limit(k)
    )


def delivery_time_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Mean delivery minutes and order rows per restaurant city, slowest first."""
    per_restaurant = (
        orders.where(F.col("deliverytimeminutes").isNotNull())
        .groupBy("restaurantid")
        .agg(F.sum("deliverytimeminutes").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    per_city = (
        restaurants.select("restaurantid", "city")
        .join(per_restaurant, "restaurantid")
        .groupBy("city")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    )
    return per_city.select(
        "city",
        mean_half_up("s", "n").alias("avg_delivery_time"),
        F.col("n").cast("bigint").alias("order_count"),
    ).orderBy(F.col("avg_delivery_time").desc_nulls_last(), F.col("city").asc_nulls_last())


def popular_cuisines(orders: DataFrame, restaurants: DataFrame, min_orders: int = 500,
                     min_rating: float = 4.0) -> DataFrame:
    """Cuisines with more than ``min_orders`` delivered orders and an
    order-weighted restaurant rating above ``min_rating`` (both strict)."""
    per_restaurant = _delivered(orders).groupBy("restaurantid").agg(F.count("orderid").alias("n"))
    rated = F.col("rating").isNotNull()
    per_cuisine = (
        restaurants.select("restaurantid", "cuisine", "rating")
        .join(per_restaurant, "restaurantid")
        .groupBy("cuisine")
        .agg(
            F.sum("n").alias("delivered_orders"),
            F.sum(F.when(rated, F.col("rating") * F.col("n"))).alias("rating_sum"),
            F.sum(F.when(rated, F.col("n"))).alias("rating_n"),
        )
        .withColumn("mean", F.try_divide(F.col("rating_sum").cast("decimal(30,1)"), F.col("rating_n")))
    )
    return per_cuisine.where(
        (F.col("delivered_orders") > min_orders) & (F.col("mean") > F.lit(str(min_rating)).cast("decimal(10,4)"))
    ).select(
        "cuisine",
        F.col("delivered_orders").cast("bigint"),
        F.round("mean", 2).cast("double").alias("avg_cuisine_rating"),
    ).orderBy(F.col("delivered_orders").desc(), F.col("cuisine").asc_nulls_last())


def cancellation_by_cuisine(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Cancelled orders, all orders and the cancellation rate per cuisine."""
    per_restaurant = orders.groupBy("restaurantid").agg(
        F.count_if(F.col("orderstatus") == CANCELLED).alias("c"), F.count(F.lit(1)).alias("n")
    )
    per_cuisine = (
        restaurants.select("restaurantid", "cuisine")
        .join(per_restaurant, "restaurantid")
        .groupBy("cuisine")
        .agg(F.sum("c").alias("c"), F.sum("n").alias("n"))
    )
    return per_cuisine.select(
        "cuisine",
        F.col("c").cast("bigint").alias("cancelled_orders"),
        F.col("n").cast("bigint").alias("total_orders"),
        pct_half_up("c", "n").alias("cancellation_rate_pct"),
    ).orderBy(F.col("cancellation_rate_pct").desc_nulls_last(), F.col("cuisine").asc_nulls_last())


# ---------------------------------------------------------------- joins


def order_details(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` joined rows of orders with customer and restaurant names.

    The join of all orders is never built: the narrow key columns are
    semi-joined to both parents, only order rows up to the ``limit``-th
    surviving order id are kept, and those few rows are joined in full.
    """
    keys = (
        orders.select("orderid", "customerid", "restaurantid")
        .join(customers.select("customerid"), "customerid", "left_semi")
        .join(restaurants.select("restaurantid"), "restaurantid", "left_semi")
    )
    cut = keys.select("orderid").orderBy("orderid").limit(limit).agg(F.max("orderid").alias("_cut"))
    head = orders.join(F.broadcast(cut), F.col("orderid") <= F.col("_cut")).drop("_cut")
    joined = (
        head.select("orderid", "customerid", "restaurantid", "finalamount", "orderstatus")
        .join(customers.select("customerid", F.col("name").alias("customer_name")), "customerid")
        .join(restaurants.select("restaurantid", "restaurantname"), "restaurantid")
    )
    return joined.select("orderid", "customer_name", "restaurantname", "finalamount", "orderstatus").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("orderid", "customer_name", "restaurantname", "finalamount", "orderstatus")]
    ).limit(limit)


def restaurant_feedback(restaurants: DataFrame, orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every restaurant with its feedback rows and mean customer rating."""
    per_order = feedback.groupBy("orderid").agg(
        F.count("feedbackid").alias("fc"),
        F.sum("customerrating").alias("rs"),
        F.count("customerrating").alias("rc"),
    )
    per_restaurant = (
        orders.select("orderid", "restaurantid")
        .join(per_order, "orderid")
        .groupBy("restaurantid")
        .agg(F.sum("fc").alias("fc"), F.sum("rs").alias("rs"), F.sum("rc").alias("rc"))
    )
    grouped = (
        restaurants.select("restaurantid", "restaurantname")
        .join(per_restaurant, "restaurantid", "left")
        .groupBy("restaurantid", "restaurantname")
        .agg(F.sum("fc").alias("fc"), F.sum("rs").alias("rs"), F.sum("rc").alias("rc"))
    )
    return grouped.select(
        "restaurantid",
        "restaurantname",
        F.coalesce(F.col("fc"), F.lit(0)).cast("bigint").alias("feedback_count"),
        mean_half_up("rs", F.when(F.col("rc") > 0, F.col("rc"))).alias("avg_customer_rating"),
    ).orderBy("restaurantid", F.col("restaurantname").asc_nulls_last())


def payments_with_orders(payments: DataFrame, orders: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` payments with their order's amount and status; orphans kept."""
    cut = payments.select("paymentid").orderBy("paymentid").limit(limit).agg(F.max("paymentid").alias("_cut"))
    head = payments.join(F.broadcast(cut), F.col("paymentid") <= F.col("_cut")).drop("_cut")
    joined = head.select("paymentid", "orderid", "paymentstatus").join(
        orders.select("orderid", "finalamount", "orderstatus"), "orderid", "left"
    )
    return joined.select("paymentid", "orderid", "paymentstatus", "finalamount", "orderstatus").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("paymentid", "finalamount", "orderstatus", "paymentstatus")]
    ).limit(limit)


def partner_pairs(partners: DataFrame, gap: float = 20, limit: int = 100,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """First ``limit`` same-city partner pairs (a < b) whose stored mean
    delivery times differ by more than ``gap``.

    All pairs of a city grow quadratically, so they are never formed. Each
    row first learns whether any later id of its city is far enough away,
    from the min and max time over later ids (per id-range bucket, then
    inside the bucket). Only the first rows that have a partner are then
    paired, and the pairing stops at ``limit``.
    """
    p = partners.where(F.col("city").isNotNull() & F.col("averagedeliverytime").isNotNull()).select(
        F.col("deliverypartnerid").alias("id"), "city", F.col("averagedeliverytime").alias("t")
    )
    stats = p.groupBy("city").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("n"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(rows_per_bucket))).cast("int")
    span = (F.col("hi") - F.col("lo")).cast("double")
    bucketed = p.join(stats, "city").withColumn(
        "b",
        F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("id") - F.col("lo")).cast("double") / span * nb).cast("int"), nb - 1)
        ),
    ).drop("lo", "hi", "n")
    per_bucket = bucketed.groupBy("city", "b").agg(F.min("t").alias("bmin"), F.max("t").alias("bmax"))
    later_buckets = Window.partitionBy("city").orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    suffix = per_bucket.select(
        "city", "b", F.min("bmin").over(later_buckets).alias("smin"), F.max("bmax").over(later_buckets).alias("smax")
    )
    # From the largest id down, so the window only ever grows and each row is added once.
    later_ids = Window.partitionBy("city", "b").orderBy(F.desc("id")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = (
        bucketed.withColumn("lmin", F.min("t").over(later_ids))
        .withColumn("lmax", F.max("t").over(later_ids))
        .join(suffix, ["city", "b"])
    )
    later_min = F.least("lmin", "smin")
    later_max = F.greatest("lmax", "smax")
    firsts = flagged.where((later_max - F.col("t") > gap) | (F.col("t") - later_min > gap)).select("id", "city", "t")
    cut = firsts.select("id").orderBy("id").limit(limit).agg(F.max("id").alias("_cut"))
    a = firsts.join(F.broadcast(cut), F.col("id") <= F.col("_cut")).select(
        F.col("id").alias("partner_a"), F.col("city").alias("a_city"), F.col("t").alias("a_avg_time")
    )
    b = p.select(F.col("id").alias("partner_b"), "city", F.col("t").alias("b_avg_time"))
    pairs = a.join(b, (F.col("a_city") == F.col("city")) & (F.col("partner_a") < F.col("partner_b"))).where(
        F.abs(F.col("a_avg_time") - F.col("b_avg_time")) > gap
    )
    return pairs.select("partner_a", "partner_b", "city", "a_avg_time", "b_avg_time").orderBy(
        "partner_a", "partner_b", "a_avg_time", "b_avg_time"
    ).limit(limit)


def attention_list(restaurants: DataFrame, partners: DataFrame, below: float = 3.0) -> DataFrame:
    """Distinct restaurants and partners rated under ``below``."""
    r = restaurants.where(F.col("rating") < below).select(
        F.col("restaurantid").alias("entity_id"), F.col("restaurantname").alias("entity_name"),
        F.lit("Restaurant").alias("entity_type"), "rating",
    )
    d = partners.where(F.col("rating") < below).select(
        F.col("deliverypartnerid").alias("entity_id"), F.col("name").alias("entity_name"),
        F.lit("DeliveryPartner").alias("entity_type"), "rating",
    )
    return r.unionByName(d).distinct()


# ---------------------------------------------------------------- classification


def delivery_tiers(orders: DataFrame) -> DataFrame:
    """Delivery tier of every order row."""
    m = F.col("deliverytimeminutes")
    tier = (
        F.when(m.isNull(), "Unknown").when(m <= 20, "Fast").when(m <= 40, "On Time")
        .when(m <= 60, "Delayed").otherwise("Severely Delayed")
    )
    return orders.select("orderid", "deliverytimeminutes", tier.alias("delivery_tier"))


def customer_value_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime spend and value segment of every ordering customer."""
    per_customer = orders.groupBy("customerid").agg(F.sum("finalamount").alias("s"))
    grouped = (
        customers.select("customerid", "name")
        .join(per_customer, "customerid")
        .groupBy("customerid", "name")
        .agg(F.sum("s").alias("lifetime_spend"))
    )
    spend = F.col("lifetime_spend")
    segment = (
        F.when(spend >= 20000, "Platinum").when(spend >= 10000, "Gold").when(spend >= 3000, "Silver").otherwise("Bronze")
    )
    return grouped.select("customerid", "name", _money("lifetime_spend").alias("lifetime_spend"), segment.alias("value_segment"))


# ---------------------------------------------------------------- subqueries


def above_average_cost(restaurants: DataFrame) -> DataFrame:
    """Restaurant rows whose cost for two is strictly above the mean of all rows.

    Compared as ``cost * n > total`` so the mean is never rounded.
    """
    totals = restaurants.agg(F.sum("averagecost").alias("_t"), F.count("averagecost").alias("_n"))
    return (
        restaurants.crossJoin(F.broadcast(totals))
        .where(F.col("averagecost") * F.col("_n") > F.col("_t"))
        .select("restaurantid", "restaurantname", "averagecost")
    )


def _latest_order_key(orders: DataFrame) -> F.Column:
    """Orders by day, then time text, then id, all descending with NULL first."""
    day = parse_day("orderdate")
    return F.struct(
        day.isNull().alias("d0"), day.alias("d"), F.col("ordertime").isNull().alias("t0"),
        F.col("ordertime").alias("t"), F.col("orderid").alias("o"), F.col("orderstatus").alias("s"),
    )


def last_order_cancelled(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer rows whose most recent order is Cancelled."""
    latest = (
        orders.groupBy("customerid")
        .agg(F.max_by("orderstatus", _latest_order_key(orders)).alias("last_status"))
        .where(F.col("last_status") == CANCELLED)
        .select("customerid")
    )
    return customers.join(latest, "customerid", "left_semi").select("customerid", "name")


def monthly_city_revenue(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Delivered revenue per city and month, with the city's previous month with data."""
    per_restaurant_month = (
        _delivered(orders)
        .withColumn("order_month", F.trunc(parse_day("orderdate"), "month"))
        .groupBy("restaurantid", "order_month")
        .agg(F.sum("finalamount").alias("rev"))
    )
    per_city = (
        restaurants.select("restaurantid", "city")
        .join(per_restaurant_month, "restaurantid")
        .groupBy("city", "order_month")
        .agg(F.sum("rev").alias("revenue"))
    )
    # One row per city and month: a small table, ordered per city.
    w = Window.partitionBy("city").orderBy(F.col("order_month").asc_nulls_last())
    return per_city.select(
        "city", "order_month", _money("revenue").alias("revenue"),
        _money("revenue").alias("_r"),
    ).withColumn("prev_month_revenue", F.lag("_r").over(w)).drop("_r")


def repeat_segments(orders: DataFrame) -> DataFrame:
    """Customers with exactly one order row against those with more."""
    per_customer = orders.groupBy("customerid").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_customer.select(F.when(F.col("n") == 1, "One-Time").otherwise("Repeat").alias("segment"))
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("num_customers"))
    )


# ---------------------------------------------------------------- windows


def _delivered_revenue_per_restaurant(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    per_restaurant = _delivered(orders).groupBy("restaurantid").agg(F.sum("finalamount").alias("rev"))
    return (
        restaurants.select("restaurantid", "restaurantname", "city")
        .join(per_restaurant, "restaurantid")
        .groupBy("restaurantid", "restaurantname", "city")
        .agg(_money_sum("rev").alias("total_revenue"))
    )


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast("decimal(20,2)")


def restaurant_city_ranks(orders: DataFrame, restaurants: DataFrame,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Delivered revenue per restaurant with row number, rank and dense rank in its city."""
    base = _delivered_revenue_per_restaurant(orders, restaurants)
    order = [Key("total_revenue", desc=True, nulls_first=True), Key("restaurantid"), Key("restaurantname")]
    out = ranked(base, ["city"], order, row_number="row_num", rank="rank_num", dense_rank="dense_rank_num",
                 rows_per_bucket=rows_per_bucket, rank_by=1)
    return out.select("restaurantid", "restaurantname", "city", "total_revenue", "row_num", "rank_num", "dense_rank_num")


def top_restaurants_per_city(orders: DataFrame, restaurants: DataFrame, k: int = 3,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Restaurants ranked in the top ``k`` of their city; ties may add rows."""
    base = _delivered_revenue_per_restaurant(orders, restaurants)
    out = ranked(base, ["city"], [Key("total_revenue", desc=True, nulls_first=True)], rank="city_rank",
                 rows_per_bucket=rows_per_bucket)
    return out.where(F.col("city_rank") <= k).select("restaurantid", "restaurantname", "city", "total_revenue", "city_rank")


def order_value_changes(orders: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each delivered order with the customer's previous and next delivered amounts."""
    rows = _delivered(orders).select("customerid", "orderid", parse_day("orderdate").alias("order_day"), "finalamount")
    order = [Key("order_day", nulls_first=False), Key("orderid"), Key("finalamount", nulls_first=False)]
    out = neighbours(rows, ["customerid"], order, "finalamount", previous="previous_order_amount",
                     following="next_order_amount", rows_per_bucket=rows_per_bucket)
    return out.select(
        "customerid", "orderid", "order_day", "finalamount", "previous_order_amount", "next_order_amount",
        (F.col("finalamount") - F.col("previous_order_amount")).cast("decimal(11,2)").alias("change_vs_previous"),
    )


def customer_recency(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last order day per customer, days since, and a global staleness rank.

    The rank is taken over the per-day customer counts: one row per distinct
    last-order day, a table bounded by the calendar, not by customers.
    """
    last = orders.groupBy("customerid").agg(F.max(parse_day("orderdate")).alias("last_order_date"))
    per_day = last.groupBy("last_order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("last_order_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_day.select(
        "last_order_date", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("recency_rank")
    )
    return join_null_safe(last, F.broadcast(ranks), ["last_order_date"]).select(
        "customerid",
        "last_order_date",
        F.datediff(_date(as_of), F.col("last_order_date")).alias("days_since_last_order"),
        "recency_rank",
    )


# ---------------------------------------------------------------- views


def order_base(orders: DataFrame, customers: DataFrame, restaurants: DataFrame, partners: DataFrame,
               view: str | None = "order_base") -> DataFrame:
    """Wide order view with customer and restaurant city, cuisine, ratings and vehicle."""
    out = (
        orders.select("orderid", "customerid", "restaurantid", "deliverypartnerid", "orderdate", "ordertime",
                      "deliverytimeminutes", "finalamount", "orderstatus")
        .join(customers.select("customerid", F.col("city").alias("customer_city")), "customerid")
        .join(restaurants.select("restaurantid", F.col("city").alias("restaurant_city"), "cuisine",
                                 F.col("rating").alias("restaurant_rating")), "restaurantid")
        .join(partners.select("deliverypartnerid", "vehicletype", F.col("rating").alias("partner_rating")),
              "deliverypartnerid")
        .select("orderid", "customerid", "restaurantid", "deliverypartnerid", "orderdate", "ordertime",
                "deliverytimeminutes", "finalamount", "orderstatus", "customer_city", "restaurant_city", "cuisine",
                "restaurant_rating", "vehicletype", "partner_rating")
    )
    if view:
        out.createOrReplaceTempView(view)
    return out


def restaurant_scorecard(restaurants: DataFrame, orders: DataFrame, view: str | None = "restaurant_scorecard") -> DataFrame:
    """Per restaurant: orders, cancellations, cancellation rate and mean minutes."""
    per_restaurant = orders.groupBy("restaurantid").agg(
        F.count("orderid").alias("n"),
        F.count_if(F.col("orderstatus") == CANCELLED).alias("c"),
        F.sum("deliverytimeminutes").alias("s"),
        F.count("deliverytimeminutes").alias("m"),
    )
    grouped = (
        restaurants.select("restaurantid", "restaurantname", "city", "rating")
        .join(per_restaurant, "restaurantid", "left")
        .groupBy("restaurantid", "restaurantname", "city", "rating")
        .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("s").alias("s"), F.sum("m").alias("m"))
    )
    out = grouped.select(
        "restaurantid", "restaurantname", "city", "rating",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("cancelled_orders"),
        pct_half_up(F.coalesce("c", F.lit(0)), F.coalesce("n", F.lit(0))).alias("cancellation_rate_pct"),
        mean_half_up("s", F.when(F.col("m") > 0, F.col("m"))).alias("avg_delivery_time"),
    )
    if view:
        out.createOrReplaceTempView(view)
    return out


# ---------------------------------------------------------------- calendar


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Order rows and revenue per weekday, Monday first."""
    day = parse_day("orderdate")
    per_day = orders.groupBy(day.alias("d")).agg(F.count(F.lit(1)).alias("n"), F.sum("finalamount").alias("r"))
    out = (
        per_day.groupBy(
            F.date_format("d", "EEEE").alias("day_of_week"), (F.weekday("d") + 1).alias("weekday_number")
        )
        .agg(F.sum("n").cast("bigint").alias("order_count"), _money_sum("r").alias("total_revenue"))
    )
    return out.orderBy(F.col("weekday_number").asc_nulls_last())


def quarterly_revenue(orders: DataFrame) -> DataFrame:
    """Delivered revenue per calendar year and quarter."""
    day = parse_day("orderdate")
    return (
        _delivered(orders)
        .groupBy(F.year(day).alias("order_year"), F.quarter(day).alias("order_quarter"))
        .agg(_money_sum("finalamount").alias("revenue"))
        .orderBy(F.col("order_year").asc_nulls_last(), F.col("order_quarter").asc_nulls_last())
    )


def customer_tenure(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days from registration to ``as_of`` for every customer row."""
    return customers.select(
        "customerid", "registrationdate", F.datediff(_date(as_of), F.col("registrationdate")).alias("tenure_days")
    )


# ---------------------------------------------------------------- context joins


def _orders_per_city_day(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Order minutes sums and counts per restaurant city and order day."""
    per_restaurant_day = orders.groupBy("restaurantid", parse_day("orderdate").alias("date")).agg(
        F.sum("deliverytimeminutes").alias("s"), F.count("deliverytimeminutes").alias("m"), F.count(F.lit(1)).alias("n")
    )
    return (
        restaurants.select("restaurantid", "city")
        .join(per_restaurant_day, "restaurantid")
        .groupBy("city", "date")
        .agg(F.sum("s").alias("s"), F.sum("m").alias("m"), F.sum("n").alias("n"))
    )


def delivery_by_weather(orders: DataFrame, restaurants: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean minutes and joined order rows per weather condition of the city-day.

    An order repeats once per reading of its city-day, as the join defines.
    """
    per_city_day = _orders_per_city_day(orders, restaurants)
    readings = weather.groupBy("city", "date", "weathercondition").agg(F.count(F.lit(1)).alias("k"))
    joined = per_city_day.join(readings, ["city", "date"])
    out = joined.groupBy("weathercondition").agg(
        F.sum(F.col("s") * F.col("k")).alias("s"), F.sum(F.col("m") * F.col("k")).alias("m"),
        F.sum(F.col("n") * F.col("k")).alias("n"),
    )
    return out.select(
        "weathercondition",
        mean_half_up("s", F.when(F.col("m") > 0, F.col("m"))).alias("avg_delivery_time"),
        F.col("n").cast("bigint").alias("order_count"),
    )


def delivery_by_traffic(orders: DataFrame, restaurants: DataFrame, traffic: DataFrame) -> DataFrame:
    """Mean minutes and joined order rows per traffic level of the city-day."""
    per_city_day = _orders_per_city_day(orders, restaurants)
    readings = traffic.groupBy("city", "date", "trafficlevel").agg(F.count(F.lit(1)).alias("k"))
    joined = per_city_day.join(readings, ["city", "date"])
    out = joined.groupBy("trafficlevel").agg(
        F.sum(F.col("s") * F.col("k")).alias("s"), F.sum(F.col("m") * F.col("k")).alias("m"),
        F.sum(F.col("n") * F.col("k")).alias("n"),
    )
    return out.select(
        "trafficlevel",
        mean_half_up("s", F.when(F.col("m") > 0, F.col("m"))).alias("avg_delivery_time"),
        F.col("n").cast("bigint").alias("order_count"),
    )


def coupon_performance(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, discount and revenue per campaign and exact coupon code."""
    per_code = orders.where(F.col("couponcode").isNotNull()).groupBy("couponcode").agg(
        F.count("orderid").alias("n"), F.sum("discount").alias("d"), F.sum("finalamount").alias("r")
    )
    joined = F.broadcast(promotions.select("campaignname", "couponcode")).join(per_code, "couponcode")
    return joined.groupBy("campaignname", "couponcode").agg(
        F.sum("n").cast("bigint").alias("orders_using_coupon"),
        F.sum("d").cast("decimal(18,2)").alias("total_discount_value"),
        F.sum("r").cast("decimal(20,2)").alias("revenue_from_coupon_orders"),
    )


def partner_leaderboard(partners: DataFrame, tiles: int = 10, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Partners in the first of ``tiles`` equal tiles by deliveries, then rating.

    Tile 1 holds the first ``ceil(n / tiles)`` rows; positions come from the
    distributed ranking, not from one global window.
    """
    n = partners.agg(F.count(F.lit(1)).alias("_n"))
    order = [Key("completeddeliveries", desc=True, nulls_first=True), Key("rating", desc=True, nulls_first=True),
             Key("deliverypartnerid"), Key("name"), Key("city")]
    numbered = ranked(partners, [], order, row_number="_rn", rows_per_bucket=rows_per_bucket)
    return (
        numbered.crossJoin(F.broadcast(n))
        .where(F.col("_rn") <= F.ceil(F.col("_n") / F.lit(tiles)))
        .select("deliverypartnerid", "name", "city", "rating", "completeddeliveries", F.lit(1).alias("decile"))
    )


# ---------------------------------------------------------------- runners (spark, root)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_top_restaurants_recent(spark, root):
    return top_restaurants_recent(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_delivery_time_by_city(spark, root):
    return delivery_time_by_city(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_popular_cuisines(spark, root):
    return popular_cuisines(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_cancellation_by_cuisine(spark, root):
    return cancellation_by_cuisine(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_order_details(spark, root):
    return order_details(_t(spark, root, ORDERS), _t(spark, root, "customers"), _t(spark, root, "restaurants"))


def run_restaurant_feedback(spark, root):
    return restaurant_feedback(_t(spark, root, "restaurants"), _t(spark, root, ORDERS), _t(spark, root, "customer_feedback"))


def run_payments_with_orders(spark, root):
    return payments_with_orders(_t(spark, root, "payments"), _t(spark, root, ORDERS))


def run_partner_pairs(spark, root):
    return partner_pairs(_t(spark, root, "delivery_partners"))


def run_attention_list(spark, root):
    return attention_list(_t(spark, root, "restaurants"), _t(spark, root, "delivery_partners"))


def run_delivery_tiers(spark, root):
    return delivery_tiers(_t(spark, root, ORDERS))


def run_customer_value_segments(spark, root):
    return customer_value_segments(_t(spark, root, "customers"), _t(spark, root, ORDERS))


def run_above_average_cost(spark, root):
    return above_average_cost(_t(spark, root, "restaurants"))


def run_last_order_cancelled(spark, root):
    return last_order_cancelled(_t(spark, root, "customers"), _t(spark, root, ORDERS))


def run_monthly_city_revenue(spark, root):
    return monthly_city_revenue(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_repeat_segments(spark, root):
    return repeat_segments(_t(spark, root, ORDERS))


def run_restaurant_city_ranks(spark, root):
    return restaurant_city_ranks(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_top_restaurants_per_city(spark, root):
    return top_restaurants_per_city(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_order_value_changes(spark, root):
    return order_value_changes(_t(spark, root, ORDERS))


def run_customer_recency(spark, root):
    return customer_recency(_t(spark, root, ORDERS))


def run_order_base(spark, root):
    return order_base(_t(spark, root, ORDERS), _t(spark, root, "customers"), _t(spark, root, "restaurants"),
                      _t(spark, root, "delivery_partners"))


def run_restaurant_scorecard(spark, root):
    return restaurant_scorecard(_t(spark, root, "restaurants"), _t(spark, root, ORDERS))


def run_orders_by_weekday(spark, root):
    return orders_by_weekday(_t(spark, root, ORDERS))


def run_quarterly_revenue(spark, root):
    return quarterly_revenue(_t(spark, root, ORDERS))


def run_customer_tenure(spark, root):
    return customer_tenure(_t(spark, root, "customers"))


def run_delivery_by_weather(spark, root):
    return delivery_by_weather(_t(spark, root, ORDERS), _t(spark, root, "restaurants"), _t(spark, root, "weather"))


def run_delivery_by_traffic(spark, root):
    return delivery_by_traffic(_t(spark, root, ORDERS), _t(spark, root, "restaurants"), _t(spark, root, "traffic"))


def run_coupon_performance(spark, root):
    return coupon_performance(_t(spark, root, "promotions"), _t(spark, root, ORDERS))


def run_partner_leaderboard(spark, root):
    return partner_leaderboard(_t(spark, root, "delivery_partners"))
