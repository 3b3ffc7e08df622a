"""Exploratory statistics: the tables behind the usual charts.

All statuses count unless stated; NULL group keys are dropped. Quantiles are
exact (linear interpolation at ``q * (n - 1)``) and come from per-value
histograms for small-domain columns such as minutes, or from distributed
positions for money; ``approx_delivery_quantiles`` offers a mergeable sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.expressions import hms_hour, parse_day, safe_corr
from tiffin.operators.keys import first_values
from tiffin.operators.quantiles import histogram_quantiles, positional_quantiles
from tiffin.sources.tables import ORDERS, read_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _revenue(c: str = "finalamount") -> F.Column:
    return F.sum(c).cast("decimal(20,2)")


def top_restaurants_all_time(orders: DataFrame, restaurants: DataFrame, k: int = 10) -> DataFrame:
    """Ten restaurant ids with the highest revenue over all orders, with the
    name of each id's first stored restaurant row."""
    top = (
        orders.where(F.col("restaurantid").isNotNull())
        .groupBy("restaurantid")
        .agg(_revenue().alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), "restaurantid")
        .limit(k)
    )
    names = first_values(restaurants, "restaurantid", ["restaurantname"])
    return top.join(names, "restaurantid", "left").select("restaurantid", "restaurantname", "total_revenue")


def _per_restaurant(orders: DataFrame, **aggs) -> DataFrame:
    return orders.groupBy("restaurantid").agg(*[e.alias(n) for n, e in aggs.items()])


def revenue_by_cuisine(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Revenue and joined order rows per cuisine, highest revenue first."""
    per_r = _per_restaurant(orders, r=F.sum("finalamount"), n=F.count(F.lit(1)))
    return (
        restaurants.where(F.col("cuisine").isNotNull()).select("restaurantid", "cuisine")
        .join(per_r, "restaurantid")
        .groupBy("cuisine")
        .agg(_revenue("r").alias("revenue"), F.sum("n").cast("bigint").alias("order_rows"))
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per month, the mean over months and the best month (earliest on ties)."""
    per_month = (
        orders.select(F.trunc(parse_day("orderdate"), "month").alias("order_month"), "finalamount")
        .where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(_revenue().alias("revenue"))
    )
    # One row per calendar month: the window and the scalar stay tiny.
    stats = per_month.agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_monthly_revenue"),
        F.min_by("order_month", F.struct((-F.col("revenue")).alias("r"), F.col("order_month").alias("m"))).alias("_best"),
    )
    return (
        per_month.crossJoin(F.broadcast(stats))
        .select(
            "order_month", "revenue", "avg_monthly_revenue",
            F.when(F.col("order_month") == F.col("_best"), 1).otherwise(0).alias("is_best_month"),
        )
        .orderBy("order_month")
    )


def city_revenue_share(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Revenue per restaurant city and its percent of the total over these cities."""
    per_r = _per_restaurant(orders, r=F.sum("finalamount"))
    per_city = (
        restaurants.where(F.col("city").isNotNull()).select("restaurantid", "city")
        .join(per_r, "restaurantid")
        .groupBy("city")
        .agg(_revenue("r").alias("revenue"))
    )
    total = per_city.agg(F.sum("revenue").alias("_total"))
    return per_city.crossJoin(F.broadcast(total)).select(
        "city", "revenue", (F.col("revenue").cast("double") / F.col("_total").cast("double") * 100).alias("revenue_pct")
    ).orderBy(F.col("revenue").desc_nulls_last())


def histogram(df: DataFrame, value: str, bins: int, series: str) -> DataFrame:
    """Equal-width bins over [min, max], left-closed, the last closed at max;
    a constant column is widened by 0.5 each way. Empty bins give 0."""
    v = F.col(value).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("_mn"), F.max("v").alias("_mx")).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / bins

    def edge(i):
        return F.col("lo") + i * width

    raw = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when((idx > 0) & (F.col("v") < edge(idx)), idx - 1)
        .when((idx < bins - 1) & (F.col("v") >= edge(idx + 1)), idx + 1)
        .otherwise(idx)
    )
    counts = vals.crossJoin(F.broadcast(rng)).select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            F.lit(series).alias("series"), "bin", edge(F.col("bin")).alias("bin_start"), edge(F.col("bin") + 1).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def value_histograms(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Histograms of delivery time, order value, customer lifetime value (50
    bins each) and restaurant rating (20 bins)."""
    ltv = orders.groupBy("customerid").agg(F.sum("finalamount").alias("ltv"))
    parts = [
        histogram(orders, "deliverytimeminutes", 50, "delivery_time"),
        histogram(orders, "finalamount", 50, "order_value"),
        histogram(ltv, "ltv", 50, "lifetime_value"),
        histogram(restaurants, "rating", 20, "restaurant_rating"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_numeric(orders: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of minutes and amount."""
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    parts = []
    for name, quant in (("deliverytimeminutes", histogram_quantiles), ("finalamount", positional_quantiles)):
        v = F.col(name).cast("double")
        moments = orders.agg(
            F.count(name).alias("count"), F.avg(v).alias("mean"),
            F.when(F.count(name) >= 2, F.stddev_samp(v)).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        )
        q = quant(orders.select(v.alias("x")), [], "x", qs).drop("n")
        parts.append(
            moments.crossJoin(q).select(
                F.lit(name).alias("column_name"), F.col("count").cast("bigint"), "mean", "std", "min", "p25", "p50", "p75", "max"
            )
        )
    return parts[0].unionByName(parts[1])


def _minutes_by_city(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """(city, minutes, rows) histogram of joined rows, NULL minutes and city dropped."""
    per_r = (
        orders.where(F.col("deliverytimeminutes").isNotNull())
        .groupBy("restaurantid", "deliverytimeminutes")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        restaurants.where(F.col("city").isNotNull()).select("restaurantid", "city")
        .join(per_r, "restaurantid")
        .groupBy("city", "deliverytimeminutes")
        .agg(F.sum("c").alias("c"))
    )


def delivery_box_stats(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per city: n, mean, quartiles, whiskers at the furthest values within
    1.5 IQR of the box, and the outlier count."""
    h = _minutes_by_city(orders, restaurants)
    q = histogram_quantiles(h, ["city"], "deliverytimeminutes", QUARTILES, weight="c")
    m = F.col("deliverytimeminutes").cast("double")
    j = h.join(q, "city").withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    stats = j.groupBy("city", "n", "q1", "median", "q3", "iqr").agg(
        (F.sum(m * F.col("c")) / F.sum("c")).alias("mean"),
        F.min(F.when(m >= lo, m)).alias("lower_whisker"),
        F.max(F.when(m <= hi, m)).alias("upper_whisker"),
        F.sum(F.when((m < lo) | (m > hi), F.col("c")).otherwise(0)).cast("bigint").alias("outliers"),
    )
    return stats.select("city", "n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_delivery_quantiles(orders: DataFrame, restaurants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact n and sketch estimates of the quartiles.

    ``percentile_approx`` keeps a bounded, mergeable summary per group, so it
    suits groups far too large for exact ranks; each estimate is an actual
    value whose rank is within about ``n / accuracy`` of the exact one.
    """
    rows = (
        orders.where(F.col("deliverytimeminutes").isNotNull()).select("restaurantid", "deliverytimeminutes")
        .join(restaurants.where(F.col("city").isNotNull()).select("restaurantid", "city"), "restaurantid")
    )
    est = F.percentile_approx("deliverytimeminutes", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), est.alias("_q")).select(
        "city", "n", F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Order rows per hour (``HH:mm:ss`` times only) and the peak hour."""
    per_hour = orders.select(hms_hour("ordertime").alias("hour")).where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    peak = per_hour.agg(F.min_by("hour", F.struct(-F.col("order_count"), F.col("hour"))).alias("_peak"))
    return per_hour.crossJoin(F.broadcast(peak)).select(
        "hour", "order_count", F.when(F.col("hour") == F.col("_peak"), 1).otherwise(0).alias("is_peak")
    ).orderBy("hour")


def _orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(F.count(F.lit(1)).alias("n"))


def order_frequency(orders: DataFrame) -> DataFrame:
    """Customers per order count, with repeat and one-time shares and mean orders."""
    per_c = _orders_per_customer(orders)
    dist = per_c.groupBy(F.col("n").alias("orders_per_customer")).agg(F.count(F.lit(1)).alias("num_customers"))
    totals = dist.agg(
        F.sum("num_customers").alias("_c"),
        F.sum(F.when(F.col("orders_per_customer") > 1, F.col("num_customers")).otherwise(0)).alias("_rep"),
        F.sum(F.when(F.col("orders_per_customer") == 1, F.col("num_customers")).otherwise(0)).alias("_one"),
        F.sum(F.col("orders_per_customer") * F.col("num_customers")).alias("_rows"),
    )
    return dist.crossJoin(F.broadcast(totals)).select(
        F.col("orders_per_customer").cast("bigint"), F.col("num_customers").cast("bigint"),
        (F.col("_rep") * 100.0 / F.col("_c")).alias("repeat_share_pct"),
        (F.col("_one") * 100.0 / F.col("_c")).alias("one_time_share_pct"),
        (F.col("_rows") / F.col("_c")).alias("avg_orders_per_customer"),
    ).orderBy("orders_per_customer")


def lifetime_value_stats(orders: DataFrame) -> DataFrame:
    """Customers, mean, median and maximum of spend per ordering customer."""
    spend = (
        orders.where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(F.coalesce(F.sum("finalamount"), F.lit(0)).cast("double").alias("spend"))
    )
    moments = spend.agg(F.count(F.lit(1)).alias("customers"), F.avg("spend").alias("mean_spend"), F.max("spend").alias("max_spend"))
    med = positional_quantiles(spend, [], "spend", {"median_spend": 0.5}).drop("n")
    return moments.crossJoin(med).select(F.col("customers").cast("bigint"), "mean_spend", "median_spend", "max_spend")


NUMERIC_ORDER_COLUMNS = ("orderid", "customerid", "restaurantid", "deliverypartnerid", "deliverytimeminutes", "foodcost",
                         "deliveryfee", "discount", "gst", "finalamount")


def correlation_matrix(orders: DataFrame, columns=NUMERIC_ORDER_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both
    are non-NULL; NULL for fewer than two rows or a constant side.

    Each row is spread into one (pair, x, y) row per unordered pair and a
    four-aggregate ``groupBy(pair)`` runs with map-side partial aggregation:
    a handful of small code-generated buffers instead of hundreds of
    aggregates in one row, and only per-partition partials are shuffled.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    spread = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(cols[j]).cast("double").alias("x"),
                 F.col(cols[i]).cast("double").alias("y"))
        for i, j in pairs
    ])).alias("_p")
    stats = orders.select(spread).select("_p.*").groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    corr = F.when(F.col("n") >= 2, F.when(F.col("i") == F.col("j"), F.when(F.col("sxx") > 0, F.lit(1.0)))
                  .otherwise(safe_corr("sxy", "sxx", "syy")))
    forward = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    backward = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    both = F.explode(F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, backward))).alias("_o")
    return (
        stats.select("*", corr.alias("correlation"), both)
        .select(names[F.col("_o.a")].alias("column_a"), names[F.col("_o.b")].alias("column_b"), "correlation",
                F.col("n").cast("bigint").alias("n_pairs"))
    )


def value_time_trend(orders: DataFrame) -> DataFrame:
    """Least-squares line of minutes on amount, and their correlation."""
    x, y = F.col("finalamount").cast("double"), F.col("deliverytimeminutes").cast("double")
    s = orders.agg(
        F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_avgx(y, x).alias("ax"), F.regr_avgy(y, x).alias("ay"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return s.select(
        F.col("n").cast("bigint"), slope.alias("slope"), F.when(ok, F.col("ay") - slope * F.col("ax")).alias("intercept"),
        F.when(F.col("n") >= 2, safe_corr("sxy", "sxx", "syy")).alias("correlation"),
    )


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Order rows, share and revenue per order payment method."""
    per = orders.where(F.col("paymentmethod").isNotNull()).groupBy("paymentmethod").agg(
        F.count(F.lit(1)).alias("order_count"), _revenue().alias("revenue")
    )
    total = per.agg(F.sum("order_count").alias("_t"))
    return per.crossJoin(F.broadcast(total)).select(
        "paymentmethod", "order_count", (F.col("order_count") * 100.0 / F.col("_t")).alias("share_pct"), "revenue"
    ).orderBy(F.col("order_count").desc())


def rating_distribution(feedback: DataFrame) -> DataFrame:
    """Rows per customer rating, with the mean and the mode (smallest on ties)."""
    per = feedback.where(F.col("customerrating").isNotNull()).groupBy(F.col("customerrating").alias("rating")).agg(
        F.count(F.lit(1)).alias("count")
    )
    stats = per.agg(
        (F.sum(F.col("rating") * F.col("count")) / F.sum("count")).alias("mean_rating"),
        F.min_by("rating", F.struct(-F.col("count"), F.col("rating"))).alias("mode_rating"),
    )
    return per.crossJoin(F.broadcast(stats)).select("rating", "count", "mean_rating", "mode_rating").orderBy("rating")


def top_rated_restaurant(restaurants: DataFrame) -> DataFrame:
    """Mean rating and the best-rated restaurant: lowest id, then first stored row, on ties."""
    order = [(-F.col("rating")).alias("r"), F.col("restaurantid").alias("i")]
    if "_pos" in restaurants.columns:
        order.append(F.col("_pos").alias("p"))
    best = F.min_by(F.struct("restaurantid", "restaurantname"), F.struct(*order))
    return restaurants.where(F.col("rating").isNotNull()).agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"), F.max("rating").alias("top_rating"), best.alias("_b")
    ).select("avg_rating", "top_rating", F.col("_b.restaurantid").alias("top_restaurantid"),
             F.col("_b.restaurantname").alias("top_restaurantname"))


def executive_summary(orders: DataFrame, restaurants: DataFrame, customers: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row of seventeen headline KPIs."""
    o = orders.agg(
        _revenue().alias("total_revenue"), F.avg(F.col("finalamount").cast("double")).alias("avg_order_value"),
        F.max("finalamount").alias("max_order_value"), F.count(F.lit(1)).alias("order_count"),
        F.avg(F.col("deliverytimeminutes").cast("double")).alias("avg_delivery_time"),
        F.min("deliverytimeminutes").cast("int").alias("min_delivery_time"),
        F.max("deliverytimeminutes").cast("int").alias("max_delivery_time"),
    )
    med = histogram_quantiles(orders, [], "deliverytimeminutes", {"median_delivery_time": 0.5}).drop("n")
    r = restaurants.agg(
        F.count(F.lit(1)).alias("restaurant_count"), F.avg(F.col("rating").cast("double")).alias("avg_restaurant_rating"),
        F.count_distinct("cuisine").alias("cuisine_count"),
    )
    c = customers.agg(F.count(F.lit(1)).alias("customer_count"))
    per_c = _orders_per_customer(orders).agg(
        (F.count_if(F.col("n") > 1) * 100.0 / F.count(F.lit(1))).alias("repeat_customer_rate_pct"),
        (F.sum("n") / F.count(F.lit(1))).alias("avg_orders_per_customer"),
    )
    f = feedback.agg(*[F.avg(F.col(k).cast("double")).alias(f"avg_{k[:-6]}_rating") for k in
                       ("customerrating", "deliveryrating", "foodrating")])
    cols = ["total_revenue", "avg_order_value", "max_order_value", "restaurant_count", "avg_restaurant_rating",
            "cuisine_count", "customer_count", "order_count", "repeat_customer_rate_pct", "avg_orders_per_customer",
            "avg_delivery_time", "median_delivery_time", "min_delivery_time", "max_delivery_time", "avg_customer_rating",
            "avg_delivery_rating", "avg_food_rating"]
    out = o.crossJoin(med).crossJoin(r).crossJoin(c).crossJoin(per_c).crossJoin(f).select(*cols)
    return out.withColumn("restaurant_count", F.col("restaurant_count").cast("bigint")).withColumn(
        "cuisine_count", F.col("cuisine_count").cast("bigint")).withColumn("customer_count", F.col("customer_count").cast("bigint"))


# ---------------------------------------------------------------- runners (spark, root)


def _t(spark: SparkSession, root: str, name: str, position: bool = False) -> DataFrame:
    return read_table(spark, root, name, position=position)


def run_top_restaurants_all_time(spark, root):
    return top_restaurants_all_time(_t(spark, root, ORDERS), _t(spark, root, "restaurants", True))


def run_revenue_by_cuisine(spark, root):
    return revenue_by_cuisine(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_monthly_revenue(spark, root):
    return monthly_revenue(_t(spark, root, ORDERS))


def run_city_revenue_share(spark, root):
    return city_revenue_share(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_value_histograms(spark, root):
    return value_histograms(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_describe_numeric(spark, root):
    return describe_numeric(_t(spark, root, ORDERS))


def run_delivery_box_stats(spark, root):
    return delivery_box_stats(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_approx_delivery_quantiles(spark, root):
    return approx_delivery_quantiles(_t(spark, root, ORDERS), _t(spark, root, "restaurants"))


def run_orders_by_hour(spark, root):
    return orders_by_hour(_t(spark, root, ORDERS))


def run_order_frequency(spark, root):
    return order_frequency(_t(spark, root, ORDERS))


def run_lifetime_value_stats(spark, root):
    return lifetime_value_stats(_t(spark, root, ORDERS))


def run_correlation_matrix(spark, root):
    return correlation_matrix(_t(spark, root, ORDERS))


def run_value_time_trend(spark, root):
    return value_time_trend(_t(spark, root, ORDERS))


def run_payment_method_mix(spark, root):
    return payment_method_mix(_t(spark, root, ORDERS))


def run_rating_distribution(spark, root):
    return rating_distribution(_t(spark, root, "customer_feedback"))


def run_top_rated_restaurant(spark, root):
    return top_rated_restaurant(_t(spark, root, "restaurants", True))


def run_executive_summary(spark, root):
    return executive_summary(_t(spark, root, ORDERS), _t(spark, root, "restaurants"), _t(spark, root, "customers"),
                             _t(spark, root, "customer_feedback"))
