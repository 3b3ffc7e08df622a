"""Table cleaners, the cleaning log and the whole cleaning job.

Step order is part of each cleaner's definition: imputation statistics are
taken on raw spellings and before rows are dropped, and the keep-first
deduplication uses the stored position ``_pos`` of each raw row. Inputs must
carry ``_pos`` (see ``sources.tables.read_table(position=True)``); outputs
do not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.cleaning import (
    canonicalize_text,
    clip_and_fill,
    coerce_numeric,
    dedupe_first,
    enforce_domain,
    fill_defaults,
    filter_range,
    impute_group_mean,
    impute_group_median,
    normalize_phone,
    parse_dates,
    strip_strings,
)
from tiffin.sources.csv_files import CSV_FORMAT
from tiffin.sources.storage import publish, table_folder
from tiffin.sources.tables import ORDERS, RAW_TABLES, read_table

CITY_ALIASES = {"Bangalore": "Bengaluru"}
SENTIMENTS = ("Positive", "Negative", "Neutral")
PAYMENT_STATUSES = ("Success", "Failed", "Pending")
CLEANED = ("customers", "restaurants", ORDERS, "menu", "delivery_partners", "customer_feedback", "payments")
PASSED_THROUGH = ("order_items", "promotions", "cities", "weather", "traffic")


def _columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Numeric age imputed by raw-city median then overall median, email
    default, phone digit rule, canonical city, first row per id, stripped text."""
    df = coerce_numeric(raw, ["age"])
    df = impute_group_median(df, "age", "city")
    df = fill_defaults(df, {"email": "not_provided"})
    df = normalize_phone(df, "phone")
    df = canonicalize_text(df, "city", CITY_ALIASES)
    return strip_strings(dedupe_first(df, ["customerid"])).select(*_columns(raw))


def clean_restaurants(raw: DataFrame) -> DataFrame:
    """First row per id, rating imputed by raw-cuisine mean then 3.5,
    canonical cuisine and city, stripped text."""
    df = dedupe_first(raw, ["restaurantid"])
    df = impute_group_mean(df, "rating", "cuisine", 3.5)
    df = canonicalize_text(df, "cuisine")
    df = canonicalize_text(df, "city", CITY_ALIASES)
    return strip_strings(df).select(*_columns(raw))


def restaurant_cities(raw: DataFrame) -> DataFrame:
    """(restaurantid, city) as the cleaned restaurants have them."""
    df = dedupe_first(raw.select("restaurantid", "city", "_pos"), ["restaurantid"])
    return strip_strings(canonicalize_text(df, "city", CITY_ALIASES)).select("restaurantid", "city")


def restaurant_groups(raw: DataFrame) -> DataFrame:
    """(restaurantid, city, cuisine) as the cleaned restaurants have them."""
    df = dedupe_first(raw.select("restaurantid", "city", "cuisine", "_pos"), ["restaurantid"])
    df = canonicalize_text(canonicalize_text(df, "cuisine"), "city", CITY_ALIASES)
    return strip_strings(df).select("restaurantid", "city", "cuisine")


def clean_orders(raw: DataFrame) -> DataFrame:
    """First row per order id, parsed dates, positive food cost, 1-180 minutes."""
    df = parse_dates(dedupe_first(raw, ["orderid"]), "orderdate")
    df = filter_range(df, "foodcost", lo=0, strict_lo=True)
    return filter_range(df, "deliverytimeminutes", lo=1, hi=180).select(*_columns(raw))


def clean_menu(raw: DataFrame) -> DataFrame:
    """First row per item, positive prices, availability default Yes, stripped text."""
    cols = _columns(raw)
    df = dedupe_first(raw, ["fooditemid"])
    df = filter_range(df, "price", lo=0, strict_lo=True)
    df = fill_defaults(df, {"availability": "Yes"})
    return strip_strings(df).select(*cols)


def clean_delivery_partners(raw: DataFrame) -> DataFrame:
    """First row per partner, working age 16-70, rating default 3.5."""
    cols = _columns(raw)
    df = dedupe_first(raw, ["deliverypartnerid"])
    df = filter_range(df, "age", lo=16, hi=70)
    df = df.withColumn("rating", F.coalesce(F.col("rating").cast("double"), F.lit(3.5)))
    return df.select(*cols)


def clean_customer_feedback(raw: DataFrame) -> DataFrame:
    """First row per feedback id, ratings clipped to 1-5 with default 3,
    sentiment limited to three labels with default Neutral."""
    cols = _columns(raw)
    ratings = ["customerrating", "deliveryrating", "foodrating"]
    df = dedupe_first(raw, ["feedbackid"])
    df = clip_and_fill(df, ratings, 1, 5, 3)
    df = enforce_domain(df, "sentiment", SENTIMENTS, "Neutral")
    return df.select(*[F.col(c).cast("int").alias(c) if c in ratings else F.col(c) for c in cols])


def clean_payments(raw: DataFrame) -> DataFrame:
    """First row per payment id, parsed dates, status limited to three labels
    with default Success."""
    cols = _columns(raw)
    df = dedupe_first(raw, ["paymentid"])
    df = parse_dates(df, "paymentdate")
    df = enforce_domain(df, "paymentstatus", PAYMENT_STATUSES, "Success")
    return df.select(*cols)


CLEANERS = {
    "customers": clean_customers,
    "restaurants": clean_restaurants,
    ORDERS: clean_orders,
    "menu": clean_menu,
    "delivery_partners": clean_delivery_partners,
    "customer_feedback": clean_customer_feedback,
    "payments": clean_payments,
}


def _log_entry(name: str, table: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row of the cleaning log. ``cleaned`` is the cleaner's output for ``table``."""
    none = F.lit(None).cast("bigint")
    before = table.agg(F.count(F.lit(1)).alias("rows_before"))
    if name == "customers":
        ids = normalize_phone(table, "phone").groupBy("customerid").agg(
            F.count(F.lit(1)).alias("n"), F.min_by(F.col("email").isNull(), "_pos").alias("filled"))
        ids = ids.agg(F.sum(F.col("n") - 1).alias("surplus"), F.count_if("filled").alias("filled"))
    elif name in ("restaurants", ORDERS):
        key = "restaurantid" if name == "restaurants" else "orderid"
        ids = table.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum(F.col("n") - 1).alias("surplus"), none.alias("filled"))
    else:
        ids = None
    after = cleaned.agg(F.count(F.lit(1)).alias("rows_after"))
    row = before.crossJoin(after) if ids is None else before.crossJoin(after).crossJoin(ids)
    return row.select(
        F.lit(name).alias("table_name"), "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        (none if ids is None else F.coalesce("surplus", F.lit(0)).cast("bigint")).alias("duplicates_removed"),
        (none if ids is None else F.col("filled").cast("bigint")).alias("missing_emails_filled"))


def cleaning_summary(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows before, after and removed per cleaned table, duplicates removed
    (customers, restaurants, orders) and emails filled (customers).

    ``cleaned`` may hold the cleaners' outputs, if they are written already.
    """
    entries = [_log_entry(n, raw[n], cleaned[n] if cleaned else CLEANERS[n](raw[n])) for n in CLEANED]
    return reduce(DataFrame.unionByName, entries)


def clean_all(raw: dict[str, DataFrame], out_dir: str, csv: bool = True) -> dict[str, DataFrame]:
    """Clean seven tables, pass five through, and publish all twelve under
    ``out_dir`` as Parquet and CSV, with the cleaning log. Earlier output is
    replaced. Returns the tables as written."""
    written = {}
    for name in RAW_TABLES:
        table = raw[name]
        cleaned = CLEANERS[name](table) if name in CLEANERS else table.select(*_columns(table))
        written[name] = publish(cleaned, f"{out_dir}/parquet/{name}")
        if csv:
            publish(written[name], f"{out_dir}/csv/{name}", "csv", **CSV_FORMAT)
    publish(cleaning_summary(raw, written), f"{out_dir}/cleaning_log")
    return written


# ---------------------------------------------------------------- runners (spark, root)


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, position=True)


def _cleaned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Clean one table, publish it with its line of the cleaning log, and return it as written."""
    raw, folder = _raw(spark, root, name), table_folder(spark, root, "cleaned")
    out = publish(CLEANERS[name](raw), f"{folder}/parquet/{name}")
    publish(_log_entry(name, raw, out), f"{folder}/cleaning_log_by_table/{name}")
    return out


def run_clean_customers(spark, root):
    return _cleaned(spark, root, "customers")


def run_clean_restaurants(spark, root):
    return _cleaned(spark, root, "restaurants")


def run_clean_orders(spark, root):
    return _cleaned(spark, root, ORDERS)


def run_clean_menu(spark, root):
    return _cleaned(spark, root, "menu")


def run_clean_delivery_partners(spark, root):
    return _cleaned(spark, root, "delivery_partners")


def run_clean_customer_feedback(spark, root):
    return _cleaned(spark, root, "customer_feedback")


def run_clean_payments(spark, root):
    return _cleaned(spark, root, "payments")


def run_cleaning_summary(spark, root):
    return cleaning_summary({n: _raw(spark, root, n) for n in CLEANED})


def run_clean_all_tables(spark, root, out_dir: str | None = None):
    """Rows written per table by the whole cleaning job."""
    raw = {n: _raw(spark, root, n) for n in RAW_TABLES}
    written = clean_all(raw, out_dir or table_folder(spark, root, "cleaned"))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(n).alias("table_name"), "rows_written")
        for n, df in written.items()])
