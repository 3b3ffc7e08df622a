"""Labels, class balance, splits and standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.expressions import parse_day
from tiffin.operators.ranking import DEFAULT_ROWS_PER_BUCKET, Key, ranked

SEED = 42
ID_COLUMNS = ("orderid", "customerid", "restaurantid", "deliverypartnerid", "fooditemid", "paymentid")
NON_FEATURES = ("orderdate", "ordertime", "order_day", "registrationdate")


def churn_labels(orders: DataFrame, days: int = 60) -> DataFrame:
    """Per ordering customer: last order day, days to the latest order day in
    the data, and churn = 1 when that gap is more than ``days``."""
    dated = orders.select("customerid", parse_day("orderdate").alias("d")).where(F.col("d").isNotNull())
    latest = dated.agg(F.max("d").alias("_latest"))
    last = dated.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(F.max("d").alias("last_order_date"))
    gap = F.datediff("_latest", "last_order_date")
    return last.crossJoin(F.broadcast(latest)).select(
        "customerid", "last_order_date", gap.alias("days_inactive"), (gap > days).cast("int").alias("churn")
    )


def class_balance(labels: DataFrame, label: str = "churn") -> DataFrame:
    """Count, share and balanced weight n / (classes * count) per label value."""
    per = labels.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    tot = per.agg(F.sum("count").alias("_n"), F.count(F.lit(1)).alias("_k"),
                  F.sum(F.when(F.col("label") == 1, F.col("count")).otherwise(0)).alias("_pos"))
    return per.crossJoin(F.broadcast(tot)).select(
        F.col("label").cast("int"), F.col("count").cast("bigint"), (F.col("count") / F.col("_n")).alias("share"),
        (F.col("_n") / (F.col("_k") * F.col("count"))).alias("weight"), (F.col("_pos") / F.col("_n")).alias("churn_rate"),
    )


def with_class_weights(df: DataFrame, label: str, counted: DataFrame, weight: str = "weight") -> DataFrame:
    """Attach the class weights that balance the rows of ``counted`` (a two-row table, broadcast)."""
    w = class_balance(counted, label).select(F.col("label").alias("_l"), F.col("weight").alias(weight))
    return df.join(F.broadcast(w), F.col(label) == F.col("_l"), "left").drop("_l")


def unit_hash(key: str, seed: int = SEED) -> F.Column:
    """A uniform number in [0, 1) fixed by the key and the seed alone."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def train_test_split(df: DataFrame, key: str = "orderid", test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Adds ``split`` ('train'/'test') from a seeded hash of ``key``: rows with
    equal keys share a side, independent of partitioning, order and rerun."""
    return df.withColumn("split", F.when(unit_hash(key, seed) < test_size, "test").otherwise("train"))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = SEED,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``split`` so each class sends round(test_size * size) keys to test:
    the keys with the smallest seeded hashes within the class."""
    h = df.withColumn("_h", unit_hash(key, seed))
    numbered = ranked(h, [label], [Key("_h"), Key(key)], row_number="_r", rows_per_bucket=rows_per_bucket)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    return (
        numbered.join(F.broadcast(sizes), label)
        .withColumn("split", F.when(F.col("_r") <= F.round(F.col("_size") * test_size), "test").otherwise("train"))
        .drop("_h", "_r", "_size")
    )


def numeric_features(df: DataFrame, target: str, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns except ids, date and time columns, the target and ``exclude``."""
    skip = set(ID_COLUMNS) | set(NON_FEATURES) | {target} | set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip and not f.name.startswith("_")]


def standardize(df: DataFrame, cols: Sequence[str], split_col: str = "split", train_value: str = "train",
                prefix: str = "z_") -> DataFrame:
    """z = (x - m) / s with m and the population s over training rows only;
    NULL stays NULL and s = 0 gives x - m."""
    train = df.where(F.col(split_col) == train_value)
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        centred = F.col(c).cast("double") - F.col(f"_m_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(F.col(f"_s_{c}") > 0, centred / F.col(f"_s_{c}")).otherwise(centred))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def fill_with_means(df: DataFrame, cols: Sequence[str], means_from: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``cols`` with their means over ``means_from`` (default: ``df``)."""
    src = means_from if means_from is not None else df
    means = src.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")))
    return out.drop(*[f"_m_{c}" for c in cols])
