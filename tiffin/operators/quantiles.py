"""Exact quantiles with linear interpolation at ``q * (n - 1)``.

Both functions order one row per distinct value of a group, with its count, so
a value that a third of all rows share weighs nothing. ``histogram_quantiles``
orders a group in one place: right for columns with a small set of values
(minutes, ages, ratings). ``positional_quantiles`` cuts a group into buckets:
right for continuous values. Neither holds a group's values in one aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.keys import join_null_safe
from tiffin.operators.ranking import DEFAULT_ROWS_PER_BUCKET, Key, bucketed


def _interpolate(n_col: str, q: float):
    pos = (F.col(n_col) - 1) * F.lit(q)
    return F.floor(pos), F.ceil(pos), pos - F.floor(pos)


def histogram_quantiles(df: DataFrame, group_by: Sequence[str], value: str, qs: Mapping[str, float],
                        weight: str | None = None) -> DataFrame:
    """One row per group: ``n`` and one column per entry of ``qs`` (as double).

    ``weight`` names a column of row multiplicities, for input that is
    already a (group, value, count) histogram.
    """
    g = list(group_by)
    w = F.sum(weight) if weight else F.count(F.lit(1))
    h = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(w.alias("_c"))
    upto = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _quantiles(h.withColumn("_hi", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*g))), g, value, qs)


def positional_quantiles(df: DataFrame, group_by: Sequence[str], value: str, qs: Mapping[str, float],
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Same output as ``histogram_quantiles``, for values with many distinct levels."""
    g = list(group_by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    h = bucketed(counts, g, Key(value), rows_per_bucket)
    earlier = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = h.groupBy(*g, "__b").agg(F.sum("_c").alias("_own")).select(
        *g, "__b", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_before"), F.sum("_own").over(Window.partitionBy(*g)).alias("_n"))
    inside = Window.partitionBy(*g, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = join_null_safe(h.withColumn("_in", F.sum("_c").over(inside)), buckets, [*g, "__b"])
    return _quantiles(placed.withColumn("_hi", F.col("_in") + F.col("_before")), g, value, qs)


def _quantiles(h: DataFrame, g: list[str], value: str, qs: Mapping[str, float]) -> DataFrame:
    """Pick the neighbours of every position from values with their count ``_c``, running count ``_hi`` and group size ``_n``."""
    h = h.withColumn("_lo", F.col("_hi") - F.col("_c"))
    aggs = [F.first("_n").alias("n")]
    for name, q in qs.items():
        i, j, _ = _interpolate("_n", q)
        aggs.append(F.max(F.when((F.col("_lo") <= i) & (i < F.col("_hi")), F.col(value))).cast("double").alias(f"_{name}_i"))
        aggs.append(F.max(F.when((F.col("_lo") <= j) & (j < F.col("_hi")), F.col(value))).cast("double").alias(f"_{name}_j"))
    out = h.groupBy(*g).agg(*aggs)
    for name, q in qs.items():
        _, _, frac = _interpolate("n", q)
        out = out.withColumn(name, F.col(f"_{name}_i") + (F.col(f"_{name}_j") - F.col(f"_{name}_i")) * frac)
        out = out.drop(f"_{name}_i", f"_{name}_j")
    return out.withColumn("n", F.col("n").cast("bigint"))
