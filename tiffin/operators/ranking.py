"""Row numbers and ranks that never put a whole group into one task.

A plain ``Window.partitionBy(g).orderBy(k)`` sorts each group ``g`` inside a
single task, and with no ``g`` the whole table. ``ranked`` first cuts every
group into buckets of about ``rows_per_bucket`` rows by the leading sort key,
numbers rows inside each (group, bucket), then adds the counts of all earlier
buckets of the group. Buckets follow estimated quantiles, so a few extreme
values do not push all others into one. Equal leading keys always share a
bucket, so ranks and dense ranks stay exact; only the small per-bucket table
is ordered per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators.keys import join_null_safe

DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Ranges of about equally many rows that a group is cut into first; each is then cut by equal widths.
RANGES = 64


@dataclass(frozen=True)
class Key:
    """One sort key. Spark's defaults: ascending puts NULL first, descending last."""

    col: str
    desc: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.desc) if self.nulls_first is None else self.nulls_first

    def sort_expr(self) -> Column:
        c = F.col(self.col)
        if self.desc:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def _keys(order_by) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in order_by]


def _numeric_value(df: DataFrame, key: Key) -> Column | None:
    dtype = df.schema[key.col].dataType
    c = F.col(key.col)
    if isinstance(dtype, T.DateType):
        v = F.unix_date(c).cast("double")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = F.unix_micros(c.cast("timestamp")).cast("double")
    elif isinstance(dtype, T.NumericType):
        v = c.cast("double")
    else:
        return None
    return -v if key.desc else v


def bucketed(df: DataFrame, part: list[str], lead: Key, rows_per_bucket: int) -> DataFrame:
    """Add ``__b``: the value range of the leading sort key that a row of its group falls in."""
    value = _numeric_value(df, lead)
    if value is None:
        return df.withColumn("__b", F.lit(0))
    cuts = F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 1000)
    stats = df.groupBy(*part).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"), F.count(F.lit(1)).alias("__n"), cuts.alias("__cuts"))
    if not part:
        stats = F.broadcast(stats)
    # One range has this many buckets; a group that fits into one bucket is not cut at all.
    each = F.ceil(F.col("__n") / F.lit(rows_per_bucket * RANGES)).cast("int")
    below = F.size(F.filter("__cuts", lambda c: c < value))
    low, high = F.coalesce(F.get("__cuts", below - 1), F.col("__lo")), F.coalesce(F.get("__cuts", below), F.col("__hi"))
    inside = F.when(high > low, F.least(F.floor((value - low) / (high - low) * each), each - 1)).otherwise(0)
    bucket = (
        F.when(value.isNull(), F.lit(-1) if lead.nulls_go_first else F.greatest(each, F.lit(1)) * RANGES)
        .when(F.col("__n") <= rows_per_bucket, F.lit(0))
        .otherwise(below * each + inside)
    )
    return join_null_safe(df, stats, part).withColumn("__b", bucket.cast("int")).drop("__lo", "__hi", "__n", "__cuts")


def ranked(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence,
    *,
    row_number: str | None = None,
    rank: str | None = None,
    dense_rank: str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bucket: Column | None = None,
    rank_by: int | None = None,
) -> DataFrame:
    """Add ``row_number``, ``rank`` and/or ``dense_rank`` columns (1-based)
    within ``partition_by`` in the order ``order_by`` (column names or Keys).

    Row numbers follow every key; ranks and dense ranks treat rows as tied
    when their first ``rank_by`` keys (default: all) are equal.

    ``bucket`` may give the buckets directly: any integer expression that
    never decreases along the sort order and keeps equal leading keys
    together (for example the day of a date key). It saves the pass that
    measures each group's value range.
    """
    part = list(partition_by)
    keys = _keys(order_by)
    rows = bucketed(df, part, keys[0], rows_per_bucket) if bucket is None else df.withColumn("__b", bucket)
    tie_keys = keys[: rank_by or len(keys)]
    # One struct holds group and bucket. It is equal to itself with NULLs inside too, so numbering and the join
    # with the offsets need the same partitions and whole rows are shuffled once.
    rows = rows.withColumn("__at", F.struct(*part, "__b"))
    window = Window.partitionBy("__at").orderBy(*[k.sort_expr() for k in keys])
    tie_window = Window.partitionBy("__at").orderBy(*[k.sort_expr() for k in tie_keys])

    # Offsets come from plain counts, reduced before their shuffle; the numbered rows are not computed twice.
    counts = [F.count(F.lit(1)).alias("__off_n")]
    if dense_rank:
        counts.append(F.count_distinct(F.struct(*[k.col for k in tie_keys])).alias("__off_d"))
    before = Window.partitionBy(*[F.col("__at")[c] for c in part]).orderBy(F.col("__at")["__b"]).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = rows.groupBy("__at").agg(*counts)
    offsets = per_bucket.select("__at", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in per_bucket.columns if c.startswith("__off")])

    wanted = [(row_number, F.row_number().over(window), "__off_n"), (rank, F.rank().over(tie_window), "__off_n"),
              (dense_rank, F.dense_rank().over(tie_window), "__off_d")]
    wanted = [w for w in wanted if w[0]]
    local = rows.select("*", *[number.alias(f"__in_{name}") for name, number, _ in wanted])
    out = local.join(offsets, "__at")
    for name, _, offset in wanted:
        out = out.withColumn(name, (F.col(f"__in_{name}") + F.col(offset)).cast("int"))
    return out.drop("__at", "__b", "__off_n", "__off_d", *[f"__in_{name}" for name, _, _ in wanted])


def neighbours(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence,
    value: str,
    *,
    previous: str | None = None,
    following: str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``lag``/``lead`` of ``value`` within a group.

    Both are taken inside each (group, bucket). Only the first and last row of
    a bucket lack a neighbour there; they get it from a small table with the
    outermost values of every bucket.
    """
    part = list(partition_by)
    keys = _keys(order_by)
    window = Window.partitionBy(*part, "__b").orderBy(*[k.sort_expr() for k in keys])
    # Values travel in structs, so a NULL value differs from a missing row.
    item = F.struct(F.col(value).alias("v"))
    local = bucketed(df, part, keys[0], rows_per_bucket).select(
        "*", F.lag(item).over(window).alias("__prev"), F.lead(item).over(window).alias("__next"))
    edges = local.groupBy(*part, "__b").agg(
        F.max(F.when(F.col("__prev").isNull(), item)).alias("__first"), F.max(F.when(F.col("__next").isNull(), item)).alias("__last"))
    along = Window.partitionBy(*part).orderBy("__b")
    outside = edges.select(*part, "__b", F.lag("__last").over(along).alias("__before"), F.lead("__first").over(along).alias("__after"))
    out = join_null_safe(local, outside, part + ["__b"])
    if previous:
        out = out.withColumn(previous, F.coalesce("__prev", "__before")["v"])
    if following:
        out = out.withColumn(following, F.coalesce("__next", "__after")["v"])
    return out.drop("__b", "__prev", "__next", "__before", "__after")


def global_position(df: DataFrame, order_by: Sequence, name: str = "_position",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """0-based position of each row in one global order, computed distributed."""
    out = ranked(df, [], order_by, row_number=name, rows_per_bucket=rows_per_bucket)
    return out.withColumn(name, F.col(name) - 1)


def preceding_sums(df: DataFrame, order_col: str, sums: Sequence[str],
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each row, the totals of ``sums`` over all rows strictly earlier in
    the global order of the numeric ``order_col`` (which must be unique per
    row, as in a histogram). Added as ``<name>_before``; computed per value
    range bucket plus the totals of earlier buckets, never in one task."""
    b = bucketed(df, [], Key(order_col), rows_per_bucket)
    inside = Window.partitionBy("__b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select("*", *[F.coalesce(F.sum(s).over(inside), F.lit(0)).alias(f"__in_{s}") for s in sums])
    per_bucket = b.groupBy("__b").agg(*[F.sum(s).alias(f"__t_{s}") for s in sums])
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("__b", *[F.coalesce(F.sum(f"__t_{s}").over(earlier), F.lit(0)).alias(f"__off_{s}") for s in sums])
    out = local.join(F.broadcast(offsets), "__b")
    for s in sums:
        out = out.withColumn(f"{s}_before", F.col(f"__in_{s}") + F.col(f"__off_{s}"))
    return out.drop("__b", *[f"__in_{s}" for s in sums], *[f"__off_{s}" for s in sums])
