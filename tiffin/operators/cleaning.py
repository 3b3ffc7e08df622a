"""Reusable cleaning steps; the table cleaners compose them in order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.expressions import parse_day, strip_text, title_case
from tiffin.operators.keys import first_rows
from tiffin.operators.quantiles import histogram_quantiles

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def dedupe_first(df: DataFrame, keys: Sequence[str], order: str = "_pos") -> DataFrame:
    """First row per key in stored order; NULL keys form one group."""
    return first_rows(df, keys, order, keep_order=True)


def to_number(c) -> F.Column:
    """Trimmed text to double; anything that is not a plain number is NULL."""
    s = strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    for c in cols:
        dtype = df.schema[c].dataType
        df = df.withColumn(c, to_number(F.col(c)) if isinstance(dtype, T.StringType) else F.col(c).cast("double"))
    return df


def parse_dates(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, parse_day(col))


def impute_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fill NULLs with the median of their group, then with the overall median
    of the partly filled column. A NULL group key gets no group value."""
    medians = histogram_quantiles(df.where(F.col(by).isNotNull()), [by], col, {"_gm": 0.5}).select(by, "_gm")
    filled = df.join(medians, by, "left").withColumn(col, F.coalesce(F.col(col), F.col("_gm"))).drop("_gm")
    overall = histogram_quantiles(filled, [], col, {"_om": 0.5}).select("_om")
    return filled.crossJoin(F.broadcast(overall)).withColumn(col, F.coalesce(F.col(col), F.col("_om"))).drop("_om")


def impute_group_mean(df: DataFrame, col: str, by: str, default: float) -> DataFrame:
    """Fill NULLs with the mean of their group, then with ``default``."""
    means = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.avg(F.col(col).cast("double")).alias("_gm"))
    return (
        df.join(means, by, "left")
        .withColumn(col, F.coalesce(F.col(col).cast("double"), F.col("_gm"), F.lit(float(default))))
        .drop("_gm")
    )


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c) for c in df.columns])


def normalize_phone(df: DataFrame, col: str, min_digits: int = 10) -> DataFrame:
    """Keep digits only; drop rows with NULL or fewer than ``min_digits`` digits."""
    digits = F.regexp_replace(F.col(col), r"\D", "")
    return df.withColumn(col, digits).where(F.length(F.col(col)) >= min_digits)


def canonicalize_text(df: DataFrame, col: str, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Strip, title-case, then replace whole-value aliases."""
    c = title_case(strip_text(col))
    for src, dst in (aliases or {}).items():
        c = F.when(c == src, F.lit(dst)).otherwise(c)
    return df.withColumn(col, c)


def strip_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *[
            strip_text(f.name).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name not in exclude else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def filter_range(df: DataFrame, col: str, lo=None, hi=None, strict_lo: bool = False) -> DataFrame:
    """Keep rows in range; NULL is dropped."""
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c > lo) if strict_lo else (c >= lo))
    if hi is not None:
        cond = cond & (c <= hi)
    return df.where(cond)


def clip_and_fill(df: DataFrame, cols: Sequence[str], lo, hi, default) -> DataFrame:
    """NULL becomes ``default``; other values are clamped to [lo, hi]."""
    for c in cols:
        df = df.withColumn(
            c, F.when(F.col(c).isNull(), F.lit(default)).otherwise(F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)))
        )
    return df


def enforce_domain(df: DataFrame, col: str, allowed: Sequence[str], default: str) -> DataFrame:
    """Strip and title-case; a value outside ``allowed``, NULL included, becomes ``default``."""
    c = title_case(strip_text(col))
    return df.withColumn(col, F.when(c.isin(list(allowed)), c).otherwise(F.lit(default)))
