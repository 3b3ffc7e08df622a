"""Keyed helpers: first row per key, null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, keys: Sequence[str], order: str = "_pos", keep_order: bool = False) -> DataFrame:
    """Keep the first row per key by ``order``; a NULL key is one group.

    Written as ``min_by`` over a struct of the row, so the map side already
    reduces repeats of a hot key before the shuffle instead of sending a
    whole skewed group to one task, as a window would.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order]
    if not others:
        agg = df.groupBy(*keys).agg(F.min(order).alias(order))
        return agg if keep_order else agg.drop(order)
    packed = F.struct(*[F.col(c) for c in others] + ([F.col(order)] if keep_order else []))
    out = df.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("_first"))
    cols = others + ([order] if keep_order else [])
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in cols]).select(*[c for c in df.columns if c in keys or c in cols])


def first_values(df: DataFrame, key: str, columns: Sequence[str], order: str = "_pos") -> DataFrame:
    """One row per non-NULL ``key`` with ``columns`` from its first stored row."""
    return first_rows(df.where(F.col(key).isNotNull()).select(key, *columns, order), [key], order)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group key is a value)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
