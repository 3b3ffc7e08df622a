"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import shuffles_removed, work_dir

# ASCII white space: the separators of words, and what is stripped from lines.
WHITE_SPACE = r"\x20\x09-\x0D"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for one run's intermediate files, in the folder all executors share."""
    return f"{work_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back.

    It is computed once however many branches use it, and a lost executor
    costs a re-read instead of a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame, rows: int = 250_000) -> DataFrame:
    """Mark a stored table of single keys for broadcast if it has at most ``rows``; a larger one is shuffled."""
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{WHITE_SPACE}]+"), lambda w: w != "")


def n_words(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
