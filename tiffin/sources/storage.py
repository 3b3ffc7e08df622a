"""Tables kept on shared storage, and the few file calls they need.

Paths may be local or URIs of any storage that Spark reads. A maintained table
is a folder of snapshots: every run writes a complete new one, and the newest
finished snapshot is the table. Nothing is overwritten or removed, so a query
may go on reading the contents it started with.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import work_dir


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there. Storage that cannot be reached raises an error instead."""
    files, where = _located(spark, path)
    return files.exists(where)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in ``folder``; none if it does not exist."""
    files, where = _located(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []


def table_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where results derived from the tables at ``root`` are kept: the same folder for every run."""
    digest = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark).rstrip('/')}/tiffin/tables/{digest}/{name}"


def new_snapshot(folder: str) -> str:
    """Path for the next snapshot in ``folder``; later ones sort behind earlier ones."""
    return f"{folder.rstrip('/')}/snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, folder: str, form: str = "parquet", partition_by: str | None = None, **options) -> DataFrame:
    """Replace the contents of the table at ``folder`` by ``df`` and return them read back.

    A column named by ``partition_by`` must be the last one.
    """
    snapshot = new_snapshot(folder)
    df.write.format(form).options(**options).save(snapshot, partitionBy=partition_by)
    return df.sparkSession.read.format(form).options(**options).schema(df.schema).load(snapshot)


def current_path(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str:
    """The newest finished snapshot in ``folder``: one that holds ``marker``, the file written last."""
    folder = folder.rstrip("/")
    for name in reversed(children(spark, folder)):
        if name.startswith("snapshot-") and exists(spark, f"{folder}/{name}/{marker}"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"no finished snapshot in {folder}")


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current contents of a Parquet table written by ``publish``."""
    return spark.read.parquet(current_path(spark, folder))
