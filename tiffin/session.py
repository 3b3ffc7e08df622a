"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tiffin", conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution and a UTC clock.

    ``master`` is only applied when given; on a cluster the launcher sets it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Folder for tables a job writes and for lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, since there the local disk is shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, never reused folder under the work folder for one job run."""
    return f"{work_dir(spark).rstrip('/')}/tiffin/{name}-{uuid.uuid4().hex[:12]}"


_removal = {"lock": threading.Lock(), "users": 0, "before": "false"}


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query inside as soon as it has ended.

    Otherwise they stay until the driver happens to collect garbage. Meant for
    queries whose result is written or collected, so nothing reads them again.
    Threads may overlap: the last one to leave restores the setting.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _removal["lock"]:
        if not _removal["users"]:
            _removal["before"] = spark.conf.get(setting, "false")
            spark.conf.set(setting, "true")
        _removal["users"] += 1
    try:
        yield
    finally:
        with _removal["lock"]:
            _removal["users"] -= 1
            if not _removal["users"]:
                spark.conf.set(setting, _removal["before"])


def written(df, name: str):
    """Write ``df`` to a new folder and return the table read back.

    Later jobs see a plain scan with as many partitions as the data's size asks for.
    """
    path = fresh_output(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job writes between its steps.

    They are removed when the job leaves the ``with`` block, so what it returns
    must not read them. Only folders that this object made are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.paths = spark, fresh_output(spark, name), {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self._delete(self.folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the table read back: computed once, however often it is used."""
        path = f"{self.folder}/{len(self.paths)}"
        with shuffles_removed(self.spark):
            df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (path, table)
        return table

    def remove(self, table: DataFrame) -> None:
        """Remove a table that ``keep`` returned, once nothing reads it any more."""
        self._delete(self.paths[id(table)][0])

    def _delete(self, path: str) -> None:
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def cut_lineage(df):
    """Write ``df`` to the shared work folder and go on from the table read back.

    Used where a wide intermediate feeds several branches: it is computed
    once, and a lost executor re-reads it instead of recomputing the joins.
    Later steps read only the columns that they need.
    """
    return written(df, "step")
