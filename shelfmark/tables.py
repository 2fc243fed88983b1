"""Access to the input tables and to shared, cluster-visible work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.sinks import remove_own_folder

#: Makes Spark delete a query's shuffle files when the query ends, not when its plan is garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``{root}/{name}.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread an under-split input over all cores before CPU-heavy narrow work.

    A scan of many or large files already has at least as many partitions as
    the cluster has cores; then nothing changes and no shuffle is added.  A
    scan of one small file (one row group of large pages) would otherwise
    parse every page in one task, so it is hash-partitioned by ``keys``
    (deterministic, so a lost task recomputes the same rows).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC wall clock and adaptive execution.

    Timestamps in the record schema carry explicit offsets, so rendering them
    must not depend on the cluster's local zone.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's checkpoint directory.

    The folder lives in ``spark.checkpoint.dir`` (shared storage on a
    cluster), or under the SQL warehouse directory when that is unset.  Each call returns a new, unique path so concurrent runs never
    collide and nothing written earlier is overwritten.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        # The warehouse directory is the session's other shared location.
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_shelfmark_work")
    return os.path.join(base.rstrip("/"), f"shelfmark-{purpose}-{uuid.uuid4().hex}")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Steps that follow start from the stored rows: a lost executor costs no
    earlier work, and branches that reuse the rows do not compute them twice.
    Shuffled rows that led to them are dropped from the executors' disks at once.
    """
    return stored(df, work_dir(df.sparkSession, purpose))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, drop its shuffled rows, and read it back."""
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(DROP_SHUFFLES, None)
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(DROP_SHUFFLES) if before is None else conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Stored steps of one job, each deleted as soon as no later step reads it.

    A job that stores many large steps then needs disk for those in use only.
    """

    def __init__(self) -> None:
        self.folders: dict[str, tuple[SparkSession, str]] = {}

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like ``saved``; ``purpose`` names the step."""
        path = work_dir(df.sparkSession, purpose)
        rows = stored(df, path)
        self.folders[purpose] = df.sparkSession, path
        return rows

    def drop(self, purpose: str) -> None:
        """Delete the rows of a step that was saved here."""
        remove_own_folder(*self.folders.pop(purpose))
