"""Writing results: snapshots, archives partitioned by source, and fan-out to several sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    The write never replaces an existing folder, so a snapshot is immutable
    once written; reading it back cuts the lineage for later steps.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_partitioned_json(df: DataFrame, path: str, by: str, spark: SparkSession) -> DataFrame:
    """Write ``df`` as JSON files in one folder per value of ``by`` and read the archive back.

    Rows of one value go to few files; a value with many rows is split over several tasks.
    """
    schema = df.schema
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).json(path)
    return spark.read.schema(schema).json(path)


class SinkError(RuntimeError):
    """A sink of a fan-out failed; the sinks after it were not written."""


def fan_out(spark: SparkSession, rows: DataFrame, sinks: list[dict], base: str) -> DataFrame:
    """Write the same rows to every sink in order and return them read back from the first.

    Each sink is a dict with ``format`` and optional ``options`` and ``path``
    (default: a folder under ``base``).  The rows are persisted once so every
    sink receives identical data.  If a sink fails, a :class:`SinkError`
    naming it is raised and later sinks are not written.
    """
    cached = rows.persist()
    written = []
    try:
        for i, sink in enumerate(sinks):
            fmt = sink["format"]
            path = sink.get("path") or f"{base}/{i}-{fmt}"
            try:
                cached.write.format(fmt).options(**sink.get("options", {})).mode("errorifexists").save(path)
            except Exception as exc:  # the failing sink is reported by name and position
                raise SinkError(f"sink {i} ({fmt} at {path}) failed: {exc}") from exc
            written.append((fmt, path))
    finally:
        cached.unpersist()
    fmt, path = written[0]
    return spark.read.format(fmt).schema(rows.schema).load(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (e.g. a table replaced by a copy)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
