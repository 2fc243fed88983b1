"""Order-dependent logic per key (previous value, state numbering) that survives hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of all rows would sit in a single task.
Here each key's rows are first cut into arrival buckets (``seq`` ranges of
fixed width): the window runs per (key, bucket), and only one summary row per
bucket goes through a second, tiny per-key window that links each bucket to
the one before it.  Results are exact: the first row of a bucket sees the
last row of the previous non-empty bucket of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrivals per bucket.  A task then handles at most this many rows of one key.
BUCKET_WIDTH = 1 << 20


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    value: str,
    bucket_width: int = BUCKET_WIDTH,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prev_value`` (the key's previous ``value`` in ``order``) and ``has_prev``.

    ``order`` (one column or several) must be unique within a key.  Buckets
    are ``order // bucket_width`` for one numeric column, or ``bucket`` when
    given (it must not decrease along ``order``).  Helper columns ``_b``
    (bucket) and ``_rn`` (row number within the bucket) stay on the result for
    :func:`with_state_numbers`.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    if bucket is None:
        bucket = F.floor(F.col(order_cols[0]) / F.lit(bucket_width)).cast("long")
    df = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order_cols)
    df = df.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(value).over(w))
    summary = df.groupBy(*keys, "_b").agg(F.max_by(value, F.struct(*order_cols)).alias("_blast"))
    ws = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(
        *keys,
        "_b",
        F.lag("_blast").over(ws).alias("_bprev"),
        F.lag("_b").over(ws).isNotNull().alias("_bhas"),
    )
    df = df.join(summary, [*keys, "_b"])
    first_in_bucket = F.col("_rn") == 1
    return df.select(
        *[c for c in df.columns if c not in ("_lag", "_bprev", "_bhas")],
        F.when(first_in_bucket, F.col("_bprev")).otherwise(F.col("_lag")).alias("prev_value"),
        (~first_in_bucket | F.col("_bhas")).alias("has_prev"),
    )


def starts_state(value: str) -> Column:
    """True when a row opens a new state: first of its key, or its value differs from the previous one."""
    return ~F.col("has_prev") | ~F.col("prev_value").eqNullSafe(F.col(value))


def with_state_numbers(df: DataFrame, keys: list[str], order: str | list[str], start: str = "is_start") -> DataFrame:
    """Add ``state_no`` (state starts up to and including each row) and ``n_states`` (all of them), per key.

    Needs the ``_b`` bucket column from :func:`with_previous`.  Bucket offsets
    come from a running sum over one summary row per bucket.
    """
    starts = F.col(start).cast("int")
    per_bucket = df.groupBy(*keys, "_b").agg(F.sum(starts).alias("_n"))
    ws = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_n").over(ws), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).cast("int").alias("n_states"),
    )
    order_cols = [order] if isinstance(order, str) else list(order)
    wr = Window.partitionBy(*keys, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_within", F.sum(starts).over(wr))
    df = df.join(per_bucket, [*keys, "_b"])
    return df.withColumn("state_no", (F.col("_offset") + F.col("_within")).cast("int")).drop("_offset", "_within")


def with_latest_known(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the key's latest ``value`` that is not null, up to and including each row.

    Needs the ``_b`` bucket column from :func:`with_previous`.
    """
    known = F.when(F.col(value).isNotNull(), F.col(order))
    per_bucket = df.groupBy(*keys, "_b").agg(F.max_by(value, known).alias("_known"))
    ws = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, "_b", F.last("_known", ignorenulls=True).over(ws).alias("_earlier"))
    wr = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn(name, F.last(value, ignorenulls=True).over(wr)).join(per_bucket, [*keys, "_b"])
    return df.withColumn(name, F.coalesce(name, "_earlier")).drop("_earlier")
