"""Running totals over any number of rows, computed bucket by bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def bucket_count(rows: int) -> int:
    """How many buckets keep about ``ROWS_PER_BUCKET`` rows each."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def running_total(
    rows: DataFrame, groups: list[str], bucket: Column, order: list[Column], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including this one.

    ``bucket`` must never decrease along ``order``.  Rows are summed within their bucket, and a
    table with one row per bucket supplies what came before, so that a group of any size is
    spread over as many tasks as it has buckets.  Group columns must not be null.
    """
    keys = [*groups, "_bucket"]
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_within", F.sum(value).over(within))
        .join(before, keys)
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_bucket", "_before", "_within")
    )
