"""The provider dimension: registered sources plus sources seen in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def icon_data_uri(name: Column) -> Column:
    """A small SVG badge with the source's initial, as a base64 data URI."""
    svg = F.concat(
        F.lit('<svg xmlns="http://www.w3.org/2000/svg" width="16" height="16"><text x="3" y="13">'),
        F.upper(F.substring(name, 1, 1)),
        F.lit("</text></svg>"),
    )
    return F.concat(F.lit("data:image/svg+xml;base64,"), F.base64(F.encode(svg, "UTF-8")))


def add_missing_providers(providers: DataFrame, deliveries: DataFrame, rebuild: bool = False) -> DataFrame:
    """Registered providers unchanged, plus one row per unregistered source seen in deliveries.

    Added rows take the short name as long name and no URL.  With ``rebuild``
    the dimension is produced from scratch from the same inputs instead of
    being appended to, so stale added rows disappear.
    """
    base = providers.select("short_name", "long_name", "url", icon_data_uri(F.col("short_name")).alias("icon"))
    seen = deliveries.select(F.col("source").alias("short_name")).filter(F.col("short_name").isNotNull()).distinct()
    missing = seen.join(providers.select("short_name"), "short_name", "left_anti").select(
        "short_name",
        F.col("short_name").alias("long_name"),
        F.lit(None).cast("string").alias("url"),
        icon_data_uri(F.col("short_name")).alias("icon"),
    )
    out = base.unionByName(missing)
    return out.dropDuplicates(["short_name"]) if rebuild else out
