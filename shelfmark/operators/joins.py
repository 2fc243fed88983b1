"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables below this many rows are shipped to every task; above it the
# join falls back to a shuffle join planned by Catalyst and AQE.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``limit`` rows.

    The bound is checked with a ``limit(limit + 1)`` count, which stops reading
    as soon as the bound is exceeded, so the check itself stays cheap on a
    large table.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
