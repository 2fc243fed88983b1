"""Text helpers that behave like Python's ``str`` methods but run as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace at either end, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """NULL for strings that are empty after stripping, the value itself otherwise."""
    return F.when(strip(col) == "", F.lit(None).cast("string")).otherwise(col)


def non_empty(arr: Column) -> Column:
    """Drop NULL and '' items of a string array, keeping order (an empty XML element has no text)."""
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != ""))


def first_or(arr: Column, default) -> Column:
    """First item of an array, or ``default`` when the array is empty or NULL."""
    return F.coalesce(F.get(arr, 0), F.lit(default) if not isinstance(default, Column) else default)
