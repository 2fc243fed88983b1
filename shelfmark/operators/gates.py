"""Provider gates applied to raw records before mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import strip

PUBLICATION_PREFIX = "publication:"


def _has_list(approved: Column) -> Column:
    return approved.isNotNull() & (F.size(approved) > 0)


def passes_any_sets(sets: Column, approved: Column) -> Column:
    """At least one set, minus a leading 'publication:', is approved (no list: pass)."""
    stripped = F.transform(sets, lambda s: F.regexp_replace(s, r"^publication:", ""))
    return ~_has_list(approved) | F.exists(stripped, lambda s: F.array_contains(approved, s))


def passes_all_sets(sets: Column, approved: Column) -> Column:
    """Every set is approved; a record with no sets passes (no list: pass)."""
    return ~_has_list(approved) | F.forall(sets, lambda s: F.array_contains(approved, s))


def passes_set_rule(sets: Column, rule: Column, approved: Column) -> Column:
    """The provider's set rule: 'any', 'all', or none (keep everything)."""
    return (
        F.when(rule == "any", passes_any_sets(sets, approved))
        .when(rule == "all", passes_all_sets(sets, approved))
        .otherwise(F.lit(True))
    )


def is_deleted(status: Column) -> Column:
    """Header status attribute exactly 'deleted'."""
    return F.coalesce(status == "deleted", F.lit(False))


def filter_sets_any(records: DataFrame) -> DataFrame:
    """Records kept by the 'any' set rule; providers with other rules keep everything."""
    rule = F.col("set_rule")
    keep = F.when(rule == "any", passes_any_sets(F.col("sets"), F.col("approved_sets"))).otherwise(F.lit(True))
    return records.filter(keep)


def filter_sets_all(records: DataFrame) -> DataFrame:
    """Records kept by the 'all' set rule; providers with other rules keep everything."""
    rule = F.col("set_rule")
    keep = F.when(rule == "all", passes_all_sets(F.col("sets"), F.col("approved_sets"))).otherwise(F.lit(True))
    return records.filter(keep)


def filter_deleted(records: DataFrame) -> DataFrame:
    """Records whose header is not marked deleted."""
    return records.filter(~is_deleted(F.col("status")))


def solr_metadata_gate(format_type: Column) -> Column:
    """Solr docs describe metadata when their format type is 'metadata' (case and padding ignored)."""
    return F.coalesce(F.lower(strip(format_type)) == "metadata", F.lit(False))


def publisher_target(publisher: Column) -> Column:
    """Route a publisher feed: 'biomed central' (any case, padded) to biomedcentral, the rest to springer."""
    return F.when(F.lower(strip(publisher)) == "biomed central", F.lit("biomedcentral")).otherwise(F.lit("springer"))


def harvest_window(as_of: Column, start_shift: Column, end_shift: Column) -> tuple[Column, Column]:
    """Start and end of a source's harvest window at 00:00 UTC.

    The default window runs from two days before ``as_of`` to ``as_of``; a
    provider may move either end back by its shift in days.
    """
    day = F.to_date(as_of)
    start = F.date_sub(day, 2 + F.coalesce(start_shift, F.lit(0)))
    end = F.date_sub(day, F.coalesce(end_shift, F.lit(0)))
    return start.cast("timestamp"), end.cast("timestamp")
