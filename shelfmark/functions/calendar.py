"""Week and fiscal-year arithmetic for export catalogs.

Export catalogs name weekly files by the Monday of their week, written as
"Month, Year - WEEK n" (the n-th Monday of that month), and yearly files by
fiscal year, which starts on 1 October.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A week label: month name, comma, four-digit year, a dash, then the week number.
WEEK_LABEL = r"^\s*([A-Za-z]*, [0-9]{4})\s*-\s*.*?([0-9]{1,2})\D*$"


def week_start(d: Column) -> Column:
    """The Monday of the week holding ``d``."""
    return F.to_date(F.date_trunc("week", d))


def mondays_between(start: Column, end: Column) -> Column:
    """The Mondays of every week touching [start, end], oldest first."""
    return F.sequence(week_start(start), week_start(end), F.expr("INTERVAL 7 DAYS"))


def fiscal_year(d: Column) -> Column:
    """The fiscal year of a date: the calendar year, plus one from October on."""
    return F.year(F.add_months(d, 3))


def week_label_date(label: Column) -> Column:
    """The date a "Month, Year - WEEK n" label names: the n-th Monday of that month, else NULL."""
    month_year = F.regexp_extract(label, WEEK_LABEL, 1)
    week = F.regexp_extract(label, WEEK_LABEL, 2)
    first = F.try_to_timestamp(F.concat(F.lit("1 "), month_year), F.lit("d MMMM, yyyy"))
    first_monday = F.next_day(F.date_sub(F.to_date(first), 1), "Mon")
    n = F.when(week != "", week.cast("int"))
    return F.when((month_year != "") & first.isNotNull() & n.isNotNull(), F.date_add(first_monday, (n - 1) * 7))
