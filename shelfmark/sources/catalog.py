"""Choosing export files from an HTML export catalog by date range.

A catalog page is an HTML table whose data rows (``<tr class="row_bg">``) hold,
by cell: a label, a week label ("Month, Year - WEEK n") or "all", the fiscal
year, and a link to the file.  Weekly files are chosen when their Monday is a
Monday of a week touching the range; yearly ("all") files when their fiscal
year is the fiscal year of one of those Mondays.  Rows whose label is neither
are not chosen.  Pages are cut into rows and cells with regular expressions,
one narrow stage; the range's calendar is a short per-query array, so choosing
needs no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import calendar
from shelfmark.functions.text import strip

_ROW = r'(?is)<tr[^>]*class\s*=\s*"row_bg"[^>]*>.*?</tr>'
_CELL = r"(?is)<td[^>]*>(.*?)</td>"
_HREF = r'(?is)<a\s[^>]*href\s*=\s*"([^"]*)"'


def catalog_rows(pages: DataFrame) -> DataFrame:
    """(page_id, row_no, label, week_date, fiscal_year, href) of every data row of each catalog page."""
    rows = pages.select("page_id", F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(_ROW), 0)).alias("i", "tr"))
    cells = F.regexp_extract_all(F.col("tr"), F.lit(_CELL), 1)
    text = F.transform(cells, lambda c: strip(F.regexp_replace(c, r"<[^>]*>", "")))
    label = F.get(text, 1)
    return rows.select(
        "page_id",
        (F.col("i") + 1).cast("int").alias("row_no"),
        label.alias("label"),
        F.when(F.lower(label) == "all", F.lit(None).cast("date")).otherwise(calendar.week_label_date(label)).alias("week_date"),
        F.get(text, 2).try_cast("int").alias("fiscal_year"),
        F.nullif(F.regexp_extract(F.get(cells, 3), _HREF, 1), F.lit("")).alias("href"),
    )


def select_catalog_files(pages: DataFrame, start: dt.date, end: dt.date, base_url: str = "") -> DataFrame:
    """Files of the catalog pages (``page_id``, ``html``) chosen for [start, end], as full URLs."""
    mondays = calendar.mondays_between(F.lit(start), F.lit(end))
    years = F.array_distinct(F.transform(mondays, calendar.fiscal_year))
    rows = catalog_rows(pages)
    is_all = F.lower(F.col("label")) == "all"
    chosen = (F.col("week_date").isNotNull() & F.array_contains(mondays, F.col("week_date"))) | (
        is_all & F.array_contains(years, F.col("fiscal_year"))
    )
    return rows.filter(chosen & F.col("href").isNotNull()).select(
        "page_id",
        "row_no",
        F.when(is_all, F.lit("all")).otherwise(F.lit("week")).alias("kind"),
        "week_date",
        "fiscal_year",
        F.concat(F.lit(base_url), F.col("href")).alias("url"),
    )
