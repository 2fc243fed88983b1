"""Export-catalog selection and its calendar, checked against a brute-force calendar."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

from pyspark.sql import functions as F

from shelfmark.functions import calendar
from shelfmark.sources import catalog


def nth_monday(year: int, month: int, n: int) -> dt.date:
    mondays = [d for d in (dt.date(year, month, day) for day in range(1, pycal.monthrange(year, month)[1] + 1)) if d.weekday() == 0]
    first = mondays[0]
    return first + dt.timedelta(days=7 * (n - 1))


def test_week_labels_fiscal_years_and_mondays(spark):
    labels = [(f"{pycal.month_name[m]}, {y} - WEEK {n}", y, m, n) for y in (2023, 2024) for m in range(1, 13) for n in (1, 2, 5)]
    df = spark.createDataFrame(labels, "label string, y int, m int, n int")
    out = df.select("y", "m", "n", calendar.week_label_date(F.col("label")).alias("d"), calendar.fiscal_year(F.col("d")).alias("fy")).collect()
    for r in out:
        expected = nth_monday(r.y, r.m, r.n)
        assert r.d == expected
        assert r.fy == (expected.year + 1 if expected.month >= 10 else expected.year)
    odd = spark.createDataFrame([("all",), ("Supplement",), ("Smarch, 2024 - WEEK 1",), ("",)], "label string")
    assert [r.d for r in odd.select(calendar.week_label_date(F.col("label")).alias("d")).collect()] == [None] * 4

    start, end = dt.date(2024, 9, 25), dt.date(2024, 10, 9)
    got = spark.range(1).select(calendar.mondays_between(F.lit(start), F.lit(end)).alias("m")).first().m
    brute = sorted({start + dt.timedelta(days=i) - dt.timedelta(days=(start + dt.timedelta(days=i)).weekday()) for i in range((end - start).days + 1)})
    assert got == brute


def row(label, fy, href, cls="row_bg"):
    return f'<tr class="{cls}"><td>Projects</td><td> {label} </td><td>{fy}</td><td><a href="{href}">XML</a></td></tr>'


def test_select_catalog_files(spark):
    html = "<table>" + "".join(
        [
            row("Week", "FY", "header.zip", cls="head"),
            row("September, 2024 - WEEK 4", 2024, "w_sep4.zip"),  # 2024-09-23, in range
            row("October, 2024 - WEEK 1", 2025, "w_oct1.zip"),  # 2024-10-07, in range
            row("October, 2024 - WEEK 3", 2025, "w_oct3.zip"),  # 2024-10-21, out of range
            row("ALL", 2024, "fy2024.zip"),
            row("all", 2025, "fy2025.zip"),
            row("ALL", 2023, "fy2023.zip"),
            row("Supplement", 2024, "extra.zip"),
        ]
    ) + "</table>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    out = catalog.select_catalog_files(pages, dt.date(2024, 9, 25), dt.date(2024, 10, 9), "http://x.example/")
    got = sorted((r.kind, r.url) for r in out.collect())
    assert got == [
        ("all", "http://x.example/fy2024.zip"),
        ("all", "http://x.example/fy2025.zip"),
        ("week", "http://x.example/w_oct1.zip"),
        ("week", "http://x.example/w_sep4.zip"),
    ]
