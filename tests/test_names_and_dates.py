"""Spellings of names and dates that are easily misread."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import dates, names


@pytest.mark.parametrize("name, given, family", [
    ("Smith Jr., John", "John", "Smith"), ("van der Berg III, Ann Lee", "Ann", "van der Berg"), ("Smith, John", "John", "Smith"),
])
def test_suffixes_are_no_part_of_the_family_name(spark, name, given, family):
    found = spark.createDataFrame([(name,)], "n string").select(names.parse_name(F.col("n")).alias("p")).first()["p"]
    assert (found["givenName"], found["familyName"]) == (given, family)


def test_dates_with_times_and_named_zones(spark):
    half_past = dt.datetime(2023, 6, 12, 10, 30)
    expected = {
        "2023-06-12T10:30Z": half_past, "2023-06-12T12:30+02:00": half_past, "2023-06-12 10:30": half_past,
        "12 June 2023 10:30": half_past, "Jun 12, 2023 10:30:00 GMT": half_past, "2023-06-12 10:30:00 UTC": half_past,
        "20230612": dt.datetime(2023, 6, 12), "2023-06": dt.datetime(2023, 6, 1), "12 June": None, "10:30": None, "UTC": None,
    }
    rows = spark.createDataFrame([(text,) for text in expected], "t string").select("t", dates.to_instant(F.col("t")).alias("at"))
    assert {r["t"]: r["at"] for r in rows.collect()} == expected


def test_names_are_split_once(spark):
    """Each part of a name comes from the same split; splitting again for each one takes most of a mapping's time."""
    parsed = spark.range(1).select(names.parse_name(F.concat(F.lit("Doe, Jane "), "id")).alias("name"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count(", ,, -1)") == 1
    assert parsed.first().name[1:] == ("Jane", "0", "Doe")
