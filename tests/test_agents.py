"""People and organizations in author fields; all names are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import agents


def value(spark, text, function):
    return spark.createDataFrame([(text,)], "x string").select(function(F.col("x"))).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Harvard University", True),
        ("Ministry of Fisheries and Oceans", True),
        ("NOAA", True),
        ("Lake Watchers (LKW)", True),
        ("Smith, John", False),
        ("LEE, Ann", False),
        ("Ann Schoolcraft", False),
        ("", False),
        (None, False),
    ],
)
def test_organizations(spark, text, expected):
    assert value(spark, text, agents.is_organization) is expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ann Lee, Bo Kim and Cy Do", ["Ann Lee", "Bo Kim", "Cy Do"]),
        ("Ann Lee, Bo Kim, and Cy Do", ["Ann Lee", "Bo Kim", "Cy Do"]),
        ("Lee, Ann", ["Lee, Ann"]),
        ("Lee, Ann; Kim, Bo", ["Lee, Ann", "Kim, Bo"]),
        ("Ann Lee & Bo Kim <em>et al.</em>", ["Ann Lee", "Bo Kim"]),
        ("Department of Fish and Game, Ann Lee", ["Department of Fish and Game", "Ann Lee"]),
        ("", []),
        (None, []),
    ],
)
def test_listed_names(spark, text, expected):
    assert value(spark, text, agents.listed_names) == expected


def test_life_years_are_no_part_of_a_name(spark):
    assert value(spark, "Smith, John, 1850-1921", agents.agent).asDict() == {
        "name": "Smith, John", "givenName": "John", "additionalName": "", "familyName": "Smith"
    }
    assert value(spark, "Survey of 1850-1921", agents.agent).name == "Survey of 1850-1921"
