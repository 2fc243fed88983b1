"""Names, dates, languages and references in the many ways that records spell them (rows made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import dates, languages, markup, names


def apply(spark, function, values: list[str]) -> list:
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("v")).alias("r")).collect()]


def test_initials_are_not_suffixes(spark):
    written = ["Smith, V", "Ivanov, V. V.", "Kumar V", "Chan, Hon", "Rahman, Md.", "Dr. Ann Lee", "Smith, John, Jr.", "Max Born III"]
    found = [(p["givenName"], p["familyName"]) for p in apply(spark, names.parse_name, written)]
    assert found == [
        ("V", "Smith"), ("V.", "Ivanov"), ("Kumar", "V"), ("Hon", "Chan"), ("Md.", "Rahman"), ("Ann", "Lee"),
        ("John", "Smith"), ("Max", "Born"),
    ]


def test_character_references_are_decoded(spark):
    assert apply(spark, markup.text_only, ["caf&#233; &#xE9; &amp;#65; &#; &#128512;"]) == ["café é &#65; &#; 😀"]


def test_days_in_other_spellings(spark):
    written = ["June 12, 2023", "2023/06/12", "12 Jun 2023", "20230612", "2023-06-12"]
    assert set(apply(spark, dates.iso_with_offset, written)) == {"2023-06-12T00:00:00+00:00"}
    assert apply(spark, dates.iso_with_offset, ["2023-06-12T10:00:00+02", "2023-06-12T10:00:00-03:00", "soon"]) == [
        "2023-06-12T10:00:00+02:00", "2023-06-12T10:00:00-03:00", None,
    ]


@pytest.mark.parametrize("name, code", [("Sanskrit", "san"), ("Breton", "bre"), ("Pashto", "pus"), ("Scots", "sco"), ("French", "fre")])
def test_languages_have_codes(spark, name, code):
    assert apply(spark, languages.language_code, [name.upper()]) == [code]


def test_two_letter_codes(spark):
    assert apply(spark, languages.terminology_code, ["uk", "DE", "xx"]) == ["ukr", "deu", None]


def test_every_language_of_the_standard_has_its_code(spark):
    codes = {
        "Cebuano": "ceb", "Cherokee": "chr", "Coptic": "cop", "Akkadian": "akk", "Yakut": "sah", "Sumerian": "sux",
        "Old English": "ang", "Greek, Modern (1453-)": "gre", "Spanish; Castilian": "spa", "Bantu languages": "bnt", "Tonga": "ton",
    }
    assert apply(spark, languages.language_code, list(codes)) == list(codes.values())
    assert len(set(languages.BIBLIOGRAPHIC_CODES.values())) == 486
