"""People and organizations in free-text author fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions import names
from shelfmark.functions.text import strip

#: Words for kinds of organizations, as they stand in organizations' names.
ORGANIZATION_WORDS = [
    "academy", "agency", "association", "authority", "board", "bureau", "center", "centre", "college",
    "commission", "committee", "company", "consortium", "corporation", "council", "department", "division",
    "faculty", "federation", "foundation", "fund", "group", "hospital", "inc", "institute", "institution",
    "laboratory", "library", "ltd", "ministry", "museum", "network", "observatory", "office", "organisation",
    "organization", "press", "program", "programme", "project", "publisher", "school", "service", "services",
    "society", "station", "survey", "team", "trust", "union", "university",
]
#: Years of birth and death after a name, the second one open for the living.
LIFE_YEARS = r",?\s*\(?\b[0-9]{4}\s*[-–]\s*(?:[0-9]{4})?\)?\.?\s*$"


def is_organization(name: Column) -> Column:
    """Whether a name is an organization's.

    It is if it has a word for a kind of organization, or if it has no comma and is, or ends in
    parentheses with, an acronym of three or more capitals.
    """
    name = F.coalesce(name, F.lit(""))
    words = F.split(F.lower(name), r"[^\p{L}]+")
    acronym = ~name.contains(",") & name.rlike(r"^\s*\p{Lu}{3,}\s*$|\(\p{Lu}{3,}\)\s*$")
    return F.arrays_overlap(words, F.array(*map(F.lit, ORGANIZATION_WORDS))) | acronym


def listed_names(text: Column) -> Column:
    """The names in an author field, in order, without markup and "et al.".

    Semicolons part names where there are any; else commas do, except in a lone "Family, Given".
    An "and" or "&" parts people's names but belongs to an organization's.
    """
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<[^>]*>|(?i)\bet\s+al\b\.?", " ")
    whole = plain.contains(";") | plain.rlike(r"^\s*\S+\s*,[^,]+$")
    pieces = F.split(plain, F.when(whole, F.lit(";")).otherwise(F.lit(",")))
    parted = F.transform(
        pieces, lambda p: F.when(is_organization(p), F.array(p)).otherwise(F.split(p, r"(?:^|\s+)(?:and|&)\s+"))
    )
    return F.filter(F.transform(F.flatten(parted), strip), lambda n: n != "")


def agent(name: Column) -> Column:
    """A name as a contributor: a person's with its parts and without life years, an organization's as it is."""
    person = names.parse_name(strip(F.regexp_replace(name, LIFE_YEARS, "")))
    nothing = F.lit(None).cast("string")
    organization = F.struct(
        strip(name).alias("name"), *(nothing.alias(part) for part in ("givenName", "additionalName", "familyName"))
    )
    return F.when(is_organization(name), organization).otherwise(person)
