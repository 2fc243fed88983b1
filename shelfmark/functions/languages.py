"""Language names to ISO 639-2 bibliographic codes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.language_names import LANGUAGES

# Names in common use that the standard spells otherwise or gives to several languages.
OTHER_NAMES = {"Greek": "gre", "Khmer": "khm", "Tonga": "ton"}


def spellings(names: str) -> list[str]:
    """The names of an entry such as ``Greek, Modern (1453-)``: as they stand, without notes, and in natural order."""
    found = [names, *names.split("; ")]
    found += [name.replace("(Other)", "languages") for name in found]
    found += [re.sub(r" \(.*?\)", "", name) for name in found]
    return found + [" ".join(reversed(name.split(", "))) for name in found if name.count(", ") == 1 and ";" not in name]


_ENTRIES = [entry.split(" ", 3) for entry in LANGUAGES.strip().splitlines()]
TERMINOLOGY_CODES = {short: code for _, code, short, _ in _ENTRIES if short != "-"}
BIBLIOGRAPHIC_CODES = {name.lower(): code for code, _, _, names in _ENTRIES for name in spellings(names)}
BIBLIOGRAPHIC_CODES |= {name.lower(): code for name, code in OTHER_NAMES.items()}


def _literal_map(codes: dict[str, str]) -> Column:
    """A constant map, made from one text because a literal for each entry slows planning."""
    return F.str_to_map(F.lit("\n".join(f"{name}={code}" for name, code in codes.items())), F.lit("\n"), F.lit("="))


def language_code(name: Column) -> Column:
    """The bibliographic code of an English language name (case ignored), else NULL."""
    return F.try_element_at(_literal_map(BIBLIOGRAPHIC_CODES), F.lower(name))


def language_codes(names: Column) -> Column:
    """Map each language name to its code and drop the ones that are not names."""
    return F.filter(F.transform(names, language_code), lambda c: c.isNotNull())


def terminology_code(code: Column) -> Column:
    """A two-letter code as a three-letter terminology code, else NULL."""
    return F.try_element_at(_literal_map(TERMINOLOGY_CODES), F.lower(code))
