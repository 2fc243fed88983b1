"""Personal-name parsing into given, middle and family parts.

Two written forms are split: 'Family, Given Middle' and 'Given Middle
Family'.  Honorific titles and generational or academic suffixes are
recognised and left out of the parts (they stay in the full name).  Lower-case
particles such as 'van der' open the family name.  A name that does not have
at least a given and a family token cannot be split and keeps NULL parts.

Intermediate values (the token list, its size) are bound once with
:func:`let`, so each name is tokenized a single time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import strip

# Honorific titles, compared lower-case without a trailing dot.
TITLES = ["dr", "prof", "professor", "mr", "mrs", "ms", "mx", "miss", "sir", "dame", "rev", "fr", "hon"]
# Suffixes, compared lower-case without dots and commas.
SUFFIXES = ["jr", "sr", "ii", "iii", "iv", "v", "phd", "md", "esq", "dds", "dvm", "jd", "mba"]
# Particles that begin a family name when written in lower case.
PARTICLES = ["van", "von", "der", "den", "de", "del", "della", "da", "di", "du", "dos", "das", "la", "le", "ten", "ter", "bin", "ibn", "al", "el", "st"]


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (a one-element ``transform``)."""
    return F.get(F.transform(F.array(value), fn), 0)


def _tokens(s: Column) -> Column:
    return F.filter(F.split(s, r"(?U)\s+"), lambda t: t != "")


def _is_title(t: Column) -> Column:
    return F.lower(F.regexp_replace(t, r"\.$", "")).isin(TITLES)


def _is_suffix(t: Column) -> Column:
    return F.lower(F.regexp_replace(t, r"[.,]", "")).isin(SUFFIXES)


def _parts(given: Column, middle: Column, family: Column, ok: Column) -> Column:
    return F.struct(
        F.when(ok, given).alias("givenName"),
        F.when(ok, middle).alias("additionalName"),
        F.when(ok, family).alias("familyName"),
    )


def _core_tokens(s: Column) -> Column:
    """The words of a name without titles in front and suffixes behind, as long as two words remain."""

    def cut(toks: Column) -> Column:
        def without_titles(rest: Column) -> Column:
            last = F.element_at(rest, -1)
            return F.when((F.size(rest) > 2) & _is_suffix(last), F.slice(rest, F.lit(1), F.size(rest) - 1)).otherwise(rest)

        titles = F.array_position(F.transform(toks, lambda t: ~_is_title(t)), True)
        titles = F.least(F.greatest(titles - 1, F.lit(0)), F.greatest(F.size(toks) - 2, F.lit(0)))
        return let(F.slice(toks, titles + 1, F.size(toks)), without_titles)

    return let(_tokens(s), cut)


def _space_form(s: Column) -> Column:
    def split(toks: Column) -> Column:
        def with_size(n: Column) -> Column:
            flags = F.transform(toks, lambda t, i: (i > 0) & (i < n - 1) & t.isin(PARTICLES))

            def from_family(fam_start: Column) -> Column:
                middle = F.array_join(F.slice(toks, F.lit(2), F.greatest(fam_start - 2, F.lit(0))), " ")
                family = F.array_join(F.slice(toks, fam_start, F.greatest(n - fam_start + 1, F.lit(0))), " ")
                return _parts(F.get(toks, 0), middle, family, n >= 2)

            return let(F.coalesce(F.nullif(F.array_position(flags, True), F.lit(0)), n), from_family)

        return let(F.size(toks), with_size)

    return let(_core_tokens(s), split)


def _comma_form(s: Column) -> Column:
    def split(parts: Column) -> Column:
        last_is_suffix = F.forall(_tokens(F.element_at(parts, -1)), _is_suffix)
        # "Smith, V" has an initial where "Smith, John, V" has a suffix.
        core = F.when((F.size(parts) >= 3) & last_is_suffix, F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)

        def two(core: Column) -> Column:
            surname = F.filter(_tokens(F.get(core, 0)), lambda t: ~_is_title(t))
            # "Smith Jr., John" has the suffix with the family name.
            with_suffix = (F.size(surname) > 1) & _is_suffix(F.try_element_at(surname, F.lit(-1)))
            family = F.when(with_suffix, F.slice(surname, F.lit(1), F.size(surname) - 1)).otherwise(surname)
            given = _tokens(F.get(core, 1))
            ok = (F.size(core) == 2) & (F.size(family) >= 1) & (F.size(given) >= 1)
            both = _parts(F.get(given, 0), F.array_join(F.slice(given, F.lit(2), F.size(given)), " "), F.array_join(family, " "), ok)
            return F.when(F.size(core) == 1, _space_form(F.get(core, 0))).otherwise(both)

        return let(core, two)

    return let(F.filter(F.transform(F.split(s, ","), strip), lambda p: p != ""), split)


def parse_name(name: Column) -> Column:
    """A contributor struct: name as given and its given, middle and family parts."""

    def parse(s: Column) -> Column:
        return let(F.when(s.contains(","), _comma_form(s)).otherwise(_space_form(s)), with_name)

    def with_name(parts: Column) -> Column:
        return F.struct(
            name.alias("name"),
            parts["givenName"].alias("givenName"),
            parts["additionalName"].alias("additionalName"),
            parts["familyName"].alias("familyName"),
        )

    return let(strip(F.coalesce(name, F.lit(""))), parse)


def parse_names(names: Column) -> Column:
    """Parse each name of an array, keeping order."""
    return F.transform(names, parse_name)
