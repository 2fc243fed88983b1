"""Mapping raw records of each source family to the normalized record schema.

A mapping is a set of Column expressions over the parsed record; gates and
validation turn into an ``outcome`` and ``reason`` per record, so one bad record
never stops the others and every input row ends with exactly one label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import dates, languages, names, tags, uris
from shelfmark.functions.text import non_empty, strip
from shelfmark.operators.gates import is_deleted, passes_set_rule
from shelfmark.sources.pages import DC_ELEMENTS

# ---------------------------------------------------------------------------
# OAI Dublin Core
# ---------------------------------------------------------------------------


def oai_mapping(records: DataFrame) -> dict[str, Column]:
    """Normalized fields of OAI Dublin Core records (columns from ``oai_fields``)."""
    creators_contributors = F.concat(F.col("dc_creator"), F.col("dc_contributor"))
    return {
        "title": F.coalesce(F.get(F.col("dc_title"), 0), F.lit("")),
        "description": F.get(F.col("dc_description"), 0),
        "publisher": F.get(F.col("dc_publisher"), 0),
        "contributor_names": creators_contributors,
        "contributors": names.parse_names(creators_contributors),
        "uris": uris.classify_uris(F.col("dc_identifier"), F.col("use_doi")),
        "datestamp_iso": dates.iso_with_offset(F.col("datestamp")),
        "provider_updated_at": dates.to_instant(F.col("datestamp")),
        "subjects": F.col("dc_subject"),
        "tags": tags.format_tags(F.col("dc_subject")),
        "languages": languages.language_codes(F.col("dc_language")),
    }


def oai_outcome(records: DataFrame) -> DataFrame:
    """Label each OAI record normalized, skipped (deleted, sets) or rejected (parse, date, uri).

    The mapped fields are attached to every row; they are only meaningful
    when ``outcome`` is 'normalized'.  Fields are computed in one projection
    and the labels in the next, so each mapping expression runs once per row.
    """
    m = oai_mapping(records)
    mapped = records.select("*", *[v.alias(k) for k, v in m.items()])
    deleted = is_deleted(F.col("status"))
    sets_ok = passes_set_rule(F.col("sets"), F.col("set_rule"), F.col("approved_sets"))
    no_date = F.col("provider_updated_at").isNull()
    no_uri = F.col("uris.canonicalUri").isNull()
    outcome = (
        F.when(~F.col("well_formed"), F.lit("rejected"))
        .when(deleted | ~sets_ok, F.lit("skipped"))
        .when(no_date | no_uri, F.lit("rejected"))
        .otherwise(F.lit("normalized"))
    )
    reason = (
        F.when(~F.col("well_formed"), F.lit("parse"))
        .when(deleted, F.lit("deleted"))
        .when(~sets_ok, F.lit("sets"))
        .when(no_date, F.lit("date"))
        .when(no_uri, F.lit("uri"))
    )
    return mapped.select("*", outcome.alias("outcome"), reason.alias("reason"))


def other_properties(records: DataFrame) -> Column:
    """The provider's extra fields as a name -> JSON text map.

    For each name in ``property_list`` the value lists the texts of matching
    Dublin Core elements, then of matching OAI header elements; it is a
    scalar when there is exactly one and a list otherwise.  'date' is always
    a list of ISO date-times, NULL where parsing fails.
    """
    dc_map = F.map_from_arrays(
        F.array(*[F.lit(e) for e in DC_ELEMENTS]),
        F.array(*[F.col(f"dc_{e}") for e in DC_ELEMENTS]),
    )
    header_map = F.create_map(
        F.lit("identifier"), non_empty(F.array(F.col("header_identifier"))),
        F.lit("datestamp"), non_empty(F.array(F.col("datestamp"))),
        F.lit("setSpec"), F.col("sets"),
    )
    empty = F.array().cast("array<string>")

    def value(name: Column) -> Column:
        found = F.concat(
            F.coalesce(F.try_element_at(dc_map, name), empty),
            F.coalesce(F.try_element_at(header_map, name), empty),
        )
        as_list = F.to_json(found)
        scalar = F.regexp_replace(F.to_json(F.array(F.get(found, 0))), r"^\[|\]$", "")
        date_list = F.to_json(F.transform(found, dates.iso_with_offset))
        return F.when(name == "date", date_list).when(F.size(found) == 1, scalar).otherwise(as_list)

    keys = F.array_distinct(F.coalesce(F.col("property_list"), empty))
    return F.map_from_arrays(keys, F.transform(keys, value))


# ---------------------------------------------------------------------------
# Citation-API JSON works
# ---------------------------------------------------------------------------


def author_name(a: Column) -> Column:
    """'given family', or the family name alone when there is no given name."""
    return F.when(a["given"].isNotNull(), F.concat_ws(" ", a["given"], a["family"])).otherwise(a["family"])


def work_mapping() -> dict[str, Column]:
    """Normalized fields of citation-API works (column ``w`` from ``split_json_pages``)."""
    w = F.col("w")
    authors = F.coalesce(w["author"], F.array())
    subject = F.coalesce(w["subject"], F.array().cast("array<string>"))
    containers = F.coalesce(w.getField("container-title"), F.array().cast("array<string>"))
    both = F.concat(F.transform(subject, F.lower), containers)
    return {
        "title": F.coalesce(F.get(w["title"], 0), F.lit("")),
        "description": F.get(w["subtitle"], 0),
        "publisher": w["publisher"],
        "container": F.get(containers, 0),
        "author_names": F.transform(authors, author_name),
        "contributors": F.transform(
            authors,
            lambda a: F.struct(
                author_name(a).alias("name"),
                a["given"].alias("givenName"),
                a["family"].alias("familyName"),
                F.when(a["ORCID"].isNotNull(), F.array(a["ORCID"])).otherwise(F.array().cast("array<string>")).alias("sameAs"),
            ),
        ),
        "n_authors": F.size(authors),
        "provider_updated_at": dates.date_from_parts(F.get(w["issued"].getField("date-parts"), 0)),
        "tags": both,
        "subjects": both,
        "canonical_uri": F.when(w["DOI"].isNotNull(), F.concat(F.lit(uris.DOI_PREFIX), w["DOI"])),
    }


def work_outcome(works: DataFrame) -> DataFrame:
    """Label each work normalized or rejected ('doi' when it has no DOI, 'date' when it has no date)."""
    m = work_mapping()
    outcome = F.when(F.col("w.DOI").isNull() | m["provider_updated_at"].isNull(), F.lit("rejected")).otherwise(
        F.lit("normalized")
    )
    reason = F.when(F.col("w.DOI").isNull(), F.lit("doi")).when(m["provider_updated_at"].isNull(), F.lit("date"))
    return works.select("*", *[v.alias(k) for k, v in m.items()], outcome.alias("outcome"), reason.alias("reason"))


def sponsorships(w: Column) -> Column:
    """Funders as sponsor and award structs.

    The award name joins the award numbers with ', ' and the award id is the
    funder's DOI as a resolver link; both are NULL when there is no award.
    """
    funders = F.coalesce(w["funder"], F.array())

    def one(f: Column) -> Column:
        awards = F.coalesce(f["award"], F.array().cast("array<string>"))
        has_award = F.size(awards) > 0
        return F.struct(
            f["name"].alias("sponsor_name"),
            F.when(has_award, F.array_join(awards, ", ")).alias("award_name"),
            F.when(has_award & f["DOI"].isNotNull(), F.concat(F.lit(uris.DOI_PREFIX), f["DOI"])).alias("award_id"),
        )

    return F.transform(funders, one)


def text_trimmed(col: Column) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip(col)
    return F.when(s != "", s)
