"""Contributor helpers and user-defined mappings applied to harvested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import contributors, dates, languages, names, uris
from shelfmark.functions.agents import is_organization
from shelfmark.operators import mapping
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.serving import with_record
from shelfmark.plans.oai import KEY, _with_metadata
from shelfmark.sources import pages
from shelfmark.tables import read_table


def zip_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Contributors from the parallel given-name and family-name lists of citation works.

    The works list given names (absent for some authors) and family names
    separately; names are paired by their position among the work's authors,
    and an author who lacks either name is left out.
    """
    works = pages.split_json_pages(read_table(spark, root, "json_pages"))
    authors = F.coalesce(F.col("w.author"), F.array())
    authors = F.filter(authors, lambda a: a["given"].isNotNull() & a["family"].isNotNull())
    given = F.transform(authors, lambda a: a["given"])
    family = F.transform(authors, lambda a: a["family"])
    z = works.select(*KEY, F.posexplode(contributors.zip_names(given, family)).alias("i", "c"))
    return z.select(
        *KEY,
        (F.col("i") + 1).cast("int").alias("ordinal"),
        F.col("c.name").alias("name"),
        F.col("c.givenName").alias("given_name"),
        F.col("c.familyName").alias("family_name"),
    )


def classify_agents(spark: SparkSession, root: str) -> DataFrame:
    """Pushed contributor names told apart as people or organizations.

    People get parsed name parts; organizations keep only their name.
    """
    feed = with_record(read_table(spark, root, "push_feed")).filter(F.col("r").isNotNull())
    c = feed.select("feed_id", F.posexplode(F.coalesce(F.col("r.contributors"), F.array())).alias("i", "c"))
    name = F.col("c.name")
    org = is_organization(name)
    parsed = names.parse_name(name)
    return c.select(
        "feed_id",
        (F.col("i") + 1).cast("int").alias("ordinal"),
        name.alias("name"),
        F.when(org, F.lit("organization")).otherwise(F.lit("person")).alias("kind"),
        F.when(~org, parsed["givenName"]).alias("given_name"),
        F.when(~org, parsed["familyName"]).alias("family_name"),
    )


def custom_fields(spark: SparkSession, root: str) -> DataFrame:
    """A user mapping over OAI records: path functions, a composed function, a whole-row function, a constant."""
    r = _with_metadata(spark, root)
    spec = {
        "title": mapping.with_paths("dc_title", fn=lambda t: F.coalesce(F.get(t, 0), F.lit(""))),
        "first_creator": mapping.with_paths("dc_creator", fn=mapping.compose(F.upper, lambda c: F.get(c, 0))),
        "doi_links": mapping.with_paths(items="dc_identifier", fn=lambda items: uris.doi_links(items)),
        "n_fields": mapping.whole_row(
            lambda row: F.size(F.concat(row["dc_title"], row["dc_creator"], row["dc_subject"], row["dc_identifier"]))
        ),
        "harvester": mapping.constant("oai_dc"),
    }
    return mapping.apply_mapping(r, spec, keep=KEY)


def base_oai_mapping() -> dict:
    """The Dublin Core mapping as a nested field spec."""
    return {
        "title": mapping.with_paths("dc_title", fn=lambda t: F.coalesce(F.get(t, 0), F.lit(""))),
        "description": mapping.with_paths("dc_description", fn=lambda d: F.get(d, 0)),
        "languages": mapping.with_paths("dc_language", fn=languages.language_codes),
        "providerUpdatedDateTime": mapping.with_paths("datestamp", fn=dates.iso_with_offset),
        "uris": {
            "canonicalUri": mapping.with_paths(
                "dc_identifier", "use_doi", fn=lambda i, u: uris.classify_uris(i, u)["canonicalUri"]
            ),
            "providerUris": mapping.with_paths(
                "dc_identifier", "use_doi", fn=lambda i, u: uris.classify_uris(i, u)["providerUris"]
            ),
            "objectUris": mapping.with_paths(
                "dc_identifier", "use_doi", fn=lambda i, u: uris.classify_uris(i, u)["objectUris"]
            ),
        },
        "sourceProperties": {"source": "source", "docID": "doc_id", "filetype": mapping.constant("xml")},
    }


def custom_provider(spark: SparkSession, root: str) -> DataFrame:
    """OAI records normalized by a provider that overrides part of the base mapping.

    The override takes the last description, passes languages through
    unmapped and builds the canonical URI from the header id; nested specs
    merge, so the provider and object URIs still come from the base.
    """
    override = {
        "description": mapping.with_paths("dc_description", fn=lambda d: F.try_element_at(d, F.lit(-1))),
        "languages": "dc_language",
        "uris": {"canonicalUri": mapping.with_paths("provider_url", "doc_id", fn=uris.link_from_id)},
    }
    spec = mapping.updated_mapping(base_oai_mapping(), override)
    providers = read_table(spark, root, "providers").select(
        F.col("short_name").alias("provider"), F.col("url").alias("provider_url")
    )
    r = _with_metadata(spark, root).join(bounded_broadcast(providers), "provider")
    return mapping.apply_mapping(r, spec, keep=KEY)
