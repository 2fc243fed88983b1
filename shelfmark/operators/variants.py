"""Per-provider overrides of the Dublin Core mapping.

Some OAI providers differ from the plain Dublin Core mapping in one or two
fields: where URIs come from, which description is kept, how contributors are
read, which set rule gates records, whether languages are coded.  Rather than
one code path per provider, an override table names the kind of override each
provider takes (and its parameters), and every field is one ``when`` chain over
that kind.  The table is joined in by broadcast (one row per configured
provider, with a checked size), so applying overrides adds no shuffle: the job
stays a single narrow stage from page to record.

Override table columns:

- ``source``: provider short name.
- ``kind``: one of ``OVERRIDE_KINDS``.
- ``rewrite_from`` / ``rewrite_to``: an optional literal replacement applied to
  every identifier before URIs are classified (a known bad prefix, a lost ``&``).
- ``template``: a URL with ``{id}`` for kinds that build the canonical URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions import agents, dates, languages, names, uris
from shelfmark.operators.gates import is_deleted, passes_all_sets, passes_set_rule
from shelfmark.operators.joins import bounded_broadcast

# The override kinds a provider can be given, and what each changes.
OVERRIDE_KINDS = {
    "header_and_identifier_uris": "URIs from the header identifier, then the identifiers; the first found is canonical",
    "identifier_uris_only": "URIs from the identifiers alone, without the DOI preference",
    "relation_uris_last": "URIs from the identifiers, then the relations",
    "relation_uris_first": "URIs from the relations, then the identifiers; an article-type gate replaces the set and deleted gates",
    "last_description": "the last description; DOI links of the identifiers as object URIs, the first one canonical",
    "header_canonical": "canonical URI built from the template and the last ':'-part of the header identifier",
    "template_canonical": "canonical URI built from the template and the last part (after '/', ':' or '=') of the first identifier; identifiers containing '10.' become DOI links",
    "second_description": "the second description, else the first",
    "all_sets": "records pass only when every set is approved",
    "languages_as_given": "languages kept as given, not coded",
    "people_and_organizations": "organizations keep their whole names, people lose the years of their lives",
}

OVERRIDE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("rewrite_from", T.StringType()),
        T.StructField("rewrite_to", T.StringType()),
        T.StructField("template", T.StringType()),
    ]
)


def _kind(name: str) -> Column:
    return F.col("kind") == F.lit(name)


def _rewritten(items: Column) -> Column:
    """Identifiers with the override's literal replacement applied, when it has one."""
    return F.when(
        F.col("rewrite_from").isNotNull(),
        F.transform(items, lambda s: F.replace(s, F.col("rewrite_from"), F.coalesce(F.col("rewrite_to"), F.lit("")))),
    ).otherwise(items)


def _from_template(identifier: Column) -> Column:
    return F.when(identifier.isNotNull() & (identifier != ""), F.replace(F.col("template"), F.lit("{id}"), identifier))


def override_uris() -> Column:
    """The URI struct of each record under its provider's override."""
    ids = F.coalesce(F.col("dc_identifier"), F.array().cast("array<string>"))
    rel = F.coalesce(F.col("dc_relation"), F.array().cast("array<string>"))
    header = F.array(F.col("header_identifier"))
    header_ids = F.filter(F.concat(header, ids), lambda s: s.isNotNull())
    plain = F.lit(False)

    base = uris.classify_uris(_rewritten(F.col("dc_identifier")), F.col("use_doi"))
    by_header = uris.classify_uris(_rewritten(header_ids), plain)
    only_ids = uris.classify_uris(_rewritten(ids), plain)
    ids_rel = uris.classify_uris(_rewritten(F.concat(ids, rel)), plain)
    rel_ids = uris.classify_uris(_rewritten(F.concat(rel, ids)), plain)

    doi_objects = uris.doi_links(_rewritten(ids))
    doi_struct = F.struct(
        F.nullif(F.get(doi_objects, 0), F.lit("")).alias("canonicalUri"),
        F.array().cast("array<string>").alias("providerUris"),
        doi_objects.alias("objectUris"),
    )
    header_built = F.struct(
        _from_template(F.element_at(F.split(F.col("header_identifier"), ":"), -1)).alias("canonicalUri"),
        by_header["providerUris"].alias("providerUris"),
        by_header["objectUris"].alias("objectUris"),
    )
    ten_dot = F.filter(ids, lambda s: s.contains("10."))
    template_built = F.struct(
        _from_template(F.element_at(F.split(F.get(ids, 0), "[/:=]"), -1)).alias("canonicalUri"),
        F.array().cast("array<string>").alias("providerUris"),
        F.transform(ten_dot, lambda s: F.concat(F.lit(uris.DOI_PREFIX), s)).alias("objectUris"),
    )
    return (
        F.when(_kind("header_and_identifier_uris"), by_header)
        .when(_kind("identifier_uris_only"), only_ids)
        .when(_kind("relation_uris_last"), ids_rel)
        .when(_kind("relation_uris_first"), rel_ids)
        .when(_kind("last_description"), doi_struct)
        .when(_kind("header_canonical"), header_built)
        .when(_kind("template_canonical"), template_built)
        .otherwise(base)
    )


def override_description() -> Column:
    d = F.col("dc_description")
    return (
        F.when(_kind("last_description"), F.try_element_at(d, F.lit(-1)))
        .when(_kind("second_description"), F.coalesce(F.get(d, 1), F.get(d, 0)))
        .otherwise(F.get(d, 0))
    )


def override_contributors() -> Column:
    all_names = F.concat(
        F.coalesce(F.col("dc_creator"), F.array().cast("array<string>")),
        F.coalesce(F.col("dc_contributor"), F.array().cast("array<string>")),
    )
    return F.when(_kind("people_and_organizations"), F.transform(all_names, agents.agent)).otherwise(
        names.parse_names(all_names)
    )


def override_languages() -> Column:
    given = F.coalesce(F.col("dc_language"), F.array().cast("array<string>"))
    return F.when(_kind("languages_as_given"), given).otherwise(languages.language_codes(F.col("dc_language")))


def override_gate() -> tuple[Column, Column]:
    """(skip, reason) of the provider gates under each override."""
    deleted = is_deleted(F.col("status"))
    article = F.lower(F.coalesce(F.get(F.col("dc_type"), 0), F.lit(""))) == "article"
    sets_ok = F.when(_kind("all_sets"), passes_all_sets(F.col("sets"), F.col("approved_sets"))).otherwise(
        passes_set_rule(F.col("sets"), F.col("set_rule"), F.col("approved_sets"))
    )
    content = _kind("relation_uris_first")
    reason = (
        F.when(content & deleted, F.lit("deleted"))
        .when(content & ~article, F.lit("type"))
        .when(content, F.lit(None))
        .when(deleted, F.lit("deleted"))
        .when(~sets_ok, F.lit("sets"))
    )
    return reason.isNotNull(), reason


def with_overrides(records: DataFrame, overrides: DataFrame) -> DataFrame:
    """Attach each record's override kind and parameters (null kind: plain Dublin Core)."""
    table = overrides.select(
        F.col("source").alias("_override_source"), "kind", "rewrite_from", "rewrite_to", "template"
    ).dropDuplicates(["_override_source"])
    joined = records.join(bounded_broadcast(table), records["source"] == F.col("_override_source"), "left")
    return joined.drop("_override_source")


def variant_outcome(records: DataFrame, overrides: DataFrame) -> DataFrame:
    """Map OAI records with their provider's override and label each one's outcome.

    Outcomes follow the plain mapping: 'rejected' for unparsable records and
    records without a date or canonical URI, 'skipped' for records the gates
    drop, else 'normalized'.
    """
    r = with_overrides(records, overrides)
    u = override_uris()
    mapped = r.select(
        "*",
        F.coalesce(F.get(F.col("dc_title"), 0), F.lit("")).alias("title"),
        override_description().alias("description"),
        F.get(F.col("dc_publisher"), 0).alias("publisher"),
        override_contributors().alias("contributors"),
        u.alias("uris"),
        override_languages().alias("languages"),
    )
    skip, gate_reason = override_gate()
    mapped = mapped.withColumn("provider_updated_at", dates.to_instant(F.col("datestamp")))
    no_date = F.col("provider_updated_at").isNull()
    no_uri = F.col("uris.canonicalUri").isNull() | (F.col("uris.canonicalUri") == "")
    reason = (
        F.when(~F.col("well_formed"), F.lit("parse"))
        .when(skip, gate_reason)
        .when(no_date, F.lit("date"))
        .when(no_uri, F.lit("uri"))
    )
    outcome = (
        F.when(~F.col("well_formed"), F.lit("rejected"))
        .when(skip, F.lit("skipped"))
        .when(no_date | no_uri, F.lit("rejected"))
        .otherwise(F.lit("normalized"))
    )
    return mapped.select("*", outcome.alias("outcome"), reason.alias("reason"))
