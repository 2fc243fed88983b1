"""Jobs over metadata-standard XML records (ISO 19139, DIF, JATS articles, grant rows and clinical trials).

Both take a DataFrame of raw records with ``source``, ``doc_id``, ``format``
(``iso19139``, ``dif``, ``jats``, ``grant`` or ``trial``) and ``doc``, however those records were fetched, and
return one row per record.  Each record is parsed once, by the schema of its
own format (a ``when`` on ``format``, so the other parser never runs), and
mapped in the same projection: one narrow stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources import metadata_xml as mx

FORMATS = ("iso19139", "dif", "jats", "grant", "trial")


def responsible_parties(records: DataFrame) -> DataFrame:
    """ISO 19139 responsible parties as contributors (with affiliations), publisher and subjects.

    One row per ISO record: ``contributors`` are the 'resourceProvider'
    parties in document order, ``publisher`` is the organization of the first
    'publisher' party, ``subjects`` the keywords of typed groups other than
    'datacenter'.  Unparsable records keep their key with NULL fields.
    """
    iso = mx.parse_iso(records.filter(F.col("format") == "iso19139"))
    x = F.col("x")
    ok = x.isNotNull() & x["_corrupt_record"].isNull()
    return iso.select(
        "source",
        "doc_id",
        F.when(ok, mx.iso_contributors(x)).alias("contributors"),
        F.when(ok, mx.iso_publisher(x)).alias("publisher"),
        F.when(ok, mx.iso_subjects(x)).alias("subjects"),
    )


def normalize_other_xml_sources(
    records: DataFrame,
    iso_link_template: str = "{id}",
    jats_link_template: str = "http://dx.doi.org/{id}",
    grant_link_template: str = "{id}",
) -> DataFrame:
    """Normalize ISO 19139, DIF, JATS, grant-row and trial records to the record fields, with an outcome per record.

    ``iso_link_template`` builds an ISO record's canonical URI from its file
    identifier ('{id}'), ``jats_link_template`` an article's from its first
    article id, ``grant_link_template`` a grant's from its application id;
    DIF records take theirs from their URLs and trials their own URL.  Records of other
    formats are rejected with reason 'format'.
    """
    fmt = F.col("format")
    parsed = records.select(
        "source",
        "doc_id",
        "format",
        F.when(fmt == "iso19139", F.from_xml(F.col("doc"), mx.ISO_SCHEMA, mx.XML_OPTIONS)).alias("x_iso"),
        F.when(fmt == "dif", F.from_xml(F.col("doc"), mx.DIF_SCHEMA, mx.XML_OPTIONS)).alias("x_dif"),
        F.when(fmt == "jats", F.from_xml(F.col("doc"), mx.JATS_SCHEMA, mx.XML_OPTIONS)).alias("x_jats"),
        F.when(fmt == "jats", F.col("doc")).alias("jats_doc"),
        F.when(fmt == "grant", F.from_xml(F.col("doc"), mx.GRANT_SCHEMA, mx.XML_OPTIONS)).alias("x_grant"),
        F.when(fmt == "trial", F.from_xml(F.col("doc"), mx.TRIAL_SCHEMA, mx.XML_OPTIONS)).alias("x_trial"),
    )
    iso = mx.iso_mapping(F.col("x_iso"), F.lit(iso_link_template))
    dif = mx.dif_mapping(F.col("x_dif"))
    jats = mx.jats_mapping(F.col("x_jats"), F.col("jats_doc"), F.lit(jats_link_template))
    grant = mx.grant_mapping(F.col("x_grant"), F.lit(grant_link_template))
    trial = mx.trial_mapping(F.col("x_trial"))
    fields = [
        F.when(fmt == "iso19139", iso[k])
        .when(fmt == "jats", jats[k])
        .when(fmt == "grant", grant[k])
        .when(fmt == "trial", trial[k])
        .otherwise(dif[k])
        .alias(k)
        for k in mx.RECORD_FIELDS
    ]
    parsed_x = {"iso19139": "x_iso", "dif": "x_dif", "jats": "x_jats", "grant": "x_grant", "trial": "x_trial"}
    parse_failed = F.lit(False)
    for name, col in parsed_x.items():
        parse_failed = F.when(fmt == name, F.col(col).isNull() | F.col(f"{col}._corrupt_record").isNotNull()).otherwise(parse_failed)
    mapped = parsed.select("source", "doc_id", "format", *fields, parse_failed.alias("_bad"))
    reason = (
        F.when(~fmt.isin(*FORMATS), F.lit("format"))
        .when(F.col("_bad"), F.lit("parse"))
        .when(F.col("title").isNull(), F.lit("title"))
        .when(F.col("provider_updated_at").isNull(), F.lit("date"))
        .when(F.col("canonical_uri").isNull(), F.lit("uri"))
    )
    ok = reason.isNull()
    return mapped.select(
        "source",
        "doc_id",
        "format",
        F.when(ok, F.lit("normalized")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"),
        *[F.when(ok, F.col(k)).alias(k) for k in mx.RECORD_FIELDS],
    )
