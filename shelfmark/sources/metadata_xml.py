"""Metadata-standard XML records: geographic (ISO 19139), interchange (DIF), articles (JATS), grant rows and trials.

Each record is parsed once with ``from_xml`` against a fixed schema and then
mapped with native Column expressions, so a record never leaves the JVM and the
whole job is one narrow stage.  Input rows carry ``source``, ``doc_id`` and
``doc`` (the record's XML text); a record that does not parse is labelled
'rejected' with reason 'parse' instead of failing the job.

ISO 19139 responsible parties become contributors (role ``resourceProvider``:
a person with the organization as affiliation, or the organization alone) and
the publisher (role ``publisher``).  Keyword groups are subjects unless their
type is missing or ``datacenter``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions import contributors, dates, languages, markup, names, uris
from shelfmark.functions.text import strip

_STR = T.StringType()
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def _f(name: str, dtype: T.DataType = _STR) -> T.StructField:
    return T.StructField(name, dtype)


def _arr(dtype: T.DataType) -> T.ArrayType:
    return T.ArrayType(dtype)


# ---------------------------------------------------------------------------
# ISO 19139
# ---------------------------------------------------------------------------

_ANCHOR = T.StructType([_f("_VALUE"), _f("_xlink:href")])
# A text holder: plain character text or a linked anchor.
_TEXT = T.StructType([_f("gco:CharacterString"), _f("gmx:Anchor", _ANCHOR)])
_CODE = T.StructType([_f("_VALUE"), _f("_codeListValue")])
_PARTY = T.StructType(
    [
        _f("gmd:individualName", _TEXT),
        _f("gmd:organisationName", _TEXT),
        _f(
            "gmd:contactInfo",
            T.StructType(
                [
                    _f(
                        "gmd:CI_Contact",
                        T.StructType(
                            [
                                _f(
                                    "gmd:address",
                                    T.StructType(
                                        [_f("gmd:CI_Address", T.StructType([_f("gmd:electronicMailAddress", _arr(_TEXT))]))]
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        _f("gmd:role", T.StructType([_f("gmd:CI_RoleCode", _CODE)])),
    ]
)
_KEYWORDS = T.StructType(
    [
        _f("gmd:keyword", _arr(_TEXT)),
        _f("gmd:type", T.StructType([_f("gmd:MD_KeywordTypeCode", _CODE)])),
    ]
)
ISO_SCHEMA = T.StructType(
    [
        _f("gmd:fileIdentifier", _TEXT),
        _f("gmd:language", _arr(T.StructType([_f("gmd:LanguageCode", _CODE), _f("gco:CharacterString")]))),
        _f("gmd:dateStamp", T.StructType([_f("gco:DateTime"), _f("gco:Date")])),
        _f(
            "gmd:identificationInfo",
            T.StructType(
                [
                    _f(
                        "gmd:MD_DataIdentification",
                        T.StructType(
                            [
                                _f(
                                    "gmd:citation",
                                    T.StructType(
                                        [
                                            _f(
                                                "gmd:CI_Citation",
                                                T.StructType(
                                                    [
                                                        _f("gmd:title", _TEXT),
                                                        _f(
                                                            "gmd:citedResponsibleParty",
                                                            _arr(T.StructType([_f("gmd:CI_ResponsibleParty", _PARTY)])),
                                                        ),
                                                    ]
                                                ),
                                            )
                                        ]
                                    ),
                                ),
                                _f("gmd:abstract", _TEXT),
                                _f("gmd:descriptiveKeywords", _arr(T.StructType([_f("gmd:MD_Keywords", _KEYWORDS)]))),
                            ]
                        ),
                    )
                ]
            ),
        ),
        _f("_corrupt_record"),
    ]
)

CONTRIBUTOR = "struct<name:string,givenName:string,additionalName:string,familyName:string,sameAs:array<string>,affiliation:array<struct<name:string>>,email:string>"


def _text(holder: Column) -> Column:
    """Stripped text of a text holder, NULL when it has none."""
    return F.nullif(strip(F.coalesce(holder["gco:CharacterString"], holder["gmx:Anchor"]["_VALUE"])), F.lit(""))


def _anchor(holder: Column) -> Column:
    return F.nullif(holder["gmx:Anchor"]["_VALUE"], F.lit(""))


def _role(party: Column) -> Column:
    code = party["gmd:role"]["gmd:CI_RoleCode"]
    return strip(F.coalesce(code["_VALUE"], code["_codeListValue"], F.lit("")))


def party_contributor(party: Column) -> Column:
    """A responsible party as a contributor.

    A party with a person's name is that person (name parts parsed, the name
    link as ``sameAs``) with the organization as affiliation; a party with only
    an organization is the organization.  The first e-mail address is kept.
    """
    person = _anchor(party["gmd:individualName"])
    org = _anchor(party["gmd:organisationName"])
    parsed = names.parse_name(person)
    href = party["gmd:individualName"]["gmx:Anchor"]["_xlink:href"]
    mails = party["gmd:contactInfo"]["gmd:CI_Contact"]["gmd:address"]["gmd:CI_Address"]["gmd:electronicMailAddress"]
    is_person = person.isNotNull()
    return F.struct(
        F.coalesce(person, org).alias("name"),
        F.when(is_person, parsed["givenName"]).alias("givenName"),
        F.when(is_person, parsed["additionalName"]).alias("additionalName"),
        F.when(is_person, parsed["familyName"]).alias("familyName"),
        F.when(is_person & href.isNotNull(), F.array(href)).alias("sameAs"),
        F.when(is_person & org.isNotNull(), F.array(F.struct(org.alias("name")))).alias("affiliation"),
        _text(F.get(mails, 0)).alias("email"),
    ).cast(CONTRIBUTOR)


def parse_iso(records: DataFrame) -> DataFrame:
    """Attach the parsed ISO 19139 record as column ``x``."""
    return records.withColumn("x", F.from_xml(F.col("doc"), ISO_SCHEMA, XML_OPTIONS))


def iso_parties(x: Column) -> Column:
    citation = x["gmd:identificationInfo"]["gmd:MD_DataIdentification"]["gmd:citation"]["gmd:CI_Citation"]
    return F.transform(
        F.coalesce(citation["gmd:citedResponsibleParty"], F.array()),
        lambda p: p["gmd:CI_ResponsibleParty"],
    )


def iso_contributors(x: Column) -> Column:
    """Contributors: the parties whose role is 'resourceProvider', in document order."""
    return F.transform(F.filter(iso_parties(x), lambda p: _role(p) == "resourceProvider"), party_contributor)


def iso_publisher(x: Column) -> Column:
    """The organization of the first party whose role is 'publisher'."""
    first = F.get(F.filter(iso_parties(x), lambda p: _role(p) == "publisher"), 0)
    return _anchor(first["gmd:organisationName"])


def iso_subjects(x: Column) -> Column:
    """Keywords of every keyword group that has a type other than 'datacenter'."""
    groups = F.transform(
        F.coalesce(x["gmd:identificationInfo"]["gmd:MD_DataIdentification"]["gmd:descriptiveKeywords"], F.array()),
        lambda g: g["gmd:MD_Keywords"],
    )

    def kind(g: Column) -> Column:
        code = g["gmd:type"]["gmd:MD_KeywordTypeCode"]
        return F.coalesce(code["_VALUE"], code["_codeListValue"])

    kept = F.filter(groups, lambda g: kind(g).isNotNull() & (kind(g) != "datacenter"))
    words = F.flatten(F.transform(kept, lambda g: F.transform(F.coalesce(g["gmd:keyword"], F.array()), _anchor)))
    return F.filter(words, lambda w: w.isNotNull())


def iso_languages(x: Column) -> Column:
    given = F.transform(
        F.coalesce(x["gmd:language"], F.array()),
        lambda lang: strip(F.coalesce(lang["gmd:LanguageCode"]["_VALUE"], lang["gco:CharacterString"])),
    )
    return languages.language_codes(F.filter(given, lambda s: s.isNotNull()))


def iso_mapping(x: Column, link_template: Column) -> dict[str, Column]:
    """Record fields of a parsed ISO 19139 record; ``link_template`` holds '{id}' for the file identifier."""
    ident = x["gmd:identificationInfo"]["gmd:MD_DataIdentification"]
    file_id = _text(x["gmd:fileIdentifier"])
    stamp = F.coalesce(x["gmd:dateStamp"]["gco:DateTime"], x["gmd:dateStamp"]["gco:Date"])
    return {
        "title": _text(ident["gmd:citation"]["gmd:CI_Citation"]["gmd:title"]),
        "description": _text(ident["gmd:abstract"]),
        "contributors": iso_contributors(x),
        "publisher": iso_publisher(x),
        "canonical_uri": F.when(file_id.isNotNull(), F.replace(link_template, F.lit("{id}"), file_id)),
        "provider_uris": F.array().cast("array<string>"),
        "object_uris": F.array().cast("array<string>"),
        "provider_updated_at": dates.to_instant(stamp),
        "languages": iso_languages(x),
        "subjects": iso_subjects(x),
        "properties": F.create_map().cast("map<string,string>"),
    }


# ---------------------------------------------------------------------------
# DIF (in an OAI-PMH record envelope)
# ---------------------------------------------------------------------------

_DATA_CENTER = T.StructType(
    [
        _f("Data_Center_Name", T.StructType([_f("Short_Name"), _f("Long_Name")])),
        _f("Data_Center_URL"),
        _f("Personnel", _arr(T.StructType([_f("Role", _arr(_STR)), _f("First_Name"), _f("Last_Name"), _f("Email")]))),
    ]
)
_RELATED_URL = T.StructType(
    [
        _f("URL_Content_Type", T.StructType([_f("Type"), _f("Subtype")])),
        _f("URL", _arr(_STR)),
        _f("Description"),
    ]
)
DIF_SCHEMA = T.StructType(
    [
        _f("header", T.StructType([_f("identifier"), _f("datestamp")])),
        _f(
            "metadata",
            T.StructType(
                [
                    _f(
                        "DIF",
                        T.StructType(
                            [
                                _f("Entry_ID"),
                                _f("Entry_Title", _arr(_STR)),
                                _f("Personnel", _arr(T.StructType([_f("Role", _arr(_STR)), _f("First_Name", _arr(_STR)), _f("Last_Name", _arr(_STR))]))),
                                _f("Data_Center", _arr(_DATA_CENTER)),
                                _f("Summary", _arr(T.StructType([_f("Abstract", _arr(_STR))]))),
                                _f("Related_URL", _arr(_RELATED_URL)),
                                _f("Metadata_Name", _arr(_STR)),
                                _f("Metadata_Version", _arr(_STR)),
                                _f("Last_DIF_Revision_Date", _arr(_STR)),
                            ]
                        ),
                    )
                ]
            ),
        ),
        _f("_corrupt_record"),
    ]
)


def parse_dif(records: DataFrame) -> DataFrame:
    """Attach the parsed DIF record (with its OAI header) as column ``x``."""
    return records.withColumn("x", F.from_xml(F.col("doc"), DIF_SCHEMA, XML_OPTIONS))


def dif_mapping(x: Column) -> dict[str, Column]:
    """Record fields of a parsed DIF record.

    Title and abstract are the first ones; URIs come from every ``URL``
    element; contributors pair all personnel first names with all last names
    (cut to the shorter list); the date is the OAI header's datestamp; the
    metadata name, version and revision date and the data-center and
    related-URL subtrees (as JSON) are kept as properties.
    """
    dif = x["metadata"]["DIF"]
    personnel = F.coalesce(dif["Personnel"], F.array())
    first = F.flatten(F.transform(personnel, lambda p: F.coalesce(p["First_Name"], F.array().cast("array<string>"))))
    last = F.flatten(F.transform(personnel, lambda p: F.coalesce(p["Last_Name"], F.array().cast("array<string>"))))
    zipped = contributors.zip_names(first, last)
    urls = F.flatten(F.transform(F.coalesce(dif["Related_URL"], F.array()), lambda r: F.coalesce(r["URL"], F.array().cast("array<string>"))))
    u = uris.classify_uris(urls, F.lit(False))
    abstract = F.get(F.flatten(F.transform(F.coalesce(dif["Summary"], F.array()), lambda s: F.coalesce(s["Abstract"], F.array().cast("array<string>")))), 0)
    props = F.map_filter(
        F.create_map(
            F.lit("metadataName"), F.get(dif["Metadata_Name"], 0),
            F.lit("metadataVersion"), F.get(dif["Metadata_Version"], 0),
            F.lit("lastDIFRevisionDate"), F.get(dif["Last_DIF_Revision_Date"], 0),
            F.lit("dataCenter"), F.when(F.size(dif["Data_Center"]) > 0, F.to_json(dif["Data_Center"])),
            F.lit("relatedUrl"), F.when(F.size(dif["Related_URL"]) > 0, F.to_json(dif["Related_URL"])),
        ),
        lambda k, v: v.isNotNull(),
    )
    contributor = F.transform(
        zipped,
        lambda c: F.struct(
            c["name"].alias("name"),
            c["givenName"].alias("givenName"),
            F.lit(None).cast("string").alias("additionalName"),
            c["familyName"].alias("familyName"),
            F.lit(None).cast("array<string>").alias("sameAs"),
            F.lit(None).cast("array<struct<name:string>>").alias("affiliation"),
            F.lit(None).cast("string").alias("email"),
        ),
    )
    return {
        "title": F.get(dif["Entry_Title"], 0),
        "description": abstract,
        "contributors": contributor,
        "publisher": F.lit(None).cast("string"),
        "canonical_uri": u["canonicalUri"],
        "provider_uris": u["providerUris"],
        "object_uris": u["objectUris"],
        "provider_updated_at": dates.to_instant(x["header"]["datestamp"]),
        "languages": F.array().cast("array<string>"),
        "subjects": F.array().cast("array<string>"),
        "properties": props,
    }


# ---------------------------------------------------------------------------
# JATS articles
# ---------------------------------------------------------------------------

_JATS_NAME = T.StructType([_f("surname"), _f("given-names"), _f("suffix")])
_PUB_DATE = T.StructType([_f("_publication-format"), _f("_pub-type"), _f("day"), _f("month"), _f("year")])
JATS_SCHEMA = T.StructType(
    [
        _f(
            "front",
            T.StructType(
                [
                    _f("journal-meta", T.StructType([_f("publisher", T.StructType([_f("publisher-name", _arr(_STR))]))])),
                    _f(
                        "article-meta",
                        T.StructType(
                            [
                                _f("article-id", _arr(T.StructType([_f("_VALUE"), _f("_pub-id-type")]))),
                                _f(
                                    "article-categories",
                                    T.StructType([_f("subj-group", _arr(T.StructType([_f("subject", _arr(_STR))])))]),
                                ),
                                _f("contrib-group", _arr(T.StructType([_f("contrib", _arr(T.StructType([_f("name", _JATS_NAME)])))]))),
                                _f("pub-date", _arr(_PUB_DATE)),
                                _f("kwd-group", _arr(T.StructType([_f("kwd", _arr(_STR))]))),
                                _f(
                                    "permissions",
                                    T.StructType([_f("license", T.StructType([_f("license-p", T.StructType([_f("ext-link", _arr(_STR))]))]))]),
                                ),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        _f("_corrupt_record"),
    ]
)

# The first paragraph of the first abstract that is not an executive summary.
_ABSTRACT_P = r"(?s)<abstract(?![^>]*executive-summary)(?:\s[^>]*)?>.*?<p(?:\s[^>]*)?>(.*?)</p>"


def _empty() -> Column:
    return F.array().cast("array<string>")


def jats_name(n: Column) -> Column:
    """A contributor from a JATS name: a middle name only when the given names are exactly two words.

    With any other number of words only the first given word is kept.
    """
    given = F.split(strip(F.coalesce(n["given-names"], F.lit(""))), " ")
    family = n["surname"]
    two = F.size(given) == 2
    first = F.get(given, 0)
    middle = F.when(two, F.get(given, 1)).otherwise(F.lit(""))
    full = F.when(two, F.concat_ws(" ", first, F.get(given, 1), family)).otherwise(F.concat_ws(" ", first, family))
    return F.struct(
        full.alias("name"),
        first.alias("givenName"),
        middle.alias("additionalName"),
        family.alias("familyName"),
        F.lit(None).cast("array<string>").alias("sameAs"),
        F.lit(None).cast("array<struct<name:string>>").alias("affiliation"),
        F.lit(None).cast("string").alias("email"),
    )


def jats_mapping(x: Column, doc: Column, link_template: Column) -> dict[str, Column]:
    """Record fields of a parsed JATS article.

    The canonical (and object) URI is ``link_template`` with the first article
    id; the title and the description keep all text of their mixed content;
    the date is the electronic publication date; subjects are the category
    subjects, keywords become the ``tags`` property (joined with ', ') and the
    license link the ``rights`` property.
    """
    meta = x["front"]["article-meta"]
    article_id = strip(F.get(meta["article-id"], 0)["_VALUE"])
    link = F.when(article_id.isNotNull() & (article_id != ""), F.replace(link_template, F.lit("{id}"), article_id))
    people = F.flatten(
        F.transform(F.coalesce(meta["contrib-group"], F.array()), lambda g: F.coalesce(g["contrib"], F.array()))
    )
    named = F.filter(people, lambda c: c["name"]["surname"].isNotNull())
    electronic = F.get(
        F.filter(F.coalesce(meta["pub-date"], F.array()), lambda d: F.coalesce(d["_publication-format"], d["_pub-type"]).isin("electronic", "epub")),
        0,
    )
    day = F.concat_ws("-", electronic["year"], electronic["month"], electronic["day"]).try_cast("date")
    subjects = F.flatten(
        F.transform(
            F.coalesce(meta["article-categories"]["subj-group"], F.array()),
            lambda g: F.coalesce(g["subject"], _empty()),
        )
    )
    kwds = F.flatten(F.transform(F.coalesce(meta["kwd-group"], F.array()), lambda g: F.coalesce(g["kwd"], _empty())))
    rights = F.get(meta["permissions"]["license"]["license-p"]["ext-link"], 0)
    props = F.map_filter(
        F.create_map(
            F.lit("rights"), rights,
            F.lit("tags"), F.when(F.size(kwds) > 0, F.array_join(kwds, ", ")),
            F.lit("freeToRead"), F.date_format(day, "yyyy-MM-dd"),
        ),
        lambda k, v: v.isNotNull(),
    )
    return {
        "title": markup.text_only(markup.element_inner(doc, "article-title")),
        "description": markup.text_only(F.regexp_extract(doc, _ABSTRACT_P, 1)),
        "contributors": F.transform(named, lambda c: jats_name(c["name"])),
        "publisher": F.get(x["front"]["journal-meta"]["publisher"]["publisher-name"], 0),
        "canonical_uri": link,
        "provider_uris": _empty(),
        "object_uris": F.when(link.isNotNull(), F.array(link)).otherwise(_empty()),
        "provider_updated_at": day.cast("timestamp"),
        "languages": _empty(),
        "subjects": subjects,
        "properties": props,
    }


# ---------------------------------------------------------------------------
# Grant export rows
# ---------------------------------------------------------------------------

GRANT_SCHEMA = T.StructType(
    [
        _f("APPLICATION_ID"),
        _f("PROJECT_TITLE"),
        _f("PIS", T.StructType([_f("PI", _arr(T.StructType([_f("PI_NAME"), _f("PI_ID")])))])),
        _f("ORG_NAME", _arr(_STR)),
        _f("ORG_CITY"),
        _f("AWARD_NOTICE_DATE"),
        _f("PROJECT_TERMSX", T.StructType([_f("TERM", _arr(_STR))])),
        _f("FOA_NUMBER"),
        _f("FY"),
        _f("PROJECT_START"),
        _f("PROJECT_END"),
        _f("TOTAL_COST"),
        _f("_corrupt_record"),
    ]
)

# Grant exports write dates as month/day/year, with or without a time.
_GRANT_DATE_FORMATS = ["MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss", "M/d/yyyy"]


def grant_mapping(x: Column, link_template: Column) -> dict[str, Column]:
    """Record fields of a parsed grant row.

    Investigators are parsed names with the organization as affiliation
    (one organization applies to every investigator); the canonical URI is
    ``link_template`` with the application id; the award notice date is the
    date; the project terms are subjects; identifying and budget fields are
    kept as properties.
    """
    app_id = strip(x["APPLICATION_ID"])
    link = F.when(app_id.isNotNull() & (app_id != ""), F.replace(link_template, F.lit("{id}"), app_id))
    pis = F.filter(
        F.transform(F.coalesce(x["PIS"]["PI"], F.array()), lambda p: strip(p["PI_NAME"])),
        lambda n: n.isNotNull() & (n != ""),
    )
    orgs = F.coalesce(x["ORG_NAME"], _empty())
    paired = contributors.zip_with_organizations(pis, orgs)

    def person(c: Column) -> Column:
        parsed = names.parse_name(c["name"])
        return F.struct(
            c["name"].alias("name"),
            parsed["givenName"].alias("givenName"),
            parsed["additionalName"].alias("additionalName"),
            parsed["familyName"].alias("familyName"),
            F.lit(None).cast("array<string>").alias("sameAs"),
            F.when(c["affiliation"].isNotNull(), F.array(F.struct(c["affiliation"].alias("name")))).alias("affiliation"),
            F.lit(None).cast("string").alias("email"),
        )

    notice = x["AWARD_NOTICE_DATE"]
    when = F.coalesce(*[F.try_to_timestamp(notice, F.lit(f)) for f in _GRANT_DATE_FORMATS], dates.to_instant(notice))
    props = F.map_filter(
        F.create_map(
            F.lit("applicationID"), app_id,
            F.lit("FOANumber"), x["FOA_NUMBER"],
            F.lit("fiscalYear"), x["FY"],
            F.lit("organizationName"), F.get(orgs, 0),
            F.lit("organizationCity"), x["ORG_CITY"],
            F.lit("projectStart"), x["PROJECT_START"],
            F.lit("projectEnd"), x["PROJECT_END"],
            F.lit("totalCost"), x["TOTAL_COST"],
            F.lit("awardNoticeDate"), notice,
        ),
        lambda k, v: v.isNotNull(),
    )
    return {
        "title": F.nullif(strip(x["PROJECT_TITLE"]), F.lit("")),
        "description": F.lit(None).cast("string"),
        "contributors": F.transform(paired, person),
        "publisher": F.lit(None).cast("string"),
        "canonical_uri": link,
        "provider_uris": F.when(link.isNotNull(), F.array(link)).otherwise(_empty()),
        "object_uris": _empty(),
        "provider_updated_at": when,
        "languages": _empty(),
        "subjects": F.coalesce(x["PROJECT_TERMSX"]["TERM"], _empty()),
        "properties": props,
    }


# ---------------------------------------------------------------------------
# Clinical-trial records
# ---------------------------------------------------------------------------

_AGENCY = T.StructType([_f("agency"), _f("agency_class")])
TRIAL_SCHEMA = T.StructType(
    [
        _f("required_header", T.StructType([_f("url")])),
        _f("id_info", T.StructType([_f("nct_id")])),
        _f("brief_title"),
        _f("official_title"),
        _f("sponsors", T.StructType([_f("lead_sponsor", _AGENCY), _f("collaborator", _arr(_AGENCY))])),
        _f("brief_summary", T.StructType([_f("textblock")])),
        _f("overall_status"),
        _f("condition", _arr(_STR)),
        _f("enrollment", T.StructType([_f("_VALUE"), _f("_type")])),
        _f("keyword", _arr(_STR)),
        _f("overall_official", _arr(T.StructType([_f("last_name"), _f("role"), _f("affiliation")]))),
        _f("verification_date"),
        _f("lastchanged_date"),
        _f("_corrupt_record"),
    ]
)

# Trial registries write dates as 'Month day, year' or 'Month year'.
_TRIAL_DATE_FORMATS = ["MMMM d, yyyy", "MMMM yyyy"]


def trial_mapping(x: Column) -> dict[str, Column]:
    """Record fields of a parsed clinical-trial record.

    Contributors are the overall officials' names; the canonical URI is the
    record's own URL; the title is the official title, else the brief one;
    the description is the brief summary; keywords are lower-cased subjects;
    the lead sponsor and the first collaborator are kept as properties with
    the trial id, status, conditions and enrollment.
    """
    officials = F.filter(
        F.transform(F.coalesce(x["overall_official"], F.array()), lambda o: strip(o["last_name"])),
        lambda n: n.isNotNull() & (n != ""),
    )

    def person(n: Column) -> Column:
        parsed = names.parse_name(n)
        return F.struct(
            n.alias("name"),
            parsed["givenName"].alias("givenName"),
            parsed["additionalName"].alias("additionalName"),
            parsed["familyName"].alias("familyName"),
            F.lit(None).cast("array<string>").alias("sameAs"),
            F.lit(None).cast("array<struct<name:string>>").alias("affiliation"),
            F.lit(None).cast("string").alias("email"),
        )

    changed = strip(x["lastchanged_date"])
    when = F.coalesce(*[F.try_to_timestamp(changed, F.lit(f)) for f in _TRIAL_DATE_FORMATS], dates.to_instant(changed))
    title = F.coalesce(F.nullif(strip(x["official_title"]), F.lit("")), F.nullif(strip(x["brief_title"]), F.lit("")))
    url = F.nullif(strip(x["required_header"]["url"]), F.lit(""))
    conditions = x["condition"]
    props = F.map_filter(
        F.create_map(
            F.lit("serviceID"), x["id_info"]["nct_id"],
            F.lit("leadSponsor"), x["sponsors"]["lead_sponsor"]["agency"],
            F.lit("collaborator"), F.get(x["sponsors"]["collaborator"], 0)["agency"],
            F.lit("status"), x["overall_status"],
            F.lit("condition"), F.when(F.size(conditions) > 0, F.array_join(conditions, ", ")),
            F.lit("enrollment"), x["enrollment"]["_VALUE"],
            F.lit("lastChanged"), changed,
        ),
        lambda k, v: v.isNotNull(),
    )
    return {
        "title": title,
        "description": F.nullif(strip(x["brief_summary"]["textblock"]), F.lit("")),
        "contributors": F.transform(officials, person),
        "publisher": F.lit(None).cast("string"),
        "canonical_uri": url,
        "provider_uris": F.when(url.isNotNull(), F.array(url)).otherwise(_empty()),
        "object_uris": _empty(),
        "provider_updated_at": when,
        "languages": _empty(),
        "subjects": F.transform(F.coalesce(x["keyword"], _empty()), F.lower),
        "properties": props,
    }


# ---------------------------------------------------------------------------
# Record fields shared by every format
# ---------------------------------------------------------------------------

RECORD_FIELDS = [
    "title", "description", "contributors", "publisher", "canonical_uri", "provider_uris", "object_uris",
    "provider_updated_at", "languages", "subjects", "properties",
]

