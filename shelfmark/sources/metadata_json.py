"""JSON records of repository, dataset, award, registration, course, survey, data-hub and collection APIs.

Each input row carries ``source``, ``doc_id``, ``kind`` and ``doc`` (one JSON
record).  A record is parsed once with ``from_json`` against the schema of its
kind (a ``when`` on ``kind``, so no other parser runs) and mapped to the same
record fields as the XML families, one branch per kind.  Course owners are
names looked up in an owners table by a join planned by Catalyst (the owners
table grows with the data, so it is not forced into a broadcast).

Kinds and what they carry:

- ``repository``: title, description, ``authors[].author_name``, modified date,
  a DOI (a string, or a list whose first item counts) as canonical URI, the
  record URL as provider URI.
- ``dataset``: ``name`` as title, authors as names, published date, URL as
  canonical URI, image URL as object URI.
- ``award``: investigator (first and last name) and awardee as contributors,
  award date, a link built from the award id, the agency as sponsor with the
  title as award name.
- ``registration``: contributors with profile links, registration date, tags,
  links built from a relative path; titles 'test' and 'test project' are
  rejected.
- ``course``: owner looked up by id, title reused as description, language as
  a terminology code, link built from the id.
- ``survey``: title, abstract, last-modified date, link built from the id, DOI
  link as object URI, authors parsed from their display names.
- ``data_hub``: notes as description, a dataset link built from the name, the
  source URL and DOI extras as object URIs, authors told apart from
  organizations (an e-mail attaches only to a sole author with a sole e-mail,
  otherwise each e-mail becomes a nameless agent), license, lower-cased tags,
  and the creation date as free-to-read date when the record is open.
- ``collection``: free-text authors split on ', ' or ' and ', the collection
  and full-dataset links as object URIs, the DOI link and paper as descriptor
  URIs (a property), the name as title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import agents, dates, languages, names
from shelfmark.functions.text import strip

KINDS = ("repository", "dataset", "award", "registration", "course", "survey", "data_hub", "collection")

SCHEMAS = {
    "repository": "article_id string, title string, description string, authors array<struct<author_name:string>>, "
    "modified_date string, DOI string, url string, defined_type string, type string, published_date string",
    "dataset": "name string, description string, authors array<string>, published_at string, url string, "
    "image_url string, global_id string, type string",
    "award": "id string, title string, piFirstName string, piLastName string, awardeeName string, date string, "
    "agency string, awardeeCity string, awardeeStateCode string, fundsObligatedAmt string",
    "registration": "title string, description string, date_registered string, url string, "
    "contributors array<struct<fullname:string,url:string>>, tags array<string>, category string",
    "course": "id string, title string, update_date string, language string, owner string",
    "survey": "id string, title string, docAbstract string, lastModifiedDate string, doi string, "
    "contributors struct<authors:array<struct<text:string>>>, publisher string, publicationYear string",
    "data_hub": "id string, name string, title string, notes string, metadata_modified string, metadata_created string, "
    "url string, extras array<struct<key:string,value:string>>, author string, author_email string, "
    "license_title string, license_url string, license_id string, tags array<struct<name:string>>, isopen boolean",
    "collection": "id string, name string, description string, authors string, url string, full_dataset_url string, "
    "DOI string, paper_url string, modify_date string, owner_name string",
}

CONTRIBUTOR = (
    "struct<name:string,givenName:string,additionalName:string,familyName:string,"
    "sameAs:array<string>,affiliation:array<struct<name:string>>,email:string>"
)

RECORD_FIELDS = [
    "title", "description", "contributors", "publisher", "canonical_uri", "provider_uris", "object_uris",
    "provider_updated_at", "languages", "subjects", "properties",
]

DOI_LINK = "https://dx.doi.org/"
# Award services write dates as month/day/year.
_AWARD_DATE_FORMATS = ["MM/dd/yyyy", "M/d/yyyy"]


def _empty() -> Column:
    return F.array().cast("array<string>")


def _person(
    name: Column,
    same_as: Column | None = None,
    given: Column | None = None,
    family: Column | None = None,
    email: Column | None = None,
) -> Column:
    parsed = names.parse_name(name)
    return F.struct(
        name.alias("name"),
        (given if given is not None else parsed["givenName"]).alias("givenName"),
        parsed["additionalName"].alias("additionalName"),
        (family if family is not None else parsed["familyName"]).alias("familyName"),
        (same_as if same_as is not None else F.lit(None).cast("array<string>")).alias("sameAs"),
        F.lit(None).cast("array<struct<name:string>>").alias("affiliation"),
        (email if email is not None else F.lit(None).cast("string")).alias("email"),
    )


def _organization(name: Column, email: Column | None = None) -> Column:
    return F.struct(
        name.alias("name"),
        F.lit(None).cast("string").alias("givenName"),
        F.lit(None).cast("string").alias("additionalName"),
        F.lit(None).cast("string").alias("familyName"),
        F.lit(None).cast("array<string>").alias("sameAs"),
        F.lit(None).cast("array<struct<name:string>>").alias("affiliation"),
        (email if email is not None else F.lit(None).cast("string")).alias("email"),
    )


def _link(template: str, value: Column) -> Column:
    v = strip(value)
    return F.when(v.isNotNull() & (v != ""), F.replace(F.lit(template), F.lit("{id}"), v))


def _props(**values: Column) -> Column:
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), v.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def _fields(**kw: Column) -> dict[str, Column]:
    defaults = {
        "description": F.lit(None).cast("string"),
        "contributors": F.array().cast(f"array<{CONTRIBUTOR}>"),
        "publisher": F.lit(None).cast("string"),
        "provider_uris": _empty(),
        "object_uris": _empty(),
        "languages": _empty(),
        "subjects": _empty(),
        "properties": F.create_map().cast("map<string,string>"),
    }
    defaults.update(kw)
    return defaults


def repository_mapping(x: Column) -> dict[str, Column]:
    doi = strip(x["DOI"])
    first = F.when(doi.startswith("["), F.get(F.from_json(doi, "array<string>"), 0)).otherwise(doi)
    url = x["url"]
    return _fields(
        title=x["title"],
        description=x["description"],
        contributors=F.transform(
            F.filter(F.coalesce(x["authors"], F.array()), lambda a: a["author_name"].isNotNull()),
            lambda a: _person(a["author_name"]),
        ),
        canonical_uri=F.nullif(first, F.lit("")),
        provider_uris=F.when(url.isNotNull(), F.array(url)).otherwise(_empty()),
        provider_updated_at=dates.to_instant(x["modified_date"]),
        properties=_props(
            serviceID=x["article_id"], definedType=x["defined_type"], type=x["type"], publishedDate=x["published_date"]
        ),
    )


def dataset_mapping(x: Column) -> dict[str, Column]:
    image = x["image_url"]
    return _fields(
        title=x["name"],
        description=x["description"],
        contributors=F.transform(F.filter(F.coalesce(x["authors"], _empty()), lambda a: a.isNotNull()), lambda a: _person(a)),
        canonical_uri=x["url"],
        object_uris=F.when(image.isNotNull(), F.array(image)).otherwise(_empty()),
        provider_updated_at=dates.to_instant(x["published_at"]),
        properties=_props(serviceID=x["global_id"], type=x["type"]),
    )


def award_mapping(x: Column, template: str) -> dict[str, Column]:
    link = _link(template, x["id"])
    pi = F.concat_ws(" ", x["piFirstName"], x["piLastName"])
    people = F.array(
        _person(pi, given=x["piFirstName"], family=x["piLastName"]),
        _organization(x["awardeeName"]),
    )
    when = F.coalesce(*[F.try_to_timestamp(x["date"], F.lit(f)) for f in _AWARD_DATE_FORMATS], dates.to_instant(x["date"]))
    return _fields(
        title=x["title"],
        contributors=F.filter(people, lambda c: c["name"].isNotNull() & (c["name"] != "")),
        canonical_uri=link,
        provider_uris=F.when(link.isNotNull(), F.array(link)).otherwise(_empty()),
        provider_updated_at=when,
        properties=_props(
            sponsorName=x["agency"],
            awardName=x["title"],
            awardIdentifier=link,
            awardeeCity=x["awardeeCity"],
            awardeeStateCode=x["awardeeStateCode"],
            fundsObligatedAmt=x["fundsObligatedAmt"],
        ),
    )


def registration_mapping(x: Column, base: str) -> dict[str, Column]:
    link = F.when(x["url"].isNotNull(), F.concat(F.lit(base), x["url"]))
    return _fields(
        title=F.coalesce(x["title"], F.lit("")),
        description=x["description"],
        contributors=F.transform(
            F.filter(F.coalesce(x["contributors"], F.array()), lambda c: c["fullname"].isNotNull()),
            lambda c: _person(
                c["fullname"],
                same_as=F.when(c["url"].isNotNull(), F.array(F.concat(F.lit(base), c["url"]))),
            ),
        ),
        canonical_uri=link,
        provider_uris=F.when(link.isNotNull(), F.array(link)).otherwise(_empty()),
        provider_updated_at=dates.to_instant(x["date_registered"]),
        subjects=F.coalesce(x["tags"], _empty()),
        properties=_props(category=x["category"]),
    )


def course_mapping(x: Column, owner_name: Column, template: str) -> dict[str, Column]:
    code = languages.terminology_code(strip(x["language"]))
    return _fields(
        title=x["title"],
        description=x["title"],
        contributors=F.when(owner_name.isNotNull(), F.array(_person(owner_name))).otherwise(F.array().cast(f"array<{CONTRIBUTOR}>")),
        canonical_uri=_link(template, x["id"]),
        provider_updated_at=dates.to_instant(x["update_date"]),
        languages=F.when(code.isNotNull(), F.array(code)).otherwise(_empty()),
    )


def survey_mapping(x: Column, template: str) -> dict[str, Column]:
    link = _link(template, x["id"])
    doi = strip(x["doi"])
    authors = F.filter(F.coalesce(x["contributors"]["authors"], F.array()), lambda a: a["text"].isNotNull())
    return _fields(
        title=x["title"],
        description=x["docAbstract"],
        contributors=F.transform(authors, lambda a: _person(a["text"])),
        canonical_uri=link,
        provider_uris=F.when(link.isNotNull(), F.array(link)).otherwise(_empty()),
        object_uris=F.when(doi.isNotNull() & (doi != ""), F.array(F.concat(F.lit(DOI_LINK), doi))).otherwise(_empty()),
        provider_updated_at=dates.to_instant(x["lastModifiedDate"]),
        properties=_props(serviceID=x["id"], doi=doi, publisher=x["publisher"], publicationYear=x["publicationYear"]),
    )


def with_emails(listed: Column, emails: Column) -> Column:
    """Agents of an author field, each with its e-mail address if there are as many as agents."""
    paired = F.size(listed) == F.size(emails)

    def one(name: Column, i: Column) -> Column:
        email = F.when(paired, F.get(emails, i))
        return F.when(agents.is_organization(name), _organization(name, email)).otherwise(_person(name, email=email))

    return F.transform(listed, one)


def data_hub_mapping(x: Column, template: str) -> dict[str, Column]:
    dois = F.transform(F.filter(F.coalesce(x["extras"], F.array()), lambda e: e["key"].isin("DOI", "DOI:")), lambda e: e["value"])
    url = x["url"]
    emails = F.filter(F.split(F.coalesce(x["author_email"], F.lit("")), r"[\s,;]+"), lambda e: e != "")
    licensed = x["license_url"].isNotNull() & (x["license_url"] != "")
    return _fields(
        title=F.coalesce(x["title"], F.lit("")),
        description=x["notes"],
        contributors=with_emails(agents.listed_names(x["author"]), emails),
        canonical_uri=_link(template, x["name"]),
        object_uris=F.concat(F.when(url.isNotNull(), F.array(url)).otherwise(_empty()), dois),
        provider_updated_at=dates.to_instant(x["metadata_modified"]),
        subjects=F.transform(F.coalesce(x["tags"], F.array()), lambda t: F.lower(t["name"])),
        properties=_props(
            license=F.when(licensed, x["license_url"]),
            licenseDescription=F.when(licensed, F.format_string("%s (%s)", x["license_title"], x["license_id"])),
            freeToRead=F.when(F.coalesce(x["isopen"], F.lit(False)), F.date_format(dates.to_instant(x["metadata_created"]), "yyyy-MM-dd")),
            id=x["id"],
            name=x["name"],
            contactEmails=F.nullif(F.array_join(emails, " "), F.lit("")),
        ),
    )


def collection_mapping(x: Column) -> dict[str, Column]:
    objects = F.filter(F.array(x["url"], x["full_dataset_url"]), lambda u: u.isNotNull())
    descriptors = F.filter(
        F.array(F.when(x["DOI"].isNotNull(), F.concat(F.lit("http://dx.doi.org/"), x["DOI"])), x["paper_url"]),
        lambda u: u.isNotNull(),
    )
    return _fields(
        title=x["name"],
        description=x["description"],
        contributors=F.transform(agents.listed_names(x["authors"]), lambda a: _person(a)),
        canonical_uri=x["url"],
        object_uris=objects,
        provider_updated_at=dates.to_instant(x["modify_date"]),
        properties=_props(
            descriptorUris=F.when(F.size(descriptors) > 0, F.array_join(descriptors, " ")),
            owner_name=x["owner_name"],
        ),
    )


def _mapping(kind: str, x: Column, t: dict[str, str]) -> dict[str, Column]:
    if kind == "repository":
        return repository_mapping(x)
    if kind == "dataset":
        return dataset_mapping(x)
    if kind == "award":
        return award_mapping(x, t["award"])
    if kind == "registration":
        return registration_mapping(x, t["registration"])
    if kind == "course":
        return course_mapping(x, F.col("_owner_name"), t["course"])
    if kind == "survey":
        return survey_mapping(x, t["survey"])
    if kind == "data_hub":
        return data_hub_mapping(x, t["data_hub"])
    return collection_mapping(x)


def normalize_json_records(
    records: DataFrame,
    owners: DataFrame | None = None,
    templates: dict[str, str] | None = None,
) -> DataFrame:
    """Normalize JSON records of the eight kinds, with an outcome and reason per record.

    ``owners`` (``owner_id``, ``name``) names course owners; ``templates``
    holds '{id}' link templates for 'award', 'course', 'survey' and 'data_hub'
    (filled with the dataset name) and the base URL for 'registration' paths.
    Records are rejected for an unknown kind, a record that does not parse, a
    test registration, or a missing title, date or canonical URI.

    Each kind is one branch (filter on the kind, parse, map) and the branches
    are unioned: every branch carries only its own mapping, which keeps the
    generated code of each stage small, and the kind filter reaches the scan
    (or prunes whole branches when the input is itself a union by kind).
    """
    t = {"award": "{id}", "course": "{id}", "survey": "{id}", "registration": "", "data_hub": "{id}"}
    t.update(templates or {})
    kind = F.col("kind")
    branches = []
    for k in KINDS:
        part = records.filter(kind == k).select(
            "source",
            "doc_id",
            "kind",
            F.from_json(F.col("doc"), SCHEMAS[k] + ", _corrupt_record string", {"mode": "PERMISSIVE"}).alias("x"),
        )
        if k == "course":
            if owners is not None:
                named = owners.select(F.col("owner_id").cast("string").alias("_owner"), F.col("name").alias("_owner_name"))
                part = part.join(named, F.col("x.owner") == F.col("_owner"), "left").drop("_owner")
            else:
                part = part.withColumn("_owner_name", F.lit(None).cast("string"))
        x = F.col("x")
        m = _mapping(k, x, t)
        bad = x.isNull() | x["_corrupt_record"].isNotNull()
        test = F.lower(strip(x["title"])).isin("test", "test project") if k == "registration" else F.lit(False)
        branches.append(
            part.select("source", "doc_id", "kind", *[m[f].alias(f) for f in RECORD_FIELDS], bad.alias("_bad"), test.alias("_test"))
        )
    unknown = records.filter(kind.isNull() | ~kind.isin(*KINDS)).select(
        "source",
        "doc_id",
        "kind",
        *[F.lit(None).alias(f) for f in RECORD_FIELDS],
        F.lit(False).alias("_bad"),
        F.lit(False).alias("_test"),
    )
    mapped = branches[0]
    for b in branches[1:]:
        mapped = mapped.unionByName(b)
    mapped = mapped.union(unknown.select(*[F.col(c).cast(mapped.schema[c].dataType) for c in mapped.columns]))
    title = F.col("title")
    reason = (
        F.when(kind.isNull() | ~kind.isin(*KINDS), F.lit("kind"))
        .when(F.col("_bad"), F.lit("parse"))
        .when(F.col("_test"), F.lit("test"))
        .when(title.isNull() | (strip(title) == ""), F.lit("title"))
        .when(F.col("provider_updated_at").isNull(), F.lit("date"))
        .when(F.col("canonical_uri").isNull(), F.lit("uri"))
    )
    ok = reason.isNull()
    return mapped.select(
        "source",
        "doc_id",
        "kind",
        F.when(ok, F.lit("normalized")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"),
        *[F.when(ok, F.col(k)).alias(k) for k in RECORD_FIELDS],
    )
