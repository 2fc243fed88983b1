"""Jobs over RSS, Solr, RDF and citation-API pages, and the combined raw corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import contributors, dates, uris
from shelfmark.functions.text import strip
from shelfmark.operators import gates, history, normalize, serving
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.sinks import write_table
from shelfmark.sources import pages
from shelfmark.tables import read_table, work_dir

KEY = ["page_id", "position"]


def _xml_rows(spark: SparkSession, root: str, formats: list[str]) -> DataFrame:
    p = pages.pages_of_format(read_table(spark, root, "xml_pages"), read_table(spark, root, "providers"), formats)
    return pages.split_xml_pages(p)


def _works(spark: SparkSession, root: str) -> DataFrame:
    return pages.split_json_pages(read_table(spark, root, "json_pages"))


# ---------------------------------------------------------------------------
# RSS, Solr and RDF pages
# ---------------------------------------------------------------------------


def split_xml_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One raw row per RSS item, Solr doc or RDF record.

    Pages that can't be split go to ``quarantine`` under ``out`` (a fresh work folder by default).
    """
    write_table(split_xml_page_rejects(spark, root), f"{out or work_dir(spark, 'xml-pages')}/quarantine", spark)
    return _xml_rows(spark, root, ["rss", "solr", "doe"]).select(*KEY, "source", "doc_id", "doc")


def split_xml_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """RSS, Solr and RDF pages that could not be split, with the reason."""
    p = pages.pages_of_format(
        read_table(spark, root, "xml_pages"), read_table(spark, root, "providers"), ["rss", "solr", "doe"]
    )
    return pages.xml_page_rejects(p)


def filter_content(spark: SparkSession, root: str) -> DataFrame:
    """Solr docs that describe metadata (format type 'metadata', case and padding ignored)."""
    r = with_solr_fields(_xml_rows(spark, root, ["solr"]))
    return r.filter(gates.solr_metadata_gate(F.col("s_format"))).select(*KEY, "doc_id")


def with_solr_fields(r: DataFrame) -> DataFrame:
    """Add the named fields of parsed Solr documents, each as a column of its own."""
    x = F.col("x_solr")

    def field(kind: str, name: str):
        return F.get(F.filter(x[kind], lambda e: e["_name"] == name), 0)["_VALUE"]

    def listed(name: str):
        return F.coalesce(F.get(F.filter(x["arr"], lambda e: e["_name"] == name), 0)["str"], F.array().cast("array<string>"))

    return r.select(
        "*",
        field("str", "title").alias("s_title"),
        field("str", "author").alias("s_author"),
        field("str", "identifier").alias("s_identifier"),
        field("str", "formatType").alias("s_format"),
        field("date", "dateModified").alias("s_modified"),
        field("bool", "isPublic").alias("s_public"),
        listed("submitter").alias("s_submitters"),
        listed("origin").alias("s_origins"),
        listed("investigator").alias("s_investigators"),
        listed("keywords").alias("s_keywords"),
    )


def merge_contributor_roles(spark: SparkSession, root: str) -> DataFrame:
    """Solr contributors: distinct union of author, origins and investigators, plus the author's email."""
    r = with_solr_fields(_xml_rows(spark, root, ["solr"]))
    return r.select(
        *KEY,
        contributors.merged_roles(F.col("s_author"), F.col("s_origins"), F.col("s_investigators")).alias("contributors"),
        contributors.last_email(F.col("s_submitters")).alias("author_email"),
    )


def solr_uri() -> Column:
    """The canonical URI of a Solr document: its DOI as a link, else its identifier."""
    ident = strip(F.col("s_identifier"))
    return F.when(ident.startswith("doi:"), F.concat(F.lit(uris.DOI_PREFIX), F.substring(ident, 5, 1 << 30))).otherwise(ident)


def normalize_solr(spark: SparkSession, root: str) -> DataFrame:
    """Solr data-catalog records that pass the metadata gate, with DOIs preferred as canonical URIs."""
    r = with_solr_fields(_xml_rows(spark, root, ["solr"])).filter(gates.solr_metadata_gate(F.col("s_format")))
    return r.select(
        *KEY,
        "doc_id",
        F.col("s_title").alias("title"),
        dates.to_instant(F.col("s_modified")).alias("provider_updated_at"),
        solr_uri().alias("canonical_uri"),
        (F.lower(strip(F.col("s_public"))) == "true").alias("free_to_read"),
    )


def annotated_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Energy-report creators split on ';' with ORCID, email and affiliation annotations pulled out."""
    r = _xml_rows(spark, root, ["doe"])
    people = contributors.annotated_contributors(F.col("x_doe").getField("dc:creator"))
    exploded = r.select(*KEY, F.posexplode(people).alias("i", "c"))
    return exploded.select(
        *KEY,
        (F.col("i") + 1).cast("int").alias("ordinal"),
        F.col("c.name").alias("name"),
        F.col("c.orcid").alias("orcid"),
        F.col("c.email").alias("email"),
        F.col("c.affiliations").alias("affiliations"),
    )


def doe_uri() -> Column:
    """The canonical URI of an energy report: its DOI as a link, else its citation link."""
    x = F.col("x_doe")
    doi = strip(x.getField("dc:doi"))
    return F.when(F.coalesce(doi, F.lit("")) != "", F.concat(F.lit(uris.DOI_PREFIX), doi)).otherwise(
        strip(x.getField("dcq:identifier-citation"))
    )


def normalize_doe(spark: SparkSession, root: str) -> DataFrame:
    """Energy-report RDF records mapped to record fields."""
    r = _xml_rows(spark, root, ["doe"])
    x = F.col("x_doe")
    return r.select(
        *KEY,
        "doc_id",
        normalize.text_trimmed(x.getField("dc:title")).alias("title"),
        dates.to_instant(x.getField("dc:dateEntry")).alias("provider_updated_at"),
        doe_uri().alias("canonical_uri"),
        normalize.text_trimmed(x.getField("dcq:publisherSponsor")).alias("sponsor"),
    )


def normalize_rss(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """RSS feed items: trimmed title and link, and the publication date read with its zone.

    Items without a zoned date stay here with no date, and also go to ``quarantine`` under ``out``
    (a fresh work folder by default), since they can't be stored or published.
    """
    r = _xml_rows(spark, root, ["rss"])
    x = F.col("x_rss")
    items = r.select(
        *KEY,
        "source",
        "doc_id",
        "doc",
        normalize.text_trimmed(x["title"]).alias("title"),
        normalize.text_trimmed(x["link"]).alias("canonical_uri"),
        dates.rss_instant(x["pubDate"]).alias("provider_updated_at"),
    )
    undated = items.where("provider_updated_at is null").select(*KEY, "source", "doc_id", "doc", F.lit("date").alias("reason"))
    write_table(undated, f"{out or work_dir(spark, 'rss-items')}/quarantine", spark)
    return items.drop("source", "doc")


# ---------------------------------------------------------------------------
# Citation-API JSON pages
# ---------------------------------------------------------------------------


def split_json_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One raw row per work of each parseable citation-API page.

    Pages that can't be split go to ``quarantine`` under ``out`` (a fresh work folder by default).
    """
    write_table(split_json_page_rejects(spark, root), f"{out or work_dir(spark, 'json-pages')}/quarantine", spark)
    return _works(spark, root).select(*KEY, "source", "doc_id", "doc")


def split_json_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 JSON pages that do not parse, with the reason."""
    return pages.json_page_rejects(read_table(spark, root, "json_pages"))


def map_json(spark: SparkSession, root: str) -> DataFrame:
    """Citation works projected to record fields by pointer paths; missing members are NULL."""
    w = F.col("w")
    return _works(spark, root).select(
        *KEY,
        F.get(w["title"], 0).alias("title"),
        F.get(w["subtitle"], 0).alias("description"),
        w["publisher"].alias("publisher"),
        F.get(w.getField("container-title"), 0).alias("container"),
        F.transform(F.coalesce(w["author"], F.array()), normalize.author_name).alias("authors"),
    )


def sponsorship_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per funder of each work, with sponsor and award."""
    w = _works(spark, root).select(*KEY, F.posexplode(normalize.sponsorships(F.col("w"))).alias("i", "s"))
    return w.select(
        *KEY,
        (F.col("i") + 1).cast("int").alias("ordinal"),
        F.col("s.sponsor_name").alias("sponsor_name"),
        F.col("s.award_name").alias("award_name"),
        F.col("s.award_id").alias("award_id"),
    )


def access_and_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License URLs of each work and, when it has one, the free-to-read start date."""
    w = F.col("w")
    licenses = F.filter(F.transform(F.coalesce(w["license"], F.array()), lambda l: l["URL"]), lambda u: u.isNotNull())
    issued = dates.date_from_parts(F.get(w["issued"].getField("date-parts"), 0))
    return _works(spark, root).select(
        *KEY,
        licenses.alias("licenses"),
        F.when(F.size(licenses) > 0, F.to_date(issued)).alias("free_to_read_start"),
    )


def route_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Each work of the citation feed routed to biomedcentral or springer by its publisher."""
    return _works(spark, root).select(*KEY, "doc_id", gates.publisher_target(F.col("w.publisher")).alias("target"))


def normalize_citation_json(spark: SparkSession, root: str) -> DataFrame:
    """Citation works mapped to record fields: title, date parts, subjects and DOI link."""
    r = normalize.work_outcome(_works(spark, root))
    return r.select(*KEY, "doc_id", "title", "provider_updated_at", "tags", "canonical_uri")


def normalize_publisher_feed(spark: SparkSession, root: str) -> DataFrame:
    """The publisher feed split into two sources with their URI preferences."""
    w = _works(spark, root)
    target = gates.publisher_target(F.col("w.publisher"))
    urls = F.filter(F.array(F.col("w.URL")), lambda u: u.isNotNull())
    doi_links = F.filter(urls, lambda u: u.contains("dx.doi.org"))
    canonical = F.when(target == "biomedcentral", F.try_element_at(doi_links, F.lit(-1))).otherwise(
        F.get(urls, 0)
    )
    return w.select(*KEY, target.alias("target"), canonical.alias("canonical_uri"))


def ingest_citation_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Citation pages harvested into current documents: the last arriving valid item per key wins.

    Writes under ``out`` (a fresh work folder by default): ``quarantine`` (unreadable pages and
    rejected items, with reasons), ``documents`` (raw and normalized), ``versions`` (each state that
    a document's text went through), and the serving tables ``serving`` and ``serving_legacy``.
    """
    out = out or work_dir(spark, "citation-harvest")
    arrival = ["fetched_at", "page_id", "position"]
    fields = ["title", "provider_updated_at", "n_authors", "canonical_uri", "tags", "contributors"]
    items = normalize.work_outcome(_works(spark, root))
    items = items.select(*arrival, "source", "doc_id", "doc", "outcome", "reason", *fields)
    items = write_table(items, f"{out}/_items", spark)
    rejected = items.where("outcome = 'rejected'").select(
        "page_id", "position", F.col("source").alias("provider"), F.lit("normalize").alias("stage"), "reason"
    )
    unreadable = split_json_page_rejects(spark, root)
    write_table(rejected.unionByName(unreadable, allowMissingColumns=True), f"{out}/quarantine", spark)

    valid = items.where("outcome = 'normalized'")
    day = F.unix_date(F.to_date("fetched_at"))
    states = history.with_previous(valid, ["source", "doc_id"], arrival, "doc", bucket=day)
    states = states.where(history.starts_state("doc")).select("source", "doc_id", *arrival, "doc")
    write_table(states, f"{out}/versions", spark)
    latest = valid.groupBy("source", "doc_id").agg(F.max_by(F.struct("doc", *fields), F.struct(*arrival)).alias("d"))
    documents = write_table(latest.select("source", "doc_id", "d.*"), f"{out}/documents", spark)
    # Citation works name no e-mail addresses.
    people = F.transform("contributors", lambda c: c.withField("email", F.lit(None).cast("string")))
    legacy = documents.select(
        "source",
        "doc_id",
        "title",
        "tags",
        F.col("canonical_uri").alias("id_url"),
        F.col("provider_updated_at").alias("date_updated"),
        serving.legacy_contributors(people).alias("contributors"),
    )
    write_table(legacy, f"{out}/serving_legacy", spark)
    current = documents.select(
        "source", "doc_id", "title", "provider_updated_at", F.col("n_authors").cast("int").alias("n_authors"), "canonical_uri"
    )
    return write_table(current, f"{out}/serving", spark)


# ---------------------------------------------------------------------------
# The combined corpus and page reading
# ---------------------------------------------------------------------------


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """All providers' raw records in one corpus; the same doc_id from two sources stays twice."""
    xml_pages, providers = read_table(spark, root, "xml_pages"), read_table(spark, root, "providers")
    oai = pages.split_oai_pages(pages.pages_of_format(xml_pages, providers, ["oai_dc"]))
    other = pages.split_xml_pages(pages.pages_of_format(xml_pages, providers, ["rss", "solr", "doe"]))
    works = pages.split_json_pages(read_table(spark, root, "json_pages"))
    cols = [*KEY, "source", "doc_id"]
    return (
        oai.select(F.lit("xml").alias("kind"), *cols)
        .unionByName(other.select(F.lit("xml").alias("kind"), *cols))
        .unionByName(works.select(F.lit("json").alias("kind"), *cols))
    )


_HAS_TOKEN = r"(?s)<resumptionToken\b[^>]*>\s*\S[^<]*</resumptionToken>"
_MORE_PAGES = r"(?s)<records\b[^>]*\bmorepages=\"true\""


def day_after_latest_fetch(xml_pages: DataFrame, json_pages: DataFrame) -> str:
    """The day after the latest fetch over both page tables, as ISO text."""
    both = xml_pages.select("fetched_at").unionByName(json_pages.select("fetched_at"))
    return both.agg(F.date_format(F.date_add(F.to_date(F.max("fetched_at")), 1), "yyyy-MM-dd")).first()[0]


def read_feed(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Pages fetched within each provider's harvest window, with whether a next page follows.

    ``as_of`` defaults to the day after the latest fetch, i.e. the daily run
    that covers the most recent pages.
    """
    xml_pages, json_pages = read_table(spark, root, "xml_pages"), read_table(spark, root, "json_pages")
    providers = read_table(spark, root, "providers")
    as_of = as_of or day_after_latest_fetch(xml_pages, json_pages)
    body = F.col("body")
    xml_next = F.when(F.col("file_format") == "oai_dc", body.rlike(_HAS_TOKEN)).when(
        F.col("file_format") == "doe", body.rlike(_MORE_PAGES)
    ).otherwise(F.lit(False))
    cursor = F.from_json(body, pages.JSON_PAGE_SCHEMA, {"mode": "PERMISSIVE"})["message"].getField("next-cursor")
    all_pages = xml_pages.select("page_id", "provider", "fetched_at", "status_code", body).withColumn(
        "kind", F.lit("xml")
    ).unionByName(json_pages.select("page_id", "provider", "fetched_at", "status_code", body).withColumn("kind", F.lit("json")))
    settings = bounded_broadcast(
        providers.select(
            F.col("short_name").alias("provider"), "file_format", "window_start_shift_days", "window_end_shift_days"
        )
    )
    p = all_pages.join(settings, "provider")
    start, end = gates.harvest_window(F.lit(as_of), F.col("window_start_shift_days"), F.col("window_end_shift_days"))
    has_next = F.when(F.col("kind") == "json", cursor.isNotNull()).otherwise(xml_next)
    return p.filter(F.col("fetched_at").between(start, end)).select(
        "page_id", "provider", "status_code", F.coalesce(has_next, F.lit(False)).alias("has_next")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, input tables as views)
# ---------------------------------------------------------------------------

_WORKS_SQL = """
WITH p AS (
  SELECT page_id, provider, CAST(body AS JSON) AS j FROM json_pages
  WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.message') = 'OBJECT'
), w AS (
  SELECT page_id, provider, k, json_extract(j, '$.message.items[' || k || ']') AS w
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(j, '$.message.items'), 0) AS BIGINT))) AS k FROM p)
)
"""

SPLIT_JSON_PAGES_SQL = _WORKS_SQL + """
SELECT page_id, CAST(k + 1 AS INTEGER) AS position, provider AS source,
       coalesce(json_extract_string(w, '$.DOI'), json_extract_string(w, '$.id')) AS doc_id,
       CAST(w AS VARCHAR) AS doc
FROM w
"""

ROUTE_BY_PUBLISHER_SQL = _WORKS_SQL + """
SELECT page_id, CAST(k + 1 AS INTEGER) AS position,
       coalesce(json_extract_string(w, '$.DOI'), json_extract_string(w, '$.id')) AS doc_id,
       CASE WHEN lower(trim(json_extract_string(w, '$.publisher'))) = 'biomed central'
            THEN 'biomedcentral' ELSE 'springer' END AS target
FROM w
"""

MAP_JSON_SQL = _WORKS_SQL + """
SELECT page_id, CAST(k + 1 AS INTEGER) AS position,
       json_extract_string(w, '$.title[0]') AS title,
       json_extract_string(w, '$.subtitle[0]') AS description,
       json_extract_string(w, '$.publisher') AS publisher,
       json_extract_string(w, '$."container-title"[0]') AS container,
       list_transform(coalesce(CAST(json_extract(w, '$.author') AS JSON[]), []),
         lambda a: CASE WHEN json_extract_string(a, '$.given') IS NOT NULL
                        THEN concat_ws(' ', json_extract_string(a, '$.given'), json_extract_string(a, '$.family'))
                        ELSE json_extract_string(a, '$.family') END) AS authors
FROM w
"""

SPONSORSHIP_TABLE_SQL = _WORKS_SQL + """
, f AS (
  SELECT page_id, k, unnest(range(CAST(coalesce(json_array_length(w, '$.funder'), 0) AS BIGINT))) AS i, w FROM w
), g AS (
  SELECT page_id, k, i, json_extract(w, '$.funder[' || i || ']') AS f FROM f
)
SELECT page_id, CAST(k + 1 AS INTEGER) AS position, CAST(i + 1 AS INTEGER) AS ordinal,
       json_extract_string(f, '$.name') AS sponsor_name,
       CASE WHEN coalesce(json_array_length(f, '$.award'), 0) > 0
            THEN array_to_string(CAST(json_extract(f, '$.award') AS VARCHAR[]), ', ') END AS award_name,
       CASE WHEN coalesce(json_array_length(f, '$.award'), 0) > 0 AND json_extract_string(f, '$.DOI') IS NOT NULL
            THEN 'http://dx.doi.org/' || json_extract_string(f, '$.DOI') END AS award_id
FROM g
"""
