"""Jobs over OAI-PMH harvest pages: splitting, field cleaning, gates and normalization.

Each public function takes a Spark session and the folder holding the input
tables and returns a DataFrame; the cleaning logic itself lives in
``shelfmark.functions`` and ``shelfmark.operators`` and works on any DataFrame
of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import dates, languages, markup, names, tags, uris
from shelfmark.operators import gates, normalize, serving, variants
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.sinks import write_table
from shelfmark.sources import pages
from shelfmark.tables import read_table, work_dir

KEY = ["page_id", "position"]


def _records(spark: SparkSession, root: str) -> DataFrame:
    return pages.oai_records(read_table(spark, root, "xml_pages"), read_table(spark, root, "providers"))


def _with_metadata(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).filter("has_metadata")


def split_oai_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One raw row per record of each OAI page, with the page's resumption token.

    Pages that can't be split go to ``quarantine`` under ``out`` (a fresh work folder by default).
    """
    write_table(split_oai_page_rejects(spark, root), f"{out or work_dir(spark, 'oai-pages')}/quarantine", spark)
    xml_pages = read_table(spark, root, "xml_pages")
    oai = pages.pages_of_format(xml_pages, read_table(spark, root, "providers"), ["oai_dc"])
    return pages.split_oai_pages(oai).select(*KEY, "source", "doc_id", "filetype", "doc", "token")


def split_oai_page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """OAI pages that could not be split, with the reason."""
    xml_pages = read_table(spark, root, "xml_pages")
    oai = pages.pages_of_format(xml_pages, read_table(spark, root, "providers"), ["oai_dc"])
    return pages.oai_page_rejects(oai)


def classify_uris(spark: SparkSession, root: str) -> DataFrame:
    """Canonical, provider and object URIs of each record's identifiers."""
    r = _with_metadata(spark, root)
    u = uris.classify_uris(F.col("dc_identifier"), F.col("use_doi"))
    return r.select(
        *KEY,
        u["canonicalUri"].alias("canonical_uri"),
        u["providerUris"].alias("provider_uris"),
        u["objectUris"].alias("object_uris"),
        u["canonicalUri"].isNotNull().alias("has_uri"),
    )


def extract_dois(spark: SparkSession, root: str) -> DataFrame:
    """DOI resolver links from identifiers that mention a DOI."""
    r = _with_metadata(spark, root)
    return r.select(*KEY, uris.doi_links(F.col("dc_identifier")).alias("doi_links"))


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    """Subjects split on commas, lower-cased, stripped, de-duplicated and sorted."""
    r = _with_metadata(spark, root)
    return r.select(*KEY, tags.format_tags(F.col("dc_subject")).alias("tags"))


def contributor_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per creator or contributor name with its parsed parts."""
    r = _with_metadata(spark, root)
    exploded = r.select(*KEY, F.posexplode(F.concat("dc_creator", "dc_contributor")).alias("i", "name"))
    p = names.parse_name(F.col("name"))
    return exploded.select(
        *KEY,
        (F.col("i") + 1).cast("int").alias("ordinal"),
        "name",
        p["givenName"].alias("given_name"),
        p["additionalName"].alias("additional_name"),
        p["familyName"].alias("family_name"),
    )


def language_codes(spark: SparkSession, root: str) -> DataFrame:
    """Language names mapped to bibliographic codes; other values dropped."""
    r = _with_metadata(spark, root)
    return r.select(*KEY, languages.language_codes(F.col("dc_language")).alias("languages"))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Header datestamps as ISO 8601 text with an offset and as an instant."""
    r = _with_metadata(spark, root)
    return r.select(
        *KEY,
        dates.iso_with_offset(F.col("datestamp")).alias("datestamp"),
        dates.to_instant(F.col("datestamp")).alias("updated_at"),
    )


def pick_values(spark: SparkSession, root: str) -> DataFrame:
    """First title, last description and second-else-first description of each record."""
    r = _with_metadata(spark, root)
    d = F.col("dc_description")
    return r.select(
        *KEY,
        F.coalesce(F.get(F.col("dc_title"), 0), F.lit("")).alias("first_title"),
        F.try_element_at(d, F.lit(-1)).alias("last_description"),
        F.coalesce(F.get(d, 1), F.get(d, 0)).alias("second_description"),
    )


def flatten_markup(spark: SparkSession, root: str) -> DataFrame:
    """The first description reduced to its text nodes, CDATA included."""
    r = _with_metadata(spark, root)
    inner = markup.element_inner(pages.repair_xml(F.col("doc")), "dc:description")
    return r.select(*KEY, markup.text_only(inner).alias("text"))


def rewrite_uris(spark: SparkSession, root: str) -> DataFrame:
    """Identifier URLs with known bad prefixes repaired, and a record link built from the header id."""
    r = _with_metadata(spark, root)
    providers = read_table(spark, root, "providers").select(F.col("short_name").alias("provider"), F.col("url").alias("provider_url"))
    r = r.join(bounded_broadcast(providers), "provider")
    found = F.filter(F.transform(F.col("dc_identifier"), uris.first_url), lambda u: u != "")
    return r.select(
        *KEY,
        F.transform(found, uris.repair_url).alias("urls"),
        uris.link_from_id(F.col("provider_url"), F.col("doc_id")).alias("record_link"),
    )


def other_properties(spark: SparkSession, root: str) -> DataFrame:
    """Extra fields named by the provider's property list, as name -> JSON text."""
    r = _with_metadata(spark, root)
    return r.select(*KEY, normalize.other_properties(r).alias("properties"))


def map_xml(spark: SparkSession, root: str) -> DataFrame:
    """OAI payloads projected to record fields by fixed paths."""
    r = _with_metadata(spark, root)
    return r.select(
        *KEY,
        "doc_id",
        F.get(F.col("dc_title"), 0).alias("title"),
        F.get(F.col("dc_description"), 0).alias("description"),
        F.get(F.col("dc_publisher"), 0).alias("publisher"),
        F.col("dc_creator").alias("creators"),
        F.col("dc_subject").alias("subjects"),
    )


def filter_sets_any(spark: SparkSession, root: str) -> DataFrame:
    """Keys of records kept by the 'any' set rule."""
    return gates.filter_sets_any(_records(spark, root)).select(*KEY, "source")


def filter_sets_all(spark: SparkSession, root: str) -> DataFrame:
    """Keys of records kept by the 'all' set rule."""
    return gates.filter_sets_all(_records(spark, root)).select(*KEY, "source")


def filter_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Keys of records whose header is not marked deleted."""
    return gates.filter_deleted(_records(spark, root)).select(*KEY, "doc_id")


def labelled_records(spark: SparkSession, root: str) -> DataFrame:
    """Every OAI record with its outcome, reason and mapped fields."""
    return normalize.oai_outcome(_records(spark, root))


def normalize_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome and reason of each OAI record after gates, mapping and validation.

    Writes ``outcomes``, the rejected records (``quarantine``) and the stage events (``events``)
    under ``out`` (a fresh work folder by default).
    """
    out = out or work_dir(spark, "oai-records")
    title = F.when(F.col("outcome") == "normalized", F.col("title")).alias("title")
    labelled = labelled_records(spark, root).select(*KEY, "source", "doc_id", "doc", "outcome", "reason", title)
    labelled = write_table(labelled, f"{out}/outcomes", spark)
    write_table(labelled.where("outcome = 'rejected'").drop("outcome", "title"), f"{out}/quarantine", spark)
    write_table(stage_events(labelled), f"{out}/events", spark)
    return labelled.drop("doc")


def gated_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with Dublin Core metadata that pass the set and deleted gates, with all mapped fields."""
    r = normalize.oai_outcome(_with_metadata(spark, root))
    return r.filter(~F.col("reason").isin("deleted", "sets") | F.col("reason").isNull())


def normalize_oai_dc(spark: SparkSession, root: str) -> DataFrame:
    """Dublin Core records that pass the set and deleted gates, mapped to record fields."""
    return gated_records(spark, root).select(
        *KEY,
        "source",
        "doc_id",
        F.coalesce(F.get(F.col("dc_title"), 0), F.lit("")).alias("title"),
        F.col("contributor_names").alias("contributors"),
        "provider_updated_at",
        "tags",
        "languages",
    )


def normalize_oai_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every OAI record mapped under its provider's override of the Dublin Core mapping.

    ``provider_overrides`` has one row per provider that departs from the plain mapping.  Records of
    other providers are mapped plainly (``kind`` is null).  Each record carries its outcome and
    reason; mapped fields are null unless the record was normalized.
    """
    overrides = read_table(spark, root, "provider_overrides").select(
        F.col("short_name").alias("source"), "kind", "rewrite_from", "rewrite_to",
        F.replace("uri_template", F.lit("{}"), F.lit("{id}")).alias("template"),
    )
    r = variants.variant_outcome(_records(spark, root), overrides)
    ok = F.col("outcome") == "normalized"
    return r.select(
        *KEY,
        "source",
        "doc_id",
        "kind",
        "outcome",
        "reason",
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, F.col("description")).alias("description"),
        F.when(ok, F.transform(F.col("contributors"), lambda c: c["name"])).alias("contributors"),
        F.when(ok, F.col("uris.canonicalUri")).alias("canonical_uri"),
        F.when(ok, F.col("uris.providerUris")).alias("provider_uris"),
        F.when(ok, F.col("uris.objectUris")).alias("object_uris"),
        F.when(ok, F.col("languages")).alias("languages"),
        F.when(ok, F.col("provider_updated_at")).alias("provider_updated_at"),
    )


# ---------------------------------------------------------------------------
# End-to-end harvest
# ---------------------------------------------------------------------------

ARRIVAL = ["fetched_at", "page_id", "position"]


def _fetch_day():
    """Arrival buckets for per-key history: one bucket per fetch day."""
    return F.floor(F.unix_micros(F.col("fetched_at")) / F.lit(86_400_000_000)).cast("long")


def stage_events(labelled: DataFrame) -> DataFrame:
    """Stage events of each record: 'normalize' always, 'store' for normalized records.

    Each stage emits 'created' and 'started', then 'completed', 'skipped'
    (with the gate as reason) or 'failed' (with the rejection reason).
    """
    ending = (
        F.when(F.col("outcome") == "normalized", F.lit("completed"))
        .when(F.col("outcome") == "skipped", F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )

    def ev(event: str, status, reason=None):
        return F.struct(
            F.lit(event).alias("event"),
            (status if not isinstance(status, str) else F.lit(status)).alias("status"),
            (reason if reason is not None else F.lit(None).cast("string")).alias("reason"),
        )

    normalize_events = F.array(ev("normalize", "created"), ev("normalize", "started"), ev("normalize", ending, F.col("reason")))
    store_events = F.array(ev("store", "created"), ev("store", "started"), ev("store", "completed"))
    events = F.when(F.col("outcome") == "normalized", F.concat(normalize_events, store_events)).otherwise(normalize_events)
    return labelled.select("source", "doc_id", *KEY, F.explode(events).alias("e")).select(
        "source", "doc_id", *KEY, "e.event", "e.status", "e.reason"
    )


def stage_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audit counts of stage events per source, stage and status, from the written events table."""
    events = write_table(stage_events(labelled_records(spark, root)), work_dir(spark, "events"), spark)
    return events.groupBy("source", "event", "status").agg(F.count("*").alias("n"))


def ingest_oai_harvest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """OAI pages harvested end to end into current normalized documents.

    Splits pages, gates and validates records, writes rejects (records and
    unsplittable pages), the stage events, the documents table (last arriving
    record per key, raw and normalized), the version history of earlier
    states and both serving tables (normalized keys), then returns one row per
    key that has a normalized record, from its last normalized one.
    """
    from shelfmark.operators import history

    out = out or work_dir(spark, "oai-harvest")
    labelled = write_table(
        labelled_records(spark, root).select(
            *KEY, *[c for c in ("fetched_at",)], "source", "doc_id", "doc", "outcome", "reason", "title",
            "provider_updated_at", F.col("uris.canonicalUri").alias("canonical_uri"), "tags", "contributor_names",
        ),
        f"{out}/_records",
        spark,
    )
    rejects = labelled.filter(F.col("outcome") == "rejected").select(
        "page_id", F.col("source").alias("provider"), F.lit("normalize").alias("stage"), "reason"
    )
    write_table(rejects.unionByName(split_oai_page_rejects(spark, root)), f"{out}/rejects", spark)
    write_table(stage_events(labelled), f"{out}/events", spark)
    keyed = labelled.filter(F.col("doc_id").isNotNull())
    marked = history.with_previous(keyed, ["source", "doc_id"], ARRIVAL, "doc", bucket=_fetch_day())
    marked = marked.withColumn("is_start", history.starts_state("doc"))
    write_table(
        marked.filter("is_start").select("source", "doc_id", *ARRIVAL, "doc"), f"{out}/versions", spark
    )
    ok = F.col("outcome") == "normalized"
    arrival = F.struct(*ARRIVAL)
    docs = keyed.groupBy("source", "doc_id").agg(
        F.max_by("doc", arrival).alias("doc"),
        F.max_by(
            F.struct("title", "provider_updated_at", "canonical_uri", "tags", "contributor_names"), F.when(ok, arrival)
        ).alias("n"),
    )
    docs = write_table(docs, f"{out}/documents", spark)
    served = docs.filter(F.col("n").isNotNull())
    # Dublin Core names no e-mail addresses.
    people = F.transform("n.contributor_names", lambda c: F.struct(c.alias("name"), F.lit(None).cast("string").alias("email")))
    legacy = served.select(
        "source",
        "doc_id",
        "n.title",
        "n.tags",
        F.col("n.canonical_uri").alias("id_url"),
        F.col("n.provider_updated_at").alias("date_updated"),
        serving.legacy_contributors(people).alias("contributors"),
    )
    write_table(legacy, f"{out}/serving_legacy", spark)
    current = served.select(
        "source",
        "doc_id",
        F.col("n.title").alias("title"),
        F.col("n.provider_updated_at").alias("provider_updated_at"),
        F.col("n.canonical_uri").alias("canonical_uri"),
    )
    return write_table(current, f"{out}/serving", spark)


def subject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Live, approved works per source and subject tag, with the latest update.

    Records pass the set and deleted gates and validation; the last arriving
    normalized record of each key is its current state; its cleaned subject
    tags are exploded and counted.
    """
    r = labelled_records(spark, root).filter(F.col("outcome") == "normalized")
    arrival = F.struct(*ARRIVAL)
    current = r.groupBy("source", "doc_id").agg(
        F.max_by(F.struct("tags", "provider_updated_at"), arrival).alias("c")
    )
    per_tag = current.select("source", F.explode("c.tags").alias("subject"), F.col("c.provider_updated_at").alias("at"))
    return per_tag.groupBy("source", "subject").agg(
        F.count("*").alias("n_works"), F.max("at").alias("latest_updated_at")
    )


# The same result stated in SQL (DuckDB dialect, input tables as views).

SPLIT_OAI_PAGES_SQL = r"""
WITH p AS (
  SELECT x.page_id, x.provider, x.body FROM xml_pages x JOIN providers r ON r.short_name = x.provider
  WHERE x.status_code = 200 AND r.file_format = 'oai_dc'
), s AS (
  SELECT page_id, provider,
         nullif(trim(regexp_extract(body, '(?s)<resumptionToken\b[^>]*>(.*?)</resumptionToken>', 1)), '') AS token,
         regexp_extract_all(body, '(?s)<(?:[A-Za-z_][\w.-]*:)?record\b[^>]*>.*?</(?:[A-Za-z_][\w.-]*:)?record>') AS recs
  FROM p
), r AS (
  SELECT page_id, provider, token, unnest(recs) AS doc, unnest(range(CAST(len(recs) AS BIGINT))) AS k FROM s
)
SELECT page_id, CAST(k + 1 AS INTEGER) AS position, provider AS source,
       trim(regexp_extract(doc, '(?s)<header\b[^>]*>.*?<identifier>(.*?)</identifier>', 1), ' ' || chr(10) || chr(9) || chr(13)) AS doc_id,
       'xml' AS filetype, doc, token
FROM r
"""
