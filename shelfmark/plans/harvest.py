"""The whole harvest: pages of every provider and format into one document store and both serving tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import dates
from shelfmark.functions.text import strip
from shelfmark.operators import gates, history, normalize, serving, store
from shelfmark.operators.sinks import write_table
from shelfmark.plans import oai, sources
from shelfmark.sources import pages
from shelfmark.tables import read_table, saved, spread, work_dir

KEY = ["source", "doc_id"]
ARRIVAL = ["fetched_at", "page_id", "position"]
TEXTS = "array<string>"


def _people(names: Column) -> Column:
    """Contributors by name, where a format has no e-mail addresses."""
    return F.transform(F.coalesce(names, F.array().cast(TEXTS)), lambda n: F.struct(n.alias("name"), F.lit(None).cast("string").alias("email")))


def _record(filetype: str, **fields: Column) -> list[Column]:
    """The columns that all formats share; ``fields`` are those of the normalized half."""
    return [*ARRIVAL, *KEY, "doc", F.lit(filetype).alias("filetype"), "outcome", "reason", F.struct(*(c.alias(n) for n, c in fields.items())).alias("record")]


def _oai_records(spark: SparkSession, root: str) -> DataFrame:
    return oai.labelled_records(spark, root).select(*_record(
        "xml",
        title=F.col("title"),
        description=F.col("description"),
        publisher=F.col("publisher"),
        provider_updated_at=F.col("provider_updated_at"),
        canonical_uri=F.col("uris.canonicalUri"),
        tags=F.col("tags"),
        contributors=_people(F.col("contributor_names")),
    ))


def _item_records(spark: SparkSession, root: str) -> DataFrame:
    """RSS items, Solr documents and energy-report records, parsed in one pass over their pages."""
    found = read_table(spark, root, "xml_pages"), read_table(spark, root, "providers"), ["rss", "solr", "doe"]
    rows = sources.with_solr_fields(pages.split_xml_pages(spread(pages.pages_of_format(*found), "page_id")))
    kind, rss, doe = F.col("file_format"), F.col("x_rss"), F.col("x_doe")
    broken = F.coalesce("x_rss._corrupt_record", "x_solr._corrupt_record", "x_doe._corrupt_record").isNotNull()
    skipped = (kind == "solr") & ~F.coalesce(gates.solr_metadata_gate(F.col("s_format")), F.lit(False))

    def by_format(of_rss: Column, of_solr: Column, of_doe: Column) -> Column:
        return F.when(kind == "rss", of_rss).when(kind == "solr", of_solr).otherwise(of_doe)

    title = by_format(normalize.text_trimmed(rss["title"]), F.col("s_title"), normalize.text_trimmed(doe["dc:title"]))
    date = by_format(dates.rss_instant(rss["pubDate"]), dates.to_instant(F.col("s_modified")), dates.to_instant(doe["dc:dateEntry"]))
    uri = by_format(normalize.text_trimmed(rss["link"]), sources.solr_uri(), sources.doe_uri())
    mapped = rows.select("*", title.alias("title"), date.alias("date"), F.nullif(uri, F.lit("")).alias("uri"))
    reason = F.when(broken, "parse").when(skipped, "gate").when(F.col("date").isNull(), "date").when(F.col("uri").isNull(), "uri")
    outcome = F.when(F.col("reason").isNull(), "normalized").when(F.col("reason") == "gate", "skipped").otherwise("rejected")
    none = F.lit(None).cast("string")
    return mapped.withColumn("reason", reason).withColumn("outcome", outcome).select(*_record(
        "xml",
        title=F.col("title"),
        description=by_format(normalize.text_trimmed(rss["description"]), none, normalize.text_trimmed(doe["dc:description"])),
        publisher=by_format(none, none, normalize.text_trimmed(doe["dcq:publisher"])),
        provider_updated_at=F.col("date"),
        canonical_uri=F.col("uri"),
        tags=F.when(kind == "solr", F.col("s_keywords")).otherwise(F.array().cast(TEXTS)),
        contributors=_people(F.array_compact(F.array_distinct(F.concat(F.array("s_author"), "s_origins", "s_investigators")))),
    ))


def _work_records(spark: SparkSession, root: str) -> DataFrame:
    works = normalize.work_outcome(pages.split_json_pages(spread(read_table(spark, root, "json_pages"), "page_id")))
    return works.select(*_record(
        "json",
        title=F.col("title"),
        description=F.col("description"),
        publisher=F.col("publisher"),
        provider_updated_at=F.col("provider_updated_at"),
        canonical_uri=F.col("canonical_uri"),
        tags=F.col("tags"),
        contributors=_people(F.col("author_names")),
    ))


def all_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every page with its outcome, under the rules of its provider's format."""
    found = _oai_records(spark, root).unionByName(_item_records(spark, root)).unionByName(_work_records(spark, root))
    found = found.withColumn("doc_id", F.nullif(strip(F.col("doc_id")), F.lit("")))
    nameless = (F.col("outcome") == "normalized") & F.col("doc_id").isNull()
    title = F.col("record").withField("title", F.coalesce("record.title", F.lit("")))
    return found.withColumns({
        "outcome": F.when(nameless, "rejected").otherwise(F.col("outcome")),
        "reason": F.when(nameless, "id").otherwise(F.col("reason")),
        "record": F.when((F.col("outcome") == "normalized") & ~nameless, title),
    })


def unreadable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of any format that can't be taken apart, with the reason."""
    return (
        oai.split_oai_page_rejects(spark, root)
        .unionByName(sources.split_xml_page_rejects(spark, root), allowMissingColumns=True)
        .unionByName(sources.split_json_page_rejects(spark, root), allowMissingColumns=True)
    )


def changing_documents(records: DataFrame) -> DataFrame:
    """All records of the documents whose raw text was not the same each time."""
    digest = F.coalesce(store.state_hash(F.col("doc")), F.lit(""))
    texts = records.groupBy(*KEY).agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    return records.join(texts.where("low != high"), KEY, "left_semi")


def earlier_states(records: DataFrame) -> DataFrame:
    """Each state of a document's halves that a later one replaced, from first to last.

    A state lasts until the raw text changes.  Where a text did not normalize, the normalized half
    before it stays.
    """
    day = F.unix_date(F.to_date("fetched_at"))
    # The steps below read their rows several times, and a text that never changed has no earlier state.
    records = saved(changing_documents(records.select(*KEY, *ARRIVAL, "doc", "filetype", "record")), "changing-documents")
    records = records.withColumn("arrival", F.struct(*ARRIVAL))
    states = history.with_previous(records, KEY, "arrival", "doc", bucket=day)
    states = states.withColumn("is_start", history.starts_state("doc"))
    states = history.with_latest_known(states, KEY, "arrival", "record", "known")
    states = history.with_state_numbers(states, KEY, "arrival")
    return states.where("is_start and state_no < n_states").select(
        *KEY, F.col("state_no").alias("version_no"), *ARRIVAL, "doc", "filetype", F.col("known").alias("record")
    )


def harvest_all_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Harvest all pages and return the normalized documents, with how often each was normalized.

    Records and pages fail alone.  Writes under ``out`` (a fresh work folder by default):
    ``quarantine``, ``events``, ``documents`` (raw and normalized halves), ``versions`` (replaced
    states of both halves), ``serving`` and ``serving_legacy``.
    """
    out = out or work_dir(spark, "harvest")
    records = write_table(all_records(spark, root), f"{out}/_records", spark)
    rejected = records.where("outcome = 'rejected'").select(
        "page_id", "position", F.col("source").alias("provider"), F.lit("normalize").alias("stage"), "reason"
    )
    write_table(rejected.unionByName(unreadable_pages(spark, root), allowMissingColumns=True), f"{out}/quarantine", spark)
    write_table(oai.stage_events(records), f"{out}/events", spark)

    named = records.where("doc_id is not null")
    write_table(earlier_states(named), f"{out}/versions", spark)
    arrival = F.struct(*ARRIVAL)
    documents = named.groupBy(*KEY).agg(
        F.max_by(F.struct("doc", "filetype"), arrival).alias("raw"),
        F.max_by("record", F.when(F.col("record").isNotNull(), arrival)).alias("record"),
        F.count("record").alias("n_normalized"),
    )
    documents = write_table(documents.select(*KEY, "raw.*", "record", "n_normalized"), f"{out}/documents", spark)
    served = documents.where("record is not null").select(*KEY, "record.*", "n_normalized")
    legacy = served.select(
        *KEY, "title", "tags", F.col("canonical_uri").alias("id_url"), F.col("provider_updated_at").alias("date_updated"),
        serving.legacy_contributors(F.col("contributors")).alias("contributors"),
    )
    write_table(legacy, f"{out}/serving_legacy", spark)
    current = served.select(*KEY, "title", "provider_updated_at", "canonical_uri", "n_normalized")
    return write_table(current, f"{out}/serving", spark)
