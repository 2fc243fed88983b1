"""Jobs over zipped grant exports: choosing files from the catalog, loading grants, and funding of institutions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import strip
from shelfmark.operators.normalize import text_trimmed
from shelfmark.operators.sinks import write_table
from shelfmark.plans.institutions import load_institutions
from shelfmark.sources import archives, catalog
from shelfmark.sources.metadata_xml import GRANT_SCHEMA
from shelfmark.tables import read_table, work_dir

START, END = dt.date(2024, 3, 1), dt.date(2024, 9, 30)


def select_catalog_files(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Export files that the catalog lists for a date range, each once, with its label's date and full URL."""
    pages = read_table(spark, root, "catalog_pages").where("status_code = 200").withColumnRenamed("body", "html")
    chosen = catalog.select_catalog_files(pages, start, end)
    hosts = pages.select("page_id", F.regexp_extract("url", r"^https?://[^/]+", 0).alias("host"))
    chosen = chosen.join(hosts, "page_id").withColumn("url", F.when(F.col("url").startswith("/"), F.concat("host", "url")).otherwise(F.col("url")))
    return chosen.select("kind", "week_date", "fiscal_year", "url").dropDuplicates(["url"])


def read_zipped_xml(spark: SparkSession, root: str) -> DataFrame:
    """Every grant element of every stored archive, or the reason why the archive can't be read."""
    stored = read_table(spark, root, "grant_archives").select(F.col("archive_id").cast("string").alias("path"), "content")
    rows = archives.zipped_xml_rows(stored)
    return rows.select(F.col("path").cast("long").alias("archive_id"), "position", "application_id", "doc", "error")


def current_grants(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest row of each application, from the archive fetched last.

    ``rows`` are those of ``read_zipped_xml``.  An archive that breaks off counts as unreadable as a whole.
    """
    broken = rows.where("error is not null").select("archive_id")
    whole = rows.where("application_id is not null").join(broken, "archive_id", "left_anti")
    whole = whole.join(stored.select("archive_id", "fetched_at"), "archive_id")
    latest = whole.groupBy("application_id").agg(
        F.max_by(F.struct("archive_id", "doc"), F.struct("fetched_at", "archive_id", "position")).alias("row")
    )
    parsed = latest.select("application_id", "row.archive_id", F.from_xml("row.doc", GRANT_SCHEMA).alias("x"))
    names = F.transform(F.coalesce("x.PIS.PI", F.array().cast(GRANT_SCHEMA["PIS"].dataType["PI"].dataType)), lambda pi: text_trimmed(pi["PI_NAME"]))
    return parsed.select(
        "application_id",
        text_trimmed(F.col("x.PROJECT_TITLE")).alias("title"),
        text_trimmed(F.get("x.ORG_NAME", 0)).alias("organization"),
        text_trimmed(F.col("x.ORG_CITY")).alias("city"),
        F.array_compact(names).alias("investigators"),
        strip(F.col("x.AWARD_NOTICE_DATE")).try_cast("date").alias("award_notice_date"),
        strip(F.col("x.TOTAL_COST")).try_cast("long").alias("total_cost"),
        "archive_id",
    )


def ingest_grant_exports(
    spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END, out: str | None = None
) -> DataFrame:
    """Load the grants of a date range: choose files, open their archives, keep each grant's latest row.

    Writes under ``out`` (a fresh work folder by default): ``missing`` (chosen files that were never
    stored), ``quarantine`` (unreadable archives and rows without an application id) and ``grants``.
    """
    out = out or work_dir(spark, "grant-exports")
    chosen = select_catalog_files(spark, root, start, end).select("url")
    stored = read_table(spark, root, "grant_archives")
    write_table(chosen.join(stored, "url", "left_anti"), f"{out}/missing", spark)
    wanted = stored.join(chosen, "url", "left_semi").select("archive_id", "fetched_at")
    rows = write_table(read_zipped_xml(spark, root).join(wanted, "archive_id", "left_semi"), f"{out}/_rows", spark)
    reason = F.coalesce("error", F.lit("no application id"))
    write_table(rows.where("application_id is null").select("archive_id", "position", "doc", reason.alias("reason")), f"{out}/quarantine", spark)
    return write_table(current_grants(rows, wanted), f"{out}/grants", spark).drop("city")


def compared(text: Column) -> Column:
    """A name as it is compared: lower case, single spaces, and empty rather than missing."""
    return F.lower(strip(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")))


def institution_funding(spark: SparkSession, root: str) -> DataFrame:
    """Grants and costs per organization, matched to one institution of its name, or of its name and city.

    Grants are added up first, so each counts once however many institutions share a name.
    """
    rows = write_table(read_zipped_xml(spark, root), f"{work_dir(spark, 'funding')}/rows", spark)
    grants = current_grants(rows, read_table(spark, root, "grant_archives"))
    totals = grants.groupBy(compared(F.col("organization")).alias("organization"), compared(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("n_grants"), F.coalesce(F.sum("total_cost"), F.lit(0)).alias("total_cost")
    )
    institutions = load_institutions(spark, root).select("id_", compared(F.col("name")).alias("organization"), compared(F.col("city")).alias("city"))
    one = [F.count(F.lit(1)).alias("n"), F.min("id_").alias("id_")]
    by_name = institutions.groupBy("organization").agg(*one).select("organization", F.struct("n", "id_").alias("named"))
    by_city = institutions.groupBy("organization", "city").agg(*one).select("organization", "city", F.struct("n", "id_").alias("there"))
    found = totals.join(by_name, "organization", "left").join(by_city, ["organization", "city"], "left")
    unique = F.when(F.col("named.n") == 1, F.col("named.id_")).when(F.col("there.n") == 1, F.col("there.id_"))
    match = F.when(F.col("named").isNull(), "none").when(unique.isNotNull(), "unique").otherwise("ambiguous")
    return found.select("organization", "city", match.alias("match"), unique.alias("institution_id"), "n_grants", "total_cost")
