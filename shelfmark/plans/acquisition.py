"""Acquisition jobs over recorded HTTP responses and the article repository's commit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.operators.sinks import write_table
from shelfmark.tables import read_table, work_dir

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("owner", T.LongType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


def content_text(content: Column, encoding: Column) -> Column:
    """Response bytes as text in their declared encoding (UTF-8 unless Latin-1 is declared)."""
    latin = F.lower(F.coalesce(encoding, F.lit(""))).isin("iso-8859-1", "latin-1", "latin1")
    # Invalid UTF-8 bytes become U+FFFD instead of failing the job.
    return F.when(latin, F.decode(content, "ISO-8859-1")).otherwise(F.make_valid_utf8(content.cast("string")))


def request_key(responses: DataFrame) -> DataFrame:
    """Responses keyed by lower-cased method and URL."""
    return responses.withColumn("method_key", F.lower("method")).withColumn("url_key", F.lower("url"))


def crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Per request: whether the stored (latest) response can be reused or the request is due."""
    r = request_key(read_table(spark, root, "responses"))
    latest = F.struct("time_made", "response_id")
    agg = r.groupBy("method_key", "url_key").agg(
        F.max_by(F.struct("ok", "status_code"), latest).alias("stored"), F.count("*").alias("n_recorded")
    )
    return agg.select(
        F.col("method_key").alias("method"),
        F.col("url_key").alias("url"),
        F.col("stored.ok").alias("reusable"),
        F.col("stored.status_code").alias("last_status"),
        "n_recorded",
    )


def fetched_items(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listed item URLs joined to their latest good response: (fetched, missed).

    The listing is every distinct lower-cased URL requested with GET; an item
    is fetched when a response for it is ok and its content parses as JSON.
    """
    r = request_key(responses)
    listing = r.filter(F.col("method_key") == "get").select(F.col("url_key").alias("url")).distinct()
    body = F.from_json(content_text(F.col("content"), F.col("encoding")), ITEM_SCHEMA, {"mode": "PERMISSIVE"})
    good = r.withColumn("j", body).filter(
        F.col("ok") & F.col("j").isNotNull() & F.col("j._corrupt_record").isNull() & F.col("j.id").isNotNull()
    )
    best = good.groupBy(F.col("url_key").alias("url")).agg(
        F.max_by(F.col("j"), F.struct("time_made", "response_id")).alias("j")
    )
    fetched = listing.join(best, "url")
    missed = listing.join(best, "url", "left_anti")
    return fetched, missed


def join_listing_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Listed items expanded into id and title from their latest good response.

    Items that could not be fetched go to ``unfetched`` under ``out`` (a fresh work folder by default).
    """
    fetched, missed = fetched_items(read_table(spark, root, "responses"))
    write_table(missed, f"{out or work_dir(spark, 'listing')}/unfetched", spark)
    return fetched.select("url", F.col("j.id").alias("id"), F.col("j.title").alias("title"))


def unfetched_listing_items(spark: SparkSession, root: str) -> DataFrame:
    """Listed items that could not be fetched (reported apart from the details)."""
    _, missed = fetched_items(read_table(spark, root, "responses"))
    return missed


def owner_contributors(items: DataFrame, owners: DataFrame) -> DataFrame:
    """Item owners looked up in an owners table; unknown owners get empty names and no email."""
    o = owners.select("owner_id", "first_name", "last_name")
    j = items.join(o, items["owner"] == o["owner_id"], "left")
    return j.select(
        "url",
        "owner",
        F.coalesce("first_name", F.lit("")).alias("given_name"),
        F.coalesce("last_name", F.lit("")).alias("family_name"),
        F.lit(None).cast("string").alias("email"),
    )


def enrich_owners(spark: SparkSession, root: str) -> DataFrame:
    """Fetched items with the names of their owners from the ``owners`` table."""
    owners = read_table(spark, root, "owners")
    fetched, _ = fetched_items(read_table(spark, root, "responses"))
    items = fetched.select("url", F.col("j.owner").alias("owner"))
    return owner_contributors(items, owners).select("url", "owner", "given_name", "family_name")


def changed_article_files(
    spark: SparkSession, root: str, start: str = "2024-01-01 00:00:00", end: str = "2024-06-30 23:59:59"
) -> DataFrame:
    """Distinct article XML paths touched by commits within [start, end]."""
    c = read_table(spark, root, "commit_log")
    in_range = c.filter(F.col("committed_at").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    paths = in_range.select(F.explode("files").alias("path"))
    return paths.filter(F.col("path").endswith(".xml")).distinct()


# The same results stated in SQL (DuckDB dialect, input tables as views).

CRAWL_FRONTIER_SQL = """
WITH r AS (
  SELECT lower(method) AS m, lower(url) AS u, ok, status_code,
         row_number() OVER (PARTITION BY lower(method), lower(url) ORDER BY time_made DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY lower(method), lower(url)) AS n
  FROM responses
)
SELECT m AS method, u AS url, ok AS reusable, status_code AS last_status, n AS n_recorded FROM r WHERE rn = 1
"""

CHANGED_ARTICLE_FILES_SQL = """
SELECT DISTINCT path FROM (
  SELECT unnest(files) AS path FROM commit_log
  WHERE timezone('UTC', committed_at) BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
) WHERE suffix(path, '.xml')
"""
