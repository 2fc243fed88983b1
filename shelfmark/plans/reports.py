"""Reports on the harvest: days without data, filled fields, and access to funded works."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators import normalize
from shelfmark.plans import oai
from shelfmark.sources import pages
from shelfmark.tables import read_table

#: Fields of a normalized record that the completeness report counts.
FIELDS = ("title", "description", "publisher", "contributors", "tags", "languages", "provider_updated_at")


def harvest_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of days on which a provider delivered no usable page, ready for a backfill.

    A page is usable if its status is 200 and its body isn't blank.  The days run from the first to
    the last fetch over all providers, so a provider without pages has one gap of them all.  Pushed
    feeds are never fetched and have no gaps.
    """
    columns = ["provider", F.to_date("fetched_at").alias("day"), "status_code", "body"]
    fetched = read_table(spark, root, "xml_pages").select(*columns).unionByName(read_table(spark, root, "json_pages").select(*columns))
    usable = (F.col("status_code") == 200) & F.col("body").rlike(r"\S")
    days = fetched.groupBy("provider", "day").agg(F.max(usable).alias("covered"), F.count(F.lit(1)).alias("n_pages"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    providers = read_table(spark, root, "providers").where("file_format != 'push'").select(F.col("short_name").alias("provider"))
    wanted = providers.crossJoin(F.broadcast(span)).select("provider", F.explode(F.sequence("first", "last")).alias("day"))
    missing = wanted.join(days, ["provider", "day"], "left").where(~F.coalesce("covered", F.lit(False)))
    # A provider has one row a day at most, so numbering them takes little room.
    number = F.row_number().over(Window.partitionBy("provider").orderBy("day"))
    runs = missing.withColumn("run", F.date_sub("day", number)).groupBy("provider", "run")
    return runs.agg(
        F.min("day").alias("gap_start"),
        F.max("day").alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.coalesce(F.sum("n_pages"), F.lit(0)).alias("n_failed_pages"),
    ).drop("run")


def is_filled(value: Column, kind: str) -> Column:
    """Whether a field says anything: a text or a list with more than white space in it, or a date."""
    if kind == "string":
        return F.coalesce(value.rlike(r"\S"), F.lit(False))
    if kind.startswith("array"):
        return F.coalesce(F.exists(value, lambda text: F.coalesce(text.rlike(r"\S"), F.lit(False))), F.lit(False))
    return value.isNotNull()


def metadata_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How many of each provider's Dublin Core records fill each field."""
    records = oai.gated_records(spark, root).drop("contributors").withColumnRenamed("contributor_names", "contributors")
    kinds = dict(records.dtypes)
    filled = [F.count_if(is_filled(F.col(field), kinds[field])).alias(field) for field in FIELDS]
    counts = records.groupBy("source").agg(F.count(F.lit(1)).alias("n_records"), *filled)
    rows = counts.unpivot(["source", "n_records"], list(FIELDS), "field", "n_filled")
    return rows.select("source", "field", "n_records", "n_filled", (F.col("n_filled") / F.col("n_records")).alias("filled_part"))


def funder_access_report(spark: SparkSession, root: str) -> DataFrame:
    """Works, awards and licensed works of each funder and year, from the latest version of each work."""
    works = normalize.work_outcome(pages.split_json_pages(read_table(spark, root, "json_pages"))).where("outcome = 'normalized'")
    arrival = F.struct("fetched_at", "page_id", "position")
    fields = F.struct("provider_updated_at", "w.funder", "w.license")
    latest = works.groupBy(F.lower("w.DOI").alias("doi")).agg(F.max_by(fields, arrival).alias("work")).select("doi", "work.*")
    licensed = F.coalesce(F.exists("license", lambda entry: entry["URL"].isNotNull()), F.lit(False))
    funded = latest.select("doi", F.year("provider_updated_at").alias("year"), licensed.alias("licensed"), F.explode("funder").alias("f"))
    name = F.lower(F.trim(F.regexp_replace("f.name", r"\s+", " ")))
    funded = funded.select(name.alias("funder"), "year", "doi", "licensed", "f.award").where("funder != ''")
    totals = funded.select("funder", "year", "doi", "licensed").distinct().groupBy("funder", "year")
    totals = totals.agg(F.count("doi").alias("n_works"), F.count_if("licensed").alias("n_licensed"))
    awards = funded.select("funder", "year", F.explode("award").alias("award")).select("funder", "year", F.trim("award").alias("award"))
    awards = awards.where("award != ''").distinct().groupBy("funder", "year").agg(F.count("award").alias("n_awards"))
    return totals.join(awards, ["funder", "year"], "left").select(
        "funder", "year", "n_works", F.coalesce("n_awards", F.lit(0)).cast("long").alias("n_awards"), "n_licensed"
    )
