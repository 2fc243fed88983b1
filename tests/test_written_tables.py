"""Tables that jobs write beside their result, read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.plans import acquisition, oai, sources, store


def test_citation_harvest_writes_its_tables(spark, sf0001, tmp_path):
    result = sources.ingest_citation_json(spark, sf0001, str(tmp_path))
    keys = {(r.source, r.doc_id) for r in result.collect()}
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("documents", "versions", "serving_legacy")}
    for table in tables.values():
        assert {(r.source, r.doc_id) for r in table.select("source", "doc_id").collect()} == keys
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rejected.where("reason is null").isEmpty()
    unreadable = {r.page_id for r in sources.split_json_page_rejects(spark, sf0001).collect()}
    assert unreadable <= {r.page_id for r in rejected.collect()}


def test_oai_records_write_rejects_and_events(spark, sf0001, tmp_path):
    outcomes = oai.normalize_records(spark, sf0001, str(tmp_path))
    n_rejected = outcomes.where("outcome = 'rejected'").count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("reason is not null").count() == n_rejected
    stored = spark.read.parquet(f"{tmp_path}/events").where("event = 'store' and status = 'completed'")
    assert stored.count() == outcomes.where("outcome = 'normalized'").count()


def test_archived_states_and_unfetched_items_are_written(spark, sf0001, tmp_path):
    archived = store.upsert_raw(spark, sf0001, f"{tmp_path}/store").agg(F.sum("n_archived")).first()[0]
    assert spark.read.parquet(f"{tmp_path}/store/versions").count() == archived
    fetched = {r.url for r in acquisition.join_listing_details(spark, sf0001, f"{tmp_path}/listing").collect()}
    assert fetched.isdisjoint(r.url for r in spark.read.parquet(f"{tmp_path}/listing/unfetched").collect())


def test_normalized_upserts_archive_both_halves(spark, sf0001, tmp_path):
    docs = store.upsert_normalized(spark, sf0001, str(tmp_path))
    versions = spark.read.parquet(f"{tmp_path}/versions")
    # Earlier states are those that the raw history holds, each with the form known by then.
    raw = store.version_history(spark, sf0001).where("not is_current")
    columns = ["source", "doc_id", "doc", "from_seq"]
    assert sorted(map(str, versions.select(columns).collect())) == sorted(map(str, raw.select(columns).collect()))
    assert not versions.where("norm_hash is not null").isEmpty()
    never = docs.where("not has_normalized").select("source", "doc_id")
    assert versions.join(never, ["source", "doc_id"]).where("norm_hash is not null").isEmpty()


def test_oai_harvest_publishes_both_serving_tables(spark, sf0001, tmp_path):
    current = oai.ingest_oai_harvest(spark, sf0001, str(tmp_path))
    legacy = spark.read.parquet(f"{tmp_path}/serving_legacy")
    columns = ["source", "doc_id", "title"]
    assert sorted(map(str, legacy.select(columns).collect())) == sorted(map(str, current.select(columns).collect()))
    assert not legacy.where("size(contributors) > 0").isEmpty()
