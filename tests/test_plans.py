"""Plan properties: built-in mappings stay in the JVM, filters reach the scan, results ignore partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfmark.operators import store
from shelfmark.plans import oai, sources
from shelfmark.plans import store as store_jobs
from shelfmark.tables import read_table, spread


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mappings_run_without_python(spark, sf001):
    for df in (oai.labelled_records(spark, sf001), sources.normalize_citation_json(spark, sf001), oai.contributor_table(spark, sf001)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_oai_normalization_shuffles_only_to_spread_pages(spark, sf001):
    # The one-file test table is under-split, so pages are spread by page_id;
    # normalization itself needs no shuffle on any record key.
    text = plan_text(oai.labelled_records(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert all("hashpartitioning(page_id" in line for line in exchanges)


def test_spread_leaves_a_well_split_input_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    well_split = spark.range(0, 1000, 1, cores * 2)
    assert spread(well_split, "id") is well_split
    under_split = spark.range(0, 1000, 1, 1)
    assert spread(under_split, "id").rdd.getNumPartitions() == cores


def test_source_filter_reaches_the_scan(spark, sf001):
    df = store_jobs.list_documents(spark, sf001, source="divareki")
    assert "EqualTo(source,divareki)" in plan_text(df)


def test_result_ignores_partitioning(spark, sf001):
    deliveries, providers = read_table(spark, sf001, "deliveries"), read_table(spark, sf001, "providers")
    cols = ["source", "doc_id", "doc", "n_versions", "first_seq", "last_seq"]

    def ingest(d):
        return sorted(store.documents(store.with_states(store.applied_deliveries(d, providers))).select(*cols).collect())

    assert ingest(deliveries.repartition(1)) == ingest(deliveries.repartition(7, "doc"))


def test_redelivering_current_docs_adds_no_version(spark, sf001):
    deliveries, providers = read_table(spark, sf001, "deliveries"), read_table(spark, sf001, "providers")
    once = store.documents(store.with_states(store.applied_deliveries(deliveries, providers)))
    shift = deliveries.agg(F.max("seq")).first()[0] + 1
    # Every stored key receives its current doc once more, after everything else.
    replay = (
        deliveries.join(once.select("source", "doc_id", F.col("latest_seq").alias("seq")), ["source", "doc_id", "seq"])
        .dropDuplicates(["seq"])
        .withColumn("seq", F.col("seq") + F.lit(shift))
    )
    twice = store.documents(store.with_states(store.applied_deliveries(deliveries.unionByName(replay), providers)))
    a = {(r.source, r.doc_id): (r.doc, r.n_versions, r.last_seq) for r in once.collect()}
    b = {(r.source, r.doc_id): (r.doc, r.n_versions, r.last_seq) for r in twice.collect()}
    assert a == b
