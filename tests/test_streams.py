"""Streams over made-up arriving files equal the batch jobs, across a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from shelfmark.operators import store
from shelfmark.streaming import stateful

SCHEMA = (
    "seq bigint, source string, doc_id string, filetype string, doc string, "
    "timestamps map<string,timestamp>, provider_updated_at timestamp"
)
T0 = dt.datetime(2024, 1, 1)


def rows(seqs, key_of, doc_of):
    return [(s, "a", key_of(s), "xml", doc_of(s), None, T0 - dt.timedelta(days=s % 5)) for s in seqs]


def test_ingest_and_changes_equal_batch_after_restart(spark):
    def key_of(s):
        return f"k{s % 4}"

    def doc_of(s):
        return "AB"[(s // 3) % 2]

    first = rows(range(1, 30), key_of, doc_of) + rows([7], key_of, doc_of)  # a copy of seq 7
    second = rows(range(30, 60), key_of, doc_of) + rows([29], key_of, doc_of)  # a copy across files
    incoming = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    work = incoming + "-state"
    providers = spark.createDataFrame([("a",)], "short_name string")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(incoming, "arrival=0"))
    stateful.run_ingest(spark, incoming, spark.createDataFrame([], SCHEMA).schema, providers, work)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(os.path.join(incoming, "arrival=1"))
    streamed = stateful.run_ingest(spark, incoming, spark.createDataFrame([], SCHEMA).schema, providers, work)
    batch = store.documents(store.with_states(store.applied_deliveries(spark.createDataFrame(first + second, SCHEMA), providers)))
    cols = ["source", "doc_id", "doc", "n_versions", "first_seq", "last_seq"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_late_rows_are_kept_apart(spark):
    incoming = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    work = incoming + "-state"
    providers = spark.createDataFrame([("a",)], "short_name string")
    for i, seqs in enumerate([[1, 5], [3, 5, 6]]):
        arrived = spark.createDataFrame(rows(seqs, lambda s: "k", str), SCHEMA)
        arrived.coalesce(1).write.parquet(os.path.join(incoming, f"arrival={i}"))
        stored = stateful.run_ingest(spark, incoming, arrived.schema, providers, work)
    assert [(r.doc, r.n_versions) for r in stored.collect()] == [("6", 3)]
    late = spark.read.parquet(*glob.glob(f"{work}/snapshot-*/late"))
    assert [(r.seq, r.doc) for r in late.collect()] == [(3, "3")]


def test_versions_follow_from_the_stored_documents(spark):
    incoming = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    work = incoming + "-state"
    providers = spark.createDataFrame([("a",)], "short_name string")
    sent = rows(range(1, 40), lambda s: None if s % 7 == 0 else f"k{s % 4}", lambda s: None if s % 5 == 0 else "AB"[(s // 3) % 2])
    arrived = spark.createDataFrame(sent + sent[:9], SCHEMA)
    arrived.coalesce(1).write.parquet(os.path.join(incoming, "arrival=0"))
    documents = stateful.run_ingest(spark, incoming, arrived.schema, providers, work)
    cols = ["source", "doc_id", "version_no", "doc", "from_seq"]
    batch = store.superseded_versions(store.with_states(store.applied_deliveries(arrived, providers)))
    written = spark.read.parquet(*glob.glob(f"{work}/snapshot-*/versions"))
    assert sorted(written.select(*cols).collect()) == sorted(batch.select(*cols).collect()) != []
    # The history only needs the stored version counts, so it doesn't look for the latest documents again.
    changes = spark.read.schema(stateful.INGEST_OUTPUT).parquet(f"{work}/changes")
    plan = stateful.versions_from_changes(changes, documents)._jdf.queryExecution().executedPlan().toString()
    assert "max_by" not in plan and plan.count("FileScan parquet") == 2


def calls_for_arrivals(spark, monkeypatch, name, run):
    """What ``run`` returns for 3,000 deliveries of 2,000 keys, and how often it calls the function ``name``."""
    incoming = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    calls = spark.sparkContext.accumulator(0)
    function = getattr(stateful, name)

    def counted(*args):
        calls.add(1)
        yield from function(*args)

    arrived = spark.createDataFrame(rows(range(3000), lambda s: f"k{s % 2000}", lambda s: str(s % 1000)), SCHEMA)
    arrived.repartition(3).write.parquet(os.path.join(incoming, "arrival=0"))
    monkeypatch.setattr(stateful, name, counted)
    return run(incoming, arrived.schema, incoming + "-state"), calls.value


def test_changes_of_many_keys_share_calls(spark, monkeypatch):
    def run(incoming, schema, work):
        return stateful.run_changes(spark, incoming, schema, work, max_files=None)

    found, calls = calls_for_arrivals(spark, monkeypatch, "_changes", run)
    assert found.groupBy("change").count().collect() == [("new", 2000)]
    assert 0 < calls <= stateful.BUCKETS


def test_ingest_of_many_keys_shares_calls(spark, monkeypatch):
    providers = spark.createDataFrame([("a",)], "short_name string")

    def run(incoming, schema, work):
        return stateful.run_ingest(spark, incoming, schema, providers, work, max_files=None)

    found, calls = calls_for_arrivals(spark, monkeypatch, "_ingest", run)
    assert found.groupBy("n_versions").count().collect() == [(1, 2000)]
    assert 0 < calls <= stateful.BUCKETS
