"""Applied migrations keep every row and column of the sources that they don't concern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.plans import migrations, store
from tests.tables import provider, write_tables

KEY = ["source", "doc_id"]


def test_deleting_a_source_leaves_the_others_whole(spark, sf0001, tmp_path):
    gone = {r["source"] for r in migrations.delete_source(spark, sf0001, dry_run=False, out=str(tmp_path)).select("source").collect()}
    listed = store.list_documents(spark, sf0001).filter(~F.col("source").isin(*gone)).select(*KEY, "title")
    for table in ("serving", "serving_legacy"):
        kept = spark.read.parquet(str(tmp_path / table))
        assert sorted(map(str, kept.select(*KEY, "title").collect())) == sorted(map(str, listed.collect()))
        assert kept.filter("title is not null").count() > 0
    documents = spark.read.parquet(str(tmp_path / "documents"))
    assert len(gone) == 1 and documents.filter(F.col("source").isin(*gone)).isEmpty() and not documents.isEmpty()


def test_renormalizing_one_source_keeps_the_document_table(spark, sf0001, tmp_path):
    before = store.list_documents(spark, sf0001)
    source = before.groupBy("source").count().orderBy(F.desc("count"), "source").first()["source"]
    changes = migrations.renormalize_store(spark, sf0001, [source], dry_run=False, out=str(tmp_path))
    assert {r["source"] for r in changes.select("source").distinct().collect()} == {source}
    documents = spark.read.parquet(str(tmp_path / "documents"))
    after = documents.filter("has_normalized").select(*KEY, "title").collect()
    assert sorted(map(str, after)) == sorted(map(str, before.select(*KEY, "title").collect()))
    assert {"doc", "canonical_uri", "norm_date"} <= set(documents.columns)


def test_renormalizing_reads_the_log_once(spark, tmp_path):
    # Made-up records: some don't parse, lack a text or an id, come twice or from an unknown source.
    good = '{"DOI": "10.1/%s", "title": ["%s"], "issued": {"date-parts": [[2023, 2]]}}'
    sent = [
        ("api", "a", good % ("a", "old")), ("api", "a", good % ("a", "new")), ("api", "a", None),
        ("api", "b", good % ("b", "b")), ("api", "b", "{broken"), ("api", "c", "{broken"),
        ("api", None, good % ("d", "d")), ("gone", "e", good % ("e", "e")),
    ]
    day = dt.datetime(2024, 1, 1)
    log = [(seq, source, doc_id, "json", doc, None, day) for seq, (source, doc_id, doc) in enumerate(sent)]
    root = write_tables(spark, tmp_path, deliveries=log + log[:2], providers=[provider("api", "json")])
    changes = migrations.renormalize_store(spark, root)
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan parquet [seq") == 1
    assert sorted(map(tuple, changes.collect())) == [
        ("api", "a", "normalized", "new", "unchanged"), ("api", "b", "rejected", None, "kept"), ("api", "c", "rejected", None, "kept"),
    ]


def test_renamed_documents_replace_the_old_keys_in_serving(spark, sf0001, tmp_path):
    listed = store.list_documents(spark, sf0001)
    old = listed.groupBy("source").count().orderBy(F.desc("count"), "source").first()["source"]
    copies = migrations.rename_source(spark, sf0001, old, "renamed", str(tmp_path))
    assert {r["source"] for r in copies.select("source").distinct().collect()} == {"renamed"}
    others = listed.filter(F.col("source") != old).select(*KEY, "title").collect()
    for table in ("serving", "serving_legacy"):
        served = spark.read.parquet(str(tmp_path / table)).select(*KEY, "title")
        assert served.filter(F.col("source") == old).isEmpty()
        assert sorted(map(str, served.filter("source != 'renamed'").collect())) == sorted(map(str, others))
        assert not served.filter("source = 'renamed'").isEmpty()
