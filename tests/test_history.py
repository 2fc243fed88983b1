"""Versioning and serving semantics on small made-up delivery logs and feeds."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfmark.operators import history, store

DELIVERY_SCHEMA = (
    "seq bigint, source string, doc_id string, filetype string, doc string, "
    "timestamps map<string,timestamp>, provider_updated_at timestamp"
)
T0 = dt.datetime(2024, 1, 1)


def deliveries(spark, rows):
    return spark.createDataFrame(
        [(seq, src, key, "xml", doc, None, T0 + dt.timedelta(days=seq)) for seq, src, key, doc in rows], DELIVERY_SCHEMA
    )


def providers(spark, names=("a", "b")):
    return spark.createDataFrame([(n,) for n in names], "short_name string")


def test_a_a_b_a_gives_three_states(spark):
    d = deliveries(spark, [(1, "a", "k", "A"), (2, "a", "k", "A"), (3, "a", "k", "B"), (4, "a", "k", "A")])
    states = store.with_states(store.applied_deliveries(d, providers(spark)))
    doc = store.documents(states).collect()[0]
    assert (doc.doc, doc.n_versions, doc.first_seq, doc.last_seq) == ("A", 3, 1, 4)
    hist = store.state_rows(states).orderBy("version_no").collect()
    assert [(h.version_no, h.doc, h.from_seq, h.is_current) for h in hist] == [
        (1, "A", 1, False),
        (2, "B", 3, False),
        (3, "A", 4, True),
    ]


def test_rejects_and_copies(spark):
    d = deliveries(
        spark,
        [(1, "a", "k", "A"), (1, "a", "k", "A"), (2, "zzz", "k", "A"), (3, "a", None, "A"), (4, "a", "k", None)],
    )
    errors = {r.seq: r.errors for r in store.with_raw_errors(d, providers(spark)).collect()}
    assert errors == {1: [], 2: ["unknown source"], 3: ["missing docID"], 4: ["missing doc"]}


def test_buckets_match_a_plain_window(spark):
    """Cutting keys into tiny arrival buckets gives the same previous values as one window per key."""
    rows = [(seq, "a", f"k{seq % 3}", "AB"[(seq // 2) % 2]) for seq in range(1, 40)]
    rows += [(seq, "b", "hot", "XYZ"[(seq * 7) % 3]) for seq in range(40, 90)]
    d = deliveries(spark, rows)
    w = Window.partitionBy("source", "doc_id").orderBy("seq")
    plain = d.select("seq", F.lag("doc").over(w).alias("p"), F.lag("seq").over(w).isNotNull().alias("h"))
    bucketed = history.with_previous(d, ["source", "doc_id"], "seq", "doc", bucket_width=4)
    got = {r.seq: (r.prev_value, r.has_prev) for r in bucketed.collect()}
    want = {r.seq: (r.p, r.h) for r in plain.collect()}
    assert got == want
    marked = bucketed.withColumn("is_start", history.starts_state("doc"))
    numbered = history.with_state_numbers(marked, ["source", "doc_id"], "seq")
    running = F.sum(history.starts_state("doc").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    check = history.with_previous(d, ["source", "doc_id"], "seq", "doc", bucket_width=10**9).select("seq", running.alias("n"))
    assert {r.seq: r.state_no for r in numbered.collect()} == {r.seq: r.n for r in check.collect()}


def test_current_state_late_date_wins_by_arrival(spark):
    d = spark.createDataFrame(
        [(1, "a", "k", "xml", "A", None, T0 + dt.timedelta(days=5)), (2, "a", "k", "xml", None, None, T0)],
        DELIVERY_SCHEMA,
    )
    r = store.current_state(d).collect()[0]
    assert (r.doc, r.provider_updated_at, r.n_deliveries) == ("A", T0, 2)


FEED_SCHEMA = "feed_id bigint, received_at timestamp, source string, doc_id string, status string, json_data string"


def record(title, date, uri="http://x.example/1"):
    return json.dumps({"title": title, "contributors": [], "uris": {"canonicalUri": uri}, "providerUpdatedDateTime": date})
