"""Stages of the corpus pipeline on documents made up for the test, some repeated or without an id."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def test_repeated_rows_count_once(spark):
    rows = [(1, "one text of its own", "a")] * 3 + [(2, "another one", "a"), (None, "no id", "a"), (None, "none here", "b")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == Counter(set(rows))


def test_mix_keeps_documents_without_id(spark):
    rows = [(None if i % 2 else i, f"text {i} " + "w " * (i % 5), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = corpus_pipeline.mixing.mix_sources(docs)
    mixed = Counter(tuple(r) for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert sum(mixed.values()) == taken.agg({"copies": "sum"}).first()[0]
    assert set(mixed) == set(rows) and max(mixed.values()) == 2
