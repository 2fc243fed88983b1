"""Reads from the stored document table, over a made-up delivery log."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from shelfmark.plans import sources, store
from tests.tables import provider, write_tables


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory) -> tuple[str, str]:
    """The folder of the input tables, and that of the stored documents."""
    day = dt.datetime(2024, 1, 1)
    rows = [(i, f"s{i % 4}", f"d{i % 300:03}", "xml", f"text {i}", None, day) for i in range(600)]
    rows += [(700, "s1", "raw-null", "xml", None, None, day), (701, "unknown", "d1", "xml", "x", None, day)]
    folder = tmp_path_factory.mktemp("log")
    root = write_tables(spark, folder / "in", deliveries=rows, providers=[provider(f"s{i}", "oai_dc") for i in range(4)])
    return root, store.store_documents(spark, root, str(folder / "documents"))


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_pages_follow_the_order_of_keys(spark, log):
    root, stored = log
    keys = sorted((f"s{i % 4}", f"d{i % 300:03}") for i in range(300))
    for page, size in ((1, 10), (7, 13), (30, 10), (31, 10), (1, 400)):
        found = [tuple(r) for r in store.page_documents(spark, root, page, size, stored).orderBy("rank").collect()]
        start = (page - 1) * size
        assert found == [(*key, rank) for rank, key in enumerate(keys[start : start + size], start=start + 1)]
    with pytest.raises(ValueError):
        store.page_documents(spark, root, 0, 10, stored)


def test_key_filters_reach_the_scan(spark, log):
    root, stored = log
    after = store.page_after_key(spark, root, "s2", "d200", 5, stored)
    assert [r["doc_id"] for r in after.collect()] == ["d202", "d206", "d210", "d214", "d218"]
    assert "EqualTo(source,s2)" in plan(after) and "GreaterThan(doc_id,d200)" in plan(after)
    requests = spark.createDataFrame([("s1", "d001"), ("s1", "d001"), ("s1", "raw-null"), ("s3", "none")], "source string, doc_id string")
    found = store.lookup_documents(spark, root, requests, stored)
    assert [tuple(r) for r in found.collect()] == [("s1", "d001", "text 301")]
    assert "GreaterThanOrEqual(source,s1)" in plan(found) and "LessThanOrEqual(source,s3)" in plan(found)


def test_undated_feed_items_are_quarantined(spark, tmp_path):
    items = "".join(f"<item><title> t </title><link>http://r.example/?abstract_id={i}</link><pubDate>{d}</pubDate></item>"
                    for i, d in enumerate(["Mon, 05 Feb 2024 03:38:48 +0100", "5 Feb 2024 03:38"]))
    pages = [(1, "rss", "", dt.datetime(2024, 2, 1), 200, None, f"<rss>{items}</rss>")]
    root = write_tables(spark, tmp_path / "in", xml_pages=pages, providers=[provider("rss", "rss")])
    found = [tuple(r) for r in sources.normalize_rss(spark, root, str(tmp_path / "out")).orderBy("position").collect()]
    assert [(r[2], r[3], r[5]) for r in found] == [("0", "t", dt.datetime(2024, 2, 5, 2, 38, 48)), ("1", "t", None)]
    assert [r["doc_id"] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == ["1"]
