"""The whole harvest over small made-up pages, some of them broken."""

from __future__ import annotations

import datetime as dt
import json

from shelfmark.plans import harvest
from shelfmark.sources import pages
from tests.tables import provider, write_tables

OAI = """<record><header><identifier> oai:{id} </identifier><datestamp>{date}</datestamp></header><metadata>
<oai_dc:dc xmlns:oai_dc="o" xmlns:dc="d"><dc:title>{title}</dc:title><dc:identifier>http://o.example/{id}</dc:identifier></oai_dc:dc></metadata></record>"""
RSS = "<item><title>{title}</title><link>http://r.example/?abstract_id={id}</link><pubDate>{date}</pubDate></item>"
SOLR = '<doc><str name="identifier">{id}</str><str name="title">{title}</str><str name="formatType">{kind}</str><date name="dateModified">2024-02-01T00:00:00Z</date></doc>'
DOE = "<record><dc:ostiId>{id}</dc:ostiId><dc:title>{title}</dc:title><dc:dateEntry>2024-02-01</dc:dateEntry><dc:doi>{doi}</dc:doi></record>"


def test_broken_pages_and_records_stop_nothing_else(spark, tmp_path):
    def page(page_id: int, name: str, day: int, body: str, status: int = 200) -> tuple:
        return (page_id, name, "", dt.datetime(2024, 2, day), status, None, body)

    wrap = "<OAI-PMH><ListRecords>{}</ListRecords></OAI-PMH>".format
    first, second = (OAI.format(id=1, date="2024-01-0" + d, title=t) for d, t in (("1", "old"), ("2", "new")))
    xml = [
        page(1, "oai", 1, wrap(first)), page(2, "oai", 2, wrap(second + OAI.format(id=2, date="soon", title="x"))),
        page(3, "oai", 3, wrap(first.replace("2024-01-01", "never"))), page(4, "oai", 4, wrap(OAI.format(id=3, date="2024-01-01", title=""))[:-24] + "<record><hea"),
        page(5, "oai", 5, "<html>down</html>"), page(6, "oai", 5, wrap(OAI.format(id=9, date="2024-01-01", title="x")), 503),
        page(7, "rss", 1, "<rss>" + RSS.format(id=1, title="r", date="Mon, 05 Feb 2024 03:38:48 +0000") + RSS.format(id=2, title="r", date="5 Feb") + "</rss>"),
        page(8, "solr", 1, "<result>" + SOLR.format(id="doi:10.1/s", title="s", kind="METADATA") + SOLR.format(id="b", title="s", kind="data") + "</result>"),
        page(9, "doe", 1, "<records>" + DOE.format(id=1, title="d", doi="10.1/d") + DOE.format(id=2, title="d", doi="") + "</records>"),
        page(10, "rss", 2, ""), page(11, "solr", 2, "<result><doc>"), page(12, "doe", 2, "gone"),
    ]
    works = [{"DOI": "10.1/w", "title": ["w"], "issued": {"date-parts": [[2023, 2]]}}, {"DOI": "10.1/x", "title": ["no date"]}]
    whole = json.dumps({"status": "ok", "message": {"items": works}})
    json_pages = [(1, "api", "", dt.datetime(2024, 2, 1), 200, whole), (2, "api", "", dt.datetime(2024, 2, 2), 200, whole[:-9])]
    root = write_tables(
        spark, tmp_path / "in", xml_pages=xml, json_pages=json_pages,
        providers=[provider("oai", "oai_dc"), provider("rss", "rss"), provider("solr", "solr"), provider("doe", "doe"), provider("api", "json")],
    )
    out = str(tmp_path / "out")
    found = sorted((r["source"], r["doc_id"], r["title"], r["canonical_uri"], r["n_normalized"]) for r in harvest.harvest_all_sources(spark, root, out).collect())
    assert found == [
        ("api", "10.1/w", "w", "http://dx.doi.org/10.1/w", 1),
        ("doe", "1", "d", "http://dx.doi.org/10.1/d", 1),
        ("oai", "oai:1", "new", "http://o.example/1", 2),
        ("oai", "oai:3", "", "http://o.example/3", 1),
        ("rss", "1", "r", "http://r.example/?abstract_id=1", 1),
        ("solr", "doi:10.1/s", "s", "http://dx.doi.org/10.1/s", 1),
    ]

    def table(name: str) -> list:
        return spark.read.parquet(f"{out}/{name}").collect()

    rejected = {(r["provider"], r["page_id"], r["reason"]) for r in table("quarantine") if r["stage"] == "normalize"}
    assert rejected == {("oai", 2, "date"), ("oai", 3, "date"), ("rss", 7, "date"), ("doe", 9, "uri"), ("api", 1, "date")}
    unreadable = {(r["provider"], r["page_id"]) for r in table("quarantine") if r["stage"] != "normalize"}
    assert unreadable >= {("oai", 5), ("rss", 10), ("solr", 11), ("doe", 12), ("api", 2)}
    documents = {(r["source"], r["doc_id"]): r for r in table("documents")}
    # The raw half follows the last delivery, the normalized half the last one that normalized.
    assert "never" in documents["oai", "oai:1"]["doc"] and documents["oai", "oai:1"]["record"]["title"] == "new"
    earlier = sorted((r["version_no"], r["record"]["title"]) for r in table("versions") if r["doc_id"] == "oai:1")
    assert earlier == [(1, "old"), (2, "new")]
    assert len(table("serving")) == len(table("serving_legacy")) == 6
    assert {r["status"] for r in table("events")} >= {"created", "started", "completed", "skipped", "failed"}


def test_only_changed_texts_are_searched_for_earlier_states(spark, monkeypatch):
    def row(source, doc_id, day, doc, title):
        return (source, doc_id, dt.datetime(2024, 2, day), day, 1, doc, "xml", title and (title,))

    records = spark.createDataFrame(
        [
            row("a", "same", 1, "x", "x"), row("a", "same", 2, "x", "x"), row("a", "once", 1, "y", "y"), row(None, "nameless", 1, "p", "p"),
            row("a", "new", 1, "p", "p"), row("a", "new", 1, "p", "p"), row("a", "new", 2, "q", None), row("a", "new", 3, "p", "p"),
            row("a", "empty", 1, None, None), row("a", "empty", 2, "z", "z"), row(None, "nameless", 2, "q", "q"),
        ],
        "source string, doc_id string, fetched_at timestamp, page_id int, position int, doc string, filetype string, record struct<title: string>",
    )
    searched, with_previous = [], harvest.history.with_previous

    def seen(rows, *args, **options):
        searched.extend(r["doc_id"] for r in rows.select("doc_id").distinct().collect())
        return with_previous(rows, *args, **options)

    monkeypatch.setattr(harvest.history, "with_previous", seen)
    found = [(r["doc_id"], r["version_no"], r["doc"], r["record"] and r["record"]["title"]) for r in harvest.earlier_states(records).collect()]
    assert sorted(found) == [("empty", 1, None, None), ("new", 1, "p", "p"), ("new", 2, "q", "p")]
    assert sorted(searched) == ["empty", "new"]


def test_unreadable_pages_of_all_formats_are_found_in_one_pass(spark):
    item, doc, record = "<item>1</item>", "<doc>1</doc>", "<record>1</record>"
    made_up = [("rss", item), ("rss", doc), ("solr", doc), ("solr", "<doc>"), ("doe", record), ("doe", " "), ("rss", "down"), ("doe", None), ("csv", ""), (None, "")]
    rows = [(i, "p", kind, body) for i, (kind, body) in enumerate(made_up)]
    rejects = pages.xml_page_rejects(spark.createDataFrame(rows, "page_id int, provider string, file_format string, body string"))
    assert rejects._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    truncated = "truncated before any complete record"
    assert sorted((r["page_id"], r["reason"]) for r in rejects.collect()) == [(1, truncated), (3, truncated), (5, "empty page"), (6, "not xml")]
