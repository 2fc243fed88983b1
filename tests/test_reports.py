"""Reports on the harvest and the word index, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from shelfmark.plans import reports
from tests.tables import provider, write_tables


def day(number: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 2, number, hour)


def test_gaps_and_covered_days_add_up(spark, tmp_path):
    def page(page_id: int, name: str, number: int, status: int = 200, body: str = "<x/>") -> tuple:
        return (page_id, name, "", day(number), status, None, body)

    xml = [page(1, "a", 1), page(2, "a", 2, 503), page(3, "a", 3, body=" \n"), page(4, "a", 4, 503), page(5, "a", 4), page(6, "a", 6, 429)]
    works = [(1, "b", "", day(day_number), 200, "{}") for day_number in range(1, 8)]
    root = write_tables(
        spark, tmp_path, xml_pages=xml, json_pages=works,
        providers=[provider("a", "oai_dc"), provider("b", "json"), provider("never", "rss"), provider("pushed", "push")],
    )
    found = sorted(tuple(r) for r in reports.harvest_gaps(spark, root).collect())
    assert found == [
        ("a", dt.date(2024, 2, 2), dt.date(2024, 2, 3), 2, 2),
        ("a", dt.date(2024, 2, 5), dt.date(2024, 2, 7), 3, 1),
        ("never", dt.date(2024, 2, 1), dt.date(2024, 2, 7), 7, 0),
    ]


def test_funders_count_each_work_once_by_its_latest_version(spark, tmp_path):
    def work(doi: str, year: int, *funders: dict, license: list | None = None) -> dict:
        return {"DOI": doi, "title": ["t"], "issued": {"date-parts": [[year]]}, "funder": list(funders), "license": license or []}

    first = [work("10.1/A", 2020, {"name": "Old"}), work("10.1/b", 2021, {"name": " Big  Fund", "award": ["1", " 1 "]}, {"name": "big fund", "award": ["2"]})]
    second = [work("10.1/a", 2021, {"name": "Big Fund"}, {"name": None}, {"name": "Other"}, license=[{"URL": "u"}])]
    bodies = [json.dumps({"status": "ok", "message": {"items": items}}) for items in (first, second)]
    pages = [(i, f"p{i}", "", day(i), 200, body) for i, body in enumerate(bodies, start=1)]
    root = write_tables(spark, tmp_path, json_pages=pages)
    found = sorted(tuple(r) for r in reports.funder_access_report(spark, root).collect())
    assert found == [("big fund", 2021, 2, 2, 1), ("other", 2021, 1, 0, 1)]


def test_completeness_counts_every_field_of_every_provider(spark, sf0001):
    rows = reports.metadata_completeness(spark, sf0001).collect()
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
        assert 0 <= row["n_filled"] <= row["n_records"] and row["filled_part"] == row["n_filled"] / row["n_records"]
    assert all({r["field"] for r in own} == set(reports.FIELDS) and len(own) == 7 for own in by_source.values())
    assert all(len({r["n_records"] for r in own}) == 1 for own in by_source.values())
