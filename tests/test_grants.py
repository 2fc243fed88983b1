"""Grant exports from catalog to table, and the funding of institutions, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from shelfmark.plans import grants
from tests.tables import write_tables

ROW = '<tr class="row_bg"><td>Projects</td><td>\r\n {}\r\n</td><td>{}</td><td><a href="/x/{}.zip">XML</a></td><td><a href="/x/{}.csv">CSV</a></td></tr>'


def archive(*rows: str) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as file:
        file.writestr("first.xml", f'<P xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance">{"".join(rows)}</P>')
        file.writestr("second.xml", "<P><row><APPLICATION_ID>never</APPLICATION_ID></row></P>")
    return data.getvalue()


def grant(number: str, title: str = "T", org: str = "Org", city: str = "City", cost: str = "<TOTAL_COST>5</TOTAL_COST>") -> str:
    people = "<PIS><PI><PI_NAME> LEE, A </PI_NAME></PI><PI><PI_NAME>B</PI_NAME></PI></PIS>" if title == "T" else "<PIS/>"
    return (
        f"<row><APPLICATION_ID>{number}</APPLICATION_ID><AWARD_NOTICE_DATE>2024-03-09</AWARD_NOTICE_DATE><ORG_NAME>{org}</ORG_NAME>"
        f"<ORG_CITY>{city}</ORG_CITY>{people}<PROJECT_TITLE> {title} </PROJECT_TITLE>{cost}</row>"
    )


def tables(spark, folder) -> str:
    listed = [("March, 2024 - WEEK 1", 2024, "a"), ("April, 2024 - WEEK 2", 2024, "late"), ("February, 2024 - WEEK 1", 2024, "early"),
              ("ALL", 2024, "year"), ("all", 2023, "old"), ("March, 2024 - WEEK 2", 2024, "cut"), ("March, 2024 - WEEK 3", 2024, "lost")]
    page = "<table>" + "".join(ROW.format(label, year, name, name) for label, year, name in listed) + "</table>"
    catalog = [(1, "https://g.example/c?p=1", dt.datetime(2024, 4, 1), 200, page), (2, "https://g.example/c?p=1", dt.datetime(2024, 5, 1), 200, page),
               (3, "https://g.example/c?p=2", dt.datetime(2024, 5, 1), 503, page.replace("/x/", "/down/"))]
    nil = '<TOTAL_COST xsi:nil="true"/>'
    contents = {
        "a": archive(grant("1"), grant("1", "newer in a"), grant("2", "two", "ORG", " city ", nil), grant("", "no id")),
        "year": archive(grant("1", "from the year", org="Other  Org"), grant("3", "", "Alone", "Elsewhere")),
        "cut": archive(grant("4"))[:60], "early": archive(grant("5", org="Twin", city="North")), "other": archive(grant("6", org="twin", city="West")),
    }
    stored = [(i, f"https://g.example/x/{name}.zip", dt.datetime(2024, 6, i), content) for i, (name, content) in enumerate(contents.items(), start=1)]
    return write_tables(spark, folder, catalog_pages=catalog, grant_archives=stored)


def test_exports_are_loaded_from_catalog_to_table(spark, tmp_path):
    out = str(tmp_path / "out")
    found = grants.ingest_grant_exports(spark, tables(spark, tmp_path / "in"), dt.date(2024, 3, 6), dt.date(2024, 3, 20), out)
    notice = dt.date(2024, 3, 9)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("1", "from the year", "Other  Org", [], notice, 5, 2),
        ("2", "two", "ORG", [], notice, None, 1),
        ("3", None, "Alone", [], notice, 5, 2),
    ]
    assert [r["url"] for r in spark.read.parquet(f"{out}/missing").collect()] == ["https://g.example/x/lost.zip"]
    rejected = {(r["archive_id"], r["reason"].split(":")[0]) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {(1, "no application id"), (3, "BadZipFile")}
    assert spark.read.parquet(f"{out}/grants").count() == 3


def test_every_grant_counts_for_one_organization(spark, tmp_path):
    root = tables(spark, tmp_path)
    names = [("g1", "ORG", "City"), ("g2", "Twin", "North"), ("g3", "twin ", "South"), ("g4", "Twin", "south")]
    lines = [json.dumps({"id": i, "name": name, "addresses": [{"city": city}]}) + "," for i, name, city in names]
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{root}/grid_lines.parquet")
    columns = ["unitid", "instnm", "addr", "city", "stabbr", "zip", "webaddr", "control", "ugoffer"]
    spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)).write.parquet(f"{root}/ipeds_rows.parquet")
    found = grants.institution_funding(spark, root)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("alone", "elsewhere", "none", None, 1, 5), ("org", "city", "unique", "g1", 1, 0), ("other org", "city", "none", None, 1, 5),
        ("twin", "north", "unique", "g2", 1, 5), ("twin", "west", "ambiguous", None, 1, 5),
    ]
    assert found.agg(F.sum("n_grants")).first()[0] == 5
