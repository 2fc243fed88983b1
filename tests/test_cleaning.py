"""Field-level cleaning on small hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.functions import dates, languages, markup, names, uris
from shelfmark.functions.cleaning import strip_record


def one(spark, col, data, schema="x array<string>"):
    return spark.createDataFrame(data, schema).select(col.alias("y")).collect()


def test_doi_list_mode(spark):
    rows = one(spark, uris.doi_links(F.col("x")), [(["doi: X", "http://dx.doi.org/Y", "doi:doi:Z", "plain"],)])
    assert rows[0].y == ["http://dx.doi.org/X", "http://dx.doi.org/Y", "http://dx.doi.org/Z"]


def test_classify_uris_first_plain_url_is_canonical(spark):
    items = [
        "http://repo.example/handle/1",
        "http://repo.example/other/1",
        "http://repo.example/cgi/viewcontent.cgi?article=1",
        "doi:10.1/abc",
        "[doi:10.1/def]",
        "Published as doi:10.1/ghi in print",
    ]
    df = spark.createDataFrame([(items, False), (items, True)], "x array<string>, d boolean")
    out = df.select(uris.classify_uris(F.col("x"), F.col("d")).alias("u")).collect()
    plain, doi = out[0].u, out[1].u
    assert plain.canonicalUri == "http://repo.example/handle/1"
    assert plain.providerUris == ["http://repo.example/handle/1", "http://repo.example/other/1"]
    assert plain.objectUris == [
        "http://dx.doi.org/10.1/abc",
        "http://dx.doi.org/10.1/def]",
        "http://dx.doi.org/10.1/ghi",
        "http://repo.example/cgi/viewcontent.cgi?article=1",
    ]
    assert doi.canonicalUri == "http://dx.doi.org/10.1/ghi"


def test_classify_uris_none_and_doi_org(spark):
    df = spark.createDataFrame([([],), (["https://doi.org/10.5/x"],)], "x array<string>")
    out = df.select(uris.classify_uris(F.col("x"), F.lit(False)).alias("u")).collect()
    assert out[0].u.canonicalUri is None
    assert out[1].u.providerUris == ["https://doi.org/10.5/x"]
    assert out[1].u.objectUris == ["https://doi.org/10.5/x"]


def test_name_forms(spark):
    data = [("Given Family Jr",), ("Pagu, Gumo",), ("Laro K. Soneva",), ("Dr. Ana Lopez",), ("Turo van der Kesti",), ("None",)]
    out = spark.createDataFrame(data, "n string").select(names.parse_name(F.col("n")).alias("p")).collect()
    parts = [(r.p.givenName, r.p.additionalName, r.p.familyName) for r in out]
    assert parts == [
        ("Given", "", "Family"),
        ("Gumo", "", "Pagu"),
        ("Laro", "K.", "Soneva"),
        ("Ana", "", "Lopez"),
        ("Turo", "", "van der Kesti"),
        (None, None, None),
    ]
    assert out[0].p.name == "Given Family Jr"


def test_dates_keep_offset(spark):
    data = [("2024-01-08",), ("2023-06-12T17:02:13+02:00",), ("2024-01-08T04:45:53.250Z",), ("Yesterday",), ("",)]
    out = spark.createDataFrame(data, "s string").select(
        dates.iso_with_offset(F.col("s")).alias("iso"), dates.to_instant(F.col("s")).alias("t")
    ).collect()
    assert [r.iso for r in out] == [
        "2024-01-08T00:00:00+00:00",
        "2023-06-12T17:02:13+02:00",
        "2024-01-08T04:45:53.250000+00:00",
        None,
        None,
    ]
    assert out[1].t == dt.datetime(2023, 6, 12, 15, 2, 13)


def test_rss_dates_need_a_zone(spark):
    data = [("Mon, 05 Feb 2024 03:38:48 +0000",), ("Tue, 06 Feb 2024 10:10:37 GMT",), ("Tue, 06 Feb 2024 10:10:37",)]
    out = spark.createDataFrame(data, "s string").select(dates.rss_instant(F.col("s")).alias("t")).collect()
    assert [r.t for r in out] == [dt.datetime(2024, 2, 5, 3, 38, 48), dt.datetime(2024, 2, 6, 10, 10, 37), None]


def test_date_parts(spark):
    df = spark.createDataFrame([([2015, 2, 2],), ([2024, 3],), ([2024],)], "p array<bigint>")
    out = df.select(dates.date_from_parts(F.col("p")).alias("t")).collect()
    assert [r.t for r in out] == [dt.datetime(2015, 2, 2), dt.datetime(2024, 3, 1), dt.datetime(2024, 1, 1)]


def test_language_names_to_bibliographic_codes(spark):
    rows = one(spark, languages.language_codes(F.col("x")), [(["English", "french", "German", "eng", "en", "", "Klingonish"],)])
    assert rows[0].y == ["eng", "fre", "ger"]


def test_text_only_keeps_cdata_tags(spark):
    inner = "  plain <b>bold</b> &amp; <![CDATA[<p>kept</p> & raw]]> end "
    out = spark.createDataFrame([(inner,), ("",)], "s string").select(markup.text_only(F.col("s")).alias("t")).collect()
    assert out[0].t == "plain bold & <p>kept</p> & raw end"
    assert out[1].t is None


def test_strip_record_keeps_required_fields():
    record = {
        "title": "",
        "contributors": [{"name": "A", "email": ""}],
        "uris": {"canonicalUri": "http://x.example", "providerUris": []},
        "providerUpdatedDateTime": "2024-01-01T00:00:00Z",
        "tags": ["", " "],
        "subjects": [""],
        "otherProperties": [{"name": "n", "properties": {"v": None, "z": 0, "f": False}}],
        "description": None,
    }
    out = strip_record(record)
    assert out["title"] == "" and out["contributors"] == [{"name": "A", "email": ""}]
    assert out["uris"] == {"canonicalUri": "http://x.example", "providerUris": []}
    assert out["tags"] == [" "]
    assert "subjects" not in out and "description" not in out
    assert out["otherProperties"] == [{"name": "n"}]
    assert strip_record(out) == out
