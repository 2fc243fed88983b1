"""JSON records of the eight API kinds on small hand-written records, odd ones included."""

from __future__ import annotations

import json

from shelfmark.sources import metadata_json


def rec(kind, doc_id, body):
    return ("s", doc_id, kind, body if isinstance(body, str) else json.dumps(body))


def run(spark, rows, owners=None):
    df = spark.createDataFrame(rows, "source string, doc_id string, kind string, doc string")
    o = spark.createDataFrame(owners, "owner_id long, name string") if owners else None
    templates = {"award": "http://a.example/{id}", "course": "http://c.example/{id}", "survey": "http://s.example/{id}", "registration": "http://r.example", "data_hub": "http://hub.example/{id}"}
    return {r.doc_id: r for r in metadata_json.normalize_json_records(df, o, templates).collect()}


def test_six_kinds(spark):
    out = run(
        spark,
        [
            rec("repository", "repo_list", {"title": "T", "authors": [{"author_name": "Ann Lee"}], "modified_date": "2024-02-03T04:05:06Z", "DOI": ["10.1/a", "10.1/b"], "url": "http://x.example/1"}),
            rec("repository", "repo_str", {"title": "T", "modified_date": "2024-02-03", "DOI": "10.1/c"}),
            rec("dataset", "ds", {"name": "Data", "authors": ["Bo Kim"], "published_at": "2024-01-01T00:00:00Z", "url": "http://d.example/1", "image_url": "http://d.example/1.png"}),
            rec("award", "aw", {"id": "77", "title": "Grant", "piFirstName": "Cy", "piLastName": "Do", "awardeeName": "Uni", "date": "03/15/2024", "agency": "NSF-like"}),
            rec("registration", "reg", {"title": "Study", "date_registered": "2024-05-06T07:08:09.123456", "url": "/abc/", "contributors": [{"fullname": "Eve Fox", "url": "/eve/"}], "tags": ["x"]}),
            rec("registration", "regtest", {"title": " Test Project ", "date_registered": "2024-05-06", "url": "/t/"}),
            rec("course", "c1", {"id": "5", "title": "Course", "update_date": "2024-03-03T00:00:00Z", "language": "de", "owner": "9"}),
            rec("course", "c2", {"id": "6", "title": "Course", "update_date": "2024-03-03T00:00:00Z", "language": "zz", "owner": "404"}),
            rec("survey", "sv", {"id": "9", "title": "Rocks", "lastModifiedDate": "2024-04-04T00:00:00", "doi": "10.2/r", "contributors": {"authors": [{"text": "Gil H. Ito"}]}}),
            rec("survey", "broken", '{"id": "9", "title": '),
            rec("podcast", "pod", {"title": "x"}),
        ],
        owners=[(9, "Ida Jones")],
    )
    assert out["repo_list"].canonical_uri == "10.1/a"
    assert out["repo_list"].provider_uris == ["http://x.example/1"]
    assert [c.name for c in out["repo_list"].contributors] == ["Ann Lee"]
    assert out["repo_str"].canonical_uri == "10.1/c"
    assert out["ds"].canonical_uri == "http://d.example/1" and out["ds"].object_uris == ["http://d.example/1.png"]
    aw = out["aw"]
    assert [c.name for c in aw.contributors] == ["Cy Do", "Uni"]
    assert aw.canonical_uri == "http://a.example/77" and str(aw.provider_updated_at) == "2024-03-15 00:00:00"
    assert aw.properties["sponsorName"] == "NSF-like" and aw.properties["awardName"] == "Grant"
    reg = out["reg"]
    assert reg.canonical_uri == "http://r.example/abc/" and reg.contributors[0].sameAs == ["http://r.example/eve/"]
    assert reg.subjects == ["x"]
    assert (out["regtest"].outcome, out["regtest"].reason) == ("rejected", "test")
    c1, c2 = out["c1"], out["c2"]
    assert [c.name for c in c1.contributors] == ["Ida Jones"] and c1.languages == ["deu"] and c1.description == "Course"
    # An unknown owner gives no contributor; an unknown language code is dropped.
    assert c2.outcome == "normalized" and c2.contributors == [] and c2.languages == []
    sv = out["sv"]
    assert sv.object_uris == ["https://dx.doi.org/10.2/r"]
    assert [(c.name, c.additionalName) for c in sv.contributors] == [("Gil H. Ito", "H.")]
    assert (out["broken"].outcome, out["broken"].reason) == ("rejected", "parse")
    assert (out["pod"].outcome, out["pod"].reason) == ("rejected", "kind")


def test_data_hub_authors_emails_and_collections(spark):
    # Names and e-mail addresses below are made up for the test.
    out = run(
        spark,
        [
            rec("data_hub", "sole", {"name": "set-1", "title": "Lake", "metadata_modified": "2024-01-02T03:04:05", "author": "Ann Lee", "author_email": "ann@x.example", "isopen": True, "metadata_created": "2023-12-31T00:00:00", "license_url": "http://l.example/by", "license_title": "By", "license_id": "by", "url": "http://src.example/1", "extras": [{"key": "DOI:", "value": "10.3/z"}, {"key": "other", "value": "x"}], "tags": [{"name": "Water"}]}),
            rec("data_hub", "many", {"name": "set-2", "title": "Lake", "metadata_modified": "2024-01-02", "author": "Bo Kim and Cy Do <em>et al.</em>,Lake Observation Council", "author_email": "b@x.example,c@x.example"}),
            rec("data_hub", "noemail", {"name": "set-3", "title": "Lake", "metadata_modified": "2024-01-02", "author": "Dee Fox", "author_email": ""}),
            rec("collection", "col", {"name": "Maps", "authors": "Eve Gray, Fay Hill and Gus Ives", "url": "http://c.example/1", "DOI": "10.4/m", "paper_url": "http://p.example/1", "modify_date": "2024-06-01T00:00:00"}),
        ],
    )
    sole = out["sole"]
    assert [(c.name, c.email) for c in sole.contributors] == [("Ann Lee", "ann@x.example")]
    assert sole.canonical_uri == "http://hub.example/set-1"
    assert sole.object_uris == ["http://src.example/1", "10.3/z"]
    assert sole.subjects == ["water"]
    assert sole.properties["licenseDescription"] == "By (by)" and sole.properties["freeToRead"] == "2023-12-31"
    many = out["many"]
    # Two addresses can't be told apart among three agents, so they stay with the record.
    assert [(c.name, c.email) for c in many.contributors] == [
        ("Bo Kim", None), ("Cy Do", None), ("Lake Observation Council", None),
    ]
    assert many.properties["contactEmails"] == "b@x.example c@x.example"
    assert many.contributors[2].familyName is None
    assert [(c.name, c.email) for c in out["noemail"].contributors] == [("Dee Fox", None)]
    col = out["col"]
    assert [c.name for c in col.contributors] == ["Eve Gray", "Fay Hill", "Gus Ives"]
    assert col.object_uris == ["http://c.example/1"]
    assert col.properties["descriptorUris"] == "http://dx.doi.org/10.4/m http://p.example/1"
