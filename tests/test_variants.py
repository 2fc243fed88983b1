"""Provider overrides of the Dublin Core mapping, on small hand-written records."""

from __future__ import annotations

from shelfmark.operators import variants

RECORD = (
    "source string, header_identifier string, status string, sets array<string>, datestamp string, "
    "well_formed boolean, use_doi boolean, set_rule string, approved_sets array<string>, "
    "dc_title array<string>, dc_description array<string>, dc_publisher array<string>, "
    "dc_creator array<string>, dc_contributor array<string>, dc_identifier array<string>, "
    "dc_relation array<string>, dc_type array<string>, dc_language array<string>"
)


def rec(source, **kw):
    base = dict(
        source=source,
        header_identifier=f"oai:{source}.example:7",
        status=None,
        sets=["a"],
        datestamp="2024-01-02",
        well_formed=True,
        use_doi=False,
        set_rule=None,
        approved_sets=None,
        dc_title=["T"],
        dc_description=["first", "second", "third"],
        dc_publisher=None,
        dc_creator=["Smith, John, 1850-1921", "Royal Society"],
        dc_contributor=None,
        dc_identifier=["http://hdl.example/h/7", "doi:10.5/x7"],
        dc_relation=["http://rel.example/r/7"],
        dc_type=["Article"],
        dc_language=["English", "xx"],
    )
    base.update(kw)
    return tuple(base[k.split()[0]] for k in RECORD.split(", "))


def run(spark, records, overrides):
    r = spark.createDataFrame(records, RECORD)
    o = spark.createDataFrame(overrides, variants.OVERRIDE_SCHEMA)
    return {row.source: row for row in variants.variant_outcome(r, o).collect()}


def test_overrides_change_only_their_field(spark):
    out = run(
        spark,
        [
            rec("plain"),
            rec("hdr", dc_identifier=["junk"]),
            rec("rel"),
            rec("doi"),
            rec("tpl"),
            rec("second"),
            rec("langs"),
            rec("people"),
            rec("rewrite"),
        ],
        [
            ("hdr", "header_canonical", None, None, "http://pmc.example/PMC{id}"),
            ("rel", "relation_uris_first", None, None, None),
            ("doi", "last_description", None, None, None),
            ("tpl", "template_canonical", None, None, "http://s.example/studies/{id}"),
            ("second", "second_description", None, None, None),
            ("langs", "languages_as_given", None, None, None),
            ("people", "people_and_organizations", None, None, None),
            ("rewrite", "header_and_identifier_uris", "http://hdl.example/", "http://repo.example/", None),
        ],
    )
    plain = out["plain"]
    assert plain.kind is None and plain.outcome == "normalized"
    assert plain.uris.canonicalUri == "http://hdl.example/h/7"
    assert plain.description == "first"
    assert plain.languages == ["eng"]

    assert out["hdr"].uris.canonicalUri == "http://pmc.example/PMC7"
    assert out["rel"].uris.canonicalUri == "http://rel.example/r/7"
    assert out["rel"].uris.providerUris == ["http://rel.example/r/7", "http://hdl.example/h/7"]
    assert out["doi"].uris.canonicalUri == "http://dx.doi.org/10.5/x7"
    assert out["doi"].uris.providerUris == []
    assert out["doi"].description == "third"
    assert out["tpl"].uris.canonicalUri == "http://s.example/studies/7"
    assert out["tpl"].uris.objectUris == ["http://dx.doi.org/doi:10.5/x7"]
    assert out["second"].description == "second"
    assert out["langs"].languages == ["English", "xx"]
    assert out["rewrite"].uris.canonicalUri == "http://repo.example/h/7"

    people = out["people"].contributors
    assert [c.name for c in people] == ["Smith, John", "Royal Society"]
    assert people[0].familyName == "Smith" and people[1].familyName is None


def test_gates_under_overrides(spark):
    out = run(
        spark,
        [
            rec("any", set_rule="any", approved_sets=["a"], sets=["a", "b"]),
            rec("all", set_rule="any", approved_sets=["a"], sets=["a", "b"]),
            rec("notarticle", dc_type=["dataset"], set_rule="any", approved_sets=["zzz"]),
            rec("article", dc_type=["ARTICLE"], set_rule="any", approved_sets=["zzz"]),
            rec("gone", status="deleted", dc_type=["article"]),
            rec("empty", dc_creator=None),
        ],
        [
            ("all", "all_sets", None, None, None),
            ("notarticle", "relation_uris_first", None, None, None),
            ("article", "relation_uris_first", None, None, None),
            ("gone", "relation_uris_first", None, None, None),
            ("empty", "people_and_organizations", None, None, None),
        ],
    )
    assert out["any"].outcome == "normalized"
    assert (out["all"].outcome, out["all"].reason) == ("skipped", "sets")
    assert (out["notarticle"].outcome, out["notarticle"].reason) == ("skipped", "type")
    # The article gate replaces the set gate: an unapproved set does not skip it.
    assert out["article"].outcome == "normalized"
    assert (out["gone"].outcome, out["gone"].reason) == ("skipped", "deleted")
    assert out["empty"].contributors == []


def test_unparsable_and_undated_records_are_rejected(spark):
    out = run(
        spark,
        [rec("bad", well_formed=False), rec("nodate", datestamp="Yesterday"), rec("nouri", dc_identifier=["none"])],
        [("nouri", "identifier_uris_only", None, None, None)],
    )
    assert (out["bad"].outcome, out["bad"].reason) == ("rejected", "parse")
    assert (out["nodate"].outcome, out["nodate"].reason) == ("rejected", "date")
    assert (out["nouri"].outcome, out["nouri"].reason) == ("rejected", "uri")
