"""ISO 19139, DIF, JATS, grant-row and trial records on small hand-written documents, odd ones included."""

from __future__ import annotations

from shelfmark.plans import metadata

NS = (
    'xmlns:gmd="http://www.isotc211.org/2005/gmd" xmlns:gco="http://www.isotc211.org/2005/gco" '
    'xmlns:gmx="http://www.isotc211.org/2005/gmx" xmlns:xlink="http://www.w3.org/1999/xlink"'
)


def party(role, person=None, org=None, href=None, email=None):
    out = "<gmd:citedResponsibleParty><gmd:CI_ResponsibleParty>"
    if person:
        link = f' xlink:href="{href}"' if href else ""
        out += f"<gmd:individualName><gmx:Anchor{link}>{person}</gmx:Anchor></gmd:individualName>"
    if org:
        out += f"<gmd:organisationName><gmx:Anchor>{org}</gmx:Anchor></gmd:organisationName>"
    if email:
        out += (
            "<gmd:contactInfo><gmd:CI_Contact><gmd:address><gmd:CI_Address><gmd:electronicMailAddress>"
            f"<gco:CharacterString>{email}</gco:CharacterString>"
            "</gmd:electronicMailAddress></gmd:CI_Address></gmd:address></gmd:CI_Contact></gmd:contactInfo>"
        )
    out += f'<gmd:role><gmd:CI_RoleCode codeList="x" codeListValue="{role}">{role}</gmd:CI_RoleCode></gmd:role>'
    return out + "</gmd:CI_ResponsibleParty></gmd:citedResponsibleParty>"


def keywords(kind, *words):
    kw = "".join(f"<gmd:keyword><gmx:Anchor>{w}</gmx:Anchor></gmd:keyword>" for w in words)
    typ = f'<gmd:type><gmd:MD_KeywordTypeCode codeList="x" codeListValue="{kind}">{kind}</gmd:MD_KeywordTypeCode></gmd:type>' if kind else ""
    return f"<gmd:descriptiveKeywords><gmd:MD_Keywords>{kw}{typ}</gmd:MD_Keywords></gmd:descriptiveKeywords>"


def iso(file_id, parties, groups, stamp="2024-03-01T10:00:00Z", title=" Sea  surface "):
    return (
        f"<gmi:MI_Metadata {NS} xmlns:gmi=\"http://www.isotc211.org/2005/gmi\">"
        f"<gmd:fileIdentifier><gco:CharacterString>{file_id}</gco:CharacterString></gmd:fileIdentifier>"
        f"<gmd:dateStamp><gco:DateTime>{stamp}</gco:DateTime></gmd:dateStamp>"
        "<gmd:identificationInfo><gmd:MD_DataIdentification><gmd:citation><gmd:CI_Citation>"
        f"<gmd:title><gco:CharacterString>{title}</gco:CharacterString></gmd:title>{parties}"
        "</gmd:CI_Citation></gmd:citation>"
        "<gmd:abstract><gco:CharacterString>About it.</gco:CharacterString></gmd:abstract>"
        f"{groups}</gmd:MD_DataIdentification></gmd:identificationInfo></gmi:MI_Metadata>"
    )


DIF = (
    "<record><header><identifier>oai:x:1</identifier><datestamp>2024-02-02</datestamp></header><metadata>"
    '<DIF xmlns="http://gcmd.gsfc.nasa.gov/Aboutus/xml/dif/"><Entry_Title>Ice cores</Entry_Title>'
    "<Personnel><Role>Investigator</Role><First_Name>Ada</First_Name><Last_Name>Lovel</Last_Name></Personnel>"
    "<Personnel><Role>Technical</Role><Last_Name>Nofirst</Last_Name></Personnel>"
    "<Summary><Abstract>Cores.</Abstract></Summary>"
    "<Related_URL><URL>http://data.example/ice/1</URL></Related_URL>"
    "<Related_URL><URL>http://dx.doi.org/10.1/ice</URL></Related_URL>"
    "<Metadata_Name>CEOS IDN DIF</Metadata_Name></DIF></metadata></record>"
)


JATS = (
    "<article><front><journal-meta><publisher><publisher-name>Life Press</publisher-name></publisher></journal-meta>"
    '<article-meta><article-id pub-id-type="publisher-id">0042</article-id>'
    '<article-categories><subj-group><subject>Neuroscience</subject></subj-group></article-categories>'
    "<title-group><article-title>Cells <italic>in vivo</italic> &amp; more</article-title></title-group>"
    "<contrib-group><contrib><name><surname>Ray</surname><given-names>Ann B</given-names></name></contrib>"
    "<contrib><name><surname>Lo</surname><given-names>Kim Su Yu</given-names><suffix>Jr</suffix></name></contrib></contrib-group>"
    '<pub-date publication-format="electronic"><day>05</day><month>03</month><year>2024</year></pub-date>'
    '<abstract abstract-type="executive-summary"><p>Skip me.</p></abstract>'
    "<abstract><p>First <bold>part</bold>.</p><p>Second.</p></abstract>"
    "<kwd-group><kwd>mice</kwd><kwd>cells</kwd></kwd-group>"
    "</article-meta></front></article>"
)


GRANT = (
    "<row><APPLICATION_ID>7001</APPLICATION_ID><PROJECT_TITLE> Deep sea vents </PROJECT_TITLE>"
    "<PIS><PI><PI_NAME>Smith, Jo</PI_NAME></PI><PI><PI_NAME>Al Ray</PI_NAME></PI><PI><PI_NAME> </PI_NAME></PI></PIS>"
    "<ORG_NAME>Sea Institute</ORG_NAME><AWARD_NOTICE_DATE>07/04/2023</AWARD_NOTICE_DATE>"
    "<PROJECT_TERMSX><TERM>vents</TERM><TERM>microbes</TERM></PROJECT_TERMSX><FY>2023</FY></row>"
)


TRIAL = (
    "<clinical_study><required_header><url> https://trials.example/show/NCT1 </url></required_header>"
    "<id_info><nct_id>NCT1</nct_id></id_info><brief_title>Short title</brief_title>"
    "<sponsors><lead_sponsor><agency>Lead Org</agency></lead_sponsor>"
    "<collaborator><agency>First Helper</agency></collaborator><collaborator><agency>Second</agency></collaborator></sponsors>"
    "<brief_summary><textblock>  Summary text. </textblock></brief_summary>"
    '<enrollment type="Actual">40</enrollment><keyword>Heart Disease</keyword><keyword>AGING</keyword>'
    "<overall_official><last_name>Dr. Kim Lee</last_name></overall_official><overall_official><last_name> </last_name></overall_official>"
    "<lastchanged_date>March 5, 2024</lastchanged_date></clinical_study>"
)


def records(spark):
    rows = [
        (
            "iso",
            "a",
            "iso19139",
            iso(
                "A1",
                party("resourceProvider", person="Jane Q. Doe", org="Ocean Lab", href="http://orcid.example/1", email="j@lab.example")
                + party("resourceProvider", org="Survey Office")
                + party("pointOfContact", person="Not Me")
                + party("publisher", org="Data Center One")
                + party("publisher", org="Second Publisher"),
                keywords("theme", "salinity", "temperature") + keywords("datacenter", "DC ONE") + keywords(None, "untyped"),
            ),
        ),
        ("iso", "bad", "iso19139", "<gmi:MI_Metadata><gmd:fileIdentifier>"),
        ("iso", "nodate", "iso19139", iso("N1", "", "", stamp="someday")),
        ("dif", "d", "dif", DIF),
        ("jats", "j", "jats", JATS),
        ("grants", "g", "grant", GRANT),
        ("trials", "t", "trial", TRIAL),
        ("other", "o", "json", "{}"),
    ]
    return spark.createDataFrame(rows, "source string, doc_id string, format string, doc string")


def test_responsible_parties(spark):
    out = {r.doc_id: r for r in metadata.responsible_parties(records(spark)).collect()}
    a = out["a"]
    assert [c.name for c in a.contributors] == ["Jane Q. Doe", "Survey Office"]
    jane, office = a.contributors
    assert (jane.givenName, jane.additionalName, jane.familyName) == ("Jane", "Q.", "Doe")
    assert [x.name for x in jane.affiliation] == ["Ocean Lab"]
    assert jane.sameAs == ["http://orcid.example/1"] and jane.email == "j@lab.example"
    assert office.givenName is None and office.affiliation is None
    assert a.publisher == "Data Center One"
    assert a.subjects == ["salinity", "temperature"]
    assert out["bad"].contributors is None


def test_normalize_other_xml_sources(spark):
    out = {r.doc_id: r for r in metadata.normalize_other_xml_sources(records(spark), "http://meta.example/{id}").collect()}
    a = out["a"]
    assert a.outcome == "normalized"
    assert a.title == "Sea  surface"
    assert a.canonical_uri == "http://meta.example/A1"
    assert a.description == "About it."
    d = out["d"]
    assert d.outcome == "normalized"
    # First and last names are paired by position and cut to the shorter list.
    assert [c.name for c in d.contributors] == ["Ada Lovel"]
    assert d.canonical_uri == "http://data.example/ice/1"
    assert d.object_uris == ["http://dx.doi.org/10.1/ice"]
    assert d.properties["metadataName"] == "CEOS IDN DIF"
    assert (out["bad"].outcome, out["bad"].reason) == ("rejected", "parse")
    assert (out["nodate"].outcome, out["nodate"].reason) == ("rejected", "date")
    assert (out["o"].outcome, out["o"].reason) == ("rejected", "format")
    j = out["j"]
    assert j.outcome == "normalized"
    assert j.title == "Cells in vivo & more"
    assert j.description == "First part."
    assert j.canonical_uri == "http://dx.doi.org/0042" and j.object_uris == ["http://dx.doi.org/0042"]
    # Two given words give a middle name; more than two keep only the first.
    assert [(c.name, c.additionalName) for c in j.contributors] == [("Ann B Ray", "B"), ("Kim Lo", "")]
    assert j.publisher == "Life Press" and j.subjects == ["Neuroscience"]
    # No license in this article, so no rights property.
    assert j.properties == {"tags": "mice, cells", "freeToRead": "2024-03-05"}
    g = {r.doc_id: r for r in metadata.normalize_other_xml_sources(records(spark), grant_link_template="http://grants.example/{id}").collect()}["g"]
    assert g.outcome == "normalized" and g.title == "Deep sea vents"
    # Blank investigator names are dropped; the one organization is everyone's affiliation.
    assert [(c.name, c.familyName, [a.name for a in c.affiliation]) for c in g.contributors] == [
        ("Smith, Jo", "Smith", ["Sea Institute"]),
        ("Al Ray", "Ray", ["Sea Institute"]),
    ]
    assert g.canonical_uri == "http://grants.example/7001"
    assert str(g.provider_updated_at) == "2023-07-04 00:00:00"
    assert g.subjects == ["vents", "microbes"]
    assert g.properties["fiscalYear"] == "2023"
    t = out["t"]
    # No official title: the brief title stands in.
    assert t.outcome == "normalized" and t.title == "Short title"
    assert t.description == "Summary text."
    assert t.canonical_uri == "https://trials.example/show/NCT1"
    assert [c.name for c in t.contributors] == ["Dr. Kim Lee"] and t.contributors[0].familyName == "Lee"
    assert t.subjects == ["heart disease", "aging"]
    assert str(t.provider_updated_at) == "2024-03-05 00:00:00"
    assert (t.properties["leadSponsor"], t.properties["collaborator"], t.properties["enrollment"]) == ("Lead Org", "First Helper", "40")
