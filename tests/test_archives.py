"""Reading row elements out of zipped XML exports, including broken archives."""

from __future__ import annotations

import io
import zipfile

from shelfmark.sources import archives


def zipped(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_rows_of_first_member_keyed_by_application_id(spark):
    export = (
        "<PROJECTS><row><APPLICATION_ID> 11 </APPLICATION_ID><ORG_NAME>A &amp; B</ORG_NAME></row>"
        "<row><ORG_NAME>no id</ORG_NAME></row>"
        "<row><APPLICATION_ID>12</APPLICATION_ID></row></PROJECTS>"
    )
    files = spark.createDataFrame(
        [
            ("good.zip", zipped({"a.xml": export, "b.xml": "<PROJECTS><row><APPLICATION_ID>99</APPLICATION_ID></row></PROJECTS>"})),
            ("empty.zip", zipped({})),
            ("broken.zip", b"PK not really a zip"),
            ("truncated.zip", zipped({"a.xml": "<PROJECTS><row><APPLICATION_ID>13</APPLICATION_ID></row><row>"})),
        ],
        "path string, content binary",
    )
    out = archives.zipped_xml_rows(files).collect()
    good = sorted((r.position, r.application_id) for r in out if r.path == "good.zip")
    # Only the first member is read; a row without an id keeps its place with no key.
    assert good == [(1, "11"), (2, None), (3, "12")]
    first = next(r for r in out if r.path == "good.zip" and r.position == 1)
    assert "A &amp; B" in first.doc
    errors = {r.path: r.error for r in out if r.error}
    assert errors["empty.zip"] == "empty archive"
    assert errors["broken.zip"].startswith("BadZipFile")
    # Rows before the cut are kept, then the parse error is reported.
    truncated = [r for r in out if r.path == "truncated.zip"]
    assert [r.application_id for r in truncated if r.error is None] == ["13"]
    assert any(r.error and r.error.startswith("ParseError") for r in truncated)
