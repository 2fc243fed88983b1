"""Reducing marked-up XML fragments to plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.text import strip

_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")]


def _unescape(text: Column) -> Column:
    out = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in _ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.replace(_decode_references(out), F.lit("&amp;"), F.lit("&"))


def _decode_references(text: Column) -> Column:
    """Replace references such as ``&#233;`` and ``&#xE9;`` by their characters."""

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, r"^([0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});", 1)
        code = F.when(digits.rlike("^[xX]"), F.conv(F.substring(digits, 2, 6), 16, 10)).otherwise(digits).try_cast("int")
        point = F.lpad(F.hex(code), 8, "0")
        valid = (digits != "") & code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        rest = F.substring(piece, F.length(digits) + 2, F.length(piece))
        return F.when(valid, F.concat(F.decode(F.unhex(point), "UTF-32"), rest)).otherwise(F.concat(F.lit("&#"), piece))

    pieces = F.split(text, "&#")
    later = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), decoded)
    return F.when(text.contains("&#"), F.concat(F.get(pieces, 0), F.array_join(later, ""))).otherwise(text)


def element_inner(doc: Column, qname: str) -> Column:
    """Raw inner XML of the first ``qname`` element of a document ('' when absent or empty)."""
    q = qname.replace(".", r"\.")
    return F.regexp_extract(doc, rf"(?s)<{q}(?:\s[^>]*?)?(?:/>|>(.*?)</{q}>)", 1)


def text_only(inner: Column) -> Column:
    """All text nodes of an XML fragment joined without separators, stripped, NULL when empty.

    Tags are dropped and entities decoded, while CDATA sections count as text
    whose characters, tags included, are kept literally.
    """
    pieces = F.split(inner, r"<!\[CDATA\[")
    head = _unescape(F.get(pieces, 0))
    rest = F.slice(pieces, F.lit(2), F.size(pieces))
    tail = F.transform(
        rest,
        lambda p: F.concat(
            F.substring_index(p, "]]>", 1),
            _unescape(F.substring(p, F.length(F.substring_index(p, "]]>", 1)) + 4, F.length(p))),
        ),
    )
    joined = F.concat(head, F.array_join(tail, ""))
    s = strip(joined)
    return F.when(s != "", s)
