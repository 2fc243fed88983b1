"""Split fetched pages into one raw row per record.

Pages are large (tens to hundreds of kilobytes) and hold many records, so the
split happens inside the JVM: a regular expression cuts each page into its
record elements, ``posexplode`` numbers them, and ``from_xml`` / ``from_json``
parse each record once against a fixed schema.  A page whose records cannot be
cut out becomes a reject row with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.text import non_empty, strip
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.tables import spread

# ---------------------------------------------------------------------------
# Page selection
# ---------------------------------------------------------------------------


def pages_of_format(pages: DataFrame, providers: DataFrame, formats: list[str]) -> DataFrame:
    """Status-200 pages whose provider has one of ``formats``, with the provider's settings.

    ``providers`` is a registry of configured sources (dozens of rows); it is
    broadcast after a size check, and joined by shuffle if it ever grows past it.  Pages are
    spread over all cores first when the scan is under-split (``spread``).
    """
    settings = providers.filter(F.col("file_format").isin(formats)).select(
        F.col("short_name").alias("provider"),
        "file_format",
        "set_rule",
        "approved_sets",
        "property_list",
        "use_doi",
    )
    ok = spread(pages.filter(F.col("status_code") == 200), "page_id")
    return ok.join(bounded_broadcast(settings), "provider")


# ---------------------------------------------------------------------------
# XML repair
# ---------------------------------------------------------------------------

# An '&' that does not start an entity and lies outside a CDATA section: after
# it, the next ']]>' (if any) is preceded by a new '<![CDATA['.
_BARE_AMP = (
    r"(?s)&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
    r"(?!(?:(?!<!\[CDATA\[).)*\]\]>)"
)
# The Dublin Core container element under any namespace prefix.
_DC_CONTAINER = r"<(/?)[A-Za-z_][\w.-]*:dc\b"


def repair_xml(doc: Column) -> Column:
    """Escape bare ampersands and bind the Dublin Core container to one prefix.

    ``from_xml`` matches element names as written, so ``<ns1:dc>`` and
    ``<oai_dc:dc>`` (the same element under two prefixes) are renamed to one.
    """
    fixed = F.regexp_replace(doc, F.lit(_BARE_AMP), F.lit("&amp;"))
    return F.regexp_replace(fixed, F.lit(_DC_CONTAINER), F.lit("<$1oai_dc:dc"))


# ---------------------------------------------------------------------------
# OAI-PMH ListRecords pages
# ---------------------------------------------------------------------------

# The fifteen Dublin Core elements.
DC_ELEMENTS = [
    "title", "creator", "subject", "description", "publisher", "contributor", "date",
    "type", "format", "identifier", "source", "language", "relation", "coverage", "rights",
]

_STRINGS = T.ArrayType(T.StringType())

OAI_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            "header",
            T.StructType(
                [
                    T.StructField("_status", T.StringType()),
                    T.StructField("identifier", T.StringType()),
                    T.StructField("datestamp", T.StringType()),
                    T.StructField("setSpec", _STRINGS),
                ]
            ),
        ),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField(
                        "oai_dc:dc",
                        T.StructType([T.StructField(f"dc:{e}", _STRINGS) for e in DC_ELEMENTS]),
                    )
                ]
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

_OAI_RECORD = r"(?s)<(?:[A-Za-z_][\w.-]*:)?record\b[^>]*>.*?</(?:[A-Za-z_][\w.-]*:)?record>"
_OAI_TOKEN = r"(?s)<resumptionToken\b[^>]*>(.*?)</resumptionToken>"


def split_oai_pages(pages: DataFrame) -> DataFrame:
    """One raw row per ``<record>`` of each OAI page, in document order.

    Input rows need ``page_id``, ``provider`` and ``body``; every other page
    column is carried along.  ``doc`` is the record's text exactly as on the
    page, ``position`` counts from 1 and ``token`` is the page's resumption
    token (NULL when empty or absent).
    """
    carried = [c for c in pages.columns if c != "body"]
    exploded = pages.select(
        *carried,
        strip(F.regexp_extract(F.col("body"), _OAI_TOKEN, 1)).alias("token"),
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(_OAI_RECORD), 0)).alias("pos", "doc"),
    )
    parsed = exploded.withColumn("x", F.from_xml(repair_xml(F.col("doc")), OAI_RECORD_SCHEMA, _XML_OPTIONS))
    return parsed.select(
        *carried,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("provider").alias("source"),
        strip(F.col("x.header.identifier")).alias("doc_id"),
        F.lit("xml").alias("filetype"),
        "doc",
        F.nullif(F.col("token"), F.lit("")).alias("token"),
        "x",
    )


def page_rejects(pages: DataFrame, row_pattern: Column, kind: str) -> DataFrame:
    """Pages with no complete record element, each with a reason.

    A page that is empty, an error page, or truncated before its first
    complete record cannot be split; it yields no raw rows.
    """
    body = F.col("body")
    reason = (
        F.when(strip(body) == "", F.lit("empty page"))
        .when(~strip(body).startswith("<"), F.lit("not xml"))
        .when(F.lower(body).contains("<html"), F.lit("html error page"))
        .otherwise(F.lit("truncated before any complete record"))
    )
    return pages.filter(~F.rlike(body, row_pattern)).select(
        "page_id", "provider", F.lit(kind).alias("stage"), reason.alias("reason")
    )


def oai_page_rejects(pages: DataFrame) -> DataFrame:
    """Reject rows for OAI pages that cannot be split."""
    return page_rejects(pages, F.lit(_OAI_RECORD), "split_oai_pages")


def oai_fields(records: DataFrame) -> DataFrame:
    """Expose the parsed parts of OAI records as plain columns.

    ``well_formed`` is false when the record could not be parsed;
    ``has_metadata`` is false for deleted headers carrying no metadata.
    Each Dublin Core element becomes ``dc_<name>``: its non-empty texts in
    document order (an empty element has no text and is skipped).
    """
    dc = F.col("x.metadata").getField("oai_dc:dc")
    cols = [
        F.col("x._corrupt_record").isNull().alias("well_formed"),
        F.col("x.header._status").alias("status"),
        F.col("x.header.identifier").alias("header_identifier"),
        F.col("x.header.datestamp").alias("datestamp"),
        non_empty(F.col("x.header.setSpec")).alias("sets"),
        (F.col("x.metadata").isNotNull() & F.col("x._corrupt_record").isNull()).alias("has_metadata"),
    ]
    cols += [non_empty(dc.getField(f"dc:{e}")).alias(f"dc_{e}") for e in DC_ELEMENTS]
    return records.select(*[c for c in records.columns if c != "x"], *cols)


def oai_records(xml_pages: DataFrame, providers: DataFrame) -> DataFrame:
    """Parsed records of every status-200 page of an OAI provider."""
    pages = pages_of_format(xml_pages, providers, ["oai_dc"])
    return oai_fields(split_oai_pages(pages))


# ---------------------------------------------------------------------------
# RSS, Solr and RDF record pages
# ---------------------------------------------------------------------------

_RSS_ITEM = r"(?s)<item\b[^>]*>.*?</item>"
_SOLR_DOC = r"(?s)<doc\b[^>]*>.*?</doc>"
_RDF_RECORD = r"(?s)<record\b[^>]*>.*?</record>"

RSS_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("pubDate", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_NAMED = T.ArrayType(T.StructType([T.StructField("_name", T.StringType()), T.StructField("_VALUE", T.StringType())]))

SOLR_SCHEMA = T.StructType(
    [
        T.StructField("str", _NAMED),
        T.StructField("date", _NAMED),
        T.StructField("bool", _NAMED),
        T.StructField(
            "arr",
            T.ArrayType(T.StructType([T.StructField("_name", T.StringType()), T.StructField("str", _STRINGS)])),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

DOE_FIELDS = [
    "dc:ostiId", "dc:title", "dc:creator", "dc:description", "dc:language", "dc:doi", "dc:dateEntry",
    "dcq:publisher", "dcq:publisherSponsor", "dcq:identifier-citation",
]

DOE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in DOE_FIELDS] + [T.StructField("_corrupt_record", T.StringType())]
)

_ABSTRACT_ID = r"[?&]abstract_id=([^&#\s]+)"


def _row_pattern() -> Column:
    """The pattern of one record element in the page's ``file_format``."""
    fmt = F.col("file_format")
    return F.when(fmt == "rss", F.lit(_RSS_ITEM)).when(fmt == "solr", F.lit(_SOLR_DOC)).otherwise(F.lit(_RDF_RECORD))


def split_xml_pages(pages: DataFrame) -> DataFrame:
    """One raw row per RSS item, Solr doc or RDF record, in document order.

    ``pages`` carries ``file_format`` (``rss``, ``solr`` or ``doe``).  The
    parsed element is kept in ``x_rss``, ``x_solr`` or ``x_doe``.
    """
    fmt = F.col("file_format")
    carried = [c for c in pages.columns if c != "body"]
    exploded = pages.select(
        *carried,
        F.regexp_extract(F.col("body"), r"(?s)<records\b[^>]*\bmorepages=\"([^\"]*)\"", 1).alias("morepages"),
        F.posexplode(F.regexp_extract_all(F.col("body"), _row_pattern(), 0)).alias("pos", "doc"),
    )
    fixed = repair_xml(F.col("doc"))
    parsed = exploded.select(
        "*",
        F.when(fmt == "rss", F.from_xml(fixed, RSS_SCHEMA, _XML_OPTIONS)).alias("x_rss"),
        F.when(fmt == "solr", F.from_xml(fixed, SOLR_SCHEMA, _XML_OPTIONS)).alias("x_solr"),
        F.when(fmt == "doe", F.from_xml(fixed, DOE_SCHEMA, _XML_OPTIONS)).alias("x_doe"),
    )
    rss_id = F.regexp_extract(strip(F.col("x_rss.link")), _ABSTRACT_ID, 1)
    solr_id = F.get(F.filter(F.col("x_solr.str"), lambda e: e["_name"] == "identifier"), 0)["_VALUE"]
    doe_id = F.col("x_doe").getField("dc:ostiId")
    doc_id = F.when(fmt == "rss", F.nullif(rss_id, F.lit(""))).when(fmt == "solr", strip(solr_id)).otherwise(strip(doe_id))
    return parsed.select(
        *carried,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("provider").alias("source"),
        doc_id.alias("doc_id"),
        F.lit("xml").alias("filetype"),
        "doc",
        "morepages",
        "x_rss",
        "x_solr",
        "x_doe",
    )


def xml_page_rejects(pages: DataFrame) -> DataFrame:
    """Reject rows for RSS, Solr and RDF pages that cannot be split."""
    return page_rejects(pages.filter(F.col("file_format").isin("rss", "solr", "doe")), _row_pattern(), "split_xml_pages")


# ---------------------------------------------------------------------------
# Citation-API JSON pages
# ---------------------------------------------------------------------------

JSON_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("total-results", T.LongType()),
                    T.StructField("items", T.ArrayType(T.StringType())),
                    T.StructField("next-cursor", T.StringType()),
                ]
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_AGENT = T.StructType(
    [
        T.StructField("given", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("ORCID", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

WORK_SCHEMA = T.StructType(
    [
        T.StructField("DOI", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("URL", T.StringType()),
        T.StructField("title", _STRINGS),
        T.StructField("subtitle", _STRINGS),
        T.StructField(
            "issued", T.StructType([T.StructField("date-parts", T.ArrayType(T.ArrayType(T.LongType())))])
        ),
        T.StructField("author", T.ArrayType(_AGENT)),
        T.StructField("subject", _STRINGS),
        T.StructField("container-title", _STRINGS),
        T.StructField("publisher", T.StringType()),
        T.StructField(
            "funder",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("DOI", T.StringType()),
                        T.StructField("award", _STRINGS),
                    ]
                )
            ),
        ),
        T.StructField(
            "license",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("URL", T.StringType()),
                        T.StructField("content-version", T.StringType()),
                        T.StructField("start", T.StructType([T.StructField("date-parts", T.ArrayType(T.ArrayType(T.LongType())))])),
                    ]
                )
            ),
        ),
        T.StructField("deposited", T.StructType([T.StructField("timestamp", T.LongType())])),
        T.StructField("reference-count", T.LongType()),
    ]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parsed_json_pages(json_pages: DataFrame) -> DataFrame:
    """Status-200 JSON pages with their parsed envelope in ``p`` and a ``parses`` flag."""
    pages = json_pages.filter(F.col("status_code") == 200)
    p = F.from_json(F.col("body"), JSON_PAGE_SCHEMA, _JSON_OPTIONS)
    return pages.withColumn("p", p).withColumn(
        "parses", F.col("p._corrupt_record").isNull() & F.col("p.message").isNotNull()
    )


def split_json_pages(json_pages: DataFrame) -> DataFrame:
    """One raw row per element of ``message.items`` of each parseable page.

    ``doc`` is the element as JSON text, ``doc_id`` its DOI (or its numeric
    ``id`` as text when there is no DOI) and ``w`` the parsed work.  Pages
    are spread over all cores first when the scan is under-split.
    """
    pages = parsed_json_pages(spread(json_pages, "page_id")).filter("parses")
    carried = [c for c in json_pages.columns if c != "body"]
    exploded = pages.select(
        *carried,
        F.col("p.message").getField("next-cursor").alias("next_cursor"),
        F.posexplode(F.coalesce(F.col("p.message.items"), F.array().cast("array<string>"))).alias("pos", "doc"),
    )
    w = F.from_json(F.col("doc"), WORK_SCHEMA)
    return exploded.withColumn("w", w).select(
        *carried,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("provider").alias("source"),
        F.coalesce(F.col("w.DOI"), F.col("w.id")).alias("doc_id"),
        F.lit("json").alias("filetype"),
        "doc",
        "next_cursor",
        "w",
    )


def json_page_rejects(json_pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body does not parse as a citation-API page."""
    pages = parsed_json_pages(json_pages).filter(~F.col("parses"))
    reason = F.when(strip(F.col("body")) == "", F.lit("empty page")).otherwise(F.lit("unparseable json"))
    return pages.select("page_id", "provider", F.lit("split_json_pages").alias("stage"), reason.alias("reason"))
