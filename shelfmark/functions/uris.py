"""Identifier cleaning: URLs, DOIs and the canonical, provider and object URI split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOI_PREFIX = "http://dx.doi.org/"

#: A web address ends before white space and the characters that no address may hold.
URL_PATTERN = r"""(?U)(https?://[^\s<>"{}|\\^`\[\]]+)"""
#: A DOI after its label.
DOI_PATTERN = r"(?U)doi:(10\.\S+)"


def first_url(item: Column) -> Column:
    """The first URL in a text, or '' when there is none."""
    return F.regexp_extract(item, URL_PATTERN, 1)


def doi_links(items: Column) -> Column:
    """List mode DOI extraction: every item containing 'doi' becomes a resolver link.

    Each such item loses every 'doi:' and 'DOI:', is stripped, and gains the
    resolver prefix unless it already contains it.
    """
    hits = F.filter(items, lambda s: s.contains("doi"))

    def as_link(s: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(s, "doi:|DOI:", ""), r"(?U)^\s+|\s+$", "")
        return F.when(plain.contains(DOI_PREFIX), plain).otherwise(F.concat(F.lit(DOI_PREFIX), plain))

    return F.transform(hits, as_link)


def doi_from_text(text: Column) -> Column:
    """The first labelled DOI of a text as a resolver link, else NULL."""
    return F.concat(F.lit(DOI_PREFIX), F.nullif(F.regexp_extract(text, DOI_PATTERN, 1), F.lit("")))


def classify_uris(items: Column, use_doi: Column) -> Column:
    """Split identifier texts into canonical, provider and object URIs.

    Object URIs: for items containing 'doi' (any case), the item's first URL,
    else the 'doi:10.' match as a resolver link; then the first URLs that
    contain 'viewcontent'.  Provider URIs: first URLs containing neither
    'viewcontent' nor 'dx.doi.org'.  The canonical URI is the first provider
    URI, else the first object URI; with ``use_doi`` it is the last object URI
    on dx.doi.org when there is one.  Duplicates stay.
    """
    doi_items = F.filter(items, lambda s: F.lower(s).contains("doi"))
    doi_uris = F.filter(
        F.transform(
            doi_items,
            lambda s: F.when(first_url(s) != "", first_url(s)).otherwise(doi_from_text(s)),
        ),
        lambda u: u.isNotNull(),
    )
    urls = F.filter(F.transform(items, first_url), lambda u: u != "")
    viewcontent = F.filter(urls, lambda u: u.contains("viewcontent"))
    provider = F.filter(urls, lambda u: ~u.contains("viewcontent") & ~u.contains("dx.doi.org"))
    objects = F.concat(doi_uris, viewcontent)
    on_resolver = F.filter(objects, lambda u: u.contains("dx.doi.org"))
    default = F.coalesce(F.get(provider, 0), F.get(objects, 0))
    canonical = F.when(
        F.coalesce(use_doi, F.lit(False)) & (F.size(on_resolver) > 0), F.element_at(on_resolver, -1)
    ).otherwise(default)
    return F.struct(
        canonical.alias("canonicalUri"),
        provider.alias("providerUris"),
        objects.alias("objectUris"),
    )


def repair_url(url: Column) -> Column:
    """Known bad URL spellings: 'https://doi.org/' to the resolver, a left-over '&amp;' to '&'."""
    fixed = F.regexp_replace(url, r"^https://doi\.org/", DOI_PREFIX)
    return F.regexp_replace(fixed, "&amp;", "&")


def link_from_id(base_url: Column, identifier: Column, path: str = "record/") -> Column:
    """A record link built from the provider's base URL and the last ':'-part of an id."""
    base = F.when(base_url.endswith("/"), base_url).otherwise(F.concat(base_url, F.lit("/")))
    return F.concat(base, F.lit(path), F.element_at(F.split(identifier, ":"), -1))
