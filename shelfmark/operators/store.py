"""The versioned document store built from the raw delivery log.

Identity is ``(source, doc_id)``.  Deliveries apply in arrival order
(``seq``); a copy of a delivery (same ``seq``) counts once.  The store keeps
the current raw document and the normalized form of the last delivery that
normalized, and every superseded state goes to a version history.  All
per-key logic is aggregation with map-side combine, or the hot-key-safe
bucketed windows of :mod:`shelfmark.operators.history`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators import history, normalize
from shelfmark.operators.gates import is_deleted, passes_set_rule
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.sources import pages

KEY = ["source", "doc_id"]

RAW_FIELDS = ["doc", "doc_id", "source", "filetype"]


def distinct_deliveries(deliveries: DataFrame, keep_timestamps: bool = False) -> DataFrame:
    """One row per ``seq``: rows equal in ``seq`` are copies of one delivery.

    Without the lineage map, copies are removed by a hash distinct over the
    remaining columns (combined map-side before the shuffle); a map column
    cannot be a grouping key, so keeping it falls back to one row per ``seq``.
    """
    if keep_timestamps or "timestamps" not in deliveries.columns:
        return deliveries.dropDuplicates(["seq"])
    return deliveries.drop("timestamps").distinct()


def registered_sources(providers: DataFrame) -> DataFrame:
    """The registered source names (a registry of dozens of rows, broadcast behind a size check)."""
    return bounded_broadcast(providers.select(F.col("short_name").alias("source")).distinct())


def with_raw_errors(deliveries: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``errors`` (in a fixed order) and ``valid`` to each distinct delivery."""
    known = registered_sources(providers).withColumn("_known", F.lit(True))
    d = distinct_deliveries(deliveries).join(known, "source", "left")
    checks = [
        (F.col("doc").isNull(), "missing doc"),
        (F.col("doc_id").isNull(), "missing docID"),
        (F.col("source").isNull(), "missing source"),
        (F.col("filetype").isNull(), "missing filetype"),
        (F.col("source").isNotNull() & F.col("_known").isNull(), "unknown source"),
    ]
    errors = F.array_compact(F.array(*[F.when(c, F.lit(msg)) for c, msg in checks]))
    return d.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0).drop("_known")


def applied_deliveries(deliveries: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct deliveries that pass raw validation and enter the store."""
    return with_raw_errors(deliveries, providers).filter("valid").drop("errors", "valid")


def rejected_deliveries(deliveries: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct deliveries that fail raw validation, with their reasons."""
    return with_raw_errors(deliveries, providers).filter(~F.col("valid")).select(
        "seq", "source", "doc_id", F.array_join("errors", "; ").alias("reason")
    )


def with_states(applied: DataFrame) -> DataFrame:
    """Mark each applied delivery that opens a new state of its key (its doc differs from the previous one)."""
    marked = history.with_previous(applied, KEY, "seq", "doc")
    return marked.withColumn("is_start", history.starts_state("doc"))


def documents(states: DataFrame) -> DataFrame:
    """Current state per key from deliveries marked by :func:`with_states`."""
    return states.groupBy(*KEY).agg(
        F.max_by("doc", "seq").alias("doc"),
        F.sum(F.col("is_start").cast("int")).cast("int").alias("n_versions"),
        F.min("seq").alias("first_seq"),
        F.max(F.when(F.col("is_start"), F.col("seq"))).alias("last_seq"),
        F.max_by("filetype", "seq").alias("filetype"),
        F.max_by("provider_updated_at", "seq").alias("provider_updated_at"),
        F.max("seq").alias("latest_seq"),
    )


def state_rows(states: DataFrame) -> DataFrame:
    """One row per state of each key, numbered from 1, the last one current."""
    numbered = history.with_state_numbers(states, KEY, "seq")
    return numbered.filter("is_start").select(
        *KEY,
        F.col("state_no").alias("version_no"),
        "doc",
        F.col("seq").alias("from_seq"),
        (F.col("state_no") == F.col("n_states")).alias("is_current"),
        "filetype",
        "provider_updated_at",
    )


def superseded_versions(states: DataFrame) -> DataFrame:
    """The version history: every state of a key except its current one."""
    return state_rows(states).filter(~F.col("is_current"))


def current_state(deliveries: DataFrame) -> DataFrame:
    """Last arrival wins per key, separately for the raw doc and the provider date.

    NULL docs do not replace a doc; a late provider date still wins when it
    arrived last.  Pure aggregation, so partial aggregation absorbs hot keys.
    """
    d = distinct_deliveries(deliveries).filter(F.col("doc_id").isNotNull())
    return d.groupBy(*KEY).agg(
        F.max_by("doc", F.when(F.col("doc").isNotNull(), F.col("seq"))).alias("doc"),
        F.max_by("provider_updated_at", "seq").alias("provider_updated_at"),
        F.count("*").alias("n_deliveries"),
    )


def detect_changes(deliveries: DataFrame) -> DataFrame:
    """Label each delivery new, changed or unchanged against its key's previous doc."""
    d = distinct_deliveries(deliveries).filter(F.col("doc_id").isNotNull() & F.col("doc").isNotNull())
    marked = history.with_previous(d, KEY, "seq", "doc")
    label = (
        F.when(~F.col("has_prev"), F.lit("new"))
        .when(F.col("prev_value") == F.col("doc"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return marked.select("seq", *KEY, label.alias("label"), "doc")


# ---------------------------------------------------------------------------
# Normalizing stored raw documents
# ---------------------------------------------------------------------------


def provider_settings(providers: DataFrame) -> DataFrame:
    """Per-source gate settings (one row per registered source, broadcast behind a size check)."""
    return bounded_broadcast(
        providers.select(F.col("short_name").alias("source"), "set_rule", "approved_sets", "use_doi", "property_list")
    )


def normalize_raw(raw: DataFrame, providers: DataFrame) -> DataFrame:
    """Normalize raw documents (one OAI record or one citation JSON work each).

    Adds ``outcome`` ('normalized', 'skipped', 'rejected'), ``reason``,
    ``norm_title``, ``norm_date``, ``norm_uri`` and ``norm_hash``, a digest of
    the whole normalized form used to tell changed forms apart.  XML is read
    with the OAI mapping and JSON with the citation mapping, whatever the case
    of ``filetype``; the source's provider settings drive the gates.
    """
    r = raw.join(provider_settings(providers), "source", "left")
    is_xml = F.lower(F.col("filetype")) == "xml"
    x = F.from_xml(pages.repair_xml(F.col("doc")), pages.OAI_RECORD_SCHEMA, pages._XML_OPTIONS)
    r = r.withColumn("x", F.when(is_xml, x)).withColumn(
        "w", F.when(~is_xml, F.from_json(F.col("doc"), pages.WORK_SCHEMA, {"mode": "PERMISSIVE"}))
    )
    r = pages.oai_fields(r)
    # Fields are computed in one projection and used in the next, so each mapping expression runs once per row.
    fields = F.struct(*[v.alias(k) for k, v in normalize.oai_mapping(r).items()])
    work_fields = F.struct(*[v.alias(k) for k, v in normalize.work_mapping().items()])
    r = r.withColumns({"m": F.when(is_xml, fields), "wm": F.when(~is_xml, work_fields)})
    m, wm = F.col("m"), F.col("wm")
    deleted = is_deleted(F.col("status"))
    sets_ok = passes_set_rule(F.col("sets"), F.col("set_rule"), F.col("approved_sets"))
    no_uri = m["uris"]["canonicalUri"].isNull()
    json_ok = F.col("w").isNotNull() & F.col("w.DOI").isNotNull()
    outcome = F.when(
        is_xml,
        F.when(~F.col("well_formed"), "rejected")
        .when(deleted | ~sets_ok, "skipped")
        .when(m["provider_updated_at"].isNull() | no_uri, "rejected")
        .otherwise("normalized"),
    ).otherwise(
        F.when(~json_ok, "rejected").when(wm["provider_updated_at"].isNull(), "rejected").otherwise("normalized")
    )
    reason = F.when(
        is_xml,
        F.when(~F.col("well_formed"), "parse")
        .when(deleted, "deleted")
        .when(~sets_ok, "sets")
        .when(m["provider_updated_at"].isNull(), "date")
        .when(no_uri, "uri"),
    ).otherwise(F.when(~json_ok, "parse").when(wm["provider_updated_at"].isNull(), "date"))
    xml_form = F.to_json(
        F.struct(
            m["title"].alias("title"),
            m["description"].alias("description"),
            m["publisher"].alias("publisher"),
            m["contributors"].alias("contributors"),
            m["uris"].alias("uris"),
            m["datestamp_iso"].alias("providerUpdatedDateTime"),
            m["subjects"].alias("subjects"),
            m["tags"].alias("tags"),
            m["languages"].alias("languages"),
        )
    )
    json_form = F.to_json(
        F.struct(
            wm["title"].alias("title"),
            wm["description"].alias("description"),
            wm["publisher"].alias("publisher"),
            wm["contributors"].alias("contributors"),
            wm["canonical_uri"].alias("canonicalUri"),
            wm["provider_updated_at"].alias("providerUpdatedDateTime"),
            wm["tags"].alias("tags"),
        )
    )
    r = r.withColumns({"outcome": outcome, "reason": reason})
    normalized = F.col("outcome") == "normalized"
    return r.select(
        *raw.columns,
        "outcome",
        F.when(~normalized, F.col("reason")).alias("reason"),
        F.when(normalized, F.when(is_xml, m["title"]).otherwise(wm["title"])).alias("norm_title"),
        F.when(normalized, F.when(is_xml, m["provider_updated_at"]).otherwise(wm["provider_updated_at"])).alias(
            "norm_date"
        ),
        F.when(normalized, F.when(is_xml, m["uris"]["canonicalUri"]).otherwise(wm["canonical_uri"])).alias("norm_uri"),
        F.when(normalized, F.sha2(F.when(is_xml, xml_form).otherwise(json_form), 256)).alias("norm_hash"),
    )


def normalized_documents(applied: DataFrame, providers: DataFrame) -> DataFrame:
    """Store rows after replacing both halves with each normalized delivery.

    The raw half follows the last applied delivery; the normalized half follows
    the last delivery that normalized (a skipped or rejected one leaves it).
    """
    return latest_halves(normalize_raw(applied, providers))


def latest_halves(n: DataFrame) -> DataFrame:
    """Store rows from deliveries that :func:`normalize_raw` has normalized."""
    ok = F.col("outcome") == "normalized"
    norm_order = F.when(ok, F.col("seq"))
    return n.groupBy(*KEY).agg(
        F.max_by("doc", "seq").alias("doc"),
        F.max_by("filetype", "seq").alias("filetype"),
        F.max_by("provider_updated_at", "seq").alias("provider_updated_at"),
        F.max(ok).alias("has_normalized"),
        F.max_by("norm_title", norm_order).alias("title"),
        F.max_by("norm_hash", norm_order).alias("norm_hash"),
        F.max_by("norm_uri", norm_order).alias("canonical_uri"),
        F.max_by("norm_date", norm_order).alias("norm_date"),
    )


def superseded_halves(n: DataFrame) -> DataFrame:
    """Every earlier state of both halves, from deliveries that :func:`normalize_raw` has normalized.

    The normalized form follows from a delivery's text and file type, so a state lasts until one of
    those changes.  A state whose own delivery did not normalize keeps the form stored before it.
    """
    form = F.struct("norm_title", "norm_hash", "norm_uri", "norm_date")
    n = n.withColumns({"raw": F.struct(state_hash(F.col("doc")), F.lower("filetype")), "own": F.when(F.col("outcome") == "normalized", form)})
    marked = history.with_previous(n, KEY, "seq", "raw")
    marked = marked.withColumn("is_start", history.starts_state("raw"))
    numbered = history.with_state_numbers(history.with_latest_known(marked, KEY, "seq", "own", "form"), KEY, "seq")
    return numbered.filter("is_start and state_no < n_states").select(
        *KEY,
        F.col("state_no").alias("version_no"),
        F.col("seq").alias("from_seq"),
        "doc",
        "filetype",
        F.col("form.norm_title").alias("title"),
        F.col("form.norm_hash").alias("norm_hash"),
        F.col("form.norm_uri").alias("canonical_uri"),
        F.col("form.norm_date").alias("norm_date"),
    )


def state_hash(raw_doc: Column) -> Column:
    """Digest of a raw document, used to compare states without moving whole documents."""
    return F.sha2(raw_doc, 256)
