"""Jobs over the raw delivery log: ingest, history, change detection and store reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators import gates, store
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.sinks import write_partitioned_json, write_table
from shelfmark.tables import read_table, work_dir

KEY = store.KEY


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "deliveries"), read_table(spark, root, "providers")


def _states(spark: SparkSession, root: str) -> DataFrame:
    deliveries, providers = _inputs(spark, root)
    return store.with_states(store.applied_deliveries(deliveries, providers))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The store's current rows: one per (source, doc_id) that has an applied delivery."""
    return store.documents(_states(spark, root))


def validate_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw validation of each distinct delivery, with reasons in a fixed order.

    Invalid deliveries go to ``quarantine`` under ``out`` (a fresh work folder by default).
    """
    deliveries, providers = _inputs(spark, root)
    checked = store.with_raw_errors(deliveries, providers)
    write_table(checked.where("not valid").drop("valid"), f"{out or work_dir(spark, 'raw-checks')}/quarantine", spark)
    return checked.select("seq", "valid", "errors")


def stamp_raw(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """The raw envelope of each delivery: valid UTF-8 text and the six lineage times.

    ``clock`` (a timestamp or its ISO text) stamps the three normalize times;
    by default it is the moment the query runs.
    """
    deliveries = read_table(spark, root, "deliveries")
    d = store.distinct_deliveries(deliveries, keep_timestamps=True)
    now = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    stamps = F.create_map(
        F.lit("normalizeTaskCreated"), now, F.lit("normalizeStarted"), now, F.lit("normalizeFinished"), now
    )
    merged = F.map_concat(F.coalesce(F.col("timestamps"), F.create_map().cast("map<string,timestamp>")), stamps)
    valid = F.col("source").isNotNull() & F.col("doc_id").isNotNull() & F.col("filetype").isNotNull() & F.col("doc").isNotNull()
    return d.select(
        "seq", "source", "doc_id", F.make_valid_utf8(F.col("doc")).alias("doc"), merged.alias("stamps"), valid.alias("valid")
    )


def ingest_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the delivery log to the store and return its current rows.

    Rejected rows go to ``rejects``, current rows to ``documents`` and
    superseded states to ``versions`` under ``out`` (a fresh folder in the
    session's checkpoint directory by default).  The result is read back from
    the written ``documents`` table, so later steps start from stored data.
    """
    deliveries, providers = _inputs(spark, root)
    out = out or work_dir(spark, "store")
    states = store.with_states(store.applied_deliveries(deliveries, providers))
    # Persisting the marked deliveries cuts the lineage: the documents and the
    # versions are both derived from the written table.
    states = write_table(states.drop("_rn", "prev_value", "has_prev"), f"{out}/_states", spark)
    write_table(store.rejected_deliveries(deliveries, providers), f"{out}/rejects", spark)
    write_table(store.superseded_versions(states), f"{out}/versions", spark)
    docs = write_table(store.documents(states), f"{out}/documents", spark)
    return docs.select(*KEY, "doc", "n_versions", "first_seq", "last_seq")


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """Last arrival wins per key for the raw doc and for the provider date."""
    return store.current_state(read_table(spark, root, "deliveries"))


def detect_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery labelled new, changed or unchanged against its key's previous doc."""
    return store.detect_changes(read_table(spark, root, "deliveries")).drop("doc")


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each stored document went through, oldest first."""
    return store.state_rows(_states(spark, root)).select(*KEY, "version_no", "doc", "from_seq", "is_current")


def upsert_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw halves applied in order; each change of the stored doc archives one state.

    Writes the archived states (``versions``) under ``out`` (a fresh work folder by default).
    """
    out = out or work_dir(spark, "raw-upserts")
    states = write_table(_states(spark, root).drop("_rn", "prev_value", "has_prev"), f"{out}/_states", spark)
    write_table(store.superseded_versions(states), f"{out}/versions", spark)
    docs = store.documents(states)
    return docs.select(*KEY, "doc", (F.col("n_versions") - 1).cast("int").alias("n_archived"))


def upsert_normalized(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both halves replaced by each normalized delivery; skipped or rejected ones only touch the raw half.

    Writes the earlier states of both halves (``versions``) and the current ones (``documents``)
    under ``out`` (a fresh work folder by default).
    """
    deliveries, providers = _inputs(spark, root)
    out = out or work_dir(spark, "normalized-upserts")
    normalized = store.normalize_raw(store.applied_deliveries(deliveries, providers), providers)
    normalized = normalized.select(
        "seq", *KEY, "doc", "filetype", "provider_updated_at", "outcome", "norm_title", "norm_hash", "norm_uri", "norm_date"
    )
    normalized = write_table(normalized, f"{out}/_normalized", spark)
    write_table(store.superseded_halves(normalized), f"{out}/versions", spark)
    docs = write_table(store.latest_halves(normalized), f"{out}/documents", spark)
    return docs.select(*KEY, "doc", "has_normalized", "title")


def list_documents(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Stored documents that have a normalized form, optionally of one source."""
    deliveries, providers = _inputs(spark, root)
    applied = store.applied_deliveries(deliveries, providers)
    if source is not None:
        applied = applied.filter(F.col("source") == source)
    docs = store.normalized_documents(applied, providers).filter("has_normalized")
    return docs.select(*KEY, "title", "provider_updated_at")


def store_documents(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the store's current rows in the order of their keys and return the table's folder.

    Each file holds a range of keys, so reads with a filter on ``source`` and ``doc_id`` skip the
    other files and most parts of the right ones.
    """
    out = out or work_dir(spark, "document-table")
    docs = stored_documents(spark, root).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    write_table(docs, out, spark)
    return out


def _stored(spark: SparkSession, root: str, stored: str | None) -> DataFrame:
    """A table written by :func:`store_documents`; without one, it is written from the delivery log first."""
    return spark.read.parquet(stored or store_documents(spark, root))


def lookup_documents(
    spark: SparkSession, root: str, requests: DataFrame | None = None, stored: str | None = None
) -> DataFrame:
    """Stored documents for a table of requested (source, doc_id) keys, raw-only ones included.

    By default the requests are every key that was ever delivered, so keys
    whose deliveries were all rejected are asked for and give no row.
    ``stored`` names a table written by :func:`store_documents`; only its files
    within the range of the requested keys are read.
    """
    if requests is None:
        requests = read_table(spark, root, "deliveries")
    wanted = requests.select(*KEY).dropDuplicates()
    docs = _stored(spark, root, stored)
    for name, low, high in ((k, *wanted.agg(F.min(k), F.max(k)).first()) for k in KEY):
        docs = docs.where(F.col(name).between(low, high))
    return docs.join(wanted, KEY, "left_semi").select(*KEY, "doc")


def page_documents(spark: SparkSession, root: str, page: int = 1, size: int = 10, stored: str | None = None) -> DataFrame:
    """One page of stored documents in (source, doc_id) order; ranks are positions in the full order.

    The row counts of the files say where the page starts, so however deep it lies, only the files
    from there on are read.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    docs = _stored(spark, root, stored)
    start = (page - 1) * size
    files = docs.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY)).alias("low"))
    # One row per file.
    earlier = F.sum("n").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("low", "n", F.coalesce(earlier, F.lit(0)).alias("before"))
    first = files.where((F.col("before") <= start) & (F.col("before") + F.col("n") > start)).first()
    if first is None:
        return docs.select(*KEY, F.lit(0).cast("long").alias("rank")).limit(0)
    low = first["low"]
    rest = docs.where(F.col("source") >= low["source"]).where((F.col("source") > low["source"]) | (F.col("doc_id") >= low["doc_id"]))
    top = rest.select(*KEY).orderBy(*KEY).offset(start - first["before"]).limit(size)
    # The page holds at most ``size`` rows, so numbering it in one task is bounded.
    return top.select(*KEY, (F.row_number().over(Window.orderBy(*KEY)) + F.lit(start)).cast("long").alias("rank"))


def largest_source(docs: DataFrame) -> str | None:
    """The source holding the most stored keys (ties: the smaller name)."""
    row = docs.groupBy("source").count().orderBy(F.desc("count"), "source").first()
    return row["source"] if row else None


def page_after_key(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    after_doc_id: str = "",
    n: int = 100,
    stored: str | None = None,
) -> DataFrame:
    """The next ``n`` stored keys of one source after ``after_doc_id``, by doc_id.

    Without a source, the scan runs over the source holding the most documents.
    """
    docs = _stored(spark, root, stored).select(*KEY)
    source = source or largest_source(docs)
    kept = docs.filter((F.col("source") == source) & (F.col("doc_id") > F.lit(after_doc_id)))
    return kept.orderBy("doc_id").limit(n)


def scan_documents(
    spark: SparkSession, root: str, sources: list[str] | None = None, stored: str | None = None
) -> DataFrame:
    """Stored documents of the given sources (all when empty), malformed raw rows skipped."""
    docs = _stored(spark, root, stored)
    if sources:
        docs = docs.filter(F.col("source").isin(sources))
    return docs.select(*KEY, "filetype", "doc")


def write_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive raw docs as JSON files partitioned by source; the highest seq per key wins."""
    deliveries = read_table(spark, root, "deliveries")
    d = deliveries.filter(F.col("doc_id").isNotNull() & F.col("doc").isNotNull())
    last = d.groupBy(*KEY).agg(F.max_by("doc", "seq").alias("doc"))
    out = out or work_dir(spark, "archive")
    return write_partitioned_json(last, out, "source", spark).select(*KEY, "doc")


def write_fanout(spark: SparkSession, root: str, sinks: list[dict] | None = None) -> DataFrame:
    """Write the same rows to each configured sink in order; the first failure stops the rest.

    ``sinks`` holds dicts with ``format`` and optional ``options`` and
    ``path``; by default the rows go to a Parquet sink and then a JSON sink.
    """
    from shelfmark.operators.sinks import fan_out

    rows = store.distinct_deliveries(read_table(spark, root, "deliveries")).select("seq", "source", "doc_id", "doc")
    base = work_dir(spark, "fanout")
    sinks = sinks or [{"format": "parquet"}, {"format": "json"}]
    return fan_out(spark, rows, sinks, base)


def provider_catalog(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """The provider dimension plus sources seen in deliveries but not registered.

    Added sources get their short name as long name, no URL and a generic
    icon as a data URI.  ``rebuild`` drops the dimension and refills it from
    the registry and the deliveries.
    """
    from shelfmark.operators.catalog import add_missing_providers

    deliveries, providers = _inputs(spark, root)
    return add_missing_providers(providers, deliveries, rebuild=rebuild).select("short_name", "long_name", "url")


def latest_provider_date(deliveries: DataFrame) -> str:
    """The date of the latest provider timestamp in the log, as ISO text."""
    return deliveries.agg(F.date_format(F.max("provider_updated_at"), "yyyy-MM-dd")).first()[0]


def filter_harvest_window(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Deliveries of registered sources whose provider date lies in the source's harvest window.

    ``as_of`` defaults to the day after the latest provider date in the log,
    i.e. the daily run that follows the last delivery.
    """
    deliveries, providers = _inputs(spark, root)
    if as_of is None:
        latest = latest_provider_date(deliveries)
        as_of = spark.range(1).select(F.date_format(F.date_add(F.lit(latest).cast("date"), 1), "yyyy-MM-dd")).first()[0]
    settings = bounded_broadcast(
        providers.select(F.col("short_name").alias("source"), "window_start_shift_days", "window_end_shift_days")
    )
    d = store.distinct_deliveries(deliveries).join(settings, "source")
    start, end = gates.harvest_window(F.lit(as_of), F.col("window_start_shift_days"), F.col("window_end_shift_days"))
    return d.filter(F.col("provider_updated_at").between(start, end)).select("seq", "source", "provider_updated_at")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect, input tables as views)
# ---------------------------------------------------------------------------

_APPLIED_SQL = """
WITH d AS (
  SELECT DISTINCT ON (seq) seq, source, doc_id, filetype, doc, provider_updated_at
  FROM deliveries ORDER BY seq
), a AS (
  SELECT * FROM d
  WHERE doc IS NOT NULL AND doc_id IS NOT NULL AND source IS NOT NULL AND filetype IS NOT NULL
    AND source IN (SELECT short_name FROM providers)
), w AS (
  SELECT *, CASE WHEN lag(doc) OVER k IS NULL OR lag(doc) OVER k <> doc THEN 1 ELSE 0 END AS is_start
  FROM a WINDOW k AS (PARTITION BY source, doc_id ORDER BY seq)
)
"""

CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM deliveries ORDER BY seq)
SELECT source, doc_id,
       arg_max(doc, seq) FILTER (WHERE doc IS NOT NULL) AS doc,
       arg_max(provider_updated_at, seq) AS provider_updated_at,
       count(*) AS n_deliveries
FROM d WHERE doc_id IS NOT NULL
GROUP BY source, doc_id
"""

DETECT_CHANGES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (seq) seq, source, doc_id, doc FROM deliveries
  WHERE doc_id IS NOT NULL AND doc IS NOT NULL ORDER BY seq
), w AS (
  SELECT *, lag(doc) OVER k AS prev, row_number() OVER k AS rn
  FROM d WINDOW k AS (PARTITION BY source, doc_id ORDER BY seq)
)
SELECT seq, source, doc_id,
       CASE WHEN rn = 1 THEN 'new' WHEN prev = doc THEN 'unchanged' ELSE 'changed' END AS label
FROM w
"""

INGEST_DELIVERIES_SQL = _APPLIED_SQL + """
SELECT source, doc_id, arg_max(doc, seq) AS doc, CAST(sum(is_start) AS INTEGER) AS n_versions,
       min(seq) AS first_seq, max(CASE WHEN is_start = 1 THEN seq END) AS last_seq
FROM w GROUP BY source, doc_id
"""

UPSERT_RAW_SQL = _APPLIED_SQL + """
SELECT source, doc_id, arg_max(doc, seq) AS doc, CAST(sum(is_start) - 1 AS INTEGER) AS n_archived
FROM w GROUP BY source, doc_id
"""

VERSION_HISTORY_SQL = _APPLIED_SQL + """
, s AS (
  SELECT source, doc_id, doc, seq,
         row_number() OVER (PARTITION BY source, doc_id ORDER BY seq) AS n,
         count(*) OVER (PARTITION BY source, doc_id) AS total
  FROM w WHERE is_start = 1
)
SELECT source, doc_id, CAST(n AS INTEGER) AS version_no, doc, seq AS from_seq, n = total AS is_current FROM s
"""

VALIDATE_RAW_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, source, doc_id, filetype, doc FROM deliveries ORDER BY seq),
e AS (
  SELECT seq, list_filter([
    CASE WHEN doc IS NULL THEN 'missing doc' END,
    CASE WHEN doc_id IS NULL THEN 'missing docID' END,
    CASE WHEN source IS NULL THEN 'missing source' END,
    CASE WHEN filetype IS NULL THEN 'missing filetype' END,
    CASE WHEN source IS NOT NULL AND source NOT IN (SELECT short_name FROM providers) THEN 'unknown source' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM d
)
SELECT seq, len(errors) = 0 AS valid, errors FROM e
"""

SCAN_DOCUMENTS_SQL = _APPLIED_SQL + """
SELECT source, doc_id, arg_max(filetype, seq) AS filetype, arg_max(doc, seq) AS doc
FROM w GROUP BY source, doc_id
"""

LOOKUP_DOCUMENTS_SQL = _APPLIED_SQL + """
SELECT source, doc_id, arg_max(doc, seq) AS doc FROM w
WHERE (source, doc_id) IN (SELECT (source, doc_id) FROM deliveries)
GROUP BY source, doc_id
"""

PAGE_DOCUMENTS_SQL = _APPLIED_SQL + """
, k AS (SELECT DISTINCT source, doc_id FROM w)
SELECT source, doc_id, row_number() OVER (ORDER BY source, doc_id) AS rank
FROM k ORDER BY source, doc_id LIMIT 10
"""

WRITE_ARCHIVE_SQL = """
SELECT source, doc_id, arg_max(doc, seq) AS doc
FROM deliveries WHERE doc_id IS NOT NULL AND doc IS NOT NULL
GROUP BY source, doc_id
"""

FILTER_HARVEST_WINDOW_SQL = """
WITH d AS (
  SELECT DISTINCT ON (seq) seq, source, timezone('UTC', provider_updated_at) AS ts FROM deliveries ORDER BY seq
), p AS (SELECT CAST(max(ts) AS DATE) + 1 AS as_of FROM d)
SELECT d.seq, d.source, d.ts AS provider_updated_at
FROM d JOIN providers r ON r.short_name = d.source CROSS JOIN p
WHERE d.ts BETWEEN CAST(p.as_of - (2 + r.window_start_shift_days) AS TIMESTAMP)
              AND CAST(p.as_of - r.window_end_shift_days AS TIMESTAMP)
"""

PROVIDER_CATALOG_SQL = """
SELECT short_name, long_name, url FROM providers
UNION ALL
SELECT DISTINCT source, source, CAST(NULL AS VARCHAR) FROM deliveries
WHERE source IS NOT NULL AND source NOT IN (SELECT short_name FROM providers)
"""
