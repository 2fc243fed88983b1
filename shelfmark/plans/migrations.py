"""Bulk migrations over the document store: renormalize, rename, copy and delete.

Each migration computes its change set as a DataFrame.  Writing is a separate,
explicit step: a dry run (the default where it matters) writes nothing, and an
applied run writes new snapshots under a fresh folder, never over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import store
from shelfmark.operators.sinks import write_table
from shelfmark.plans.store import largest_source
from shelfmark.tables import read_table, work_dir

KEY = store.KEY


def _store(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(applied deliveries, marked states, providers) of the store built from the delivery log."""
    deliveries, providers = read_table(spark, root, "deliveries"), read_table(spark, root, "providers")
    applied = store.applied_deliveries(deliveries, providers)
    return applied, store.with_states(applied), providers


def _write_serving(documents: DataFrame, out: str, spark: SparkSession) -> None:
    """Write both serving tables from the normalized halves of ``documents``."""
    rows = documents.filter("has_normalized")
    rows = rows.select(*KEY, "title", "canonical_uri", "norm_date", "provider_updated_at")
    rows = write_table(rows, f"{out}/serving", spark)
    write_table(rows, f"{out}/serving_legacy", spark)


def renormalize_store(
    spark: SparkSession, root: str, sources: list[str] | None = None, dry_run: bool = True, out: str | None = None
) -> DataFrame:
    """Re-run the current mappings over the stored raw docs of ``sources`` (all when empty).

    ``change`` compares the new normalized form with the stored one: 'new',
    'changed', 'unchanged', or 'kept' when the doc is now skipped or rejected
    (the old normalized form stays).  With ``dry_run`` false the whole document
    table, other sources included, and the superseded states are written under ``out``.
    """
    applied, _, providers = _store(spark, root)
    everything = store.normalized_documents(applied, providers)
    stored = everything.filter(F.col("source").isin(sources)) if sources else everything
    # The stored hash travels with its document, so the store is built once and not joined with itself.
    stored = stored.select(*KEY, "doc", "filetype", "provider_updated_at", F.col("norm_hash").alias("old_hash"))
    fresh = store.normalize_raw(stored, providers)
    ok = F.col("outcome") == "normalized"
    change = (
        F.when(~ok, F.lit("kept"))
        .when(F.col("old_hash").isNull(), F.lit("new"))
        .when(F.col("old_hash") == F.col("norm_hash"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    renewed = {"title": "norm_title", "norm_hash": "norm_hash", "canonical_uri": "norm_uri", "norm_date": "norm_date"}
    result = fresh.select(*KEY, "outcome", change.alias("change"), *[F.col(new).alias(f"new_{old}") for old, new in renewed.items()])
    if not dry_run:
        out = out or work_dir(spark, "renormalize")
        result = write_table(result, f"{out}/changes", spark)
        replaced = result.filter(F.col("change").isin("new", "changed")).drop("outcome")
        write_table(everything.join(replaced.filter("change = 'changed'").select(*KEY), KEY, "left_semi"), f"{out}/versions", spark)
        is_new = F.col("change").isNotNull()
        values = {old: F.when(is_new, F.col(f"new_{old}")).otherwise(F.col(old)) for old in renewed}
        values["has_normalized"] = F.col("has_normalized") | is_new
        documents = everything.join(replaced, KEY, "left").withColumns(values).select(everything.columns)
        write_table(documents, f"{out}/documents", spark)
    result = result.withColumnRenamed("new_title", "title")
    return result.select(*KEY, "outcome", "title", "change")


def rename_source(
    spark: SparkSession, root: str, from_source: str | None = None, to_source: str | None = None, out: str | None = None
) -> DataFrame:
    """Copy one source's stored docs to a new source name and retract the old keys from serving.

    The copies are normalized with the target's mapping (its provider settings,
    none for a new name).  The old keys stay in the canonical store.  Without
    names, the largest source is copied to '<name>_renamed'.

    Writes the copies (``documents``) and both serving tables, with the copies
    that normalize in place of the old keys, under ``out``.
    """
    applied, states, providers = _store(spark, root)
    docs = store.documents(states)
    from_source = from_source or largest_source(docs)
    to_source = to_source or f"{from_source}_renamed"
    if from_source == to_source:
        raise ValueError("source and target names must differ")
    copies = docs.filter(F.col("source") == from_source).select(
        F.lit(to_source).alias("source"), "doc_id", "doc", "filetype", "provider_updated_at", F.col("latest_seq").alias("seq")
    )
    normalized = store.normalize_raw(copies, providers)
    out = out or work_dir(spark, "rename")
    written = write_table(normalized, f"{out}/documents", spark)
    others = store.normalized_documents(applied.filter(F.col("source") != from_source), providers)
    # A copy replaces what the target served under the same key.
    others = others.join(written.select(*KEY), KEY, "left_anti")
    _write_serving(others.unionByName(store.latest_halves(written)), out, spark)
    return written.select(*KEY, "doc", F.lit(True).alias("retracted"))


def copy_store(
    spark: SparkSession, root: str, with_versions: bool = True, out: str | None = None
) -> DataFrame:
    """Copy the store to a new location: current rows only, or every state replayed in order.

    Rows with an empty doc are not copied and are reported under ``failed``.
    """
    _, states, _ = _store(spark, root)
    out = out or work_dir(spark, "copy")
    if with_versions:
        history = store.state_rows(states)
        good = history.filter(F.col("doc") != "")
        write_table(history.filter(F.col("doc") == "").select(*KEY, "version_no"), f"{out}/failed", spark)
        replayed = write_table(good.select(*KEY, "version_no", "doc", "from_seq"), f"{out}/versions", spark)
        target = replayed.groupBy(*KEY).agg(
            F.max_by("doc", "version_no").alias("doc"), F.count("*").cast("int").alias("n_versions")
        )
    else:
        docs = store.documents(states)
        write_table(docs.filter(F.col("doc") == "").select(*KEY), f"{out}/failed", spark)
        target = docs.filter(F.col("doc") != "").select(*KEY, "doc", F.lit(1).alias("n_versions"))
    return write_table(target, f"{out}/documents", spark)


def delete_source(
    spark: SparkSession, root: str, sources: list[str] | None = None, dry_run: bool = True, out: str | None = None
) -> DataFrame:
    """Stored keys of ``sources`` with their number of history states; removed unless a dry run.

    With ``dry_run`` false new snapshots of documents, versions and both
    serving tables without those sources are written under ``out``.  Without
    a list, the largest source is the one deleted.
    """
    applied, states, providers = _store(spark, root)
    docs = store.documents(states)
    sources = sources or [largest_source(docs)]
    doomed = docs.filter(F.col("source").isin(sources)).select(*KEY, "n_versions")
    if not dry_run:
        out = out or work_dir(spark, "delete")
        keep = ~F.col("source").isin(sources)
        write_table(docs.filter(keep), f"{out}/documents", spark)
        write_table(store.superseded_versions(states).filter(keep), f"{out}/versions", spark)
        _write_serving(store.normalized_documents(applied.filter(keep), providers), out, spark)
    return doomed
