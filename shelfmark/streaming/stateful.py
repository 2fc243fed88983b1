"""Per-key streaming state with ``applyInPandasWithState``.

Spark's state store keeps a small state of each key (a document digest and
counters, never the documents themselves) across micro-batches and restarts;
the checkpoint makes the whole query exactly-once.  Keys are spread over a fixed
number of buckets, and one call handles all rows that a micro-batch has for a
bucket, each key's in arrival order: a call per key costs far more than the
work on its few rows.  Copies of
a delivery (same ``seq``) and rows already applied before a restart are
recognised by ``seq`` against the key's state, so no row counts twice.  Rows
that arrive after later ones of their key can't be applied in order; they are
emitted as late, for a quarantine.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmark.operators import serving
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.operators.sinks import write_table

# Ship this module's functions with the query so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["source", "doc_id"]

#: Buckets of keys that share one state.  A checkpoint only fits the number that it was made with.
BUCKETS = 256


def _in_buckets(rows: DataFrame) -> GroupedData:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS))).groupBy("bucket")


def _state_type(**columns: T.DataType) -> T.StructType:
    """The state of a bucket: one array per column, with one entry per key."""
    keys = {name: T.StringType() for name in KEY}
    return T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in (keys | columns).items()])


def _known(state: GroupState) -> dict[tuple, tuple]:
    """The state of each key of a bucket."""
    return {(source, doc_id): values for source, doc_id, *values in zip(*state.get)} if state.exists else {}


def _keep(state: GroupState, known: dict[tuple, tuple]) -> None:
    state.update(tuple(map(list, zip(*((*key, *values) for key, values in known.items())))))


def _in_order(pdfs: Iterator[pd.DataFrame], order: str, *columns: str) -> Iterator[tuple]:
    """A bucket's rows in the order of their arrival: key, ``order`` and the other columns."""
    rows = [row for p in pdfs for row in zip(zip(*(p[c] for c in KEY)), p[order].tolist(), *(p[c] for c in columns))]
    yield from sorted(rows, key=itemgetter(1))


# ---------------------------------------------------------------------------
# Change feed
# ---------------------------------------------------------------------------

CHANGE_OUTPUT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)
CHANGE_STATE = _state_type(digest=T.StringType(), latest_seq=T.LongType())


def _changes(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known, late, out = _known(state), {}, []
    for key, seq, doc, digest in _in_order(pdfs, "seq", "doc", "digest"):
        before, latest = known.get(key, (None, None))
        if latest is not None and seq <= latest:
            if seq < latest:
                late[key, seq] = (seq, *key, "late", doc)
            continue
        if digest != before:
            out.append((seq, *key, "new" if before is None else "changed", doc))
        known[key] = digest, seq
    _keep(state, known)
    yield pd.DataFrame([*late.values(), *out], columns=CHANGE_OUTPUT.names)


def change_feed(deliveries: DataFrame) -> DataFrame:
    """Streaming change rows: a delivery whose doc differs from its key's previous doc, or that is late."""
    d = deliveries.filter(F.col("doc_id").isNotNull() & F.col("doc").isNotNull()).select(
        "seq", "source", "doc_id", "doc", F.sha2("doc", 256).alias("digest")
    )
    return _in_buckets(d).applyInPandasWithState(
        _changes, CHANGE_OUTPUT, CHANGE_STATE, "append", GroupStateTimeout.NoTimeout
    )


# ---------------------------------------------------------------------------
# Delivery ingest
# ---------------------------------------------------------------------------

INGEST_OUTPUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("version_no", T.IntegerType()),
        T.StructField("from_seq", T.LongType()),
        T.StructField("n_versions", T.IntegerType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("latest_seq", T.LongType()),
    ]
)
INGEST_STATE = _state_type(
    digest=T.StringType(),
    n_versions=T.IntegerType(),
    first_seq=T.LongType(),
    last_seq=T.LongType(),
    latest_seq=T.LongType(),
)


def _ingest(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known, late, out, current = _known(state), {}, [], {}
    for key, seq, doc, digest in _in_order(pdfs, "seq", "doc", "digest"):
        before, n, first, last, latest = known.get(key, (None, 0, seq, None, None))
        if latest is not None and seq <= latest:
            if seq < latest:
                late[key, seq] = ("late", *key, doc, None, seq, None, None, None, None)
            continue
        if digest != before:
            n, last = n + 1, seq
            out.append(("state", *key, doc, n, seq, None, None, None, None))
        known[key] = digest, n, first, last, seq
        current[key] = doc
    out += [("document", *key, doc, None, None, *known[key][1:]) for key, doc in current.items()]
    _keep(state, known)
    # Plain objects, as numbers beside nulls would become floats.
    yield pd.DataFrame([*late.values(), *out], columns=INGEST_OUTPUT.names, dtype=object)


def delivery_ingest(deliveries: DataFrame, providers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(store changes, rejects) as streams.

    Store changes hold 'state' rows (each new state of a key, numbered), one
    'document' row per key and micro-batch with the key's current state, and
    'late' rows, which were not applied.
    """
    known = bounded_broadcast(providers.select(F.col("short_name").alias("source")).distinct().withColumn("_known", F.lit(True)))
    d = deliveries.join(known, "source", "left")
    valid = (
        F.col("doc").isNotNull()
        & F.col("doc_id").isNotNull()
        & F.col("filetype").isNotNull()
        & F.col("_known").isNotNull()
    )
    applied = d.filter(valid).select("seq", "source", "doc_id", "doc", F.sha2("doc", 256).alias("digest"))
    changes = _in_buckets(applied).applyInPandasWithState(
        _ingest, INGEST_OUTPUT, INGEST_STATE, "append", GroupStateTimeout.NoTimeout
    )
    rejects = d.filter(~valid).select("seq", "source", "doc_id", F.lit("invalid raw row").alias("reason"))
    return changes, rejects


def store_from_changes(changes: DataFrame) -> DataFrame:
    """The current store: each key's latest 'document' row."""
    docs = changes.filter(F.col("kind") == "document")
    return docs.groupBy(*KEY).agg(
        F.max_by(F.struct("doc", "n_versions", "first_seq", "last_seq"), "latest_seq").alias("d")
    ).select(*KEY, "d.*")


def versions_from_changes(changes: DataFrame, documents: DataFrame) -> DataFrame:
    """The version history: every state row except each key's current one, which the store in ``documents`` tells."""
    states = changes.filter(F.col("kind") == "state")
    current = documents.select(*KEY, F.col("n_versions").alias("_current"))
    return states.join(current, KEY).filter(F.col("version_no") < F.col("_current")).select(
        *KEY, "version_no", "doc", "from_seq"
    )


# ---------------------------------------------------------------------------
# Push-feed serving
# ---------------------------------------------------------------------------

SERVING_OUTPUT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("json_data", T.StringType()),
        T.StructField("first_indexed_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("feed_id", T.LongType()),
    ]
)
SERVING_STATE = _state_type(present=T.BooleanType(), first_indexed_at=T.TimestampType(), feed_id=T.LongType())


def _serve(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known, late, current = _known(state), {}, {}
    for key, feed_id, kind, data, at in _in_order(pdfs, "feed_id", "kind", "json_data", "updated_at"):
        present, first, latest = known.get(key, (False, None, None))
        if latest is not None and feed_id <= latest:
            if feed_id < latest:
                late[key, feed_id] = (*key, None, True, data, None, None, feed_id)
            continue
        if kind == "delete":
            known[key] = False, None, feed_id
            current.setdefault(key, (None, None))
        else:
            at = None if pd.isna(at) else at.to_pydatetime()
            known[key] = True, first if present else at, feed_id
            current[key] = data, at
    served = [(*key, known[key][0], False, data, known[key][1], at, known[key][2]) for key, (data, at) in current.items()]
    _keep(state, known)
    yield pd.DataFrame([*late.values(), *served], columns=SERVING_OUTPUT.names, dtype=object)


def push_feed_serving(push_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(serving changes, rejected feed rows) as streams.

    A serving change row per key and micro-batch tells whether the key is
    served after the batch and, if so, with which content.  Keys still
    served keep their first indexing date; a delete resets it.  Late feed rows
    are marked and change nothing.
    """
    events = serving.feed_events(push_feed, nonempty_title=True)
    live = events.filter(F.col("kind") != "rejected").select(
        *KEY,
        "feed_id",
        "kind",
        "json_data",
        "updated_at",
    )
    changes = _in_buckets(live).applyInPandasWithState(
        _serve, SERVING_OUTPUT, SERVING_STATE, "append", GroupStateTimeout.NoTimeout
    )
    rejects = events.filter(F.col("kind") == "rejected").select("feed_id", *KEY, F.col("reject_reason").alias("reason"))
    return changes, rejects


def serving_from_changes(changes: DataFrame) -> DataFrame:
    """The served records: those of keys whose latest change leaves them present, parsed as ``r``."""
    latest = changes.filter("not late").groupBy(*KEY).agg(F.max_by(F.struct("*"), "feed_id").alias("c")).select("c.*")
    return serving.with_record(latest.filter("present")).drop("v")


# ---------------------------------------------------------------------------
# Running
# ---------------------------------------------------------------------------


def run_to_files(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Process everything available now into Parquet files at ``out``, resuming from ``checkpoint``."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None = 1) -> DataFrame:
    """The files arriving under ``source_dir`` as a stream, a bounded number per micro-batch.

    Files of one micro-batch need no order among them.  With None, it takes all that have arrived.
    """
    reader = spark.readStream.schema(schema)
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)).parquet(source_dir)


def _new_snapshot(work: str) -> str:
    return f"{work}/snapshot-{uuid.uuid4().hex}"


def ingest_arrivals(
    spark: SparkSession, source_dir: str, schema: T.StructType, providers: DataFrame, work: str, max_files: int | None = 1
) -> None:
    """Apply the deliveries that have arrived, adding to the ``changes`` and ``rejects`` under ``work``."""
    changes, rejects = delivery_ingest(read_stream(spark, source_dir, schema, max_files), providers)
    run_to_files(changes, f"{work}/changes", f"{work}/_checkpoint/changes")
    run_to_files(rejects, f"{work}/rejects", f"{work}/_checkpoint/rejects")


def run_ingest(
    spark: SparkSession, source_dir: str, schema: T.StructType, providers: DataFrame, work: str, max_files: int | None = 1
) -> DataFrame:
    """Run (or resume) the delivery ingest; returns the current store.

    Each run writes ``documents``, ``versions`` and the ``late`` rows as a new snapshot under ``work``.
    """
    ingest_arrivals(spark, source_dir, schema, providers, work, max_files)
    changes, snapshot = spark.read.schema(INGEST_OUTPUT).parquet(f"{work}/changes"), _new_snapshot(work)
    documents = write_table(store_from_changes(changes), f"{snapshot}/documents", spark)
    write_table(versions_from_changes(changes, documents), f"{snapshot}/versions", spark)
    late = changes.filter("kind = 'late'").select(*KEY, F.col("from_seq").alias("seq"), "doc")
    write_table(late, f"{snapshot}/late", spark)
    return documents


def run_changes(
    spark: SparkSession, source_dir: str, schema: T.StructType, work: str, max_files: int | None = 1
) -> DataFrame:
    """Run (or resume) the change feed; returns every change emitted so far.

    Late deliveries stay in the files under ``changes``, marked as such, and are not returned.
    """
    run_to_files(change_feed(read_stream(spark, source_dir, schema, max_files)), f"{work}/changes", f"{work}/_checkpoint")
    return spark.read.schema(CHANGE_OUTPUT).parquet(f"{work}/changes").filter("change != 'late'")


def serve_arrivals(spark: SparkSession, source_dir: str, schema: T.StructType, work: str, max_files: int | None = 1) -> None:
    """Apply the feed rows that have arrived, adding to ``serving_changes`` and ``quarantine`` under ``work``."""
    changes, rejects = push_feed_serving(read_stream(spark, source_dir, schema, max_files))
    run_to_files(changes, f"{work}/serving_changes", f"{work}/_checkpoint/serving")
    run_to_files(rejects, f"{work}/quarantine", f"{work}/_checkpoint/quarantine")


def run_serving(
    spark: SparkSession, source_dir: str, schema: T.StructType, work: str, max_files: int | None = 1
) -> DataFrame:
    """Run (or resume) the push-feed stream; returns the serving table.

    Each run writes ``serving``, ``serving_legacy`` and the ``late`` rows as a new snapshot under ``work``.
    """
    serve_arrivals(spark, source_dir, schema, work, max_files)
    changes, snapshot = spark.read.schema(SERVING_OUTPUT).parquet(f"{work}/serving_changes"), _new_snapshot(work)
    write_table(changes.filter("late").select(*KEY, "feed_id", "json_data"), f"{snapshot}/late", spark)
    served = serving_from_changes(changes)
    write_table(serving.legacy_table(served, "updated_at"), f"{snapshot}/serving_legacy", spark)
    return write_table(serving.current_table(served), f"{snapshot}/serving", spark)
