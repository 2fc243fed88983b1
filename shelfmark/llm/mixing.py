"""Mix the documents of many sources so that each source supplies its share of the words.

Sources queue like flows on a shared line.  Each document finishes at a virtual time: the words
that its source has sent so far, divided by the source's target.  The mix takes documents in the
order of these times, from all sources at once, until the budget of words is spent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.running import bucket_count, running_total
from shelfmark.tables import read_table, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: How often the mix may take the same document.
REPEATS = 2
SEED = 17


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS
) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, the words that the mix wants of it.

    The budget is ``share`` of all words and is split by weight.  No target exceeds ``repeats``
    times its source; what this cuts off goes to the other sources by weight.  Seen as filling
    vessels of width ``weight`` with water, every source that is not full stands at one level.
    A source without a name (null) counts as the last one; a source without words gets 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_depth = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    before = by_depth.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_depth.rowsBetween(0, Window.unboundedFollowing)
    levels = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * repeats)
        .withColumn("left", share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
    )
    # A level computed as if too few or too many sources were full is lower than the true one.
    level = F.max("level").over(everywhere)
    return levels.select(
        "source", "source_size", F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target")
    )


def place(seed: int = SEED) -> Column:
    """A document's place in the shuffled order of its source, from its id, or from its text if it has none."""
    by_text = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed)))
    return F.shiftrightunsigned(F.coalesce(by_text, F.xxhash64("doc_id", F.lit(seed))), 1)


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    seed: int = SEED,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How many words the mix takes of each document.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, the columns named in ``keep``, ``size`` (words in the text; 0 for a null or empty one),
    ``source_size``, ``target``, ``copies`` (0 to ``repeats``) and ``taken`` (``size * copies``).
    Documents are shuffled by a hash of their id, or of their text if they have none, so a rerun
    takes the same ones.  A document
    without words has no copies.  An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(documents.select("doc_id", *keep, "source", size.alias("size"), place(seed).alias("place")), "mix-sizes")
    buckets = bucket_count(sizes.count())

    targets = source_targets(sizes, weights, share, repeats).withColumn(
        "flow", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    )
    queued = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    queued = queued.select("doc_id", *keep, "size", "place", "flow", "source_size", "target")
    # A document's place is uniform below 2^63, so equal parts of that range hold equally many.
    bucket = F.floor(F.col("place") / F.lit(2.0**63) * buckets)
    order = [F.col("place"), F.col("doc_id"), F.col("size")]
    queued = saved(running_total(queued, ["flow"], bucket, order, "size", "sent"), "mix-queue")

    finish = [(F.col("sent") + turn * F.col("source_size")) / F.col("target") for turn in range(repeats)]
    times = queued.where("size > 0 and target > 0").select(
        "doc_id", "size", F.explode(F.array(*finish)).alias("finish")
    )
    budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    early = F.floor(F.col("finish") / (1 + F.col("finish")) * buckets)
    line = running_total(times, [], early, [F.col("finish"), F.col("doc_id"), F.col("size")], "size", "spent")
    last = line.where(F.col("spent") <= budget).agg(F.max("finish")).first()[0] or 0.0

    in_time = [F.when(f <= F.lit(last), 1).otherwise(0) for f in finish]
    copies = F.when(F.expr("size > 0 and target > 0"), reduce(lambda a, b: a + b, in_time)).otherwise(0)
    return queued.select("doc_id", *keep, "size", "source_size", "target", copies.alias("copies")).withColumn(
        "taken", F.col("size") * F.col("copies")
    )


def mixed_documents(documents: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with all their columns.

    Each turn of a source ends at one place in its order.  So only these last places are looked up
    while the documents are read once more, and no text has to move.  Equal rows without an id share
    a place and are taken together.
    """
    at = F.struct("_place", "doc_id")
    rows = documents.select("doc_id", "text", "source", place().alias("_place"), F.col("source").alias("_from"))
    mix = mix_sources(rows, repeats=repeats, keep=("_place", "_from")).where("copies > 0")
    turns = [F.max(F.when(F.col("copies") > turn, at)).alias(f"_last{turn}") for turn in range(repeats)]
    lasts = saved(mix.groupBy("_from").agg(*turns), "mix-turns")
    placed = documents.withColumn("_place", place()).where(F.col("text").rlike(WORD))
    placed = placed.join(lasts, F.col("source").eqNullSafe(F.col("_from")))
    taken = [F.when(at <= F.col(f"_last{turn}"), 1).otherwise(0) for turn in range(repeats)]
    copies = F.array_repeat(F.lit(0), reduce(lambda a, b: a + b, taken))
    return placed.withColumn("_copy", F.explode(copies)).select(documents.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the training mix takes of each document in ``documents``."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
