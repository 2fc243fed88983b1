"""Fingerprints of documents that differ in few bits when the texts differ in few words.

Each pair of neighbouring words is hashed to 64 bits, and every set bit is a vote for the
document's bit, every clear one a vote against; a pair votes with the length of its second word.
Votes are summed in SQL: masked copies of the hash hold two counters each, 32 bits apart, so that
32 sums cover the 64 bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.tables import read_table, saved

BLANK = r"[\x20\x09-\x0D]+"
#: Documents in one stretch of ids when neighbours are looked up.
ROWS_PER_STRETCH = 2_000
#: Largest number of differing bits for a near match, and the blocks that tables are keyed by.
RADIUS = 3
BLOCKS = 5
BITS = 64
TWO_COUNTERS = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with the ``fingerprint`` (a long) of its text.

    Texts are never shuffled: each task sums the votes of the texts that it reads.  Equal texts
    have equal fingerprints.  Null and empty texts, and ties, give clear bits.  Rows with equal
    keys count as one document.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")
    pairs = F.arrays_zip(
        F.concat(F.array(F.lit("")), F.col("_words")).alias("before"), F.col("_words").alias("word")
    )
    pair = texts.select(*keys, words.alias("_words")).select(*keys, F.explode_outer(pairs).alias("_pair"))
    hashed = pair.where("_pair.word is not null or _pair is null or _pair.before = ''").select(
        *keys,
        F.xxhash64("_pair.before", "_pair.word").alias("_hash"),
        F.coalesce(F.length("_pair.word"), F.lit(0)).cast("long").alias("_weight"),
    )
    counters = [
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(TWO_COUNTERS)) * F.col("_weight")).alias(f"_{i}")
        for i in range(BITS // 2)
    ]
    votes = hashed.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *counters)

    def bit(i: int) -> Column:
        counter = F.col(f"_{i % 32}")
        votes_for = counter.bitwiseAND(F.lit(0xFFFFFFFF)) if i < 32 else F.shiftrightunsigned(counter, 32)
        return F.when(2 * votes_for > F.col("_all"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))

    return votes.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the next document's ``next_id`` and ``next_text``, by ascending id.

    The last document is followed by the first.  Ids are cut into stretches at their quantiles;
    each stretch also gets the first document of the one after it, so that every stretch can be
    sorted by itself.  Documents without an id are left out.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    stretches = max(1, documents.count() // ROWS_PER_STRETCH)
    shares = [i / stretches for i in range(1, stretches)]
    quantiles = documents.approxQuantile("doc_id", shares, 0.2 / stretches) if shares else []
    splits = [-float("inf"), *(sorted(set(quantiles)) or [0.0]), float("inf")]
    number = F.col("doc_id").cast("double").alias("_number")
    cut = Bucketizer(splits=splits, inputCol="_number", outputCol="_stretch")

    firsts = cut.transform(documents.select("doc_id", number)).groupBy("_stretch").agg(F.min("doc_id").alias("doc_id"))
    in_order = Window.orderBy("_stretch")
    last = F.max("_stretch").over(Window.partitionBy())
    firsts = firsts.select("doc_id", F.coalesce(F.lag("_stretch").over(in_order), last).alias("_also"))
    # One row per stretch, as many as the driver holds quantiles: small enough for every task.
    placed = cut.transform(documents.select("doc_id", "text", number)).join(F.broadcast(firsts), "doc_id", "left")
    own = F.struct(F.col("_stretch").alias("at"), F.lit(0).alias("lap"))
    wraps = F.when(F.col("_also") >= F.col("_stretch"), 2).otherwise(1)
    copies = F.when(F.col("_also").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("_also").alias("at"), wraps.alias("lap")))
    )
    by_id = Window.partitionBy("_copy.at").orderBy("_copy.lap", "doc_id", "text")
    return (
        placed.select("doc_id", "text", F.explode(copies).alias("_copy"))
        .withColumns({"next_id": F.lead("doc_id").over(by_id), "next_text": F.lead("text").over(by_id)})
        .where("_copy.lap = 0")
        .drop("_copy")
    )


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All rows of ``table`` within ``radius`` bits of each query's fingerprint.

    Both take distinct ``fingerprint`` values; returns pairs ``fingerprint``, ``near`` and their
    ``distance``, a fingerprint paired with itself included if the table has it.  The 64 bits are
    cut into ``blocks``.  Up to ``radius`` differing bits leave ``blocks - radius`` blocks equal, so
    a table for each choice of that many blocks finds every match; a pair is reported by the
    first table that has it.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    choices = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in choices]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block")) for i, m in enumerate(signed)]
        return rows.select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key")).select(name, "key.*")

    different = F.col("a").bitwiseXOR(F.col("b"))
    first = reduce(
        lambda later, i: F.when(different.bitwiseAND(F.lit(signed[i])) == 0, i).otherwise(later),
        reversed(range(len(signed))),
        F.lit(len(signed)),
    )
    pairs = keyed(queries, "a").alias("q").join(
        keyed(table, "b").alias("t"),
        (F.col("q.choice") == F.col("t.choice"))
        & (F.col("q.block") == F.col("t.block"))
        & (F.bit_count(different) <= radius)
        & (F.col("q.choice") == first),
    )
    return pairs.select(F.col("a").alias("fingerprint"), F.col("b").alias("near"), F.bit_count(different).alias("distance"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint ``documents`` and show how far an edit moves them.

    The edited text has its second half replaced by the start of the next document.
    ``near_edited`` compares a document with its edited text, ``near_next`` with the next document.
    Every hundredth document by id is also looked up among all: ``n_near`` counts the other
    documents whose fingerprints differ in at most ``RADIUS`` bits (null for those not looked up).
    """
    text, next_text = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(next_text, F.lit(1), half))
    versions = with_next(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "next_id",
        F.length(text).cast("long").alias("n_chars"),
        F.explode(F.array(F.struct(F.lit(False).alias("edited"), text.alias("text")), F.struct(F.lit(True).alias("edited"), edited.alias("text")))).alias("v"),
    )
    versions = versions.select("doc_id", "next_id", "n_chars", "v.*").withColumn(
        "sha256", F.when(F.col("edited"), F.sha2(F.col("text").cast("binary"), 256))
    )
    prints = saved(fingerprints(versions, ["doc_id", "next_id", "n_chars", "edited", "sha256"]), "fingerprints")

    own = prints.where("not edited").select("doc_id", "next_id", "n_chars", "fingerprint")
    changed = prints.where("edited").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("other"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))

    counts = own.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("documents"))
    queries = own.where("doc_id % 100 = 0").select("fingerprint").distinct()
    near = (
        near_fingerprints(queries, counts.select("fingerprint"))
        .join(counts.withColumnRenamed("fingerprint", "near"), "near")
        .groupBy("fingerprint")
        .agg((F.sum("documents") - 1).alias("n_near"))
    )
    return (
        own.join(changed, "doc_id")
        .join(following, "next_id")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
            F.lpad(F.lower(F.hex("other")), 16, "0").alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("other")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
            F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near"),
        )
    )
