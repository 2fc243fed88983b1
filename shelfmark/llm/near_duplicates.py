"""Find documents that share most of their word shingles.

One hash function turns each document's set of shingles into numbers, and the lowest ones are its
sketch.  Documents that hold the same low number stand in one list, which proposes pairs; the two
sketches estimate how much a pair shares, and the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.components import components
from shelfmark.tables import read_table, saved

#: Words in a shingle and the share of common shingles that links two documents, by default.
WIDTH = 5
SIMILARITY = 0.8
#: Numbers in a sketch.
SKETCH = 40
#: Documents in the longest list whose members are all compared with each other.
COMPARED = 20
#: Words whose hashes a task remembers.
CACHED_WORDS = 1_000_000


def shingle_hashes(text: str | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes, A to Z in lower case.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # splits at ASCII white space only
    if not words:
        return np.zeros(0, dtype=np.int64)
    if len(known) > CACHED_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def sketches(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``shingle_set`` (equal for equal sets, null for an empty one) and ``sketch``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_hashes(text, width, known)
                whole = xxhash.xxh3_128_hexdigest(found.tobytes()) if len(found) else None
                rows.append((doc_id, len(found), whole, found[:SKETCH]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "shingle_set", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        sketch, f"doc_id {kind}, n_shingles long, shingle_set string, sketch array<long>"
    )


def shared_numbers(sets: DataFrame) -> DataFrame:
    """The lists: ``number`` and ``id`` for numbers that several sketches hold.

    Similar documents share at least half of their sketches, so they also share one of each
    sketch's rarest numbers, a little over half of it.  Only those are listed, which keeps common
    passages from putting unlike documents into one list.
    """
    held = sets.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("number"))
    repeated = held.groupBy("number").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = held.join(repeated, "number").withColumns(
        {
            "rank": F.row_number().over(Window.partitionBy("id").orderBy("holders", "number")),
            "repeated": F.count(F.lit(1)).over(Window.partitionBy("id")),
        }
    )
    # Numbers that no other sketch holds are the rarest of all.
    return ranked.where("size - repeated + rank <= size div 2 + 1").select("number", "id")


def with_alone(sets: DataFrame, width: int) -> DataFrame:
    """Add ``alone``: how many of a document's shingles no other one of these documents holds.

    Those can't be common to any pair, so they bound how similar a document can be to another.
    """

    @F.pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for texts in batches:
            yield pd.Series([shingle_hashes(t, width, known) for t in texts], dtype=object)

    held = sets.select("id", F.explode(shingles("text")).alias("shingle"))
    single = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("id")).where("holders = 1")
    alone = single.groupBy("id").agg(F.count(F.lit(1)).alias("alone"))
    return sets.join(alone, "id", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))


def can_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two documents can reach ``similarity``, given their sizes and what each holds alone."""
    n, m = F.col(f"n_shingles{a}"), F.col(f"n_shingles{b}")
    common = F.least(n - F.col(f"alone{a}"), m - F.col(f"alone{b}"))
    return common >= (similarity - 1e-9) * (n + m - common)


def estimated(a: Column, b: Column) -> Column:
    """Share of common shingles, estimated from the lowest numbers of both sketches together."""
    lowest = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(lowest, F.array_intersect(a, b))) / F.size(lowest)


def confirmed(pairs: DataFrame, sets: DataFrame, width: int, similarity: float, best_only: bool) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full sets are similar; with ``best_only``, the likeliest for each ``a``."""
    known = sets.select("id", "n_shingles", "alone", "sketch")
    sides = [known.select([F.col(c).alias(f"{c}_{side}") for c in known.columns]) for side in "ab"]
    likely = similarity - 5 * math.sqrt(similarity * (1 - similarity) / SKETCH)
    pairs = (
        pairs.join(sides[0], F.col("a") == F.col("id_a"))
        .join(sides[1], F.col("b") == F.col("id_b"))
        .where(can_be_similar("_a", "_b", similarity))
        .select("a", "b", estimated(F.col("sketch_a"), F.col("sketch_b")).alias("estimate"))
        .where(F.col("estimate") >= likely)
    )
    if best_only:
        pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for ones, others in batches:
            verdicts = []
            for one, other in zip(ones, others):
                x, y = shingle_hashes(one, width, known), shingle_hashes(other, width, known)
                common = len(np.intersect1d(x, y, assume_unique=True))
                verdicts.append(common >= similarity * (len(x) + len(y) - common) - 1e-6)
            yield pd.Series(verdicts, dtype=bool)

    texts = sets.select("id", "text")
    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .where(similar("text_a", "text_b"))
        .select("a", "b")
    )


def with_differences(members: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Add ``difference``, the shingles that only one of ``id`` and ``center`` holds, and the size of the center's set."""

    @F.pandas_udf("array<long>")
    def difference(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for ones, others in batches:
            hashes = ([shingle_hashes(text, width, known) for text in texts] for texts in (ones, others))
            yield pd.Series([np.setxor1d(x, y, assume_unique=True) for x, y in zip(*hashes)], dtype=object)

    centers = sets.select(F.col("id").alias("center"), F.col("n_shingles").alias("n_center"), F.col("text").alias("text_center"))
    return (
        members.join(sets.select("id", "text"), "id")
        .join(centers, "center")
        .withColumn("difference", difference("text", "text_center"))
        .drop("text", "text_center")
    )


def pairs_around_centers(members: DataFrame, sets: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) that may be similar, among ``members`` (``id``, ``group``, ``n_shingles``) of one ``center``.

    Two sets differ where just one of them differs from the center.  So similar documents that are
    not both similar to the center must have much of their differences from it in common, which
    copies that were changed independently don't.  With each difference sorted from rare to
    frequent shingles, the first common one must come early enough to leave room for the others.
    Members that are similar to the center are paired with it alone.
    """
    allowed = (1 - similarity) / (1 + similarity) + 1e-9  # share of both sizes by which similar sets may differ
    found = with_differences(members, sets, width).withColumn("size", F.size("difference"))
    found = saved(found.withColumn("near", F.col("size") <= allowed * (F.col("n_shingles") + F.col("n_center"))), "differences")
    held = found.withColumn("shingle", F.explode("difference")).drop("difference", "n_center")
    holders = held.groupBy("center", "shingle").agg(F.count(F.lit(1)).alias("holders"))
    rarest_first = Window.partitionBy("center", "id").orderBy("holders", "shingle")
    held = held.join(holders, ["center", "shingle"]).withColumn("left", F.col("size") - F.row_number().over(rarest_first) + 1)
    held = saved(held.where("holders > 1").drop("holders"), "differences")

    # What a pair has in common exceeds this share of the difference of either one, if the other is not near.
    early = held.where(F.col("left") >= (1 - allowed) / 2 * F.col("size") - 1e-6)
    early = early.toDF(*[c if c in ("center", "shingle") else f"{c}_b" for c in early.columns])
    common = (F.col("size") + F.col("size_b") - allowed * (F.col("n_shingles") + F.col("n_shingles_b"))) / 2
    enough = (F.col("group") != F.col("group_b")) & (common <= F.least("left", "left_b") + 1e-6)
    same = [held[c] == early[c] for c in ("center", "shingle")]
    pairs = held.where("not near").join(early, same[0] & same[1] & enough)
    pairs = pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))
    return pairs.union(found.where("near and id != center").select("id", "center")).distinct()


def pairs_apart(lists: DataFrame, sets: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) that share a list, may be similar and are not known to be in one ``group``.

    The members of short lists are paired with each other, those of long ones around a central document.
    """
    central = F.struct(F.floor(50 * F.col("alone") / F.col("n_shingles")), F.xxhash64("id"))
    sizes = lists.groupBy("number").agg(
        F.count(F.lit(1)).alias("members"), F.min_by("id", central).alias("center"), (F.min("group") != F.max("group")).alias("mixed")
    )
    lists = saved(lists.join(sizes.where("mixed").drop("mixed"), "number"), "mixed-lists")
    short = lists.where(F.col("members") <= COMPARED).drop("members", "center")
    others = short.toDF(*[f"{c}_b" for c in short.columns])
    different = (F.col("number") == F.col("number_b")) & (F.col("id") < F.col("id_b")) & (F.col("group") != F.col("group_b"))
    first_in_common = F.col("number") == F.array_min(F.array_intersect("numbers", "numbers_b"))
    pairs = short.join(others, different & can_be_similar("", "_b", similarity) & first_in_common)
    pairs = pairs.select(F.col("id").alias("a"), F.col("id_b").alias("b"))
    long = lists.where(F.col("members") > COMPARED).select("id", "group", "n_shingles", "center").distinct()
    return pairs.union(pairs_around_centers(long, sets, width, similarity)).distinct()


def near_duplicates(documents: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose sets of shingles are linked.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to, itself included) and ``kept``, true for that document.
    Two documents are linked if their common shingles are at least ``similarity`` of all theirs.
    Documents without words or without an id are linked with nothing and kept.

    Documents with equal sets count as one.  In each list of documents that share a number, all
    are compared with one that holds little alone, so that copies meet the text that they were
    made from; this is repeated with other ones while it joins many groups.  Pairs that are still
    in different groups and can be similar are then compared one by one, so no link is lost; in
    long lists, what sets documents apart from a central one tells which pairs these are.
    """
    documents = documents.select("doc_id", "text")
    found = saved(sketches(documents, width), "sketches")
    classes = found.where("shingle_set is not null and doc_id is not null")
    classes = classes.groupBy("shingle_set").agg(F.min("doc_id").alias("id"))
    members = saved(
        found.select("doc_id", "shingle_set").join(classes, "shingle_set").select("doc_id", "id"), "equal-sets"
    )
    firsts = found.join(members.where("doc_id = id").select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi")
    firsts = firsts.withColumnRenamed("doc_id", "id")
    lists = saved(shared_numbers(firsts), "shared-numbers")
    listed = lists.select("id").distinct()
    texts = documents.withColumnRenamed("doc_id", "id").join(listed, "id", "left_semi")
    sets = saved(firsts.join(texts, "id").dropDuplicates(["id"]), "listed-documents")
    sets = saved(with_alone(sets, width), "listed-documents")
    numbers = lists.groupBy("id").agg(F.collect_list("number").alias("numbers"))  # part of a sketch each
    lists = sets.select("id", "n_shingles", "alone").join(numbers, "id")
    lists = saved(lists.withColumn("number", F.explode("numbers")), "shared-numbers")

    links = saved(lists.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), "links")
    groups = links.toDF("id", "group")
    turn, first, joined = 0, 0, 1
    while joined > first / 10:
        placed = lists.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
        central = F.struct(F.floor(50 * F.col("alone") / F.col("n_shingles")), F.xxhash64("id", F.lit(turn)))
        one = F.min_by(F.struct("id", "group"), central).alias("one")
        pairs = placed.join(placed.groupBy("number").agg(one), "number").where("group != one.group")
        pairs = pairs.select(F.col("id").alias("a"), F.col("one.id").alias("b")).distinct()
        new = saved(confirmed(pairs, sets, width, similarity, best_only=True), "links")
        joined = new.count()
        first = first or joined
        if joined:
            links = links.union(new)
            groups = saved(components(links).toDF("id", "group"), "groups")
        turn += 1
    placed = lists.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    apart = saved(pairs_apart(placed, sets, width, similarity), "pairs")
    last = saved(confirmed(apart, sets, width, similarity, best_only=False), "links")
    if not last.isEmpty():
        groups = components(links.union(last)).toDF("id", "group")

    grouped = members.join(groups, "id", "left").select("doc_id", F.coalesce("group", "id").alias("component_id")).distinct()
    return (
        found.select("doc_id", "n_shingles")
        .join(grouped, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ``documents`` that share at least 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, similarity=0.85)
