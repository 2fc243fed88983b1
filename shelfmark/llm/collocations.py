"""Find phrases whose words stand together far more often than apart, for each language.

Phrases are mined shard by shard: a phrase that reaches the wanted count anywhere in all must reach
its share of that count in at least one shard.  So only the phrases that are frequent in some shard
can be frequent in the whole corpus, where the counts of all shards decide.  Longer phrases are only
looked at where the shorter ones in them are already known to be frequent.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.tables import read_table, saved

#: Occurrences that a phrase needs, and words in the longest phrase.
SUPPORT = 30
LONGEST = 4
#: Parts of the corpus that are mined on their own.  Their number is fixed, so that the support within each
#: stays well above one occurrence however large the corpus grows; many tasks share a shard.
SHARDS = 5
#: A phrase is left out if a longer one around it has so many hundredths of its occurrences.
COVERED = 80
#: Phrases returned for each language, and parts of a language that are ranked on their own first.
BEST = 2000
RANKED_APART = 64

#: Size of the table that tells candidates apart, as a power of two of bits (32 MB).  With more
#: candidates than it can hold, more phrases pass and are counted; the result stays the same.
TABLE_BITS = 28
BLOCK_BITS = 22
#: Characters of text read together, hashes whose counts are put together, and phrases written out before a
#: task hands its counts on.
TEXT_AT_ONCE = 2_000_000
PHRASES_AT_ONCE = 8_000_000
NAMES_AT_ONCE = 400_000

#: Stands for the end of a piece; no UTF-8 text holds this byte.
BREAK = b"\xff"
ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + ENDS + b"\t", bytes(range(97, 123)) + BREAK * len(ENDS) + b" ")
#: Numbers that stand for bytes in hashes, and the factor that tells their places apart.
LETTERS = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of several documents in lower case, and hashes of the phrases that start at each of them."""

    def __init__(self, langs: list[str], texts: list[str | None]) -> None:
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        self.langs, self.data = langs, BREAK.join(encoded).translate(PLAIN) + BREAK
        letters = np.frombuffer(self.data, dtype=np.uint8)
        breaks = letters == BREAK[0]
        inside = ~breaks & (letters != ord(" "))
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(breaks), self.starts)
        self.document = np.searchsorted(np.cumsum([len(text) + 1 for text in encoded]), self.starts, side="right")
        self.hashes = self._word_hashes(letters[inside])
        self.seeds = np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64)[self.document]

    def _word_hashes(self, letters: np.ndarray) -> np.ndarray:
        lengths = self.ends - self.starts
        if not len(lengths):
            return np.zeros(0, dtype=np.uint64)
        first = np.cumsum(lengths) - lengths
        factors = np.cumprod(np.full(lengths.max(), FACTOR), dtype=np.uint64)
        return np.add.reduceat(LETTERS[letters] * factors[np.arange(len(letters)) - np.repeat(first, lengths)], first)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase of ``size`` words from each place on, and whether it lies in one piece."""
        found, count = self.seeds, max(0, len(self.starts) - size + 1)
        for k in range(size):
            found = (found[:count] ^ self.hashes[k : k + count]) * FACTOR
            found ^= found >> np.uint64(32)
        return found, self.pieces[:count] == self.pieces[size - 1 :]

    def phrase(self, place: int, size: int) -> str:
        """The phrase of ``size`` words from a place on, joined by single spaces."""
        words = self.data[self.starts[place] : self.ends[place + size - 1]].split(b" ")
        return b" ".join(filter(None, words)).decode("utf-8")


class PhraseNames:
    """Phrases written out, each once, and the number of words in each language."""

    def __init__(self) -> None:
        self.names: dict[int, tuple[str, str]] = {}
        self.totals: Counter[str] = Counter()

    def add(self, words: Words, size: int, phrases: np.ndarray, places: np.ndarray) -> None:
        """Write out the phrases of ``size`` words at ``places``."""
        hashes, first = np.unique(phrases[places].view(np.int64), return_index=True)
        for phrase, place in zip(hashes.tolist(), places[first].tolist()):
            if phrase not in self.names:
                self.names[phrase] = words.langs[words.document[place]], words.phrase(place, size)

    def add_totals(self, words: Words) -> None:
        """Count all words for their languages."""
        for lang, count in zip(words.langs, np.bincount(words.document, minlength=len(words.langs)).tolist()):
            self.totals[lang] += count

    def rows(self) -> pd.DataFrame:
        """``hash``, ``lang``, ``phrase`` and ``words``; only the empty phrase has the number of all words."""
        rows = [(phrase, *name, 0) for phrase, name in self.names.items()]
        rows += [(0, lang, "", count) for lang, count in self.totals.items()]
        return pd.DataFrame(rows, columns=["hash", "lang", "phrase", "words"])


def in_table(table: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Whether the bit of each phrase is set."""
    bit = phrases >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def candidate_table(candidates: DataFrame) -> np.ndarray:
    """A table of fixed size with the bits of all phrases in ``candidates`` set."""
    bits = F.shiftrightunsigned("phrase", 64 - TABLE_BITS)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros(2**BLOCK_BITS, dtype=bool)
        block[rows["bit"].to_numpy() % 2**BLOCK_BITS] = True
        packed = np.packbits(block, bitorder="little").tobytes()
        return pd.DataFrame({"block": rows["bit"].iloc[:1] // 2**BLOCK_BITS, "bits": [packed]})

    blocks = candidates.select(bits.alias("bit")).groupBy(F.shiftright("bit", BLOCK_BITS))
    table = np.zeros((2 ** (TABLE_BITS - BLOCK_BITS), 2**BLOCK_BITS // 8), dtype=np.uint8)
    for row in blocks.applyInPandas(pack, "block long, bits binary").collect():
        table[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.reshape(-1)


def shared_table(documents: DataFrame, table: np.ndarray) -> Broadcast:
    """The table for all tasks; compressed, it takes no more room than its candidates need."""
    return documents.sparkSession.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))


def received(shared: Broadcast) -> np.ndarray:
    """The table as a task reads it."""
    return np.frombuffer(zlib.decompress(shared.value), dtype=np.uint8)


def over_texts(documents: DataFrame, look: Callable[[Iterator[Words]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Apply ``look`` to the words of all documents, some at a time; texts without ``lang`` are ``und``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def some() -> Iterator[Words]:
            for batch in batches:
                sizes = np.cumsum([len(text or "") for text in batch["text"]])
                for _, rows in batch.groupby(sizes // TEXT_AT_ONCE):
                    yield Words(["und" if lang is None else lang for lang in rows["lang"]], list(rows["text"]))

        yield from look(some())

    return documents.select("lang", "text").mapInPandas(read, schema)


def frequent_phrases(documents: DataFrame, size: int, support: int, known: Broadcast) -> DataFrame:
    """``phrase`` (a hash), ``count`` and ``task`` of the phrases of ``size`` words with ``support`` occurrences.

    ``known`` is the shared table of the frequent phrases that are shorter.  ``task`` is one of the
    tasks that have seen the phrase, drawn by lot.
    """

    def counted(phrases: list[np.ndarray]) -> pd.DataFrame:
        found, counts = np.unique(np.concatenate(phrases), return_counts=True)
        return pd.DataFrame({"phrase": found.view(np.int64), "task": TaskContext.get().partitionId(), "count": counts})

    def mine(groups: Iterator[Words]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        table = received(known)
        for words in groups:
            phrases, whole = words.phrases(size)
            if size > 1 and len(phrases):
                shorter = in_table(table, words.phrases(size - 1)[0])
                whole &= shorter[:-1] & shorter[1:]
            waiting.append(phrases[whole])
            if sum(map(len, waiting)) > PHRASES_AT_ONCE:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    # Each task has put its own counts together already, so they are dealt out as they are.
    counts = over_texts(documents, mine, "phrase long, task int, count int").repartition("phrase")
    lot = F.shiftleft(F.hash("phrase", "task").cast("long"), 32) + F.col("task")
    shards = counts.groupBy("phrase", (F.col("task") % SHARDS).alias("shard")).agg(F.sum("count").alias("count"), F.min(lot).alias("lot"))
    # Shards below their share of the support in every case cannot reach it together, whatever their sizes.
    totals = shards.groupBy("phrase").agg(F.sum("count").alias("count"), F.max("count").alias("most"), F.min("lot").alias("lot"))
    totals = totals.where((F.col("most") >= -(-support // SHARDS)) & (F.col("count") >= support))
    return totals.select("phrase", "count", F.col("lot").bitwiseAND(2**32 - 1).alias("task"))


def marks_of_task(task: int | Column) -> int | Column:
    """What moves the bits of the phrases that a task has to write out to places of their own in a table."""
    return (task + 1) * 0x9E3779B % 2**TABLE_BITS


def phrase_names(documents: DataFrame, table: np.ndarray, longest: int, owned: np.ndarray | None = None) -> DataFrame:
    """Write out the phrases in ``table``: ``hash``, ``lang``, ``phrase`` and ``words`` (see ``PhraseNames.rows``).

    With ``owned``, a table of phrases moved by the marks of a task, each task leaves out the phrases of others.
    """
    shared = shared_table(documents, table)
    shared_owned = None if owned is None else shared_table(documents, owned)

    def name(groups: Iterator[Words]) -> Iterator[pd.DataFrame]:
        table, seen = received(shared), PhraseNames()
        owned = None if shared_owned is None else received(shared_owned)
        mark = np.uint64(marks_of_task(TaskContext.get().partitionId()) << (64 - TABLE_BITS))
        for words in groups:
            seen.add_totals(words)
            for size in range(1, longest + 1):
                phrases, whole = words.phrases(size)
                at = np.flatnonzero(whole)
                at = at[in_table(table, phrases[at])]
                seen.add(words, size, phrases, at if owned is None else at[in_table(owned, phrases[at] ^ mark)])
            if len(seen.names) > NAMES_AT_ONCE:
                yield seen.rows()
                seen = PhraseNames()
        yield seen.rows()

    names = saved(over_texts(documents, name, "hash long, lang string, phrase string, words long"), "phrase-names")
    for table_in_use in filter(None, (shared, shared_owned)):
        table_in_use.destroy()
    return names


def phrase_counts(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` over all documents, for every phrase with ``support`` occurrences.

    The row of the empty phrase counts all words of its language.  Phrases are counted by their
    hashes; then one task of those that have seen a phrase writes it out.
    """
    table, frequent = np.zeros(2**TABLE_BITS // 8, dtype=np.uint8), None
    for size in range(1, longest + 1):
        known = shared_table(documents, table)
        found = saved(frequent_phrases(documents, size, support, known), "frequent-phrases")
        known.destroy()
        table |= candidate_table(found)
        frequent = found if frequent is None else frequent.union(found)
    marks = F.shiftleft(marks_of_task(F.col("task")), 64 - TABLE_BITS)
    owned = candidate_table(frequent.select(F.col("phrase").bitwiseXOR(marks).alias("phrase")))
    names = phrase_names(documents, table, longest, owned)
    totals = names.where("phrase = ''").groupBy("lang", "phrase").agg(F.sum("words").alias("count"))
    names = names.where("phrase != ''")
    # If the documents were dealt out anew between the passes, a task may not have met its phrases again.
    missing = saved(frequent.select(F.col("phrase").alias("hash")).join(names, "hash", "left_anti"), "unnamed-phrases")
    if not missing.isEmpty():
        others = phrase_names(documents, candidate_table(missing.withColumnRenamed("hash", "phrase")), longest)
        names = names.union(others.where("phrase != ''"))
    names = names.groupBy("hash").agg(F.min(F.struct("lang", "phrase")).alias("name"))
    counts = frequent.select(F.col("phrase").alias("hash"), "count").join(names, "hash")
    return counts.select("name.lang", "name.phrase", "count").union(totals)


def exact(count: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(count).cast("decimal(19,0)")


def collocations(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The phrases of two to ``longest`` words that hold together best, for each language.

    Takes ``text`` and ``lang`` and returns ``lang``, ``rank``, ``phrase``, its occurrences ``a``,
    those of its two parts ``l`` and ``r`` where it is cut most easily, ``n`` (all words of the
    language) and ``score``, 2,000,000 * a / (l + r) rounded down.  Phrases don't reach across
    punctuation or line ends.  A phrase is left out if a longer frequent one mostly holds it.
    Null and empty texts have no phrases, a null ``lang`` counts as ``und``, repeated rows count
    each time, and other columns are ignored.
    """
    counts = saved(phrase_counts(documents, support, longest), "phrase-counts")
    words = F.split("phrase", " ")
    candidates = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("count").alias("a"), words.alias("words"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
        F.expr("array_join(slice(words, cut + 1, size(words)), ' ')").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    cuts = cuts.withColumn("both", exact("l") + exact("r")).withColumn("times", exact("a") * F.lit(2_000_000))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("times div both").alias("score"), "cut", "l", "r")).alias("cut"))

    inner = """flatten(transform(sequence(2, size(words) - 1), n ->
        transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"""
    around = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr(inner)).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * COVERED)
    )

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    found = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("phrase"), F.lit(RANKED_APART)).alias("part"))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
