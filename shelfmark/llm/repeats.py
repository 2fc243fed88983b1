"""Remove long strings that occur more than once anywhere in the documents.

Texts are parsed into overlapping phrases, cut where a rolling hash says so.  All strings of the
wanted length that share their lowest short-string hash, the trigger, at one place form a phrase,
so equal strings always lie in phrases with equal triggers.  The dictionary of distinct phrases
tells at once which whole phrases repeat.  Distinct phrases that share a trigger are compared by
the bytes around it, half a phrase at a time; only halves that agree there are looked into string
by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.tables import Steps, read_table

#: Bytes in a string that must not repeat, and in the short strings whose hashes cut phrases.
LENGTH = 200
TRIGGER = 40
#: Bytes of text that are hashed at once; a longer text is hashed alone or after a few short ones.
TOGETHER = 1 << 17
BASE = 0x9E3779B97F4A7C15
CHARACTERS = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


class Powers:
    """Powers of the hash's base and of its inverse, modulo 2^64, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            steps = np.array([[BASE], [pow(BASE, -1, 2**64)]], dtype=np.uint64).repeat(2 * n, axis=1)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)


@dataclass
class Hashes:
    """Hashes of all substrings of some bytes, each from two numbers."""

    sums: np.ndarray
    powers: Powers

    @classmethod
    def of(cls, data: bytes, powers: Powers) -> Hashes:
        powers.reach(len(data) + 1)
        terms = CHARACTERS[np.frombuffer(data, dtype=np.uint8)] * powers.up[: len(data)]
        return cls(np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)]), powers)

    def at(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings from ``starts`` to ``ends``, with all bits mixed."""
        h = (self.sums[ends] - self.sums[starts]) * self.powers.down[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))


def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, Hashes]]:
    """Some rows at a time, the bounds of their texts when laid end to end, and the hashes of those bytes."""
    powers = Powers()
    for batch in batches:
        first, bounds, texts = 0, [0], []
        for last, text in enumerate(batch["text"], 1):
            texts.append((text or "").encode("utf-8", "replace"))
            bounds.append(bounds[-1] + len(texts[-1]))
            if bounds[-1] >= TOGETHER or last == len(batch):
                yield batch.iloc[first:last], np.array(bounds), Hashes.of(b"".join(texts), powers)
                first, bounds, texts = last, [0], []


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def parse(hashes: Hashes, bounds: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each phrase, its number of strings, and the start of its trigger; none crosses the texts' bounds."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    if not counts.any():
        return (np.zeros(0, dtype=np.int64),) * 3
    places = np.arange(bounds[-1] - trigger + 1)
    lowest = hashes.at(slice(len(places)), slice(trigger, None))
    # The lowest hash in each string, leftmost first: ranges of doubled width, then two that overlap.
    width, wanted = 1, length - trigger + 1
    while width < wanted:
        step = min(width, wanted - width)
        places = np.where(lowest[step:] < lowest[:-step], places[step:], places[:-step])
        lowest = np.minimum(lowest[step:], lowest[:-step])
        width += step
    strings = ranges(bounds[:-1], counts)
    places = places[strings]
    first = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
    return strings[first], np.diff(np.append(first, len(strings))), places[first]


def short(hashes: np.ndarray) -> np.ndarray:
    """The upper halves of the hashes."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def remaining(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many separate spans they make."""
    depth = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    removed = np.cumsum(depth)[:-1] > 0
    spans = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + (len(removed) > 0 and removed[0]))
    return np.frombuffer(data, dtype=np.uint8)[~removed].tobytes(), spans


def repeated_spans(documents: DataFrame, length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes of UTF-8) of spans whose every ``length`` bytes repeat.

    Spans may overlap.  A string repeats if it also starts at any other place, in the same document
    or another.  Documents shorter than ``length`` bytes have no spans.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    # Early strings start at least so far before the trigger; late ones reach about as far behind it.
    half = (length - trigger) // 2

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds, hashes in hashed(batches):
            starts, strings, places = parse(hashes, bounds, length, trigger)
            row, ends = np.searchsorted(bounds, starts, "right") - 1, places + trigger
            columns = {
                "doc_id": rows["doc_id"].to_numpy()[row],
                "start": starts - bounds[row],
                "strings": strings,
                "early": np.clip(places - half + 1 - starts, 0, strings),
                "trigger": short(hashes.at(places, ends)),
                "before": short(hashes.at(np.maximum(places - half, bounds[row]), ends)),
                "behind": short(hashes.at(places, np.minimum(places + length - half, bounds[row + 1]))),
                "phrase": hashes.at(starts, starts + strings + length - 1).view(np.int64),
            }
            yield pd.DataFrame(columns)

    steps = Steps()
    parsed = steps.save(
        documents.select("doc_id", "text").mapInPandas(
            phrases,
            f"doc_id {kind}, start int, strings int, early int, trigger int, before int, behind int, phrase long",
        ),
        "phrases",
    )
    dictionary = parsed.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "start", "strings", "early", "before", "behind")).alias("first")
    )
    dictionary = steps.save(dictionary, "dictionary")
    whole = parsed.join(dictionary.where("places > 1").select("trigger", "phrase"), ["trigger", "phrase"], "left_semi")
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("strings") - 1 + length).alias("end"))
    whole = steps.save(whole, "whole")
    steps.drop("phrases")

    # Phrases with more than one place repeat as they are; they matter here only beside others.
    shared = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("phrases"), F.min("places").alias("fewest"))
    shared = shared.where("phrases > 1 and fewest = 1")
    unclear = dictionary.join(shared, "trigger", "left_semi").select("trigger", "first.*", "places")
    late = (F.col("start") + F.col("early"), F.col("strings") - F.col("early"), F.col("behind"))
    halves = F.stack(F.lit(2), F.col("start"), F.col("early"), F.col("before"), *late).alias("start", "strings", "around")
    halves = unclear.select("doc_id", "places", "trigger", halves).where("strings > 0")
    halves = steps.save(halves, "halves")
    steps.drop("dictionary")
    agreeing = halves.groupBy("trigger", "around").agg(F.count(F.lit(1)).alias("halves"), F.min("places").alias("fewest"))
    agreeing = agreeing.where("halves > 1 and fewest = 1")
    unclear = halves.join(agreeing, ["trigger", "around"], "left_semi")
    # A document's own phrases are no more than its bytes, so its list stays within bounds.
    unclear = unclear.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "places")).alias("phrases"))
    unclear = unclear.select("doc_id", "phrases.start", "phrases.strings", "phrases.places")

    def strings_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds, hashes in hashed(batches):
            starts, counts, places = (np.concatenate(list(rows[c])).astype(np.int64) for c in ("start", "strings", "places"))
            row = np.repeat(np.repeat(np.arange(len(rows)), rows["start"].map(len)), counts)
            starts = ranges(starts, counts)
            string = hashes.at(bounds[row] + starts, bounds[row] + starts + length).view(np.int64)
            ids, known = rows["doc_id"].to_numpy()[row], np.repeat(places > 1, counts)
            yield pd.DataFrame({"doc_id": ids, "start": starts, "known": known, "string": string})

    strings = steps.save(
        documents.select("doc_id", "text")
        .join(unclear, "doc_id")
        .mapInPandas(strings_of, f"doc_id {kind}, start int, known boolean, string long"),
        "strings",
    )
    steps.drop("halves")
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    single = strings.where("not known").join(twice, "string", "left_semi")
    single = steps.save(single.select("doc_id", "start", (F.col("start") + length).alias("end")), "single")
    steps.drop("strings")
    return whole.union(single)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the bytes of repeated strings.

    Takes ``doc_id`` (unique) and ``text`` and returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes joined; they may end within a
    character.  Every occurrence is removed, the first one too.  A null text counts as empty.
    """
    spans = repeated_spans(documents, length)
    spans = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(*(batch[c] for c in ("doc_id", "text", "starts", "ends"))):
                data, kept, n_spans = (text or "").encode("utf-8", "replace"), None, 0
                if starts is not None:
                    kept, n_spans = remaining(data, starts, ends)
                kept = data if kept is None else kept
                rows.append((doc_id, len(data), len(data) - len(kept), n_spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        documents.select("doc_id", "text")
        .join(spans, "doc_id", "left")
        .mapInPandas(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeat_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of the ``documents`` without strings of 200 bytes that occur twice, as a digest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
