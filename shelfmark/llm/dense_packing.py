"""Pack tokenized documents into as few sequences of one length as possible, cutting only long ones."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.pattern_packing import Pattern, choose_patterns
from shelfmark.llm.running import bucket_count, running_total
from shelfmark.tables import read_table, saved

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
#: Id that ends each document.
END_ID = 0
#: How the tokenizer splits texts before it joins bytes.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteEncoder:
    """Ids of texts by a tokenizer file with byte-level pairs, read by the faster of two libraries."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # The file writes printable bytes as themselves and the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(c): c for c in printable} | {chr(256 + n): c for n, c in enumerate(others)}
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in settings["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        return self.encoding.encode_to_numpy(text or "", allowed_special="all")


_encoders: dict[str, ByteEncoder] = {}


def encoder(path: str) -> ByteEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]


def whole_or_cut(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize ``text`` and end it with ``END_ID``; only documents longer than ``length`` are cut.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` per piece.  All
    pieces but a document's first have the full length.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4")
                ends = range(len(ids) - (len(ids) - 1) // length * length, len(ids) + 1, length)
                for piece, end in enumerate(ends):
                    start = max(0, end - length)
                    pieces.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def places_by_length(patterns: Counter[Pattern]) -> dict[int, np.ndarray]:
    """For each length, rows of the first rank, the first sequence and the offset of equal places.

    The pieces of one length take these places by their rank, one in each of the sequences that
    share a pattern.
    """
    places, ranks, sequence = defaultdict(list), Counter(), 0
    for pattern, count in sorted(patterns.items()):
        offset = 0
        for length in pattern:
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows).T for length, rows in places.items()}


def place_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Pieces of one length are interchangeable, so equal rows and ties need no rule but an order.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(places_by_length(choose_patterns(histogram, length)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.zeros((2, len(batch)), dtype=np.int64)
            ranks = batch.pop("_rank").to_numpy() - 1
            for size, rows in batch.groupby("length").indices.items():
                first, sequence, offset = places.value[size]
                at = np.searchsorted(first, ranks[rows], side="right") - 1
                found[:, rows] = sequence[at] + ranks[rows] - first[at], offset[at]
            yield batch.assign(sequence_id=found[0], offset=found[1])

    buckets = bucket_count(sum(histogram.values()))
    rows = pieces.select("*", F.lit(1).alias("_one"), F.shiftrightunsigned(F.xxhash64("doc_id", "start"), 1).alias("_spot"))
    bucket = F.floor(F.col("_spot") / F.lit(2.0**63) * buckets)
    order = [F.col("_spot"), F.col("doc_id"), F.col("start")]
    ranked = running_total(rows, ["length"], bucket, order, "_one", "_rank").select(*pieces.columns, "_rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def densely_packed(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and place them in as few sequences as possible.

    Null and empty texts are one piece with the end id alone.  Repeated rows are documents of their
    own, as are rows without an id; other columns are ignored.
    """
    return place_pieces(saved(whole_or_cut(documents, tokenizer, length), "whole-pieces"), length)


def densely_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each of the ``documents`` stands in the fewest training sequences.

    The tokenizer file is read from the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return densely_packed(read_table(spark, tables_dir, "documents"), tokenizer)
