"""Pack tokenized documents into sequences of one length with little padding.

Documents are cut into pieces no longer than a sequence.  How pieces share sequences is decided
on the histogram of their lengths alone: lengths are placed from the longest down, each into the
shortest pack that still has room, and packs of one make are counted rather than listed.  The
pieces then find their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.running import bucket_count, running_total
from shelfmark.tables import read_table, saved

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
#: Id that ends each document.
END_ID = 1
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 800_000

#: A word and the punctuation after it are always separate tokens, so they can be encoded apart.
LETTERS_THEN_SYMBOLS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-^`{}~]*)")


class WordEncoder:
    """Ids of texts, encoded word by word.

    The tokenizer never joins what white space separates, so equal words have equal ids wherever
    they stand, and each worker encodes a word once as long as it remembers it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The model reads bytes, written as characters of its own.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.accented = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        words = (text or "").translate(BLANKS).split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        missing = set(words).difference(self.known)
        if missing:
            self._learn(missing)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        plain, rest = [], []
        for word in words:
            parts = LETTERS_THEN_SYMBOLS.fullmatch(word)
            if parts:
                plain.append((word, parts.groups()))
            else:
                rest.append(word)
        tails = [s for s in {tail for _, (_, tail) in plain} if s and s not in self.known]
        for word, ids in zip(rest + tails, self._ids(rest + tails)):
            self.known[word] = ids
        for word, (letters, tail) in plain:
            ids = [token.id for token in self.tokenizer.model.tokenize(letters.lower().translate(self.accented))]
            self.known[word] = np.array(ids, dtype="<u4").tobytes() + (self.known[tail] if tail else b"")

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch(words, add_special_tokens=False):
            yield np.array(encoded.ids, dtype="<u4").tobytes()


#: Other ASCII white space counts as a space.
BLANKS = dict.fromkeys(range(9, 14), " ")
_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def cut_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize ``text``, end it with ``END_ID`` and cut it into pieces of at most ``length`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` per piece.  A null
    or empty text is one piece with the end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    pieces.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack_lengths(histogram: dict[int, int], length: int = SEQUENCE_LENGTH) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that share a sequence, each with the number of sequences that use it.

    Lengths are placed longest first.  Each goes to the shortest packs that have room for it;
    packs of one pattern are split when only some of them get a piece.
    """
    packs: dict[int, list[list]] = defaultdict(list)  # by length: [count, pattern]
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            filled = min((f for f, found in packs.items() if found and f + size <= length), default=None)
            if filled is None:
                packs[size].append([left, (size,)])
                break
            count, pattern = packs[filled].pop()
            fit = min(count, left)
            if count > fit:
                packs[filled].append([count - fit, pattern])
            packs[filled + size].append([fit, (*pattern, size)])
            left -= fit
    return [(count, pattern) for found in packs.values() for count, pattern in found]


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place, to pieces with a ``length`` column.

    Pieces of one length are interchangeable, so equal rows and ties need no rule but an order.
    The driver sees one count for each length, and each task the places by length and rank.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = defaultdict(list)  # by length: first rank, first sequence, offset
    ranks: dict[int, int] = defaultdict(int)
    first = 0
    for count, pattern in sorted(pack_lengths(histogram, length), reverse=True):
        offset = 0
        for size in pattern:
            places[size].append((ranks[size], first, offset))
            ranks[size] += count
            offset += size
        first += count
    tables = {size: np.array(rows).T for size, rows in places.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), "int64"), np.zeros(len(batch), "int64")
            for size, rows in batch.groupby("length").indices.items():
                starts, sequences, offsets = tables[size]
                rank = batch["_rank"].to_numpy()[rows] - 1
                at = np.searchsorted(starts, rank, side="right") - 1
                sequence[rows], offset[rows] = sequences[at] + rank - starts[at], offsets[at]
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    buckets = bucket_count(sum(histogram.values()))
    spot = F.shiftrightunsigned(F.xxhash64("doc_id", "start"), 1)
    ranked = running_total(
        pieces.withColumns({"_one": F.lit(1), "_spot": spot}),
        ["length"],
        F.floor(F.col("_spot") / F.lit(2.0**63) * buckets),
        [F.col("_spot"), F.col("doc_id"), F.col("start")],
        "_one",
        "_rank",
    ).select(*pieces.columns, "_rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and place every piece of them in a sequence."""
    return pack_pieces(saved(cut_documents(documents, tokenizer, length), "pieces"), length)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each of the ``documents`` stand in the training sequences.

    The tokenizer file is read from the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
