"""Find stretches of text that repeat themselves word for word, and keep one round of each.

Every run of period ``q`` holds a Lyndon word of ``q`` words that is the longest to start at its
place, in one of two opposite orders of the words.  So each place gives two candidates, and each
candidate is extended in both directions as far as the words ``q`` apart agree: to the right by
common lengths in a suffix tree, to the left by those in a tree of the reversed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfmark.llm.suffix_trees import CommonLengths, SuffixTree

#: Words in the shortest run that is reported.
MIN_LENGTH = 12
#: Characters of text that a task looks at together; longer texts are looked at alone.
TEXT_AT_ONCE = 4_000_000


def lyndon_lengths(suffixes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place on, given the suffixes in order.

    It ends where the next smaller suffix starts.
    """
    rank = np.empty(len(suffixes), dtype=np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    ranks = rank.tolist()
    lengths = [0] * (len(ranks) - 1)
    smaller = [len(ranks) - 1]
    for i in range(len(ranks) - 2, -1, -1):
        while ranks[smaller[-1]] > ranks[i]:
            smaller.pop()
        lengths[i] = smaller[-1] - i
        smaller.append(i)
    return np.array(lengths, dtype=np.int64)


def find_runs(words: list[int], min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows of start, length and period of all runs in a sequence of numbers, by start and period.

    A run's length is at least ``min_length`` and twice its smallest period, and no neighbouring
    word continues it.
    """
    n = len(words)
    if n < max(min_length, 2):
        return np.zeros((0, 3), dtype=np.int64)
    tree = SuffixTree(words)
    suffixes, turns = tree.tour()
    periods = np.concatenate([lyndon_lengths(suffixes), lyndon_lengths(tree.tour(falling=True)[0])])
    del tree
    places = np.tile(np.arange(n), 2)
    right = CommonLengths(suffixes, turns).between(places, places + periods)
    # Place p is place n - 1 - p of the reversed words, and their end stands for the place before the first.
    left = CommonLengths(*SuffixTree(words[::-1]).tour()).between(n - places, n - places - periods)
    lengths = left + periods + right
    runs = np.column_stack([places - left, lengths, periods])[lengths >= np.maximum(min_length, 2 * periods)]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repetitive_parts(words: np.ndarray, texts: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int]]:
    """Start and end of the parts of texts that can hold runs; no run lies outside or across them.

    Each word of a run belongs to ``min_length // 2`` words in a row that stand in the run twice.
    So words without such a repeat in their part are left out, until every part keeps all its words.
    ``texts`` numbers the text of each word; unequal words may share a number by accident, which
    only leaves more to look at.
    """
    size = max(1, min_length // 2)
    at, part = np.arange(len(words)), texts
    while len(at) >= size:
        part = np.cumsum(np.concatenate([[0], (part[1:] != part[:-1]) | (np.diff(at) > 1)]))
        rows = words[at].astype(np.uint64)
        count = len(at) - size + 1
        grams = part[:count].astype(np.uint64)
        for k in range(size):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + rows[k : k + count]
            grams ^= grams >> np.uint64(32)
        whole = np.flatnonzero(part[:count] == part[size - 1 :])
        order = whole[np.argsort(grams[whole])]
        equal = grams[order[1:]] == grams[order[:-1]]
        again = np.concatenate([order[1:][equal], order[:-1][equal]])
        kept = np.zeros(len(at), dtype=bool)
        for k in range(size):
            kept[again + k] = True
        if kept.all():
            edges = np.flatnonzero(np.diff(part)) + 1
            return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip([0, *edges], [*edges, len(at)])]
        at, part = at[kept], part[kept]
    return []


def runs_of_texts(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[np.ndarray]:
    """The runs of each text, given as its words (see ``find_runs``)."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    hashes = np.fromiter((hash(word) for words in texts for word in words), dtype=np.int64, count=int(sizes.sum()))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for start, end in repetitive_parts(hashes, np.repeat(np.arange(len(texts)), sizes), min_length):
        text = int(np.searchsorted(ends, start, side="right"))
        start, end = start - int(ends[text] - sizes[text]), end - int(ends[text] - sizes[text])
        numbers: dict[bytes, int] = {}
        runs = find_runs([numbers.setdefault(word, len(numbers)) for word in texts[text][start:end]], min_length)
        found[text].append(runs + [start, 0, 0])
    return [np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64) for runs in found]


def without_rounds(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: of each run, its first period stays."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each document, looked at on its own.

    ``runs`` lists ``start`` (word number), ``length`` and ``period`` of every run, by start and
    period.  ``collapsed`` is the text without repeated rounds, its words joined by single spaces.
    Words are what ASCII white space separates.  Null and empty texts have no runs and collapse to
    an empty text.  Repeated rows, and rows without an id, give a row each; other columns are ignored.
    """

    def together(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        group, size = [], 0
        for doc_id, text in rows:
            text = text or ""
            if group and size + len(text) > TEXT_AT_ONCE:
                yield group
                group, size = [], 0
            group.append((doc_id, text.encode("utf-8", "replace").split()))
            size += len(text)
        if group:
            yield group

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in together(zip(batch["doc_id"], batch["text"])):
                ids, texts = zip(*group)
                found = runs_of_texts(list(texts), min_length)
                yield pd.DataFrame({
                    "doc_id": ids,
                    "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found],
                    "collapsed": [b" ".join(without_rounds(w, r)).decode("utf-8") for w, r in zip(texts, found)],
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
