"""Periodic runs, phrases and dense packing against plain versions, on small tables made up for the test."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfmark.llm import collocations, dense_packing, pattern_packing, periodic_runs


def plain_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, found by trying every period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_length, 2 * period):
                run = words[start : start + length]
                if not any(run[:-p] == run[p:] for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_every_period_tried(min_length):
    rnd = random.Random(min_length)
    for _ in range(300):
        words = rnd.choices("abcde"[: rnd.randint(1, 5)], k=rnd.randint(0, 50))
        words += words[: rnd.randint(0, 20)] * rnd.randint(0, 4) + rnd.choices("xyz", k=3)
        expected = plain_runs(words, min_length)
        numbers = [ord(w) for w in words]
        assert [tuple(run) for run in periodic_runs.find_runs(numbers, min_length)] == expected
        texts = [[], [w.encode() for w in words], [b"a"] * 30]
        assert [tuple(run) for run in periodic_runs.runs_of_texts(texts, min_length)[1]] == expected


def test_documents_keep_one_round_of_each_run(spark):
    rows = [
        (1, "x  y\t" + "la li lu " * 5 + "end", "clash"), (2, None, "clash"), (3, "", "clash"), (3, "", "clash"),
        (None, "no repeat here", "clash"), (4, "o " * 100_000, "clash"),
    ]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    by_id = {row["doc_id"]: row for row in found}
    assert len(found) == len(rows)
    assert by_id[1]["collapsed"] == "x y la li lu end" and [tuple(run) for run in by_id[1]["runs"]] == [(2, 15, 3)]
    assert by_id[2]["collapsed"] == by_id[3]["collapsed"] == "" and by_id[2]["runs"] == []
    assert by_id[None]["collapsed"] == "no repeat here"
    assert by_id[4]["collapsed"] == "o" and [tuple(run) for run in by_id[4]["runs"]] == [(0, 100_000, 1)]


def plain_collocations(rows: list, support: int) -> list[tuple]:
    """All collocations, counted one by one."""
    counts, totals, covered, found = Counter(), Counter(), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= support}
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                covered[lang, words[i : i + n]] = max(covered[lang, words[i : i + n]], a)
    for (lang, words), a in frequent.items():
        if 100 * covered[lang, words] < 80 * a:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // sum(part), k, part) for k, part in enumerate(parts))
            found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    return sorted(found)


def test_collocations_match_plain_counts(spark):
    rnd = random.Random(7)
    phrases = ["New York City", "of the", "in spite of", "the", "York", "é a", "cat", "of", "a b c d e", "x\ty"]
    rows = [(rnd.choice(["en", "de", None]), rnd.choice(" ,").join(rnd.choices(phrases, k=rnd.randint(0, 60)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", "only once"), rows[0], rows[0]]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(5)
    found = collocations.collocations(documents, support=12).collect()
    columns = ("lang", "phrase", "a", "l", "r", "n", "score")
    assert sorted(tuple(row[c] for c in columns) for row in found) == plain_collocations(rows, 12)
    for lang in ("en", "de", "und"):
        own = sorted((row for row in found if row["lang"] == lang), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode()))
    few = collocations.collocations(documents, support=12, best=3).groupBy("lang").count().collect()
    assert {row["count"] for row in few} == {3}
    assert collocations.collocations(documents.limit(0)).count() == 0


def test_each_frequent_phrase_is_written_out_once(spark, monkeypatch):
    documents = spark.createDataFrame([("en", "of the cat")] * 60, "lang string, text string").repartition(6)
    written, saved = [], collocations.saved

    def recorded(rows, purpose):
        rows = saved(rows, purpose)
        if purpose == "phrase-names":
            written.append(rows.where("phrase != ''").count())
        return rows

    monkeypatch.setattr(collocations, "saved", recorded)
    counts = {row["phrase"]: row["count"] for row in collocations.phrase_counts(documents).collect()}
    assert counts == {"": 180} | dict.fromkeys(["of", "the", "cat", "of the", "the cat", "of the cat"], 60)
    assert written == [6]


def first_fit(pieces: list[int], size: int) -> int:
    """Sequences that plain first fit needs, longest pieces first."""
    rooms: list[int] = []
    for piece in sorted(pieces, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= piece), None)
        if at is None:
            rooms.append(size - piece)
        else:
            rooms[at] -= piece
    return len(rooms)


def test_patterns_place_every_piece_in_few_sequences():
    rnd = np.random.default_rng(3)
    # Whole sequences cut at random places fit together again.
    cuts = [np.diff([0, *np.sort(rnd.choice(255, rnd.integers(1, 7), replace=False) + 1), 256]) for _ in range(1000)]
    cases = {"cut": np.concatenate(cuts), "alone": rnd.integers(129, 257, 3000), "thirds": rnd.integers(60, 100, 3000)}
    most = {"cut": 1010, "alone": 3000, "thirds": first_fit(cases["thirds"].tolist(), 256)}
    for name, pieces in cases.items():
        patterns = pattern_packing.choose_patterns(Counter(pieces.tolist()), 256)
        placed = Counter()
        for pattern, count in patterns.items():
            assert sum(pattern) <= 256 and count > 0
            for length in pattern:
                placed[length] += count
        assert placed == Counter(pieces.tolist())
        assert sum(patterns.values()) <= most[name], name
    assert not pattern_packing.choose_patterns({}, 256)


def test_only_long_documents_are_cut(spark):
    from tokenizers import Tokenizer

    rnd = random.Random(5)
    texts = [" ".join(rnd.choices(["the", "naïve  ", "\n", "x1,", "co-op"], k=rnd.randint(1, 400))) for _ in range(150)]
    rows = list(enumerate([*texts, None, "", texts[0]]))
    path = os.path.join(os.environ["TOKENIZER_DIR"], dense_packing.TOKENIZER)
    encode = Tokenizer.from_file(path).encode
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, length int").repartition(3)
    pieces = dense_packing.densely_packed(documents, path, 256).toPandas()
    for i, text in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, dense_packing.END_ID], dtype="<u4")
        own = pieces[pieces["doc_id"] == i].sort_values("piece")
        assert list(own["piece"]) == list(range(-(-len(ids) // 256))) and set(own["length"][1:]) <= {256}
        assert list(own["start"]) == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == list(own["ids_crc32"])
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    assert pieces["sequence_id"].nunique() <= pieces["length"].sum() / 256 * 1.02 + 1
    assert dense_packing.densely_packed(documents.limit(0), path).count() == 0
