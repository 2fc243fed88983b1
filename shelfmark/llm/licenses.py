"""Find licences in texts: by name, and by the wording of their notices.

The notices below are indexed by word and position.  For each text, the rarest licence words
that it holds are looked up; hits that agree on where a notice would begin point at a
place, where the notice is compared word by word.  A notice counts only with its key phrases.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.tables import read_table

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Names that are enough to label a text.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of common licence notices: label, notice, phrases that must be present.
NOTICES = [
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ["permission is hereby granted", "without restriction"]),
    ("apache", "licensed under the apache license version 2 0", ["apache license"]),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", ["in compliance with the license", "apache org licenses"]),
    ("gpl", "this work is licensed under the gnu general public license version 3", ["gnu general public license"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ["free software", "gnu general public license"]),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", ["gnu affero general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["redistribution and use in source and binary forms", "conditions are met"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ["with or without fee is hereby granted"]),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software", "public domain"]),
    ("boost", "distributed under the boost software license version 1 0", ["boost software license"]),
    ("cc-by", "licensed under cc by 4 0", ["cc by 4"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4"]),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ["waived all copyright"]),
]
#: Words that are looked up for each notice whose key words a text holds: the rarest ones.
LOOKUPS = 8
#: Share of a notice, by rarity of its words, that must stand in place.
MIN_SCORE = 0.7


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case; none for a null text."""
    return WORDS.findall((text or "").encode().lower())


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where ``phrase`` starts in ``words``."""
    return [at for at, word in enumerate(words) if word == phrase[0] and words[at : at + len(phrase)] == phrase]


@dataclass(frozen=True)
class NoticeIndex:
    """The notices as words, where each word stands in them, and how rare it is."""

    notices: list[list[bytes]]
    postings: dict[bytes, list[tuple[int, int]]]
    rarity: dict[bytes, float]

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices in ``words``, each with the best share found in place."""
        present, wanted, votes_needed = set(words), set(), {}
        for notice, (_, _, phrases) in enumerate(NOTICES):
            if present.issuperset(" ".join(phrases).encode().split()):
                text = self.notices[notice]
                rarest = sorted(present & set(text), key=lambda w: (-self.rarity[w], w))[:LOOKUPS]
                wanted.update(rarest)
                missing = sum(self.rarity[w] for w in text if w not in rarest)
                votes_needed[notice] = MIN_SCORE * self.weight(notice) - missing
        if not wanted:
            return {}
        starts: dict[tuple[int, int], float] = defaultdict(float)
        for at, word in enumerate(words):
            if word in wanted:
                for notice, offset in self.postings[word]:
                    if notice in votes_needed:
                        starts[notice, at - offset] += self.rarity[word]
        found: dict[str, float] = {}
        for (notice, start), votes in starts.items():
            if votes >= votes_needed[notice] - 1e-9:
                text, shift = self.notices[notice], max(-start, 0)
                here = words[max(start, 0) : max(start + len(text), 0)]
                share = sum(self.rarity[a] for a, b in zip(text[shift:], here) if a == b) / self.weight(notice)
                label, _, phrases = NOTICES[notice]
                if share >= MIN_SCORE and all(places(here, p.encode().split()) for p in phrases):
                    found[label] = max(found.get(label, 0.0), min(share, 1.0))
        return found

    def weight(self, notice: int) -> float:
        return sum(self.rarity[w] for w in self.notices[notice])


def build_index(documents: DataFrame) -> NoticeIndex:
    """Index the notices; a word is the rarer, the fewer of all ``documents`` hold it."""
    notices = [text.encode().split() for _, text, _ in NOTICES]
    postings = defaultdict(list)
    for notice, words in enumerate(notices):
        for offset, word in enumerate(words):
            postings[word].append((notice, offset))
    vocabulary = set(postings)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, counts = 0, Counter()
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                counts.update(vocabulary & set(words_of(text)))
        counts[b""] = total
        yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})

    # One row per licence word reaches the driver, however many documents there are.
    counted = documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    held = {word.encode(): n for word, n in counted.collect()}
    total = held.get(b"", 0)
    rarity = {w: math.log((total + 2) / (held.get(w, 0) + 1)) for w in vocabulary}
    return NoticeIndex(notices, dict(postings), rarity)


def scan_licenses(documents: DataFrame, index: NoticeIndex) -> DataFrame:
    """Licences named or quoted in each document.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``n_words``, ``names`` (word positions of
    licence names and their labels), ``notices`` (labels of notices found) and ``score``: the
    best share of a notice found in place, 1 where a licence is named, 0 without any licence.
    """
    names = {phrase: (phrase.encode().split(), label) for phrase, label in NAMES.items()}

    @F.pandas_udf("n_words long, names array<struct<at:long,label:string>>, notices array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            named = sorted((at, label) for phrase, label in names.values() for at in places(words, phrase))
            notices = index.matches(words)
            score = max([1.0 if named else 0.0, *notices.values()])
            rows.append((len(words), [{"at": a, "label": b} for a, b in named], sorted(notices), score))
        return pd.DataFrame(rows, columns=["n_words", "names", "notices", "score"])

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every text of ``documents`` with the licences that it names or quotes."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    named, at = F.col("names.label"), F.col("names.at")
    return scan_licenses(documents, build_index(documents)).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("notices"))), ",").alias("labels"),
        "score",
    )
