"""Quality rules: fixed limits on a document's statistics, then boosted trees over them."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.llm.boosting import Trees, fit_trees
from shelfmark.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
FAILED = f"n_words < {MIN_WORDS} or n_repeat_words > {MAX_REPEATED} * n_words"
#: Labelled documents that the trees are fitted on, at most.
MAX_LABELLED = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = (*COUNTS, "n_lines", "n_distinct", "n_upper", "n_punctuated", "n_letters")
#: Features of the trees and whether a higher value may only raise (1) or lower (-1) the score.
FEATURES = {
    "words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct": 0, "upper_case": -1, "punctuated": 0, "letters": 1,
}


def _repeated_words(words: list[str]) -> int:
    """Words in runs of three that occur at least twice, the first occurrence included."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered, end = 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a text; all 0 for a null or empty one."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    joined = "".join(words)
    return (
        len(words),
        len(joined),
        sum(map(joined.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(set(words)),
        sum(map(str.isupper, words)),
        sum(not w[-1].isalnum() for w in words),
        sum(map(len, filter(str.isalpha, words))),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def document_statistics(texts: pd.Series) -> pd.DataFrame:
    """The statistics of each text."""
    return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")


def features(statistics: pd.DataFrame) -> np.ndarray:
    """One row of ``FEATURES`` per row of ``STATISTICS``: shares rather than counts, whatever the length."""
    s = statistics.astype("float64")
    words, lines, chars = s["n_words"].clip(lower=1), s["n_lines"].clip(lower=1), s["word_chars"].clip(lower=1)
    return np.column_stack(
        [
            np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / chars, s["n_dup_lines"] / lines,
            s["n_repeat_words"] / words, s["n_distinct"] / words, s["n_upper"] / words, s["n_punctuated"] / words,
            s["n_letters"] / chars,
        ]
    )


def fit_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Trees:
    """Fit the trees to ``labels.quality`` over at most ``max_labelled`` labelled documents.

    The sample is the same on every run: the labels with the lowest hash of their ``doc_id``.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labelled)
    )
    # The sample is bounded, so it can go to every task that reads documents.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", document_statistics("text").alias("s"))
        .select("doc_id", "label", "s.*")
        .toPandas()
        .sort_values(["doc_id", "label", *STATISTICS])
    )
    return fit_trees(features(rows), rows["label"].to_numpy("float64"), list(FEATURES.values()))


def apply_rules(documents: DataFrame, trees: Trees) -> DataFrame:
    """Statistics and verdict for each document.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, the statistics, ``base_failed`` (under
    ``MIN_WORDS`` words, or more than ``MAX_REPEATED`` of them in repeated runs), ``score`` (0 to
    1) and ``kept``.  A null or empty text has no words, so it fails.
    """


    @F.pandas_udf("double")
    def score(statistics: pd.DataFrame) -> pd.Series:
        return pd.Series(trees.probability(features(statistics)))

    return (
        documents.select("doc_id", document_statistics("text").alias("s"))
        .select("doc_id", "s.*", score("s").alias("score"))
        .withColumn("base_failed", F.expr(FAILED))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))
    )


def good_documents(documents: DataFrame, trees: Trees) -> DataFrame:
    """The rows of ``documents`` whose texts pass, with the columns that they had."""

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        rows = pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS))
        return pd.Series(~rows.eval(FAILED) & (trees.probability(features(rows)) >= 0.5), dtype=bool)

    return documents.where(passes("text"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` pass the quality rules, with the counts behind the fixed limits."""
    documents = read_table(spark, tables_dir, "documents")
    trees = fit_rules(documents, read_table(spark, tables_dir, "labels"))
    return apply_rules(documents, trees).select("doc_id", *COUNTS, "base_failed", "kept")
