"""Score the quality of texts with word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed random vector, and its meaning is
the sum of those of its neighbours over all documents.  A document pools the vectors of its words,
and a network with one hidden layer turns the pool into a probability, whose temperature is set on
labelled documents that the network was not fitted on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.tables import read_table

#: Words, numbers and runs of symbols, each a word of its own.
TOKENS = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")
#: Rows of the table of word vectors; rare words share a row.
ROWS = 1 << 13
SIZE = 32
#: Labelled documents that the network is fitted on, at most.
MAX_LABELLED = 20_000
HIDDEN = 24


def _rows_of(texts: pd.Series, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word of all texts, and where each text ends."""
    rows: list[int] = []
    ends = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = TOKENS.findall(text or "")
        for word in set(words).difference(known):
            known[word] = zlib.crc32(word.encode()) % ROWS
        rows += map(known.__getitem__, words)
        ends[i] = len(rows)
    return np.array(rows, dtype=np.int64), ends


def _random_vectors() -> np.ndarray:
    """The fixed vector of each row: mostly zeros, a few 1 and -1."""
    return np.random.default_rng(7).choice([0, 0, 0, 0, 1, -1], size=(ROWS, SIZE)).astype(np.float32)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A vector for each row of the table, from the neighbours of its words in all documents.

    Tasks send one table each, of a fixed size, and the sum has that size as well.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, total, known = _random_vectors(), np.zeros((ROWS, SIZE)), {}
        for batch in batches:
            rows, ends = _rows_of(batch["text"], known)
            inside = np.ones(len(rows), dtype=bool)
            inside[ends[(ends > 0) & (ends < len(rows))]] = False  # the first word of a text follows none
            here, before = rows[1:][inside[1:]], rows[:-1][inside[1:]]
            pairs, counts = np.unique(here * ROWS + before, return_counts=True)
            here, before = pairs // ROWS, pairs % ROWS
            for d in range(SIZE):
                total[:, d] += np.bincount(here, counts * vectors[before, d], ROWS)
                total[:, d] += np.bincount(before, counts * vectors[here, (d + 1) % SIZE], ROWS)
        used = np.flatnonzero(np.abs(total).sum(1))
        yield pd.DataFrame({"row": used, "vector": pd.Series(list(total[used]), dtype=object)})

    parts = documents.select("text").mapInPandas(add_up, "row int, vector array<double>")
    sums = parts.groupBy("row").agg(*[F.sum(F.col("vector")[d]).alias(f"v{d}") for d in range(SIZE)]).toPandas()
    table = np.zeros((ROWS, SIZE))
    table[sums["row"]] = sums.drop(columns="row").to_numpy()
    # Long sums say how frequent a word is, not what it means.
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pd.Series, vectors: np.ndarray, known: dict[str, int]) -> np.ndarray:
    """For each text the mean vector of its words, and the mean product of neighbouring ones.

    The second part tells texts that repeat a word, whatever the word is.  Empty texts get zeros.
    """
    rows, ends = _rows_of(texts, known)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    pooled = np.zeros((len(texts), 2 * SIZE + 1), dtype=np.float64)
    for i, (start, end) in enumerate(zip(starts, ends)):
        if end > start:
            words = vectors[rows[start:end]]
            pooled[i, :SIZE] = words.mean(0)
            if end - start > 1:
                pooled[i, SIZE:-1] = (words[1:] * words[:-1]).mean(0) * SIZE
            pooled[i, -1] = np.log(end - start)
    return pooled


@dataclass(frozen=True)
class Network:
    """Two layers of weights, the scale of the inputs, and the temperature of the output."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logit(self, rows: np.ndarray) -> np.ndarray:
        inputs = np.column_stack([(rows - self.mean) / self.scale, np.ones(len(rows))])
        hidden = np.column_stack([np.tanh(inputs @ self.first), np.ones(len(rows))])
        return hidden @ self.second

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(rows) / self.temperature, -30, 30)))


def fit_network(rows: np.ndarray, labels: np.ndarray, hidden: int = HIDDEN, epochs: int = 60) -> Network:
    """Fit a network to labels 0 and 1; every fifth row is kept to set the temperature."""
    random = np.random.default_rng(11)
    width = rows.shape[1] if rows.ndim == 2 else 0
    kept = np.arange(len(rows)) % 5 == 4
    x, y = rows[~kept], labels[~kept]
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.5
    first = random.normal(0, 1 / np.sqrt(width + 1), (width + 1, hidden))
    second = np.zeros(hidden + 1)
    second[-1] = np.log(share / (1 - share))
    weights, moments = [first, second], [np.zeros_like(w) for w in (first, first, second, second)]
    inputs, step = np.column_stack([(x - mean) / scale, np.ones(len(x))]), 0
    for _ in range(epochs if 0 < share < 1 and len(set(y)) == 2 else 0):
        order = random.permutation(len(x))
        for at in range(0, len(x), 128):
            batch, target = inputs[order[at : at + 128]], y[order[at : at + 128]]
            active = np.column_stack([np.tanh(batch @ first), np.ones(len(batch))])
            error = (1 / (1 + np.exp(-np.clip(active @ second, -30, 30))) - target) / len(batch)
            back = np.outer(error, second[:-1]) * (1 - active[:, :-1] ** 2)
            step += 1
            for k, gradient in enumerate((batch.T @ back, active.T @ error)):
                gradient += 1e-4 * weights[k]
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * gradient
                moments[2 * k + 1] = 0.999 * moments[2 * k + 1] + 0.001 * gradient**2
                size = np.sqrt(moments[2 * k + 1] / (1 - 0.999**step)) + 1e-8
                weights[k] -= 0.005 * moments[2 * k] / (1 - 0.9**step) / size
    network = Network(mean, scale, first, second)
    if not kept.any():
        return network
    logits, truth = network.logit(rows[kept]), labels[kept]
    choices = np.geomspace(0.25, 8, 41)
    losses = [np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean() for t in choices]
    return Network(mean, scale, first, second, float(choices[int(np.argmin(losses))]))


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network over their pools."""

    vectors: np.ndarray
    network: Network


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit the model: word vectors on all ``documents``, the network on labelled ones.

    ``labels`` has ``doc_id`` and ``quality``; the ``max_labelled`` rows with the lowest hash are used.
    """
    vectors = word_vectors(documents)
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labelled)
    )

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            pools = list(pool(batch["text"], vectors, known))
            yield batch[["doc_id", "label"]].assign(pool=pd.Series(pools, index=batch.index, dtype=object))

    kind = documents.schema["doc_id"].dataType.simpleString()
    # The sample is bounded, so it can go to every task that reads documents.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", "text")
        .mapInPandas(pooled, f"doc_id {kind}, label double, pool array<double>")
        .toPandas()
    )
    rows = rows.iloc[pd.util.hash_array(rows["doc_id"].to_numpy()).argsort(kind="stable")]
    pools = np.array(rows["pool"].tolist()).reshape(len(rows), 2 * SIZE + 1)
    return QualityModel(vectors, fit_network(pools, rows["label"].to_numpy("float64")))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            yield pd.Series(model.network.probability(pool(texts, model.vectors, known)))

    return documents.select("doc_id", score("text").alias("score"))


def held_out() -> Column:
    """Whether a document is kept out of the fit, so that scores can be compared with its label."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of all ``documents``; a third of the labels is held out for evaluation."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
