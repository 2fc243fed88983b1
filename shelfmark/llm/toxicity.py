"""Score texts for toxicity, after undoing the disguises of words.

A disguised word is seen as a message through a noisy channel: letters were replaced by digits
and symbols, set apart by spaces, or repeated.  Each such word becomes a lattice of the letters
that may stand behind it, and the path that a character model of all documents finds likeliest is
the word restored.  Where letters are set apart by spaces, words can end between any two of them, and
known words are likelier than others.  Scores come from the restored words and their stems.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.tables import read_table

#: Letters that digits and symbols commonly stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
#: Letters and their stand-ins set apart by spaces, perhaps in quotes or before a punctuation mark.
SPACED = re.compile(r"""(?<![^\s"'(\[])[\w@$!|+*](?:\s+[\w@$!|+*]){2,}(?![^\s.,;:?!"')\]])""")
#: What a disguised word holds: a letter tripled, a stand-in or mark between letters, or a stand-in first.
SUSPECT = re.compile(r"([^\W\d_])\1\1|[^\W\d_][0-9@$!|+*._-]+[^\W\d_]|^[0-9@$!|+*][^\W\d_]{2}")
MARKS = str.maketrans("", "", "._-")
WORDS = re.compile(r"[^\W\d_]{3,}")
REPEATS = re.compile(r"(.)\1+", re.S)
#: Longest word that is restored, its repeated characters counted once; longer strings are keys and links, not disguised words.
LONGEST = 24
#: Characters of the model; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzäöüßàâçéèêëîïôûùáíóúñ"
OTHER = len(ALPHABET)
CODES = {c: i for i, c in enumerate(ALPHABET)}
#: Lengths of the word beginnings that count as features beside the whole word.
STEMS = (3, 4, 5, 6)
#: Labelled documents that the weights are fitted on, at most, and how many of them must hold a feature.
MAX_LABELLED = 20_000
LEAST = 5
#: Pieces of text that a task remembers.
CACHED_PIECES = 1_000_000


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each character after each two before it, counted over all documents."""
    side = OTHER + 1
    table = np.full(0x250, OTHER, dtype=np.int32)
    for character, code in CODES.items():
        table[ord(character)] = code

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(side**3, dtype=np.int64)
        for batch in batches:
            text = " \n".join(t for t in batch["text"] if t).lower()
            points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
            codes = table[np.minimum(points, len(table) - 1)]
            total += np.bincount((codes[:-2] * side + codes[1:-1]) * side + codes[2:], minlength=side**3)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"triple": used, "n": total[used]})

    sums = documents.select("text").mapInPandas(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    counts = np.full(side**3, 0.1)
    counted = sums.toPandas()  # at most one row for each triple of the alphabet
    counts[counted["triple"]] += counted["n"]
    counts = counts.reshape(side, side, side)
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised one, by Viterbi search over its lattice of letters.

    A run of one character stands for one or two of its letters.
    """
    slots: list[list[str]] = []
    for run in re.finditer(r"(.)\1*", word.lower(), re.S):
        letters = STANDS_FOR.get(run[1], run[1])
        slots.append([*letters, *(2 * c for c in letters)] if len(run[0]) > 1 else list(letters))
    paths = {(OTHER, OTHER): (0.0, "")}
    for slot in slots:
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letters in slot:
                x, y, total = a, b, score
                for c in letters:
                    code = CODES.get(c, OTHER)
                    total += model[x, y, code]
                    x, y = y, code
                if (x, y) not in longer or total > longer[x, y][0]:
                    longer[x, y] = (total, text + letters)
        paths = longer
    return max((score + model[a, b, OTHER], text) for (a, b), (score, text) in paths.items())[1]


def known_words(counts: dict[str, int]) -> dict[str, float]:
    """Log probability of each word by its count; beginnings of words that are none have minus infinity."""
    total = sum(counts.values())
    found = {word[:n]: -math.inf for word in counts for n in range(1, len(word))}
    return found | {word: math.log(n / total) for word, n in counts.items()}


def split_letters(letters: str, model: np.ndarray, vocabulary: dict[str, float]) -> list[str]:
    """The likeliest words behind letters that were set apart, by Viterbi search over letters and word ends.

    A path adds a letter, ends a word, or takes a whole word of ``vocabulary`` (see ``known_words``).
    A run of one character stands for one or two of its letters.
    """
    slots: list[list[str]] = []
    for run in re.finditer(r"(.)\1*", letters, re.S):
        slots.append(list(STANDS_FOR.get(run[1], run[1])))
        if len(run[0]) > 1:
            slots.append([*slots[-1], ""])
    # Paths to each place by their last two characters and whether a word ended there.
    places: list[dict[tuple[int, int, bool], tuple[float, str]]] = [{} for _ in range(len(slots) + 1)]

    def reach(place: int, state: tuple[int, int, bool], score: float, text: str) -> None:
        if state not in places[place] or score > places[place][state][0]:
            places[place][state] = (score, text)

    reach(0, (OTHER, OTHER, True), 0.0, "")
    for place, paths in enumerate(places):
        for (a, b, ended), (score, text) in list(paths.items()):
            if not ended:
                reach(place, (b, OTHER, True), score + model[a, b, OTHER], text + " ")
        if place == len(slots):
            break
        for (a, b, ended), (score, text) in paths.items():
            for c in slots[place]:
                code = CODES.get(c, OTHER)
                reach(place + 1, (b, code, False) if c else (a, b, ended), score + (model[a, b, code] if c else 0), text + c)
        score, text = max(path for (_, _, ended), path in paths.items() if ended)
        begun, end = {""}, place
        while begun and end < len(slots):
            begun = {word + c for word in begun for c in slots[end] if word + c in vocabulary or not word + c}
            end += 1
            for word in begun:
                if vocabulary.get(word, -math.inf) > -math.inf:
                    reach(end, (CODES.get(word[-1], OTHER), OTHER, True), score + vocabulary[word], text + word + " ")
    return max(path for (_, _, ended), path in places[-1].items() if ended)[1].split()


def spaced_words(run: str, model: np.ndarray, vocabulary: dict[str, float]) -> list[str]:
    """The words in a run of letters set apart; gaps wider than its narrowest one always end a word."""
    gap = min(map(len, re.findall(r"\s+", run)))
    parts = re.split(rf"\s{{{gap + 1},}}", run)
    return [word for part in parts for word in split_letters("".join(part.split()), model, vocabulary) if WORDS.fullmatch(word)]


def plain_words(piece: str, characters: np.ndarray, vocabulary: dict[str, float] | None = None) -> list[str]:
    """The words in a piece of text, and what it says if it is a disguised word or letters set apart."""
    if len(piece.split()) > 1:
        return spaced_words(piece, characters, vocabulary or {})
    words = WORDS.findall(piece)
    disguised = piece.strip(".,;:?!*\"'()[]")
    if SUSPECT.search(disguised):
        disguised = disguised.translate(MARKS)
        if len(REPEATS.sub(r"\1", disguised)) <= LONGEST:
            words.append(restore(disguised, characters))
    return words


def pieces_of(text: str | None) -> set[str]:
    """The distinct pieces of a text in lower case.

    Letters set apart by spaces make two pieces more: with their spaces, to be split into words,
    and without them, in case they are one word that is not known.
    """
    text = (text or "").lower()
    pieces = set(text.split())
    if any(len(p) == 1 for p in pieces):
        runs = [m[0] for m in SPACED.finditer(text) if any(map(str.isalpha, m[0]))]
        pieces.update(runs, ("".join(run.split()) for run in runs))
    return pieces


def features_of(word: str) -> list[str]:
    """The whole word (marked by a full stop) and its beginnings."""
    return [word + ".", *(word[:n] for n in STEMS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the weights of telling features, how they make a score, and known words."""

    characters: np.ndarray
    weights: dict[str, float]
    slope: float
    offset: float
    vocabulary: dict[str, float] = field(default_factory=dict)

    def evidence(self, texts: pd.Series, known: dict[str, list]) -> np.ndarray:
        """For each text, the sum over its distinct words of the weight of their most telling feature.

        ``known`` keeps the telling words of the pieces seen so far; most pieces have none.
        """
        found = np.zeros(len(texts))
        for i, text in enumerate(texts):
            pieces = pieces_of(text)
            for piece in pieces.difference(known):
                weighed = [
                    (word, max(self.weights.get(f, 0.0) for f in features_of(word)))
                    for word in plain_words(piece, self.characters, self.vocabulary)
                ]
                known[piece] = [pair for pair in weighed if pair[1] > 0]
            found[i] = sum(dict(pair for piece in pieces for pair in known[piece]).values())
            if len(known) > CACHED_PIECES:
                known.clear()
        return found

    def score(self, texts: pd.Series, known: dict[str, list]) -> np.ndarray:
        """Probability that each text is toxic: its evidence, put on a logistic scale."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts, known) + self.offset, -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model: characters on all ``documents``, weights on labelled ones.

    ``labels`` has ``doc_id`` and ``toxic``; the ``max_labelled`` rows with the lowest hash are used.
    A feature's weight is the logarithm of how much more often toxic documents hold it.
    """
    characters = character_model(documents)
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labelled)
    )
    # The sample is bounded, so it can go to every task that reads documents.
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                words = {word for piece in pieces_of(text) for word in plain_words(piece, characters)}
                totals[label > 0].update({feature for word in words for feature in features_of(word)} | {""})
        yield pd.DataFrame(
            [(f, totals[0][f], totals[1][f]) for f in totals[0].keys() | totals[1].keys()],
            columns=["feature", "clean", "toxic"],
        )

    counted = labelled.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature")
    counts = counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # The sample is bounded, and so are the features that several of its documents hold.
    often = counts.where(f"feature = '' or toxic >= {LEAST} or (clean + toxic >= {LEAST} and feature like '%.')").toPandas()
    sizes = often[often["feature"] == ""]
    clean, toxic = int(sizes["clean"].sum()), int(sizes["toxic"].sum())
    if not clean or not toxic:
        return ToxicityModel(characters, {}, 0.0, 30.0 if toxic else -30.0)
    often = often[often["feature"] != ""]
    weight = np.log(((often["toxic"] + 0.1) / toxic) / ((often["clean"] + 0.5) / clean))
    telling = (often["toxic"] >= LEAST) & (weight >= 3)
    weights = dict(zip(often["feature"][telling], weight[telling].tolist()))
    whole = often[often["feature"].str.endswith(".")]
    vocabulary = known_words({f[:-1]: n for f, n in zip(whole["feature"], (whole["clean"] + whole["toxic"]).tolist())})

    model = ToxicityModel(characters, weights, 1.0, 0.0, vocabulary)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(model.evidence(texts, {}))

    rows = labelled.select("label", evidence("text").alias("evidence")).toPandas()
    return replace(model, **_logistic(rows["evidence"].to_numpy(), rows["label"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> dict[str, float]:
    """``slope`` and ``offset`` of a logistic curve through labels ``y`` over one feature, by Newton's method."""
    inputs, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curve, inputs.T @ (y - p) - 1e-3 * weights)
    return {"slope": float(weights[0]), "offset": float(weights[1])}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list] = {}
        for texts in batches:
            yield pd.Series(model.score(texts, known))

    return documents.select("doc_id", score("text").alias("score"))


def held_out() -> Column:
    """Whether a document is kept out of the fit, so that scores can be compared with its label."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of all ``documents``; a fifth of the labels is held out for evaluation."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
