"""Toxicity of whole texts by a string-kernel support vector machine.

Two words are as similar as the letter subsequences of length three that they
share, each weighted down by its gaps. An insult with inserted or starred-out
characters so stays close to itself, and so do forms of one stem. Nystroem
landmarks, words typical of toxic and of clean texts, turn the kernel into
features for a linear support vector machine. Since that machine is linear in
the subsequences too, it folds into one table of subsequence weights.

Labels belong to documents, of which few words are insults. So training picks
words that occur in toxic documents far more than chance allows, trains, looks
for clean words that the machine takes for insults, and trains again. The
scores of a document's words are pooled into its score.

Null and empty texts get a score like that of a text without insults.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.words import WordScores, code_points, fold, labelled_sample, logistic

SYMBOLS = 64
SPAN = 6
DECAY = 0.7
LANDMARKS = 400
COST = 10.0
FOLDS, HELD_OUT = 5, 0
SAMPLE_PER_CLASS = 5000
#: Every third document is left for fitting how word scores are pooled.
POOLING = 3
EXCESS = 5.0
LEVELS = (0.3, 0.6, 0.9)
SHARE = 0.02
SPELLED = re.compile(r"(?<!\S)(?:[^\W\d_]\s){2,}[^\W\d_](?!\S)")

STRETCHED = re.compile(r"(.)\1{2,}")

#: A number from 1 to 63 for each letter of the basic plane, 0 (a gap) for all else.
LETTER = np.array([(c * 37 % (SYMBOLS - 1)) + 1 if chr(c).isalpha() else 0 for c in range(0x10000)], np.int64)


def words_of(text: str | None) -> list[str]:
    """Lower-case words; a word spelled out letter by letter is joined."""
    lowered = (text or "").lower()
    return SPELLED.sub(lambda m: re.sub(r"\s", "", m[0]), lowered).split()


def subsequences(codes: np.ndarray):
    """Yield (subsequence numbers, weight) of letters at each distance in a matrix of words; -1: none."""
    letters = LETTER[np.where(codes < 0x10000, codes, 0)]
    width = letters.shape[1]
    for last in range(2, min(SPAN, width)):
        for middle in range(1, last):
            a, b, c = letters[:, : width - last], letters[:, middle : width - last + middle], letters[:, last:]
            whole = (a > 0) & (b > 0) & (c > 0)
            yield np.where(whole, (a * SYMBOLS + b) * SYMBOLS + c, -1), DECAY ** (last - 2)


def word_scores(words: list[str], table: np.ndarray, intercept: float) -> np.ndarray:
    """Decision values of words under a table of subsequence weights."""
    scores = np.full(len(words), intercept)
    for places, codes in code_points([STRETCHED.sub(r"\1\1", word) for word in words]):
        total, norm = np.zeros(len(places)), np.zeros(len(places))
        for numbers, weight in subsequences(codes):
            total += weight * table[numbers].sum(axis=1)
            norm += weight**2 * (numbers >= 0).sum(axis=1)
        scores[places] += total / np.sqrt(np.maximum(norm, 1))
    return scores.clip(-2, 2)


def _vectors(words: list[str], places_of: np.ndarray, size: int) -> np.ndarray:
    """Normalized vectors of words over the subsequences to which places_of gives a place below size."""
    out = np.zeros((len(words), size + 1), np.float32)
    for places, codes in code_points(words):
        norm = np.zeros(len(places))
        for numbers, weight in subsequences(codes):
            norm += weight**2 * (numbers >= 0).sum(axis=1)
            for column in places_of[numbers].T:
                out[places, column] += weight
        out[places] /= np.sqrt(np.maximum(norm, 1))[:, None]
    return out[:, :size]


def _hinge_weights(rows: np.ndarray, signs: np.ndarray, cost: np.ndarray, rounds: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps on its active rows."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        active = signs * (rows @ weights) < 1
        chosen = rows[active] * cost[active][:, None]
        new = np.linalg.solve(chosen.T @ rows[active] + np.eye(rows.shape[1]), chosen.T @ signs[active])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _machine(insults: dict[str, int], clean: dict[str, int], landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Table of subsequence weights and intercept that tell insults from clean words, each given with its document count."""
    numbers = np.unique(np.concatenate([n.ravel() for _, codes in code_points(landmarks) for n, _ in subsequences(codes)]))
    numbers = numbers[numbers >= 0]
    places = np.full(SYMBOLS**3, len(numbers))
    places[numbers] = np.arange(len(numbers))
    basis = _vectors(landmarks, places, len(numbers))
    values, vectors = np.linalg.eigh(basis @ basis.T)
    good = values > 1e-4
    root = vectors[:, good] / np.sqrt(values[good])
    words = [*insults, *clean]
    parts = [_vectors(words[i : i + 2000], places, len(numbers)) @ basis.T @ root for i in range(0, len(words), 2000)]
    rows = np.column_stack([np.concatenate(parts), np.ones(len(words))]).astype(np.float64)
    signs = np.where(np.arange(len(words)) < len(insults), 1.0, -1.0)
    counts = [np.array(list(side.values()), np.float64) for side in (insults, clean)]
    cost = COST * np.concatenate([c * len(words) / c.sum() for c in counts]).clip(1, 1000)
    weights = _hinge_weights(rows, signs, cost)
    table = np.zeros(SYMBOLS**3, np.float32)
    table[numbers] = basis.T @ (root @ weights[:-1])
    table[-1] = 0  # where a matrix has no subsequence
    return table, float(weights[-1])


def pooled(words: list[str], values: np.ndarray) -> list[float]:
    """How many different words of a document pass each level of LEVELS, and what share of it passes."""
    passing = values > LEVELS[0]
    if not passing.any():
        return [0.0] * (2 * len(LEVELS))
    different = np.array(list({words[i]: values[i] for i in np.flatnonzero(passing).tolist()}.values()))
    counts = [np.log1p((different > level).sum()) for level in LEVELS]
    return counts + [min(1.0, (values > level).mean() / SHARE) for level in LEVELS]


@dataclass(frozen=True)
class Model:
    table: np.ndarray
    intercept: float
    pooling: np.ndarray


def fitted(sample: list[tuple[list[str], np.ndarray, int]]) -> Model:
    """A model from documents, each given by its different words, their counts, and 0 or 1."""
    labels = np.array([label for *_, label in sample], np.float64)
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(SYMBOLS**3, np.float32), -1.0, np.array([0.0] * 2 * len(LEVELS) + [8.0 if labels.sum() else -8.0]))
    toxic, clean = Counter(), Counter()
    learning = np.arange(len(sample)) % POOLING != 0
    for words, _, label in compress(sample, learning):
        (toxic if label else clean).update({"".join(filter(str.isalpha, w)) for w in words})
    share = labels.mean()
    # By how much a word's toxic documents exceed what its frequency lets expect, in standard deviations.
    excess = {w: (n - share * (n + clean[w])) / (share * (1 - share) * (n + clean[w])) ** 0.5 for w, n in toxic.items() if len(w) > 2}
    insults = sorted((w for w in excess if excess[w] > EXCESS and toxic[w] > 20 * clean[w]), key=lambda w: (-excess[w], w))
    insults = insults[: 4 * LANDMARKS] or sorted(excess, key=lambda w: (-excess[w], w))[:10]
    frequent = [w for w, _ in sorted(clean.items(), key=lambda p: (-p[1], p[0])) if len(w) > 2]
    negative = frequent[:6000]
    for _ in range(3):
        landmarks = insults[: LANDMARKS // 2] + negative[-LANDMARKS // 4 :] + negative[: LANDMARKS // 4]
        table, intercept = _machine({w: toxic[w] for w in insults}, {w: clean[w] for w in negative}, landmarks)
        taken = word_scores(frequent, table, intercept)
        wrong = [frequent[i] for i in np.argsort(-taken)[:3000] if taken[i] > -0.7]
        negative = list(dict.fromkeys(negative + wrong))
        own = word_scores(insults, table, intercept)
        insults = [w for w, s in zip(insults, own, strict=True) if s > -0.5] or insults
    scores = WordScores(lambda words: word_scores(words, table, intercept))
    whole = (np.repeat(np.array(words, object), counts).tolist() for words, counts, _ in compress(sample, ~learning))
    features = np.array([pooled(*scored) for scored in scores.of_each(whole)])
    return Model(table, intercept, logistic(features, labels[~learning]))


def trained(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """A model from a bounded sample of labelled documents outside the held-out fold."""
    learning = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    return fitted(labelled_sample(docs, learning, "toxic", per_class, words_of))


@lru_cache(maxsize=2)
def _scores(table: bytes, intercept: float) -> WordScores:
    weights = np.frombuffer(table, np.float32)
    return WordScores(lambda words: word_scores(words, weights, intercept))


def toxicity_score(text: F.Column, model: Model) -> F.Column:
    """Score from 0 to 1 of each text; 0.5 and more is toxic."""
    table, intercept, pooling = model.table.tobytes(), model.intercept, model.pooling

    def score(texts: pa.Array) -> pa.Array:
        scores = _scores(table, intercept)
        rows = np.array([pooled(*scored) for scored in scores.of_each(words_of(t.as_py()) for t in texts)]).reshape(-1, 2 * len(LEVELS))
        return pa.array(1 / (1 + np.exp(-np.clip(rows @ pooling[:-1] + pooling[-1], -30, 30))), pa.float64())

    return F.arrow_udf(score, "double")(text)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, whether it is held out from training, score and prediction of each document."""
    model = trained(docs, labels)
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
