"""Quality of whole texts by supervised subword embeddings.

Each word has a learned vector: the mean of the vectors of the word and of its
character n-grams, found by hashing; a word said twice in a row has a vector of
its own, for all such pairs. A document's vector is the mean over its
words, and a softmax over two classes gives its quality. Vectors and classes
are trained together by stochastic gradient descent. What remains of a word
after training is one number, its part in the difference of the classes, so
scoring a corpus is one lookup for each word.

Null and empty texts get the score of a text without any evidence.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.words import WordScores, code_points, fold, labelled_sample

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
GRAMS = (2, 3, 4)
FOLDS, HELD_OUT = 4, 2
SAMPLE_PER_CLASS = 2500
THRESHOLD = 0.7
REPEATED = "\N{ANTICLOCKWISE OPEN CIRCLE ARROW}"


def _bucket(numbers: np.ndarray, kind: int) -> np.ndarray:
    mixed = (numbers.astype(np.uint64) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def subwords(words: list[str]):
    """Yield (places in words, matrix of vector numbers, matrix of which of them exist)."""
    for places, codes in code_points([f"<{word}>" for word in words]):
        codes = codes.astype(np.uint64)
        width = codes.shape[1]
        whole = np.zeros(len(codes), np.uint64)
        for column in range(width):
            longer = whole * np.uint64(1_000_003) + codes[:, column] * np.uint64(2)
            whole = np.where(codes[:, column] > 0, longer, whole)  # words end before the matrix does
        numbers, there = [_bucket(whole, 1)[:, None]], [np.ones((len(codes), 1), bool)]
        for n in GRAMS:
            if width >= n:
                gram = np.zeros((len(codes), width - n + 1), np.uint64)
                for i in range(n):
                    gram = gram * np.uint64(1_000_003) + codes[:, i : width - n + 1 + i]
                numbers.append(_bucket(gram, n))
                there.append(codes[:, n - 1 :] > 0)
        yield places, np.concatenate(numbers, axis=1), np.concatenate(there, axis=1)


def tokens_of(text: str | None) -> list[str]:
    """Words of a text; one that repeats the word before it becomes REPEATED, whatever it is."""
    words = (text or "").split() or [""]
    return words[:1] + [REPEATED if a == b else b for a, b in pairwise(words)]


@dataclass(frozen=True)
class Model:
    evidence: np.ndarray
    intercept: float


def word_evidence(words: list[str], evidence: np.ndarray) -> np.ndarray:
    """Each word's part in the difference of the classes."""
    scores = np.zeros(len(words))
    for places, numbers, there in subwords(words):
        scores[places] = (evidence[numbers] * there).sum(axis=1) / there.sum(axis=1)
    return scores


def _document_vectors(documents) -> list[tuple[np.ndarray, np.ndarray]]:
    """Vector numbers of each document, given by its different words and their counts, and their shares in its mean."""
    found = []
    for words, counts in documents:
        numbers, shares = [], []
        for places, own, there in subwords(words):
            each = counts[places] / there.sum(axis=1) / counts.sum()
            numbers.append(own[there])
            shares.append(np.broadcast_to(each[:, None], there.shape)[there])
        unique, at = np.unique(np.concatenate(numbers), return_inverse=True)
        found.append((unique.astype(np.int32), np.bincount(at, np.concatenate(shares)).astype(np.float32)))
    return found


def fitted(sample: list[tuple[list[str], np.ndarray, int]], epochs: int = 12, rate: float = 2.0, good_share: float | None = None) -> Model:
    """A model from documents, each given by its different words, their counts, and 0 or 1.

    good_share is the share of 1 to expect in a corpus.
    """
    labels = [label for *_, label in sample]
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 8.0 if 1 in labels else -8.0)
    documents = _document_vectors((words, counts) for words, counts, _ in sample)
    random = np.random.default_rng(5)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    classes, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = random.permutation(len(documents))
        numbers, shares = documents[order[step % len(documents)]]
        hidden = shares @ vectors[numbers]
        logits = classes @ hidden + bias
        chances = np.exp(logits - logits.max())
        error = chances / chances.sum()
        error[labels[order[step % len(documents)]]] -= 1
        speed = rate * (1 - step / steps)
        back = error @ classes
        classes -= speed * np.outer(error, hidden)
        bias -= speed * 0.1 * error
        vectors[numbers] -= speed * np.outer(shares / np.sqrt((shares**2).sum()), back)
    evidence = vectors @ (classes[1] - classes[0])
    intercept = float(bias[1] - bias[0])
    if good_share:
        share = np.mean(labels)
        intercept += float(np.log(good_share / (1 - good_share)) - np.log(share / (1 - share)))
    return Model(evidence, intercept)


def trained(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """A model from a bounded sample of labelled documents outside the held-out fold."""
    learning = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    share = learning.agg(F.avg("quality")).first()[0]
    good_share = min(max(share, 0.01), 0.99) if share is not None else None
    return fitted(labelled_sample(docs, learning, "quality", per_class, tokens_of), good_share=good_share)


@lru_cache(maxsize=2)
def _scores(evidence: bytes) -> WordScores:
    weights = np.frombuffer(evidence, np.float32)
    return WordScores(lambda words: word_evidence(words, weights))


def quality_score(text: F.Column, model: Model) -> F.Column:
    """Chance from 0 to 1 that each text is of good quality."""
    evidence, intercept = model.evidence.astype(np.float32).tobytes(), model.intercept

    def score(texts: pa.Array) -> pa.Array:
        scores = _scores(evidence)
        means = [values.mean() for _, values in scores.of_each(tokens_of(t.as_py()) for t in texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(means) + intercept, -30, 30))), pa.float64())

    return F.arrow_udf(score, "double")(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, whether it is held out from training, score and prediction of each document."""
    model = trained(docs, labels)
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held_out, quality_score(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
