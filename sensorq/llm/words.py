"""Scoring texts word by word: code point matrices, remembered scores, samples."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_WORDS = 500_000
TOGETHER = 200_000
WIDTHS = (5, 7, 9, 11, 13, 16, 24, 64, 512)


def code_points(words: list[str]):
    """Yield (places in words, matrix of code points padded with 0), short words together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    bounds = np.searchsorted(WIDTHS, lengths)
    for bound in np.unique(bounds):
        places = np.flatnonzero(bounds == bound)
        for part in [places] if bound < len(WIDTHS) else np.split(places, len(places)):
            width = max(1, int(lengths[part].max()))
            text = np.array([words[i] for i in part.tolist()], f"<U{width}")
            yield part, text.view(np.uint32).reshape(len(part), width).astype(np.int64)


class WordScores:
    """Scores of words by a function of a list of them, remembered up to KNOWN_WORDS.

    The function works on arrays, so new words are scored together: those of as
    many documents as hold TOGETHER words.
    """

    def __init__(self, score):
        self.score = score
        self.known: dict[str, float] = {}

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        values = np.fromiter(map(self.known.get, words, repeat(np.nan)), np.float64, len(words))
        unknown = np.flatnonzero(np.isnan(values)).tolist()
        if unknown:
            new = list({words[i] for i in unknown})
            self.known.update(zip(new, self.score(new).tolist(), strict=True))
            values[unknown] = [self.known[words[i]] for i in unknown]
        return values

    def of_each(self, documents: Iterable[list[str]]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Yield the words of each document with their scores."""
        waiting, count = [], 0
        for words in documents:
            waiting.append(words)
            count += len(words)
            if count >= TOGETHER:
                yield from self._split(waiting)
                waiting, count = [], 0
        yield from self._split(waiting)

    def _split(self, documents: list[list[str]]) -> Iterator[tuple[list[str], np.ndarray]]:
        values = self.of(list(chain.from_iterable(documents)))
        ends = np.cumsum([len(words) for words in documents], dtype=np.int64)
        for words, end in zip(documents, ends.tolist(), strict=True):
            yield words, values[end - len(words) : end]


def fold(doc_id, folds: int) -> F.Column:
    """The cross-validation fold of a document, from its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, words_of) -> list:
    """(words, counts, label) of up to per_class labelled documents of each class.

    words_of splits a text. The tasks count the words of whole texts, however
    long, and only the different words of each document come to the driver.
    The sample is the same in every run: the lowest hashes of doc_id. Only its
    ids, whose number is bounded, are broadcast to the scan of the texts.
    """

    def count(texts: pa.Array) -> pa.Array:
        counted = [sorted(Counter(words_of(text.as_py())).items()) for text in texts]
        words = pa.array([[word for word, _ in pairs] for pairs in counted], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([words, pa.array([[n for _, n in pairs] for pairs in counted], pa.list_(pa.int64()))], ["words", "counts"])

    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", label)
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = [known.where(F.col(label) == value).orderBy(order).limit(per_class) for value in (0, 1)]
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    counted = F.arrow_udf(count, "struct<words: array<string>, counts: array<bigint>>")("text")
    table = sample.select("doc_id", counted.alias("counted"), label).select("doc_id", "counted.*", label).toArrow()
    # Documents share most words, so each word is kept once.
    rows = [(row[0].as_py(), [intern(word) for word in row[1].as_py()], row[2].values.to_numpy(), row[3].as_py()) for row in zip(*table.columns, strict=True)]
    return [row[1:] for row in sorted(rows, key=lambda row: (row[0], row[1], row[2].tolist()))]


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression (last: intercept), by Newton steps."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(rows.shape[1])
    penalty = np.full(rows.shape[1], ridge * len(rows))
    penalty[-1] = 1e-6
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
