"""Ranking all documents for many queries at once, with shared term sets scored once.

Terms and their weights follow BM25 in whole numbers: a term's weight w falls
with the number of documents that hold it, and counts w * 10^9 tf / (1000 tf +
8 m), where m grows with the document's length. A document's score for an item
is the sum over the item's terms.

Many items share terms. So sets of terms that occur together in several items
are mined first, pair by pair, and pairs of such sets again. This gives a graph
of sums: every shared set is summed once for a document, and every item adds up
its few sets. Documents are scored in blocks, one row of numbers per sum, and
each task keeps only the best documents of each item.

Null and empty texts have no terms, are not counted and match nothing.
Documents without an id are counted but not ranked. Repeated items count once;
repeated documents are ranked each on its own.
"""

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq.llm.terms import in_blocks, terms

BEST = 10
#: Text of the items that are scored together; further items take another pass over the documents.
ITEM_BYTES = 1_000_000
DOCUMENTS = 256
#: How far apart, from the commonest set of an item on, two of its sets may stand to be tried as a pair.
NEAR = 32
PENDING = 200_000


class SumGraph:
    """How to add up the terms of several items, given as Counters, so that shared sets are added once.

    Nodes are numbered: first the leaves, (term, times) pairs, then the sums of
    two earlier nodes, level by level. items holds the node of each item's whole sum.
    """

    def __init__(self, items: list[Counter]):
        leaves = {leaf: number for number, leaf in enumerate(sorted({leaf for item in items for leaf in item.items()}))}
        self.leaves = list(leaves)
        self.levels: list[np.ndarray] = []
        self.size = len(leaves)
        parts = [{leaves[leaf] for leaf in item.items()} for item in items]
        while pairs := self._shared_pairs(parts):
            self._add_level(parts, [[pair for pair in own if pairs[pair] > 1] for own in self._near_pairs(parts, pairs)])
        while max(map(len, parts), default=0) > 1:
            self._add_level(parts, [list(zip(s[::2], s[1::2], strict=False)) for s in map(sorted, parts)])
        self.items = np.array([min(nodes, default=-1) for nodes in parts], np.int64)

    def _near_pairs(self, parts: list[set], order: Counter | None = None) -> list[list]:
        held = Counter(node for nodes in parts for node in nodes)
        found = []
        for nodes in parts:
            common = sorted((n for n in nodes if held[n] > 1), key=lambda n: (-held[n], n))
            pairs = [tuple(sorted((a, b))) for i, a in enumerate(common) for b in common[i + 1 : i + 1 + NEAR]]
            found.append(sorted(pairs, key=lambda p: (-order[p], p)) if order else pairs)
        return found

    def _shared_pairs(self, parts: list[set]) -> Counter:
        return Counter({p: n for p, n in Counter(p for own in self._near_pairs(parts) for p in own).items() if n > 1})

    def _add_level(self, parts: list[set], wanted: list[list]) -> None:
        """Replace the wanted pairs of each item by their sums, as far as both nodes are still there."""
        sums: dict[tuple, int] = {}
        for nodes, pairs in zip(parts, wanted, strict=True):
            free = set(nodes)
            for pair in pairs:
                if free.issuperset(pair):
                    free.difference_update(pair)
                    nodes.difference_update(pair)
                    nodes.add(sums.setdefault(pair, self.size + len(sums)))
        self.size += len(sums)
        self.levels.append(np.array(list(sums), np.int64).reshape(-1, 2))

    def totals(self, leaves: np.ndarray) -> np.ndarray:
        """One row per item from one row per leaf."""
        rows = np.zeros((self.size + 1, leaves.shape[1]), np.int64)
        rows[: len(leaves)] = leaves
        at = len(leaves)
        for level in self.levels:
            np.add(rows[level[:, 0]], rows[level[:, 1]], out=rows[at : at + len(level)])
            at += len(level)
        return rows[self.items]


def _counted(texts, number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """How often each numbered term occurs in each text (one row per text), and how many terms it has."""
    width = len(number) + 1
    counts, lengths = np.zeros((len(texts), width), np.int64), np.zeros(len(texts), np.int64)
    for place, text in enumerate(texts):
        words = terms(text)
        lengths[place] = len(words)
        counts[place] = np.bincount(np.fromiter(map(number.get, words, repeat(width - 1)), np.int64, len(words)), minlength=width)
    return counts[:, :-1], lengths


def _statistics(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each numbered term."""

    def count(batches):
        total = np.zeros(len(number) + 2, np.int64)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start in range(0, len(texts), DOCUMENTS):
                counts, lengths = _counted(texts[start : start + DOCUMENTS], number)
                total += np.concatenate([(counts > 0).sum(axis=0), [(lengths > 0).sum(), lengths.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "place long, n long")
    total = np.zeros(len(number) + 2, np.int64)
    for row in parts.groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row.place] = row.n
    return int(total[-2]), int(total[-1]), total[:-2]


def _best(found: np.ndarray, best: int) -> np.ndarray:
    """The first `best` of each item among rows (item, doc_id, score): by score, then by doc_id."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return found[place < best]


def _scored(docs: DataFrame, wanted: list[Counter], best: int) -> DataFrame:
    """Each task's best documents for each of the wanted items: (item, doc_id, score)."""
    number = {term: place for place, term in enumerate(sorted({term for item in wanted for term in item}))}
    n_docs, n_terms, holding = _statistics(docs, number)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    graph = SumGraph(wanted)
    leaf_term = np.array([number[term] for term, _ in graph.leaves], np.int64)
    leaf_factor = weights[leaf_term] * np.array([times for _, times in graph.leaves], np.int64)

    def score(batches):
        found = np.zeros((0, 3), np.int64)
        least = np.ones(len(wanted), np.int64)
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
            for start in range(0, len(texts), DOCUMENTS):
                counts, lengths = _counted(texts[start : start + DOCUMENTS], number)
                size = 100 - 75 + (75 * lengths * n_docs) // max(n_terms, 1)
                parts = (1_000_000_000 * counts) // np.maximum(1000 * counts + 8 * size[:, None], 1)
                totals = graph.totals(parts.T[leaf_term] * leaf_factor[:, None])
                item, doc = np.nonzero(totals >= least[:, None])
                new = np.column_stack([item, ids[start + doc], totals[item, doc]])
                found = np.concatenate([found, new])
                if len(found) > PENDING or start == 0:
                    found = _best(found, best)
                    full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(wanted)) == best)
                    lowest = np.full(len(wanted), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, found[:, 0], found[:, 2])
                    least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(found, best).T], ["item", "doc_id", "score"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, "item long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The highest-scoring documents (doc_id, text) of each item (item_id, text).

    Rows item_id, rank from 1, doc_id and score; only scores above 0, equal
    ones by doc_id.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    wanted = items.select("item_id", "text").where("text IS NOT NULL").distinct().withColumn("bytes", F.octet_length("text"))
    result = spark.createDataFrame([], f"item long, item_id {kind}, doc_id long, score long")
    for number, block in enumerate(in_blocks(wanted, "bytes", ITEM_BYTES)):
        counted = [(row.item_id, count) for row in block if (count := Counter(terms(row.text.encode())))]
        if counted:
            names = [(place, item_id, number) for place, (item_id, _) in enumerate(counted)]
            names = spark.createDataFrame(names, f"item long, item_id {kind}, block long")
            found = _scored(docs, [count for _, count in counted], best).join(F.broadcast(names), "item")
            result = result.union(found.select(F.col("item") + F.col("block") * ITEM_BYTES, "item_id", "doc_id", "score"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    placed = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return placed.select("item_id", "rank", "doc_id", "score")
