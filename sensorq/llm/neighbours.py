"""Nearest neighbours by inner product with an adaptive dimension scan.

Vectors are dealt into lists around centroids, and a query probes the lists
whose centroids have the largest inner product with it, as many as a sample
needs to find nearly all its neighbours. Within a list, vectors
and query are rotated at random, which spreads a vector's length evenly over
its dimensions. The scan takes blocks of dimensions: after each, a hypothesis
test on the partial distances abandons candidates that can hardly reach the
query's best ones. What is left is measured in full on the original vectors.

Lists of any length are dealt into cells of bounded size. Null, zero and
non-finite vectors neither ask nor answer. Queries that repeat a vec_id are
one query; repeated candidates are answers of their own.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq.llm.tables import stored
from sensorq.llm.vectors import matrix, sampled, usable

SAMPLE_ROWS = 20_000
MOST_LISTS = 512
RECALL = 0.98
BLOCK = 16
CONFIDENCE = 2.5
CELL_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of k-means over a sample."""
    centres = sample[np.linspace(0, len(sample) - 1, min(lists, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_centre(sample, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def probes_for(recall: float, sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """Lists to probe so that sample vectors find this share of their k nearest in the sample.

    Neighbours in a larger table are nearer and share lists more often.
    """
    queries = sample[:: max(1, len(sample) // 256)]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(0, len(sample), max(1, len(sample) // 256))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :k]
    order = np.argsort(-(queries @ centres.T), axis=1)
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(place, nearest_centre(sample, centres)[best], axis=1)
    return int(np.quantile(needed, recall)) + 1


def rotation(dimensions: int, seed: int = 3) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def adaptive_scan(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray, turn: np.ndarray):
    """Pairs (query, vector) whose inner product may reach the query's own least value.

    A least inner product is a largest distance. After a random rotation, the
    first n of d dimensions hold about n / d of a squared distance, give or take
    a deviation that shrinks with the root of n. A pair is dropped when its
    partial distance exceeds what the largest distance allows by more than
    CONFIDENCE such deviations; what lasts to the end is compared in full.
    """
    queries, vectors = queries @ turn, vectors @ turn
    dimensions = queries.shape[1]
    asks, holds = np.cumsum(queries**2, axis=1), np.cumsum(vectors**2, axis=1)
    at = min(BLOCK, dimensions)
    partial = queries[:, :at] @ vectors[:, :at].T
    farthest = asks[:, -1:] + holds[None, :, -1] - 2 * least[:, None]
    allowed = at / dimensions * (1 + CONFIDENCE / at**0.5) ** 2
    q, v = np.nonzero(asks[:, at - 1 : at] + holds[None, :, at - 1] - 2 * partial <= allowed * farthest + 1e-9)
    partial, farthest = partial[q, v], farthest[q, v]
    while at < dimensions:
        end = min(at + BLOCK, dimensions)
        partial = partial + np.einsum("ij,ij->i", queries[q, at:end], vectors[v, at:end])
        allowed = end / dimensions * (1 + CONFIDENCE / end**0.5) ** 2 if end < dimensions else 1.0
        alive = asks[q, end - 1] + holds[v, end - 1] - 2 * partial <= allowed * farthest + 1e-9
        q, v, partial, farthest, at = q[alive], v[alive], partial[alive], farthest[alive], end
    return q, v


def best_in_cell(query_ids, queries, vector_ids, vectors, turn, k: int):
    """For each query its k best vectors of a cell: arrays of query id, vector id and inner product."""
    first = vectors[: 4 * k]
    known = queries @ first.T
    known[query_ids[:, None] == vector_ids[None, : 4 * k]] = -np.inf
    enough = known.shape[1] > k
    least = np.partition(known, -k, axis=1)[:, -k] if enough else np.full(len(queries), -np.inf)
    found = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        q, v = adaptive_scan(queries[part], vectors, least[part], turn)
        q = q + start
        other = query_ids[q] != vector_ids[v]
        q, v = q[other], v[other]
        score = np.einsum("ij,ij->i", queries[q], vectors[v])
        order = np.lexsort((vector_ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((query_ids[q[place < k]], vector_ids[v[place < k]], score[place < k]))
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k nearest other vectors of each row whose vec_id is divisible by `every`.

    vectors needs vec_id and embedding. Returns query_id, rank, vec_id and
    score; equal scores rank by vec_id.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    count = rows.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = sampled(rows, "embedding", "vec_id", SAMPLE_ROWS)
    centres = centroids(sample, min(MOST_LISTS, int(count**0.5) + 1))
    # A frequent vector gets a centroid of its own, but must not decide how far others search.
    probes = probes_for(recall, np.unique(sample, axis=0), centres, k)
    turn = rotation(sample.shape[1])

    def listed(embeddings: pa.Array) -> pa.Array:
        return pa.array(nearest_centre(matrix(embeddings), centres), pa.int32())

    dealt = stored(rows.withColumn("list", F.arrow_udf(listed, "int")("embedding")), "vector-lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in dealt.groupBy("list").count().collect():  # one row per list, MOST_LISTS at most
        sizes[row["list"]] = row["count"]

    def probed(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(-(matrix(embeddings) @ centres.T), axis=1)
        enough = np.argmax(np.cumsum(sizes[order], axis=1) > min(4 * k, count - 1), axis=1) + 1
        chosen = [row[: max(probes, n)].tolist() for row, n in zip(order, enough, strict=True)]
        return pa.array(chosen, pa.list_(pa.int32()))

    queries = dealt.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = queries.select("vec_id", "embedding", F.arrow_udf(probed, "array<int>")("embedding").alias("lists"))
    asked = stored(asked.select("vec_id", "embedding", F.explode("lists").alias("list")), "vector-queries")
    asking = np.zeros(len(centres), np.int64)
    for row in asked.groupBy("list").count().collect():
        asking[row["list"]] = row["count"]

    def in_cells(df: DataFrame, own: np.ndarray, others: np.ndarray, own_name: str, other_name: str) -> DataFrame:
        """Each row in one part of its own side, met by all parts of the other."""
        parts = lambda n: F.get(F.array(*[F.lit(int(-(-x // CELL_ROWS)) or 1) for x in n]), F.col("list"))
        mine = F.pmod(F.xxhash64("vec_id", "embedding"), parts(own)).cast("int")
        return df.withColumn(own_name, mine).withColumn(other_name, F.explode(F.sequence(F.lit(0), parts(others) - 1)))

    cell = ["list", "held", "asked"]
    held = in_cells(dealt, sizes, asking, "held", "asked")
    asked = in_cells(asked, asking, sizes, "asked", "held")

    def search(ask: pa.Table, have: pa.Table) -> pa.Table:
        if not len(ask) or not len(have):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = [table["vec_id"].to_numpy() for table in (ask, have)]
        best = best_in_cell(ids[0], matrix(ask["embedding"]), ids[1], matrix(have["embedding"]), turn, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))

    found = asked.groupBy(cell).cogroup(held.groupBy(cell)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
