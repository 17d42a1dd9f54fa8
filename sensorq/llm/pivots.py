"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order. Near
duplicates see the pivots almost alike, so an inverted list for each pivot holds
the vectors that have it among their nearest, and the vectors of a list are
compared by exact cosine. A pair counts only in the list of its lowest shared
pivot. No two pivots lie close together: a large group of near copies would
otherwise hold many of them, and its members would scatter over their lists.

Equal vectors are one entry with a count. Long lists are compared in cells of
bounded size, and a cell reports for each vector its number of links and one
link into its group, never all pairs. Vectors with null labels, and null, zero
or non-finite ones, have no links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.linking import LocalSets, comparison_cells, connected
from sensorq.llm.tables import stored
from sensorq.llm.vectors import matrix, sampled, usable

MOST_PIVOTS = 2048
NEAREST = 6
CLOSE_PIVOTS = 0.9
CELL_ROWS = 4096
LINKS = "vector long, links long, other long"


def spread(pivots: np.ndarray) -> np.ndarray:
    """The unit vectors without those close to an earlier one that stays."""
    close, kept = pivots @ pivots.T > CLOSE_PIVOTS, []
    for number in range(len(pivots)):
        if not close[number, kept].any():
            kept.append(number)
    return pivots[kept]


def permutations(vectors: np.ndarray, pivots: np.ndarray, count: int, least: float) -> np.ndarray:
    """Numbers of each unit vector's nearest pivots, nearest first; -1 for lists it can stay out of.

    Those are the pivots that no vector with a cosine of at least `least` to
    this one has as its nearest: it is too far from the plane halfway to them.
    """
    scores = vectors @ pivots.T
    near = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    behind = scores.max(axis=1, keepdims=True) - np.take_along_axis(scores, near, axis=1)
    apart = np.linalg.norm(pivots[near] - pivots[near[:, :1]], axis=2)
    return np.where(behind <= np.sqrt(2 - 2 * least) * apart + 1e-9, near, -1).astype(np.int32)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def list_links(near: np.ndarray, pivot: int, vectors: np.ndarray, counts: np.ndarray, parts: np.ndarray, least: float):
    """Links of one cell: for each vector their number and the lowest row of its group."""
    sets, links = LocalSets(len(vectors)), np.zeros(len(vectors), np.int64)
    low = parts == parts.min()
    left, right = np.flatnonzero(low), np.flatnonzero(low if low.all() else ~low)
    lower = [column for column in np.where(near < pivot, near, -1).T if (column >= 0).any()]
    for start in range(0, len(left), 512):
        rows = left[start : start + 512]
        linked = vectors[rows] @ vectors[right].T >= least
        for one in lower:
            for other in lower:
                linked &= (one[rows][:, None] != other[right][None, :]) | (one[rows] < 0)[:, None]
        linked &= rows[:, None] != right[None, :]
        links[rows] += linked @ counts[right]
        if not low.all():
            links[right] += counts[rows] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            sets.join(np.append(right[linked[row]], rows[row]))
    return links, sets.roots(np.arange(len(vectors)))


def vector_links(entries: DataFrame, least: float) -> DataFrame:
    """Rows (vector, links, other) of the lists: link counts to add up, and a link into the group."""
    count = entries.count()
    if not count:
        return entries.sparkSession.createDataFrame([], LINKS)
    pivots = spread(unit(sampled(entries, "embedding", "vector", min(MOST_PIVOTS, max(16, int(count**0.5))))))
    nearest = min(NEAREST, len(pivots))

    def described(embeddings: pa.Array) -> pa.Array:
        return pa.array(permutations(unit(matrix(embeddings)), pivots, nearest, least).tolist(), pa.list_(pa.int32()))

    near = entries.withColumn("near", F.arrow_udf(described, "array<int>")("embedding"))
    lists = near.withColumn("pivot", F.explode("near")).where("pivot >= 0").withColumn("list", F.xxhash64("label", "pivot"))
    cells = comparison_cells(stored(lists, "pivot-lists"), "list", "vector", CELL_ROWS)

    def compare(rows: pa.Table) -> pa.Table:
        numbers = rows["vector"].to_numpy()
        near = matrix(rows["near"]).astype(np.int32)
        links, roots = list_links(
            near, rows["pivot"][0].as_py(), unit(matrix(rows["embedding"])), rows["copies"].to_numpy(), rows["part"].to_numpy(), least
        )
        some = links > 0
        return pa.table({"vector": numbers[some], "links": links[some], "other": numbers[roots[some]]})

    return cells.groupBy("list", "low", "high").applyInArrow(compare, LINKS)


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links and group of every vector (vec_id, embedding, label); one row for each input row.

    Returns vec_id, n_links (other vectors of the same label with a cosine of
    at least `least`), component_id (the smallest vec_id reachable over links)
    and kept, true where both ids agree.
    """
    takes_part = usable("embedding") & F.col("label").isNotNull()
    keyed = vectors.select("vec_id", "label", "embedding", F.when(takes_part, F.xxhash64("label", "embedding")).alias("vector"))
    same = keyed.where("vector IS NOT NULL").groupBy("vector", "label", "embedding")
    entries = stored(same.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    links = stored(vector_links(entries, least), "vector-links")
    numbers = links.groupBy("vector").agg(F.sum("links").alias("links"))
    roots = connected(links.select(F.col("vector").alias("a"), F.col("other").alias("b")))
    grouped = entries.select("vector", "first_id", "copies").join(numbers, "vector", "left")
    grouped = grouped.join(roots.withColumnRenamed("item", "vector"), "vector", "left")
    grouped = stored(grouped.withColumn("root", F.coalesce("root", "vector")), "vector-groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    others = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    groups = grouped.join(smallest, "root").select("vector", others.alias("n_links"), "component_id")
    found = keyed.select("vec_id", "vector").join(groups, "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
