"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; bit i is 1 if it is set in more than
half of the hashes of the document's word shingles. Documents whose
fingerprints differ in at most `radius` bits are linked.

To find all such pairs, fingerprints are dealt into shards: of radius + depth
bit blocks, two fingerprints within the radius agree in at least depth, so
they share the shard of those blocks. Each shard is a BK-tree: a node's
children are keyed by their Hamming distance to it, and a search follows only
the edges within the radius of the query's own distance. Trees are built where
their shard lies, because gathering them for a broadcast would pass all
fingerprints through the driver.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq.llm.linking import LocalSets, comparison_cells, connected
from sensorq.llm.tables import stored

SEED = 42
LEAF = 32
SHARD_ROWS = 4096
CELL_ROWS = 16384


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles (A-Z lowered, ASCII white space), as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = zip(starts.tolist(), ends[size - 1 :].tolist(), strict=False)
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        block = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", name: str = "print") -> DataFrame:
    """docs with the signed 64-bit fingerprint of its text column added."""

    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, F.arrow_udf(prints, "long")(F.col(text)))


class BKTree:
    """Fingerprints in a tree whose edges carry the distance to the parent.

    Groups of at most LEAF fingerprints stay plain lists at the ends of the
    tree. Searches run for many queries at once.
    """

    def __init__(self, prints: np.ndarray, members: np.ndarray):
        self.members, self.edges = members, []
        if len(members) > LEAF:
            self.members, rest = members[:1], members[1:]
            distance = np.bitwise_count(prints[rest] ^ prints[members[0]])
            self.edges = [(int(d), BKTree(prints, rest[distance == d])) for d in np.unique(distance)]

    def link(self, prints: np.ndarray, queries: np.ndarray, radius: int, sets: LocalSets) -> None:
        """Join each node with the queries within the radius of it."""
        distance = np.bitwise_count(prints[self.members][:, None] ^ prints[queries][None, :]).astype(np.int16)
        near = distance <= radius
        for row in np.flatnonzero(near.sum(axis=1) > 0):
            found = queries[near[row]]
            if len(found) > 1 or found[0] != self.members[row]:
                sets.join(np.append(found, self.members[row]))
        for edge, child in self.edges:
            going = queries[np.abs(distance[0] - edge) <= radius]
            if len(going):
                child.link(prints, going, radius, sets)


def shard_links(prints: np.ndarray, parts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint of a cell with the smallest-numbered member of its set.

    parts tells the two sides of a cell apart; with one side, all its members
    are compared with each other, else only across.
    """
    sets = LocalSets(len(prints))
    low = parts == parts.min()
    tree = BKTree(prints, np.flatnonzero(low))
    tree.link(prints, np.flatnonzero(low if low.all() else ~low), radius, sets)
    roots = sets.roots(np.arange(len(prints)))
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def _shard_masks(radius: int, depth: int) -> list[int]:
    blocks = radius + depth
    bounds = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(chosen)) for chosen in combinations(masks, depth)]


def _shard_depth(count: int, radius: int) -> int:
    """Blocks that must agree, so that shards of random fingerprints stay small."""
    depth = 1
    while count >> (64 * depth // (radius + depth)) > SHARD_ROWS:
        depth += 1
    return depth


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that join all distinct values of column print within the radius.

    The links of a shard form a forest, so a large group of near copies gives
    about one link for each member and shard, not one for each pair.
    """
    distinct = stored(prints.select("print").distinct(), "prints")
    masks = _shard_masks(radius, _shard_depth(distinct.count(), radius))
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    sharded = distinct.select("print", F.explode(keys).alias("shard"))
    cells = comparison_cells(sharded, "shard", "print", CELL_ROWS)

    def links(batches):
        for rows in runs(batches, 3):
            if len(rows[3]) > 1:
                a, b = shard_links(rows[3].view(np.uint64), rows[4], radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    ordered = cells.select("shard", "low", "high", "print", "part").repartition("shard", "low", "high")
    return ordered.sortWithinPartitions("shard", "low", "high").mapInArrow(links, "a long, b long")


def runs(batches, keys: int):
    """Rows that agree in the first `keys` columns, as arrays, from sorted number batches."""
    held = None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = new if held is None else [np.concatenate(pair) for pair in zip(held, new, strict=True)]
        if not len(rows[0]):
            continue
        changes = np.zeros(len(rows[0]) - 1, bool)
        for column in rows[:keys]:
            changes |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield [column[a:b] for column in rows]
        held = [column[cuts[-1] :] for column in rows]
    if held is not None:
        yield held


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint with its group's root and smallest doc_id (component_id)."""
    ids = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected(fingerprint_links(prints, radius)).withColumnRenamed("item", "print")
    members = stored(
        ids.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "fingerprint-groups"
    )
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.select("print", "root").join(smallest, "root")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    docs needs doc_id and text. Returns doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id reachable over links, for
    each row; null ids count only where a group has no other.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"), "document-prints")
    grouped = prints.join(fingerprint_groups(prints, radius), "print")
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """docs with one row of each group of near duplicates: that of the smallest doc_id.

    All columns stay as they are. Of repeated rows with that id, one stays.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    prints = with_fingerprint(docs.select("doc_id", text_hash, "text"), shingle).drop("text")
    prints = stored(prints, "document-prints")
    ids = prints.join(fingerprint_groups(prints, radius), "print")
    kept = ids.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"), "root"
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash)
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    order = Window.partitionBy("root").orderBy("text_hash", F.xxhash64("row"))
    found = rows.join(kept.distinct(), same).withColumn("nth", F.row_number().over(order))
    return found.where("nth = 1").select("row.*")
