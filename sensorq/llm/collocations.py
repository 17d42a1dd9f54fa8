"""Mining phrases whose words belong together, by set-oriented relational mining.

The occurrence relation lists, in corpus order, which word stands at each
place; it is written once, in blocks of text of one language. Each round turns
the occurrences of frequent phrases of n words into those of n + 1 words:

1. join each block with itself on neighbouring places: a phrase that starts at
   one place and one that starts at the next overlap in all but one word;
2. count the groups, first in the block, then over all blocks;
3. keep the frequent ones, and only their occurrences go into the next round.

What a block sends to the shuffle is one row for each different phrase in it,
so a phrase that fills a third of the corpus weighs no more than any other.

Texts are lower-cased (A to Z only) and split into pieces at punctuation and
line ends, pieces into words at spaces and tabs. No phrase crosses a piece.
Null and empty texts have no words; a null language is "und"; repeated
documents count as often as they occur.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq.llm.tables import dropped, stored
from sensorq.plans.joins import fits_broadcast, join_small

LONGEST = 4
LEAST = 30
#: A phrase is part of a longer one if that has this share of its occurrences, in percent.
INSIDE = 80
REPORTED = 2000
BLOCK_WORDS = 2_000_000
#: Frequent phrases of one length that are looked up in memory (some 30 bytes each); more are joined by a shuffle.
MOST_IN_MEMORY = 1_000_000
FLAT_ROWS = 50_000
#: A byte that UTF-8 never holds marks the ends of pieces.
END = b"\xff"
PIECES = bytes(255 if c in b".,;:!?\n\v\f\r" else 32 if c in b"\t " else c + 32 if 65 <= c <= 90 else c for c in range(256))


def marked_words(text: bytes | None) -> list[bytes]:
    """The words of a text, with END after each piece."""
    return ((text or b"").translate(PIECES) + END).replace(END, b" " + END + b" ").split()


class _Block:
    """Texts of one language as numbers of their words; 0 ends a piece."""

    def __init__(self):
        self.number = defaultdict()
        self.number.default_factory = self.number.__len__
        self.number[END]
        self.texts = []

    def add(self, text: bytes | None) -> int:
        words = marked_words(text)
        self.texts.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        return len(words)

    def row(self, block: int, lang: str) -> pa.RecordBatch:
        words = pa.array(list(self.number)[1:], pa.binary()).cast(pa.string())
        columns = [pa.array([block]), pa.array([lang]), pa.array([_packed(np.concatenate(self.texts))])]
        return pa.RecordBatch.from_arrays([*columns, _one_list(words)], ["block", "lang", "places", "words"])


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def occurrences(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The occurrence relation of single words: blocks of places, which hold numbers of the block's words."""

    def read(batches):
        number, held, size = TaskContext.get().partitionId() << 32, defaultdict(_Block), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                size += held[lang].add(text.as_py())
                if size >= block_words:
                    yield from (block.row(number + i, name) for i, (name, block) in enumerate(held.items()))
                    number, size = number + len(held), 0
                    held.clear()
        yield from (block.row(number + i, name) for i, (name, block) in enumerate(held.items()))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(read, "block long, lang string, places binary, words array<string>")


def _packed(places: np.ndarray) -> bytes:
    """Places as compressed bytes, high ones first, since most numbers are small."""
    return zstandard.compress(places.astype(">i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _places(row) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(row["places"].as_buffer()), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(">i4").ravel().astype(np.int32)


def _word_groups(row):
    """The words of a block and how often each occurs."""
    places = _places(row)
    return places, [row["words"].values] if "words" in row else [], np.bincount(places)[1:]


def _pair_groups(row):
    """A block joined with itself on neighbouring places: the new places, and both ids and the count of each pair."""
    places, ids = _places(row), row["ids"].values.to_numpy()
    both = np.flatnonzero((places[:-1] > 0) & (places[1:] > 0))
    width = len(ids) + 1
    pairs, which, counts = np.unique(places[both].astype(np.int64) * width + places[both + 1], return_inverse=True, return_counts=True)
    longer = np.zeros(len(places), np.int32)
    longer[both] = which + 1
    return longer, [pa.array(ids[pairs // width - 1]), pa.array(ids[pairs % width - 1])], counts


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _groups(blocks: DataFrame, grouped, keys: dict) -> DataFrame:
    """One row per block and different phrase in it: block, code (its number there), n and the phrase's keys."""

    def count(batches):
        for row in _rows(batches):
            _, columns, counts = grouped(row)
            size = len(counts)
            columns = [pa.array(np.arange(1, size + 1, dtype=np.int32)), pa.array(counts), *columns]
            owner = [pa.repeat(row[name], size) for name in ("block", "lang")]
            yield from pa.table([*owner, *columns], ["block", "lang", "code", "n", *keys]).to_batches(FLAT_ROWS)

    kinds = ", ".join(f"{name} {kind}" for name, kind in keys.items())
    return blocks.mapInArrow(count, f"block long, lang string, code int, n long, {kinds}")


def _joint_key(columns: list[pa.Array]) -> pa.Array:
    """One array to look phrases up by: words themselves, or both ids of a pair."""
    if len(columns) == 1:
        return columns[0]
    pairs = np.column_stack([column.to_numpy() for column in columns])
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(pairs), [None, pa.py_buffer(pairs.tobytes())])


def _kept(blocks: DataFrame, grouped, keys: dict, frequent: DataFrame) -> DataFrame:
    """The occurrence relation of the frequent phrases alone: places hold numbers into ids, or 0.

    Up to MOST_IN_MEMORY phrases are looked up where the blocks are. More are
    joined with the groups of all blocks, and each block with its own.
    """
    in_memory, known = fits_broadcast(frequent, MOST_IN_MEMORY), {}
    if in_memory:
        table = frequent.select("lang", "id", *keys).toArrow().combine_chunks()
        for lang in table["lang"].unique():
            own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            known[lang.as_py()] = _joint_key([own[k].combine_chunks() for k in keys]), own["id"].to_numpy()
    else:
        on = ["lang", *keys]
        kept = _groups(blocks, grouped, keys).join(frequent.select(*on, "id"), on)
        kept = kept.groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("kept"))
        blocks = blocks.drop("words").join(kept, "block")

    def keep(batches):
        for row in _rows(batches):
            places, columns, counts = grouped(row)
            if not in_memory:
                codes, ids = (row["kept"].values.field(i).to_numpy() for i in range(2))
            elif row["lang"].as_py() in known:
                phrases, ids = known[row["lang"].as_py()]
                found = pc.index_in(_joint_key(columns), value_set=phrases).fill_null(-1).to_numpy()
                codes, ids = np.flatnonzero(found >= 0) + 1, ids[found[found >= 0]]
            else:
                continue
            slot = np.zeros(len(counts) + 1, np.int32)
            slot[codes] = np.arange(1, len(codes) + 1)
            owner = [pa.repeat(row[name], 1) for name in ("block", "lang")]
            arrays = [*owner, pa.array([_packed(slot[places])]), _one_list(pa.array(ids))]
            yield pa.RecordBatch.from_arrays(arrays, ["block", "lang", "places", "ids"])

    return blocks.mapInArrow(keep, "block long, lang string, places binary, ids array<bigint>")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, block_words: int = BLOCK_WORDS):
    """(phrases of 1, 2, ... words that occur `least` times, words of each language).

    Phrases have lang, words (array), f, and for every place to cut them heads,
    the occurrences of their first 1, 2, ... words, and tails, those of their
    last 1, 2, ... words.
    """
    blocks = stored(occurrences(docs, block_words), "occurrences")
    grouped, keys = _word_groups, {"word": "string"}
    counted = stored(_groups(blocks, grouped, keys).groupBy("lang", "word").agg(F.sum("n").alias("f")), "words")
    n_words = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    none = F.array().cast("array<bigint>")
    frequent = counted.where(F.col("f") >= least).select("lang", F.array("word").alias("words"), "f", none.alias("heads"), none.alias("tails"), "word")
    phrases = []
    while True:
        frequent = stored(frequent.withColumn("id", F.monotonically_increasing_id()), "frequent-phrases")
        phrases.append(frequent.select("lang", "words", "f", "heads", "tails"))
        if len(phrases) == longest:
            dropped(blocks)
            return phrases, n_words
        longer = stored(_kept(blocks, grouped, keys, frequent), "occurrences")
        dropped(blocks)
        blocks, grouped, keys = longer, _pair_groups, {"left": "long", "right": "long"}
        counted = _groups(blocks, grouped, keys).groupBy(*keys).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
        left = frequent.select(F.col("id").alias("left"), F.struct("lang", "words", "f", "heads").alias("a"))
        right = frequent.select(F.col("id").alias("right"), F.struct("words", "f", "tails").alias("b"))
        frequent = counted.join(left, "left").join(right, "right").select(
            "a.lang",
            F.concat("a.words", F.slice("b.words", -1, 1)).alias("words"),
            "f",
            F.concat("a.heads", F.array("a.f")).alias("heads"),
            F.concat("b.tails", F.array("b.f")).alias("tails"),
            *keys,
        )


def _inner_phrases(words: str, length: int) -> F.Column:
    """All shorter phrases of two words or more inside one of `length` words."""
    return F.array(*[F.slice(words, start, size) for size in range(2, length) for start in range(1, length - size + 2)])


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, inside: int = INSIDE, best: int = REPORTED, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The `best` phrases of each language whose parts occur seldom without each other.

    A phrase that occurs a times is cut where a weighs least against its parts,
    which occur l and r times: score is 2,000,000 a / (l + r), rounded down.
    Phrases that mostly occur inside a longer one are left out.
    """
    phrases, n_words = frequent_phrases(docs, longest, least, block_words)
    scored, holders = [], []
    for length, found in enumerate(phrases[1:], 2):
        # Decimals, since the product may pass 64 bits.
        cuts = [F.struct(F.lit(k).alias("k"), F.col("heads")[k - 1].alias("l"), F.col("tails")[length - k - 1].alias("r")) for k in range(1, length)]
        rows = found.select("lang", "words", F.col("f").alias("a"), F.explode(F.array(*cuts)).alias("cut")).select("lang", "words", "a", "cut.*")
        rows = rows.withColumn("score", F.expr("(CAST(a AS DECIMAL(19, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(19, 0)) + r)"))
        weakest = F.min_by(F.struct("a", "l", "r", "score"), F.struct("score", "k")).alias("cut")
        scored.append(rows.groupBy("lang", "words").agg(weakest).select("lang", "words", "cut.*"))
        if length > 2:
            holders.append(found.select("lang", F.explode(_inner_phrases("words", length)).alias("words"), F.col("f").alias("longer")))
    candidates = scored[0]
    for more in scored[1:]:
        candidates = candidates.union(more)
    if holders:
        around = holders[0]
        for more in holders[1:]:
            around = around.union(more)
        around = around.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
        part = F.coalesce(100 * F.col("longer") >= inside * F.col("a"), F.lit(False))
        candidates = candidates.join(around, ["lang", "words"], "left").where(~part)
    candidates = candidates.withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return join_small(ranked, n_words, ["lang"]).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
