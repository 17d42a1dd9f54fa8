"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Sources get word budgets by their weights. A source whose budget exceeds its
own words is repeated: complete passes over all its documents come first, and
the rest of the budget goes to documents in the order of exponential keys
-ln(u) / w, where u is a hash of the document and w its quality weight, so
that good documents come early more often. The last document is cut at the
budget.

The order never needs one source in one place. Word sums of key ranges tell
in which range the budget of a source ends; only that range is sorted, and the
result is one cut key for each source, with which every document decides alone.

Texts without words take part with size 0 and are never taken. A null source
is a source of its own. Copies of one row with equal ids share a key and the
words left at it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq.llm.tables import stored
from sensorq.plans.joins import join_small

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
KEY_RANGES = 4096


def word_count(text) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def first_words(text, count) -> F.Column:
    """The text up to the end of its count-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), count.cast("int")), "")


def quality_weight(text) -> F.Column:
    """Share of letters among a text's characters, from 0.05 to 1: symbol noise comes late."""
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return F.coalesce(F.greatest(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)), F.lit(0.05))


def sampling_key(weight: F.Column, *identity: str, seed: int = 0) -> F.Column:
    """An exponential key of rate weight, the same for the same row in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Word targets of sources (columns source, source_size).

    Weights repeat over the sources in code point order, null last. All targets
    together are share times all words; none exceeds repeats times its source,
    and what a full source leaves goes to the others by weight. sizes has one
    row per source, so its windows are small.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    caps = sizes.select(
        "source",
        "source_size",
        F.get(cycle, place % len(weights)).alias("weight"),
        (F.col("source_size") * F.lit(float(repeats))).alias("cap"),
        (F.sum("source_size").over(everything) * F.lit(float(share))).alias("total"),
    )
    # Sources fill up in the order of cap / weight. If all before one are full,
    # the rest gets `level` words per weight; the highest such level is the true one.
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("level", (F.col("total") - before) / open_weight)
    target = F.least("cap", F.col("weight") * F.greatest(F.max("level").over(everything), F.lit(0.0)))
    return levels.select("source", "source_size", target.alias("target"))


def key_ranges(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Rows of the sources with words left after their full passes, each with the range its key lies in.

    The mean key of a source tells how far its keys reach, so that its
    documents spread over the ranges whatever their quality weights are.
    """
    wanted = budgets.where("rest > 0").select(F.col("source").alias("budget_source"), "rest", "mean_key")
    rows = join_small(sized.select("source", "key", "size"), wanted, F.col("source").eqNullSafe(F.col("budget_source")), "inner")
    place = F.floor((1 - F.exp(-F.col("key") / F.col("mean_key"))) * KEY_RANGES)
    return rows.select("budget_source", "rest", "key", "size", F.least(place, F.lit(KEY_RANGES - 1)).alias("key_range"))


def _cuts(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source with words left after its full passes, the key at which they end."""
    keyed = key_ranges(sized, budgets)
    ranges = keyed.groupBy("budget_source", "rest", "key_range").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("budget_source").orderBy("key_range")
    ranges = ranges.withColumn("before", F.sum("words").over(running) - F.col("words"))
    last = ranges.where("before < rest AND before + words >= rest")
    last = last.select(F.col("budget_source").alias("last_source"), F.col("key_range").alias("last_range"), (F.col("rest") - F.col("before")).alias("left"))
    inside = F.col("budget_source").eqNullSafe(F.col("last_source")) & (F.col("key_range") == F.col("last_range"))
    keys = join_small(keyed, last, inside, "inner").groupBy("budget_source", "left", "key")
    keys = keys.agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    ordered = Window.partitionBy("budget_source").orderBy("key")
    keys = keys.withColumn("before", F.sum("words").over(ordered) - F.col("words"))
    return keys.where("before < left AND before + words >= left").select(
        "budget_source", F.col("key").alias("cut_key"), F.floor((F.col("left") - F.col("before")) / F.col("copies")).alias("cut_words")
    )


def source_budgets(sized: DataFrame, **targets) -> DataFrame:
    """One row per source of sized (source, size, key): its target, full passes, and where the rest ends."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = source_targets(sizes, **targets).withColumn("passes", passes.cast("long"))
    budgets = budgets.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    means = sized.groupBy(F.col("source").alias("mean_source")).agg(F.avg("key").alias("mean_key"))
    budgets = stored(budgets.join(means, F.col("source").eqNullSafe(F.col("mean_source"))).drop("mean_source"), "source-budgets")
    cuts = _cuts(sized, budgets)
    mine = F.col("source").eqNullSafe(F.col("budget_source"))
    return stored(budgets.join(cuts, mine, "left").drop("budget_source", "rest", "mean_key"), "source-cuts")


def with_taken(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """sized with source_size, target and taken, the words the mix takes of each row."""
    budgets = budgets.withColumnRenamed("source", "budget_source")
    joined = join_small(sized, budgets, F.col("source").eqNullSafe(F.col("budget_source")))
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.least("cut_words", "size")
    )
    taken = F.col("passes") * F.col("size") + F.coalesce(part, F.lit(0))
    return joined.withColumn("taken", taken.cast("long")).drop("budget_source", "passes", "cut_key", "cut_words")


def sized_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size in words and sampling key of each document."""
    key = sampling_key(quality_weight(F.col("text")), "doc_id", "text", seed=seed)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))


def mixed_sizes(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """For each document its size, its source's size and target, and the words taken."""
    sized = stored(sized_documents(docs, seed), "sized-documents")
    return with_taken(sized, source_budgets(sized, **targets)).drop("source", "key")


def mixed_documents(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mix itself: one row for each time that a document is taken.

    Columns stay as they are; only the text of the one document at which a
    source's budget ends is cut, after the last word that fits.
    """
    budgets = source_budgets(stored(sized_documents(docs, seed), "sized-documents"), **targets)
    key = sampling_key(quality_weight(F.col("text")), "doc_id", "text", seed=seed)
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), key.alias("key"))
    taken = with_taken(rows, budgets).where("taken > 0")
    copies = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)
    copied = taken.select("row", "size", "taken", F.explode(copies).alias("copy"))
    words = F.least("size", F.col("taken") - F.col("copy") * F.col("size"))
    text = F.when(words == F.col("size"), F.col("row.text")).otherwise(first_words(F.col("row.text"), words))
    return copied.select(F.col("row").withField("text", text).alias("row")).select("row.*")
