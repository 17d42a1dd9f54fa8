"""Removing passages that repeat anywhere in a corpus, by prefix-free parsing.

A passage repeats if `window` of its bytes also start at another place. Every
window has a trigger: the place of its lowest rolling hash, which depends on
nothing but its own bytes. Neighbouring windows with one trigger make a phrase,
so neighbouring phrases overlap by a window less one byte, no window is split,
and equal stretches of text are parsed alike. The distinct phrases are the
dictionary, the documents as sequences of phrases the parse.

Corpus order is needed only as far as it tells which suffixes agree in their
first `window` bytes. The parse settles most of that: a phrase whose trigger
is unique repeats nowhere, and one that occurs twice repeats as a whole. What is
left are dictionary phrases that share a trigger but differ. For them alone,
suffixes are compared, each distinct phrase once, through fingerprints of
their first `window` bytes. Phrases of one trigger are compared together, unless
they are very many: then Spark counts their fingerprints.

All steps are joins and combining aggregates of small rows, so a passage in a
third of all documents gathers nowhere. Null texts are empty.
"""

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.tables import dropped, stored
from sensorq.plans.joins import join_small

WINDOW = 200
GRAM = 48
TRIGGER_PHRASES = 10_000
CHUNK = 1 << 17
MIX = np.uint64(0xD6E8FEB86659FD93)
BASE = 0x9E3779B97F4A7C15
SUFFIXES = {"trigger": "long", "doc": "long", "open": "boolean", "at": "array<int>", "marks": "array<long>"}
SUFFIX_TYPES = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int64()))
#: Low bits of a hash make room for its place, so that the lowest one names it.
PLACE = np.uint64((1 << 18) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POWER = _powers(BASE, CHUNK + 1024)
UNDO = _powers(pow(BASE, -1, 1 << 64), CHUNK + 1024)


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of which any stretch's polynomial hash is a difference."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * POWER[: len(data)], out=sums[1:])
    return sums


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def phrases(data: np.ndarray, window: int, gram: int):
    """Yield arrays (first window, last window, trigger hash, phrase hash) of a text's phrases."""
    for start in range(0, len(data) - window + 1, CHUNK):
        part = data[start : start + CHUNK + window - 1]
        sums = _sums(part)
        grams = _mixed((sums[gram:] - sums[:-gram]) * UNDO[: len(part) - gram + 1])
        lowest = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, span = window - gram + 1, 1
        while span * 2 <= width:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < width:
            lowest = np.minimum(lowest[: span - width], lowest[width - span :])
        trigger = (lowest & PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
        last = np.append(first[1:], len(trigger)) - 1
        whole = _mixed((sums[last + window] - sums[first]) * UNDO[first] + (last - first).astype(np.uint64))
        yield start + first, start + last, grams[trigger[first]], whole


def suffix_marks(data: np.ndarray, first: int, last: int, window: int) -> np.ndarray:
    """Fingerprints of the windows first..last of a text."""
    sums = _sums(data[first : last + window])
    count = last - first + 1
    return _mixed((sums[window : window + count] - sums[:count]) * UNDO[:count])


def _parsed(docs: DataFrame, window: int, gram: int) -> DataFrame:
    fields = ["doc", "first", "last", "trigger", "phrase"]

    def parse(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"].to_pylist(), batch["bytes"], strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for first, last, trigger, whole in phrases(data, window, gram):
                    found.append((np.full(len(first), doc), first, last, trigger.view(np.int64), whole.view(np.int64)))
            if found:
                columns = [np.concatenate(column) for column in zip(*found, strict=True)]
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], fields)

    return docs.mapInArrow(parse, "doc long, first int, last int, trigger long, phrase long")


def _suffixes(docs: DataFrame, dictionary: DataFrame, window: int) -> DataFrame:
    """Fingerprints of the windows of dictionary phrases, read from the text where each was first seen.

    One row holds those of one phrase.
    """
    entry = F.struct("first", "last", "trigger", "open")
    wanted = dictionary.select("seen.*", "trigger", (F.col("times") == 1).alias("open"))
    wanted = wanted.groupBy("doc").agg(F.collect_set(entry).alias("entries"))

    def marks(batches):
        for batch in batches:
            found = []
            for doc, text, entries in zip(batch["doc"].to_pylist(), batch["bytes"], batch["entries"].to_pylist(), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for e in entries:
                    own = suffix_marks(data, e["first"], e["last"], window)
                    at = np.arange(e["first"], e["last"] + 1, dtype=np.int32)
                    found.append((e["trigger"], doc, e["open"], at, own.view(np.int64)))
            if found:
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), SUFFIX_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, list(SUFFIXES))

    kinds = ", ".join(f"{name} {kind}" for name, kind in SUFFIXES.items())
    return docs.join(wanted, "doc").select("doc", "bytes", "entries").mapInArrow(marks, kinds)


def _matches(rows: pa.Table) -> pa.RecordBatch:
    """Ranges of windows of open phrases whose fingerprint another phrase has too."""
    sizes = pc.list_value_length(rows["marks"]).to_numpy()
    marks = rows["marks"].combine_chunks().flatten().to_numpy()
    at = rows["at"].combine_chunks().flatten().to_numpy()
    _, same, times = np.unique(marks, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    hit = (times[same] > 1) & rows["open"].to_numpy()[row]
    row, at = row[hit], at[hit]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(at)), bool), (np.diff(at) != 1) | (np.diff(row) != 0))))
    ends = np.append(starts[1:], len(at))[: len(starts)] - 1
    columns = [pa.array(rows["doc"].to_numpy()[row[starts]]), pa.array(at[starts]), pa.array(at[ends])]
    return pa.RecordBatch.from_arrays(columns, ["doc", "first", "last"])


def _matched(batches):
    """Matches of sorted suffix rows; phrases that share a trigger are compared together."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        trigger = rows["trigger"].to_numpy()
        done = int(np.argmax(trigger == trigger[-1])) if len(rows) else 0
        if done:
            yield _matches(rows.slice(0, done))
        held = rows.slice(done)
    if held is not None and len(held):
        yield _matches(held)


def _counted(suffixes: DataFrame) -> DataFrame:
    """The same matches, window by window, for triggers with more phrases than one task should hold."""
    windows = suffixes.select("trigger", "doc", "open", F.explode(F.arrays_zip("at", "marks")).alias("window"))
    windows = stored(windows.select("trigger", "doc", "open", "window.at", F.col("window.marks").alias("mark")), "frequent-windows")
    repeated = windows.groupBy("trigger", "mark").count().where("count > 1").select("trigger", "mark")
    found = join_small(windows.where("open"), stored(repeated, "frequent-marks"), ["trigger", "mark"], "inner")
    return found.select("doc", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Rows (doc, first, last): windows first..last of a document's bytes also start elsewhere.

    docs has doc, a key of the row, and bytes.
    """
    parse = stored(_parsed(docs, window, gram), "parse")
    triggers = parse.groupBy("trigger").agg(F.count("*").alias("n"), F.min("phrase").alias("a"), F.max("phrase").alias("b"))
    triggers = triggers.where("n > 1").select("trigger", (F.col("a") != F.col("b")).alias("varied"))
    triggers = stored(triggers, "shared-triggers")
    shared = stored(parse.join(triggers, "trigger"), "shared-phrases")
    dropped(parse)
    varied = shared.where("varied")
    seen = F.min(F.struct("doc", "first", "last")).alias("seen")
    dictionary = stored(varied.groupBy("trigger", "phrase").agg(F.count("*").alias("times"), seen), "dictionary")
    frequent = dictionary.groupBy("trigger").count().where(F.col("count") > TRIGGER_PHRASES).select("trigger")
    frequent = stored(frequent, "frequent-triggers")
    few = dictionary.join(frequent, "trigger", "left_anti")
    suffixes = _suffixes(docs, few, window).repartition("trigger").sortWithinPartitions("trigger")
    matched = stored(suffixes.mapInArrow(_matched, "doc long, first int, last int"), "matched-suffixes")
    whole = varied.join(dictionary.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"])
    ranges = [rows.select("doc", "first", "last") for rows in (shared.where("NOT varied"), whole, matched)]
    if not frequent.isEmpty():
        ranges.append(_counted(_suffixes(docs, dictionary.join(frequent, "trigger", "left_semi"), window)))
    return reduce(DataFrame.union, ranges)


def without_ranges(data: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> tuple[bytes, int]:
    """The bytes that no window of the ranges covers, and the number of runs removed."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + window, -1)
    covered = np.cumsum(edges[:-1]) > 0
    runs = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
    return data[~covered].tobytes(), runs


def unrepeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, bytes, kept bytes and n_spans of every document (doc_id, text), without repeated passages."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("bytes")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), text)
    ranges = repeated_windows(keyed.select("doc", "bytes"), window)
    ranges = stored(ranges.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "repeated-windows")

    def cut(batches):
        for batch in batches:
            kept, spans = [], []
            for text, found in zip(batch["bytes"], batch["ranges"], strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if found.is_valid:
                    first, last = (c.to_numpy().astype(np.int64) for c in found.values.flatten())
                    left, runs = without_ranges(data, first, last, window)
                else:
                    left, runs = data.tobytes(), 0
                kept.append(left)
                spans.append(runs)
            columns = [batch["doc_id"], batch["bytes"], pa.array(kept, pa.binary()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "bytes", "kept", "n_spans"])

    joined = keyed.join(ranges, "doc", "left").select("doc_id", "bytes", "ranges")
    return joined.mapInArrow(cut, "doc_id long, bytes binary, kept binary, n_spans long")


def repeat_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the bytes it has, how many are removed in how many runs, and a digest of the rest."""
    size = F.octet_length("bytes").cast("long")
    removed = size - F.octet_length("kept")
    return unrepeated(docs, window).select(
        "doc_id", size.alias("n_bytes"), removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
