"""Finding and removing benchmark passages in training texts with a suffix automaton.

The words of all test items make one automaton, whose states are the sets of
item passages that end at the same places. A text's words are streamed through
it. At every word the automaton knows the longest passage of an item that ends
there; where that is `window` words long or more, the last `window` words are a
window of some item. Items with fewer words count as one window.

Words are terms as in sensorq.llm.terms. Null and empty texts have none and
stay as they are. Items without words match nothing; items without an id match
but are not listed. Repeated rows are treated alike, each on its own.
"""

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq.llm.tables import stored
from sensorq.llm.terms import FOLDED, in_blocks, terms

WINDOW = 10
#: Text of the items in one automaton, which takes some hundred times that in a worker's memory.
ITEM_BYTES = 2_000_000
FOUND = "struct<n_words: bigint, first: array<int>, last: array<int>, items: array<string>>"
FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()), ("first", pa.list_(pa.int32())), ("last", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
)


class PassageAutomaton:
    """All passages of several items, each given as (id, words)."""

    def __init__(self, items, window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        for _, words in items:
            for word in words:
                self.number.setdefault(word, len(self.number))
        self.step: dict[int, int] = {}
        self.longest, self.shorter, self._next = [0], [-1], [[]]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extended(state, self.number[word])
        self._next = None
        #: By state, the windows that are among its passages: (length, ids of the items).
        self.ends: dict[int, dict[int, set]] = {}
        for item, words in items:
            length = min(window, len(words))
            for state, matched in self._states(words):
                if matched >= length > 0:
                    while self.longest[self.shorter[state]] >= length:
                        state = self.shorter[state]
                    self.ends.setdefault(state, {}).setdefault(length, set()).add(item)
        #: By state, the length of the shortest window that ends where its passages end.
        self.least = [1 << 60] * len(self.longest)
        for state in sorted(range(1, len(self.longest)), key=self.longest.__getitem__):
            own = min(self.ends.get(state, ()), default=1 << 60)
            self.least[state] = min(own, self.least[self.shorter[state]])

    def _key(self, state: int, word: int) -> int:
        return state * len(self.number) + word

    def _new(self, length: int, shorter: int, after: list[int]) -> int:
        self.longest.append(length)
        self.shorter.append(shorter)
        self._next.append(after)
        return len(self.longest) - 1

    def _extended(self, state: int, word: int) -> int:
        """The state of a passage of `state` followed by word, which is added if it is new."""
        known = self.step.get(self._key(state, word))
        if known is not None:
            return self._exactly(state, word, known)
        new = self._new(self.longest[state] + 1, 0, [])
        while state >= 0 and self._key(state, word) not in self.step:
            self.step[self._key(state, word)] = new
            self._next[state].append(word)
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._exactly(state, word, self.step[self._key(state, word)])
        return new

    def _exactly(self, state: int, word: int, target: int) -> int:
        """target, or a part split off it that holds no longer passages than those of state with word."""
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        part = self._new(length, self.shorter[target], list(self._next[target]))
        for after in self._next[target]:
            self.step[self._key(part, after)] = self.step[self._key(target, after)]
        self.shorter[target] = part
        while state >= 0 and self.step.get(self._key(state, word)) == target:
            self.step[self._key(state, word)] = part
            state = self.shorter[state]
        return part

    def _states(self, words):
        """Yield, for each word, the state and length of the longest passage that ends there."""
        step, longest, shorter, size = self.step, self.longest, self.shorter, len(self.number)
        state = matched = 0
        for word in map(self.number.get, words):
            if word is None:
                state = matched = 0
            else:
                while (after := step.get(state * size + word)) is None:
                    state = shorter[state]
                    matched = longest[state]
                state = after
                matched += 1
            yield state, matched

    def found(self, words) -> tuple[list[tuple[int, int]], set]:
        """(first, last) of the stretches of words covered by windows, and the ids of their items."""
        least, spans, items = self.least, [], set()
        for at, (state, matched) in enumerate(self._states(words)):
            if matched < least[state]:
                continue
            first = at + 1
            while state > 0:
                for length, ids in self.ends.get(state, {}).items():
                    if length <= matched:
                        first = min(first, at + 1 - length)
                        items |= ids
                state = self.shorter[state]
            spans.append((first, at))
        return joined(spans), items


def joined(spans) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


@lru_cache(maxsize=1)
def _automaton(items: tuple, window: int) -> PassageAutomaton:
    return PassageAutomaton([(item, terms(text)) for item, text in items], window)


def _found_in(items: tuple, window: int):
    """Column function: what a text and earlier findings in it have of these items."""

    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        automaton = _automaton(items, window)
        rows = []
        for text, before in zip(texts.cast(pa.binary()), earlier, strict=True):
            words = terms(text.as_py())
            spans, ids = automaton.found(words)
            if before.is_valid:
                known = before.as_py()
                spans = joined([*spans, *zip(known["first"], known["last"], strict=True)])
                ids |= set(known["items"])
            rows.append((len(words), [s[0] for s in spans], [s[1] for s in spans], sorted(ids - {None})))
        columns = list(zip(*rows, strict=True)) or [()] * len(FOUND_TYPE)
        arrays = [pa.array(c, field.type) for c, field in zip(columns, FOUND_TYPE, strict=True)]
        return pa.StructArray.from_arrays(arrays, fields=list(FOUND_TYPE))

    return F.arrow_udf(find, FOUND)


def with_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, name: str = "passages") -> DataFrame:
    """docs (text and others) with what each text has of the items (item_id, text).

    The column `name` holds n_words, the word positions first and last of the
    stretches covered, and the sorted ids, as text, of the items found. Test
    items are few next to the corpus; should they need several automatons, the
    corpus is read once for each.
    """
    wanted = items.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL")
    wanted = wanted.withColumn("bytes", F.octet_length("text"))
    rows = docs.select(F.struct("*").alias("row"), "text", F.lit(None).cast(FOUND).alias("found"))
    blocks = in_blocks(wanted, "bytes", ITEM_BYTES)
    block = next(blocks, [])
    while True:
        chosen = tuple(sorted({(r.item, r.text.encode()) for r in block}, key=lambda p: (p[0] or "", p[1])))
        rows = rows.withColumn("found", _found_in(chosen, window)("text", "found"))
        if (block := next(blocks, None)) is None:
            return rows.select(F.col("row").withField(name, F.col("found")).alias("row")).select("row.*")
        rows = stored(rows, "passages")


def covered_words(passages) -> F.Column:
    """How many words the stretches found cover."""
    lengths = F.zip_with(passages["last"], passages["first"], lambda last, first: (last - first + 1).cast("long"))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)


def _without(texts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    kept = []
    for text, starts, ends in zip(texts.cast(pa.binary()), first, last, strict=True):
        text, at = text.as_py(), 0
        if starts.as_py():
            places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLDED))]
            parts = []
            for a, b in zip(starts.as_py(), ends.as_py(), strict=True):
                parts.append(text[at : places[a][0]])
                at = places[b][1]
            text = b"".join([*parts, text[at:]])
        kept.append(text)
    return pa.array(kept, pa.binary()).cast(pa.string())


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = 0.5) -> DataFrame:
    """docs with the passages of items cut out of text.

    Documents of which more than the share most_covered is covered go as a
    whole. All columns stay; a null text stays null.
    """
    found = with_passages(docs.select(F.struct("*").alias("row"), "text"), items, window)
    passages = F.col("passages")
    left = found.where(covered_words(passages) <= most_covered * passages["n_words"])
    text = F.arrow_udf(_without, "string")("text", passages["first"], passages["last"])
    return left.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document its words, those inside item passages, and the number and a digest of the items found."""
    found = with_passages(docs.select("doc_id", "text"), items, window).select("doc_id", "passages.*", covered_words(F.col("passages")).alias("n_hit"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
