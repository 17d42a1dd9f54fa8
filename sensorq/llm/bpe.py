"""Encoding whole texts with a byte-pair tokenizer, and decoding them again.

White space never joins a token here, so a text is encoded piece by piece, and
a piece that occurs again costs a lookup. A long run without white space is
encoded by tree concatenation: its halves are encoded side by side, and a
window around the join is encoded again, wider each time, until it shares
tokens with both halves. Every neighbouring pair of the joined tokens then
stands in the encoding of one stretch of text, which for byte-pair merges
makes the whole equal to encoding the run at once.

Null and empty texts have no tokens and decode to the empty text. Special
tokens' own strings in a text become those tokens, as in the tokenizers library.
"""

import hashlib
import json
import os
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

RUN_CHARS = 1024
WINDOW_CHARS = 32
KNOWN_PIECES = 300_000
#: Texts whose tokens are handed over at once, since they take several times the texts' room.
TOGETHER = 500
#: Visible ASCII and Latin letters whose lower case is one letter, with white space.
PLAIN = re.compile("[\\t\\n\\r -~À-įĲ-ňŊ-ž]*")
SPACES = re.compile("[\\t\\n\\r ]+")
#: How word tokenizers split, and the same for lowered plain texts with the common case first.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS = "a-zß-öø-ž"
PLAIN_PIECES = re.compile(f"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\\s0-9{LETTERS}]+")
ENCODED = "struct<n_tokens: bigint, ids: string, decoded: string>"
CODED_FIELDS = ("n_tokens", "ids", "decoded")
CODED_TYPE = pa.struct(list(zip(CODED_FIELDS, (pa.int64(), pa.string(), pa.string()), strict=True)))


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _tokens(encoding, start: int = 0) -> list[tuple[int, int, int]]:
    """(id, start, end) of each token, in characters of the whole run."""
    return [(i, a + start, b + start) for i, (a, b) in zip(encoding.ids, encoding.offsets, strict=True)]


def _joined(tokenizer: Tokenizer, text: str, left: list, right: list, low: int, middle: int, high: int) -> list:
    """Tokens of text[low:high] from those of its halves."""
    width = WINDOW_CHARS
    while True:
        start, end = max(low, middle - width), min(high, middle + width)
        window = _tokens(tokenizer.encode(text[start:end], add_special_tokens=False), start)
        if start == low and end == high:
            return window
        place = {token: i for i, token in enumerate(window)}
        # The window's first and last tokens may owe their form to its edges.
        enters = next((i for i, t in enumerate(left) if t[1] > start and 0 < place.get(t, 0)), None)
        leaves = next((i for i in range(len(right) - 1, -1, -1) if right[i][2] < end and right[i] in place), None)
        if start == low:
            enters, first = 0, 0
        elif enters is not None:
            first = place[left[enters]]
        if end == high:
            leaves, last = len(right), len(window)
        elif leaves is not None:
            last = place[right[leaves]]
        if enters is not None and leaves is not None and first < last:
            return left[:enters] + window[first:last] + right[leaves:]
        width *= 2


def encode_run(tokenizer: Tokenizer, text: str, leaf: int = RUN_CHARS) -> list[int]:
    """Token ids of a text without white space, by tree concatenation."""
    cuts = [0, len(text)]
    while cuts[1] > leaf:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts[:-1], cuts[1:], strict=True))})
    encodings = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], add_special_tokens=False)
    parts = [(a, b, _tokens(e, a)) for a, b, e in zip(cuts[:-1], cuts[1:], encodings, strict=True)]
    while len(parts) > 1:
        paired = [
            (low, high, _joined(tokenizer, text, left, right, low, middle, high))
            for (low, middle, left), (_, high, right) in zip(parts[::2], parts[1::2], strict=False)
        ]
        parts = paired + parts[2 * len(paired) :]
    return [token[0] for token in parts[0][2]]


class TextCoder:
    """Encodes texts piece by piece and remembers the pieces.

    A piece is what the tokenizer's own pattern splits off. Texts of plain
    Latin characters, where normalizing only lowers the case, are split here,
    and each new piece goes straight to the merges. In other texts a piece is
    what stands between white space, and the tokenizer does both itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        pattern = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = PLAIN_PIECES if pattern == WORD_PIECES else regex.compile(pattern)
        self.to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain: tuple[dict, dict] = {}, {}
        self.other: tuple[dict, dict] = {}, {}

    def _merged(self, piece: str) -> tuple[str, str]:
        if len(piece) > RUN_CHARS:
            return self._encoded(piece)
        mapped = piece if piece.isascii() else self.to_bytes.pre_tokenize_str(piece)[0][0]
        tokens = self.model.tokenize(mapped)
        if len(tokens) == 1:
            return str(tokens[0].id), tokens[0].value
        return " ".join([str(t.id) for t in tokens]), " ".join([t.value for t in tokens])

    def _encoded(self, word: str) -> tuple[str, str]:
        long = len(word) > RUN_CHARS
        ids = encode_run(self.tokenizer, word) if long else self.tokenizer.encode(word, add_special_tokens=False).ids
        return " ".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)

    def code(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, their ids joined by spaces, and the decoded text."""
        text = text or ""
        if PLAIN.fullmatch(text) and "<|" not in text:
            (ids, decoded), learn, pieces = self.plain, self._merged, self.split.findall(text.lower())
        else:
            (ids, decoded), learn, pieces = self.other, self._encoded, SPACES.split(text)
        if len(ids) > KNOWN_PIECES:
            ids.clear()
            decoded.clear()
        for piece in set(pieces).difference(ids):
            ids[piece], decoded[piece] = learn(piece)
        numbers = " ".join(filter(None, map(ids.__getitem__, pieces)))
        again = " ".join(filter(None, map(decoded.__getitem__, pieces)))
        return (numbers.count(" ") + 1 if numbers else 0), numbers, again


@lru_cache(maxsize=2)
def _coder(definition: str) -> TextCoder:
    return TextCoder(definition)


def with_tokens(docs: DataFrame, definition: str, text: str = "text", name: str = "tokens") -> DataFrame:
    """docs with a struct of n_tokens, ids and decoded for each text."""
    rest = docs.drop(name)

    def code(batches):
        coder = _coder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                rows = [dict(zip(CODED_FIELDS, coder.code(t.as_py()), strict=True)) for t in part[text]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, CODED_TYPE)], [*part.schema.names, name])

    return rest.mapInArrow(code, StructType([*rest.schema.fields, StructField(name, DataType.fromDDL(ENCODED))]))


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids and of the decoded text of each document."""

    def digests(texts: pa.Array) -> pa.Array:
        coder = _coder(definition)
        counts, ids, decoded = [], [], []
        for text in texts:
            count, numbers, again = coder.code(text.as_py())
            counts.append(count)
            ids.append(hashlib.sha256(numbers.encode()).hexdigest())
            decoded.append(hashlib.sha256(again.encode()).hexdigest())
        columns = [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    kind = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    return docs.select("doc_id", F.arrow_udf(digests, kind)("text").alias("coded")).select("doc_id", "coded.*")
