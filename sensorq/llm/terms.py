"""Terms of a text: runs of ASCII letters and digits and of all characters outside ASCII."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _folded(byte: int) -> int:
    if byte >= 0x80:
        return byte
    return ord(chr(byte).lower() if chr(byte).isalnum() else " ")


#: What each byte of UTF-8 text becomes: A to Z in lower case, every other ASCII separator a space.
FOLDED = bytes(map(_folded, range(256)))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of UTF-8 text in order; null has none."""
    return text.translate(FOLDED).split() if text else []


def in_blocks(items: DataFrame, size: str, most: int):
    """Yield the rows of a small table as lists, each of about `most` in total of the column size.

    One block at a time reaches the driver, however large the table is.
    """
    total = items.agg(F.sum(size)).first()[0] or 0
    blocks = -(-total // most)
    part = F.pmod(F.xxhash64(*items.columns), F.lit(blocks))
    for number in range(blocks):
        yield items.where(part == number).collect()
