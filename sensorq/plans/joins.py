"""Join planning: broadcast a side only when its size is proven small.

A broadcast that grows with the data eventually exhausts executor memory. The
dimension sides here are checked with a row count (a cheap aggregate on a
small table) before the broadcast hint is given; beyond the bound the join is
left to the optimizer, which shuffles both sides and may still switch to a
broadcast at run time from measured sizes (adaptive execution).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast on request. Dimension rows here are < 200 bytes.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when df has at most max_rows rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS):
    """Join big with small, broadcasting small only when proven small."""
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on, how)
