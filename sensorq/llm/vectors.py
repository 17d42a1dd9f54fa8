"""Embedding columns: which rows count, samples to fit on, and arrays from Arrow."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> F.Column:
    """True for vectors that are not null, empty or zero and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sampled(df: DataFrame, vector: str, item: str, count: int) -> np.ndarray:
    """The vectors of the `count` rows with the lowest hash of item, the same in every run."""
    rows = df.select(vector, F.xxhash64(item, vector).alias("order")).orderBy("order").limit(count).collect()
    return np.array([row[0] for row in rows], np.float64)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
