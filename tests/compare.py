"""Comparing Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("readings", "deliveries", "stations", "sites", "limits")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.7g}")
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0].lower() for d in cur.description]
    assert len(names) == len(cols), (names, cols)
    # DuckDB folds name case ("Date" and "date" clash), so columns go by position.
    assert names == [c.lower() for c in cols] or len(set(names)) < len(names), (names, cols)
    idx = range(len(cols))
    return [tuple(canon(row[i]) for i in idx) for row in cur.fetchall()]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def same_rows(got, want):
    """True when both lists hold the same rows, floats compared loosely.

    Rows first match exactly (floats kept to 7 digits); otherwise both sides
    are sorted on their non-float columns and compared pairwise, which
    tolerates last-digit differences from summation order.
    """
    if Counter(got) == Counter(want):
        return True
    if len(got) != len(want):
        return False

    def key(r):
        return tuple((v is None, "" if isinstance(v, float) else repr(v)) for v in r)

    a, b = sorted(got, key=key), sorted(want, key=key)
    return all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))
