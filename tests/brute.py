"""Plain-Python versions of the series rules, used as a second route in tests."""

from collections import defaultdict


def series_key(row):
    return (row["date_time"], row["landed_at"], row["file_name"])


def full_series_key(measures):
    """Series order with every tie-break: event time, landing time, file name,
    then the labels and the measures, nulls first and NaN after numbers."""

    def part(v):
        if v is None:
            return (0,)
        if isinstance(v, float) and v != v:
            return (1, 1)
        return (1, 0, v)

    def key(row):
        return (*series_key(row), *[part(row[c]) for c in ("date", "time", *measures)])

    return key


def impute_rows(rows, measures, key="station_id", order_key=series_key):
    """Apply the three-tier rule to a list of dict rows; returns new dicts."""
    out = [dict(r) for r in rows]
    groups = defaultdict(list)
    for i, r in enumerate(out):
        if r["date_time"] is not None:
            groups[r[key]].append(i)
    for idx in groups.values():
        idx.sort(key=lambda i: order_key(rows[i]))
        hours = [(rows[i]["date_time"].date(), rows[i]["date_time"].hour) for i in idx]
        for m in measures:
            x = [rows[i][m] for i in idx]
            p = [x[j] if x[j] is not None else (x[j - 1] if j > 0 else None) for j in range(len(x))]
            end = {}
            first = {}
            for j, h in enumerate(hours):
                end[h] = j
                first.setdefault(h, j)
            for j, i in enumerate(idx):
                h = hours[j]
                val = p[j]
                if val is None:
                    val = p[end[h]]
                if val is None and first[h] > 0:
                    val = p[first[h] - 1]
                out[i][m] = val
    return out
