"""Restated fills against plain rebuilds of the whole target at every midnight."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from brute import full_series_key, impute_rows
from compare import canon
from sensorq import jobs
from sensorq.schema import MEASURES, TEXT_MEASURES

D = dt.datetime
DAY = dt.timedelta(days=1)


def number(m, value):
    if m not in TEXT_MEASURES or value is None:
        return canon(value)
    try:
        return canon(float(value.strip(" ").removesuffix("<").replace(",", "")))
    except ValueError:
        return None


def plain_restated(rows):
    """rows: dicts in any order; identical copies keep the order given."""
    rows = sorted((dict(r, place=i) for i, r in enumerate(rows)), key=lambda r: r["place"])
    tie = full_series_key(MEASURES)
    order = lambda r: (*tie(r), r["place"])
    midnight = lambda r: r["landed_at"].replace(hour=0, minute=0, second=0, microsecond=0) + DAY
    final = {r["place"]: r for r in impute_rows(rows, MEASURES, order_key=order)}
    found = Counter()
    for rebuild in {midnight(r) for r in rows}:
        for new in impute_rows([r for r in rows if r["landed_at"] < rebuild], MEASURES, order_key=order):
            old = rows[new["place"]]
            if midnight(old) == rebuild:
                for m in MEASURES:
                    last = final[old["place"]][m]
                    if old[m] is None and canon(new[m]) != canon(last):
                        found[old["station_id"], old["file_name"], old["landed_at"], old["date_time"], m, rebuild, number(m, new[m]), number(m, last)] += 1
    return found


def bag(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables_match_plain_rebuilds(spark, data_root, name):
    root = os.path.join(data_root, name)
    stations = defaultdict(list)
    for r in jobs.normalize(spark, root).collect():
        stations[r.station_id].append(r.asDict())
    want = sum(map(plain_restated, stations.values()), Counter())
    assert bag(jobs.restated_fills(spark, root)) == want
    assert want or name != "odd"
