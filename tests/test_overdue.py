"""Overdue files do not depend on how the two streams are cut, restarted or retried."""

import datetime as dt
import os
import random

import pytest

from sensorq.streaming.deliveries import events, read_overdue, stream_overdue, write_overdue

D = dt.datetime
T0 = D(2024, 1, 1)
HOUR = dt.timedelta(hours=1)
ANNOUNCED = "file_name string, station_id long, Iterator int, landed_at timestamp, declared_rows long"
READ = "file_name string, landed_at timestamp, WS double"


def made_up_streams(seed):
    """Announcements and readings in order of landing; files come early, late, at the last moment, twice or never."""
    rng = random.Random(seed)
    announced, read = [], []
    for i in range(40):
        at = T0 + HOUR * rng.randint(0, 300)
        announced.append((f"f{i}", i, 1, at, rng.choice([None, 5])))
        for delay in rng.choice([[], [-30], [0], [24], [25], [90], [23, 60], [26, 70]]):
            read += [(f"f{i}", at + HOUR * delay, 1.0)] * 2
    read += [("unannounced", T0 + 5 * HOUR, 1.0), (None, T0 + 290 * HOUR, 1.0)]
    return sorted(announced, key=lambda r: r[3]), sorted(read, key=lambda r: r[1])


def plain_overdue(announced, read):
    passed = min(max(r[3] for r in announced), max(r[1] for r in read))
    late = set()
    for name, station, number, at, rows in announced:
        due = at + 24 * HOUR
        if due < passed and not any(f == name and landed <= due for f, landed, _ in read):
            late.add((name, station, number, rows, at, due))
    return late


def found(spark, ledger):
    rows = [tuple(r) for r in read_overdue(spark, ledger).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def cut(rows, cuts, rng):
    edges = [0, *sorted(rng.choices(range(len(rows) + 1), k=cuts - 1)), len(rows)]
    return [rows[a:b] for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize(("seed", "cuts"), [(1, 1), (1, 4), (2, 5)])
def test_any_cut_reports_the_same_files(spark, scratch_dir, seed, cuts):
    announced, read = made_up_streams(seed)
    rng = random.Random(cuts)
    for batch, (a, r) in enumerate(zip(cut(announced, cuts, rng), cut(read, cuts, rng))):
        rows = events(spark.createDataFrame(a, ANNOUNCED), spark.createDataFrame(r, READ))
        for _ in range(1 + (batch == cuts // 2)):
            write_overdue(rows, batch, scratch_dir)
    want = plain_overdue(announced, read)
    assert found(spark, scratch_dir) == want and len(want) > 3


def test_open_files_survive_restarts(spark, scratch_dir):
    path = lambda name: os.path.join(scratch_dir, name)
    seen = []
    steps = [([("a", T0), ("b", T0)], [("b", T0 + HOUR)]), ([("c", T0 + 25 * HOUR)], [("x", T0 + 24 * HOUR)]), ([], [("a", T0 + 30 * HOUR)])]
    for announced, read in steps:
        spark.createDataFrame([(f, 1, 1, at, None) for f, at in announced], ANNOUNCED).write.mode("append").parquet(path("manifest"))
        spark.createDataFrame([(f, at, None) for f, at in read], READ).write.mode("append").parquet(path("landing"))
        streams = [spark.readStream.schema(s).parquet(path(p)) for s, p in ((ANNOUNCED, "manifest"), (READ, "landing"))]
        stream_overdue(*streams, path("ledger"), path("checkpoint"), "available_now").awaitTermination()
        seen.append({r[0] for r in found(spark, path("ledger"))})
    assert seen == [set(), set(), {"a"}]
