"""The gapless series against a plain merge, on whole small tables and hand-made rows."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute import impute_rows
from compare import canon
from sensorq import jobs
from sensorq.schema import MEASURES, TEXT_MEASURES

D = dt.datetime
SLOT = dt.timedelta(minutes=15)


def order_of(value):
    """Numbers in order with NaN last; text by code point."""
    return (value != value, value)


def slot_of(ts):
    return ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0)


def plain_series(staged, cards, offsets):
    """(station, slot) -> measures and counts, from lists of dicts."""
    found = defaultdict(list)
    spans = defaultdict(list)
    for r in staged:
        if r["date_time"]:
            spans[r["station_id"]].append(slot_of(r["date_time"]))
            for m in MEASURES:
                if r[m] is not None:
                    found[r["station_id"], slot_of(r["date_time"]), m].append((1, r["landed_at"], r["file_name"], order_of(r[m])))
    for r in cards:
        if r["site_id"] in offsets:
            slot = slot_of(r["logged_at"] + offsets[r["site_id"]])
            for m in MEASURES:
                if r[m] is not None:
                    found[r["station_id"], slot, m].append((0, r["read_out_at"], "", order_of(r[m])))
    rows = []
    for station, slots in spans.items():
        slot = min(slots)
        while slot <= max(slots):
            row = {"station_id": station, "date_time": slot, "landed_at": slot, "file_name": "", "n_feed": 0, "n_card": 0}
            for m in MEASURES:
                best = max(found.get((station, slot, m), ()), default=None)
                row[m] = best and best[3][1]
                if best:
                    row["n_feed" if best[0] else "n_card"] += 1
            rows.append(row)
            slot += SLOT
    out = {}
    for r in impute_rows(rows, MEASURES):
        n_imputed = sum(r[m] is not None for m in MEASURES) - r["n_feed"] - r["n_card"]
        out[r["station_id"], r["date_time"]] = (*[canon(r[m]) for m in MEASURES], r["n_feed"], r["n_card"], n_imputed)
    return out


def by_slot(df):
    rows = df.collect()
    found = {(r.station_id, r.slot_time): tuple(canon(v) for v in r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def plain(table):
    """Rows of a Parquet file as dicts with times in UTC, without a zone."""
    return [{k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in pq.read_table(table).to_pylist()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_tables_match_a_plain_merge(spark, data_root, name):
    root = os.path.join(data_root, name)
    staged = [r.asDict() for r in jobs.normalize(spark, root).collect()]
    offsets = {}
    for site in plain(f"{root}/sites.parquet"):
        sign, text = (-1 if site["utc_offset"][0] == "-" else 1), site["utc_offset"][1:]
        offsets[site["site_id"]] = sign * dt.timedelta(hours=int(text[:2]), minutes=int(text[3:]))
    want = plain_series(staged, plain(f"{root}/card_readings.parquet"), offsets)
    got = by_slot(jobs.gapless_series(spark, root))
    assert got == want
    assert sum(v[-3] for v in got.values()) > 0 and sum(v[-2] for v in got.values()) > 0


CARD = "station_id long, site_id long, read_out_at timestamp, logged_at timestamp, " + ", ".join(
    f"{m} {'string' if m in TEXT_MEASURES else 'double'}" for m in MEASURES
)


def cards(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.split()[0]) for f in CARD.split(", ")) for r in rows], CARD)


def sites(spark):
    return spark.createDataFrame([(1, "+01:00"), (2, "east")], "site_id long, utc_offset string")


def test_no_window_spans_a_station(spark, data_root):
    plan = jobs.gapless_series(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_rn" in line]
    assert windows and all("_seg" in line for line in windows)
