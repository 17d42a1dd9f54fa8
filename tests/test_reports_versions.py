"""Versions, registry, site reports and silence alarms against plain versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from brute import full_series_key
from compare import canon
from rows import staged_frame
from sensorq import jobs
from sensorq.operators.versions import reading_versions, registry_repair
from sensorq.schema import MEASURES
from sensorq.streaming.silence import read_silences, write_silences
from test_sensors import keyed

D = dt.datetime
HOUR = dt.timedelta(hours=1)
SLOT = dt.timedelta(minutes=15)


# Versions ---------------------------------------------------------------------------


def plain_versions(rows):
    states = defaultdict(dict)
    for r in sorted(rows, key=full_series_key(MEASURES)):
        states[r["station_id"], r["date_time"]][r["landed_at"]] = (r["file_name"], tuple(canon(r[m]) for m in MEASURES))
    out = {}
    for slot, landed in states.items():
        versions = []
        for at, (name, values) in sorted(landed.items()):
            if not versions or values != versions[-1][2]:
                changed = sum(a != b for a, b in zip(values, versions[-1][2])) if versions else 0
                versions.append((at, name, values, changed))
        ends = [v[0] for v in versions[1:]] + [None]
        for i, ((at, name, values, changed), end) in enumerate(zip(versions, ends), 1):
            out[(*slot, i)] = (at, end, name, changed, *values)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_versions_of_whole_tables(spark, data_root, name):
    root = os.path.join(data_root, name)
    rows = [r.asDict() for r in jobs.normalize(spark, root).where("date_time IS NOT NULL").collect()]
    got = {k: tuple(map(canon, v)) for k, v in keyed(jobs.reading_versions(spark, root), 3).items()}
    assert got == plain_versions(rows)


def test_resent_rows_begin_no_version_and_old_values_can_come_back(spark):
    values = [1.0, 1.0, float("nan"), float("nan"), None, 1.0]
    rows = [{"date_time": "2024-01-01 00:00", "Humidity": v, "landed_at": D(2024, 1, i + 2), "file_name": str(i)} for i, v in enumerate(values)]
    got = reading_versions(staged_frame(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.file_name, canon(r.Humidity), r.n_changed) for r in got] == [(1, "0", 1.0, 0), (2, "2", "NaN", 1), (3, "4", None, 1), (4, "5", 1.0, 1)]
    assert [r.valid_to for r in got] == [D(2024, 1, 4), D(2024, 1, 6), D(2024, 1, 7), None]


# Registry ---------------------------------------------------------------------------


def test_registry_is_repaired_row_by_row(spark):
    registry = [(1, "WS-A", 1), (2, " ws-bé ", 2), (3, "WS-C", None), (4, "WS-D", 1), (5, "ws-e", None)]
    stations = spark.createDataFrame([(*r, "m", None, None) for r in registry], "station_id long, station_code string, site_id long, model string, installed_at timestamp, retired_at timestamp")
    sent = [(1, 1, 1, "x"), (2, 2, 1, "x"), (3, 9, 1, "x"), (3, 8, 2, "x"), (4, 7, 1, "x"), (6, 5, 3, "ws-z_1_b.csv"), (6, 4, 2, " ws-q_2.csv"), (6, 5, 2, "b"), (7, 3, 1, "plain")]
    readings = spark.createDataFrame([(s, site, D(2024, 1, day), f) for s, site, day, f in sent], "station_id long, site_id long, landed_at timestamp, file_name string")
    got = {r.station_id: r for r in registry_repair(stations, readings).collect()}
    assert {i: (r.status, r.station_code, r.site_id, r.sent_site_id) for i, r in got.items()} == {
        1: ("unchanged", "WS-A", 1, 1),
        2: ("code_cleaned", "WS-Bé", 2, 2),
        3: ("site_filled", "WS-C", 8, 8),
        4: ("site_conflict", "WS-D", 1, 7),
        5: ("silent", "WS-E", None, None),
        6: ("added", "WS-Q", 5, 5),
        7: ("added", "PLAIN", 3, 3),
    }
    assert (got[6].first_landed, got[6].last_landed, got[6].model) == (D(2024, 1, 2), D(2024, 1, 3), None)


# Outages of sites ---------------------------------------------------------------------


def slot_of(time):
    return time.replace(minute=time.minute // 15 * 15, second=0)


def plain_outages(rows, site_of):
    present = defaultdict(set)
    for r in rows:
        present[r["station_id"]].add(slot_of(r["date_time"]))
    expected, sent = defaultdict(set), set()
    for station, slots in present.items():
        slot = min(slots)
        while slot <= max(slots):
            expected[site_of[station], slot].add(station)
            slot += SLOT
        sent |= {(site_of[station], slot) for slot in slots}
    out, runs = {}, {}
    for site, slot in sorted(key for key, stations in expected.items() if len(stations) > 1 and key not in sent):
        first, last, stations = runs.get(site, (None, None, set()))
        if last != slot - SLOT:
            first, stations = slot, set()
        runs[site] = (first, slot, stations | expected[site, slot])
        out[site, first] = (slot, (slot - first) // SLOT + 1, len(runs[site][2]))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_shared_outages_of_whole_tables(spark, data_root, name):
    root = os.path.join(data_root, name)
    rows = [r.asDict() for r in jobs.normalize(spark, root).where("date_time IS NOT NULL").collect()]
    site_of = {r.station_id: r.site_id for r in jobs.su.station_sites(jobs.readings(spark, root)).collect()}
    got = jobs.shared_outages(spark, root).select("site_id", "first_slot", "last_slot", "n_slots", "stations")
    assert keyed(got, 2) == plain_outages(rows, site_of)


def test_month_report_adds_up(spark, data_root):
    root = os.path.join(data_root, "odd")
    report = jobs.site_month_report(spark, root).collect()
    assert all(abs(r.feed_share + r.card_share + r.imputed_share + r.empty_share - 1) < 1e-9 for r in report)
    slots = jobs.gapless_series(spark, root)
    energy = sum(r.insolation_kwh_m2 for r in jobs.site_daily_yield(spark, root).collect())
    alerts = jobs.site_daily_alerts(spark, root).collect()
    assert sum(r.slots for r in report) == slots.count()
    assert abs(sum(r.insolation_kwh_m2 or 0 for r in report) - energy) < 1e-6 and energy > 0
    assert sum(r.missing_rows for r in report) == sum(r.missing_rows for r in alerts)
    assert len({(r.site_id, r.month) for r in report}) == len(report)


# Weather of days ------------------------------------------------------------------------


def profiles(spark, days):
    rows = [(s, D(2024, 1, 1) + dt.timedelta(days=d, hours=h), v) for (s, d), values in days.items() for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id long, hour_start timestamp, gh double")


# Silence ----------------------------------------------------------------------------------


@pytest.mark.parametrize(("seed", "cuts"), [(1, 1), (1, 4), (2, 6)])
def test_silences_do_not_depend_on_cuts(spark, scratch_dir, seed, cuts):
    rng, rows, at = random.Random(seed), [], D(2024, 1, 1)
    for _ in range(120):
        at += HOUR * rng.choice([0, 1, 6, 12])
        rows.append((rng.randint(1, 9), rng.randint(1, 3), at))
    rows += [(1, 1, at + 36 * HOUR), (1, 1, at + 72 * HOUR), (1, 1, at + 109 * HOUR)]
    landings = defaultdict(lambda: defaultdict(lambda: 99))
    for station, site, landed in rows:
        landings[station][landed] = min(landings[station][landed], site)
    want = {}
    for station, found in landings.items():
        times = sorted(found)
        for last, back in zip(times, [*times[1:], None]):
            if (back or rows[-1][2]) > last + 36 * HOUR:
                want[station, found[last], last] = (last + 36 * HOUR, back)
    edges = [0, *sorted(rng.sample(range(1, len(rows)), cuts - 1)), len(rows)]
    for batch, (a, b) in enumerate(zip(edges, edges[1:])):
        for _ in range(1 + (batch == cuts // 2)):
            write_silences(spark.createDataFrame(rows[a:b], "station_id long, site_id long, landed_at timestamp"), batch, scratch_dir)
    assert keyed(read_silences(spark, scratch_dir), 3) == want and len(want) > 5
