"""Card clocks, neighbour estimates and merged sketches against plain versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rows import staged_frame
from sensorq import jobs
from sensorq.operators.cards import card_clock_shifts
from sensorq.operators.neighbours import WEATHER, neighbour_fill
from sensorq.plans.sketches import fleet_report, update_summaries
from sensorq.schema import MEASURES, TEXT_MEASURES
from test_sensors import keyed, number

D = dt.datetime
NAN = float("nan")


def sites(spark, rows):
    return spark.createDataFrame(rows, "site_id long, utc_offset string, latitude double, longitude double")


# Card clocks: made-up sunshine, from which a card differs where its clock is wrong.


def light(time):
    return "300.0" if 6 <= time.hour < 18 else "-1.5<"


def clock_feed(spark, days=6):
    times = [D(2024, 1, 1) + dt.timedelta(minutes=15 * i) for i in range(96 * days)]
    feed = staged_frame(spark, [{"date_time": t, **{m: light(t) for m in TEXT_MEASURES}} for t in times])
    return times, feed


def card_rows(spark, times, wrong):
    rows = [{"date_time": t, **{m: light(t + dt.timedelta(hours=12 * wrong(t))) for m in TEXT_MEASURES}} for t in times]
    return staged_frame(spark, rows).selectExpr("station_id", "1L AS site_id", "date_time - INTERVAL 1 HOUR AS logged_at", *MEASURES)


def test_planted_clock_shifts_are_found(spark):
    times, feed = clock_feed(spark)
    one = sites(spark, [(1, "+01:00", 0.0, 0.0)])
    first, last = D(2024, 1, 2, 3), D(2024, 1, 3, 20)
    got = card_clock_shifts(feed, card_rows(spark, times, lambda t: first <= t <= last), one).collect()
    assert [tuple(r) for r in got] == [(1, first, last, 1 + (last - first) // dt.timedelta(minutes=15))]
    assert card_clock_shifts(feed, card_rows(spark, times, lambda t: False), one).isEmpty()
    # Wrong only by day: as likely a broken sensor as a wrong clock.
    assert card_clock_shifts(feed, card_rows(spark, times, lambda t: t.day == 2 and 8 <= t.hour < 17), one).isEmpty()
    assert card_clock_shifts(feed, card_rows(spark, times, lambda t: True), one.limit(0)).isEmpty()


def plain_shifts(feed, cards, offsets):
    """Card clock shifts from lists of dicts."""
    signs = {"feed": defaultdict(int), "card": defaultdict(int)}
    for source, rows in (("feed", feed), ("card", cards)):
        for r in rows:
            time = r["date_time"] if source == "feed" else offsets.get(r["site_id"]) is not None and r["logged_at"] + offsets[r["site_id"]]
            if time:
                slot = time.replace(minute=time.minute // 15 * 15, second=0, microsecond=0)
                values = [number(m, r[m]) for m in TEXT_MEASURES]
                signs[source][r["station_id"], slot] += sum((v > 0) - (v < 0) for v in values if v is not None)
    out, open_ = {}, defaultdict(list)

    def close(station):
        slots = open_.pop(station, [])
        n_light = sum(signs["card"][station, s] > 0 for s in slots)
        if min(n_light, len(slots) - n_light) >= 4:
            out[station, slots[0]] = (slots[-1], len(slots))

    for (station, slot), card in sorted(signs["card"].items()):
        now, later = signs["feed"].get((station, slot), 0), signs["feed"].get((station, slot + dt.timedelta(hours=12)), 0)
        if card and now * later < 0:
            if card * later > 0:
                open_[station].append(slot)
            else:
                close(station)
    for station in list(open_):
        close(station)
    return out


def plain_table(path):
    return [{k: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for k, v in r.items()} for r in pq.read_table(path).to_pylist()]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_clock_shifts_of_whole_tables(spark, data_root, name):
    root = os.path.join(data_root, name)
    offset = lambda t: (-1 if t[0] == "-" else 1) * dt.timedelta(hours=int(t[1:3]), minutes=int(t[4:]))
    offsets = {r["site_id"]: offset(r["utc_offset"]) for r in plain_table(f"{root}/sites.parquet")}
    feed = [r.asDict() for r in jobs.normalize(spark, root).where("date_time IS NOT NULL").collect()]
    assert keyed(jobs.card_clock_shifts(spark, root), 2) == plain_shifts(feed, plain_table(f"{root}/card_readings.parquet"), offsets)


# Neighbours ------------------------------------------------------------------------


def plain_neighbours(slots, site_of, places):
    """Estimates from merged slots as dicts."""
    known, usual = {}, defaultdict(list)
    series = defaultdict(list)
    period = lambda station, time, m: (station, time.year, time.month, time.time(), m)
    for r in slots:
        series[r["station_id"]].append(r)
        for m in WEATHER:
            value = number(m, r[m])
            if value is not None:
                known[r["slot_time"], m, r["station_id"]] = value
                usual[period(r["station_id"], r["slot_time"], m)].append(value)
    usual = {k: fmean(v) for k, v in usual.items()}
    off = defaultdict(list)
    for (time, m, station), value in known.items():
        if places.get(site_of[station]):
            off[time, m].append((places[site_of[station]], value - usual[period(station, time, m)]))

    def weight(a, b):
        (p1, l1), (p2, l2) = [tuple(map(math.radians, p)) for p in (a, b)]
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return 1 / (2 * 6371 * math.asin(math.sqrt(h)) + 10) ** 2

    out = {}
    for station, rows in series.items():
        rows.sort(key=lambda r: r["slot_time"])
        place = places.get(site_of[station])
        for m in WEATHER:
            run = []
            for r in [*rows, None]:
                if r and (r["slot_time"], m, station) not in known:
                    run.append(r["slot_time"])
                    continue
                for time in run if len(run) >= 12 else []:
                    donors = off[time, m] if place else []
                    normal, value = usual.get(period(station, time, m)), None
                    if donors and normal is not None:
                        weights = [weight(place, p) for p, _ in donors]
                        value = normal + sum(w * d for w, (_, d) in zip(weights, donors)) / sum(weights)
                    out[station, time, m] = (len(donors), value)
                run = []
    return out


def test_neighbours_merge_the_readings_once(spark, data_root):
    """Donors and outages both come from the kept slots, so the readings are not merged for each."""
    found = jobs.neighbour_fill(spark, f"{data_root}/sf0.001")
    assert found.inputFiles() and not [path for path in found.inputFiles() if "readings.parquet" in path]


def test_neighbours_beat_imputation_on_hidden_outages(spark):
    rng, hidden = random.Random(3), (D(2024, 1, 5, 6), D(2024, 1, 5, 18))
    rows, truth = [], {}
    for day in range(1, 11):
        cloud = rng.uniform(-5, 5)
        for quarter in range(96):
            time = D(2024, 1, day) + dt.timedelta(minutes=15 * quarter)
            for station in (1, 2, 3):
                value = 10 + cloud + 8 * math.sin(quarter / 96 * 2 * math.pi) + station + rng.gauss(0, 0.2)
                if station == 1 and hidden[0] <= time < hidden[1]:
                    truth[time] = value
                    value = None
                rows.append({"station_id": station, "date_time": time, "Tambient": value, "WS": NAN})
    frame = staged_frame(spark, rows)
    cards = frame.selectExpr("station_id", "1L AS site_id", "landed_at AS read_out_at", "date_time AS logged_at", *MEASURES).limit(0)
    places = sites(spark, [(1, "+00:00", 10.0, 20.0), (2, "+00:00", 10.5, 20.0), (3, "+00:00", None, 20.0)])
    station_sites = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "station_id long, site_id long")
    got = keyed(neighbour_fill(frame, cards, places, station_sites).where("measure = 'Tambient'"), 3)
    assert {time for _, time, _ in got} == set(truth) and {n for n, _ in got.values()} == {1}
    imputed = {r.date_time: r.Tambient for r in jobs.imp.impute(frame).where("station_id = 1").collect()}
    error = fmean(abs(value - truth[time]) for (_, time, _), (_, value) in got.items())
    worse = fmean(abs(imputed[time] - truth[time]) if imputed[time] is not None else 5.0 for time in truth)
    assert error < 1.5 < worse


# Sketches ---------------------------------------------------------------------------


def test_sketches_merge_late_rows_and_ignore_repeated_loads(spark, scratch_dir):
    rng, rows = random.Random(5), []
    for _ in range(6000):
        time = D(2024, 1, 1) + dt.timedelta(days=rng.choice([0, 1, 2, 29, 30, 31, 70]), hours=rng.randint(0, 23))
        rows.append({"station_id": rng.randint(1, 400), "date_time": time, "Tcontainer_2": rng.choice([None, NAN, *[rng.gauss(25, 5) for _ in range(8)]])})
    rows.append({"station_id": 1, "date_time": None, "Tcontainer_2": 1.0})
    frame = staged_frame(spark, rows).withColumn("site_id", F.col("station_id") % 2)
    path = os.path.join(scratch_dir, "summaries")
    early = F.hour("landed_at") == 0
    update_summaries(spark, frame.where(early), path, "first")
    for _ in range(2):
        update_summaries(spark, frame.where(~early), path, "second")
    update_summaries(spark, frame.limit(0), path, "nothing")
    days = defaultdict(list)
    for r in rows:
        if r["date_time"]:
            days[r["station_id"] % 2, r["date_time"].date()].append(r)
    got = keyed(fleet_report(spark, path), 2)
    assert got.keys() == days.keys()
    for (site, day), (stations, n, *quantiles) in got.items():
        span = [r for (s, d), found in days.items() for r in found if s == site and 0 <= (day - d).days < 30]
        values = sorted(r["Tcontainer_2"] for r in span if number("", r["Tcontainer_2"]) is not None)
        assert n == len(values)
        assert abs(stations / len({r["station_id"] for r in span}) - 1) < 0.05
        for share, value in zip((0.05, 0.5, 0.95), quantiles):
            assert abs(values.index(value) + 1 - share * n) <= 0.02 * n + 1


def test_sketches_without_temperatures(spark, scratch_dir):
    frame = staged_frame(spark, [{"date_time": "2024-01-01 00:00", "Tcontainer_2": NAN}]).selectExpr("*", "3L AS site_id")
    path = os.path.join(scratch_dir, "summaries")
    update_summaries(spark, frame, path, "a")
    assert [tuple(r) for r in fleet_report(spark, path).collect()] == [(3, dt.date(2024, 1, 1), 1.0, 0, None, None, None)]
