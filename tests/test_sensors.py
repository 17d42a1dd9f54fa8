"""Backtest, sensor checks and yield against plain versions, on whole small tables and hand-made rows."""

import datetime as dt
import math
import os
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from brute import full_series_key, impute_rows
from rows import staged_frame
from sensorq import jobs
from sensorq.operators.backtest import imputation_backtest
from sensorq.operators.sensors import TILTED, cooling_excess, night_irradiance_check, pyranometer_drift
from sensorq.schema import MEASURES, TEXT_MEASURES

D = dt.datetime
NAN = float("nan")
TABLES = ["sf0.001", "odd"]


def number(m, value):
    """A measure as a float, or None if it is missing, NaN or unreadable."""
    if m in TEXT_MEASURES and value is not None:
        try:
            value = float(value.strip(" ").removesuffix("<").replace(",", ""))
        except ValueError:
            return None
    return None if value is None or math.isnan(value) else value


def placed(df):
    return [r.asDict() for r in df.where("date_time IS NOT NULL").collect()]


def same(got, want):
    """Equal keys, and values equal up to rounding."""
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)), (key, got[key], values)


def keyed(df, n_keys):
    rows = df.collect()
    found = {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in rows}
    assert len(found) == len(rows)
    return found


# Imputation tried on known values -----------------------------------------------


def plain_backtest(rows, measures):
    last = {}
    for r in sorted(rows, key=full_series_key(MEASURES)):
        last[r["station_id"], r["date_time"]] = r | {m: number(m, r[m]) for m in MEASURES}
    series = defaultdict(list)
    for (station, _), r in sorted(last.items(), key=lambda item: item[0]):
        series[station].append(r)
    out = {}
    for station, all_rows in series.items():
        for m in measures:
            errors = {"row": [], "hour": []}
            for i, r in enumerate(all_rows):
                if r[m] is None:
                    continue
                hour = r["date_time"].replace(minute=0)
                for gap in errors:
                    # Rows further away than this reach neither the hour nor the two rows before it.
                    around = all_rows[max(0, i - 12) : i + 12]
                    hidden = [
                        s | {m: None} if s is r or (gap == "hour" and s["date_time"].replace(minute=0) == hour) else s for s in around
                    ]
                    value = impute_rows(hidden, [m])[i - max(0, i - 12)][m]
                    error = value if value is None else abs(value - r[m])
                    errors[gap].append(min(error % 360, 360 - error % 360) if m == "WD" and error is not None else error)
            for gap, found in errors.items():
                if found:
                    known = [e for e in found if e is not None]
                    out[station, m, gap] = (len(found), len(known), fmean(known) if known else None)
    return out


def test_backtest_matches_plain_hiding(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    measures = ["Tambient", "Tcontainer_2", "Pyranometer_Gh", "WD"]
    got = {k: v for k, v in keyed(jobs.imputation_backtest(spark, root), 3).items() if k[1] in measures}
    same(got, plain_backtest(placed(jobs.normalize(spark, root)), measures))


def test_backtest_of_short_hours(spark):
    times = ["00:45", "01:00", "02:00", "02:15", "04:00", "04:15", "04:30"]
    rows = [{"date_time": f"2024-01-01 {t}", "Tambient": v, "WD": w} for t, v, w in zip(times, [1.0, 2.0, NAN, 5.0, 7.0, None, 9.0], [350.0, 10.0, *[None] * 5])]
    frame = staged_frame(spark, [*rows, rows[0], {"date_time": None, "Tambient": 3.0}])
    got = keyed(imputation_backtest(frame), 3)
    assert got == {
        (1, "Tambient", "row"): (5, 4, fmean([1, 3, 2, 4])),
        (1, "Tambient", "hour"): (5, 4, fmean([1, 3, 2, 4])),
        (1, "WD", "row"): (2, 1, 20.0),
        (1, "WD", "hour"): (2, 1, 20.0),
    }
    assert got.keys() == plain_backtest([r.asDict() for r in frame.where("date_time IS NOT NULL").collect()], MEASURES).keys()
    same(got, plain_backtest([r.asDict() for r in frame.where("date_time IS NOT NULL").collect()], MEASURES))


# Container cooling ----------------------------------------------------------------


def plain_cooling(rows):
    series = defaultdict(list)
    for r in rows:
        values = [number(m, r[m]) for m in ("Tcontainer_2", "Tambient", "Pyranometer_Gh")]
        if None not in values:
            series[r["station_id"]].append((r["date_time"].date(), *values))
    out = {}
    for station, found in series.items():
        y, t, g = np.array([f[1:] for f in found]).T
        inputs = np.column_stack([np.ones(len(y)), t - t.mean(), g - g.mean()])
        fitted = inputs @ np.linalg.lstsq(inputs, y, rcond=1e-10)[0]
        for day in {f[0] for f in found}:
            own = np.array([f[0] == day for f in found])
            out[station, day] = (int(own.sum()), y[own].mean(), fitted[own].mean(), y[own].mean() - fitted[own].mean())
    return out


@pytest.mark.parametrize("name", TABLES)
def test_cooling_matches_least_squares(spark, data_root, name):
    root = os.path.join(data_root, name)
    same(keyed(jobs.cooling_excess(spark, root), 2), plain_cooling(placed(jobs.normalize(spark, root))))


def test_cooling_with_constant_and_dependent_inputs(spark):
    rng = np.random.default_rng(4)
    inputs = {
        1: lambda i: (20.1, 333.3),
        2: lambda i: (20.1, 10.7 * i),
        3: lambda i: (0.3 * i, 333.3),
        4: lambda i: (0.1 * i, 0.7 * i),
        5: lambda i: (0.1 * i, rng.integers(0, 900) / 7),
    }
    rows = []
    for station, of in inputs.items():
        for i in range(40):
            t, g = of(i)
            rows.append({"station_id": station, "date_time": D(2024, 1, 1 + i // 9, i % 9), "Tcontainer_2": 20 + rng.normal(), "Tambient": t, "Pyranometer_Gh": f"{g:.3f}"})
    rows += [rows[0] | {"Tambient": NAN}, rows[0] | {"Pyranometer_Gh": "error"}, rows[0] | {"station_id": 6, "Tcontainer_2": 5.0}]
    frame = staged_frame(spark, rows)
    got = keyed(cooling_excess(frame), 2)
    same(got, plain_cooling(placed(frame)))
    for station in range(1, 7):
        assert abs(sum(n * excess for (s, _), (n, _, _, excess) in got.items() if s == station)) < 1e-6


# Irradiance sensors ---------------------------------------------------------------


def plain_drift(rows):
    ratios = defaultdict(list)
    for r in rows:
        values = [number(m, r[m]) for m in TILTED]
        if None not in values and median(values) >= 200:
            for m, v in zip(TILTED, values):
                ratios[r["station_id"], m, r["date_time"].toordinal()].append(v / median(values))
    days = defaultdict(list)
    for (station, m, day), found in ratios.items():
        days[station, m].append((day, fmean(found)))
    out = {}
    for key, found in days.items():
        day, ratio = np.array(found).T
        slope = 365 * np.polyfit(day - day.mean(), ratio, 1)[0] if len(found) > 1 else None
        out[key] = (len(found), ratio.mean(), slope)
    return out


@pytest.mark.parametrize("name", TABLES)
def test_drift_matches_a_plain_fit(spark, data_root, name):
    root = os.path.join(data_root, name)
    same(keyed(jobs.pyranometer_drift(spark, root), 2), plain_drift(placed(jobs.normalize(spark, root))))


def test_drift_of_a_soiled_sensor(spark):
    def row(day, values, station=1):
        return {"station_id": station, "date_time": D(2024, 1, 1, 12) + dt.timedelta(days=day), **dict(zip(TILTED, values))}

    clean = ["1,000.00", "1,000.00", "1,000.00"]
    rows = [row(0, [*clean, "1,000.00"]), row(73, [*clean, "900.0"]), row(73, [*clean, "900.0"]), row(365, [*clean, "500.0"])]
    rows += [row(9, [*clean, None]), row(10, ["199.0"] * 4), row(0, ["200"] * 4, station=2)]
    got = keyed(pyranometer_drift(staged_frame(spark, rows)), 2)
    assert got[1, TILTED[0]] == (3, 1.0, 0.0)
    same({0: got[1, TILTED[3]]}, {0: (3, 0.8, -0.5)})
    assert got[2, TILTED[3]] == (1, 1.0, None) and len(got) == 8


def test_irradiance_at_the_wrong_time_of_day(spark, data_root):
    sites = spark.createDataFrame([(1, "+02:00")], "site_id long, utc_offset string")
    times = ["09:59", "10:00", "13:59", "14:00", "21:59", "22:00", "01:59", "02:00"]
    rows = [{"date_time": f"2024-01-01 {t}", "Pyranometer_Gh": v} for t in times for v in ("-1.5<", "50.0", "50.5", "bad", None)]
    feed = staged_frame(spark, rows).selectExpr("*", "1L AS site_id")
    cards = feed.selectExpr("station_id", "explode(array(1L, 9L)) AS site_id", "date_time AS logged_at", *MEASURES)
    got = sorted((r.source, r.local_time.strftime("%H:%M"), r.value, r.kind) for r in night_irradiance_check(feed, cards, sites).collect())
    day, night = "negative_by_day", "positive_by_night"
    assert got == [
        ("card", "00:00", 50.5, night), ("card", "11:59", -1.5, day), ("card", "12:00", -1.5, day), ("card", "23:59", 50.5, night),
        ("feed", "01:59", 50.5, night), ("feed", "10:00", -1.5, day), ("feed", "13:59", -1.5, day), ("feed", "22:00", 50.5, night),
    ]
    found = jobs.night_irradiance_check(spark, os.path.join(data_root, "odd"))
    assert found.where("source = 'card'").count() > 0 and found.where("measure IS NULL OR kind IS NULL").isEmpty()


# Yield ----------------------------------------------------------------------------


@pytest.mark.parametrize("name", TABLES)
def test_yield_matches_a_plain_sum(spark, data_root, name):
    root = os.path.join(data_root, name)
    site_of = defaultdict(lambda: 1 << 62)
    for r in pq.read_table(f"{root}/readings.parquet", columns=["station_id", "site_id"]).to_pylist():
        site_of[r["station_id"]] = min(site_of[r["station_id"]], r["site_id"])
    hours, stations = defaultdict(list), defaultdict(set)
    for r in jobs.hourly_means(spark, root).collect():
        values = [r[c] for c in ("gt_row1", "gt_row2", "gt_row3", "gt_row4") if r[c] is not None]
        if values:
            site = site_of[r.station_id]
            hours[site, r.hour_start].append(max(0.0, fmean(values)))
            stations[site, r.hour_start.date()].add(r.station_id)
    days = defaultdict(list)
    for (site, hour), values in hours.items():
        days[site, hour.date()].append(fmean(values))
    sites = {r["site_id"]: r for r in pq.read_table(f"{root}/sites.parquet").to_pylist()}
    want = {}
    for (site, day), values in days.items():
        of_site = sites.get(site, {"site_code": None, "capacity_kw": None})
        capacity, energy = of_site["capacity_kw"], sum(values) / 1000
        expected = None if capacity is None or math.isnan(capacity) else energy * capacity
        want[site, of_site["site_code"], day] = (len(stations[site, day]), len(values), max(values), energy, expected)
    same(keyed(jobs.site_daily_yield(spark, root), 3), want)
