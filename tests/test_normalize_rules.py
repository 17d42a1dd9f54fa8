"""Label parsing, routing predicates and configured bands on hand-made rows."""

import datetime as dt

import pytest

from rows import staged_frame
from sensorq.functions import irradiance_value
from sensorq.operators import normalize as norm
from sensorq.operators import rules
from sensorq.schema import MEASURES, READINGS, TEXT_MEASURES


def readings_frame(spark, rows):
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("station_id", 1)
        r.setdefault("site_id", 1)
        r.setdefault("Iterator", 1)
        r.setdefault("file_name", "f.csv")
        r.setdefault("landed_at", dt.datetime(2030, 1, 1) + dt.timedelta(seconds=i))
        for m in MEASURES:
            r.setdefault(m, "1.0" if m in TEXT_MEASURES else 1.0)
        out.append(tuple(r.get(f.name) for f in READINGS.fields))
    return spark.createDataFrame(out, READINGS)


LABELS = [
    ("  09.03.2024 ", " 11:45-12:00  ", dt.datetime(2024, 3, 9, 11, 45), "11:45", "AM"),
    ("09.03.2024", "12:00-12:15", dt.datetime(2024, 3, 9, 12, 0), "12:00", "PM"),
    ("09.03.2024", "23:45-00:00", dt.datetime(2024, 3, 9, 23, 45), "23:45", "PM"),
    ("31.02.2024", "07:30-07:45", None, "07:30", "AM"),
    ("09.03.2024", None, None, None, "PM"),
    ("9.3.2024", "07:30-07:45", None, "07:30", "AM"),
    ("00.05.2025", "07:30-07:45", None, "07:30", "AM"),
    (" 09.03.2024", "07:30-07:45", None, "07:30", "AM"),
    ("09.03.2024", "9:45-10:00", None, "9:45-", "PM"),
    ("09.03.2024", "24:00-00:15", None, "24:00", "PM"),
    ("09.03.0000", "07:30-07:45", None, "07:30", "AM"),
    ("29.02.2023", "07:30-07:45", None, "07:30", "AM"),
]


@pytest.mark.parametrize("date,time,want_dt,want_hhmm,want_flag", LABELS)
def test_normalize_labels(spark, date, time, want_dt, want_hhmm, want_flag):
    row = norm.normalize(readings_frame(spark, [{"Date": date, "Time": time}])).first()
    assert row.date_time == want_dt
    assert row.hhmm == want_hhmm
    assert row.am_flag == want_flag
    assert row.date == (None if date is None else date.strip(" "))


def test_quarantine_reasons_cover_every_row(spark):
    raw = readings_frame(
        spark,
        [
            {"Date": None, "Time": "00:00-00:15"},
            {"Date": "01.01.2024", "Time": None},
            {"Date": "31.02.2024", "Time": "00:00-00:15"},
            {"Date": "01.01.2024", "Time": "9:45-10:00"},
            {"Date": "01.01.2024", "Time": "00:00-00:15"},
        ],
    )
    valid, quarantine = norm.split_by_label(raw)
    assert valid.count() == 1
    assert sorted(r.reason for r in quarantine.collect()) == ["date_bad", "date_null", "time_bad", "time_null"]


@pytest.mark.parametrize(
    "text,value",
    [
        ("-1.874<", -1.874),
        ("1,046.31", 1046.31),
        ("713.482", 713.482),
        (" 12.5 ", 12.5),
        ("5<<", None),
        ("12,34", None),
        ("ERR E21 comms timeout; retries=6", None),
        (None, None),
        ("1.", None),
    ],
)
def test_irradiance_text(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(irradiance_value("s").alias("v")).first().v
    assert got == value


def test_interval_label_end_check(spark):
    df = spark.createDataFrame([("23:45-00:00",), ("10:00-10:15",), ("10:00-10:30",), ("x",), (None,)], "Time string")
    got = {r.raw_time: r.end_ok for r in norm.parse_interval_label(df).collect()}
    assert got == {"23:45-00:00": True, "10:00-10:15": True, "10:00-10:30": False, "x": False, None: None}


ROUTES = [
    (9.99, False, True, False),
    (35.01, False, True, False),
    (10.0, False, False, False),
    (35.0, False, False, False),
    (None, False, False, True),
    (40.0, True, True, True),
    (float("nan"), False, True, False),
]


@pytest.mark.parametrize("value,other_null,extreme,missing", ROUTES)
def test_routing(spark, value, other_null, extreme, missing):
    row = {"date_time": "2024-01-01 00:00", "Tcontainer_2": value}
    for m in MEASURES:
        if m != "Tcontainer_2":
            row[m] = "1" if m in TEXT_MEASURES else 1.0
    if other_null:
        row["WS"] = None
    df = staged_frame(spark, [row])
    assert rules.out_of_range(df).count() == int(extreme)
    assert rules.incomplete(df).count() == int(missing)


def test_limit_rules_site_overrides_default(spark):
    limits = spark.createDataFrame(
        [
            (101, None, "Tcontainer_2", 10.0, 35.0),
            (201, 1, " tcontainer_2", 12.0, 33.0),
            (203, 9, "HUMIDITY", None, 98.0),
            (300, None, "no such measure", 0.0, 1.0),
        ],
        "rule_id long, site_id long, measure string, low double, high double",
    )
    base = {m: None for m in MEASURES}
    rows = [
        dict(base, station_id=1, site_id=1, date_time="2024-01-01 00:00", Tcontainer_2=11.0),
        dict(base, station_id=2, site_id=2, date_time="2024-01-01 00:00", Tcontainer_2=11.0),
        dict(base, station_id=3, site_id=9, date_time="2024-01-01 00:00", Humidity=-5.0),
        dict(base, station_id=3, site_id=9, date_time="2024-01-01 00:15", Humidity=99.0),
        dict(base, station_id=4, site_id=2, date_time="2024-01-01 00:00", Tcontainer_2=float("nan")),
    ]
    staged = staged_frame(spark, rows)
    staged = staged.join(
        spark.createDataFrame([(r["station_id"], r["site_id"]) for r in rows], "station_id long, site_id long").distinct(),
        "station_id",
    )
    got = {(r.station_id, r.measure, r.rule_id) for r in rules.limit_breaches(staged, limits).collect()}
    assert got == {(1, "Tcontainer_2", 201), (3, "Humidity", 203), (4, "Tcontainer_2", 101)}


def test_bounds_are_returned_as_stored_and_nan_is_open(spark):
    limits = spark.createDataFrame(
        [(1, None, "Humidity", float("nan"), 50.0, ""), (2, None, "WS", 3.0, float("nan"), "")],
        "rule_id long, site_id long, measure string, low double, high double, note string",
    )
    rows = staged_frame(spark, [{"Humidity": 60.0, "WS": 2.0}, {"Humidity": 1.0, "WS": 4.0}]).selectExpr("*", "1L AS site_id")
    got = rules.limit_breaches(rows, limits).orderBy("rule_id").collect()
    assert [(r.measure, r.value, str(r.low), str(r.high)) for r in got] == [("Humidity", 60.0, "nan", "50.0"), ("WS", 2.0, "3.0", "nan")]


def test_both_label_tables_hold_every_row_once(spark, data_root, scratch_dir):
    raw = spark.read.parquet(f"{data_root}/odd/readings.parquet")
    stage, quarantine = f"{scratch_dir}/stage", f"{scratch_dir}/quarantine"
    norm.write_by_label(raw, stage, quarantine)
    valid, aside = spark.read.parquet(stage), spark.read.parquet(quarantine)
    assert valid.where("date_time IS NULL").count() == 0 and aside.where("reason IS NULL").count() == 0
    assert valid.count() + aside.count() == raw.count()
