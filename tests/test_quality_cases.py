"""Quality views on small hand-made rows."""

import datetime as dt

from rows import staged_frame
from sensorq.operators import quality as qa

D = dt.datetime


def test_absent_slots_steps_from_earliest(spark):
    df = staged_frame(
        spark,
        [
            {"station_id": 1, "date_time": "2024-01-01 00:00"},
            {"station_id": 1, "date_time": "2024-01-01 00:45"},
            {"station_id": 1, "date_time": "2024-01-01 00:45"},
            {"station_id": 1, "date_time": None},
            {"station_id": 2, "date_time": "2024-01-01 10:00"},
        ],
    )
    got = sorted((r.station_id, r.slot_time) for r in qa.absent_slots(df).collect())
    assert got == [(1, D(2024, 1, 1, 0, 15)), (1, D(2024, 1, 1, 0, 30))]


def test_absent_slots_across_many_days(spark):
    df = staged_frame(spark, [{"date_time": "2024-01-01 00:00"}, {"date_time": "2024-01-03 00:00"}])
    assert qa.absent_slots(df).count() == 2 * 96 - 1


def test_late_readings(spark):
    df = staged_frame(
        spark,
        [
            {"date_time": "2024-01-01 00:00", "landed_at": D(2024, 1, 2), "file_name": "a"},
            {"date_time": "2024-01-02 00:00", "landed_at": D(2024, 1, 3), "file_name": "b"},
            {"date_time": "2024-01-01 00:15", "landed_at": D(2024, 1, 5), "file_name": "late"},
            {"date_time": "2024-01-02 00:00", "landed_at": D(2024, 1, 6), "file_name": "resent"},
        ],
    )
    got = [(r.file_name, r.newer_landed, r.delay_hours) for r in qa.late_readings(df).collect()]
    assert got == [("late", D(2024, 1, 3), 48.0)]


def test_duplicate_slots_versions(spark):
    nan = float("nan")
    df = staged_frame(
        spark,
        [
            {"date_time": "2024-01-01 00:00", "file_name": "a", "Tambient": nan},
            {"date_time": "2024-01-01 00:00", "file_name": "b", "Tambient": nan},
            {"date_time": "2024-01-01 00:15", "file_name": "a", "Tambient": None},
            {"date_time": "2024-01-01 00:15", "file_name": "a", "Tambient": 1.0},
            {"date_time": "2024-01-01 00:30", "file_name": "a"},
        ],
    )
    got = sorted((r.date_time.minute, r.n_rows, r.n_files, r.n_versions, r.conflict)
                 for r in qa.duplicate_slots(df).collect())
    assert got == [(0, 2, 2, 1, False), (15, 2, 1, 2, True)]


def _operators(df):
    """The plan from its last step to its first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_slots_are_compared(spark):
    plan = _operators(qa.duplicate_slots(staged_frame(spark, [{"date_time": "2024-01-01 00:00"}])))
    assert plan.index("Expand") < plan.index("_copies") < plan.index("Window")


def test_extreme_runs_ignore_gaps_but_not_in_range_rows(spark):
    vals = [("00:00", 40.0), ("00:15", 41.0), ("05:00", float("nan")), ("05:15", 20.0), ("05:30", 5.0)]
    df = staged_frame(spark, [{"date_time": f"2024-01-01 {t}", "Tcontainer_2": v} for t, v in vals])
    got = sorted((r.n_rows, r.min_value, r.max_value) for r in qa.extreme_runs(df).collect())
    assert got == [(1, 5.0, 5.0), (3, 40.0, 41.0)]


def test_outage_runs_cross_midnight(spark):
    df = staged_frame(
        spark,
        [
            {"date_time": "2024-01-01 23:30", "WS": 1.0},
            {"date_time": "2024-01-01 23:45", "WS": None},
            {"date_time": "2024-01-02 00:00", "WS": None},
            {"date_time": "2024-01-02 00:15", "WS": 2.0},
        ],
    )
    runs = [r for r in qa.outage_runs(df).collect() if r.measure == "WS"]
    assert [(r.first_time, r.last_time, r.n_rows) for r in runs] == [
        (D(2024, 1, 1, 23, 45), D(2024, 1, 2, 0, 0), 2)
    ]


def test_delivery_statuses(spark):
    deliveries = spark.createDataFrame(
        [("a", 1, 2), ("b", 1, None), ("c", 1, 5), ("gone", 2, 3)],
        "file_name string, station_id long, declared_rows long",
    )
    readings = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 1), ("c", 1), ("extra", 9)], "file_name string, station_id long"
    )
    got = {r.file_name: (r.station_id, r.received_rows, r.status)
           for r in qa.delivery_reconcile(deliveries, readings).collect()}
    assert got == {
        "a": (1, 2, "ok"), "b": (1, 1, "undeclared"), "c": (1, 1, "count_mismatch"),
        "gone": (2, 0, "never_arrived"), "extra": (9, 1, "unannounced"),
    }


def test_run_detection_scans_input_once(spark, data_root):
    import os
    import re

    from sensorq.operators.normalize import normalize
    from sensorq.sources.tables import read_table

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = normalize(read_table(spark, os.path.join(data_root, "sf0.001"), "readings"))
        for job in (qa.extreme_runs, qa.outage_runs, qa.stuck_sensor_runs):
            plan = job(staged)._jdf.queryExecution().executedPlan().toString()
            assert len(re.findall("FileScan parquet", plan)) == 1, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_stale_stations_lag_the_fleet_or_have_no_time(spark):
    df = staged_frame(
        spark,
        [
            {"station_id": 1, "date_time": "2024-01-05 00:00"},
            {"station_id": 2, "date_time": "2024-01-04 00:00"},  # exactly 24 hours: not stale
            {"station_id": 3, "date_time": "2024-01-01 00:00"},
            {"station_id": 3, "date_time": "2024-01-03 12:00"},
            {"station_id": 4, "date_time": None},
        ],
    )
    stations = spark.createDataFrame([(1, "A"), (3, "C")], "station_id long, station_code string")
    got = sorted(tuple(r) for r in qa.stale_stations(df, stations).collect())
    assert got == [(3, "C", D(2024, 1, 3, 12), 36.0), (4, None, None, None)]
    assert qa.stale_stations(df.limit(0), stations).count() == 0


def test_latest_reading_prefers_the_later_landing_of_a_slot(spark):
    df = staged_frame(
        spark,
        [
            {"date_time": "2024-01-01 00:15", "landed_at": D(2024, 1, 3), "Tambient": 2.0},
            {"date_time": "2024-01-01 00:15", "landed_at": D(2024, 1, 2), "Tambient": 1.0},
            {"date_time": "2024-01-01 00:00", "landed_at": D(2024, 1, 9), "Tambient": 3.0},
            {"date_time": None, "landed_at": D(2024, 1, 9), "Tambient": 4.0},
            {"station_id": 2, "date_time": "2024-01-01 00:00", "Tambient": None},
        ],
    )
    assert sorted((r.station_id, r.Tambient) for r in qa.latest_reading(df).collect()) == [(1, 2.0), (2, None)]


def test_latest_reading_compares_whole_rows_of_the_latest_time_only(spark):
    plan = _operators(qa.latest_reading(staged_frame(spark, [{"date_time": "2024-01-01 00:00"}])))
    assert plan.rindex("max_by") < plan.index("LeftSemi") < plan.index("max(date_time")


def test_utc_event_time_crosses_days_and_keeps_unknown_sites(spark):
    df = staged_frame(
        spark,
        [{"station_id": i, "date_time": "2024-01-01 01:00"} for i in (1, 2, 3)] + [{"station_id": 1, "date_time": None}],
    ).selectExpr("*", "station_id AS site_id")
    sites = spark.createDataFrame([(1, "+05:30"), (2, "-03:00")], "site_id long, utc_offset string")
    got = {(r.site_id, r.date_time is None): r.date_time_utc for r in qa.utc_event_time(df, sites).collect()}
    assert got == {
        (1, False): D(2023, 12, 31, 19, 30),
        (2, False): D(2024, 1, 1, 4),
        (3, False): None,
        (1, True): None,
    }


def test_stuck_runs_need_four_slots_and_real_values(spark):
    nan = float("nan")
    slots = [f"2024-01-01 {m // 60:02}:{m % 60:02}" for m in range(0, 180, 15)]
    values = [1.0, 7.0, 7.0, 7.0, 7.0, 2.0, 2.0, 2.0, nan, nan, nan, nan]
    df = staged_frame(spark, [{"date_time": t, "Tambient": v} for t, v in zip(slots, values, strict=True)])
    runs = qa.stuck_sensor_runs(df, measures=("Tambient",)).collect()
    assert [(r.station_id, r.measure) for r in runs] == [(1, "Tambient")]
    assert {D(2024, 1, 1, 0, 15), D(2024, 1, 1, 1, 0)} <= set(runs[0])
