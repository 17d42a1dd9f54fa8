"""The three-tier fill on hand-made series, and its plan."""

import datetime as dt
import math
import random

import pytest

from brute import impute_rows
from rows import column, one_measure, staged_frame
from sensorq.operators import impute as imp
from sensorq.schema import MEASURES, TEXT_MEASURES

_ = None

CASES = [
    ("single gap", "00:00 00:15 00:30", [1, _, 3], [1, 1, 3]),
    ("second null looks ahead", "00:00 00:15 00:30 00:45", [1, _, _, 4], [1, 1, 4, 4]),
    (
        "all three tiers",
        "00:30 00:45 01:00 01:15 01:30 01:45 02:00 02:15 02:30 02:45",
        [1, _, _, _, _, _, _, _, 8, 9],
        [1, 1, 1, 1, 1, 1, 9, 9, 8, 9],
    ),
    (
        "long outage leaves nulls",
        "00:45 01:00 01:15 01:30 01:45 02:00 02:15",
        [1, _, _, _, _, _, _],
        [1, 1, 1, 1, 1, _, _],
    ),
    ("leading null", "00:00 00:15 00:45", [_, 2, 4], [4, 2, 4]),
    ("leading null alone in its hour", "00:45 01:00", [_, 5], [_, 5]),
    ("hour end is itself filled", "00:00 00:15 00:30 00:45", [_, _, 3, _], [3, 3, 3, 3]),
    ("hours with no rows", "00:00 09:00 09:15", [1, _, _], [1, 1, 1]),
]


@pytest.mark.parametrize("name,times,values,expected", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("measure", ["Tambient", "Pyranometer_Gh"])
def test_cases(spark, name, times, values, expected, measure):
    text = measure in TEXT_MEASURES
    conv = (lambda v: None if v is None else str(v)) if text else (lambda v: None if v is None else float(v))
    df = one_measure(spark, times.split(), [conv(v) for v in values], measure)
    got = column(imp.impute(df), measure)
    assert got == [conv(v) for v in expected]


def test_midnight_across_month_end(spark):
    df = one_measure(spark, [("2024-01-31", "23:45"), ("2024-02-01", "00:00")], [1.0, None])
    assert column(imp.impute(df), "Tambient") == [1.0, 1.0]


def test_context_crosses_empty_days(spark):
    # The row before a day may be days older: an hour's first row looks back two rows.
    df = one_measure(
        spark,
        [("2024-01-01", "23:30"), ("2024-01-01", "23:45"), ("2024-01-05", "10:00"), ("2024-01-05", "10:15")],
        [7.0, None, None, None],
    )
    assert column(imp.impute(df), "Tambient") == [7.0, 7.0, 7.0, 7.0]


def test_unplaced_rows_pass_through_and_donate_nothing(spark):
    df = staged_frame(
        spark,
        [
            {"date_time": None, "Tambient": 99.0, "date": "31.02.2024"},
            {"date_time": None, "Tambient": None},
            {"date_time": "2024-01-01 00:00", "Tambient": None},
        ],
    )
    out = {(r.date_time, r.Tambient) for r in imp.impute(df).collect()}
    assert out == {(None, 99.0), (None, None), (dt.datetime(2024, 1, 1, 0, 0), None)}


def test_nan_is_observed(spark):
    df = one_measure(spark, "00:00 00:15".split(), [float("nan"), None])
    got = column(imp.impute(df), "Tambient")
    assert math.isnan(got[0]) and math.isnan(got[1])


def test_one_row_per_input_row_with_repeats(spark):
    rows = [{"date_time": "2024-01-01 00:00", "Tambient": 1.0}] * 3 + [
        {"date_time": "2024-01-01 00:15", "Tambient": None}
    ]
    rows = [dict(r, landed_at=dt.datetime(2030, 1, 1)) for r in rows]
    df = staged_frame(spark, rows)
    assert imp.impute(df).count() == 4


def _random_rows(seed, n=400, stations=3):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 30)
    rows = []
    for s in range(stations):
        t = start
        for _ in range(n // stations):
            t += dt.timedelta(minutes=15 * rnd.choice([1, 1, 1, 2, 5, 40, 200]))
            r = {"station_id": s, "date_time": t.strftime("%Y-%m-%d %H:%M")}
            for m in MEASURES:
                if rnd.random() < 0.35:
                    r[m] = None
                else:
                    v = round(rnd.uniform(0, 40), 2)
                    r[m] = f"{v}<" if m in TEXT_MEASURES else v
            rows.append(r)
            if rnd.random() < 0.05:
                rows.append(dict(r))
            if rnd.random() < 0.03:
                rows.append({"station_id": s, "date_time": None, "Tambient": None, "date": "00.05.2025"})
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_plain_python(spark, seed):
    df = staged_frame(spark, _random_rows(seed))
    got = sorted(
        (tuple(r[c] for c in ["station_id", "date_time", *MEASURES]) for r in imp.impute(df).collect()),
        key=repr,
    )
    base = [r.asDict() for r in df.collect()]
    want = sorted(
        (tuple(r[c] for c in ["station_id", "date_time", *MEASURES]) for r in impute_rows(base, MEASURES)),
        key=repr,
    )
    assert got == want


def test_tiers_compose_to_impute(spark):
    df = staged_frame(spark, _random_rows(7))
    first = imp.fill_previous_row(df)
    composed = imp.fill_from_hourly(first, imp.fill_previous_hour(imp.hour_end_rows(df)))
    key = lambda r: repr(tuple(r))
    assert sorted(composed.collect(), key=key) == sorted(imp.impute(df).collect(), key=key)


def test_shared_first_tier_and_hour_ends_compose_to_impute(spark):
    df = staged_frame(spark, _random_rows(13))
    first, ends = imp.first_tier_with_hour_ends(df)
    key = lambda r: repr(tuple(r))
    assert sorted(first.collect(), key=key) == sorted(imp.fill_previous_row(df).collect(), key=key)
    assert sorted(ends.collect(), key=key) == sorted(imp.hour_end_rows(df).collect(), key=key)
    composed = imp.fill_from_hourly(first, imp.fill_previous_hour(ends))
    assert sorted(composed.collect(), key=key) == sorted(imp.impute(df).collect(), key=key)


def test_observed_values_never_change(spark):
    df = staged_frame(spark, _random_rows(11))
    cells = imp.impute_cells(df)
    observed = cells.filter("tier = 'observed'").count()
    non_null = sum(1 for r in df.collect() for m in MEASURES if r[m] is not None)
    assert observed == non_null


def test_plan_has_no_single_partition_or_python(spark):
    df = staged_frame(spark, _random_rows(3))
    plan = imp.impute(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_impute_scans_and_shuffles_input_once(spark, data_root):
    import os
    import re

    from sensorq.operators.normalize import normalize
    from sensorq.sources.tables import read_table

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = normalize(read_table(spark, os.path.join(data_root, "sf0.001"), "readings"))
        plan = imp.impute(staged)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(re.findall("FileScan parquet", plan)) == 1
    assert "ReusedExchange" in plan


def test_tier_composition_scans_and_shuffles_input_once(spark, data_root):
    import os
    import re

    from sensorq.operators.normalize import normalize, project_target
    from sensorq.sources.tables import read_table

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = normalize(read_table(spark, os.path.join(data_root, "sf0.001"), "readings"))
        first, ends = imp.first_tier_with_hour_ends(project_target(staged))
        out = imp.fill_from_hourly(first, imp.fill_previous_hour(ends))
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(re.findall("FileScan parquet", plan)) == 1
    assert "ReusedExchange" in plan


def test_repeated_passes_shuffle_the_rows_once_each(spark, data_root):
    import os
    import re

    from sensorq.operators.normalize import normalize
    from sensorq.sources.tables import read_table

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = normalize(read_table(spark, os.path.join(data_root, "sf0.001"), "readings"))
        first = imp.impute_pass(staged.where("date_time IS NOT NULL"))
        second = imp.impute_pass(first, order=["date_time", imp.PLACE])
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (first, second)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert first.columns == second.columns == [*staged.columns, imp.PLACE]
    assert len(re.findall("FileScan parquet", plans[0])) == 1
    assert all("ReusedExchange" in plan for plan in plans)
