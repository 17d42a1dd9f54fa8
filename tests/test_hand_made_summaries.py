"""Imputation reports, alerts, null profiles and hourly means with expected rows written by hand."""

import datetime as dt
from rows import staged_frame
from sensorq.operators.impute import impute_cell_sources, impute_fill_counts, imputed_share_daily
from sensorq.operators.quality import measure_null_profile
from sensorq.schema import MEASURES, TEXT_MEASURES

D = dt.datetime
NAN = float("nan")


def full(time, **changes):
    """A complete reading with the given changes."""
    return {"date_time": time, **{m: "20.0" if m in TEXT_MEASURES else 20.0 for m in MEASURES}, **changes}


def tambient(*times_values):
    return [full(f"2024-01-01 {time}", Tambient=value) for time, value in times_values]


SERIES = tambient(("00:30", 1.0), ("00:45", None), ("01:00", None), ("01:15", None), ("01:30", 5.0), ("02:00", None), ("03:00", None), ("04:00", None), ("05:00", None))


def test_sources_of_filled_cells(spark):
    at = lambda h, m=0: D(2024, 1, 1, h, m)
    got = [(r.date_time, r.measure, r.tier, r.donor_time) for r in impute_cell_sources(staged_frame(spark, SERIES)).orderBy("date_time").collect()]
    assert got == [
        (at(0, 45), "Tambient", "previous_row", at(0, 30)),
        (at(1), "Tambient", "hour_end", at(1, 30)),
        (at(1, 15), "Tambient", "hour_end", at(1, 30)),
        (at(2), "Tambient", "previous_row", at(1, 30)),
        (at(3), "Tambient", "previous_hour_end", at(1, 30)),
        (at(4), "Tambient", "unfilled", None),
        (at(5), "Tambient", "unfilled", None),
    ]


def test_counts_and_daily_share_of_filled_cells(spark):
    rows = staged_frame(spark, [*SERIES, full(None, Tambient=None)])
    counts = {r.measure: tuple(r)[2:] for r in impute_fill_counts(rows).collect()}
    assert counts["Tambient"] == (10, 2, 2, 2, 1, 3)
    assert counts["WS"] == (10, 10, 0, 0, 0, 0) and len(counts) == len(MEASURES)
    (day,) = imputed_share_daily(rows).collect()
    assert (day.n_cells, day.missing_cells, day.unfilled, day.filled_share) == (9 * 12, 7, 2, 5 / 7)


def test_profile_of_missing_values(spark):
    values = [None, None, 1.0, NAN, None, 2.0]
    rows = [full(f"2024-01-01 0{i}:00", Humidity=v) for i, v in enumerate(values)] + [full(None, Humidity=None)]
    got = {r.measure: tuple(r)[2:] for r in measure_null_profile(staged_frame(spark, rows)).collect()}
    assert got["Humidity"] == (7, 4, 1, 2) and got["Pyranometer_Gh"] == (7, 0, 0, 0)


def test_fill_counts_never_turn_cells_into_rows_before_counting(spark):
    plan = impute_fill_counts(staged_frame(spark, [{"date_time": "2024-01-01 00:00"}]))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
