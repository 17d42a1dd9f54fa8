"""Building small staged frames for tests."""

import datetime as dt


from sensorq.schema import MEASURES, STAGED, TEXT_MEASURES


def staged_frame(spark, rows):
    """rows: dicts with any of the staged columns; missing ones are null.

    date_time may be given as "YYYY-MM-DD HH:MM"; date, time and hhmm are then
    derived from it unless given.
    """
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        ts = r.get("date_time")
        if isinstance(ts, str):
            ts = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M")
        r["date_time"] = ts
        if ts is not None:
            r.setdefault("date", ts.strftime("%d.%m.%Y"))
            r.setdefault("hhmm", ts.strftime("%H:%M"))
            r.setdefault("time", r["hhmm"] + "-" + (ts + dt.timedelta(minutes=15)).strftime("%H:%M"))
        r.setdefault("station_id", 1)
        r.setdefault("file_name", "f.csv")
        r.setdefault("landed_at", dt.datetime(2030, 1, 1) + dt.timedelta(seconds=i))
        r.setdefault("am_flag", None)
        out.append(tuple(r.get(f.name) for f in STAGED.fields))
    return spark.createDataFrame(out, STAGED)


def one_measure(spark, times, values, measure="Tambient", day="2024-01-31", **extra):
    """A single-station frame where only `measure` is set; other measures are 0."""
    rows = []
    for t, v in zip(times, values):
        r = {m: ("0" if m in TEXT_MEASURES else 0.0) for m in MEASURES}
        if isinstance(t, tuple):
            day_, t = t
        else:
            day_ = day
        r["date_time"] = f"{day_} {t}"
        r[measure] = v
        r.update(extra)
        rows.append(r)
    return staged_frame(spark, rows)


def column(df, name, order=("date_time", "landed_at")):
    return [r[name] for r in df.orderBy(*order).select(name).collect()]
