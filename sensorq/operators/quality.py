"""Data-quality views of the feed: runs, gaps, repeats, lateness, registry checks.

Per-station questions are answered with aggregates that combine map-side and
with series windows partitioned by (station, day) (sensorq.operators.series),
never with a window over a whole station.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.rules import is_out_of_range
from sensorq.operators.series import BUCKET, with_day, with_positions, with_previous_rows_shared
from sensorq.plans.joins import join_small
from sensorq.schema import EXTREME_COLUMN, MEASURES, SERIES_ORDER, TEXT_MEASURES

SLOT_MICROS = 15 * 60 * 1_000_000
SLOTS_PER_DAY = 96


def _placed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("date_time").isNotNull())


def extreme_runs(staged: DataFrame, column: str = EXTREME_COLUMN, keys=("station_id",)) -> DataFrame:
    """Episodes of consecutive out-of-range rows per station.

    Absent slots do not break a run; an in-range row does. A run is the set
    of flagged rows sharing (position - running count of flagged rows).
    """
    flag = is_out_of_range(column)
    rows = staged.select(*dict.fromkeys([*keys, *SERIES_ORDER, column]))
    pos = with_positions(with_day(_placed(rows)), {"x": flag}, keys)
    v = SF.without_nan(column)
    return (
        pos.filter(flag)
        .groupBy(*keys, (F.col("_pos") - F.col("_cum_x")).alias("_run"))
        .agg(
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .drop("_run")
    )


def outage_runs(staged: DataFrame, measures=MEASURES, keys=("station_id",)) -> DataFrame:
    """Stretches of consecutive rows with a null measure, per station and measure."""
    flags = {f"m{i}": F.col(m).isNull() for i, m in enumerate(measures)}
    rows = staged.select(*dict.fromkeys([*keys, *SERIES_ORDER, *measures]))
    pos = with_positions(with_day(_placed(rows)), flags, keys)
    cells = F.explode(
        F.filter(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(m).isNull().alias("missing"),
                        (F.col("_pos") - F.col(f"_cum_m{i}")).alias("run"),
                    )
                    for i, m in enumerate(measures)
                ]
            ),
            lambda c: c["missing"],
        )
    )
    return (
        pos.select(*keys, "date_time", cells.alias("_c"))
        .groupBy(*keys, "_c.measure", "_c.run")
        .agg(
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select(*keys, "measure", "first_time", "last_time", "n_rows")
    )


def measure_null_profile(staged: DataFrame, measures=MEASURES, keys=("station_id",)) -> DataFrame:
    """Per station and measure: rows, nulls, NaNs and the longest null stretch."""
    counts = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(m).isNull(), 1)).alias(f"_n_{i}") for i, m in enumerate(measures)],
        *[
            (F.count(F.when(F.isnan(m), 1)) if m not in TEXT_MEASURES else F.lit(0).cast("long")).alias(
                f"_nan_{i}"
            )
            for i, m in enumerate(measures)
        ],
    )
    long = counts.select(
        *keys,
        "n_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"_n_{i}").alias("n_null"),
                        F.col(f"_nan_{i}").alias("n_nan"),
                    )
                    for i, m in enumerate(measures)
                ]
            )
        ).alias("_c"),
    ).select(*keys, "_c.measure", "n_rows", "_c.n_null", "_c.n_nan")
    longest = outage_runs(staged, measures, keys).groupBy(*keys, "measure").agg(
        F.max("n_rows").alias("longest_run")
    )
    return long.join(longest, [*keys, "measure"], "left").select(
        *keys, "measure", "n_rows", "n_null", "n_nan",
        F.coalesce(F.col("longest_run"), F.lit(0)).cast("long").alias("longest_run"),
    )


def latest_reading(staged: DataFrame, keys=("station_id",), order=SERIES_ORDER) -> DataFrame:
    """Each station's last row in series order, all columns.

    The latest value of the first order column is found on its own, since whole
    rows in an aggregate are sorted in memory. Only rows that have it are
    compared further.
    """
    first = order[0]
    others = [c for c in staged.columns if c not in keys]
    placed = _placed(staged)
    newest = placed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(first).alias("_newest"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rows = placed.join(newest, [*same, F.col(first) == F.col("_newest")], "left_semi")
    last = F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_r")
    return rows.groupBy(*keys).agg(last).select(*keys, "_r.*")


def stale_stations(staged: DataFrame, stations: DataFrame, hours: float = 24.0) -> DataFrame:
    """Stations whose last event time lags the fleet's last by more than `hours`.

    The per-station maxima are one small row per station; the fleet maximum is
    a scalar subquery over them, so nothing runs before the result is asked for.
    """
    last = staged.groupBy("station_id").agg(F.max("date_time").alias("last_time"))
    fleet_last = last.agg(F.max("last_time")).scalar()
    behind = (F.unix_micros(fleet_last) - F.unix_micros("last_time")) / 3_600_000_000.0
    late = last.select("station_id", "last_time", behind.alias("hours_behind")).filter(
        F.col("last_time").isNull() | (F.col("hours_behind") > F.lit(hours))
    )
    codes = stations.select("station_id", "station_code")
    return late.join(codes, "station_id", "left").select(
        "station_id", "station_code", "last_time", "hours_behind"
    )


def daily_completeness(staged: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per station and day: distinct slots present, absent of 96, rows, findings.

    Two aggregation levels (slot, then day) turn the distinct slot count into
    a plain count, and both combine map-side.
    """
    from sensorq.operators.rules import is_incomplete

    per_slot = (
        _placed(staged)
        .groupBy(*keys, F.to_date("date_time").alias("day"), "date_time")
        .agg(
            F.count(F.lit(1)).alias("r"),
            F.count(F.when(is_incomplete(), 1)).alias("i"),
            F.count(F.when(is_out_of_range(), 1)).alias("e"),
        )
    )
    return per_slot.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("slots"),
        (F.lit(SLOTS_PER_DAY) - F.count(F.lit(1))).alias("absent"),
        F.sum("r").alias("rows"),
        F.sum("i").alias("incomplete_rows"),
        F.sum("e").alias("extreme_rows"),
    )


def absent_slots(staged: DataFrame, keys=("station_id",)) -> DataFrame:
    """15-minute slots from a station's first to last event time with no row.

    Expected slots are generated in chunks of one day (a day list per
    station, then 96 slots per chunk), so a station covering years spreads
    over many tasks; present slots are removed with an anti join.
    """
    placed = _placed(staged)
    span = placed.groupBy(*keys).agg(
        F.unix_micros(F.min("date_time")).alias("_lo"),
        F.unix_micros(F.max("date_time")).alias("_hi"),
    )
    n_slots = F.floor((F.col("_hi") - F.col("_lo")) / F.lit(SLOT_MICROS)).cast("long") + 1
    chunks = span.select(
        *keys,
        "_lo",
        n_slots.alias("_n"),
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((n_slots - 1) / SLOTS_PER_DAY).cast("long"))
        ).alias("_chunk"),
    ).repartition(*keys, "_chunk")
    first = F.col("_chunk") * SLOTS_PER_DAY
    last = F.least(first + SLOTS_PER_DAY, F.col("_n")) - 1
    expected = chunks.select(*keys, "_lo", F.explode(F.sequence(first, last)).alias("_i")).select(
        *keys, F.timestamp_micros(F.col("_lo") + F.col("_i") * F.lit(SLOT_MICROS)).alias("slot_time")
    )
    present = placed.select(*keys, F.col("date_time").alias("slot_time")).distinct()
    return expected.join(present, [*keys, "slot_time"], "left_anti")


def duplicate_slots(staged: DataFrame, measures=MEASURES, keys=("station_id",)) -> DataFrame:
    """Station slots held by two or more rows, and whether the copies differ.

    Versions compare the twelve measures as a struct, so null equals null
    and NaN equals NaN. Slots with a single row, which are most, are left out
    before anything is compared.
    """
    version = F.struct(*[F.col(m) for m in measures])
    rows = _placed(staged).select(*dict.fromkeys([*keys, "date_time", "file_name", *measures]))
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys, "date_time"))
    return (
        rows.withColumn("_copies", copies)
        .filter("_copies >= 2")
        .groupBy(*keys, "date_time")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct(version).alias("n_versions"),
        )
        .withColumn("conflict", F.col("n_versions") > 1)
    )


def dedupe_readings(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per distinct reading (station, labels, measures as delivered).

    Delivery columns come from the first delivery: earliest landed_at, then
    smallest file_name. Grouping treats null as equal to null and NaN as
    equal to NaN; partial aggregation collapses copies before the shuffle.
    """
    key = ["station_id", "Date", "Time", *measures]
    first = F.min_by(
        F.struct("site_id", "Iterator", "file_name", "landed_at"),
        F.struct("landed_at", "file_name"),
    ).alias("_d")
    return (
        readings.groupBy(*key)
        .agg(first)
        .select(
            "station_id", "_d.site_id", "_d.Iterator", "_d.file_name", "_d.landed_at",
            "Date", "Time", *measures,
        )
    )


def late_readings(staged: DataFrame, keys=("station_id",)) -> DataFrame:
    """Rows that landed after some later slot of the same station had landed.

    newer_landed is the earliest landing time among the station's rows with a
    greater event time: a suffix minimum, computed per (station, day) inside
    the day and over a small per-day table across days.
    """
    placed = _placed(staged)
    slots = with_day(
        placed.groupBy(*keys, "date_time").agg(F.min("landed_at").alias("_first_landed"))
    )
    later_in_day = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(F.col("date_time").asc())
        .rowsBetween(1, Window.unboundedFollowing)
    )
    days = slots.groupBy(*keys, BUCKET).agg(F.min("_first_landed").alias("_day_first"))
    later_days = (
        Window.partitionBy(*keys).orderBy(F.col(BUCKET).asc()).rowsBetween(1, Window.unboundedFollowing)
    )
    days = days.select(*keys, BUCKET, F.min("_day_first").over(later_days).alias("_after_day"))
    newer = (
        slots.withColumn("_in_day", F.min("_first_landed").over(later_in_day))
        .join(days, [*keys, BUCKET], "left")
        .select(
            *keys,
            "date_time",
            F.least(F.col("_in_day"), F.col("_after_day")).alias("newer_landed"),
        )
    )
    rows = placed.select(*keys, "date_time", "file_name", "landed_at").join(
        newer, [*keys, "date_time"], "inner"
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("newer_landed")) / 3_600_000_000.0
    return rows.filter(F.col("newer_landed") < F.col("landed_at")).select(
        *keys, "date_time", "file_name", "landed_at", "newer_landed", delay.alias("delay_hours")
    )


def delivery_reconcile(deliveries: DataFrame, readings: DataFrame) -> DataFrame:
    """Manifest against received rows, file by file, with a status.

    Received rows are counted per file before the full outer join, so the
    join sees one row per file on each side.
    """
    received = readings.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("received_rows"), F.min("station_id").alias("_r_station")
    )
    manifest = deliveries.select(
        "file_name", F.col("station_id").alias("_d_station"), "declared_rows", F.lit(True).alias("_announced")
    )
    both = manifest.join(received, "file_name", "full_outer")
    received_rows = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    status = (
        F.when(received_rows == 0, F.lit("never_arrived"))
        .when(F.col("_announced").isNull(), F.lit("unannounced"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") != received_rows, F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "file_name",
        F.coalesce(F.col("_d_station"), F.col("_r_station")).alias("station_id"),
        "declared_rows",
        received_rows.alias("received_rows"),
        status.alias("status"),
    )


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations sending readings that are missing from the registry.

    Readings are first reduced to one row per station, so the anti join is
    between two station-sized tables.
    """
    per_station = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min("site_id").alias("site_id"),
    )
    return per_station.join(stations.select("station_id"), "station_id", "left_anti")


def utc_event_time(staged_with_site: DataFrame, sites: DataFrame) -> DataFrame:
    """Local wall-clock event time shifted to UTC by the site's fixed offset."""
    offsets = sites.select("site_id", "utc_offset")
    joined = join_small(staged_with_site, offsets, ["site_id"], "left")
    minutes = SF.parse_utc_offset_minutes("utc_offset")
    utc = F.timestamp_micros(F.unix_micros("date_time") - minutes.cast("long") * 60_000_000)
    return joined.select(
        "station_id", "site_id", "file_name", "landed_at", "date_time", "utc_offset",
        utc.alias("date_time_utc"),
    )


def enrich_readings(staged_with_site: DataFrame, stations: DataFrame, sites: DataFrame) -> DataFrame:
    """Staged rows with registry and site attributes; nothing dropped or repeated.

    The registry grows with the fleet, so it is broadcast only under the size
    bound; sites are a fixed small dimension.
    """
    registry = stations.select(
        "station_id", "station_code", "model", F.col("site_id").alias("registry_site_id")
    )
    site_cols = sites.select("site_id", "site_code", "utc_offset")
    out = join_small(staged_with_site, registry, ["station_id"], "left")
    out = join_small(out, site_cols, ["site_id"], "left")
    base = [c for c in staged_with_site.columns if c != "site_id"]
    return out.select(
        *base, "station_code", "model", "registry_site_id", "site_id", "site_code", "utc_offset"
    )


# Measures checked for a frozen logger: APE is constant by design and left out.
STUCK_MEASURES = [m for m in MEASURES if m != "APE"]


def stuck_sensor_runs(
    staged: DataFrame, measures=STUCK_MEASURES, min_slots: int = 4, keys=("station_id",)
) -> DataFrame:
    """Runs of consecutive readings whose measure repeats the same value.

    A row is stuck for a measure when its value (non-null, not NaN; irradiance
    compared as delivered text) equals the previous row's value in series
    order; a run is a maximal stretch of stuck rows together with the row
    that started it. Runs covering at least min_slots distinct slots are
    returned (four slots: one hour of a frozen logger). Only stuck cells are
    unpivoted, and runs are found with running counts per (station, day).
    """
    rows = staged.select(*dict.fromkeys([*keys, *SERIES_ORDER, *measures]))
    placed = with_day(_placed(rows))
    lagged = with_previous_rows_shared(placed, [*measures, "date_time"], keys, depth=1)

    def same(m):
        v, p = F.col(m), F.col(f"{m}__lag1")
        ok = v.isNotNull() & p.isNotNull()
        if m not in TEXT_MEASURES:
            ok = ok & ~F.isnan(v) & ~F.isnan(p)
        return F.coalesce(ok & (v == p), F.lit(False))

    flags = {f"m{i}": same(m) for i, m in enumerate(measures)}
    pos = with_positions(lagged.drop("_rn"), flags, keys)
    cells = F.explode(
        F.filter(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        flags[f"m{i}"].alias("stuck"),
                        F.col(m).cast("string").alias("value"),
                        (F.col("_pos") - F.col(f"_cum_m{i}")).alias("run"),
                    )
                    for i, m in enumerate(measures)
                ]
            ),
            lambda c: c["stuck"],
        )
    )
    stuck = pos.select(*keys, "_pos", "date_time", F.col("date_time__lag1").alias("_start"), cells.alias("_c"))
    runs = stuck.groupBy(*keys, "_c.measure", "_c.run").agg(
        F.first("_c.value").alias("value"),
        F.min_by("_start", "_pos").alias("first_time"),
        F.max("date_time").alias("last_time"),
        (F.count(F.lit(1)) + 1).alias("n_rows"),
        F.count_distinct("date_time").alias("_stuck_slots"),
        F.min("date_time").alias("_first_stuck"),
    )
    n_slots = F.col("_stuck_slots") + F.when(F.col("first_time") < F.col("_first_stuck"), 1).otherwise(0)
    return runs.select(
        *keys, "measure", "value", "first_time", "last_time", "n_rows", n_slots.cast("long").alias("n_slots")
    ).filter(F.col("n_slots") >= min_slots)
