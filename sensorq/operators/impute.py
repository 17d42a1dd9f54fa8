"""Three-tier gap filling of measure values within each station's series.

For one measure x, rows i of a series in series order (event time, landing
time, file name):

    p[i]   = x[i], or the previous row's original x when x[i] is null
    out[i] = first non-null of p[i], p[end(i)], p[prev_end(i)]

end(i) is the last row of i's hour and prev_end(i) the last row of the
nearest earlier hour holding rows. This is not a forward fill: the middle
tier looks ahead to the end of the hour, and nulls can remain after long
outages. Rows without an event time pass through unchanged and donate
nothing. Each measure is filled on its own and observed values (NaN
included) never change.

The whole rule needs no join in the hot path: over the series, q[i] = p[i-1]
is the previous row's p, and the first row of an hour has its prev_end as
previous row. So out = coalesce(p, last(p), first(q)) over the hour. Series
windows run per (station, day) with the two rows before each day carried in
(see sensorq.operators.series), so a station holding most of the data still
spreads over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq.functions import first_present
from sensorq.operators.normalize import project_target
from sensorq.operators.series import (
    BUCKET,
    SEG,
    any_of,
    day_window,
    with_day,
    with_previous_rows,
    with_previous_rows_shared,
)
from sensorq.schema import MEASURES, SERIES_ORDER
from sensorq.sources.workspace import stored

HOUR = "_hour"
PLACE = "_place"
TIERS = ["observed", "previous_row", "hour_end", "previous_hour_end", "unfilled"]


def _placed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("date_time").isNotNull())


def _unplaced(df: DataFrame) -> DataFrame:
    return df.filter(F.col("date_time").isNull())


def _hour_window(keys, shared=False):
    # _rn is the row's position in its day in series order, so ordering the
    # hour by it is the series order with a single integer sort key. The
    # hour window partitions inside the partitioning of the series windows.
    parts = [SEG, HOUR] if shared else [*keys, BUCKET, HOUR]
    return (
        Window.partitionBy(*parts)
        .orderBy("_rn")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def fill_previous_row(
    staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER
) -> DataFrame:
    """First tier only: a null takes the previous row's original value.

    Only the first null of a run is filled. Rows without an event time are
    not part of any series and pass through. Columns are the input's.
    """
    lagged = with_previous_rows_shared(with_day(staged), measures, keys, order, depth=1)
    unplaced = F.col("date_time").isNull()
    return lagged.select(
        *[
            F.when(unplaced, F.col(c)).otherwise(first_present(F.col(c), F.col(f"{c}__lag1"))).alias(c)
            if c in measures
            else F.col(c)
            for c in staged.columns
        ]
    )


def hour_end_times(staged: DataFrame, keys=("station_id",)) -> DataFrame:
    """Latest slot label per station, date and hour, with the hour's row count.

    A text max: zero-padded "HH:mm" labels sort in time order.
    """
    return (
        _placed(staged)
        .groupBy(*keys, "date", F.hour("date_time").alias("hour"))
        .agg(F.max("hhmm").alias("last_hhmm"), F.count(F.lit(1)).alias("n_rows"))
    )


def hour_end_rows(
    staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER
) -> DataFrame:
    """The last row of each station hour, with its measures after the first tier.

    The first tier (previous row's original value) is applied to staged rows,
    then one aggregate with max_by on the original series order picks each
    hour's last row: a top-1 per group that combines map-side, so a busy hour
    or station needs no single-task sort. Nulls are kept.
    """
    rows = staged.select(*dict.fromkeys([*keys, *order, *measures]))
    return first_tier_with_hour_ends(rows, measures, keys, order)[1]


def first_tier_with_hour_ends(
    staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER
):
    """(fill_previous_row's rows, hour_end_rows' rows) from one pass over staged.

    Both come from the same partitioned, lagged rows. The hour-end pick carries
    every input column, so all branches read the same columns and Spark scans
    and shuffles the input once for the two; callers should pass only the
    columns they keep.
    """
    lagged = with_previous_rows_shared(with_day(staged), measures, keys, order, depth=1)
    unplaced = F.col("date_time").isNull()
    filled = {m: first_present(F.col(m), F.col(f"{m}__lag1")) for m in measures}
    first = lagged.select(
        *[
            F.when(unplaced, F.col(c)).otherwise(filled[c]).alias(c) if c in measures else F.col(c)
            for c in staged.columns
        ]
    )
    picked = F.struct(
        *[F.col(c) for c in staged.columns if c not in measures],
        *[filled[m].alias(m) for m in measures],
    )
    last = F.max_by(picked, F.struct(*[F.col(c) for c in order])).alias("_last")
    ends = (
        _placed(lagged)
        .groupBy(*keys, "date", F.hour("date_time").alias("hour"))
        .agg(last)
        .select(*keys, "date", "hour", "_last.date_time", *[f"_last.{m}" for m in measures])
    )
    return first, ends


def fill_previous_hour(
    hour_rows: DataFrame, measures=MEASURES, keys=("station_id",)
) -> DataFrame:
    """The hourly lookup: each hour row's nulls take the previous hour row's value.

    The previous hour row is the nearest earlier hour holding rows, taken as
    it was before this step.
    """
    lagged = with_previous_rows(
        with_day(hour_rows), measures, keys, order=["date_time"], depth=1
    )
    return lagged.select(
        *[
            first_present(F.col(c), F.col(f"{c}__lag1")).alias(c) if c in measures else F.col(c)
            for c in hour_rows.columns
        ]
    )


def fill_from_hourly(
    first_tier: DataFrame, hourly: DataFrame, measures=MEASURES, keys=("station_id",)
) -> DataFrame:
    """Last tier: values still null take the hourly lookup's value.

    The lookup has one row per station, date and hour, so the left join never
    multiplies rows. Rows without an event time pass through. The lookup has
    about a quarter of the rows of its input, so it is joined by shuffle, not
    broadcast.
    """
    lookup = hourly.select(
        *keys, "date", "hour", *[F.col(m).alias(f"_h_{m}") for m in measures]
    )
    placed = _placed(first_tier).withColumn("hour", F.hour("date_time"))
    joined = placed.join(lookup, [*keys, "date", "hour"], "left")
    filled = joined.select(
        *[
            first_present(F.col(c), F.col(f"_h_{c}")).alias(c) if c in measures else F.col(c)
            for c in first_tier.columns
        ]
    )
    return project_target(filled.unionByName(_unplaced(first_tier)))


def _tiered(
    staged: DataFrame, measures, keys, order, provenance: bool, shared: bool = False
) -> DataFrame:
    """Rows with, per measure m, the filled value m and (optionally) _tier_m
    and _donor_m. With shared=True the caller must keep exactly the columns
    of staged plus the hour (see with_previous_rows_shared)."""
    lag_cols = list(measures) + (["date_time"] if provenance else [])
    rows = with_day(staged).withColumn(HOUR, F.hour("date_time"))
    helper = with_previous_rows_shared if shared else with_previous_rows
    lagged = helper(rows, lag_cols, keys, order, depth=2)
    wh = _hour_window(keys, shared)
    unplaced = F.col("date_time").isNull()
    cols = {}
    for m in measures:
        x, x1, x2 = F.col(m), F.col(f"{m}__lag1"), F.col(f"{m}__lag2")
        p = first_present(x, x1)
        q = first_present(x1, x2)
        if not provenance:
            filled = first_present(p, F.last(p).over(wh), F.first(q).over(wh))
            cols[m] = F.when(unplaced, x).otherwise(filled)
            continue
        t, t1, t2 = F.col("date_time"), F.col("date_time__lag1"), F.col("date_time__lag2")
        p_src = F.when(x.isNotNull(), t).when(x1.isNotNull(), t1)
        q_src = F.when(x1.isNotNull(), t1).when(x2.isNotNull(), t2)
        end = F.last(F.struct(p.alias("v"), p_src.alias("d"))).over(wh)
        prev = F.first(F.struct(q.alias("v"), q_src.alias("d"))).over(wh)
        cols[f"_end_{m}"] = end
        cols[f"_prev_{m}"] = prev
    out = lagged.withColumns(cols)
    if not provenance:
        return out
    tiers = {}
    for m in measures:
        x, x1 = F.col(m), F.col(f"{m}__lag1")
        end, prev = F.col(f"_end_{m}"), F.col(f"_prev_{m}")
        tiers[f"_tier_{m}"] = (
            F.when(x.isNotNull(), F.lit("observed"))
            .when(unplaced, F.lit("unfilled"))
            .when(x1.isNotNull(), F.lit("previous_row"))
            .when(end["v"].isNotNull(), F.lit("hour_end"))
            .when(prev["v"].isNotNull(), F.lit("previous_hour_end"))
            .otherwise(F.lit("unfilled"))
        )
        tiers[f"_donor_{m}"] = (
            F.when(x.isNotNull() | unplaced, F.lit(None).cast("timestamp"))
            .when(x1.isNotNull(), F.col("date_time__lag1"))
            .when(end["v"].isNotNull(), end["d"])
            .when(prev["v"].isNotNull(), prev["d"])
        )
        tiers[m] = F.when(unplaced, x).otherwise(first_present(x, x1, end["v"], prev["v"]))
    return out.withColumns(tiers)


def impute(
    staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER
) -> DataFrame:
    """The whole three-tier fill. One output row per input row, repeats kept,
    with the staged columns minus am_flag."""
    rows = project_target(staged)
    filled = _tiered(rows, measures, keys, order, provenance=False, shared=True)
    # Keeping every input column lets the series windows read the input
    # through one shared exchange.
    return filled.select(*rows.columns)


def impute_cells(
    staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER, only_missing=False
) -> DataFrame:
    """Every measure cell, or every missing one, with how imputation sets it.

    One row per input row and measure with: the row's keys and delivery
    columns, measure, missing (null in the input), tier (observed,
    previous_row, hour_end, previous_hour_end or unfilled) and donor_time,
    the event time of the row whose observed value filled the cell.
    Rows without an event time are observed or unfilled.
    """
    base = [*keys, "file_name", "landed_at", "date_time"]
    rows = staged.select(*dict.fromkeys([*base, *order, *measures]))
    tiered = _tiered(rows, measures, keys, order, provenance=True, shared=True)

    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                (F.col(f"_tier_{m}") != F.lit("observed")).alias("missing"),
                F.col(f"_tier_{m}").alias("tier"),
                F.col(f"_donor_{m}").alias("donor_time"),
            )
            for m in measures
        ]
    )
    if only_missing:
        # Picked before the explode, so that observed cells never become rows.
        cells = F.filter(cells, lambda cell: cell["missing"])
    return tiered.select(*base, F.explode(cells).alias("_cell")).select(*base, "_cell.*")


def impute_cell_sources(staged: DataFrame, **kw) -> DataFrame:
    """Every missing cell with the tier and donor reading that filled it."""
    cells = impute_cells(staged, only_missing=True, **kw)
    keys = kw.get("keys", ("station_id",))
    return cells.select(*keys, "file_name", "landed_at", "date_time", "measure", "tier", "donor_time")


def impute_fill_counts(staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER):
    """Per station and measure, how many cells each tier set.

    Which tier fills a cell follows from where values are present, so no value
    and no donor is looked up. Counts combine map-side per station before the
    shuffle, so a station with most of the rows costs no more than any other,
    and cells become rows only after they are counted.
    """
    rows = with_day(staged.select(*dict.fromkeys([*keys, *order, *measures]))).withColumn(HOUR, F.hour("date_time"))
    lagged = with_previous_rows_shared(rows, measures, keys, order, depth=2)
    wh = _hour_window(keys, shared=True)
    unplaced = F.col("date_time").isNull()
    present = {}
    for i, m in enumerate(measures):
        x, x1, x2 = [F.col(c).isNotNull() for c in (m, f"{m}__lag1", f"{m}__lag2")]
        present[f"_end_{i}"] = F.last(x | x1).over(wh)
        present[f"_prev_{i}"] = F.first(x1 | x2).over(wh)
    tiers = [
        F.when(F.col(m).isNotNull(), 0).when(unplaced, 4).when(F.col(f"{m}__lag1").isNotNull(), 1)
        .when(F.col(f"_end_{i}"), 2).when(F.col(f"_prev_{i}"), 3).otherwise(4).alias(f"_tier_{i}")
        for i, m in enumerate(measures)
    ]
    counted = [
        F.count_if(F.col(f"_tier_{i}") == t).alias(f"_{t}_{i}") for i in range(len(measures)) for t in range(len(TIERS))
    ]
    counts = lagged.withColumns(present).select(*keys, *tiers).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cells"), *counted)
    cells = [
        F.struct(F.lit(m).alias("measure"), "n_cells", *[F.col(f"_{t}_{i}").alias(tier) for t, tier in enumerate(TIERS)])
        for i, m in enumerate(measures)
    ]
    return counts.select(*keys, F.inline(F.array(*cells)))


def impute_pass(placed: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER) -> DataFrame:
    """The three-tier fill of rows with an event time, and _place, each row's place in its day."""
    filled = _tiered(placed, measures, keys, order, provenance=False, shared=True)
    return filled.withColumn(PLACE, F.col("_rn")).select(*dict.fromkeys([*placed.columns, PLACE]))


def impute_until_stable(
    staged: DataFrame, measures=MEASURES, keys=("station_id",), order=SERIES_ORDER
) -> DataFrame:
    """Apply the rule to its own output until a pass fills no more cells.

    A pass looks ahead only to the end of an hour. So passes are repeated as
    long as some hour has a measure that is set in some rows and null in
    others, which takes no more passes than an hour has rows. Every further
    pass would only carry the last value before an outage one hour on; one
    forward fill does that for outages of any length. It runs per station and
    day, with the last earlier value of each measure as the day's first row.

    Rows keep the places that they have in the series before the first pass,
    whatever gets filled. Each pass shuffles the rows once and ends in a
    Parquet table under spark.checkpoint.dir.
    """
    rows = impute_pass(_placed(staged), measures, keys, order)
    uneven = any_of([F.count(m).between(1, F.count(F.lit(1)) - 1) for m in measures])
    while True:
        rows = stored(rows, "imputed-pass")
        hours = rows.groupBy(*keys, F.to_date("date_time"), F.hour("date_time"))
        if hours.agg(uneven.alias("_uneven")).filter("_uneven").isEmpty():
            break
        rows = impute_pass(rows, measures, keys, ["date_time", PLACE])

    days = with_day(rows)
    last = [F.max_by(m, F.when(F.col(m).isNotNull(), F.col(PLACE))).alias(m) for m in measures]
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.groupBy(*keys, BUCKET).agg(*last).select(
        *keys, BUCKET, F.lit(0).alias(PLACE), *[F.last(m, ignorenulls=True).over(earlier).alias(m) for m in measures]
    )
    so_far = day_window(keys, [PLACE]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.unionByName(carried, allowMissingColumns=True).withColumns(
        {m: F.last(m, ignorenulls=True).over(so_far) for m in measures}
    )
    return project_target(filled.filter(F.col(PLACE) > 0).select(*staged.columns).unionByName(_unplaced(staged)))


def imputed_share_daily(staged: DataFrame, measures=MEASURES, keys=("station_id",)) -> DataFrame:
    """Per station and day, how the day's missing cells were filled.

    Counts of measure cells, missing cells and cells set by each tier, and
    filled_share, the filled part of the missing cells (null when none were
    missing). Rows without an event time have no day and are left out.
    """
    cells = impute_cells(staged, measures=measures, keys=keys).filter(F.col("date_time").isNotNull())
    counts = cells.groupBy(*keys, F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("missing"), 1)).alias("missing_cells"),
        *[F.count(F.when(F.col("tier") == t, 1)).alias(t) for t in TIERS[1:]],
    )
    filled = F.col("previous_row") + F.col("hour_end") + F.col("previous_hour_end")
    return counts.withColumn(
        "filled_share", F.when(F.col("missing_cells") > 0, filled / F.col("missing_cells"))
    )
