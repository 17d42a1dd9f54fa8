"""Series-order helpers that stay balanced when one station holds most rows.

A station's series is ordered by event time and tie-breaks. A plain window
partitioned by station sends a whole station to one task, which does not
scale when one station holds a large share of the data. These helpers
partition by (station, day) instead, and carry across day boundaries the few
facts a day needs from its past: the last rows of the nearest earlier days,
or running counts of earlier days. Those facts come from a per-day summary
with one row per station and day, which is small next to the readings.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorq.schema import SERIES_ORDER

BUCKET = "_day"


def with_day(df: DataFrame, ts: str = "date_time", bucket: str = BUCKET) -> DataFrame:
    """Add the day bucket of the event time."""
    return df.withColumn(bucket, F.to_date(F.col(ts)))


def _order(order) -> list:
    return [F.col(c).asc() for c in order]


def day_window(keys, order=SERIES_ORDER, bucket: str = BUCKET):
    return Window.partitionBy(*keys, bucket).orderBy(*_order(order))


def _in_day_lags(cols, w, depth: int) -> dict:
    """Lags of each column inside its day segment, before any context."""
    out = {}
    for c in cols:
        for i in range(1, depth + 1):
            out[f"_d{i}_{c}"] = F.lag(c, i).over(w)
    return out


def _patched_lags(cols, depth: int) -> dict:
    """c__lag1 and c__lag2: in-day lags, with a day's first rows taking the
    carried context rows _c1 (previous row) and _c2 (the one before)."""
    out = {}
    for c in cols:
        out[f"{c}__lag1"] = F.when(F.col("_rn") == 1, F.col(f"_c1.{c}")).otherwise(F.col(f"_d1_{c}"))
        if depth == 2:
            out[f"{c}__lag2"] = (
                F.when(F.col("_rn") == 1, F.col(f"_c2.{c}"))
                .when(F.col("_rn") == 2, F.col(f"_c1.{c}"))
                .otherwise(F.col(f"_d2_{c}"))
            )
    return out


def _lag_scratch(cols, depth: int) -> list:
    return ["_c1", "_c2", *[f"_d{i}_{c}" for c in cols for i in range(1, depth + 1)]]


def with_previous_rows(
    df: DataFrame,
    cols,
    keys=("station_id",),
    order=SERIES_ORDER,
    depth: int = 2,
    bucket: str = BUCKET,
) -> DataFrame:
    """Add, for each column c, the values of the previous rows in series order.

    Adds c__lag1 (and c__lag2 when depth is 2), null for the series' first
    rows, plus _rn, the row's position inside its day. df must carry the day
    bucket; rows with a null bucket form their own group, which gets no
    context and gives none. Work is partitioned by (keys, day);
    the last `depth` rows of each day reach the next day through a small
    per-day table joined back on (keys, day).
    """
    if depth not in (1, 2):
        raise ValueError("depth must be 1 or 2")
    cols = list(cols)
    w_desc = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).desc() for c in order])
    row = F.struct(*[F.col(c) for c in cols])
    tails = (
        df.select(*keys, bucket, *order, *[c for c in cols if c not in order])
        .withColumn("_rd", F.row_number().over(w_desc))
        .filter(F.col("_rd") <= depth)
        .groupBy(*keys, bucket)
        .agg(
            *[
                F.first(F.when(F.col("_rd") == i, row), ignorenulls=True).alias(f"_t{i}")
                for i in range(1, depth + 1)
            ]
        )
    )
    w_days = Window.partitionBy(*keys).orderBy(F.col(bucket).asc_nulls_last())
    ctx_cols = [F.lag("_t1", 1).over(w_days).alias("_c1")]
    if depth == 2:
        ctx_cols.append(
            F.coalesce(F.lag("_t2", 1).over(w_days), F.lag("_t1", 2).over(w_days)).alias("_c2")
        )
    context = tails.select(*keys, bucket, *ctx_cols).filter(F.col(bucket).isNotNull())
    # Position and in-day lags come from one sort of the rows; the join then
    # only patches the first rows of each day with the carried context.
    w = day_window(keys, order, bucket)
    ranked = df.withColumns({"_rn": F.row_number().over(w), **_in_day_lags(cols, w, depth)})
    joined = ranked.join(context, [*keys, bucket], "left")
    return joined.withColumns(_patched_lags(cols, depth)).drop(*_lag_scratch(cols, depth))


SEG = "_seg"


def with_previous_rows_shared(
    df: DataFrame,
    cols,
    keys=("station_id",),
    order=SERIES_ORDER,
    depth: int = 2,
    bucket: str = BUCKET,
) -> DataFrame:
    """Add, for each column c, the values of the previous rows in series order.

    Adds c__lag1 (and c__lag2 when depth is 2), null for the series' first
    rows, plus _rn, the row's position inside its day, and _seg, the
    (keys, day) struct the rows are partitioned by; later windows inside a
    day should partition by _seg (and finer) to reuse that partitioning.
    df must carry the day bucket; rows with a null bucket form their own
    group, which gets no context and gives none.

    Rows are partitioned once by the segment (keys, day), a struct that is
    never null, so no null filter is inferred for the join. The last `depth`
    rows of each segment are picked from the same partitioned rows, moved to
    the next segment of the series through a small per-day table, and joined
    back on the segment. When the caller's result keeps exactly the columns
    of df (minus the day), both uses of the partitioned rows are the same
    plan and Spark shuffles and scans the input once. If the caller drops
    columns, use with_previous_rows instead: it scans twice but shuffles the
    per-day tails after a partial top-k, which is cheaper than a second full
    shuffle.
    """
    if depth not in (1, 2):
        raise ValueError("depth must be 1 or 2")
    cols = list(cols)
    data = df.withColumn(SEG, F.struct(*[F.col(k) for k in keys], F.col(bucket)))
    w = Window.partitionBy(SEG).orderBy(*_order(order))
    # Position and in-day lags share one sort; the tails branch does not use
    # the lags, so they are pruned there and both branches keep one exchange.
    ranked = data.withColumns({"_rn": F.row_number().over(w), **_in_day_lags(cols, w, depth)}).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(SEG))
    )
    # The tails carry every column, so both uses of `ranked` read the same
    # columns and share one exchange.
    everything = F.struct(*[F.col(c) for c in df.columns if c != bucket])
    tails = (
        ranked.filter(F.col("_rn") > F.col("_cnt") - depth)
        .groupBy(SEG)
        .agg(
            *[
                F.first(F.when(F.col("_rn") == F.col("_cnt") - (i - 1), everything), ignorenulls=True).alias(f"_t{i}")
                for i in range(1, depth + 1)
            ]
        )
    )
    w_days = Window.partitionBy(*[F.col(SEG)[k] for k in keys]).orderBy(F.col(SEG)[bucket].asc_nulls_last())
    ctx_cols = [F.lag("_t1", 1).over(w_days).alias("_c1")]
    if depth == 2:
        ctx_cols.append(
            F.coalesce(F.lag("_t2", 1).over(w_days), F.lag("_t1", 2).over(w_days)).alias("_c2")
        )
    context = tails.select(SEG, *ctx_cols).filter(F.col(SEG)[bucket].isNotNull())
    joined = ranked.join(context, SEG, "left")
    return joined.withColumns(_patched_lags(cols, depth)).drop(*_lag_scratch(cols, depth), "_cnt")


def with_positions(
    df: DataFrame,
    flags: dict,
    keys=("station_id",),
    order=SERIES_ORDER,
    bucket: str = BUCKET,
) -> DataFrame:
    """Add _pos, the row's 1-based position in its series, and running counts.

    For each name -> boolean Column in flags, adds _cum_<name>: how many rows up
    to and including this one have the flag set. With these, a run of
    consecutive flagged rows is the set of flagged rows sharing
    _pos - _cum_<name>.

    Rows are partitioned by the (keys, day) segment. Each segment's row count
    and flag counts are read off the same partitioned rows, turned into
    prefix sums over a small per-day table and joined back on the segment.
    When the caller's result uses the key, order and flag columns of df and
    no others, both branches read the same columns and Spark scans and
    shuffles the input once.
    """
    data = df if SEG in df.columns else df.withColumn(SEG, F.struct(*[F.col(k) for k in keys], F.col(bucket)))
    data = data.withColumns({f"_f_{k}": v.cast("long") for k, v in flags.items()})
    w = Window.partitionBy(SEG).orderBy(*_order(order))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = data.withColumns(
        {"_rn": F.row_number().over(w), **{f"_in_{k}": F.sum(f"_f_{k}").over(running) for k in flags}}
    )
    # Grouping by the key columns as well keeps them in this branch, as the
    # caller's result does, so that both branches read the same columns.
    daily = ranked.groupBy(SEG, *keys).agg(
        F.max("_rn").alias("_n"),
        *[F.max(f"_in_{k}").alias(f"_s_{k}") for k in flags],
    )
    before = (
        Window.partitionBy(*keys)
        .orderBy(F.col(SEG)[bucket].asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = daily.select(
        SEG,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in flags],
    )
    out = ranked.join(offsets, SEG, "left")
    out = out.withColumns(
        {
            "_pos": F.col("_off") + F.col("_rn"),
            **{f"_cum_{k}": F.col(f"_off_{k}") + F.col(f"_in_{k}") for k in flags},
        }
    )
    return out.drop(
        "_off", "_rn", *[f"_off_{k}" for k in flags], *[f"_f_{k}" for k in flags], *[f"_in_{k}" for k in flags]
    )


def any_of(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)
