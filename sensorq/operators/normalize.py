"""Projections over the feed: raw layout, normalization, target layout, ordering.

These are stateless and serve batch and streaming DataFrames alike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.schema import MEASURES, RAW_COLUMNS, SERIES_ORDER, STAGED_COLUMNS, TEXT_MEASURES

CARRY = ("station_id", "file_name", "landed_at")


def project_raw(df: DataFrame, keys=("station_id",)) -> DataFrame:
    """Series key plus the fourteen raw sensor columns, values as stored."""
    return df.select(*keys, *RAW_COLUMNS[1:])


def select_batch(df: DataFrame, n: int = 1, batch_col: str = "Iterator") -> DataFrame:
    """Rows of one delivery batch number; the predicate reaches the scan."""
    return df.filter(F.col(batch_col) == F.lit(n))


def normalize(df: DataFrame, carry=CARRY) -> DataFrame:
    """Raw rows to staged rows.

    date and time are the labels with U+0020 spaces trimmed; hhmm is the slot
    start; date_time the strict wall-clock reading of "date hhmm" (null when
    unreadable); am_flag AM/PM from the hour prefix. Measures pass unchanged.
    One output row per input row.
    """
    date = SF.trim_label("Date")
    time = SF.trim_label("Time")
    hhmm = SF.interval_start(time)
    return df.select(
        *carry,
        SF.event_time(date, hhmm).alias("date_time"),
        date.alias("date"),
        time.alias("time"),
        hhmm.alias("hhmm"),
        SF.am_flag(time).alias("am_flag"),
        *MEASURES,
    )


def project_target(df: DataFrame) -> DataFrame:
    """Staged rows without the AM/PM flag: the published target layout."""
    return df.select(*[c for c in df.columns if c not in ("am_flag", "hh")])


def sort_by_time(df: DataFrame, keys=("station_id",), order=SERIES_ORDER) -> DataFrame:
    """Total order by series key, then event time (nulls first) and tie-breaks."""
    first, *rest = order
    return df.orderBy(
        *[F.col(k).asc() for k in keys],
        F.col(first).asc_nulls_first(),
        *[F.col(c).asc() for c in rest],
    )


def parse_event_time(df: DataFrame) -> DataFrame:
    """One row per distinct label pair (raw_date, raw_time) with its parsed event time."""
    pairs = df.select("Date", "Time").distinct()
    date = SF.trim_label("Date")
    hhmm = SF.interval_start(SF.trim_label("Time"))
    dt = SF.event_time(date, hhmm)
    return pairs.select(
        F.col("Date").alias("raw_date"),
        F.col("Time").alias("raw_time"),
        date.alias("date"),
        hhmm.alias("hhmm"),
        dt.alias("date_time"),
        dt.isNotNull().alias("valid"),
    )


def parse_interval_label(df: DataFrame) -> DataFrame:
    """One row per distinct interval label (raw_time): slot start, hour, AM/PM, end check."""
    labels = df.select("Time").distinct()
    time = SF.trim_label("Time")
    hhmm = SF.interval_start(time)
    return labels.select(
        F.col("Time").alias("raw_time"),
        time.alias("time"),
        hhmm.alias("hhmm"),
        SF.hour_prefix(time).alias("start_hour"),
        SF.am_flag(time).alias("am_flag"),
        SF.hour_of_day(hhmm).alias("hour_of_day"),
        SF.end_label_ok(time).alias("end_ok"),
    )


def irradiance_numeric(staged: DataFrame, carry=(*CARRY, "date_time")) -> DataFrame:
    """The five irradiance text columns read as doubles (unreadable text is null)."""
    return staged.select(*carry, *[SF.irradiance_value(m).alias(m) for m in TEXT_MEASURES])


def label_reason(raw_date="Date", raw_time="Time"):
    """Why a row's labels cannot be placed: the first failing check, else null."""
    date = SF.trim_label(raw_date)
    return (
        F.when(F.col(raw_date).isNull(), F.lit("date_null"))
        .when(F.col(raw_time).isNull(), F.lit("time_null"))
        .when(~SF.is_valid_day_label(date), F.lit("date_bad"))
    )


def split_by_label(raw: DataFrame, carry=CARRY):
    """Normalize and split into (valid rows, quarantined rows with a reason).

    Valid rows have an event time and continue to the stage. The others are
    set aside with the first reason that applies: date_null, time_null,
    date_bad, else time_bad. Together they hold every input row once.
    """
    staged = normalize(raw.withColumn("_reason", label_reason()), carry=(*carry, "_reason"))
    columns = [*carry, *STAGED_COLUMNS[len(CARRY):]]
    valid = staged.filter(F.col("date_time").isNotNull()).select(*columns)
    quarantine = staged.filter(F.col("date_time").isNull()).select(
        *columns, F.coalesce(F.col("_reason"), F.lit("time_bad")).alias("reason")
    )
    return valid, quarantine


def write_by_label(raw: DataFrame, stage: str, quarantine: str) -> None:
    """Write the two parts of split_by_label as Parquet tables; every row lands in one of them."""
    for part, path in zip(split_by_label(raw), (stage, quarantine), strict=True):
        part.write.parquet(path)
