"""Label parsing: day labels "dd.MM.yyyy" and interval labels "HH:mm-HH:mm".

All functions return Spark Column expressions built from SQL built-ins, so they
run inside whole-stage codegen on both batch and streaming plans. Parsing is
strict and never raises: unreadable labels give null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shapes of a day label, a slot start and the combined event-time text.
DAY_LABEL = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
# There is no year 0000.
EVENT_TEXT = r"^[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}$"
CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"
INTERVAL = r"^([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_label(c) -> Column:
    """Strip U+0020 spaces from both ends; other white space stays."""
    return F.trim(_col(c))


def interval_start(time) -> Column:
    """First five characters of a trimmed interval label: the slot start "HH:mm"."""
    return F.substring(_col(time), 1, 5)


def timestamp_text(date, hhmm) -> Column:
    """Day label, a space and slot start; null when either is null."""
    return F.concat(_col(date), F.lit(" "), _col(hhmm))


def event_time(date, hhmm) -> Column:
    """Wall-clock event time of a trimmed day label and slot start.

    The text must be exactly dd.MM.yyyy HH:mm with a real calendar date and a
    clock time from 00:00 to 23:59; anything else gives null. The text is put
    in ISO order and cast, which is much faster than parsing by a pattern.
    """
    day = _col(date)
    iso_day = F.concat_ws("-", F.substring(day, 7, 4), F.substring(day, 4, 2), F.substring(day, 1, 2))
    return F.when(
        timestamp_text(day, hhmm).rlike(EVENT_TEXT), timestamp_text(iso_day, hhmm).try_cast("timestamp")
    )


def is_valid_day_label(date) -> Column:
    """True when a trimmed day label is a real dd.MM.yyyy calendar date."""
    d = _col(date)
    return F.coalesce(
        d.rlike(DAY_LABEL) & F.try_to_timestamp(d, F.lit("dd.MM.yyyy")).isNotNull(),
        F.lit(False),
    )


def hour_prefix(time) -> Column:
    """First two characters of a trimmed interval label read as an integer, else null."""
    return F.substring(_col(time), 1, 2).try_cast("int")


def am_flag(time) -> Column:
    """AM when the label's hour prefix is below 12, otherwise PM (also for null)."""
    return F.when(hour_prefix(time) < 12, F.lit("AM")).otherwise(F.lit("PM"))


def hour_of_day(hhmm) -> Column:
    """Hour 0 to 23 of a valid "HH:mm" slot start, else null."""
    h = _col(hhmm)
    return F.when(h.rlike(CLOCK), F.substring(h, 1, 2).cast("int"))


def _minutes(c: Column) -> Column:
    return F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")


def end_label_ok(time) -> Column:
    """True when a trimmed interval label ends 15 minutes after it starts.

    The end wraps from 23:45 to 00:00. Any other non-null label is false and a
    null label gives null.
    """
    t = _col(time)
    start = _minutes(t)
    end = _minutes(F.substring(t, 7, 5))
    well_formed = t.rlike(INTERVAL)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(well_formed & (((start + 15) % 1440) == end), F.lit(False))
    )


def first_present(*cols) -> Column:
    """The first non-null of the given columns."""
    return F.coalesce(*[_col(c) for c in cols])
