"""Column expressions for labels, event times and irradiance text."""

from sensorq.functions.labels import (
    am_flag,
    end_label_ok,
    event_time,
    first_present,
    hour_of_day,
    hour_prefix,
    interval_start,
    is_valid_day_label,
    timestamp_text,
    trim_label,
)
from sensorq.functions.numbers import irradiance_value, parse_utc_offset_minutes, without_nan

__all__ = [
    "am_flag",
    "end_label_ok",
    "event_time",
    "first_present",
    "hour_of_day",
    "hour_prefix",
    "interval_start",
    "is_valid_day_label",
    "timestamp_text",
    "trim_label",
    "irradiance_value",
    "parse_utc_offset_minutes",
    "without_nan",
]
