"""Numeric helpers: irradiance text, NaN handling and UTC offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number after the optional trailing "<" is dropped: plain digits, or digits
# grouped in threes by commas, with an optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
GROUPED_NUMBER = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"
UTC_OFFSET = r"^([+-])([0-9]{2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def irradiance_value(text) -> Column:
    """Irradiance text as a double.

    Trims U+0020 spaces, drops one trailing "<" (night readings; the sign is
    kept as written) and removes thousands separators. Anything that is not
    then a plain decimal number, such as a logger error text, gives null.
    """
    t = F.trim(_col(text))
    body = F.regexp_replace(t, "<$", "")
    ok = body.rlike(PLAIN_NUMBER) | body.rlike(GROUPED_NUMBER)
    return F.when(ok, F.regexp_replace(body, ",", "").try_cast("double"))


def without_nan(c) -> Column:
    """The value, or null when it is NaN; aggregates over it then skip NaN."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def parse_utc_offset_minutes(offset) -> Column:
    """Minutes east of UTC for an offset text "+HH:MM" / "-HH:MM", else null."""
    o = _col(offset)
    sign = F.when(F.regexp_extract(o, UTC_OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(o, UTC_OFFSET, 2).try_cast("int")
    minutes = F.regexp_extract(o, UTC_OFFSET, 3).try_cast("int")
    return F.when(o.rlike(UTC_OFFSET), sign * (hours * 60 + minutes))
