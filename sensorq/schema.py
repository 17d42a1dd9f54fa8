"""Column names and fixed schemas of the feed, the stage and the targets."""

from pyspark.sql import types as T

# The twelve sensor measures, in feed order.
MEASURES = [
    "Tambient",
    "Tcontainer_1",
    "Tcontainer_2",
    "Pyranometer_Gt_Row1",
    "Pyranometer_Gt_Row2",
    "Pyranometer_Gt_Row3",
    "Pyranometer_Gt_Row4",
    "Pyranometer_Gh",
    "Humidity",
    "APE",
    "WD",
    "WS",
]

# Irradiance arrives as text ("-1.874<", "1,046.31"); the rest are doubles.
TEXT_MEASURES = [
    "Pyranometer_Gt_Row1",
    "Pyranometer_Gt_Row2",
    "Pyranometer_Gt_Row3",
    "Pyranometer_Gt_Row4",
    "Pyranometer_Gh",
]
DOUBLE_MEASURES = [m for m in MEASURES if m not in TEXT_MEASURES]

SERIES_KEY = "station_id"

# The container band that the extreme route checks by default.
EXTREME_COLUMN = "Tcontainer_2"
EXTREME_LOW = 10.0
EXTREME_HIGH = 35.0


# Order of rows inside one station's series: event time, landing time, file.
# Rows equal in these three should be copies; should they differ anyway, the
# labels and measures break the tie so that every run gives the same answer.
SERIES_ORDER = ["date_time", "landed_at", "file_name", "date", "time", *MEASURES]


def measure_type(name: str) -> T.DataType:
    return T.StringType() if name in TEXT_MEASURES else T.DoubleType()


def _fields(names_types):
    return [T.StructField(n, t, True) for n, t in names_types]


MEASURE_FIELDS = _fields((m, measure_type(m)) for m in MEASURES)

# Raw feed row as landed: series key, day label, interval label, measures.
RAW_COLUMNS = ["station_id", "Date", "Time", *MEASURES]
RAW = T.StructType(
    _fields([("station_id", T.LongType()), ("Date", T.StringType()), ("Time", T.StringType())])
    + MEASURE_FIELDS
)

# The readings table: the raw columns plus delivery columns.
READINGS_COLUMNS = [
    "station_id", "site_id", "Iterator", "file_name", "landed_at", "Date", "Time", *MEASURES,
]
READINGS = T.StructType(
    _fields(
        [
            ("station_id", T.LongType()),
            ("site_id", T.LongType()),
            ("Iterator", T.IntegerType()),
            ("file_name", T.StringType()),
            ("landed_at", T.TimestampType()),
            ("Date", T.StringType()),
            ("Time", T.StringType()),
        ]
    )
    + MEASURE_FIELDS
)

# A landed file's row when the sender also stamps site and batch number; the
# file name and landing time come from the file itself.
DELIVERED = T.StructType([f for f in READINGS.fields if f.name not in ("file_name", "landed_at")])

# Staged (normalized) row.
STAGED_COLUMNS = [
    "station_id", "file_name", "landed_at", "date_time", "date", "time", "hhmm", "am_flag",
    *MEASURES,
]
STAGED = T.StructType(
    _fields(
        [
            ("station_id", T.LongType()),
            ("file_name", T.StringType()),
            ("landed_at", T.TimestampType()),
            ("date_time", T.TimestampType()),
            ("date", T.StringType()),
            ("time", T.StringType()),
            ("hhmm", T.StringType()),
            ("am_flag", T.StringType()),
        ]
    )
    + MEASURE_FIELDS
)

# Published imputed row: the staged layout without the AM/PM flag.
TARGET_COLUMNS = [c for c in STAGED_COLUMNS if c != "am_flag"]
TARGET = T.StructType([f for f in STAGED.fields if f.name != "am_flag"])

# Alert rows raised from the side routes.
ALERT_COLUMNS = [
    "station_id", "date", "kind", "n_rows", "first_time", "last_time", "subject", "body",
]
