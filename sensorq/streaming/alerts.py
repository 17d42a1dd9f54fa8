"""Alerts and hourly extreme counts kept current while the feed streams in.

No watermark is set: every row counts however late it lands, so state grows
with the number of (station, day, kind) or (station, hour) keys. On a
cluster, use the RocksDB state store provider
(spark.sql.streaming.stateStore.providerClass) so that state lives on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.alerts import EXTREME_BODY, EXTREME_SUBJECT, MISSING_BODY, MISSING_SUBJECT, kinds_of
from sensorq.operators.normalize import normalize
from sensorq.operators.rules import is_out_of_range
from sensorq.streaming.tables import upsert_sink

ALERT_KEYS = ("station_id", "date", "kind")
HOURLY_KEYS = ("station_id", "hour_start")


def alert_updates(staged: DataFrame) -> DataFrame:
    """Streaming aggregate of alert rows per station, day label and kind."""
    subject = F.when(F.col("kind") == "missing", F.lit(MISSING_SUBJECT)).otherwise(F.lit(EXTREME_SUBJECT))
    body = F.when(F.col("kind") == "missing", F.lit(MISSING_BODY)).otherwise(F.lit(EXTREME_BODY))
    return (
        staged.select("station_id", "date", "date_time", F.explode(kinds_of()).alias("kind"))
        .groupBy(*ALERT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
        .select(*ALERT_KEYS, "n_rows", "first_time", "last_time", subject.alias("subject"),
                body.alias("body"))
    )


def stream_alerts(feed: DataFrame, table: str, checkpoint: str, trigger=None):
    """Keep the alert table at `table` current from a raw feed stream."""
    return upsert_sink(alert_updates(normalize(feed)), table, checkpoint, trigger, name=None)


def hourly_extreme_updates(staged: DataFrame) -> DataFrame:
    """Streaming count of out-of-range rows per station and hour."""
    return (
        staged.filter(F.col("date_time").isNotNull() & is_out_of_range())
        .groupBy("station_id", F.date_trunc("hour", "date_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("extreme_rows"),
            F.max(SF.without_nan("Tcontainer_2")).alias("max_value"),
        )
    )


def stream_hourly_extremes(feed: DataFrame, table: str, checkpoint: str, trigger=None):
    """Keep per-station hourly extreme counts at `table` current from a feed stream."""
    return upsert_sink(hourly_extreme_updates(normalize(feed)), table, checkpoint, trigger)
