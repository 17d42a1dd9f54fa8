"""Alarms for stations that stop delivering, raised while the feed streams in.

A station is silent when none of its rows lands within 36 hours after one of
its landings. The alarm is raised once rows of any station have landed after
that time, and notes later when the station came back.

The ledger table holds each station's last landing. Each micro-batch reads the
part that the one before it wrote and writes its own, under its number, so one
that runs again raises no alarm twice. The feed must come in the order of landing.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorq.streaming.tables import read_last_part, read_upserts, upsert_sink, write_updates

LIMIT = timedelta(hours=36)
KEYS = ("station_id", "last_landed")
#: back_at is null for a station's last landing, alarm is set once it is too long ago.
LEDGER = "station_id long, last_landed timestamp, site_id long, back_at timestamp, alarm boolean"


def write_silences(batch: DataFrame, batch_id: int, ledger: str) -> None:
    """Write the ledger part of one micro-batch of feed rows (station_id, site_id, landed_at)."""
    last = read_last_part(batch.sparkSession, ledger, batch_id, LEDGER).where("back_at IS NULL")
    rows = batch.select("station_id", F.col("landed_at").alias("last_landed"), "site_id")
    landings = rows.union(last.select("station_id", "last_landed", "site_id")).groupBy(*KEYS).agg(F.min("site_id").alias("site_id"))
    next_ = F.lead("last_landed").over(Window.partitionBy("station_id").orderBy("last_landed"))
    now = landings.agg(F.max("last_landed")).scalar()
    alarm = F.coalesce("back_at", now) > F.col("last_landed") + F.lit(LIMIT)
    part = landings.withColumn("back_at", next_).withColumn("alarm", alarm)
    write_updates(part.where("alarm OR back_at IS NULL"), batch_id, ledger)


def stream_silences(feed: DataFrame, ledger: str, checkpoint: str, trigger=None):
    """Keep the ledger current from a raw feed stream that carries site_id."""
    return upsert_sink(feed.select("station_id", "site_id", "landed_at"), ledger, checkpoint, trigger, write=write_silences)


def read_silences(spark: SparkSession, ledger: str) -> DataFrame:
    """All silences so far, with the alarm's time and the station's return."""
    found = read_upserts(spark, ledger, KEYS).where("alarm")
    return found.select("station_id", "site_id", "last_landed", (F.col("last_landed") + F.lit(LIMIT)).alias("alarm_at"), "back_at")
