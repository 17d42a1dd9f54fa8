"""Announced files that fail to arrive in time, found while announcements and readings stream in.

A file is due 24 hours after its announcement. Both streams are read by one
query. Its ledger table holds what has to outlive a micro-batch: the files
still open, with when they were announced and when they first arrived, and how
far each stream has come. Each micro-batch reads the part of the ledger that
the one before it wrote and writes its own, under its number, so one that runs
again replaces its own part and reports no file twice.

A file is reported once both streams have passed its due time, since only then
is it certain that it is late. Both must come in the order of landing. Files
that arrive without an announcement stay open, in case one follows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorq.streaming.tables import BATCH_COL, read_last_part, upsert_sink, write_updates

LIMIT = timedelta(hours=24)
ANNOUNCED = "file_name string, station_id long, Iterator int, declared_rows long, announced_at timestamp"
#: The row without a file name tells how far each stream has come, in announced_at and arrived_at.
LEDGER = f"{ANNOUNCED}, arrived_at timestamp, overdue boolean"


def events(announcements: DataFrame, readings: DataFrame) -> DataFrame:
    """Both streams as one: announced files with announced_at, rows of arrived files with arrived_at."""
    announced = announcements.withColumnRenamed("landed_at", "announced_at")
    fields = [field.split() for field in ANNOUNCED.split(", ")]
    arrived = [F.col(name) if name == "file_name" else F.lit(None).cast(kind).alias(name) for name, kind in fields]
    never = F.lit(None).cast("timestamp").alias("arrived_at")
    return announced.select(*[name for name, _ in fields], never).union(readings.select(*arrived, F.col("landed_at").alias("arrived_at")))


def write_overdue(batch: DataFrame, batch_id: int, ledger: str) -> None:
    """Write the ledger part of one micro-batch of events."""
    last = read_last_part(batch.sparkSession, ledger, batch_id, LEDGER).where("NOT overdue").drop("overdue")
    both = ["announced_at", "arrived_at"]
    files = batch.unionByName(last).groupBy("file_name").agg(
        *[F.max(name).alias(name) for name in ("station_id", "Iterator", "declared_rows")],
        *[F.min(at).alias(at) for at in both],
        *[F.max(at).alias(f"last_{at}") for at in both],
    )
    reached = files.agg(*[F.max(f"last_{at}").alias(at) for at in both])
    passed = reached.where("announced_at IS NOT NULL AND arrived_at IS NOT NULL").select(F.least(*both)).scalar()
    due = F.col("announced_at") + F.lit(LIMIT)
    in_time = F.coalesce(F.col("arrived_at") <= due, F.lit(False))
    open_ = files.where("file_name IS NOT NULL").where(~in_time).withColumn("overdue", F.coalesce(due < passed, F.lit(False)))
    part = open_.drop(*[f"last_{at}" for at in both]).unionByName(reached.withColumn("overdue", F.lit(False)), allowMissingColumns=True)
    write_updates(part, batch_id, ledger)


def stream_overdue(announcements: DataFrame, readings: DataFrame, ledger: str, checkpoint: str, trigger=None):
    """Keep the ledger current from a stream of announcements and the raw feed."""
    return upsert_sink(events(announcements, readings), ledger, checkpoint, trigger, write=write_overdue)


def read_overdue(spark: SparkSession, ledger: str) -> DataFrame:
    """All files reported so far, each once, with when they were announced and due."""
    late = spark.read.schema(f"{LEDGER}, {BATCH_COL} long").parquet(ledger).where("overdue")
    names = [field.split()[0] for field in ANNOUNCED.split(", ")]
    return late.select(*names, (F.col("announced_at") + F.lit(LIMIT)).alias("due_at"))
