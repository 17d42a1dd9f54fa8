"""Result tables kept current by streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the full
current value of every key that received rows. foreachBatch writes those rows
under the batch's own folder, replacing it, so a micro-batch that is run
again after a failure leaves the table as if it ran once. Reading the table
takes, per key, the row from the latest batch: a merge by key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_updates(batch: DataFrame, batch_id: int, path: str) -> None:
    """Record one micro-batch's updated rows; a rerun of the batch replaces them."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_last_part(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the micro-batch before this one wrote; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id - 1}")


def upsert_sink(updates: DataFrame, path: str, checkpoint: str, trigger=None, name=None, write=write_updates):
    """Start a query that records each micro-batch's updated keys under path.

    write(batch, batch_id, path) must leave the same table when it runs again.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write(batch, batch_id, path))
    )
    if name:
        writer = writer.queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_upserts(spark: SparkSession, path: str, keys) -> DataFrame:
    """Current table: per key, the row written by the latest micro-batch.

    A top-1 aggregate per key (max_by on the batch number) that combines
    map-side.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, "_v.*")
