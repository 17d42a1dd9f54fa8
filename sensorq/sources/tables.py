"""Loading the project's Parquet tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

TABLES = ("readings", "deliveries", "stations", "sites", "limits", "card_readings")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan root/name.parquet. Filters and column selections applied later
    are pushed into this scan by the optimizer."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
