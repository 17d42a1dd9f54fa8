"""What stations sent over time: versions of each slot, and the registry brought in line."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorq.schema import MEASURES, SERIES_ORDER


def reading_versions(staged: DataFrame, measures=MEASURES, keys=("station_id",)) -> DataFrame:
    """Every version of each station slot with the time it was valid.

    Each landing with rows of a slot gives it a state, that of the last of
    them in series order. A state that differs from the one before in any
    measure begins a version, so resent rows that change nothing begin none.
    """
    slot = [*keys, "date_time"]
    last = F.max_by(F.struct("file_name", *measures), F.struct(*SERIES_ORDER[2:])).alias("_last")
    states = staged.where("date_time IS NOT NULL").groupBy(*slot, "landed_at").agg(last)
    in_time = Window.partitionBy(*slot).orderBy("landed_at")
    states = states.withColumn("_before", F.lag("_last").over(in_time))
    changes = [(~F.col("_last")[m].eqNullSafe(F.col("_before")[m])).cast("int") for m in measures]
    n_changed = F.when(F.col("_before").isNull(), 0).otherwise(reduce(Column.__add__, changes))
    begun = states.withColumn("n_changed", n_changed).where((F.col("n_changed") > 0) | F.col("_before").isNull())
    return begun.select(
        *slot,
        F.row_number().over(in_time).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"),
        "_last.file_name",
        "n_changed",
        *[f"_last.{m}" for m in measures],
    )


def clean_code(code) -> Column:
    """A station code without spaces at its ends and with a to z in upper case."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def registry_repair(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """The station registry with clean codes, missing sites and missing stations, and what was done to each row.

    Readings are first reduced to one row per station and site, then per station.
    """
    per_site = readings.groupBy("station_id", "site_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("landed_at", "file_name")).alias("first"),
        F.max("landed_at").alias("last_landed"),
    )
    sent = per_site.groupBy("station_id").agg(
        F.max_by("site_id", F.struct("n", -F.col("site_id"))).alias("sent_site_id"),
        F.min("first").alias("first"),
        F.max("last_landed").alias("last_landed"),
    )
    known = stations.select("station_id", F.struct("station_code", "site_id", "model", "installed_at", "retired_at").alias("known"))
    both = known.join(sent, "station_id", "full_outer")
    code = clean_code(F.when(F.col("known").isNull(), F.substring_index("first.file_name", "_", 1)).otherwise(F.col("known.station_code")))
    status = (
        F.when(F.col("known").isNull(), "added")
        .when(F.col("first").isNull(), "silent")
        .when(F.col("known.site_id") != F.col("sent_site_id"), "site_conflict")
        .when(F.col("known.site_id").isNull(), "site_filled")
        .when(code != F.col("known.station_code"), "code_cleaned")
        .otherwise("unchanged")
    )
    return both.select(
        "station_id",
        code.alias("station_code"),
        F.coalesce("known.site_id", "sent_site_id").alias("site_id"),
        "sent_site_id",
        "known.model",
        "known.installed_at",
        "known.retired_at",
        F.col("first.landed_at").alias("first_landed"),
        "last_landed",
        status.alias("status"),
    )
