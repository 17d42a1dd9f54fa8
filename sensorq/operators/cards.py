"""Memory cards checked against the feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.gapless import card_local_time, slot_start
from sensorq.operators.series import with_day, with_positions
from sensorq.schema import TEXT_MEASURES

#: Quarter hours by day and by night that a shift must hold.
LEAST_SLOTS = 4


def daylight(rows: DataFrame, time: str, keys=("station_id",)) -> DataFrame:
    """Quarter hours in which most irradiance values lie above 0 (light) or below it (not light); others are left out."""
    signs = reduce(Column.__add__, [F.coalesce(F.signum(SF.irradiance_value(m)), F.lit(0.0)) for m in TEXT_MEASURES])
    slots = rows.where(F.col(time).isNotNull()).groupBy(*keys, slot_start(time).alias("slot_time")).agg(F.sum(signs).alias("_sum"))
    return slots.where("_sum != 0").select(*keys, "slot_time", (F.col("_sum") > 0).alias("light"))


def card_clock_shifts(staged: DataFrame, cards: DataFrame, sites: DataFrame, keys=("station_id",)) -> DataFrame:
    """Stretches in which a memory card's clock was twelve hours wrong.

    A quarter hour of a card tells something if the feed is light then and
    dark 12 hours later, or the reverse. It is wrong if the card agrees with
    the later one. Wrong ones with no right one between them make a stretch,
    which counts with at least four light and four dark ones.
    """
    feed = daylight(staged, "date_time", keys)
    card = daylight(card_local_time(cards, sites), "local_time", keys)
    later = feed.select(*keys, F.expr("slot_time - INTERVAL 12 HOURS").alias("slot_time"), F.col("light").alias("_later"))
    told = card.join(feed.withColumnRenamed("light", "_now"), [*keys, "slot_time"]).join(later, [*keys, "slot_time"])
    told = told.where("_now != _later").select(*keys, "slot_time", "light", (F.col("light") == F.col("_now")).alias("right"))
    placed = with_positions(with_day(told, "slot_time"), {"right": F.col("right")}, keys, ["slot_time"])
    stretches = placed.where("NOT right").groupBy(*keys, "_cum_right").agg(
        F.min("slot_time").alias("first_time"),
        F.max("slot_time").alias("last_time"),
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if("light").alias("_light"),
    )
    dark = F.col("n_slots") - F.col("_light")
    return stretches.where((F.col("_light") >= LEAST_SLOTS) & (dark >= LEAST_SLOTS)).select(*keys, "first_time", "last_time", "n_slots")
