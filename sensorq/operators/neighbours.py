"""Estimating the weather during long outages from other stations.

A station's value is its usual one at that time of day and month, plus how far
other stations lie from their own usual values at that moment, nearer ones
counting more. Stations of one site lie at the same place. So deviations are
first added up per site, and a missing value meets one row per site, never one
per station.

The merged slots are gathered once, by station and month. That serves both the
usual values and the runs of missing ones, which are then kept as a table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.gapless import merged_slots
from sensorq.operators.rules import measure_value
from sensorq.operators.series import SEG, with_positions
from sensorq.plans.joins import join_small
from sensorq.schema import TEXT_MEASURES
from sensorq.sources.workspace import stored

WEATHER = ["Tambient", "Humidity", "WS", *TEXT_MEASURES]
#: Quarter hours from which an outage is long.
LONG = 12
EARTH_KM = 6371.0
MONTH = "_month"


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance of two places in degrees."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    square = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _cells(measures, **parts) -> Column:
    """One struct per measure, with its name and the given parts of it."""
    return F.array(*[F.struct(F.lit(m).alias("measure"), *[part(m).alias(name) for name, part in parts.items()]) for m in measures])


def neighbour_fill(staged: DataFrame, cards: DataFrame, sites: DataFrame, station_sites: DataFrame, measures=WEATHER) -> DataFrame:
    """One row per station, slot and measure missing in 12 or more slots on end: donors and estimated value.

    station_sites has the site_id of each station. Stations at unknown places
    neither donate nor have donors. Without donors, or without a usual value, the value is null.
    """
    numbers = [SF.without_nan(measure_value(m)).alias(m) for m in measures]
    segment = F.struct("station_id", F.trunc("slot_time", "month").alias(MONTH)).alias(SEG)
    slots = merged_slots(staged, cards, sites).select("station_id", "slot_time", segment, *numbers).repartition(SEG)
    same_time = Window.partitionBy(SEG, F.date_format("slot_time", "HH:mm"))
    slots = slots.withColumns({f"usual_{m}": F.avg(m).over(same_time) for m in measures})
    runs = with_positions(slots, {m: F.col(m).isNull() for m in measures}, order=["slot_time"], bucket=MONTH)
    # A known value is needed as its distance from the usual one, a missing one as its run and usual value.
    parts = {"off": lambda m: F.col(m) - F.col(f"usual_{m}")}
    parts |= {"run": lambda m: F.when(F.col(m).isNull(), F.col("_pos") - F.col(f"_cum_{m}"))}
    parts |= {"usual": lambda m: F.when(F.col(m).isNull(), F.col(f"usual_{m}"))}
    slots = stored(runs.select("station_id", "slot_time", *[part(m).alias(f"{name}_{m}") for name, part in parts.items() for m in measures]), "slots")

    known_place = sites.select("site_id", SF.without_nan("latitude").alias("lat"), SF.without_nan("longitude").alias("lon")).dropna()
    places = stored(join_small(station_sites, known_place, ["site_id"], "inner"), "places")
    totals = [total(f"off_{m}").alias(f"{name}_{m}") for name, total in {"n": F.count, "sum": F.sum}.items() for m in measures]
    donors = slots.join(places, "station_id").groupBy("slot_time", "site_id", "lat", "lon").agg(*totals)
    sums = F.filter(_cells(measures, n=lambda m: F.col(f"n_{m}"), off=lambda m: F.col(f"sum_{m}")), lambda c: c["n"] > 0)
    donors = donors.select("lat", "lon", "slot_time", F.inline(sums))
    donors = donors.groupBy("slot_time", "measure").agg(F.collect_list(F.struct("lat", "lon", "n", "off")).alias("donors"))

    gaps = F.filter(_cells(measures, run=lambda m: F.col(f"run_{m}"), usual=lambda m: F.col(f"usual_{m}")), lambda c: c["run"].isNotNull())
    missing = slots.select("station_id", "slot_time", F.inline(gaps))
    long = missing.groupBy("station_id", "measure", "run").count().where(F.col("count") >= LONG).drop("count")
    missing = missing.join(long, ["station_id", "measure", "run"], "left_semi").join(places, "station_id", "left").join(donors, ["slot_time", "measure"], "left")

    def total(part) -> Column:
        return F.aggregate("donors", F.lit(0.0), lambda sum_, d: sum_ + part(d))

    def weight(d) -> Column:
        return 1 / (distance_km(F.col("lat"), F.col("lon"), d["lat"], d["lon"]) + 10) ** 2

    n_donors = F.when(F.col("lat").isNotNull() & F.col("donors").isNotNull(), total(lambda d: d["n"])).otherwise(0).cast("long")
    off = total(lambda d: weight(d) * d["off"]) / total(lambda d: weight(d) * d["n"])
    return missing.select("station_id", "slot_time", "measure", n_donors.alias("donors"), (F.col("usual") + off).alias("value"))
