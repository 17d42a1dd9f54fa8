"""Sensors checked against the weather, their neighbours and the time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.gapless import card_local_time
from sensorq.schema import TEXT_MEASURES

TILTED = TEXT_MEASURES[:4]
#: Median irradiance in W/m2 from which sensors are compared.
BRIGHT = 200
#: Share of the variance that must remain for two inputs to count as independent, and for one to vary at all.
INDEPENDENT, VARIES = 1e-12, 1e-18


def cooling_excess(staged: DataFrame, keys=("station_id",)) -> DataFrame:
    """How much warmer the container was, day by day, than the weather lets expect.

    Each series' container temperature is fitted by least squares to the
    outside temperature and the irradiance, over all rows in which the three
    are known. The fit needs only means and (co)variances, which combine per
    day before the shuffle, and then over the days of the series. An input
    that never varies, or only along with the other, is left out of the fit,
    which does not change the fitted values.
    """
    inputs = {"y": SF.without_nan("Tcontainer_2"), "t": SF.without_nan("Tambient"), "g": SF.irradiance_value("Pyranometer_Gh")}
    rows = staged.where("date_time IS NOT NULL").select(*keys, F.to_date("date_time").alias("day"), *[v.alias(k) for k, v in inputs.items()])
    pairs = ["tt", "gg", "tg", "ty", "gy"]
    days = rows.dropna(subset=list(inputs)).groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(k).alias(k) for k in inputs], *[F.covar_pop(a, b).alias(a + b) for a, b in pairs]
    )
    series = Window.partitionBy(*keys)
    total = F.sum("n_rows").over(series)
    days = days.withColumns({f"{k}_mean": F.sum(F.col(k) * F.col("n_rows")).over(series) / total for k in inputs})
    off = {k: F.col(k) - F.col(f"{k}_mean") for k in inputs}
    days = days.withColumns({a + b: F.sum(F.col("n_rows") * (F.col(a + b) + off[a] * off[b])).over(series) / total for a, b in pairs})

    tt, gg, tg, ty, gy = map(F.col, pairs)
    t_varies, g_varies = (F.col(k + k) > VARIES * (1 + F.col(f"{k}_mean") ** 2) for k in "tg")
    left = tt * gg - tg * tg
    both = t_varies & g_varies & (left > INDEPENDENT * tt * gg)
    per_degree = F.when(both, (ty * gg - gy * tg) / left).when(t_varies, ty / tt).otherwise(0.0)
    per_watt = F.when(both, (gy * tt - ty * tg) / left).when(~t_varies & g_varies, gy / gg).otherwise(0.0)
    expected = F.col("y_mean") + per_degree * off["t"] + per_watt * off["g"]
    return days.select(*keys, "day", "n_rows", F.col("y").alias("actual_mean"), expected.alias("expected_mean"), (F.col("y") - expected).alias("excess"))


def pyranometer_drift(staged: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per series and tilted irradiance sensor: its mean ratio to the median sensor, and the ratio's trend.

    Only rows in which all four have a value and their median is bright count.
    The trend is the slope of a line through the daily ratios, each day weighing the same.
    """
    rows = staged.where("date_time IS NOT NULL").select(*keys, F.to_date("date_time").alias("day"), *[SF.irradiance_value(m).alias(m) for m in TILTED])
    ordered = F.sort_array(F.array(*TILTED))
    rows = rows.dropna(subset=TILTED).withColumn("_median", (ordered[1] + ordered[2]) / 2).where(F.col("_median") >= BRIGHT)
    days = rows.groupBy(*keys, "day").agg(*[F.avg(F.col(m) / F.col("_median")).alias(m) for m in TILTED])
    number = F.date_diff("day", F.lit("2000-01-01"))
    sensors = [
        F.struct(
            F.lit(m).alias("sensor"),
            F.count(m).alias("n_days"),
            F.avg(m).alias("mean_ratio"),
            (365 * F.regr_slope(m, number)).alias("change_per_year"),
        )
        for m in TILTED
    ]
    return days.groupBy(*keys).agg(F.array(*sensors).alias("_all")).select(*keys, F.inline("_all"))


def night_irradiance_check(staged_with_site: DataFrame, cards: DataFrame, sites: DataFrame) -> DataFrame:
    """Irradiance that contradicts the time of day, from the feed and from memory cards.

    Below 0 from 10:00 to 14:00 or above 50 from 22:00 to 02:00, local time.
    Rows without a local time are left out.
    """
    columns = ["source", "station_id", "site_id", "local_time"]
    feed = staged_with_site.select("*", F.lit("feed").alias("source"), F.col("date_time").alias("local_time"))
    card = card_local_time(cards, sites).withColumn("source", F.lit("card"))
    rows = feed.select(*columns, *TEXT_MEASURES).union(card.select(*columns, *TEXT_MEASURES)).where("local_time IS NOT NULL")
    hour = F.hour("local_time")
    noon, midnight = hour.between(10, 13), (hour >= 22) | (hour < 2)

    def cell(m):
        value = SF.irradiance_value(m)
        kind = F.when(noon & (value < 0), "negative_by_day").when(midnight & (value > 50), "positive_by_night")
        return F.struct(F.lit(m).alias("measure"), value.alias("value"), kind.alias("kind"))

    found = F.filter(F.array(*map(cell, TEXT_MEASURES)), lambda c: c["kind"].isNotNull())
    return rows.where(noon | midnight).select(*columns, F.inline(found))
