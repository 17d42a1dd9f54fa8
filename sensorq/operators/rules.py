"""Routing rules: out-of-range and incomplete readings, and configured bands.

Routes copy rows; they never remove them. A row can be both extreme and
incomplete, and every row stays in the main stage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.series import any_of
from sensorq.plans.joins import join_small
from sensorq.schema import EXTREME_COLUMN, EXTREME_HIGH, EXTREME_LOW, MEASURES, TEXT_MEASURES


def is_out_of_range(column: str = EXTREME_COLUMN, low=EXTREME_LOW, high=EXTREME_HIGH) -> Column:
    """Strictly below low or above high, or NaN; the bounds and null are not extreme."""
    v = F.col(column)
    return F.coalesce((v < F.lit(low)) | (v > F.lit(high)) | F.isnan(v), F.lit(False))


def is_incomplete(columns=MEASURES) -> Column:
    """Any of the measures is null; NaN is a value."""
    return any_of([F.col(c).isNull() for c in columns])


def out_of_range(df: DataFrame, column: str = EXTREME_COLUMN, low=EXTREME_LOW, high=EXTREME_HIGH):
    """Rows whose column lies strictly outside [low, high], or is NaN."""
    return df.filter(is_out_of_range(column, low, high))


def incomplete(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Rows in which any measure is null. Labels are not tested."""
    return df.filter(is_incomplete(columns))


def measure_value(m: str) -> Column:
    """A measure as a double; irradiance text is parsed, unreadable text is null."""
    return SF.irradiance_value(m) if m in TEXT_MEASURES else F.col(m)


def resolved_rules(limits: DataFrame, measures=MEASURES) -> DataFrame:
    """Clean the hand-typed limits table into one rule per (site_id, measure).

    The measure text matches a schema name after trimming spaces, case
    ignored; unknown and empty names are dropped. site_id null is the fleet
    default. Should a site carry two rules for one measure, the lowest
    rule_id wins. Bounds stay as stored.
    """
    names = F.create_map(*[x for m in measures for x in (F.lit(m.lower()), F.lit(m))])
    cleaned = limits.select(
        "rule_id",
        "site_id",
        names[F.lower(F.trim(F.col("measure")))].alias("measure"),
        F.col("low").cast("double").alias("low"),
        F.col("high").cast("double").alias("high"),
    ).filter(F.col("measure").isNotNull())
    return (
        cleaned.groupBy("site_id", "measure")
        .agg(F.min_by(F.struct("rule_id", "low", "high"), F.col("rule_id")).alias("r"))
        .select("site_id", "measure", "r.rule_id", "r.low", "r.high")
    )


def limit_breaches(
    staged_with_site: DataFrame,
    limits: DataFrame,
    measures=MEASURES,
    carry=("station_id", "site_id", "file_name", "date_time"),
) -> DataFrame:
    """One row per reading and measure whose value breaks its band.

    Site rules replace the fleet default for their site and measure. Bounds
    are inclusive and a null or NaN bound is open; a NaN value always breaches
    and null never does. The rules become one small row per site, joined by broadcast
    behind a size check, and one value for the fleet, so the readings are
    never shuffled, and only cells that breach their band become rows.
    """
    rules = resolved_rules(limits, measures)
    by_measure = F.map_from_entries(F.collect_list(F.struct("measure", F.struct("rule_id", "low", "high"))))
    fleet = rules.filter(F.col("site_id").isNull()).agg(by_measure)
    sites = rules.filter(F.col("site_id").isNotNull()).groupBy("site_id").agg(by_measure.alias("_site"))
    readings = staged_with_site.select(*dict.fromkeys([*carry, "site_id", *measures]))
    ruled = join_small(readings, sites, ["site_id"], "left").withColumn("_fleet", fleet.scalar())

    def cell(m: str) -> Column:
        rule = F.coalesce(F.col("_site")[m], F.col("_fleet")[m])
        value = F.when(rule.isNotNull(), measure_value(m)).alias("value")
        return F.struct(F.lit(m).alias("measure"), value, rule.alias("rule"))

    def breaches(c: Column) -> Column:
        v, rule = c["value"], c["rule"]
        below, above = v < SF.without_nan(rule["low"]), v > SF.without_nan(rule["high"])
        return v.isNotNull() & (F.isnan(v) | F.coalesce(below, F.lit(False)) | F.coalesce(above, F.lit(False)))

    broken = F.explode(F.filter(F.array(*[cell(m) for m in measures]), breaches)).alias("_c")
    return ruled.select(*carry, broken).select(
        *carry, "_c.measure", "_c.value", "_c.rule.low", "_c.rule.high", "_c.rule.rule_id"
    )
