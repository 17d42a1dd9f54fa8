"""Daily summaries of the fleet that merge: how many stations reported, how warm containers were.

One small row per site and day holds a distinct-count sketch of the stations
and a quantile sketch of Tcontainer_2. New rows are summed up on their own and
merged into the rows of their days; old readings are not read again, and other
days are not touched. Any span of days is answered by merging its rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.plans.refresh import DAY
from sensorq.schema import EXTREME_COLUMN
from sensorq.sources.workspace import ensure_checkpoint_dir

#: Sizes of the sketches: errors of some 1% of the stations, and some 0.4% of the ranks.
STATION_BITS, QUANTILE_SIZE = 14, 800
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
SUMMARY = "site_id long, stations binary, n long, temperatures binary, loads array<string>, day date"


def summarize(staged_with_site: DataFrame, load: str) -> DataFrame:
    """Summaries of new staged rows per site and day; rows without an event time have no day."""
    value = SF.without_nan(EXTREME_COLUMN)
    return staged_with_site.where("date_time IS NOT NULL").groupBy("site_id", F.to_date("date_time").alias(DAY)).agg(
        F.hll_sketch_agg("station_id", STATION_BITS).alias("stations"),
        F.count(value).alias("n"),
        F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("temperatures"),
        F.array(F.lit(load)).alias("loads"),
    )


def update_summaries(spark: SparkSession, new_rows: DataFrame, path: str, load: str) -> None:
    """Merge new staged rows (with site_id) into the summaries at path.

    load names the delivery. Each summary knows the loads it holds, so a load that
    runs again after a failure changes nothing that it had finished.
    """
    ensure_checkpoint_dir(spark)
    new = summarize(new_rows, load).checkpoint()
    days = [r[0] for r in new.select(DAY).distinct().collect()]
    # So that the first load finds a table.
    new.limit(0).select("site_id", "stations", "n", "temperatures", "loads", DAY).write.mode("append").partitionBy(DAY).parquet(path)
    old = spark.read.schema(SUMMARY).parquet(path).where(F.col(DAY).isin(days))
    done = old.where(F.array_contains("loads", load)).select("site_id", DAY)
    merged = old.unionByName(new.join(done, ["site_id", DAY], "left_anti")).groupBy("site_id", DAY).agg(
        F.hll_union_agg("stations").alias("stations"),
        F.sum("n").alias("n"),
        F.kll_merge_agg_double("temperatures", QUANTILE_SIZE).alias("temperatures"),
        F.flatten(F.collect_list("loads")).alias("loads"),
    )
    writer = merged.checkpoint().repartition(DAY).write.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy(DAY).parquet(path)


def fleet_report(spark: SparkSession, path: str, days: int = 30) -> DataFrame:
    """Per site and day with rows: stations and temperatures over that day and the days before it."""
    number = F.date_diff(DAY, F.lit("2000-01-01"))
    span = Window.partitionBy("site_id").orderBy(number).rangeBetween(1 - days, 0)
    summaries = spark.read.schema(SUMMARY).parquet(path)
    spans = summaries.select(
        "site_id",
        DAY,
        F.hll_sketch_estimate(F.hll_union_agg("stations").over(span)).cast("double").alias("stations"),
        F.sum("n").over(span).alias("n"),
        F.kll_merge_agg_double("temperatures", QUANTILE_SIZE).over(span).alias("_all"),
    )
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("_all", F.lit(share))).alias(name) for name, share in SHARES.items()]
    return spans.select("site_id", DAY, "stations", "n", *quantiles)
