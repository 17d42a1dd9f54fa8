"""How far imputed values lie from the truth, by hiding known values and filling them again.

No trial is run on its own. What imputation would give for a hidden value
follows from the rows around it: with lags 1 and 2 of every row, and the first
and last row of its hour, all trials of a series are done in one pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorq import functions as SF
from sensorq.operators.rules import measure_value
from sensorq.operators.series import SEG, with_day, with_previous_rows_shared
from sensorq.schema import MEASURES, SERIES_ORDER

#: Degrees of a full turn, for measures that are directions.
TURN = {"WD": 360.0}


def refilled(m: str, in_hour) -> dict[str, Column]:
    """What imputation gives for measure m of a row, by gap: the value alone hidden, or its whole hour.

    The values before the hour are known either way. Inside it, a value hidden
    alone can take the row before, the hour's last row or the one before that,
    unless that is the hidden one.
    """
    x1, x2 = F.col(f"{m}__lag1"), F.col(f"{m}__lag2")
    from_end = F.max("_rn").over(in_hour) - F.col("_rn")
    last, before_last = F.last(m).over(in_hour), F.last(x1).over(in_hour)
    hour_end = F.when(from_end > 0, F.coalesce(last, F.when(from_end > 1, before_last)))
    before_hour = F.first(F.coalesce(x1, x2)).over(in_hour)
    return {"row": F.coalesce(x1, hour_end, before_hour), "hour": before_hour}


def imputation_backtest(staged: DataFrame, measures=MEASURES, keys=("station_id",)) -> DataFrame:
    """Per series, measure and gap: values hidden, values that came back, and their mean absolute error.

    Of rows with one event time the last in series order counts. Irradiance is
    read as numbers, NaN counts as missing, and directions differ the short way round.
    """
    values = F.struct(*[SF.without_nan(measure_value(m)).alias(m) for m in measures])
    last = F.max_by(values, F.struct(*SERIES_ORDER[1:])).alias("_last")
    rows = staged.where("date_time IS NOT NULL").groupBy(*keys, "date_time").agg(last).select(*keys, "date_time", "_last.*")
    lagged = with_previous_rows_shared(with_day(rows), measures, keys, ["date_time"], depth=2)
    hour = Window.partitionBy(SEG, F.hour("date_time")).orderBy("_rn").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    errors, results = {}, []
    for m in measures:
        for gap, value in refilled(m, hour).items():
            error = F.abs(F.col(m) - value)
            if m in TURN:
                error = F.least(F.pmod(error, F.lit(TURN[m])), TURN[m] - F.pmod(error, F.lit(TURN[m])))
            errors[f"{m}_{gap}"] = error
            found = [F.count(m).alias("n_hidden"), F.count(f"{m}_{gap}").alias("n_filled"), F.avg(f"{m}_{gap}").alias("mean_abs_error")]
            results.append(F.struct(F.lit(m).alias("measure"), F.lit(gap).alias("gap"), *found))
    trials = lagged.select(*keys, *measures, *[error.alias(name) for name, error in errors.items()])
    return trials.groupBy(*keys).agg(F.array(*results).alias("_all")).select(*keys, F.inline("_all")).where("n_hidden > 0")
