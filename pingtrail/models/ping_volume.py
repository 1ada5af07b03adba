"""Forecast hourly ping ingestion volume per region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    weekday,
    when,
)

from pingtrail.functions.instants import HOUR, floor_div, period_index
from pingtrail.operators.pings import with_details
from pingtrail.sources.scratch import materialize_with_metric

HOURS_PER_DAY = 24
# Half-life of the exponential decay applied to the weights of past days.
HALF_LIFE_DAYS = 14
# Weight multiplier when a weekend day is used to forecast a weekday, or vice versa.
DAY_TYPE_MISMATCH_WEIGHT = 0.15


def backtest_volume(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Return actual and forecast ping counts per region for each of the last 24 hours, training on earlier hours.

    The forecast is a weighted mean of the same hour on earlier days, including hours with no pings.
    Recent days and days of the same type (weekday or weekend) get higher weights.
    """
    # Wrap the region in a struct to make the join key null-safe.
    region_key = struct("region").alias("group")
    hour = col("hour")
    counts = (
        with_details(pings, roster, "region")
        .groupBy(region_key, period_index("ingestion_ts", HOUR).alias("hour"))
        .count()
    )
    counts, hour_bounds = materialize_with_metric(
        counts, array(F.min(hour), F.max(hour))
    )
    first_hour, last_hour = (lit(bound).cast("long") for bound in hour_bounds)

    hour_range = sequence(least(first_hour, last_hour - (HOURS_PER_DAY - 1)), last_hour)
    time_spine = (
        counts.select("group").distinct().withColumn("hour", explode(hour_range))
    )
    series = time_spine.join(counts, ["group", "hour"], "left").fillna(0)
    lag_days = floor_div(last_hour - hour, HOURS_PER_DAY)
    holdout_hour = hour + lag_days * HOURS_PER_DAY
    day_type_weight = when(
        _is_weekend(hour) == _is_weekend(holdout_hour), 1.0
    ).otherwise(DAY_TYPE_MISMATCH_WEIGHT)
    weight = when(
        lag_days > 0, day_type_weight * F.pow(lit(0.5), lag_days / HALF_LIFE_DAYS)
    )
    return series.groupBy(
        "group.region", timestamp_seconds(holdout_hour * HOUR).alias("hour_start")
    ).agg(
        F.sum(when(lag_days == 0, col("count"))).alias("actual_pings"),
        coalesce(
            try_divide(F.sum(weight * col("count")), F.sum(weight)), lit(0.0)
        ).alias("forecast_pings"),
    )


def _is_weekend(hour: Column) -> Column:
    return weekday(date_from_unix_date(floor_div(hour, HOURS_PER_DAY).cast("int"))) >= 5
