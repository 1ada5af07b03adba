"""Detect days on which a truck deviates from its baseline, e.g. due to misuse, theft or a swapped tracker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    when,
)

from pingtrail.analytics.tracks import MAX_GAP_SECONDS, is_moving, build_legs
from pingtrail.functions.geo import great_circle_km, map_cell, point
from pingtrail.functions.instants import HOUR, utc_date, utc_hour
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import materialize

GROUND_CELLS_PER_DEGREE = 10
# Trucks with fewer days of history fall back to their depot's baseline.
MIN_BASELINE_DAYS = 3
ANOMALY_THRESHOLD = 4.0
# Maps each anomaly reason to its metric and the minimum standard deviation used for its z-score.
SIGNALS = {
    "long_distance": ("distance_km", 40.0),
    "odd_hours": ("odd_hours", 0.5),
    "new_ground": ("new_ground_share", 0.15),
    "far_from_home": ("km_from_usual", 15.0),
}
# Converts an interquartile range to a standard deviation, assuming a normal distribution.
_IQR_TO_SIGMA = 1 / 1.349
_TRUCK_DAY_KEY = ["truck_id", "event_date"]


def score_daily_anomalies(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Return metrics and an anomaly ``score`` per truck and UTC date, highest score first.

    Each metric gets a robust z-score from the median and IQR of the truck's days. Negative z-scores are
    clipped to zero, since low activity does not indicate misuse. ``score`` is the L2 norm of the four
    z-scores, ``reason`` names the largest, and ``flagged`` marks days that reach ``ANOMALY_THRESHOLD``.
    """
    daily_metrics = materialize(
        compute_daily_metrics(pings)
        .join(roster.select("truck_id", "home_depot", "driver"), "truck_id", "left")
        .withColumn("depot", struct("home_depot"))
    )
    metrics = [metric for metric, _ in SIGNALS.values()]
    quartiles = struct(
        *(percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in metrics)
    )
    truck_baselines = daily_metrics.groupBy("truck_id").agg(
        when(count("*") >= MIN_BASELINE_DAYS, quartiles).alias("own")
    )
    depot_baselines = materialize(
        daily_metrics.groupBy("depot").agg(quartiles.alias("peers"))
    )
    with_baselines = join_lookup(
        daily_metrics.join(truck_baselines, "truck_id"),
        depot_baselines,
        ["depot"],
        _TRUCK_DAY_KEY,
    )

    def robust_z_score(metric: str, min_sigma: float) -> Column:
        q1, median, q3 = (coalesce("own", "peers")[metric][i] for i in range(3))
        sigma = greatest((q3 - q1) * _IQR_TO_SIGMA, lit(min_sigma))
        return greatest((col(metric) - median) / sigma, lit(0.0)).alias("surprise")

    z_scores = {reason: robust_z_score(*signal) for reason, signal in SIGNALS.items()}
    score = sqrt(sum(value * value for value in z_scores.values()))
    top_signal = greatest(
        *(
            struct(value, lit(reason).alias("name"))
            for reason, value in z_scores.items()
        )
    )
    scored = with_baselines.select(
        *_TRUCK_DAY_KEY,
        "home_depot",
        "driver",
        *metrics,
        score.alias("score"),
        when(score > 0, top_signal["name"]).alias("reason"),
        (score >= ANOMALY_THRESHOLD).alias("flagged"),
    )
    return scored.orderBy(desc("score"), *_TRUCK_DAY_KEY)


def compute_daily_metrics(pings: DataFrame) -> DataFrame:
    """Compute distance driven and deviations from usual hours and locations, per truck and UTC date.

    ``odd_hours`` is driving time more than an hour from any time of day the truck drove on another date.
    ``new_ground_share`` is the fraction of pings in cells it visited on no other date.
    ``km_from_usual`` is the distance from the day's busiest cell to the median of its daily busiest cells.
    The first two are null for trucks with fewer than ``MIN_BASELINE_DAYS`` days of history.
    """
    moving = is_moving()
    activity = materialize(
        build_legs(pings, MAX_GAP_SECONDS)
        .groupBy(
            "truck_id",
            utc_date("end_ts").alias("event_date"),
            utc_hour("end_ts").alias("hour"),
            *map_cell(point("end_"), GROUND_CELLS_PER_DEGREE),
        )
        .agg(
            count("*").alias("n_pings"),
            F.sum(when(moving, col("distance_km")).otherwise(0.0)).alias("km"),
            F.sum(when(moving, col("duration_seconds") / HOUR).otherwise(0.0)).alias(
                "hours"
            ),
        )
    )
    has_multiple_dates = F.min("event_date") < F.max("event_date")
    cell_flags = activity.groupBy("truck_id", "cell_row", "cell_col").agg(
        has_multiple_dates.alias("usual_ground")
    )
    hour_flags = (
        activity.filter(col("hours") > 0)
        .withColumn("near", explode(lit([-1, 0, 1])))
        .groupBy("truck_id", pmod(col("hour") + col("near"), lit(24)).alias("hour"))
        .agg(has_multiple_dates.alias("usual_time"))
    )
    with_cell_flags = activity.join(cell_flags, ["truck_id", "cell_row", "cell_col"])
    flagged_activity = join_lookup(
        with_cell_flags, materialize(hour_flags), ["truck_id", "hour"], ["event_date"]
    )
    new_cell_pings = when(~col("usual_ground"), col("n_pings")).otherwise(0)
    daily_metrics = flagged_activity.groupBy(*_TRUCK_DAY_KEY).agg(
        F.sum("km").alias("distance_km"),
        F.sum(when(~col("usual_time"), col("hours")).otherwise(0.0)).alias("odd_hours"),
        (F.sum(new_cell_pings) / F.sum("n_pings")).alias("new_ground_share"),
        F.max(struct("n_pings", "cell_row", "cell_col")).alias("busiest"),
    )

    truck_window = Window.partitionBy("truck_id")
    daily_centre = tuple(
        (col(f"busiest.cell_{axis}") + 0.5) / GROUND_CELLS_PER_DEGREE
        for axis in ("row", "col")
    )
    median_centre = tuple(
        percentile_approx(degrees, 0.5).over(truck_window) for degrees in daily_centre
    )
    has_baseline = count("*").over(truck_window) >= MIN_BASELINE_DAYS
    return daily_metrics.select(
        *_TRUCK_DAY_KEY,
        "distance_km",
        *(
            when(has_baseline, col(name)).alias(name)
            for name in ("odd_hours", "new_ground_share")
        ),
        great_circle_km(daily_centre, median_centre).alias("km_from_usual"),
    )
