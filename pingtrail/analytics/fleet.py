"""Fleet reports by depot, region and driver.

Where possible, pings are pre-aggregated per truck, or per truck and day, before joining to the
roster. This avoids join skew from high-volume trucks.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_date,
    when,
)

from pingtrail.analytics.arrivals import newest_arrival
from pingtrail.analytics.roster import with_details_as_of
from pingtrail.analytics.tracks import get_moving_legs
from pingtrail.functions.instants import DAY, HOUR, seconds_between, utc_date, utc_hour
from pingtrail.operators.pings import with_details
from pingtrail.operators.sequences import TimeSlicing

RECENT_SECONDS = DAY
ROLLUP_LEVELS = {"depot": ["region", "home_depot"], "region": ["region"], "fleet": []}
SPEED_PERCENTILES = (50, 90, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / SPEED_ACCURACY.
SPEED_ACCURACY = 2000


def get_reporting_status(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each truck's roster membership and reporting status: ``active``, ``stale`` or ``never``.

    Future-dated pings do not affect the status.
    """
    age = seconds_between("event_ts", newest_arrival(pings))
    is_past = col("age") >= 0
    ping_stats = (
        pings.withColumn("age", age)
        .groupBy("truck_id")
        .agg(
            count("*").alias("n_pings"),
            count_if(~is_past).alias("n_future"),
            F.max(when(is_past, col("event_ts"))).alias("last_ts"),
            F.min(when(is_past, col("age"))).alias("age"),
        )
    )
    status = (
        when(col("last_ts").isNull(), "never")
        .when(col("age") > RECENT_SECONDS, "stale")
        .otherwise("active")
    )
    return (
        ping_stats.join(
            roster.select("truck_id", lit(True).alias("listed")), "truck_id", "full"
        )
        .fillna({"listed": False, "n_pings": 0, "n_future": 0})
        .select(
            "truck_id",
            "listed",
            "n_pings",
            "n_future",
            "last_ts",
            status.alias("status"),
        )
    )


def build_fleet_rollup(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Roll up trucks with pings by depot, region and fleet: count, total capacity and number reporting recently."""
    is_recent = seconds_between("event_ts", newest_arrival(pings)).between(
        0, RECENT_SECONDS
    )
    depot_stats = (
        pings.groupBy("truck_id")
        .agg(F.max("event_ts").alias("event_ts"))
        .withColumn("recent", is_recent)
        .join(roster, "truck_id", "left")
        .groupBy("region", "home_depot")
        .agg(
            count("*").alias("n_trucks"),
            F.sum("capacity_lbs").alias("total_capacity_lbs"),
            count_if("recent").alias("n_recent"),
        )
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in depot_stats.columns[2:]
    ]
    # Unlike DataFrame.rollup, this emits the fleet-level row even when the input is empty.
    rollups = (
        depot_stats.groupBy(*keys)
        .agg(*totals)
        .select(lit(level).alias("rollup_level"), "*")
        for level, keys in ROLLUP_LEVELS.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), rollups)


def compute_utilization(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the fraction of each depot's roster trucks that drove on each UTC date in the ingestion date range."""
    # Wrap the depot in a struct to make the join key null-safe.
    trucks = roster.select("truck_id", struct("home_depot").alias("depot"))
    driving_stats = (
        get_moving_legs(pings)
        .groupBy("truck_id", utc_date("start_ts").alias("event_date"))
        .agg(F.sum("duration_seconds").alias("seconds"))
        .join(trucks, "truck_id")
        .groupBy("depot", "event_date")
        .agg(
            count("*").alias("n_driving"),
            (F.sum("seconds") / HOUR).alias("moving_hours"),
        )
    )
    dates = pings.select(
        sequence(utc_date(F.min("ingestion_ts")), utc_date(F.max("ingestion_ts")))
    ).scalar()
    depots = (
        trucks.groupBy("depot")
        .agg(count("*").alias("n_trucks"))
        .withColumn("dates", dates)
    )
    return (
        depots.withColumn("event_date", explode("dates"))
        .join(driving_stats, ["depot", "event_date"], "left")
        .fillna(0, ["n_driving", "moving_hours"])
        .select(
            "depot.home_depot", "event_date", "n_trucks", "n_driving", "moving_hours"
        )
        .withColumn("utilization", col("n_driving") / col("n_trucks"))
    )


def compute_driving_hours(
    pings: DataFrame, roster: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute each driver's hours per UTC date and over a rolling seven-day window.

    Each leg is attributed to the driver assigned to the truck when the leg started.
    """
    rolling_window = (
        Window.partitionBy("driver")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    slicing = TimeSlicing.fitting(pings, ["truck_id"], "event_ts")
    pings_with_driver = with_details_as_of(
        pings, roster, updates, "driver", slicing=slicing
    )
    return (
        get_moving_legs(pings_with_driver, "driver", slicing=slicing)
        .filter(col("driver").isNotNull())
        .groupBy("driver", utc_date("start_ts").alias("event_date"))
        .agg(
            count_distinct("truck_id").alias("n_trucks"),
            (F.sum("duration_seconds") / HOUR).alias("hours"),
        )
        .withColumn("hours_7d", F.sum("hours").over(rolling_window))
    )


def estimate_speed_percentiles(
    pings: DataFrame, roster: DataFrame, percentiles: Sequence[int] = SPEED_PERCENTILES
) -> DataFrame:
    """Estimate speed percentiles of moving legs per region and UTC hour of day, using mergeable quantile sketches."""
    estimates = percentile_approx(
        "speed_kph", [percent / 100 for percent in percentiles], SPEED_ACCURACY
    )
    percentile_cols = [
        col("kph")[index].alias(f"p{percent}_kph")
        for index, percent in enumerate(percentiles)
    ]
    slicing = TimeSlicing.fitting(pings, ["truck_id"], "event_ts")
    return (
        get_moving_legs(
            with_details(pings, roster, "region"), "region", slicing=slicing
        )
        .groupBy("region", utc_hour("start_ts").alias("hour_of_day"))
        .agg(count("*").alias("n_legs"), estimates.alias("kph"))
        .select("region", "hour_of_day", "n_legs", *percentile_cols)
    )


def find_heavy_hitter_trucks(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Find trucks that account for at least ``share`` of a day's raw rows, in a single pass.

    Each task keeps a frequent-items sketch per day instead of a count per truck. The estimation error is
    at most ``share / 20`` of the day's rows, so a threshold of ``0.9 * share`` gives no false negatives
    and reports no truck below 85% of ``share``.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    top_k = call_function(
        "approx_top_k", col("truck_id"), lit(round(2 / share)), lit(round(100 / share))
    )
    daily_stats = (
        raw.filter(col("truck_id").isNotNull())
        .groupBy(utc_date("ingestion_ts").alias("ingestion_date"))
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
    )
    return (
        daily_stats.select(
            "ingestion_date",
            "day_rows",
            inline("top").alias("truck_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= 0.9 * share * col("day_rows"))
        .select("ingestion_date", "truck_id", "day_rows", "estimated_rows")
    )
