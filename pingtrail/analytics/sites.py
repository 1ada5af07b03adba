"""Geofence analytics: visits, dwell times, occupancy, and missing or invalid fences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pingtrail import schemas
from pingtrail.analytics.places import MIN_HOTSPOT_STOPS, NEARBY_KM, get_stop_points
from pingtrail.analytics.tracks import (
    MAX_GAP_SECONDS,
    is_moving,
    build_legs,
    get_moving_legs,
)
from pingtrail.functions.geo import (
    spherical_centroid,
    alias_point,
    is_valid_point,
    point,
)
from pingtrail.functions.instants import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    utc_date,
)
from pingtrail.operators.density import cluster_by_density
from pingtrail.operators.keyed import filter_new_rows, min_row_per_key
from pingtrail.operators.polygons import (
    FenceIndex,
    outline_error,
    outline_contains_point,
)
from pingtrail.operators.ranks import medians
from pingtrail.operators.sequences import (
    TimeSlicing,
    merge_chains,
    with_previous,
    with_running_total,
)
from pingtrail.sources.scratch import materialize

# Fences of this kind cover whole districts rather than individual sites.
AREA_KIND = "zone"
DEPOT_KIND = "depot"
# Shorter drives are treated as yard movements.
MIN_TOUR_KM = 1.0
# A daily distance below this means the truck only touched the zone's boundary.
MIN_ZONE_KM = 0.001


def detect_visits(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Group a truck's consecutive pings inside a fence into visits; an outside ping or a reporting gap ends a visit."""
    lagged_pings = with_previous(
        pings.select(*schemas.GPS_FIX.names),
        ["truck_id"],
        "event_ts",
        within=MAX_GAP_SECONDS,
    )
    # A ping extends a visit if the truck's previous ping was inside the same fence.
    intervals = (
        FenceIndex.build(fences)
        .containing(lagged_pings, schemas.PING_KEY)
        .withColumnsRenamed({"previous_event_ts": "start_ts", "event_ts": "end_ts"})
        .withColumns({"enter_ts": col("end_ts"), "n_pings": lit(1)})
    )
    visits = merge_chains(
        intervals, ["truck_id", "fence_id"], {"enter_ts": F.min, "n_pings": F.sum}
    )
    return visits.select(
        "truck_id", "fence_id", "enter_ts", col("end_ts").alias("exit_ts"), "n_pings"
    )


def compute_dwell_times(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the visit count, distinct truck count, and exact median and maximum dwell time per visited fence."""
    dwell_micros = micros_between("enter_ts", "exit_ts").alias("micros")
    visits = materialize(
        detect_visits(pings, fences).select("fence_id", "truck_id", dwell_micros)
    )
    totals = visits.groupBy("fence_id").agg(
        count("*").alias("n_visits"),
        count_distinct("truck_id").alias("n_trucks"),
        F.max("micros").alias("max"),
    )
    duration_cols = [
        (col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
        for name in ("median", "max")
    ]
    return (
        totals.join(medians(visits, ["fence_id"], "micros"), "fence_id")
        .join(fences, "fence_id")
        .select(
            "fence_id", "fence_name", "kind", "n_visits", "n_trucks", *duration_cols
        )
    )


def detect_tours(
    pings: DataFrame, fences: DataFrame, min_km: float = MIN_TOUR_KM
) -> DataFrame:
    """Return drives of at least ``min_km`` from a truck's last ping in a depot to its next ping in any depot.

    Overlapping depots resolve to the lowest fence id. Tours still in progress are excluded.
    """
    fixes = pings.select(*schemas.GPS_FIX.names)
    join_keys = list(schemas.PING_KEY)
    depot_index = FenceIndex.build(fences.filter(col("kind") == DEPOT_KIND))
    depot_pings = materialize(
        depot_index.containing(fixes, join_keys)
        .groupBy(*join_keys)
        .agg(F.min("fence_id").alias("fence_id"))
    )
    slicing = TimeSlicing.fitting(pings, ["truck_id"], "event_ts")
    legs = build_legs(
        fixes.join(depot_pings, join_keys, "left"), None, "fence_id", slicing=slicing
    )
    intervals = legs.withColumns(
        {
            "departure_ts": col("start_ts"),
            # A leg that starts in a depot gets a null start_ts, so it begins a new chain.
            "start_ts": when(col("fence_id").isNull(), col("start_ts")),
            "from_fence_id": col("fence_id"),
            "distance_km": when(is_moving(), col("distance_km")).otherwise(0.0),
            "moving_seconds": when(is_moving(), col("duration_seconds")).otherwise(0.0),
        }
    )
    aggregations = {
        "departure_ts": F.min,
        "from_fence_id": F.min,
        "distance_km": F.sum,
        "moving_seconds": F.sum,
    }
    candidate_tours = merge_chains(
        intervals, ["truck_id"], aggregations
    ).withColumnRenamed("end_ts", "arrival_ts")
    return (
        candidate_tours.filter(
            col("from_fence_id").isNotNull() & (col("distance_km") >= min_km)
        )
        .join(
            depot_pings.toDF("truck_id", "arrival_ts", "to_fence_id"),
            ["truck_id", "arrival_ts"],
        )
        .select("truck_id", *aggregations, "arrival_ts", "to_fence_id")
    )


def compute_peak_occupancy(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the peak concurrent truck count per fence and UTC date, and the time it was first reached.

    A truck counts as inside from the first ping of a visit to the last, inclusive.
    """
    visits = materialize(
        detect_visits(pings, fences).select("fence_id", "enter_ts", "exit_ts")
    )
    visit_days = visits.withColumn(
        "day",
        explode(sequence(period_index("enter_ts", DAY), period_index("exit_ts", DAY))),
    )
    # Split visits at midnight so that every day they span has an entry event to count.
    day_start, day_end = (
        (col("day") + n_days) * DAY * MICROS_PER_SECOND for n_days in (0, 1)
    )
    enter_micros = greatest(unix_micros("enter_ts"), day_start)
    exit_micros = least(unix_micros("exit_ts") + 1, day_end)
    deltas = (
        visit_days.select(
            "fence_id",
            stack(lit(2), enter_micros, lit(1), exit_micros, lit(-1)).alias(
                "micros", "change"
            ),
        )
        .groupBy("fence_id", timestamp_micros("micros").alias("peak_ts"))
        .agg(F.sum("change").alias("change"))
    )
    occupancy = (
        with_running_total(deltas, ["fence_id"], "peak_ts", "change", "peak_trucks")
        .filter(col("peak_trucks") > 0)
        .withColumns(
            {"event_date": utc_date("peak_ts"), "most_first": -col("peak_trucks")}
        )
    )
    peaks = min_row_per_key(
        occupancy, ["fence_id", "event_date"], ["most_first", "peak_ts"]
    )
    return peaks.select("fence_id", "event_date", "peak_trucks", "peak_ts")


def compute_zone_distances(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Return driving distance and time per truck, zone and UTC date, for tolls and road-use tax.

    Each moving leg is attributed to its start date and prorated by the fraction of its line segment inside the
    zone, even if both endpoints are outside. Overlapping zones are each counted in full.
    """
    zone_index = FenceIndex.build(
        fences.filter(col("kind") == AREA_KIND), for_segments=True
    )
    return (
        zone_index.clipping(get_moving_legs(pings), ["truck_id", "start_ts"])
        .groupBy("truck_id", "fence_id", utc_date("start_ts").alias("event_date"))
        .agg(
            F.sum(col("distance_km") * col("share")).alias("distance_km"),
            F.sum(col("duration_seconds") * col("share")).alias("moving_seconds"),
        )
        .filter(col("distance_km") >= MIN_ZONE_KM)
    )


def find_unfenced_hotspots(
    pings: DataFrame,
    fences: DataFrame,
    radius_km: float = NEARBY_KM,
    min_stops: int = MIN_HOTSPOT_STOPS,
) -> DataFrame:
    """Find dense clusters of stops outside all site fences, such as customers and yards that still need a fence."""
    stops = materialize(get_stop_points(pings))
    stop_keys = ["truck_id", "start_ts"]
    site_index = FenceIndex.build(fences.filter(~col("kind").eqNullSafe(AREA_KIND)))
    unfenced_stops = materialize(
        filter_new_rows(site_index.containing(stops, stop_keys), stops, stop_keys)
    )
    return (
        cluster_by_density(
            unfenced_stops.withColumn("stop", struct("start_ts", "truck_id")),
            "stop",
            radius_km,
            min_stops,
        )
        .filter(col("cluster").isNotNull())
        .groupBy("cluster")
        .agg(
            *alias_point(spherical_centroid(point())),
            count("*").alias("n_stops"),
            count_distinct("truck_id").alias("n_trucks"),
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
        )
        .drop("cluster")
    )


def find_invalid_fences(fences: DataFrame) -> DataFrame:
    """Return fences that other reports silently skip, or whose reference point is invalid or outside the outline.

    ``outline_problem`` comes from :func:`outline_error`, and ``point_problem`` is ``no_point`` or ``outside``.
    """
    has_valid_outline = col("outline_problem").isNull()
    has_valid_point = coalesce(is_valid_point(point()), lit(False))
    point_problem = when(~has_valid_point, "no_point").when(
        has_valid_outline & ~outline_contains_point(), "outside"
    )
    return (
        fences.withColumn("outline_problem", outline_error())
        .select(
            "fence_id",
            "fence_name",
            "kind",
            "outline_problem",
            point_problem.alias("point_problem"),
        )
        .dropna(how="all", subset=["outline_problem", "point_problem"])
    )
