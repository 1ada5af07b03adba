"""Per-truck track analytics: legs, stops, trips and GPS anomalies.

A leg connects two consecutive pings of one truck, ordered by event time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    stack,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from pingtrail import schemas
from pingtrail.functions.geo import (
    great_circle_km,
    map_cell,
    alias_point,
    point,
    speed_kph,
)
from pingtrail.functions.instants import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_index,
    seconds_between,
    utc_date,
)
from pingtrail.operators.keyed import top_per_key
from pingtrail.operators.ranks import medians
from pingtrail.operators.sequences import (
    SLICE_COLUMN,
    TimeSlicing,
    first_in_chain,
    last_in_chain,
    merge_chains,
    merge_spans,
    preaggregate_spans,
    with_neighbours,
    with_previous,
)
from pingtrail.sources.scratch import materialize

# Longer legs are reporting gaps, during which the truck's activity is unknown.
MAX_GAP_SECONDS = 15 * MINUTE
# Speeds below this range are GPS jitter from a stationary truck; speeds above it are position errors.
MIN_MOVING_KPH = 3
MAX_PLAUSIBLE_KPH = 200
# A gap averaging below MIN_ROAD_KPH was mostly stationary; one longer than MAX_LEG_KM is a position jump.
MIN_ROAD_KPH = 20
MAX_LEG_KM = 1000

MIN_STOP_SECONDS = 5 * MINUTE
SPEED_LIMIT_KPH = 110
MIN_SPEEDING_SECONDS = 2 * MINUTE
BREAK_SECONDS = 30 * MINUTE
MAX_HOURS_WITHOUT_BREAK = 4
MIN_FROZEN_PINGS = 5
MIN_FROZEN_SECONDS = 10 * MINUTE
TICK_SECONDS = 5 * MINUTE
# Locations are bucketed into grid cells about 1 km across.
CELLS_PER_DEGREE = 100

_ORIGIN = {"start_latitude": first_in_chain, "start_longitude": first_in_chain}
_DESTINATION = {"end_latitude": last_in_chain, "end_longitude": last_in_chain}


def build_legs(
    pings: DataFrame,
    within: int | None = None,
    *extra_cols: str,
    slicing: TimeSlicing | None = None,
) -> DataFrame:
    """Return one row per ping, describing the leg that ends at that ping.

    The leg's start columns and metrics are null for a truck's first ping, and when the previous ping is more
    than ``within`` seconds earlier. ``extra_cols`` are taken from the ping at the start of the leg.
    """
    fixes = pings.select(*schemas.GPS_FIX.names, *extra_cols)
    lagged_pings = with_previous(
        fixes,
        ["truck_id"],
        "event_ts",
        [*schemas.POINT.names, *extra_cols],
        within,
        slicing,
    )
    legs = lagged_pings.select(
        "truck_id",
        SLICE_COLUMN,
        col("previous_event_ts").alias("start_ts"),
        col("event_ts").alias("end_ts"),
        *alias_point(point("previous_"), "start_"),
        *alias_point(point(), "end_"),
        *(col(f"previous_{name}").alias(name) for name in extra_cols),
        seconds_between("previous_event_ts", "event_ts").alias("duration_seconds"),
        great_circle_km(point("previous_"), point()).alias("distance_km"),
    )
    return legs.withColumn(
        "speed_kph", speed_kph(col("distance_km"), col("duration_seconds"))
    )


def is_moving() -> Column:
    """Return whether a leg has a plausible driving speed and is not a reporting gap."""
    return _has_driving_speed() & (col("duration_seconds") <= MAX_GAP_SECONDS)


def is_jump() -> Column:
    """Return whether a leg's distance exceeds a day's drive, e.g. because two trackers share an id."""
    return col("distance_km") > MAX_LEG_KM


def get_moving_legs(
    pings: DataFrame, *extra_cols: str, slicing: TimeSlicing | None = None
) -> DataFrame:
    """Return the legs that satisfy :func:`is_moving`."""
    return build_legs(pings, MAX_GAP_SECONDS, *extra_cols, slicing=slicing).filter(
        is_moving()
    )


def get_all_legs(pings: DataFrame) -> DataFrame:
    """Return the duration, distance and speed of every leg, including long gaps and implausible speeds."""
    legs = build_legs(pings).filter(col("start_ts").isNotNull())
    return legs.select(
        "truck_id", "start_ts", "end_ts", "duration_seconds", "distance_km", "speed_kph"
    )


def detect_dropouts(pings: DataFrame) -> DataFrame:
    """Return the reporting gaps during which a truck kept driving."""
    return build_legs(pings).filter(
        _has_driving_speed() & (col("duration_seconds") > MAX_GAP_SECONDS)
    )


def get_recent_pings(pings: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` pings per truck, ranked by ``recency`` (1 is the latest)."""
    return top_per_key(
        pings.select(*schemas.GPS_FIX.names),
        ["truck_id"],
        [desc("event_ts")],
        k,
        "recency",
    )


def compute_daily_mileage(pings: DataFrame) -> DataFrame:
    """Return the ping count, driving distance, driving time and maximum speed per truck and UTC date with pings.

    Each leg is attributed to its start date.
    """
    leg_date = when(is_moving(), utc_date("start_ts"))
    partial_aggs = (
        build_legs(pings, MAX_GAP_SECONDS)
        .groupBy(
            "truck_id",
            SLICE_COLUMN,
            utc_date("end_ts").alias("ping_date"),
            leg_date.alias("leg_date"),
        )
        .agg(
            count("*").alias("n"),
            F.sum("distance_km").alias("km"),
            F.sum("duration_seconds").alias("seconds"),
            F.max("speed_kph").alias("kph"),
        )
    )
    # Unpivot each partial aggregate into two rows: ping counts use the ping date, driving metrics the leg's start date.
    unpivoted_dates = stack(
        lit(2), "ping_date", lit(False), "leg_date", lit(True)
    ).alias("event_date", "driving")
    is_driving = col("driving")
    return (
        partial_aggs.select("*", unpivoted_dates)
        .filter(col("event_date").isNotNull())
        .groupBy("truck_id", "event_date")
        .agg(
            F.sum(when(~is_driving, col("n"))).alias("n_pings"),
            F.sum(when(is_driving, col("km")).otherwise(0.0)).alias("distance_km"),
            F.sum(when(is_driving, col("seconds")).otherwise(0.0)).alias(
                "moving_seconds"
            ),
            F.max(when(is_driving, col("kph"))).alias("max_speed_kph"),
        )
    )


def detect_stops(pings: DataFrame) -> DataFrame:
    """Return runs of consecutive stationary legs lasting at least five minutes.

    ``latitude`` and ``longitude`` are averaged over the stop's pings; ``start_latitude`` and
    ``start_longitude`` come from its first ping.
    """
    runs = _runs(
        _get_stationary_legs(pings), **_ORIGIN, end_latitude=F.sum, end_longitude=F.sum
    )
    mean_coords = {
        name: (col(f"start_{name}") + col(f"end_{name}")) / col("n_pings")
        for name in schemas.POINT.names
    }
    return (
        runs.filter(_has_min_duration(MIN_STOP_SECONDS))
        .withColumns(mean_coords)
        .drop("end_latitude", "end_longitude")
    )


def flag_stops_known_before(pings: DataFrame, cutoff_ts: Column) -> DataFrame:
    """Return the start of each stop found by :func:`detect_stops`, with a ``known`` flag.

    ``known`` is true if the stop is detectable using only the pings before ``cutoff_ts``.
    """
    legs = _get_stationary_legs(pings).withColumn(
        "seen_until", when(col("end_ts") < cutoff_ts, col("end_ts"))
    )
    runs = _runs(legs, **_ORIGIN, seen_until=F.max).filter(
        _has_min_duration(MIN_STOP_SECONDS)
    )
    is_known = (
        seconds_between("start_ts", coalesce("seen_until", "start_ts"))
        >= MIN_STOP_SECONDS
    )
    return runs.select("truck_id", "start_ts", *_ORIGIN, is_known.alias("known"))


def detect_trips(pings: DataFrame) -> DataFrame:
    """Merge consecutive moving legs into trips with an origin, destination and distance.

    A stationary leg, reporting gap or position jump ends a trip.
    """
    runs = _runs(get_moving_legs(pings), **_ORIGIN, **_DESTINATION, distance_km=F.sum)
    return runs.select(
        "truck_id",
        "start_ts",
        "end_ts",
        *_ORIGIN,
        *_DESTINATION,
        "n_pings",
        "distance_km",
    )


def detect_speeding(pings: DataFrame, limit_kph: float = SPEED_LIMIT_KPH) -> DataFrame:
    """Return runs of plausible legs above the speed limit lasting at least two minutes."""
    speeding_legs = get_moving_legs(pings).filter(col("speed_kph") > limit_kph)
    runs = _runs(speeding_legs, distance_km=F.sum, speed_kph=F.max).filter(
        _has_min_duration(MIN_SPEEDING_SECONDS)
    )
    return runs.select(
        "truck_id",
        "start_ts",
        "end_ts",
        "distance_km",
        col("speed_kph").alias("max_speed_kph"),
    )


def detect_break_violations(
    pings: DataFrame,
    max_hours: float = MAX_HOURS_WITHOUT_BREAK,
    break_seconds: int = BREAK_SECONDS,
) -> DataFrame:
    """Return sessions with more than ``max_hours`` of driving and no break longer than ``break_seconds``.

    A reporting gap is not necessarily a break: it counts as driving if the truck covered it at road speed.
    """
    is_inferred_driving = (
        col("speed_kph").between(MIN_ROAD_KPH, MAX_PLAUSIBLE_KPH) & ~is_jump()
    )
    legs = (
        build_legs(pings)
        .filter(is_moving() | is_inferred_driving)
        .withColumn("micros", micros_between("start_ts", "end_ts"))
    )
    spans = preaggregate_spans(
        legs, ["truck_id"], break_seconds, ["micros", "distance_km"]
    )
    return (
        merge_spans(spans, ["truck_id"], break_seconds, ["micros", "distance_km"])
        .withColumn("moving_hours", col("micros") / (HOUR * MICROS_PER_SECOND))
        .filter(col("moving_hours") > max_hours)
        .select("truck_id", "start_ts", "end_ts", "moving_hours", "distance_km")
    )


def detect_frozen_positions(pings: DataFrame) -> DataFrame:
    """Return long runs of pings with identical coordinates; a working tracker jitters even when parked."""
    (start_latitude, start_longitude), (end_latitude, end_longitude) = point(
        "start_"
    ), point("end_")
    frozen_legs = build_legs(pings).filter(
        (start_latitude == end_latitude) & (start_longitude == end_longitude)
    )
    return (
        _runs(frozen_legs, **_ORIGIN)
        .filter(
            (col("n_pings") >= MIN_FROZEN_PINGS) & _has_min_duration(MIN_FROZEN_SECONDS)
        )
        .withColumnsRenamed(
            {"start_latitude": "latitude", "start_longitude": "longitude"}
        )
    )


def detect_position_spikes(pings: DataFrame) -> DataFrame:
    """Return outlier pings with implausible speeds to both neighbours but a plausible speed between the neighbours."""

    def speed_between(start_prefix: str, end_prefix: str) -> Column:
        seconds = seconds_between(f"{start_prefix}event_ts", f"{end_prefix}event_ts")
        return speed_kph(
            great_circle_km(point(start_prefix), point(end_prefix)), seconds
        )

    speed_in = speed_between("previous_", "")
    speed_out = speed_between("", "next_")
    direct_speed = speed_between("previous_", "next_")
    return (
        with_neighbours(
            pings.select(*schemas.GPS_FIX.names),
            ["truck_id"],
            "event_ts",
            schemas.POINT.names,
        )
        .filter(
            (speed_in > MAX_PLAUSIBLE_KPH)
            & (speed_out > MAX_PLAUSIBLE_KPH)
            & (direct_speed <= MAX_PLAUSIBLE_KPH)
        )
        .select(
            *schemas.GPS_FIX.names,
            speed_in.alias("speed_in_kph"),
            speed_out.alias("speed_out_kph"),
        )
    )


def resample(pings: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Resample truck positions to a shared fixed interval, interpolating along legs but not across gaps."""
    # Each ping covers the ticks in the interval (previous ping time, own time].
    just_before_end = timestamp_micros(unix_micros("end_ts") - 1)
    first_tick = period_index(coalesce("start_ts", just_before_end), tick_seconds) + 1
    last_tick = period_index("end_ts", tick_seconds)
    ticks = (
        build_legs(pings, MAX_GAP_SECONDS)
        .withColumn(
            "tick_no",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .withColumn("tick_ts", timestamp_seconds(col("tick_no") * tick_seconds))
    )
    fraction = micros_between("start_ts", "tick_ts") / micros_between(
        "start_ts", "end_ts"
    )
    position = (
        when(col("tick_ts") == col("end_ts"), end).otherwise(
            start + (end - start) * fraction
        )
        for start, end in zip(point("start_"), point("end_"))
    )
    return ticks.select("truck_id", "tick_ts", *alias_point(position))


def compute_trip_flows(pings: DataFrame) -> DataFrame:
    """Return trip and truck counts, exact median duration and mean distance per origin-destination cell pair."""
    origin = map_cell(point("start_"), CELLS_PER_DEGREE, "from_")
    destination = map_cell(point("end_"), CELLS_PER_DEGREE, "to_")
    lane = struct(*origin, *destination)
    duration_micros = micros_between("start_ts", "end_ts")
    trips = materialize(
        detect_trips(pings).select(
            lane.alias("lane"),
            "truck_id",
            "distance_km",
            duration_micros.alias("micros"),
        )
    )
    totals = trips.groupBy("lane").agg(
        count("*").alias("n_trips"),
        count_distinct("truck_id").alias("n_trucks"),
        avg("distance_km").alias("mean_km"),
    )
    return totals.join(medians(trips, ["lane"], "micros"), "lane").select(
        "lane.*",
        "n_trips",
        "n_trucks",
        (col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        "mean_km",
    )


def _runs(legs: DataFrame, **aggregations: Callable[[str], Column]) -> DataFrame:
    """Merge consecutive legs into runs, computing ``n_pings`` and the given aggregations."""
    runs = merge_chains(
        legs.withColumn("n_legs", lit(1)),
        ["truck_id"],
        {"n_legs": F.sum, **aggregations},
    )
    return runs.select(
        "truck_id",
        "start_ts",
        "end_ts",
        (col("n_legs") + 1).alias("n_pings"),
        *aggregations,
    )


def _get_stationary_legs(pings: DataFrame) -> DataFrame:
    return build_legs(pings, MAX_GAP_SECONDS).filter(col("speed_kph") < MIN_MOVING_KPH)


def _has_driving_speed() -> Column:
    return col("speed_kph").between(MIN_MOVING_KPH, MAX_PLAUSIBLE_KPH)


def _has_min_duration(seconds: int) -> Column:
    return seconds_between("start_ts", "end_ts") >= seconds
