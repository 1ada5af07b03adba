"""Events for trucks whose current position enters or leaves a geofence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from pingtrail import schemas
from pingtrail.analytics.arrivals import timely_arrivals
from pingtrail.environment import Environment
from pingtrail.operators.keyed import upsert
from pingtrail.operators.pings import deduplicate_by_instant
from pingtrail.operators.polygons import FenceIndex
from pingtrail.operators.sequences import TimeSlicing, with_neighbours
from pingtrail.schemas import LONG, STRING, TIMESTAMP, columns
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import AppendTable, SnapshotTable
from pingtrail.streaming.stage import Stage

GEOFENCE_EVENTS_SCHEMA = columns(
    truck_id=STRING, fence_id=LONG, event_ts=TIMESTAMP, transition=STRING
)
# Per truck: one row with a null fence_id for its last accepted ping, plus one row per fence containing that ping.
GEOFENCE_STATE_SCHEMA = columns(truck_id=STRING, event_ts=TIMESTAMP, fence_id=LONG)


def get_geofence_events_table(env: Environment) -> AppendTable:
    """Return the table of ``enter`` and ``exit`` events."""
    return AppendTable(env.build.table("geofence_events")).create(
        GEOFENCE_EVENTS_SCHEMA
    )


def geofence_stage(env: Environment, fences: FenceIndex) -> Stage:
    """Stream the history and append an event whenever an accepted ping crosses a fence boundary.

    A ping is accepted if it is newer than all previously ingested pings for its truck. Late pings
    neither update the truck's position nor trigger events.
    """
    events_table = get_geofence_events_table(env)
    state_table = SnapshotTable(env.build.table("geofence_whereabouts")).create(
        GEOFENCE_STATE_SCHEMA
    )

    def emit_transitions(pings_df: DataFrame, label: str) -> dict[str, int]:
        previous_state_df = state_table.read()
        last_accepted_df = previous_state_df.filter(col("fence_id").isNull())
        in_order_df = timely_arrivals(
            deduplicate_by_instant(pings_df), last_accepted_df
        )
        with (
            cached(
                in_order_df.filter(col("event_ts").isNotNull()).select(
                    *schemas.GPS_FIX.names
                )
            ) as accepted_df,
            cached(_get_track_time_bounds(accepted_df)) as time_bounds_df,
            cached(_match_pings_to_fences(accepted_df, fences)) as matches_df,
        ):
            n_events = events_table.append(
                _detect_transitions(previous_state_df, time_bounds_df, matches_df),
                label,
            )
            # Write the state last, so a batch that fails earlier is retried from the previous state.
            state_table.replace(
                upsert(
                    previous_state_df,
                    _get_latest_geofence_state(time_bounds_df, matches_df),
                    ["truck_id"],
                ),
                label,
            )
        return {"n_events": n_events}

    return Stage.following(
        env, "geofence_events", env.history, emit_transitions
    ).reading(*env.fix_columns("ingestion_ts"))


def _get_track_time_bounds(accepted_df: DataFrame) -> DataFrame:
    """Return each truck's earliest and latest event time as ``first_ts`` and ``last_ts``."""
    return accepted_df.groupBy("truck_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )


def _match_pings_to_fences(accepted_df: DataFrame, fences: FenceIndex) -> DataFrame:
    """Return one row per ping and containing fence, with the timestamp of the truck's next ping."""
    slicing = TimeSlicing.fitting(accepted_df, ["truck_id"], "event_ts")
    track_df = with_neighbours(accepted_df, ["truck_id"], "event_ts", slicing=slicing)
    # Boundary rows shared between slices have no coordinates, so detecting skewed cells need not compute them.
    positions_df = track_df.filter(col("latitude").isNotNull()).select(
        *schemas.GPS_FIX.names, "next_event_ts"
    )
    return fences.containing(positions_df, schemas.PING_KEY).drop(*schemas.POINT.names)


def _get_latest_geofence_state(
    time_bounds_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return each truck's last ping and the fences that contain it."""
    last_pings_df = time_bounds_df.select("truck_id", col("last_ts").alias("event_ts"))
    return last_pings_df.unionByName(
        matches_df.filter(col("next_event_ts").isNull()), allowMissingColumns=True
    )


def _detect_transitions(
    previous_state_df: DataFrame, time_bounds_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Detect fence crossings: each match adds +1 at its ping and -1 at the next; a nonzero sum is a transition."""
    first_pings_df = time_bounds_df.select(
        "truck_id", col("first_ts").alias("event_ts")
    )
    previous_matches_df = (
        previous_state_df.filter(col("fence_id").isNotNull())
        .drop("event_ts")
        .join(first_pings_df, "truck_id")
    )
    stacked_deltas = stack(lit(2), "event_ts", lit(1), "next_event_ts", lit(-1)).alias(
        "event_ts", "step"
    )
    deltas_df = matches_df.select("truck_id", "fence_id", stacked_deltas).unionByName(
        previous_matches_df.withColumn("step", lit(-1))
    )
    return (
        deltas_df.filter(col("event_ts").isNotNull())
        .groupBy("truck_id", "fence_id", "event_ts")
        .agg(F.sum("step").alias("balance"))
        .filter(col("balance") != 0)
        .withColumn("transition", when(col("balance") > 0, "enter").otherwise("exit"))
    )
