"""A daily mileage report, updated incrementally by recomputing only the dates affected by new or late pings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, timestamp_seconds, unix_date

from pingtrail.analytics.tracks import MAX_GAP_SECONDS, compute_daily_mileage
from pingtrail.environment import Environment
from pingtrail.functions.instants import DAY, add_seconds
from pingtrail.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, columns
from pingtrail.sources.tables import (
    DatePartitionedTable,
    next_partition_date,
    to_partition_date,
    iso_to_partition_date,
)
from pingtrail.streaming.stage import Stage

MILEAGE_REPORT_SCHEMA = columns(
    truck_id=STRING,
    event_date=DATE,
    day_start=TIMESTAMP,
    n_pings=LONG,
    distance_km=DOUBLE,
    moving_seconds=DOUBLE,
    max_speed_kph=DOUBLE,
)


def get_mileage_report_table(env: Environment) -> DatePartitionedTable:
    """Return the table of ping count, distance, driving time and maximum speed per truck and UTC date."""
    return DatePartitionedTable(
        env.build.table("daily_mileage"), dated_by="day_start"
    ).create(MILEAGE_REPORT_SCHEMA)


def explode_affected_timestamps() -> Column:
    """Emit the two timestamps whose dates a ping can affect: its own, and the earliest start of a moving leg to it."""
    return explode(array("event_ts", add_seconds("event_ts", -MAX_GAP_SECONDS))).alias(
        "touched_ts"
    )


def recompute_mileage(
    env: Environment, dates: Iterable[str] | None = None, label: str | None = None
) -> int:
    """Recompute the report for the given ISO ``dates`` (all by default) and return the number of rows written.

    Only the history partitions for those dates and the following days are read, the latter for legs that cross
    midnight. Other report partitions are left unchanged, as are those whose pings have expired.
    """
    history = env.history
    report = get_mileage_report_table(env)
    requested_dates = (
        history.dates() | report.dates()
        if dates is None
        else set(map(iso_to_partition_date, dates))
    )
    cutoff_date = history.kept_from or ""
    target_dates = sorted(date for date in requested_dates if date >= cutoff_date)
    if not target_dates:
        return 0
    ping_date = to_partition_date("event_ts")
    leg_start_date = to_partition_date(add_seconds("event_ts", -MAX_GAP_SECONDS))
    pings_df = env.pings(
        {*target_dates, *map(next_partition_date, target_dates)}
    ).filter(ping_date.isin(target_dates) | leg_start_date.isin(target_dates))
    mileage_df = compute_daily_mileage(pings_df).withColumn(
        "day_start", timestamp_seconds(unix_date("event_date").cast("long") * DAY)
    )
    return report.replace_dates(
        mileage_df.filter(report.row_date.isin(target_dates)), target_dates, label
    )


def mileage_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Stream the history and recompute the dates affected by each batch."""

    def recompute_affected_dates(pings_df: DataFrame, label: str) -> dict[str, int]:
        # Safe to collect: the number of distinct dates is bounded regardless of the number of pings.
        affected_dates = (
            pings_df.select(explode_affected_timestamps())
            .select(to_partition_date("touched_ts"))
            .distinct()
            .collect()
        )
        return {
            "n_dates": len(affected_dates),
            "n_restated": recompute_mileage(
                env, [date for (date,) in affected_dates], label
            ),
        }

    return Stage.following(
        env, "daily_mileage", env.history, recompute_affected_dates, max_writes
    ).reading("event_ts")
