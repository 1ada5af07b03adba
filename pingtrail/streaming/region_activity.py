"""Ping and distinct truck counts per region over a one-hour sliding window, corrected for late pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from pingtrail.environment import Environment
from pingtrail.functions.instants import HOUR, MINUTE, period_start, add_seconds
from pingtrail.operators.joins import find_stored_candidates
from pingtrail.operators.keyed import filter_new_rows, add_counts
from pingtrail.schemas import LONG, PING_KEY, STRING, TIMESTAMP, columns
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import AppendTable, DatePartitionedTable
from pingtrail.streaming.stage import Stage

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 15 * MINUTE

REGION_ACTIVITY_SCHEMA = columns(
    window_start=TIMESTAMP, region=STRING, n_pings=LONG, n_trucks=LONG
)
COUNTED_TRUCKS_SCHEMA = columns(truck_id=STRING, window_start=TIMESTAMP)


def get_region_activity_table(env: Environment) -> DatePartitionedTable:
    """Return the table of ping and truck counts per window and region."""
    return DatePartitionedTable(
        env.build.table("region_activity"), dated_by="window_start"
    ).create(REGION_ACTIVITY_SCHEMA)


def get_counted_trucks_table(env: Environment) -> AppendTable:
    """Return the state table of (truck, window) pairs that have already been counted."""
    return AppendTable(
        env.build.table("region_activity_trucks"), dated_by="window_start"
    ).create(COUNTED_TRUCKS_SCHEMA)


def region_activity_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Build a stage that adds each history batch to its windows' counts. Windows never close.

    To keep distinct truck counts exact, a state table tracks the trucks already counted in each
    window. A batch reads and rewrites only the date partitions its pings affect.
    """
    activity = get_region_activity_table(env)
    roster = env.roster.read().select("truck_id", "region")
    counted_trucks = get_counted_trucks_table(env)
    truck_window_key = COUNTED_TRUCKS_SCHEMA.names
    region_window_key = ["window_start", "region"]

    def process_batch(pings: DataFrame, label: str) -> dict[str, int]:
        with cached(_count_pings_per_window(pings)) as ping_counts:
            hourly_counts = counted_trucks.count_by_hour(ping_counts)
            dates = {hour.date for hour in hourly_counts}
            existing = find_stored_candidates(
                counted_trucks, ping_counts, truck_window_key, hourly_counts
            )
            counted_trucks.append(
                filter_new_rows(existing, ping_counts, truck_window_key), label
            )
            new_trucks = counted_trucks.read_write(label).withColumns(
                {"n_pings": lit(0), "n_trucks": lit(1)}
            )
            deltas = (
                ping_counts.withColumn("n_trucks", lit(0))
                .unionByName(new_trucks)
                .join(roster, "truck_id", "left")
            )
            totals = add_counts(
                activity.read(dates), deltas.drop("truck_id"), region_window_key
            )
            return {"n_windows": activity.replace_dates(totals, dates, label)}

    return Stage.following(
        env, "region_activity", env.history, process_batch, max_writes
    ).reading(*PING_KEY)


def _count_pings_per_window(pings: DataFrame) -> DataFrame:
    """Count pings per truck and window, pre-aggregating by slide interval so that only the counts are exploded."""
    slide_counts = pings.groupBy(
        "truck_id", period_start("event_ts", SLIDE_SECONDS).alias("slide")
    ).count()
    window_starts = array(
        *(
            add_seconds("slide", -offset)
            for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
        )
    )
    windows = slide_counts.withColumn("window_start", explode(window_starts))
    return windows.groupBy("truck_id", "window_start").agg(
        F.sum("count").alias("n_pings")
    )
