"""Alerts for trucks with no pings ingested for more than a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from pingtrail.environment import Environment
from pingtrail.functions.instants import DAY, period_index, seconds_between
from pingtrail.operators.keyed import upsert
from pingtrail.schemas import STRING, TIMESTAMP, columns
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import DatePartitionedTable, SnapshotTable
from pingtrail.streaming.stage import Stage

SILENCE_THRESHOLD_SECONDS = DAY

LAST_HEARD_SCHEMA = columns(truck_id=STRING, last_heard_ts=TIMESTAMP)
SILENCE_ALERTS_SCHEMA = columns(LAST_HEARD_SCHEMA, resumed_ts=TIMESTAMP)


def get_silence_alerts_table(env: Environment) -> DatePartitionedTable:
    """Return the alerts table, with one row per period of inactivity. ``resumed_ts`` is null for open alerts."""
    return DatePartitionedTable(
        env.build.table("silence_alerts"), dated_by="last_heard_ts"
    ).create(SILENCE_ALERTS_SCHEMA)


def silence_stage(env: Environment) -> Stage:
    """Build a stage that opens an alert when a truck is overdue and closes it when its pings resume.

    The current time is the maximum ``ingestion_ts`` seen in the history, so pings from other trucks
    trigger an inactive truck's alert, and a replay produces the same alerts as the original runs.
    """
    alerts = get_silence_alerts_table(env)
    state_table = SnapshotTable(env.build.table("last_heard")).create(LAST_HEARD_SCHEMA)

    def process_batch(pings: DataFrame, label: str) -> dict[str, int]:
        prev_state = state_table.read()
        arrivals = prev_state.unionByName(
            pings.select("truck_id", col("ingestion_ts").alias("last_heard_ts"))
        )
        with cached(_find_arrival_gaps(arrivals)) as gaps:
            max_ts, prev_max_ts = (
                df.select(F.max("last_heard_ts")).scalar() for df in (gaps, prev_state)
            )
            is_open = col("resumed_ts").isNull()
            is_overdue = (
                seconds_between("last_heard_ts", coalesce("resumed_ts", max_ts))
                > SILENCE_THRESHOLD_SECONDS
            )
            was_overdue = coalesce(
                seconds_between("last_heard_ts", prev_max_ts)
                > SILENCE_THRESHOLD_SECONDS,
                lit(False),
            )
            updates = gaps.filter(is_overdue & ~(is_open & was_overdue))
            dates = alerts.count_by_date(updates)
            if dates:
                alerts.replace_dates(
                    upsert(alerts.read(dates), updates, LAST_HEARD_SCHEMA.names),
                    dates,
                    label,
                )
            # Write the state last so that a batch that fails earlier is retried against the previous state.
            state_table.replace(gaps.filter(is_open), label)
        return {"n_alerts_changed": sum(dates.values())}

    return Stage.following(env, "silence_alerts", env.history, process_batch).reading(
        "truck_id", "ingestion_ts"
    )


def _find_arrival_gaps(arrivals: DataFrame) -> DataFrame:
    """Pair each truck's last arrival per day with its next arrival. Intraday gaps cannot exceed the threshold."""
    daily_bounds = arrivals.groupBy(
        "truck_id", period_index("last_heard_ts", SILENCE_THRESHOLD_SECONDS)
    ).agg(
        F.min("last_heard_ts").alias("first_ts"),
        F.max("last_heard_ts").alias("last_heard_ts"),
    )
    next_arrival_ts = lead("first_ts").over(
        Window.partitionBy("truck_id").orderBy("first_ts")
    )
    return daily_bounds.select(
        *LAST_HEARD_SCHEMA.names, next_arrival_ts.alias("resumed_ts")
    )
