"""Gap-based sessionization of each truck's pings. Late pings can extend or merge sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lit

from pingtrail.analytics.tracks import MAX_GAP_SECONDS
from pingtrail.environment import Environment
from pingtrail.functions.instants import seconds_between
from pingtrail.operators.sequences import merge_spans, preaggregate_spans
from pingtrail.schemas import LONG, PING_KEY, STRING, TIMESTAMP, columns
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import DatePartitionedTable
from pingtrail.streaming.stage import Stage

SESSIONS_SCHEMA = columns(
    truck_id=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP, n_pings=LONG
)


def get_daily_sessions_table(env: Environment) -> DatePartitionedTable:
    """Return the table of sessions, split at UTC midnight so that a late ping rewrites only one date partition."""
    return DatePartitionedTable(
        env.build.table("reporting_sessions"), dated_by="start_ts"
    ).create(SESSIONS_SCHEMA)


def read_reporting_sessions(env: Environment) -> DataFrame:
    """Return sessions merged across midnight, with the time since the previous session in ``gap_seconds``.

    Sessions are more than 15 minutes apart, so a truck has at most 96 per day.
    """
    sessions = merge_spans(
        get_daily_sessions_table(env).read(), ["truck_id"], MAX_GAP_SECONDS, ["n_pings"]
    )
    previous_end = lag("end_ts").over(
        Window.partitionBy("truck_id").orderBy("start_ts")
    )
    return sessions.withColumn("gap_seconds", seconds_between(previous_end, "start_ts"))


def session_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Build a stage that merges each history batch into the stored sessions for the affected dates."""
    sessions = get_daily_sessions_table(env)

    def process_batch(pings: DataFrame, label: str) -> dict[str, int]:
        ping_spans = pings.select("truck_id", "event_ts", "event_ts", lit(1)).toDF(
            *SESSIONS_SCHEMA.names
        )
        with cached(
            preaggregate_spans(ping_spans, ["truck_id"], MAX_GAP_SECONDS, ["n_pings"])
        ) as new_spans:
            dates = sessions.count_by_date(new_spans)
            spans = (
                sessions.read(dates)
                .unionByName(new_spans)
                .withColumn("date", sessions.row_date)
            )
            merged = merge_spans(
                spans, ["truck_id", "date"], MAX_GAP_SECONDS, ["n_pings"]
            )
            return {"n_sessions": sessions.replace_dates(merged, dates, label)}

    return Stage.following(
        env, "sessions", env.history, process_batch, max_writes
    ).reading(*PING_KEY)
