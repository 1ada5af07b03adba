"""Alerts for trackers with an unusually high rate of invalid pings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from pingtrail.environment import Environment
from pingtrail.functions.instants import HOUR, period_start
from pingtrail.functions.validation import is_valid
from pingtrail.operators.keyed import add_counts
from pingtrail.operators.pings import with_instant
from pingtrail.schemas import LONG, PAYLOAD, STRING, TIMESTAMP, columns
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import DatePartitionedTable
from pingtrail.streaming.stage import Stage

WINDOW_SECONDS = 6 * HOUR
MIN_ROWS = 20
MIN_INVALID_PERCENT = 20

FAULT_COUNTS_SCHEMA = columns(
    truck_id=STRING, window_start=TIMESTAMP, n_rows=LONG, n_invalid=LONG
)


def get_fault_alerts_table(env: Environment) -> DatePartitionedTable:
    """Return the alerts table, keyed by truck and six-hour ingestion-time window."""
    return DatePartitionedTable(
        env.build.table("fault_alerts"), dated_by="window_start"
    ).create(FAULT_COUNTS_SCHEMA)


def fault_alert_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Stream the raw table, update counts per truck and window, and recompute alerts for the affected dates.

    An alert is cleared if later valid pings in its window bring the invalid rate below the threshold.
    """
    alerts_table = get_fault_alerts_table(env)
    counts_table = DatePartitionedTable(
        env.build.table("fault_counts"), dated_by="window_start"
    ).create(FAULT_COUNTS_SCHEMA)
    is_faulty = (col("n_rows") >= MIN_ROWS) & (
        col("n_invalid") * 100 >= col("n_rows") * MIN_INVALID_PERCENT
    )

    def update_alerts(raw_df: DataFrame, label: str) -> dict[str, int]:
        window_counts_df = (
            with_instant(raw_df.filter(col("truck_id").isNotNull()))
            .groupBy(
                "truck_id",
                period_start("ingestion_ts", WINDOW_SECONDS).alias("window_start"),
            )
            .agg(
                count("*").alias("n_rows"),
                count_if(~is_valid(col("instant"))).alias("n_invalid"),
            )
        )
        with cached(window_counts_df) as batch_counts_df:
            dates = counts_table.count_by_date(batch_counts_df)
            counts_table.replace_dates(
                add_counts(
                    counts_table.read(dates),
                    batch_counts_df,
                    ["truck_id", "window_start"],
                ),
                dates,
                label,
            )
        return {
            "n_alerts": alerts_table.replace_dates(
                counts_table.read(dates).filter(is_faulty), dates, label
            )
        }

    stage = Stage.following(env, "fault_alerts", env.raw, update_alerts, max_writes)
    return stage.reading(*PAYLOAD.names, "ingestion_ts")
