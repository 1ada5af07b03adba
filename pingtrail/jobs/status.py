"""Report the current status of an environment's three core stages without stopping them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, try_divide

from pingtrail.analytics.health import get_stage_states
from pingtrail.environment import Environment
from pingtrail.streaming.stage import Clock, Stage, read_latest_run_records, wall_clock
from pingtrail.streaming.tracking import build_tracking_stages


def get_stage_status(env: Environment, clock: Clock = wall_clock) -> DataFrame:
    """Return each stage's ``state``, input row count, backlog size and throughput while processing.

    Metrics cover all runs and come from the stages' persisted records, so any application can query them.
    Only unprocessed input is read. A stage that has never run is reported as ``stopped``.
    """
    metrics = reduce(
        DataFrame.union, map(_get_stage_metrics, build_tracking_stages(env))
    )
    status = metrics.join(
        get_stage_states(read_latest_run_records(env), clock()), "stage", "left"
    ).fillna("stopped", ["state"])
    return status.select(
        "stage", "state", "rows_read", "rows_waiting", "rows_per_second"
    )


def _get_stage_metrics(stage: Stage) -> DataFrame:
    batch_records = stage.receipts()
    n_pending = stage.backlog.count_waiting(
        batch_records.select(explode("paths").alias("path"))
    )
    return batch_records.select(
        lit(stage.name).alias("stage"),
        coalesce(F.sum("n_rows"), lit(0)).alias("rows_read"),
        lit(n_pending).cast("long").alias("rows_waiting"),
        coalesce(try_divide(F.sum("n_rows"), F.sum("seconds")), lit(0.0)).alias(
            "rows_per_second"
        ),
    )
