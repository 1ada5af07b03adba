"""Job health reports built from pipeline run records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    desc,
    greatest,
    isnotnull,
    last,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from pingtrail.functions.instants import seconds_between
from pingtrail.operators.keyed import top_per_key
from pingtrail.streaming.stage import HEARTBEAT_SECONDS

SLOW_FACTOR = 2.0


def compute_run_health(runs: DataFrame, slow_factor: float = SLOW_FACTOR) -> DataFrame:
    """Return one row per stage run, with its throughput, input backlog and ``status``.

    The backlog is the input added to the stage's source since its last successful run started, so it keeps
    growing while runs fail. A run with no recorded end shows its metrics so far and its remaining backlog. It is
    ``running`` while it sends heartbeats and ``unfinished`` otherwise, e.g. if it was killed.

    A finished run is ``failed``, ``idle`` (no batches), ``slow`` or ``ok``. A slow run takes more than
    ``slow_factor`` times the stage's median duration, at less than ``1 / slow_factor`` of its median throughput.
    For stages that do not count rows, this comparison uses throughput in bytes.
    """
    duration = col("duration_seconds")
    elapsed = coalesce("duration_seconds", "pulse.seconds")
    is_alive = (
        seconds_between("started_at", current_timestamp()) - col("pulse.seconds")
        < 2 * HEARTBEAT_SECONDS
    )
    succeeded = duration.isNotNull() & col("error").isNull()
    succeeded_with_batches = succeeded & (col("n_batches") > 0)
    prior_window = (
        Window.partitionBy("stream_id")
        .orderBy("started_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stage_window = Window.partitionBy("stage")

    def get_backlog(total_col: str) -> Column:
        consumed = last(when(succeeded, col(total_col)), ignorenulls=True).over(
            prior_window
        )
        return greatest(col(total_col) - coalesce(consumed, lit(0)), lit(0))

    def get_median(metric: Column) -> Column:
        return percentile_approx(when(succeeded_with_batches, metric), 0.5).over(
            stage_window
        )

    n_rows = when(col("n_batches") > 0, col("counts")["n_input"]).when(
        elapsed.isNotNull(), 0
    )
    throughput = try_divide(coalesce(n_rows, "waiting_bytes"), duration)
    is_slow = (duration > slow_factor * get_median(duration)) & (
        throughput * slow_factor < get_median(throughput)
    )
    base_status = (
        when(is_alive, "running")
        .when(duration.isNull(), "unfinished")
        .when(~succeeded, "failed")
    )
    status = (
        base_status.when(~succeeded_with_batches, "idle")
        .when(is_slow, "slow")
        .otherwise("ok")
    )
    backlog = {
        f"waiting_{n}": coalesce(f"pulse.waiting_{n}", get_backlog(f"source_{n}"))
        for n in ("files", "bytes")
    }
    return runs.withColumns(backlog).select(
        "stage",
        row_number().over(stage_window.orderBy("started_at")).alias("run_no"),
        "started_at",
        duration,
        *backlog,
        "n_batches",
        n_rows.alias("n_rows"),
        try_divide(n_rows, elapsed).alias("rows_per_second"),
        status.alias("status"),
        "error",
    )


def get_stage_states(runs: DataFrame, now: datetime) -> DataFrame:
    """Return the ``state`` of each stage's latest run.

    A run with a recorded end is ``stopped`` or ``failed``. Otherwise it is ``running``, or ``killed`` once it has
    missed two heartbeats.
    """
    heartbeat_age = seconds_between("started_at", lit(now)) - coalesce(
        "pulse.seconds", lit(0)
    )
    state = (
        when(isnotnull("error"), "failed")
        .when(isnotnull("duration_seconds"), "stopped")
        .when(heartbeat_age < 2 * HEARTBEAT_SECONDS, "running")
        .otherwise("killed")
    )
    return top_per_key(runs, ["stage"], [desc("started_at")], 1, "rank").select(
        "stage", state.alias("state")
    )
