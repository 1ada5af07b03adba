"""Cumulative distance driven per truck, corrected for late and out-of-order pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import DecimalType

from pingtrail.analytics.tracks import MAX_GAP_SECONDS, is_moving, build_legs
from pingtrail.environment import Environment
from pingtrail.functions.instants import period_start, add_seconds
from pingtrail.operators.joins import find_stored_candidates
from pingtrail.operators.pings import deduplicate_by_instant
from pingtrail.schemas import LONG, PING_KEY, STRING, TIMESTAMP, columns
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import AppendTable, SnapshotTable
from pingtrail.streaming.stage import Stage

# Use decimal arithmetic so that corrections cancel exactly and totals have no floating-point drift.
DISTANCE_KM_TYPE = DecimalType(28, 14)
TOTALS_SCHEMA = columns(
    truck_id=STRING, n_pings=LONG, distance_km=DISTANCE_KM_TYPE, last_ts=TIMESTAMP
)
LEDGER_SCHEMA = columns(TOTALS_SCHEMA, period=TIMESTAMP)
_PERIOD_KEY = ["truck_id", "period"]


def read_odometer_totals(env: Environment) -> DataFrame:
    """Return each truck's ping count, total distance over moving legs and latest event time."""
    return (
        _get_totals_table(env)
        .read()
        .withColumn("distance_km", col("distance_km").cast("double"))
    )


def get_odometer_ledger_table(env: Environment) -> AppendTable:
    """Return the ledger of entries per truck and 15-minute period, including corrections."""
    return AppendTable(env.build.table("odometer_ledger"), dated_by="period").create(
        LEDGER_SCHEMA
    )


def odometer_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Build a stage that incrementally updates the odometer totals from the history.

    A new ping can only change moving legs that end in its own 15-minute period or the next. Those
    periods are recomputed from the history, and the delta against their existing ledger entries is
    appended to the ledger and added to the totals. A truck's full track is never rescanned.
    """
    history = env.history
    totals = _get_totals_table(env)
    ledger = get_odometer_ledger_table(env)

    def process_batch(pings: DataFrame, label: str) -> dict[str, int]:
        with cached(_get_affected_periods(pings)) as periods:
            hourly_counts = ledger.count_by_hour(periods)
            candidate_pings = find_stored_candidates(
                history,
                periods.withColumn("event_ts", col("period")),
                ["truck_id", period_start("event_ts", MAX_GAP_SECONDS)],
                hourly_counts,
            )
            existing = find_stored_candidates(
                ledger, periods, _PERIOD_KEY, hourly_counts
            )
            reversals = existing.withColumns(
                {"n_pings": -col("n_pings"), "distance_km": -col("distance_km")}
            )
            deltas = _aggregate_ledger_entries(
                _build_ledger_entries(candidate_pings).unionByName(reversals),
                _PERIOD_KEY,
            )
            has_changed = (col("n_pings") != 0) | (col("distance_km") != 0)
            corrections = deltas.filter(has_changed).join(
                periods.filter("affected"), _PERIOD_KEY, "left_semi"
            )
            n_corrections = ledger.append(corrections, label)
        new_entries = ledger.read_write(label).drop("period")
        totals.replace(
            _aggregate_ledger_entries(
                totals.read().unionByName(new_entries), ["truck_id"]
            ),
            label,
        )
        return {"n_corrections": n_corrections}

    return Stage.following(env, "odometer", history, process_batch, max_writes).reading(
        *PING_KEY
    )


def _get_totals_table(env: Environment) -> SnapshotTable:
    return SnapshotTable(env.build.table("odometer")).create(TOTALS_SCHEMA)


def _get_affected_periods(pings: DataFrame) -> DataFrame:
    """Return the periods ``affected`` by new pings, plus the preceding periods in which their first legs start."""
    ping_periods = pings.select(
        "truck_id", period_start("event_ts", MAX_GAP_SECONDS).alias("period")
    ).distinct()
    step = col("step")
    return (
        ping_periods.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            "truck_id", add_seconds("period", step * MAX_GAP_SECONDS).alias("period")
        )
        .agg(F.max(step >= 0).alias("affected"))
    )


def _build_ledger_entries(pings: DataFrame) -> DataFrame:
    """Build one ledger entry per truck and event time, with the distance of the moving leg ending at that time."""
    return build_legs(deduplicate_by_instant(pings), within=MAX_GAP_SECONDS).select(
        "truck_id",
        period_start("end_ts", MAX_GAP_SECONDS).alias("period"),
        lit(1).alias("n_pings"),
        when(is_moving(), col("distance_km"))
        .otherwise(0)
        .cast(DISTANCE_KM_TYPE)
        .alias("distance_km"),
        col("end_ts").alias("last_ts"),
    )


def _aggregate_ledger_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.sum("n_pings").alias("n_pings"),
        F.sum("distance_km").alias("distance_km"),
        F.max("last_ts").alias("last_ts"),
    )
