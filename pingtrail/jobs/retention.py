"""Enforce the retention period of the history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from pingtrail.environment import Environment
from pingtrail.functions.instants import utc_date
from pingtrail.streaming.positions import position_stage
from pingtrail.streaming.stage import Clock, wall_clock


def expire_history(
    env: Environment, keep_days: int, clock: Clock = wall_clock
) -> DataFrame:
    """Expire and return pings dated more than ``keep_days`` days before the latest ingestion date (UTC).

    The cutoff is relative to the data rather than the current date, so an idle environment loses no further rows.
    Positions are updated first and never expire. The raw table is not modified, but the history table permanently
    rejects expired pings, so neither redelivery nor a replay restores them.

    No rows are rewritten: whole date partitions are dropped atomically, then listed as superseded for the storage
    lifecycle policy to delete. An interrupted run is safe to retry. Stop running stages first.
    """
    if keep_days < 0:
        raise ValueError(f"keep_days must not be negative, not {keep_days}")
    position_stage(env, clock=clock).run()
    history = env.history
    snapshot = history.read()
    (cutoff,) = snapshot.select(
        date_sub(utc_date(F.max("ingestion_ts")), keep_days).cast("string")
    ).first()
    if cutoff:
        history.expire_before(cutoff)
    return snapshot.filter(~history.keeps(col("event_ts")))
