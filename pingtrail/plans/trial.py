"""Helpers for creating scratch environments and replaying a dataset in its original arrival order."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, xxhash64

from pingtrail.environment import Environment
from pingtrail.functions.instants import DAY, micros_between, period_index
from pingtrail.jobs.migrations import migrate
from pingtrail.jobs.setup import set_up
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.landing import restore_files
from pingtrail.sources.scratch import materialize, create_scratch_folder
from pingtrail.sources.tables import AppendTable
from pingtrail.streaming.stage import Stage

# Number of input batches (waves) in a replay. The stream is restarted after each one.
NUM_WAVES = 3
TRIAL_TIME = datetime(2025, 1, 1, tzinfo=UTC)
_BOUNDARY_SAMPLE_SIZE = 1000


def trial_clock() -> datetime:
    """Return a fixed time so that trial timestamps are deterministic."""
    return TRIAL_TIME


def create_trial_environment(
    spark: SparkSession,
    roster: DataFrame | None = None,
    positions: DataFrame | None = None,
    migrated: bool = True,
) -> Environment:
    """Create a scratch environment seeded with the given roster and positions."""
    env = Environment.open(spark, create_scratch_folder(spark).path, "trial")
    set_up(env, roster)
    if positions is not None:
        env.positions.replace(positions)
    if migrated:
        migrate(env)
    return env


def assign_waves_by_time(
    df: DataFrame, ts_col: str, n_waves: int = NUM_WAVES
) -> Column:
    """Return a wave number column that splits the range of ``ts_col`` into equal intervals."""
    bounds = df.select(
        struct(F.min(ts_col).alias("first"), F.max(ts_col).alias("last"))
    ).scalar()
    return floor(
        micros_between(bounds["first"], ts_col)
        / (micros_between(bounds["first"], bounds["last"]) + 1)
        * n_waves
    )


def replay_arrivals(
    table: AppendTable, df: DataFrame, stage_factory: Callable[[], Stage]
) -> None:
    """Append rows in waves by ``ingestion_ts``, resuming the stage from its checkpoint after each wave."""
    for _ in table.append_waves(df, assign_waves_by_time(df, "ingestion_ts")):
        stage_factory().run()


def land_all_files(env: Environment, lines: DataFrame) -> None:
    """Restore all files to the landing folder in a single wave."""
    for _ in restore_files(lines.withColumn("wave", lit(0)), env.landing, env.folder):
        pass


def land_by_date(env: Environment, lines: DataFrame) -> Iterator[int]:
    """Land files one UTC date at a time, yielding each date's day index."""
    file_waves = materialize(
        lines.groupBy("source_file").agg(
            period_index(F.min("landed_at"), DAY).alias("wave")
        )
    )
    return restore_files(
        join_lookup(lines, file_waves, ["source_file"], ["line_no"], "inner"),
        env.landing,
        env.folder,
    )


def land_by_name(
    env: Environment, lines: DataFrame, n_waves: int = NUM_WAVES
) -> Iterator[int]:
    """Land files in name order, in waves of roughly equal file count, yielding after each wave."""
    sample = (
        lines.select("source_file")
        .distinct()
        .orderBy(xxhash64("source_file"))
        .take(_BOUNDARY_SAMPLE_SIZE)
    )
    boundaries = [
        sorted(sample)[len(sample) * i // n_waves].source_file
        for i in range(1, n_waves)
        if sample
    ]
    wave = sum(
        ((col("source_file") >= boundary).cast("int") for boundary in boundaries),
        lit(0),
    )
    return restore_files(lines.withColumn("wave", wave), env.landing, env.folder)
