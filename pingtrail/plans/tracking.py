"""Pipeline scenarios from landing files to current positions: single-stage, end-to-end, restart and replay."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.functions.instants import (
    DAY,
    HOUR,
    period_index,
    seconds_between,
    utc_date,
)
from pingtrail.jobs.recovery import simulate_crash, replay
from pingtrail.jobs.roster import load_roster
from pingtrail.plans.common_sql import (
    DETAILS,
    LANDED_PINGS,
    NEWEST_PINGS,
    PINGS,
    RAW_PINGS,
    ROSTER_STATES,
    STORED_POSITIONS,
    TEST_TIMESTAMP,
)
from pingtrail.plans.trial import (
    TRIAL_TIME,
    land_all_files,
    land_by_date,
    land_by_name,
    trial_clock,
    create_trial_environment,
)
from pingtrail.sources.datasets import Dataset
from pingtrail.streaming.cleaning import cleaning_stage, enable_event_id_dedup
from pingtrail.streaming.event_ids import get_event_history_table, event_id_stage
from pingtrail.streaming.ingestion import ingestion_stage
from pingtrail.streaming.positions import UPDATED_AT_COLUMN, position_stage
from pingtrail.streaming.stage import Clock, fixed_clock
from pingtrail.streaming.tracking import ContinuousTracking, run_tracking

INGESTED_LINES_SQL = f"""WITH {LANDED_PINGS}
SELECT truck_id, latitude, longitude, event_ts, {TEST_TIMESTAMP} AS ingestion_ts, source_file FROM landed"""


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing files, rerun with no new input, and return the raw table."""
    env = create_trial_environment(spark)
    land_all_files(env, Dataset(spark, data_dir).lines)
    for _ in range(2):
        ingestion_stage(env, clock=trial_clock).run()
    return env.raw.read()


CLEANED_HISTORY_SQL = f"""WITH {RAW_PINGS}, {PINGS}
SELECT * FROM pings UNION ALL SELECT * FROM first_raw ANTI JOIN pings USING (truck_id, event_ts)"""


def clean_ping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after the cleaning stage inserts new, valid pings from the raw table."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark)
    env.history.append(dataset.pings)
    env.raw.append(dataset.raw)
    cleaning_stage(env).run()
    return env.history.read()


UPDATED_POSITIONS_SQL = f"""WITH {NEWEST_PINGS}, {STORED_POSITIONS}
SELECT * FROM (
    SELECT *, CAST(NULL AS TIMESTAMP) AS position_updated_at FROM stored
    UNION ALL
    SELECT truck_id, latitude, longitude, event_ts, {DETAILS}, {TEST_TIMESTAMP}
    FROM newest LEFT JOIN truck_details USING (truck_id))
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, position_updated_at NULLS FIRST) = 1"""


def update_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the position stage over the full history and return the positions table."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster, dataset.positions)
    env.history.append(dataset.pings)
    position_stage(env, clock=trial_clock).run()
    return env.positions.read()


LANDED_POSITIONS_SQL = f"""WITH {LANDED_PINGS}
SELECT truck_id, latitude, longitude, event_ts, {DETAILS}, {TEST_TIMESTAMP} AS position_updated_at
FROM first_landed LEFT JOIN truck_details USING (truck_id)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1"""


def landing_to_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages over the landing files in a new environment and return the positions table."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    land_all_files(env, dataset.lines)
    run_tracking(env, clock=trial_clock)
    return env.positions.read()


CAUGHT_UP_POSITIONS_SQL = f"""WITH {PINGS}, {RAW_PINGS}, {LANDED_PINGS}, {STORED_POSITIONS},
history AS (
    SELECT * FROM (
        SELECT truck_id, latitude, longitude, event_ts, 1 AS layer FROM pings
        UNION ALL SELECT truck_id, latitude, longitude, event_ts, 2 FROM first_raw
        UNION ALL SELECT truck_id, latitude, longitude, event_ts, 3 FROM first_landed)
    QUALIFY row_number() OVER (PARTITION BY truck_id, event_ts ORDER BY layer) = 1)
SELECT truck_id, latitude, longitude, event_ts, driver, count(layer) OVER (PARTITION BY truck_id) AS n_history
FROM (SELECT history.*, driver FROM history LEFT JOIN truck_details USING (truck_id)
      UNION ALL SELECT truck_id, latitude, longitude, event_ts, NULL, driver FROM stored)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, layer NULLS FIRST) = 1"""


def catch_up_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog at every stage, rerun with no new input, and return positions with history counts."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster, dataset.positions)
    env.history.append(dataset.pings)
    env.raw.append(dataset.raw)
    land_all_files(env, dataset.lines)
    clock = _get_clock_after_last_ingestion(dataset.raw)
    for _ in range(2):
        run_tracking(env, clock=clock)
    return _get_positions_with_history_count(env)


FILES_PER_RUN_SQL = f"""WITH {LANDED_PINGS},
runs AS (SELECT wave, CAST(row_number() OVER (ORDER BY wave) AS INTEGER) AS run_no FROM lines GROUP BY wave)
SELECT source_file, run_no, count(*) AS n_rows FROM landed JOIN runs USING (wave) GROUP BY ALL"""


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart ingestion after each daily batch and return the run number and row count for each file."""
    env = create_trial_environment(spark)

    def run_ingestion(run_no: int) -> None:
        ingestion_stage(
            env, clock=fixed_clock(TRIAL_TIME + timedelta(hours=run_no))
        ).run()

    n_batches = 0
    for n_batches, _ in enumerate(
        land_by_date(env, Dataset(spark, data_dir).lines), start=1
    ):
        run_ingestion(n_batches)
    run_ingestion(n_batches + 1)
    run_no_col = (seconds_between(lit(TRIAL_TIME), "ingestion_ts") / HOUR).cast("int")
    return (
        env.raw.read()
        .groupBy("source_file", run_no_col.alias("run_no"))
        .agg(count("*").alias("n_rows"))
    )


RECOVERED_POSITIONS_SQL = f"""WITH {RAW_PINGS}
SELECT truck_id, latitude, longitude, event_ts, driver, count(*) OVER (PARTITION BY truck_id) AS n_history
FROM first_raw LEFT JOIN truck_details USING (truck_id)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1"""


def restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with history counts after daily runs where the cleaning and position stages each crash once."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    crashed_stages = set()
    for _ in env.raw.append_waves(dataset.raw, period_index("ingestion_ts", DAY)):
        for stage in (cleaning_stage, position_stage):
            if stage not in crashed_stages and simulate_crash(stage(env)):
                crashed_stages.add(stage)
            stage(env).run()
    return _get_positions_with_history_count(env)


POSITIONS_ACROSS_RUNS_SQL = f"""WITH {NEWEST_PINGS}, {ROSTER_STATES}
SELECT n.truck_id, latitude, longitude, event_ts, {DETAILS}, CAST(ingestion_ts AS DATE) AS written_on
FROM newest n LEFT JOIN spans s
  ON s.truck_id = n.truck_id AND since < CAST(ingestion_ts AS DATE) + 1 AND until >= CAST(ingestion_ts AS DATE) + 1"""


def positions_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions after daily runs, applying each day's roster updates before its run.

    Each position retains the roster details as of the day it was written.
    """
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    load_day = period_index("loaded_at", DAY)
    pending_updates_df = dataset.updates
    for day in env.history.append_waves(
        dataset.pings, period_index("ingestion_ts", DAY)
    ):
        load_roster(env, pending_updates_df.filter(load_day <= day))
        pending_updates_df = dataset.updates.filter(load_day > day)
        position_stage(
            env, clock=fixed_clock(datetime.fromtimestamp((day + 1) * DAY - 1, UTC))
        ).run()
    return (
        env.positions.read()
        .withColumn("written_on", utc_date(UPDATED_AT_COLUMN))
        .drop(UPDATED_AT_COLUMN)
    )


REPLAYED_HISTORY_SQL = f"""WITH {RAW_PINGS}
SELECT *, event_ts = max(event_ts) OVER (PARTITION BY truck_id) AS is_current FROM first_raw"""


def replay_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, replay from the raw table, resume, and return the history with current positions flagged."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    env.raw.append(dataset.raw)
    run_tracking(env)
    replay(env)
    run_tracking(env)
    current_keys_df = env.positions.read().select(
        *schemas.PING_KEY, lit(True).alias("is_current")
    )
    flagged_df = env.history.read().join(
        current_keys_df, list(schemas.PING_KEY), "left"
    )
    return flagged_df.select(*schemas.HISTORY.names, "is_current").fillna(
        False, ["is_current"]
    )


TRACKED_POSITIONS_SQL = f"""WITH {LANDED_PINGS}
SELECT truck_id, latitude, longitude, event_ts, driver, count(*) OVER (PARTITION BY truck_id) AS n_history
FROM first_landed LEFT JOIN truck_details USING (truck_id)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1"""


def continuous_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files while all three stages run continuously, then return positions with history counts."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    with ContinuousTracking(env, interval_seconds=0.2) as tracking:
        for _ in land_by_name(env, dataset.lines):
            tracking.await_ingestion()
        tracking.catch_up()
    return _get_positions_with_history_count(env)


DISTINCT_EVENTS_SQL = f"""WITH {LANDED_PINGS}
SELECT * FROM valid_landed
QUALIFY row_number() OVER (
    PARTITION BY event_id, CASE WHEN event_id IS NULL THEN (truck_id, event_ts) END
    ORDER BY source_file, event_ts, truck_id, latitude, longitude) = 1"""


def dedupe_by_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from landing files, deduplicating by event ID, or by truck and event time if it is null."""
    env = create_trial_environment(spark)
    for _ in land_by_name(env, Dataset(spark, data_dir).lines):
        event_id_stage(env).run()
    return get_event_history_table(env).read()


POSITIONS_BY_EVENT_SQL = f"""WITH {PINGS}, {LANDED_PINGS},
history AS (
    SELECT * FROM (
        SELECT *, 2 AS layer FROM valid_landed
        UNION ALL SELECT NULL, truck_id, latitude, longitude, event_ts, source_file, 1 FROM pings)
    QUALIFY row_number() OVER (
        PARTITION BY event_id, CASE WHEN event_id IS NULL THEN (truck_id, event_ts) END
        ORDER BY layer, source_file, event_ts, truck_id, latitude, longitude) = 1)
SELECT truck_id, latitude, longitude, event_ts, driver, count(*) OVER (PARTITION BY truck_id) AS n_history
FROM history LEFT JOIN truck_details USING (truck_id)
QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC, layer, source_file, latitude, longitude) = 1"""


def adopt_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate existing history to event ID deduplication, ingest files, and return positions with history counts."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    clock = _get_clock_after_last_ingestion(dataset.pings)
    env.history.append(dataset.pings)
    enable_event_id_dedup(env)
    position_stage(env, clock=clock).run()
    for _ in land_by_name(env, dataset.lines):
        run_tracking(env, clock=clock)
    return _get_positions_with_history_count(env)


def _get_clock_after_last_ingestion(existing_df: DataFrame) -> Clock:
    """Return a clock fixed one hour after the latest ingestion, so pending files are ordered after existing rows."""
    (max_ingestion_seconds,) = existing_df.select(
        unix_seconds(F.max("ingestion_ts"))
    ).first()
    return fixed_clock(datetime.fromtimestamp((max_ingestion_seconds or 0) + HOUR, UTC))


def _get_positions_with_history_count(env: Environment) -> DataFrame:
    history_counts_df = (
        env.history.read().groupBy("truck_id").agg(count("*").alias("n_history"))
    )
    positions_df = env.positions.read().select(*schemas.GPS_FIX.names, "driver")
    return positions_df.join(history_counts_df, "truck_id", "left").fillna(
        0, ["n_history"]
    )
