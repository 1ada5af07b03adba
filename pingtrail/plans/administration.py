"""Queries that set up, migrate, refresh, compact, sample and export stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from pingtrail.environment import Environment
from pingtrail.functions.instants import DAY, period_index
from pingtrail.jobs import export, maintenance, sampling
from pingtrail.jobs.migrations import TRACKER_FIELDS, migrate
from pingtrail.jobs.roster import load_roster, refresh_details
from pingtrail.jobs.setup import set_up
from pingtrail.plans.common_sql import (
    DETAILS,
    LANDED_PINGS,
    PINGS,
    ROSTER_STATES,
    STORED_POSITIONS,
    json_number,
)
from pingtrail.plans.trial import land_all_files, land_by_date, create_trial_environment
from pingtrail.sources.datasets import Dataset
from pingtrail.sources.scratch import create_scratch_folder
from pingtrail.streaming.ingestion import ingestion_stage
from pingtrail.streaming.tracking import run_tracking

CORE_COLUMNS_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            ELSE 'timestamp' END AS data_type,
       CASE table_name WHEN 'truck_details' THEN (SELECT count(*) FROM truck_details) ELSE 0 END AS n_rows
FROM information_schema.columns
WHERE table_name IN ('bronze_pings', 'silver_pings', 'truck_details', 'gold_truck_positions')"""


def setup_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and seed an environment twice, then return its table columns and row counts."""
    env = Environment.open(spark, create_scratch_folder(spark).path, "trial")
    for _ in range(2):
        set_up(env, Dataset(spark, data_dir).roster)
    return maintenance.describe_table_columns(env)


LOADED_ROSTER_SQL = f"""WITH {ROSTER_STATES}
SELECT * FROM latest_roster"""


def load_truck_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all roster updates twice to exercise idempotency, then return the stored roster."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    for _ in range(2):
        load_roster(env, dataset.updates)
    return env.roster.read()


MIGRATED_POSITIONS_SQL = f"""WITH {STORED_POSITIONS}
SELECT *, CAST(NULL AS TIMESTAMP) AS position_updated_at FROM stored"""


def migrate_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a populated positions table after two runs of the migration that adds ``position_updated_at``."""
    env = create_trial_environment(
        spark, positions=Dataset(spark, data_dir).positions, migrated=False
    )
    for _ in range(2):
        migrate(env)
    return env.positions.read()


PROMOTED_TABLES_SQL = f"""WITH {LANDED_PINGS},
environments(environment, migrated, cleaned) AS (VALUES ('dev', 1, 1), ('test', 1, 0), ('prod', 0, 0))
SELECT environment, 'bronze_pings' AS table_name, migrated * (SELECT count(*) FROM landed) AS n_rows, 6 AS n_columns
FROM environments
UNION ALL SELECT environment, 'silver_pings', cleaned * (SELECT count(*) FROM first_landed), 6 FROM environments
UNION ALL SELECT environment, 'truck_details', (SELECT count(*) FROM truck_details), 7 FROM environments
UNION ALL
SELECT environment, 'gold_truck_positions', cleaned * (SELECT count(DISTINCT truck_id) FROM first_landed), 10 + migrated
FROM environments"""


def promote_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table sizes midway through a promotion: dev has run every stage, test only ingestion, and prod none."""
    dataset = Dataset(spark, data_dir)
    root = create_scratch_folder(spark).path
    dev, test, prod = (
        Environment.open(spark, root, name) for name in ("dev", "test", "prod")
    )
    for env in (dev, test, prod):
        set_up(env, dataset.roster)
    for env in (dev, test):
        land_all_files(env, dataset.lines)
        migrate(env)
    run_tracking(dev)
    ingestion_stage(test).run()
    return reduce(
        DataFrame.unionByName, map(maintenance.get_table_sizes, (dev, test, prod))
    )


REFRESHED_POSITIONS_SQL = f"""WITH {STORED_POSITIONS}, {ROSTER_STATES}
SELECT truck_id, latitude, longitude, event_ts, {DETAILS}, ({DETAILS}) IS DISTINCT FROM old AS changed
FROM (SELECT truck_id, latitude, longitude, event_ts, ({DETAILS}) AS old FROM stored)
LEFT JOIN latest_roster USING (truck_id)"""


def refresh_position_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored positions from the current roster and return them with changed rows flagged."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(
        spark, dataset.roster, dataset.positions, migrated=False
    )
    load_roster(env, dataset.updates)
    return refresh_details(env)


WIDENED_RAW_SQL = f"""WITH {LANDED_PINGS}
SELECT source_file, truck_id, event_ts, CASE WHEN is_last THEN event_id END AS event_id,
       CASE WHEN is_last THEN {json_number("speed_kph")} END AS speed_kph
FROM (SELECT *, wave = (SELECT max(wave) FROM lines) AS is_last FROM landed)"""


def widen_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after daily ingestion, adding two tracker fields to its schema just before the last run."""
    lines = Dataset(spark, data_dir).lines
    env = create_trial_environment(spark)
    file_arrivals = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at")
    )
    (last_day,) = file_arrivals.select(period_index(F.max("landed_at"), DAY)).first()
    for day in land_by_date(env, lines):
        if day == last_day:
            migrate(env, [TRACKER_FIELDS])
        ingestion_stage(env).run()
    # With no input files the loop never runs and the columns are still missing; otherwise this is a no-op.
    migrate(env, [TRACKER_FIELDS])
    return env.raw.read().select(
        "source_file", "truck_id", "event_ts", *TRACKER_FIELDS.added.names
    )


# Omits n_files, which depends on the file size.
HISTORY_DATES_SQL = f"""WITH {PINGS}
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS n_pings, count(DISTINCT truck_id) AS n_trucks,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM pings GROUP BY ALL"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history one ingestion batch at a time, compact it, and return its partition statistics."""
    env = create_trial_environment(spark)
    for _ in env.history.append_waves(
        Dataset(spark, data_dir).pings, unix_micros("ingestion_ts")
    ):
        pass
    maintenance.compact(env)
    return maintenance.describe_history_partitions(env)


def sample_test_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy 10% of each region's trucks for testing, and report every truck's sample membership and copied pings."""
    dataset = Dataset(spark, data_dir)
    return sampling.copy_sample(
        dataset.pings,
        dataset.roster,
        Environment.open(spark, create_scratch_folder(spark).path, "test"),
    )


# Omits the GeoJSON feature text, which has many equivalent serializations.
HOURLY_TRACK_ENDS_SQL = f"""WITH {PINGS}
SELECT truck_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS n_points,
       arg_min(latitude, event_ts) AS first_latitude, arg_min(longitude, event_ts) AS first_longitude,
       arg_max(latitude, event_ts) AS last_latitude, arg_max(longitude, event_ts) AS last_longitude
FROM pings GROUP BY ALL"""


def export_hourly_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each truck's hourly tracks as GeoJSON lines and read them back."""
    return export.read_tracks(
        export.export_tracks(
            Dataset(spark, data_dir).pings, create_scratch_folder(spark)
        )
    )
