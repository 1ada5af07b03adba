"""Data quality and job monitoring: landing files, rejected rows, batch counts, lag and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pingtrail.analytics import arrivals, health, landing, quality
from pingtrail.functions.instants import utc_date
from pingtrail.jobs.field_catalog import catalog_fields, detect_schema_drift
from pingtrail.jobs.status import get_stage_status
from pingtrail.plans.common_sql import (
    IS_VALID,
    LANDED_PINGS,
    NEWEST_PINGS,
    PINGS,
    RAW_PINGS,
    STORED_POSITIONS,
    utc,
)
from pingtrail.plans.trial import (
    replay_arrivals,
    land_all_files,
    land_by_date,
    create_trial_environment,
)
from pingtrail.schemas import DOUBLE, INT, LONG, STRING, columns
from pingtrail.sources.datasets import Dataset
from pingtrail.sources.tables import AppendTable
from pingtrail.streaming.line_archive import (
    get_archived_lines_table,
    line_archive_stage,
)
from pingtrail.streaming.quarantine import (
    quarantine_lines,
    quarantine_stage,
    get_rejected_pings_table,
)
from pingtrail.streaming.stage import read_latest_run_records
from pingtrail.streaming.tracking import ContinuousTracking, run_tracking

_METRICS_SCHEMA = columns(
    wave_no=INT,
    stage=STRING,
    state=STRING,
    rows_read=LONG,
    rows_waiting=LONG,
    rows_per_second=DOUBLE,
)

NUMBERED_LINES_SQL = """
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS line_no, raw_line
FROM landing_lines"""


def archive_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landing files and return every line with its source file and line number."""
    env = create_trial_environment(spark)
    land_all_files(env, Dataset(spark, data_dir).lines)
    line_archive_stage(env).run()
    return get_archived_lines_table(env).read().drop("landed_at")


FIELD_TYPES_SQL = f"""WITH {LANDED_PINGS},
members AS (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM lines),
typed AS (SELECT *, json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind FROM members)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_lines, count(DISTINCT source_file) AS n_files, min(landed_at) AS first_landed_at,
       field_name NOT IN ('truck_id', 'latitude', 'longitude', 'event_ts') AS is_new
FROM typed GROUP BY ALL"""


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types in the landing files, with counts and first-seen timestamps."""
    env = create_trial_environment(spark)
    catalog_fields(env, Dataset(spark, data_dir).lines)
    return detect_schema_drift(env)


HOURLY_THROUGHPUT_SQL = f"""WITH lines AS (
    SELECT *, date_trunc('hour', {utc("landed_at")}) AS hour_start FROM landing_lines),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM lines)
SELECT hour_start, count(DISTINCT source_file) AS n_files, count(raw_line) AS n_lines,
       CAST(coalesce(sum(strlen(raw_line) + 1), 0) AS BIGINT) AS n_bytes
FROM hours LEFT JOIN lines USING (hour_start) GROUP BY ALL"""


def landing_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, lines and bytes landed per hour, including hours with no data."""
    return landing.compute_hourly_throughput(Dataset(spark, data_dir).lines)


REDELIVERIES_SQL = """WITH files AS (
    SELECT source_file, epoch_us(min(landed_at)) AS landed, count(*) AS n_lines,
           string_agg(raw_line, chr(10) ORDER BY line_no) AS content
    FROM landing_lines GROUP BY source_file)
SELECT source_file, first_value(source_file) OVER alike AS original_file, n_lines,
       (landed - first_value(landed) OVER alike) / 1e6 AS delay_seconds
FROM files WINDOW alike AS (PARTITION BY content ORDER BY landed, source_file) QUALIFY row_number() OVER alike > 1"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a different name."""
    return landing.find_duplicate_files(Dataset(spark, data_dir).lines)


MALFORMED_LINES_SQL = f"""WITH {LANDED_PINGS}
SELECT source_file, line_no, raw_line, CASE WHEN record IS NULL THEN 'not_object' ELSE 'bad_coordinate' END AS problem
FROM landed
WHERE record IS NULL OR ((record ->> 'latitude') IS NOT NULL AND latitude IS NULL)
   OR ((record ->> 'longitude') IS NOT NULL AND longitude IS NULL)"""


def quarantine_broken_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed lines whose content would be lost during ingestion."""
    return quarantine_lines(
        create_trial_environment(spark), Dataset(spark, data_dir).lines
    ).read()


REJECTED_PINGS_SQL = f"""WITH {RAW_PINGS}
SELECT truck_id, latitude, longitude, event_ts, ingestion_ts, source_file, concat_ws(',',
    CASE WHEN truck_id IS NULL THEN 'missing_id' END,
    CASE WHEN event_ts IS NULL THEN 'missing_time' WHEN instant IS NULL THEN 'bad_time' END,
    CASE WHEN latitude IS NULL THEN 'missing_latitude' WHEN abs(latitude) > 90 THEN 'bad_latitude' END,
    CASE WHEN longitude IS NULL THEN 'missing_longitude' WHEN abs(longitude) > 180 THEN 'bad_longitude' END) AS reasons
FROM raw WHERE NOT is_valid"""


def quarantine_rejected_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw pings that fail validation and return them with their rejection reasons."""
    env = create_trial_environment(spark)
    replay_arrivals(
        env.raw, Dataset(spark, data_dir).raw, lambda: quarantine_stage(env)
    )
    return get_rejected_pings_table(env).read()


QUALITY_METRICS_SQL = f"""WITH {RAW_PINGS}
SELECT CAST(ingestion_ts AS DATE) AS ingestion_date, region, count(*) AS n_rows,
       count(*) - count(truck_id) AS n_bad_id, count(*) - count(instant) AS n_bad_time,
       count(*) - count(*) FILTER (abs(latitude) <= 90) AS n_bad_latitude,
       count(*) - count(*) FILTER (abs(longitude) <= 180) AS n_bad_longitude,
       count(*) FILTER (is_valid) AS n_valid,
       n_valid - count(DISTINCT (truck_id, instant)) FILTER (is_valid) AS n_duplicate,
       (n_rows - n_valid) / n_rows AS reject_rate
FROM raw LEFT JOIN truck_details USING (truck_id) GROUP BY 1, 2"""


def data_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures and duplicates in the raw pings by ingestion date and region."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_quality_metrics(dataset.raw, dataset.roster)


CLEANING_BATCHES_SQL = f"""WITH {RAW_PINGS}, {PINGS},
inserted AS (SELECT ingestion_ts, count(*) AS n FROM first_raw ANTI JOIN pings USING (truck_id, event_ts) GROUP BY ALL)
SELECT ingestion_ts, count(*) AS n_raw, count(*) FILTER (is_valid) AS n_valid,
       count(DISTINCT (truck_id, instant)) FILTER (is_valid) AS n_distinct, coalesce(max(n), 0) AS n_inserted
FROM raw LEFT JOIN inserted USING (ingestion_ts) GROUP BY ALL"""


def clean_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, valid, distinct and inserted pings in each cleaning batch."""
    dataset = Dataset(spark, data_dir)
    return quality.summarize_cleaning_batches(dataset.raw, dataset.pings)


FILE_LINEAGE_SQL = f"""WITH {RAW_PINGS}, {PINGS},
fates AS (
    SELECT r.source_file, CASE
        WHEN NOT is_valid THEN 'rejected' WHEN p.truck_id IS NOT NULL THEN 'known'
        WHEN row_number() OVER (PARTITION BY is_valid, r.truck_id, instant ORDER BY r.ingestion_ts, r.source_file) = 1
        THEN 'inserted' ELSE 'duplicate' END AS fate
    FROM raw r LEFT JOIN pings p ON p.truck_id = r.truck_id AND p.event_ts = r.instant)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (fate = 'rejected') AS n_rejected,
       count(*) FILTER (fate = 'known') AS n_known, count(*) FILTER (fate = 'inserted') AS n_inserted,
       count(*) FILTER (fate = 'duplicate') AS n_duplicate
FROM fates GROUP BY ALL"""


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's raw rows by outcome: rejected, already stored, inserted or duplicate."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_file_lineage(dataset.raw, dataset.pings)


CONFLICTS_SQL = f"""WITH {RAW_PINGS}, {PINGS}
SELECT truck_id, event_ts, count(*) AS n_rows, count(DISTINCT (latitude, longitude)) AS n_positions,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, bool_or(is_stored) AS in_history
FROM (SELECT *, true AS is_stored FROM pings UNION ALL SELECT *, false FROM valid_raw)
GROUP BY ALL HAVING n_positions > 1"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (truck_id, event_ts) keys with conflicting coordinates."""
    dataset = Dataset(spark, data_dir)
    return quality.find_key_conflicts(dataset.raw, dataset.pings)


LAYER_STATUS_SQL = f"""WITH {RAW_PINGS}, {NEWEST_PINGS}, {STORED_POSITIONS},
sizes AS (SELECT truck_id, count(*) AS n_history FROM pings GROUP BY ALL),
missing AS (
    SELECT truck_id, count(*) AS n_missing FROM first_raw ANTI JOIN pings USING (truck_id, event_ts) GROUP BY ALL)
SELECT truck_id, coalesce(n_history, 0) AS n_history, coalesce(n_missing, 0) AS n_missing,
       n.event_ts AS history_ts, s.event_ts AS position_ts,
       CASE WHEN position_ts IS NULL THEN 'no_position' WHEN history_ts IS NULL THEN 'no_history'
            WHEN position_ts < history_ts THEN 'behind' WHEN position_ts > history_ts THEN 'ahead'
            WHEN n.latitude <> s.latitude OR n.longitude <> s.longitude THEN 'mismatch' ELSE 'current' END AS status
FROM (SELECT truck_id FROM pings UNION SELECT truck_id FROM stored UNION SELECT truck_id FROM valid_raw)
LEFT JOIN sizes USING (truck_id) LEFT JOIN missing USING (truck_id)
LEFT JOIN newest n USING (truck_id) LEFT JOIN stored s USING (truck_id)"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw, history and positions tables for each truck."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile(dataset.raw, dataset.pings, dataset.positions)


INVARIANTS_SQL = f"""WITH layers AS ({LAYER_STATUS_SQL})
SELECT 'history_rows_are_valid' AS rule, count(*) FILTER (NOT {IS_VALID}) AS n_broken
FROM (SELECT *, event_ts AS instant FROM silver_pings)
UNION ALL SELECT 'history_keys_are_unique', count(*) - count(DISTINCT (truck_id, event_ts)) FROM silver_pings
UNION ALL SELECT 'positions_are_valid', count(*) FILTER (NOT {IS_VALID})
FROM (SELECT *, event_ts AS instant FROM gold_truck_positions)
UNION ALL SELECT 'one_position_per_truck', count(*) - count(DISTINCT [truck_id]) FROM gold_truck_positions
UNION ALL SELECT 'one_roster_row_per_truck', count(*) - count(DISTINCT [truck_id]) FROM truck_details
UNION ALL SELECT 'valid_raw_pings_are_in_history', CAST(coalesce(sum(n_missing), 0) AS BIGINT) FROM layers
UNION ALL SELECT 'trucks_with_history_have_a_position', count(*) FROM layers WHERE n_history > 0 AND position_ts IS NULL
UNION ALL SELECT 'no_position_is_behind_the_history', count(*) FROM layers WHERE position_ts < history_ts"""


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each pipeline invariant in the stored tables."""
    dataset = Dataset(spark, data_dir)
    return quality.check_invariants(
        dataset.raw, dataset.pings, dataset.positions, dataset.roster
    )


POSITION_BATCHES_SQL = f"""WITH {PINGS}, {STORED_POSITIONS},
batches AS (SELECT truck_id, ingestion_ts, count(*) AS n, max(event_ts) AS newest FROM pings GROUP BY ALL),
compared AS (
    SELECT *, greatest(stored.event_ts, max(newest) OVER (
        PARTITION BY truck_id ORDER BY ingestion_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS held
    FROM batches LEFT JOIN stored USING (truck_id))
SELECT ingestion_ts, CAST(sum(n) AS BIGINT) AS n_pings, count(*) AS n_trucks, count(*) - count(held) AS n_inserted,
       count(*) FILTER (newest > held) AS n_updated, count(*) FILTER (newest <= held) AS n_ignored
FROM compared GROUP BY ALL"""


def position_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the truck positions inserted, updated and ignored in each batch."""
    dataset = Dataset(spark, data_dir)
    return arrivals.position_batches(dataset.pings, dataset.positions)


LATE_ARRIVALS_SQL = f"""WITH {PINGS}
SELECT *, (epoch_us(newest_known_ts) - epoch_us(event_ts)) / 1e6 AS behind_seconds
FROM (SELECT truck_id, event_ts, ingestion_ts, max(event_ts) OVER (
          PARTITION BY truck_id ORDER BY epoch_us(ingestion_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
      ) AS newest_known_ts FROM pings)
WHERE event_ts < newest_known_ts"""


def late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order pings that were ingested after a newer ping from the same truck."""
    return arrivals.late_arrivals(Dataset(spark, data_dir).pings)


HOURLY_LAG_SQL = f"""WITH {PINGS},
hours AS (
    SELECT date_trunc('hour', ingestion_ts) AS hour_start, count(*) AS n_pings, count(*) FILTER (lag < 0) AS n_future,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT *, (epoch_us(ingestion_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM pings) GROUP BY ALL)
SELECT hour_start, n_pings, n_future, lags[(len(lags) * 50 + 99) // 100] AS p50_seconds,
       lags[(len(lags) * 95 + 99) // 100] AS p95_seconds, lags[(len(lags) * 99 + 99) // 100] AS p99_seconds,
       lags[-1] AS max_seconds
FROM hours"""


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between event time and ingestion time."""
    return arrivals.hourly_lag(Dataset(spark, data_dir).pings)


def job_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per landing date and report each stage run's duration, throughput, backlog and status."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    for _ in land_by_date(env, dataset.lines):
        run_tracking(env)
    return health.compute_run_health(read_latest_run_records(env))


# Omits rows_per_second because it is measured at runtime.
STAGE_BACKLOGS_SQL = f"""WITH {LANDED_PINGS},
waves AS (
    SELECT wave, CAST(row_number() OVER (ORDER BY wave) AS INTEGER) AS wave_no, wave = max(wave) OVER () AS is_last
    FROM lines GROUP BY wave),
firsts AS (
    SELECT min(wave) AS wave FROM valid_landed JOIN (SELECT DISTINCT source_file, wave FROM lines) USING (source_file)
    GROUP BY truck_id, event_ts),
totals AS (
    SELECT wave_no, is_last, (SELECT count(*) FROM landed l WHERE l.wave <= w.wave) AS n_landed,
           (SELECT count(*) FROM landed l WHERE l.wave <= w.wave - CAST(is_last AS INTEGER)) AS n_cleaned,
           (SELECT count(*) FROM firsts f WHERE f.wave <= w.wave - CAST(is_last AS INTEGER)) AS n_stored
    FROM waves w)
SELECT wave_no, 'ingestion' AS stage, 'running' AS state, n_landed AS rows_read, 0 AS rows_waiting FROM totals
UNION ALL SELECT wave_no, 'cleaning', if(is_last, 'stopped', 'running'), n_cleaned, n_landed - n_cleaned FROM totals
UNION ALL SELECT wave_no, 'positions', 'running', n_stored, 0 FROM totals"""


def monitor_running_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage status after each daily batch, stopping cleaning before the last batch to create a backlog."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    metrics_table = AppendTable(env.base.table("status_readings")).create(
        _METRICS_SCHEMA
    )
    file_dates_df = dataset.lines.groupBy("source_file").agg(
        utc_date(F.min("landed_at")).alias("day")
    )
    n_batches = file_dates_df.select("day").distinct().count()
    batches = land_by_date(env, dataset.lines)
    with ContinuousTracking(env, interval_seconds=0.2) as tracking:
        for batch_no in range(1, n_batches + 1):
            if batch_no == n_batches:
                tracking.stop("cleaning")
            next(batches)
            tracking.catch_up()
            metrics_table.append(
                get_stage_status(env).withColumn("wave_no", lit(batch_no))
            )
    return metrics_table.read()
