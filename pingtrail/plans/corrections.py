"""Queries that modify stored data: expiring old pings, retracting faulty files and restating reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, when

from pingtrail.functions.instants import DAY, period_index, utc_date
from pingtrail.jobs.retention import expire_history
from pingtrail.jobs.retraction import find_faulty_files, retract_files
from pingtrail.plans.common_sql import PINGS, RAW_PINGS, great_circle
from pingtrail.plans.trial import create_trial_environment
from pingtrail.schemas import PING_KEY
from pingtrail.sources.datasets import Dataset
from pingtrail.streaming.daily_mileage import (
    get_mileage_report_table,
    mileage_stage,
    explode_affected_timestamps,
)
from pingtrail.streaming.tracking import run_tracking

RETENTION_DAYS = 7

RETAINED_HISTORY_SQL = f"""WITH {PINGS}, {RAW_PINGS},
cutoff AS (
    SELECT coalesce(date_trunc('day', max(ingestion_ts)) - INTERVAL {RETENTION_DAYS} DAY, '-infinity') FROM pings),
known AS (
    SELECT truck_id, event_ts FROM pings UNION SELECT truck_id, event_ts FROM valid_raw WHERE event_ts >= (FROM cutoff))
SELECT truck_id, max(event_ts) AS position_ts, count(*) FILTER (expired) AS n_expired,
       count(*) FILTER (NOT expired) AS n_history, min(event_ts) FILTER (NOT expired) AS oldest_ts
FROM (SELECT *, event_ts < (FROM cutoff) AS expired FROM known) GROUP BY truck_id"""


def expire_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 7-day retention, clean the raw table, and return each position with its expired and retained ping counts."""
    dataset = Dataset(spark, data_dir)
    env = create_trial_environment(spark, dataset.roster)
    env.history.append(dataset.pings)
    env.raw.append(dataset.raw)
    expired_counts = (
        expire_history(env, RETENTION_DAYS)
        .groupBy("truck_id")
        .agg(count("*").alias("n_expired"))
    )
    run_tracking(env)
    n_history = count("*").alias("n_history")
    oldest_ts = F.min("event_ts").alias("oldest_ts")
    return (
        env.positions.read()
        .select("truck_id", col("event_ts").alias("position_ts"))
        .join(expired_counts, "truck_id", "left")
        .join(
            env.history.read().groupBy("truck_id").agg(n_history, oldest_ts),
            "truck_id",
            "left",
        )
        .fillna(0, ["n_expired", "n_history"])
    )


RETRACTION_OUTCOMES_SQL = f"""WITH {RAW_PINGS},
faulty AS (SELECT source_file FROM raw GROUP BY source_file HAVING 10 * count(*) FILTER (NOT is_valid) >= count(*)),
remaining AS (
    SELECT *, event_ts = max(event_ts) OVER (PARTITION BY truck_id) AS is_newest
    FROM valid_raw ANTI JOIN faulty USING (source_file)
    QUALIFY row_number() OVER (
        PARTITION BY truck_id, event_ts ORDER BY ingestion_ts, source_file, latitude, longitude) = 1)
SELECT truck_id, event_ts,
       CASE WHEN f.source_file NOT IN (FROM faulty) THEN 'kept' WHEN r.source_file IS NULL THEN 'removed'
            ELSE 'replaced' END AS outcome,
       r.latitude, r.longitude, r.source_file, coalesce(is_newest, false) AS is_current
FROM first_raw f LEFT JOIN remaining r USING (truck_id, event_ts)"""


def retract_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract files with at least 10% invalid rows and report whether each stored ping was kept, removed or replaced."""
    dataset = Dataset(spark, data_dir)
    key_cols = list(PING_KEY)
    env = create_trial_environment(spark, dataset.roster)
    env.raw.append(dataset.raw)
    run_tracking(env)
    original_history = env.history.read().select(
        *key_cols, col("source_file").alias("first_file")
    )
    retract_files(env, find_faulty_files(env.raw.read()))
    source_file = col("source_file")
    outcome = (
        when(source_file == col("first_file"), "kept")
        .when(source_file.isNull(), "removed")
        .otherwise("replaced")
    )
    return (
        original_history.join(env.history.read(), key_cols, "left")
        .join(
            env.positions.read().select(*key_cols, lit(True).alias("is_current")),
            key_cols,
            "left",
        )
        .select(
            *key_cols,
            outcome.alias("outcome"),
            "latitude",
            "longitude",
            source_file,
            "is_current",
        )
        .fillna(False, ["is_current"])
    )


RESTATED_DATES_SQL = f"""WITH {PINGS},
touched AS (
    SELECT DISTINCT CAST(ingestion_ts AS DATE) AS run_date,
           CAST(unnest([event_ts, event_ts - INTERVAL 900 SECOND]) AS DATE) AS event_date
    FROM pings),
seen AS (
    SELECT run_date, truck_id, CAST(event_ts AS DATE) AS event_date, latitude, longitude,
           lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude,
           (epoch_us(lead(event_ts) OVER track) - epoch_us(event_ts)) / 1e6 AS seconds
    FROM pings JOIN (SELECT DISTINCT run_date FROM touched) ON CAST(ingestion_ts AS DATE) <= run_date
    WINDOW track AS (PARTITION BY run_date, truck_id ORDER BY event_ts))
SELECT run_date, event_date, count(*) AS n_pings, count(DISTINCT truck_id) AS n_trucks,
       coalesce(sum(km) FILTER (seconds <= 900 AND km / (seconds / 3600) BETWEEN 3 AND 200), 0) AS distance_km
FROM (SELECT *, {great_circle("", "next_")} AS km FROM seen) JOIN touched USING (run_date, event_date) GROUP BY ALL"""


def restate_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mileage report's totals for the dates that each daily run recomputed, as of that run."""
    pings = Dataset(spark, data_dir).pings
    env = create_trial_environment(spark)
    report = get_mileage_report_table(env)
    key_cols = ["run_date", "event_date"]
    run_outputs = [report.read().withColumn("run_date", lit(None).cast("date"))]
    for day in env.history.append_waves(pings, period_index("ingestion_ts", DAY)):
        mileage_stage(env).run()
        run_outputs.append(
            report.read_last_write().withColumn(
                "run_date", date_from_unix_date(lit(day))
            )
        )
    # Outlier dates share a partition and are rewritten together, so keep only the dates affected by each run's pings.
    affected_dates = pings.select("ingestion_ts", explode_affected_timestamps()).select(
        *map(utc_date, ("ingestion_ts", "touched_ts"))
    )
    return (
        reduce(DataFrame.union, run_outputs)
        .groupBy(*key_cols)
        .agg(F.sum("n_pings"), count("*"), F.sum("distance_km"))
        .toDF(*key_cols, "n_pings", "n_trucks", "distance_km")
        .join(affected_dates.toDF(*key_cols).distinct(), key_cols, "left_semi")
    )
