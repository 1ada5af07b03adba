"""Fleet reports over time, by truck, depot, region and driver."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.analytics import arrivals, fleet, roster
from pingtrail.jobs.active_trucks import estimate_active_trucks, write_daily_sketches
from pingtrail.plans.common_sql import DETAILS, LEGS, NEWEST_PINGS, PINGS, ROSTER_STATES
from pingtrail.plans.trial import create_trial_environment
from pingtrail.sources.datasets import Dataset

REPORTING_STATUS_SQL = f"""WITH {PINGS},
timed AS (SELECT *, max(ingestion_ts) OVER () AS clock FROM pings)
SELECT truck_id, count(d.truck_id) > 0 AS listed, count(event_ts) AS n_pings,
       count(*) FILTER (event_ts > clock) AS n_future, max(event_ts) FILTER (event_ts <= clock) AS last_ts,
       CASE WHEN last_ts IS NULL THEN 'never' WHEN last_ts < max(clock) - INTERVAL 24 HOUR THEN 'stale'
            ELSE 'active' END AS status
FROM timed FULL JOIN truck_details d USING (truck_id) GROUP BY 1"""


def truck_reporting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's reporting status (active, stale or never) and whether it is on the roster."""
    dataset = Dataset(spark, data_dir)
    return fleet.get_reporting_status(dataset.pings, dataset.roster)


DETAIL_VERSIONS_SQL = f"""WITH {ROSTER_STATES},
changes AS (
    SELECT * FROM states
    QUALIFY ({DETAILS}) IS DISTINCT FROM lag(({DETAILS})) OVER (PARTITION BY truck_id ORDER BY loaded_at NULLS FIRST))
SELECT truck_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, loaded_at AS valid_from,
       lead(loaded_at) OVER versions AS valid_to, {DETAILS}
FROM changes WINDOW versions AS (PARTITION BY truck_id ORDER BY loaded_at NULLS FIRST)"""


def truck_details_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each truck's details."""
    dataset = Dataset(spark, data_dir)
    return roster.build_detail_versions(dataset.roster, dataset.updates)


DETAILS_AS_OF_SQL = f"""WITH {PINGS}, {ROSTER_STATES}
SELECT p.truck_id, latitude, longitude, event_ts, update_id, driver, home_depot, region
FROM pings p LEFT JOIN spans s ON s.truck_id = p.truck_id AND since <= event_ts AND event_ts < until"""


def pings_with_details_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ping to its truck's driver, depot and region as of the event time."""
    dataset = Dataset(spark, data_dir)
    return roster.get_details_as_of(dataset.pings, dataset.roster, dataset.updates)


DAILY_SNAPSHOTS_SQL = f"""WITH {PINGS},
known AS (
    SELECT *, unnest(generate_series(
        CAST(ingestion_ts AS DATE), (SELECT CAST(max(ingestion_ts) AS DATE) FROM pings), INTERVAL 1 DAY)) AS known_on
    FROM pings)
SELECT CAST(known_on AS DATE) AS snapshot_date, truck_id, arg_max(latitude, event_ts) AS latitude,
       arg_max(longitude, event_ts) AS longitude, max(event_ts) AS event_ts
FROM known GROUP BY ALL"""


def daily_position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's last known position at the end of each day."""
    return arrivals.daily_snapshots(Dataset(spark, data_dir).pings)


FLEET_TOTALS_SQL = f"""WITH {NEWEST_PINGS}
SELECT ['depot', 'region', NULL, 'fleet'][grouping(region, home_depot) + 1] AS rollup_level, region, home_depot,
       count(*) AS n_trucks, CAST(coalesce(sum(capacity_lbs), 0) AS BIGINT) AS total_capacity_lbs,
       count(*) FILTER (event_ts BETWEEN clock - INTERVAL 24 HOUR AND clock) AS n_recent
FROM (SELECT *, (SELECT max(ingestion_ts) FROM pings) AS clock FROM newest) LEFT JOIN truck_details USING (truck_id)
GROUP BY ROLLUP (region, home_depot)"""


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up truck count, capacity and recently reporting trucks by depot, region and whole fleet."""
    dataset = Dataset(spark, data_dir)
    return fleet.build_fleet_rollup(dataset.pings, dataset.roster)


DEPOT_UTILIZATION_SQL = f"""WITH {LEGS},
truck_days AS (
    SELECT truck_id, home_depot, CAST(unnest((
        SELECT generate_series(CAST(min(ingestion_ts) AS DATE), CAST(max(ingestion_ts) AS DATE), INTERVAL 1 DAY)
        FROM pings)) AS DATE) AS event_date
    FROM truck_details),
driven AS (
    SELECT truck_id, CAST(start_ts AS DATE) AS event_date, sum(duration_seconds) / 3600 AS hours
    FROM legs WHERE moving GROUP BY ALL)
SELECT home_depot, event_date, count(*) AS n_trucks, count(hours) AS n_driving, coalesce(sum(hours), 0) AS moving_hours,
       n_driving / n_trucks AS utilization
FROM truck_days LEFT JOIN driven USING (truck_id, event_date) GROUP BY 1, 2"""


def depot_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of trucks that drove and their total driving hours, per depot and day."""
    dataset = Dataset(spark, data_dir)
    return fleet.compute_utilization(dataset.pings, dataset.roster)


DRIVING_HOURS_SQL = f"""WITH {LEGS}, {ROSTER_STATES},
days AS (
    SELECT driver, CAST(start_ts AS DATE) AS event_date, count(DISTINCT l.truck_id) AS n_trucks,
           sum(duration_seconds) / 3600 AS hours
    FROM legs l JOIN spans s ON s.truck_id = l.truck_id AND since <= start_ts AND start_ts < until
    WHERE moving AND driver IS NOT NULL GROUP BY ALL)
SELECT *, sum(hours) OVER (PARTITION BY driver ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING) AS hours_7d
FROM days"""


def driver_rolling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's daily and rolling 7-day driving hours."""
    dataset = Dataset(spark, data_dir)
    return fleet.compute_driving_hours(dataset.pings, dataset.roster, dataset.updates)


def approx_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trucks per grid cell for each day and trailing week, from stored daily sketches."""
    return estimate_active_trucks(
        write_daily_sketches(
            create_trial_environment(spark), Dataset(spark, data_dir).pings
        ).read()
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driving speed percentiles per region and hour of day."""
    dataset = Dataset(spark, data_dir)
    return fleet.estimate_speed_percentiles(dataset.pings, dataset.roster)


def approx_chatty_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: trackers that send at least 1% of a day's raw rows."""
    return fleet.find_heavy_hitter_trucks(Dataset(spark, data_dir).raw)
