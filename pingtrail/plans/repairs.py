"""Detection of tracker faults and truck ID errors, with suggested corrections."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.analytics import repairs
from pingtrail.plans.common_sql import PINGS, RAW_PINGS, great_circle
from pingtrail.sources.datasets import Dataset

ROLLOVER_REPAIRS_SQL = f"""WITH {PINGS},
repairs AS (
    SELECT truck_id, event_ts, ingestion_ts, n_rollovers, event_ts + to_days(7168 * n_rollovers) AS corrected_ts
    FROM (SELECT *, CAST(round(epoch(ingestion_ts - event_ts) / 86400 / 7168) AS INTEGER) AS n_rollovers FROM pings)
    WHERE n_rollovers <> 0 AND ingestion_ts BETWEEN corrected_ts - INTERVAL 1 DAY AND corrected_ts + INTERVAL 30 DAY)
SELECT r.*, p.truck_id IS NOT NULL AS already_stored
FROM repairs r LEFT JOIN pings p ON p.truck_id = r.truck_id AND p.event_ts = corrected_ts"""


def repair_clock_rollovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings offset by GPS week rollovers (multiples of 1,024 weeks), with corrected timestamps."""
    return repairs.find_rollover_repairs(Dataset(spark, data_dir).pings)


FUTURE_DATED_POSITIONS_SQL = f"""WITH {PINGS},
sides AS (
    SELECT *, min(ingestion_ts) OVER side AS first_arrival
    FROM (SELECT *, event_ts > max(ingestion_ts) OVER () AS is_future FROM pings)
    WINDOW side AS (PARTITION BY truck_id, is_future) QUALIFY event_ts = max(event_ts) OVER side)
SELECT truck_id, f.first_arrival AS pinned_since, f.event_ts AS pinned_event_ts, p.latitude, p.longitude, p.event_ts,
       CASE WHEN p.event_ts IS NOT NULL THEN {great_circle("f.", "p.")} END AS error_km
FROM (FROM sides WHERE is_future) f LEFT JOIN (FROM sides WHERE NOT is_future) p USING (truck_id)"""


def pinned_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trucks whose position updates are blocked by a future-dated ping, with their last actual position."""
    return repairs.find_future_dated_positions(Dataset(spark, data_dir).pings)


ID_VARIANTS_SQL = f"""WITH spellings AS (
    SELECT truck_id, count(d.truck_id) > 0 AS listed, count(event_ts) AS n_pings
    FROM silver_pings FULL JOIN truck_details d USING (truck_id) GROUP BY 1)
SELECT *, first_value(truck_id) OVER (
    PARTITION BY translate(regexp_replace(trim(truck_id, ' '), '[{repairs.DASHES}]', '-', 'g'),
                           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ORDER BY listed DESC, n_pings DESC, truck_id DESC) AS main_id
FROM spellings QUALIFY main_id <> truck_id"""


def truck_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled truck IDs to their canonical IDs."""
    dataset = Dataset(spark, data_dir)
    return repairs.find_id_variants(dataset.pings, dataset.roster)


SWAPPED_PINGS_SQL = f"""WITH {RAW_PINGS},
swapped AS (
    SELECT truck_id, longitude AS latitude, latitude AS longitude, instant AS event_ts, ingestion_ts, source_file
    FROM raw
    WHERE NOT is_valid AND abs(raw.longitude) <= 90 AND abs(raw.latitude) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY truck_id, instant ORDER BY ingestion_ts, source_file, raw.longitude, raw.latitude) = 1)
SELECT s.*, {great_circle("v.", "s.")} / (epoch(s.event_ts - v.event_ts) / 3600) AS speed_kph
FROM swapped s ASOF JOIN first_raw v ON v.truck_id = s.truck_id AND s.event_ts >= v.event_ts
WHERE s.event_ts > v.event_ts AND epoch(s.event_ts - v.event_ts) <= 900 AND speed_kph <= 200"""


def recover_swapped_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected raw pings that fit their truck's trajectory once latitude and longitude are swapped."""
    return repairs.find_swapped_coordinates(Dataset(spark, data_dir).raw)
