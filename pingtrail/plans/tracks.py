"""Truck track queries: legs, mileage, stops, trips, GPS anomalies and route geometry."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.analytics import routes, tracks
from pingtrail.plans.common_sql import (
    LEGS,
    PINGS,
    STOPS,
    TRIPS,
    great_circle,
    consecutive_runs,
)
from pingtrail.sources.datasets import Dataset

RECENT_PINGS_SQL = f"""WITH {PINGS}
SELECT truck_id, latitude, longitude, event_ts,
       CAST(row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) AS INTEGER) AS recency
FROM pings QUALIFY recency <= 10"""


def recent_pings_per_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest pings for each truck."""
    return tracks.get_recent_pings(Dataset(spark, data_dir).pings)


ALL_LEGS_SQL = f"""WITH {LEGS}
SELECT truck_id, start_ts, end_ts, duration_seconds, distance_km, speed_kph FROM legs"""


def ping_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, distance and speed between each truck's consecutive pings."""
    return tracks.get_all_legs(Dataset(spark, data_dir).pings)


MILEAGE_SQL = f"""WITH {LEGS}
SELECT p.truck_id, CAST(event_ts AS DATE) AS event_date, count(*) AS n_pings,
       coalesce(sum(distance_km), 0) AS distance_km, coalesce(sum(duration_seconds), 0) AS moving_seconds,
       max(speed_kph) AS max_speed_kph
FROM pings p LEFT JOIN (FROM legs WHERE moving) l ON l.truck_id = p.truck_id AND start_ts = event_ts GROUP BY ALL"""


def daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, driving time and maximum speed by truck and day."""
    return tracks.compute_daily_mileage(Dataset(spark, data_dir).pings)


SPIKES_SQL = f"""WITH {LEGS}
SELECT a.truck_id, a.end_latitude AS latitude, a.end_longitude AS longitude, a.end_ts AS event_ts,
       a.speed_kph AS speed_in_kph, b.speed_kph AS speed_out_kph
FROM legs a JOIN legs b ON a.truck_id = b.truck_id AND a.end_ts = b.start_ts
WHERE a.speed_kph > 200 AND b.speed_kph > 200
  AND {great_circle("a.start_", "b.end_")} / ((a.duration_seconds + b.duration_seconds) / 3600) <= 200"""


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-ping outliers that lie implausibly far from the truck's track."""
    return tracks.detect_position_spikes(Dataset(spark, data_dir).pings)


FROZEN_FIXES_SQL = f"""WITH {LEGS},
{consecutive_runs("frozen", "start_latitude = end_latitude AND start_longitude = end_longitude")}
SELECT truck_id, start_ts, end_ts, n_pings, start_latitude AS latitude, start_longitude AS longitude
FROM frozen WHERE n_pings >= 5 AND seconds >= 600"""


def frozen_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a tracker repeated a stale GPS fix with new timestamps."""
    return tracks.detect_frozen_positions(Dataset(spark, data_dir).pings)


STOPS_SQL = f"""WITH {STOPS}
SELECT truck_id, start_ts, end_ts, n_pings, (start_latitude + later_latitudes) / n_pings AS latitude,
       (start_longitude + later_longitudes) / n_pings AS longitude
FROM stops"""


def truck_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time range of each truck's stops."""
    return tracks.detect_stops(Dataset(spark, data_dir).pings).drop(
        "start_latitude", "start_longitude"
    )


TRIPS_SQL = f"""WITH {TRIPS}
SELECT truck_id, start_ts, end_ts, start_latitude, start_longitude, end_latitude, end_longitude, n_pings, distance_km
FROM trips"""


def truck_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's trips with their start, end and distance."""
    return tracks.detect_trips(Dataset(spark, data_dir).pings)


FLOWS_SQL = f"""WITH {TRIPS}
SELECT CAST(floor(start_latitude * 100) AS INTEGER) AS from_row,
       CAST(floor(start_longitude * 100) AS INTEGER) AS from_col,
       CAST(floor(end_latitude * 100) AS INTEGER) AS to_row, CAST(floor(end_longitude * 100) AS INTEGER) AS to_col,
       count(*) AS n_trips, count(DISTINCT truck_id) AS n_trucks, median(seconds) AS median_seconds,
       avg(distance_km) AS mean_km
FROM trips GROUP BY ALL"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination grid cell, with median duration and mean distance."""
    return tracks.compute_trip_flows(Dataset(spark, data_dir).pings)


SPEEDING_SQL = f"""WITH {LEGS},
{consecutive_runs("episodes", "moving AND speed_kph > 110")}
SELECT truck_id, start_ts, end_ts, distance_km, max_speed_kph FROM episodes WHERE seconds >= 120"""


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of sustained driving above 110 km/h."""
    return tracks.detect_speeding(Dataset(spark, data_dir).pings)


LONG_SPELLS_SQL = f"""WITH {LEGS},
driving AS (
    SELECT *, start_ts > lag(end_ts) OVER (PARTITION BY truck_id ORDER BY start_ts) + INTERVAL 30 MINUTE AS rested
    FROM legs WHERE moving OR speed_kph BETWEEN 20 AND 200 AND distance_km <= 1000)
SELECT truck_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       sum(epoch_us(end_ts) - epoch_us(start_ts)) / 3.6e9 AS moving_hours, sum(distance_km) AS distance_km
FROM (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY truck_id ORDER BY start_ts) AS spell FROM driving)
GROUP BY truck_id, spell HAVING moving_hours > 4"""


def driving_without_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a truck drove for over four hours without a 30-minute break."""
    return tracks.detect_break_violations(Dataset(spark, data_dir).pings)


RESAMPLED_TRACKS_SQL = f"""WITH {LEGS},
ticks AS (
    SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, start_ts), end_ts, INTERVAL 5 MINUTE)) AS tick_ts
    FROM legs WHERE duration_seconds <= 900)
SELECT truck_id, tick_ts, start_latitude + (end_latitude - start_latitude) * progress AS latitude,
       start_longitude + (end_longitude - start_longitude) * progress AS longitude
FROM (SELECT *, (epoch_us(tick_ts) - epoch_us(start_ts)) / 1e6 / duration_seconds AS progress FROM ticks)
WHERE start_ts < tick_ts AND tick_ts < end_ts
UNION ALL SELECT truck_id, event_ts, latitude, longitude FROM pings WHERE epoch_us(event_ts) % 300000000 = 0"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned five-minute intervals."""
    return tracks.resample(Dataset(spark, data_dir).pings)


MATCHING_ROUTES_SQL = f"""WITH {PINGS},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY truck_id, day) AS size
    FROM (SELECT DISTINCT truck_id, CAST(event_ts AS DATE) AS day, floor(latitude * 20) AS y, floor(longitude * 20) AS x
          FROM pings)
    QUALIFY size >= 10)
SELECT a.truck_id AS truck_a, a.day AS date_a, b.truck_id AS truck_b, b.day AS date_b,
       count(*) AS n_shared, max(a.size + b.size) - count(*) AS n_union
FROM cells a JOIN cells b USING (y, x) WHERE a.truck_id < b.truck_id
GROUP BY 1, 2, 3, 4 HAVING 5 * n_shared >= 4 * n_union"""


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of daily routes from different trucks that cover nearly the same grid cells."""
    return routes.find_similar_routes(Dataset(spark, data_dir).pings)


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each daily track to the pings needed to preserve its shape."""
    return routes.simplified(Dataset(spark, data_dir).pings)
