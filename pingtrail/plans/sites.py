"""Depot, customer site and zone analytics: visits, tours, dwell times, occupancy, and missing or invalid geofences."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.analytics import sites
from pingtrail.plans.common_sql import (
    LEGS,
    PINGS,
    PINGS_IN_FENCES,
    POLYGON_EDGES,
    POINT_IN_POLYGON,
)
from pingtrail.sources.datasets import Dataset

VISITS_SQL = f"""WITH {PINGS}, {PINGS_IN_FENCES},
gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts) + INTERVAL 900 SECOND AS after_gap
    FROM pings),
numbered AS (
    SELECT *, count(*) OVER track + count(*) FILTER (after_gap) OVER track AS step
    FROM gaps WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts))
SELECT truck_id, fence_id, min(event_ts) AS enter_ts, max(event_ts) AS exit_ts, count(*) AS n_pings
FROM (SELECT *, step - row_number() OVER (PARTITION BY truck_id, fence_id ORDER BY event_ts) AS visit
      FROM numbered JOIN inside USING (truck_id, event_ts))
GROUP BY truck_id, fence_id, visit"""


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per truck visit to a depot, site or zone."""
    dataset = Dataset(spark, data_dir)
    return sites.detect_visits(dataset.pings, dataset.fences)


DWELL_TIMES_SQL = f"""WITH stays AS (SELECT *, epoch(exit_ts - enter_ts) AS seconds FROM ({VISITS_SQL}))
SELECT fence_id, fence_name, kind, count(*) AS n_visits, count(DISTINCT truck_id) AS n_trucks,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM stays JOIN geofences USING (fence_id) GROUP BY ALL"""


def site_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit counts and dwell time statistics for each geofence."""
    dataset = Dataset(spark, data_dir)
    return sites.compute_dwell_times(dataset.pings, dataset.fences)


TOURS_SQL = f"""WITH {LEGS}, {PINGS_IN_FENCES},
at_depot AS (
    SELECT truck_id, event_ts, min(fence_id) AS depot FROM inside JOIN geofences USING (fence_id)
    WHERE kind = 'depot' GROUP BY ALL),
away AS (
    SELECT truck_id, event_ts AS departure_ts, depot AS from_fence_id,
           lead(event_ts) OVER calls AS arrival_ts, lead(depot) OVER calls AS to_fence_id
    FROM at_depot WINDOW calls AS (PARTITION BY truck_id ORDER BY event_ts))
SELECT a.truck_id, departure_ts, from_fence_id, sum(distance_km) AS distance_km,
       sum(duration_seconds) AS moving_seconds, arrival_ts, to_fence_id
FROM legs l ASOF JOIN away a ON a.truck_id = l.truck_id AND start_ts >= departure_ts
WHERE moving AND arrival_ts IS NOT NULL GROUP BY ALL HAVING sum(distance_km) >= 1"""


def depot_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot-to-depot tour with its distance and driving time."""
    dataset = Dataset(spark, data_dir)
    return sites.detect_tours(dataset.pings, dataset.fences)


PEAK_OCCUPANCY_SQL = f"""WITH stays AS ({VISITS_SQL}),
moments AS (
    SELECT DISTINCT fence_id,
           greatest(enter_ts, unnest(generate_series(date_trunc('day', enter_ts), exit_ts, INTERVAL 1 DAY))) AS peak_ts
    FROM stays)
SELECT fence_id, CAST(peak_ts AS DATE) AS event_date, count(*) AS peak_trucks, peak_ts
FROM moments JOIN stays USING (fence_id) WHERE peak_ts BETWEEN enter_ts AND exit_ts GROUP BY fence_id, peak_ts
QUALIFY row_number() OVER (PARTITION BY fence_id, event_date ORDER BY peak_trucks DESC, peak_ts) = 1"""


def site_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent trucks in each geofence."""
    dataset = Dataset(spark, data_dir)
    return sites.compute_peak_occupancy(dataset.pings, dataset.fences)


ZONE_DISTANCES_SQL = f"""WITH {LEGS}, {POLYGON_EDGES},
zones AS (
    SELECT fence_id, min(y1) AS south, max(y1) AS north, min(x1) AS west, max(x1) AS east
    FROM edges JOIN geofences USING (fence_id) WHERE kind = 'zone' GROUP BY fence_id),
near AS (
    SELECT truck_id, start_ts, fence_id, distance_km, duration_seconds, start_latitude AS y, start_longitude AS x,
           end_latitude - y AS dy, end_longitude - x AS dx
    FROM legs JOIN zones
      ON least(start_latitude, end_latitude) <= north AND greatest(start_latitude, end_latitude) >= south
     AND least(start_longitude, end_longitude) <= east AND greatest(start_longitude, end_longitude) >= west
    WHERE moving),
cuts AS (
    SELECT near.*, ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / nullif(dx * (y2 - y1) - dy * (x2 - x1), 0) AS t
    FROM near JOIN edges USING (fence_id) WHERE t > 0 AND t < 1
    UNION SELECT *, unnest([0, 1]) FROM near),
pieces AS (
    SELECT *, y + dy * (t + part / 2) AS latitude, x + dx * (t + part / 2) AS longitude
    FROM (SELECT *, lead(t) OVER (PARTITION BY truck_id, start_ts, fence_id ORDER BY t) - t AS part FROM cuts)),
inside AS (
    SELECT truck_id, start_ts, fence_id, t, distance_km * part AS km, duration_seconds * part AS seconds
    FROM pieces JOIN edges USING (fence_id) WHERE latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL HAVING {POINT_IN_POLYGON})
SELECT truck_id, fence_id, CAST(start_ts AS DATE) AS event_date, sum(km) AS distance_km, sum(seconds) AS moving_seconds
FROM inside GROUP BY ALL HAVING sum(km) >= 0.001"""


def zone_toll_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and driving time per truck, zone and day, clipping legs at zone boundaries."""
    dataset = Dataset(spark, data_dir)
    return sites.compute_zone_distances(dataset.pings, dataset.fences)


def unfenced_stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop hotspots that are not covered by a site geofence."""
    dataset = Dataset(spark, data_dir)
    return sites.find_unfenced_hotspots(dataset.pings, dataset.fences)


GEOFENCE_AUDIT_SQL = f"""WITH {POLYGON_EDGES},
tested AS (
    SELECT fence_id, {POINT_IN_POLYGON} AS holds_point FROM edges JOIN geofences USING (fence_id) GROUP BY fence_id),
bad AS (SELECT DISTINCT fence_id FROM corners
        WHERE NOT coalesce(isfinite(outline[i].latitude) AND isfinite(outline[i].longitude), false))
SELECT fence_id, fence_name, kind,
       CASE WHEN outline IS NULL THEN 'no_outline' WHEN bad.fence_id IS NOT NULL THEN 'bad_corner'
            WHEN tested.fence_id IS NULL THEN 'too_few_corners' END AS outline_problem,
       CASE WHEN NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) THEN 'no_point'
            WHEN NOT holds_point THEN 'outside' END AS point_problem
FROM geofences LEFT JOIN tested USING (fence_id) LEFT JOIN bad USING (fence_id)
WHERE outline_problem IS NOT NULL OR point_problem IS NOT NULL"""


def geofence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geofences whose polygon or reference point is missing or invalid."""
    return sites.find_invalid_fences(Dataset(spark, data_dir).fences)
