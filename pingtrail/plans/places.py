"""Geospatial analytics: heat maps, dead zones, proximity, hotspots, service areas and drive times."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.analytics import places
from pingtrail.plans.common_sql import (
    LEGS,
    NEWEST_PINGS,
    PINGS,
    SLOT_POSITIONS,
    great_circle,
)
from pingtrail.sources.datasets import Dataset

COVERAGE_SQL = f"""WITH {PINGS}
SELECT k AS cells_per_degree, CAST(floor(latitude * k) AS INTEGER) AS cell_row,
       CAST(floor(longitude * k) AS INTEGER) AS cell_col,
       count(*) AS n_pings, count(DISTINCT truck_id) AS n_trucks, max(event_ts) AS last_ts
FROM (SELECT *, unnest([1, 10, 100]) AS k FROM pings) GROUP BY ALL"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and distinct trucks per grid cell at three resolutions."""
    return places.compute_coverage(Dataset(spark, data_dir).pings)


DEAD_ZONES_SQL = f"""WITH {LEGS}
SELECT CAST(floor(start_latitude * 10) AS INTEGER) AS cell_row,
       CAST(floor(start_longitude * 10) AS INTEGER) AS cell_col,
       count(*) AS n_dropouts, count(DISTINCT truck_id) AS n_trucks,
       sum(duration_seconds) AS unseen_seconds, coalesce(sum(distance_km) FILTER (distance_km <= 1000), 0) AS unseen_km,
       count(*) FILTER (distance_km > 1000) AS n_jumps,
       coalesce(sum(distance_km) FILTER (distance_km > 1000), 0) AS jump_km
FROM legs WHERE duration_seconds > 900 AND speed_kph BETWEEN 3 AND 200 GROUP BY ALL"""


def signal_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where trackers stop reporting while their trucks are moving."""
    return places.find_dead_zones(Dataset(spark, data_dir).pings)


DISPATCH_CANDIDATES_SQL = f"""WITH {NEWEST_PINGS}
SELECT fence_id, CAST(row_number() OVER (PARTITION BY fence_id ORDER BY distance_km, truck_id) AS INTEGER) AS rank_no,
       truck_id, distance_km, driver
FROM geofences g
JOIN LATERAL (
    SELECT truck_id, {great_circle("g.", "n.")} AS distance_km FROM newest n
    ORDER BY distance_km, truck_id LIMIT 3) ON true
LEFT JOIN truck_details USING (truck_id)
WHERE kind = 'customer' AND abs(g.latitude) <= 90 AND abs(g.longitude) <= 180"""


def nearest_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest trucks for each customer site."""
    dataset = Dataset(spark, data_dir)
    return places.find_dispatch_candidates(
        dataset.pings, dataset.fences, dataset.roster
    )


ENCOUNTERS_SQL = f"""WITH {PINGS}, {SLOT_POSITIONS}
SELECT a.truck_id AS truck_a, b.truck_id AS truck_b, count(*) AS n_slots,
       min(slot) AS first_slot, max(slot) AS last_slot
FROM places a JOIN places b USING (slot)
WHERE a.truck_id < b.truck_id AND {great_circle("a.", "b.")} <= 0.1 GROUP BY ALL"""


def truck_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trucks that were within 100 m of each other in the same time slot."""
    return places.find_encounters(Dataset(spark, data_dir).pings)


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop with its hotspot (a frequent stop location), if any."""
    return places.find_hotspots(Dataset(spark, data_dir).pings)


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of grid cells visited by multiple trucks."""
    return places.find_connected_areas(Dataset(spark, data_dir).pings)


def depot_drive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot with the shortest drive time to each grid cell, using routes the fleet has driven."""
    dataset = Dataset(spark, data_dir)
    return places.compute_drive_times(dataset.pings, dataset.fences)
