"""Common table expressions shared by the reference SQL queries. Timestamps are timezone-naive UTC."""

DETAILS = "make, model, capacity_lbs, home_depot, region, driver"
TEST_TIMESTAMP = "TIMESTAMP '2025-01-01 00:00:00'"


def utc(column: str) -> str:
    """Return SQL that converts a timestamp column to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column}))"


def great_circle(prefix_a: str, prefix_b: str) -> str:
    """Return SQL for the haversine distance in km between two points, given their column prefixes."""
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({prefix_b}latitude - {prefix_a}latitude) / 2), 2)
        + cos(radians({prefix_a}latitude)) * cos(radians({prefix_b}latitude))
        * pow(sin(radians({prefix_b}longitude - {prefix_a}longitude) / 2), 2))))"""


def json_number(field: str) -> str:
    """Return SQL that parses a number or numeric string from a field of the JSON ``record``."""
    return rf"""CASE WHEN regexp_full_match(record ->> '{field}', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(record ->> '{field}' AS DOUBLE) END"""


def consecutive_runs(cte_name: str, condition: str) -> str:
    """Return a CTE that aggregates each maximal run of consecutive ``legs`` satisfying ``condition``."""
    return f"""{cte_name} AS (
    SELECT truck_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) + 1 AS n_pings,
           (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 1e6 AS seconds,
           arg_min(start_latitude, start_ts) AS start_latitude, arg_min(start_longitude, start_ts) AS start_longitude,
           arg_max(end_latitude, end_ts) AS end_latitude, arg_max(end_longitude, end_ts) AS end_longitude,
           sum(end_latitude) AS later_latitudes, sum(end_longitude) AS later_longitudes,
           sum(distance_km) AS distance_km, max(speed_kph) AS max_speed_kph
    FROM (SELECT *, count(*) FILTER (NOT ({condition})) OVER (PARTITION BY truck_id ORDER BY start_ts) AS run FROM legs)
    WHERE {condition} GROUP BY truck_id, run)"""


INSTANT = r"""CASE WHEN regexp_full_match(
        event_ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        AND event_ts NOT LIKE '0000%'
    THEN make_timestamp(epoch_us(TRY_CAST(
        event_ts || CASE WHEN regexp_matches(event_ts, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ))) END"""

IS_VALID = """coalesce(truck_id IS NOT NULL AND instant IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)"""

PINGS = f"""pings AS (
    SELECT * REPLACE ({utc("event_ts")} AS event_ts, {utc("ingestion_ts")} AS ingestion_ts) FROM silver_pings)"""

NEWEST_PINGS = f"""{PINGS},
newest AS (SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY event_ts DESC) = 1)"""

STORED_POSITIONS = f"""stored AS (SELECT * REPLACE ({utc("event_ts")} AS event_ts) FROM gold_truck_positions)"""

RAW_PINGS = f"""raw AS (
    SELECT * REPLACE ({utc("ingestion_ts")} AS ingestion_ts), {IS_VALID} AS is_valid
    FROM (SELECT *, {INSTANT} AS instant FROM bronze_pings)),
valid_raw AS (
    SELECT truck_id, latitude, longitude, instant AS event_ts, ingestion_ts, source_file FROM raw WHERE is_valid),
first_raw AS (
    SELECT * FROM valid_raw QUALIFY row_number() OVER (
        PARTITION BY truck_id, event_ts ORDER BY ingestion_ts, source_file, latitude, longitude) = 1)"""

LANDED_PINGS = rf"""lines AS (
    SELECT * REPLACE ({utc("landed_at")} AS landed_at),
           CAST(min({utc("landed_at")}) OVER (PARTITION BY source_file) AS DATE) AS wave,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{{') THEN raw_line END AS record
    FROM landing_lines),
landed AS (
    SELECT record ->> 'truck_id' AS truck_id, {json_number("latitude")} AS latitude,
           {json_number("longitude")} AS longitude, record ->> 'event_ts' AS event_ts,
           record ->> 'event_id' AS event_id, *
    FROM lines WHERE regexp_matches(raw_line, '[^\s\pZ]')),
valid_landed AS (
    SELECT event_id, truck_id, latitude, longitude, instant AS event_ts, source_file
    FROM (SELECT *, {INSTANT} AS instant FROM landed) WHERE {IS_VALID}),
first_landed AS (
    SELECT * FROM valid_landed
    QUALIFY row_number() OVER (PARTITION BY truck_id, event_ts ORDER BY source_file, latitude, longitude) = 1)"""

ROSTER_STATES = f"""states AS (
    SELECT truck_id, {utc("loaded_at")} AS loaded_at, update_id, {DETAILS} FROM truck_updates WHERE truck_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY truck_id, loaded_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT truck_id, NULL, NULL, {DETAILS} FROM truck_details),
spans AS (
    SELECT *, coalesce(loaded_at, '-infinity') AS since,
           coalesce(lead(loaded_at) OVER (PARTITION BY truck_id ORDER BY loaded_at NULLS FIRST), 'infinity') AS until
    FROM states),
latest_roster AS (SELECT truck_id, {DETAILS} FROM spans WHERE until = 'infinity')"""

LEGS = f"""{PINGS},
steps AS (
    SELECT truck_id, lag(event_ts) OVER track AS start_ts, event_ts AS end_ts,
           lag(latitude) OVER track AS start_latitude, lag(longitude) OVER track AS start_longitude,
           latitude AS end_latitude, longitude AS end_longitude
    FROM pings WINDOW track AS (PARTITION BY truck_id ORDER BY event_ts)),
legs AS (
    SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_seconds,
           {great_circle("start_", "end_")} AS distance_km, distance_km / (duration_seconds / 3600) AS speed_kph,
           duration_seconds <= 900 AND speed_kph BETWEEN 3 AND 200 AS moving
    FROM steps WHERE start_ts IS NOT NULL)"""

TRIPS = f"""{LEGS},
{consecutive_runs("trips", "moving")}"""

STOPS = f"""{LEGS},
{consecutive_runs("standstills", "duration_seconds <= 900 AND speed_kph < 3")},
stops AS (SELECT * FROM standstills WHERE seconds >= 300)"""

SLOT_POSITIONS = """places AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot FROM pings
    QUALIFY row_number() OVER (PARTITION BY truck_id, slot ORDER BY event_ts DESC) = 1)"""

POLYGON_EDGES = """corners AS (
    SELECT fence_id, outline, unnest(generate_series(1, len(outline))) AS i FROM geofences),
edges AS (
    SELECT fence_id, outline[i].latitude AS y1, outline[i].longitude AS x1,
           outline[i % len(outline) + 1].latitude AS y2, outline[i % len(outline) + 1].longitude AS x2
    FROM corners WHERE len(outline) - CAST(outline[1] = outline[-1] AS INTEGER) >= 3
    QUALIFY bool_and(coalesce(isfinite(y1) AND isfinite(x1), false)) OVER (PARTITION BY fence_id))"""

# Aggregates over a point joined to one fence's edges; true if the fence contains the point.
POINT_IN_POLYGON = """(
    count(*) FILTER (
        CASE WHEN (y1 > latitude) <> (y2 > latitude) THEN longitude < x1 + (x2 - x1) * (latitude - y1) / (y2 - y1) END
    ) % 2 = 1
    OR bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
        AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
        AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)))"""

PINGS_IN_FENCES = f"""{POLYGON_EDGES},
inside AS (
    SELECT truck_id, event_ts, fence_id FROM pings JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL HAVING {POINT_IN_POLYGON})"""
