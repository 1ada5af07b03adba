"""Schemas and keys for the fleet tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


POINT = columns(latitude=DOUBLE, longitude=DOUBLE)
GPS_FIX = columns(
    truck_id=STRING, latitude=DOUBLE, longitude=DOUBLE, event_ts=TIMESTAMP
)
PAYLOAD = columns(truck_id=STRING, latitude=DOUBLE, longitude=DOUBLE, event_ts=STRING)
LINEAGE = columns(ingestion_ts=TIMESTAMP, source_file=STRING)
TRUCK_DETAILS = columns(
    make=STRING,
    model=STRING,
    capacity_lbs=INT,
    home_depot=STRING,
    region=STRING,
    driver=STRING,
)

LANDED_LINES = columns(
    source_file=STRING, line_no=LONG, landed_at=TIMESTAMP, raw_line=STRING
)
RAW = columns(PAYLOAD, LINEAGE)
HISTORY = columns(GPS_FIX, LINEAGE)
POSITIONS = columns(GPS_FIX, TRUCK_DETAILS)
ROSTER = columns(columns(truck_id=STRING), TRUCK_DETAILS)
ROSTER_UPDATES = columns(columns(update_id=LONG, loaded_at=TIMESTAMP), ROSTER)
GEOFENCES = columns(
    columns(fence_id=LONG, fence_name=STRING, kind=STRING),
    POINT,
    outline=ArrayType(POINT),
)

# Unique key: a truck has at most one ping per timestamp.
PING_KEY = ("truck_id", "event_ts")
# Deduplication keeps the first ping per key, sorted ascending by these columns.
PING_DEDUP_ORDER = ("ingestion_ts", "source_file", "latitude", "longitude")
# Sort order for deduplicating by event ID, where duplicates may also differ in truck and timestamp.
EVENT_DEDUP_ORDER = ("source_file", "event_ts", "truck_id", "latitude", "longitude")
# A truck's current roster update is the last one when sorted ascending by these columns.
UPDATE_ORDER = ("loaded_at", "update_id")
