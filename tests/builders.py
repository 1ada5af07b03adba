"""Builders for small test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pingtrail import schemas, settings
from pingtrail.environment import Environment
from pingtrail.streaming.stage import Clock

START_TIME = datetime(2024, 3, 1)
HOUR = 3600
DAY = 86400

# Forces small inputs through the code paths for skewed keys and tables too large to broadcast,
# with a session time zone far from UTC.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    settings.ROWS_PER_TASK: "16",
    settings.SLICE_SECONDS: "1000",
}

TABLE_SCHEMAS = {
    "landing_lines": schemas.LANDED_LINES,
    "bronze_pings": schemas.RAW,
    "silver_pings": schemas.HISTORY,
    "gold_truck_positions": schemas.POSITIONS,
    "truck_details": schemas.ROSTER,
    "truck_updates": schemas.ROSTER_UPDATES,
    "geofences": schemas.GEOFENCES,
}


class Ping(NamedTuple):
    """A row in the ping history table."""

    truck_id: str
    latitude: float
    longitude: float
    event_ts: datetime
    ingestion_ts: datetime
    source_file: str


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def make_ping(
    truck_id: str,
    seconds: float,
    latitude: float = 40.0,
    longitude: float = -90.0,
    delay: float = 60,
) -> Ping:
    """Build a ping ingested ``delay`` seconds after its event time."""
    return Ping(
        truck_id, latitude, longitude, at(seconds), at(seconds + delay), "made-up.json"
    )


def make_truck(
    truck_id: str | None,
    driver: str | None = "Ada",
    depot: str | None = "North",
    region: str | None = "Lakes",
) -> tuple:
    """Build a roster record with fictitious names."""
    return truck_id, "Make", "Model", 20000, depot, region, driver


def make_ping_line(
    truck_id: str | None,
    event_ts: str,
    latitude: object = 40.0,
    longitude: object = -90.0,
    **extra: object,
) -> str:
    """Serialize a ping as a JSON line in the format sent by trackers."""
    return json.dumps(
        {
            "truck_id": truck_id,
            "latitude": latitude,
            "longitude": longitude,
            "event_ts": event_ts,
            **extra,
        }
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, treating naive datetimes as UTC."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def history(spark: SparkSession, pings: Iterable[Ping]) -> DataFrame:
    """Build a DataFrame of pings with the history schema."""
    return make_df(spark, pings, schemas.HISTORY)


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset as Parquet files and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def land_file(env: Environment, name: str, *lines: str) -> None:
    """Write a landing file atomically, as a gateway should: write to a hidden file, then rename it."""
    temp_path = Path(env.landing.path) / f".{name}"
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_path.rename(temp_path.with_name(name))


def make_ticking_clock() -> Clock:
    """Return a clock that advances by one minute on each call."""
    minutes = count()
    return lambda: datetime(2030, 1, 1, tzinfo=UTC) + timedelta(minutes=next(minutes))
