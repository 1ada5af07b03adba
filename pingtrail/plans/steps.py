"""Individual cleaning and position update steps as read-only batch queries."""

from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators import pings
from pingtrail.operators.keyed import filter_new_rows, upsert_newer
from pingtrail.plans.common_sql import (
    DETAILS,
    NEWEST_PINGS,
    PINGS,
    RAW_PINGS,
    STORED_POSITIONS,
)
from pingtrail.schemas import PING_KEY
from pingtrail.sources.datasets import Dataset

PARSED_TIMES_SQL = f"""WITH {RAW_PINGS}
SELECT truck_id, source_file, event_ts, instant FROM raw"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ping's event time string and parsed timestamp (null if parsing fails)."""
    return pings.with_instant(Dataset(spark, data_dir).raw).select(
        "truck_id", "source_file", "event_ts", "instant"
    )


VALID_PINGS_SQL = f"""WITH {RAW_PINGS}
SELECT * FROM valid_raw"""


def valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw pings with a truck ID, a parseable timestamp and in-range coordinates, including duplicates."""
    return pings.filter_valid_pings(Dataset(spark, data_dir).raw)


DISTINCT_PINGS_SQL = f"""WITH {RAW_PINGS}
SELECT * FROM first_raw"""


def dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid raw pings by truck and event time, keeping the first occurrence."""
    return pings.deduplicate_raw_pings(Dataset(spark, data_dir).raw)


PINGS_TO_INSERT_SQL = f"""WITH {RAW_PINGS}, {PINGS}
SELECT * FROM first_raw ANTI JOIN pings USING (truck_id, event_ts)"""


def pings_to_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cleaning would insert into the history table (dry run)."""
    dataset = Dataset(spark, data_dir)
    return filter_new_rows(
        dataset.pings, pings.deduplicate_raw_pings(dataset.raw), PING_KEY
    )


CURRENT_POSITIONS_SQL = f"""WITH {NEWEST_PINGS}
SELECT truck_id, latitude, longitude, event_ts, {DETAILS} FROM newest LEFT JOIN truck_details USING (truck_id)"""


def current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's latest position from the history table, enriched with roster details."""
    dataset = Dataset(spark, data_dir)
    return pings.get_current_positions(dataset.pings, dataset.roster)


MERGED_POSITIONS_SQL = f"""WITH {STORED_POSITIONS}, incoming AS ({CURRENT_POSITIONS_SQL})
SELECT * FROM stored s WHERE NOT EXISTS (FROM incoming i WHERE i.truck_id = s.truck_id AND i.event_ts > s.event_ts)
UNION ALL
SELECT * FROM incoming i WHERE NOT EXISTS (FROM stored s WHERE i.truck_id = s.truck_id AND i.event_ts <= s.event_ts)"""


def positions_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting newer pings into the stored positions (dry run)."""
    dataset = Dataset(spark, data_dir)
    return upsert_newer(
        dataset.positions,
        pings.get_current_positions(dataset.pings, dataset.roster),
        ["truck_id"],
        ["event_ts"],
    )
