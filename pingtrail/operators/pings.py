"""Ping parsing, validation, deduplication and enrichment, shared by streaming jobs and batch reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import FractionalType, StructType

from pingtrail.functions.columns import with_columns_evaluated_once
from pingtrail.functions.instants import parse_timestamp
from pingtrail.functions.json_lines import cast_field, with_parsed_record
from pingtrail.functions.validation import is_valid
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import min_row_per_key, latest_position_per_key
from pingtrail.schemas import EVENT_DEDUP_ORDER, PING_KEY, PING_DEDUP_ORDER


def parse_json_lines(
    lines: DataFrame, schema: StructType, *extra_cols: Column | str
) -> DataFrame:
    """Parse each JSON line into a row, matching fields to ``schema`` columns by exact name.

    A missing or mistyped field yields null in that column; a malformed line yields null in all schema columns.
    """
    values = {
        field.name: cast_field(col("record")[field.name], field.dataType)
        for field in schema
    }
    numeric = [
        field.name for field in schema if isinstance(field.dataType, FractionalType)
    ]
    return with_columns_evaluated_once(
        with_parsed_record(lines, schema.names, numeric), **values
    ).select(*values, *extra_cols)


def with_instant(raw: DataFrame) -> DataFrame:
    """Parse ``event_ts`` into a new ``instant`` column, which is null if parsing fails."""
    return with_columns_evaluated_once(raw, instant=parse_timestamp(col("event_ts")))


def filter_valid_pings(raw: DataFrame) -> DataFrame:
    """Return the pings that pass all validation rules, with ``event_ts`` parsed."""
    valid_pings = with_instant(raw).filter(is_valid(col("instant")))
    return valid_pings.withColumn("event_ts", col("instant")).drop("instant")


def nullify_invalid_keys(raw: DataFrame) -> DataFrame:
    """Parse ``event_ts`` for all pings, setting ``truck_id`` and ``event_ts`` to null on invalid ones.

    This lets a single aggregation by key both count the rejected rows and process the valid ones.
    """
    valid = is_valid(col("instant"))
    key_cols = {
        "truck_id": when(valid, col("truck_id")),
        "event_ts": when(valid, col("instant")),
    }
    return with_instant(raw).withColumns(key_cols).drop("instant")


def deduplicate_raw_pings(raw: DataFrame) -> DataFrame:
    """Return the first valid ping for each truck and event timestamp."""
    return min_row_per_key(filter_valid_pings(raw), PING_KEY, PING_DEDUP_ORDER)


def with_identity(pings: DataFrame) -> DataFrame:
    """Add the deduplication key ``identity``, built from ``event_id`` if present, otherwise truck and timestamp.

    The key is null if ``event_ts`` is null.
    """
    dedup_key = concat(unix_micros("event_ts").cast("string"), lit(" "), "truck_id")
    if "event_id" in pings.columns:
        dedup_key = when(
            isnotnull("event_ts"), coalesce(concat(lit("id "), "event_id"), dedup_key)
        )
    return pings.withColumn("identity", dedup_key)


def deduplicate_by_identity(pings: DataFrame, *aggs: Column) -> DataFrame:
    """Keep the first ingested ping for each ``identity``, with any additional ``aggs``."""
    if "event_id" not in pings.columns:
        return min_row_per_key(pings, PING_KEY, PING_DEDUP_ORDER, *aggs)
    order = ["ingestion_ts", *EVENT_DEDUP_ORDER]
    return min_row_per_key(with_identity(pings), ["identity"], order, *aggs).drop(
        "identity"
    )


def deduplicate_by_instant(pings: DataFrame) -> DataFrame:
    """Keep the first ingested history row per truck and timestamp. History without event IDs is already unique."""
    if "event_id" not in pings.columns:
        return pings
    return min_row_per_key(pings.drop("event_id"), PING_KEY, PING_DEDUP_ORDER)


def get_latest_pings(pings: DataFrame, *aggs: Column) -> DataFrame:
    """Return each truck's latest ping, with any additional ``aggs``. Ties go to the first ingested event."""
    if "event_id" not in pings.columns:
        return latest_position_per_key(pings, ["truck_id"], *aggs)
    with_age = pings.withColumn("age", -unix_micros("event_ts"))
    return min_row_per_key(
        with_age, ["truck_id"], ["age", *PING_DEDUP_ORDER], *aggs
    ).drop("age")


def with_details(pings: DataFrame, roster: DataFrame, *detail_cols: str) -> DataFrame:
    """Left join the given roster columns onto the pings; trucks missing from the roster get nulls."""
    return join_lookup(
        pings,
        roster.select("truck_id", *detail_cols),
        ["truck_id"],
        spread_by=["event_ts"],
    )


def get_current_positions(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each truck's latest position with its roster details, which are null for unmatched trucks.

    Aggregating before the join leaves one row per truck on both sides, which avoids join skew.
    """
    return latest_position_per_key(pings).join(roster, "truck_id", "left")
