"""Roster change history and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from pingtrail import schemas
from pingtrail.operators.keyed import max_row_per_key
from pingtrail.operators.sequences import TimeSlicing, join_as_of


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each truck, ignoring updates with a null ``truck_id``."""
    return max_row_per_key(
        updates.filter(col("truck_id").isNotNull()), ["truck_id"], schemas.UPDATE_ORDER
    )


def get_roster_states(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each truck's roster row (with a null ``loaded_at``) and its last update in each load."""
    latest_per_load = max_row_per_key(
        updates.filter(col("truck_id").isNotNull()),
        ["truck_id", "loaded_at"],
        ["update_id"],
    )
    return latest_per_load.unionByName(roster, allowMissingColumns=True)


def build_detail_versions(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each truck's details. Loads with no changes do not create a version.

    A truck has at most one state per load, so the number of loads bounds the size of its window partition.
    """
    details = struct(*schemas.TRUCK_DETAILS.names)
    window = Window.partitionBy("truck_id").orderBy("loaded_at")
    states = get_roster_states(roster, updates).withColumn(
        "unchanged", details.eqNullSafe(lag(details).over(window))
    )
    return states.filter(~col("unchanged")).select(
        "truck_id",
        row_number().over(window).alias("version_no"),
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(window).alias("valid_to"),
        *schemas.TRUCK_DETAILS.names,
    )


def get_details_as_of(
    pings: DataFrame, roster: DataFrame, updates: DataFrame
) -> DataFrame:
    """Enrich each ping with its truck's driver, depot, region and source ``update_id`` as of its event time."""
    return with_details_as_of(
        pings, roster, updates, "update_id", "driver", "home_depot", "region"
    )


def with_details_as_of(
    pings: DataFrame,
    roster: DataFrame,
    updates: DataFrame,
    *detail_cols: str,
    slicing: TimeSlicing | None = None
) -> DataFrame:
    """Enrich each ping with ``detail_cols`` from the roster state as of its event time."""
    states = get_roster_states(roster, updates).select(
        "truck_id", "loaded_at", *detail_cols
    )
    return join_as_of(
        pings.select(*schemas.GPS_FIX.names),
        states,
        ["truck_id"],
        "event_ts",
        "loaded_at",
        slicing,
    )
