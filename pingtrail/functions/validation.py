"""Validation rules that a ping must pass before it is written to the history table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from pingtrail.functions.geo import (
    is_valid_latitude,
    is_valid_longitude,
    is_valid_point,
    point,
)


def is_valid(parsed_ts: Column) -> Column:
    """Return whether a ping has a truck id, a parseable timestamp and in-range coordinates; never null.

    ``parsed_ts`` is the parsed event time. An empty id, coordinates (0, 0) and timestamps of any age are valid.
    """
    has_required_fields = (
        col("truck_id").isNotNull()
        & col("latitude").isNotNull()
        & col("longitude").isNotNull()
    )
    return has_required_fields & is_valid_point(point()) & parsed_ts.isNotNull()


def rule_violations(parsed_ts: Column) -> dict[str, Column]:
    """Map each rule name, in reporting order, to a non-null flag that is true if a raw ping violates the rule.

    A ping violates at least one rule if and only if it fails :func:`is_valid`.
    """
    latitude, longitude = point()
    return {
        "missing_id": col("truck_id").isNull(),
        "missing_time": col("event_ts").isNull(),
        "bad_time": col("event_ts").isNotNull() & parsed_ts.isNull(),
        "missing_latitude": latitude.isNull(),
        "bad_latitude": latitude.isNotNull() & ~is_valid_latitude(latitude),
        "missing_longitude": longitude.isNull(),
        "bad_longitude": longitude.isNotNull() & ~is_valid_longitude(longitude),
    }


def rejection_reasons(parsed_ts: Column) -> Column:
    """Return the comma-separated names of the violated rules, or an empty string for a valid ping."""
    return concat_ws(
        ",",
        *(
            when(is_violated, name)
            for name, is_violated in rule_violations(parsed_ts).items()
        )
    )
