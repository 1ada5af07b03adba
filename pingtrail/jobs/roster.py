"""Update the roster table and propagate its changes to the positions table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, coalesce, col, concat, count, lit, struct

from pingtrail import schemas
from pingtrail.analytics.roster import get_latest_updates
from pingtrail.environment import Environment
from pingtrail.operators.keyed import (
    filter_new_rows,
    max_row_per_key,
    upsert,
    upsert_newer,
)
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import SnapshotTable


def seed_roster(env: Environment, trucks: DataFrame) -> None:
    """Upsert complete truck records into the roster.

    There is no way to choose between records for the same truck, so a duplicate or null ID fails the job
    and leaves the roster unchanged.
    """
    records = max_row_per_key(
        trucks.to(schemas.ROSTER), ["truck_id"], [], count("truck_id").alias("n")
    )
    error_message = concat(
        lit("null or repeated truck_id in the roster: "),
        coalesce("truck_id", lit("null")),
    )
    _upsert_roster(
        env, records.filter(assert_true(col("n") == 1, error_message).isNull())
    )


def load_roster(env: Environment, updates: DataFrame) -> None:
    """Upsert each truck's latest update into the roster. Trucks are never deleted.

    A separate table tracks the last applied update per truck, so duplicate and stale updates are ignored.
    """
    applied_table = SnapshotTable(env.base.table("applied_updates")).create(
        schemas.ROSTER_UPDATES
    )
    existing = applied_table.read()
    incoming = get_latest_updates(updates.to(schemas.ROSTER_UPDATES))
    merged = upsert_newer(existing, incoming, ["truck_id"], schemas.UPDATE_ORDER)
    with cached(
        filter_new_rows(existing, merged, ["truck_id", *schemas.UPDATE_ORDER])
    ) as new_updates:
        if new_updates.count():
            _upsert_roster(env, new_updates)
            # Mark the updates as applied last, so that a retry after a failure still applies them.
            applied_table.replace(upsert(existing, new_updates, ["truck_id"]))


def refresh_details(env: Environment) -> DataFrame:
    """Refresh the truck details of every position from the roster, without waiting for new pings.

    Returns the refreshed positions, with a ``changed`` flag on the rows whose details changed.
    """
    positions = env.positions
    detail_cols = schemas.TRUCK_DETAILS.names
    before = positions.read()
    positions.replace(
        before.drop(*detail_cols).join(env.roster.read(), "truck_id", "left")
    )
    after = positions.read()
    old_details = before.select("truck_id", struct(*detail_cols).alias("old"))
    return after.join(old_details, "truck_id").select(
        *after.columns, (struct(*detail_cols) != col("old")).alias("changed")
    )


def _upsert_roster(env: Environment, records: DataFrame) -> None:
    env.roster.replace(upsert(env.roster.read(), records, ["truck_id"]))
