"""Live truck positions built from the ping and roster streams, so roster changes appear without a new ping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.schemas import LONG, PING_DEDUP_ORDER, TIMESTAMP, UPDATE_ORDER, columns
from pingtrail.sources.tables import AppendTable, SnapshotTable
from pingtrail.streaming.stage import Stage

LIVE_STATE_SCHEMA = columns(
    schemas.POSITIONS, schemas.LINEAGE, loaded_at=TIMESTAMP, update_id=LONG
)


def get_roster_changes_table(env: Environment) -> AppendTable:
    """Return the append-only table of roster changes consumed by the live positions stage."""
    return AppendTable(env.base.table("truck_updates")).create(schemas.ROSTER_UPDATES)


def read_live_positions(env: Environment) -> DataFrame:
    """Return the latest ping and roster details for each truck with at least one ping."""
    return (
        _get_live_state_table(env)
        .read()
        .filter(col("event_ts").isNotNull())
        .select(*schemas.POSITIONS.names)
    )


def live_position_stage(env: Environment, max_files: int | None = None) -> Stage:
    """Build a stage that streams the history and roster changes in one query with a single checkpoint.

    The latest ping and latest details of each truck are tracked independently, so the order of the two
    streams does not matter. Details that arrive before a truck's first ping are stored with a null
    position. Ties on event time are resolved in favour of the earliest arrival.
    """
    state_table = _get_live_state_table(env)
    # Tables created before tie-breaking was introduced lack the lineage columns.
    state_table.add_columns(schemas.LINEAGE)
    null_columns = {
        name: lit(None)
        for name in LIVE_STATE_SCHEMA.names
        if name not in schemas.ROSTER.names
    }
    state_table.replace(env.roster.read().withColumns(null_columns), label="start")
    pings = env.history.stream(max_files).select(*schemas.HISTORY.names)
    stream = pings.unionByName(
        get_roster_changes_table(env).stream(max_files), allowMissingColumns=True
    )
    age = -unix_micros("event_ts")
    sortable_ping = when(
        age.isNotNull(), struct(age.alias("age"), *PING_DEDUP_ORDER, "event_ts")
    )

    def process_batch(changes: DataFrame, label: str) -> dict[str, int]:
        latest_state = (
            state_table.read()
            .unionByName(changes)
            .groupBy("truck_id")
            .agg(
                F.min(sortable_ping).alias("ping"),
                F.max(struct(*UPDATE_ORDER, *schemas.TRUCK_DETAILS.names)).alias(
                    "details"
                ),
            )
        )
        return {
            "n_trucks": state_table.replace(
                latest_state.select("truck_id", "ping.*", "details.*"), label
            )
        }

    return Stage(
        env,
        "live_positions",
        env.history.writes,
        stream,
        env.build.progress("live_positions"),
        process_batch,
    )


def _get_live_state_table(env: Environment) -> SnapshotTable:
    return SnapshotTable(env.build.table("live_positions")).create(LIVE_STATE_SCHEMA)
