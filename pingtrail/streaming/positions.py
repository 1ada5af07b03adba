"""Position updates: each truck's latest ping, enriched with its roster details as of write time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pingtrail.environment import Environment
from pingtrail.operators.keyed import upsert_newer
from pingtrail.operators.pings import get_latest_pings
from pingtrail.sources.scratch import cached
from pingtrail.streaming.stage import Clock, Stage, wall_clock

UPDATED_AT_COLUMN = "position_updated_at"


def position_stage(
    env: Environment, max_writes: int | None = None, clock: Clock = wall_clock
) -> Stage:
    """Build a stage that upserts each truck's latest ping from the history into the positions table.

    Only a strictly newer ping replaces a position. The roster is reloaded for every batch, but a
    roster change alone does not update stored positions.
    """
    positions = env.positions
    if UPDATED_AT_COLUMN not in positions.schema.names:
        raise RuntimeError(
            f"the positions table of {env.name} lacks {UPDATED_AT_COLUMN}; run the migrations first"
        )

    def process_batch(pings: DataFrame, label: str) -> dict[str, int]:
        with cached(
            get_latest_pings(pings, count("*").alias("n_pings"))
        ) as latest_pings:
            n_trucks, n_pings = latest_pings.agg(count("*"), F.sum("n_pings")).first()
            if n_trucks:
                positions.replace(
                    upsert_positions(
                        positions.read(), latest_pings, env.roster.read(), clock
                    ),
                    label,
                )
        return {"n_input": n_pings or 0, "n_trucks": n_trucks}

    return Stage.following(
        env, "positions", env.history, process_batch, max_writes
    ).reading(*env.fix_columns())


def upsert_positions(
    positions: DataFrame, latest_pings: DataFrame, roster: DataFrame, clock: Clock
) -> DataFrame:
    """Join ``latest_pings`` to the roster and upsert them where the stored position is missing or older."""
    # Both sides have one row per truck. A broadcast join would save little and collect the full roster every batch.
    updates = latest_pings.join(roster.hint("merge"), "truck_id", "left").withColumn(
        UPDATED_AT_COLUMN, lit(clock())
    )
    return upsert_newer(positions, updates, ["truck_id"], ["event_ts"])
