"""Enrich clean pings with truck details."""

from pyspark.sql import DataFrame

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.operators.pings import with_details
from pingtrail.sources.tables import AppendTable
from pingtrail.streaming.stage import Stage


def get_enriched_pings_table(env: Environment) -> AppendTable:
    """Return the table of pings enriched with truck details."""
    return AppendTable(env.build.table("enriched_pings")).create(schemas.POSITIONS)


def enrichment_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Stream the history and append each ping, enriched from the roster as of the start of the run."""
    enriched_table = get_enriched_pings_table(env)
    roster_df = env.roster.read()

    def enrich_batch(pings_df: DataFrame, label: str) -> dict[str, int]:
        return {
            "n_input": enriched_table.append(
                with_details(pings_df, roster_df, *schemas.TRUCK_DETAILS.names), label
            )
        }

    return Stage.following(
        env, "enrichment", env.history, enrich_batch, max_writes
    ).reading(*schemas.GPS_FIX.names)
