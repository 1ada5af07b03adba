"""Validate and deduplicate raw pings into the history table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from pingtrail.environment import Environment
from pingtrail.functions.instants import parse_timestamp
from pingtrail.jobs import migrations
from pingtrail.operators.joins import join_lookup, find_stored_candidates
from pingtrail.operators.keyed import filter_new_rows
from pingtrail.operators.pings import deduplicate_by_identity, nullify_invalid_keys
from pingtrail.schemas import PING_KEY, STRING, columns
from pingtrail.sources.buckets import BucketedKeyTable
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import AppendTable, PartitionHour
from pingtrail.streaming.stage import Stage


def enable_event_id_dedup(env: Environment) -> None:
    """Deduplicate future pings by event id, regardless of their timestamp and truck.

    Pings without an id, including all existing ones, are still deduplicated only against each other. The setting is
    stored in the environment, so it applies to all later runs and replays. Running stages must be restarted.
    """
    migrations.migrate(env, migrations.EVENT_IDS)


def cleaning_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Insert valid raw pings that are not yet in the history, excluding expired and retracted ones.

    Pings are deduplicated against the history table itself. A watermark would need less state, but would drop
    pings that arrive weeks late, and a single far-future timestamp would cause all other pings to be dropped.
    Batches contain whole ingestion batches in order, so the first occurrence is kept regardless of batch boundaries.
    """
    history = env.history
    insert = _insert_events if env.uses_event_ids else _insert_pings

    def clean_batch(raw_df: DataFrame, label: str) -> dict[str, int]:
        pings_df = nullify_invalid_keys(exclude_retracted_pings(env, raw_df))
        with cached(
            deduplicate_by_identity(pings_df, count("*").alias("n_copies"))
        ) as deduplicated_df:
            hourly_stats = history.tally_by_hour(deduplicated_df, col("n_copies"))
            distinct_counts = {
                hour: n_keys for hour, (n_keys, _) in hourly_stats.items() if hour.date
            }
            n_inserted = (
                insert(
                    env,
                    deduplicated_df.filter(isnotnull("event_ts")),
                    distinct_counts,
                    label,
                )
                if distinct_counts
                else 0
            )
        return {
            "n_input": sum(n_rows for _, n_rows in hourly_stats.values()),
            "n_valid": sum(
                n_rows for hour, (_, n_rows) in hourly_stats.items() if hour.date
            ),
            "n_distinct": sum(distinct_counts.values()),
            "n_inserted": n_inserted,
        }

    return Stage.following(env, "cleaning", env.raw, clean_batch, max_writes).reading(
        *history.schema.names
    )


def get_cleaned_event_ids_table(env: Environment) -> BucketedKeyTable:
    """Return the table of event ids from all valid pings processed since :func:`enable_event_id_dedup`."""
    return BucketedKeyTable(env.build.table("cleaned_event_ids"), "event_id")


def get_retracted_files_table(env: Environment) -> AppendTable:
    """Return the table of landed files whose pings must be excluded from the history."""
    return AppendTable(env.base.table("retracted_files")).create(
        columns(source_file=STRING)
    )


def exclude_retracted_pings(env: Environment, pings_df: DataFrame) -> DataFrame:
    """Filter out raw or clean pings whose source file has been retracted."""
    retracted_files = get_retracted_files_table(env)
    if not retracted_files.writes.children():
        return pings_df
    return join_lookup(
        pings_df, retracted_files.read(), ["source_file"], PING_KEY, "left_anti"
    ).select(*pings_df.columns)


def read_eligible_raw_pings(env: Environment) -> DataFrame:
    """Read the raw table, excluding retracted and expired pings."""
    return exclude_retracted_pings(env, env.raw.read()).filter(
        env.history.keeps(parse_timestamp(col("event_ts")))
    )


def _insert_pings(
    env: Environment,
    pings_df: DataFrame,
    hours: Mapping[PartitionHour, int],
    label: str,
) -> int:
    history = env.history
    return history.append(
        filter_new_rows(
            find_stored_candidates(history, pings_df, PING_KEY, hours),
            pings_df,
            PING_KEY,
        ),
        label,
    )


def _insert_events(
    env: Environment,
    pings_df: DataFrame,
    hours: Mapping[PartitionHour, int],
    label: str,
) -> int:
    """Insert new pings. Event ids carry no date, so all stored ids are checked; bucketing avoids shuffling them."""
    history = env.history
    seen_ids = get_cleaned_event_ids_table(env)
    has_id = isnotnull("event_id")
    without_id_df = pings_df.filter(~has_id)
    existing_df = find_stored_candidates(
        history, without_id_df, PING_KEY, hours
    ).filter(~has_id)
    with cached(seen_ids.absent(pings_df.filter(has_id))) as new_events_df:
        n_inserted = history.append(
            filter_new_rows(existing_df, without_id_df, PING_KEY).unionByName(
                new_events_df
            ),
            label,
        )
        # Write the ids last, so a batch that fails earlier still treats its events as new on retry.
        seen_ids.add(new_events_df)
    return n_inserted
