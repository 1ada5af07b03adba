"""A ping history deduplicated by tracker-assigned event id, where available."""

from pyspark.sql import DataFrame

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.operators.keyed import min_row_per_key
from pingtrail.operators.pings import (
    parse_json_lines,
    filter_valid_pings,
    with_identity,
)
from pingtrail.schemas import EVENT_DEDUP_ORDER, STRING, columns
from pingtrail.sources.buckets import BucketedKeyTable
from pingtrail.sources.landing import create_line_backlog
from pingtrail.sources.scratch import cached
from pingtrail.sources.tables import AppendTable
from pingtrail.streaming.stage import Stage

EVENT_HISTORY_SCHEMA = columns(
    columns(event_id=STRING), schemas.GPS_FIX, source_file=STRING
)


def get_event_history_table(env: Environment) -> AppendTable:
    """Return the table of valid pings, with one row per event."""
    return AppendTable(env.base.table("event_history"), dated_by="event_ts").create(
        EVENT_HISTORY_SCHEMA
    )


def get_event_keys_table(env: Environment) -> BucketedKeyTable:
    """Return the table of deduplication keys (``identity``) for all stored events."""
    return BucketedKeyTable(env.base.table("event_keys"), "identity")


def event_id_stage(env: Environment, max_files: int | None = None) -> Stage:
    """Read landed files and insert the events that are not stored yet.

    Pings with an event id are deduplicated by that id, even if a resend has a different timestamp;
    the rest are deduplicated by truck and timestamp. Event ids carry no date, so the stored keys
    for all dates are checked. The keys are bucketed, so only the incoming batch is shuffled.
    """
    history = get_event_history_table(env)
    keys_table = get_event_keys_table(env)
    payload_schema = columns(schemas.PAYLOAD, event_id=STRING)

    def insert_new_events(lines_df: DataFrame, label: str) -> dict[str, int]:
        pings_df = with_identity(
            filter_valid_pings(
                parse_json_lines(lines_df, payload_schema, "source_file")
            )
        )
        with cached(
            min_row_per_key(pings_df, ["identity"], EVENT_DEDUP_ORDER)
        ) as events_df:
            n_events, n_inserted = events_df.count(), 0
            if n_events:
                n_inserted = history.append(keys_table.absent(events_df), label)
                # Write the keys last, from the committed rows, so a retry recovers from a crash between the writes.
                keys_table.add(with_identity(history.read_write(label)))
        return {"n_distinct": n_events, "n_inserted": n_inserted}

    return Stage.on_landing(
        env, "event_ids", create_line_backlog(env.landing, max_files), insert_new_events
    )
