"""Ingest landed JSON Lines files into the raw table without filtering."""

import json
import secrets

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    exists,
    explode,
    from_json,
    lit,
    octet_length,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.functions.json_lines import explode_field_names, may_have_other_fields
from pingtrail.operators.pings import parse_json_lines
from pingtrail.sources.landing import create_line_backlog
from pingtrail.sources.tables import SnapshotTable
from pingtrail.streaming.stage import Clock, Stage, wall_clock

KNOWN_FIELDS_SCHEMA = schemas.columns(
    field_name=schemas.STRING, first_seen_at=schemas.TIMESTAMP
)
# Maximum number of known field names sent to tasks. An omitted name only triggers an extra check for new fields.
_MAX_LISTED_FIELDS = 1000
# A line's *layout* is its field names, joined by a random separator that senders cannot predict. These limits cap the
# layouts observed during a write. A batch that exceeds them is rescanned for the remaining field names.
_FIELD_NAME_SEPARATOR = secrets.token_hex(8)
_MAX_LAYOUTS = 200
_MAX_LAYOUT_BYTES = 2000


def get_known_fields_table(env: Environment) -> SnapshotTable:
    """Return the table of all field names seen during ingestion, including those not in the raw schema."""
    return SnapshotTable(env.base.table("known_fields")).create(KNOWN_FIELDS_SCHEMA)


def ingestion_stage(
    env: Environment, max_files: int | None = None, clock: Clock = wall_clock
) -> Stage:
    """Append each non-blank line from new files, with its source file and processing time.

    The raw table's schema determines which fields are kept, so adding a field only requires a migration.
    Files are read once without caching: layouts with unknown field names are observed during the write.
    Lines that may contain further unknown fields are reparsed only if that observation is incomplete.
    """
    raw_table = env.raw
    fields_table = get_known_fields_table(env)
    payload_schema = StructType(
        [field for field in raw_table.schema if field.name not in schemas.LINEAGE.names]
    )

    def ingest_batch(lines_df: DataFrame, label: str) -> dict[str, int]:
        now = lit(clock())
        is_retry = raw_table.has(label)
        observation = Observation()
        known_names = [name for name, _ in fields_table.read().take(_MAX_LISTED_FIELDS)]
        pings_df = parse_json_lines(
            lines_df,
            payload_schema,
            "source_file",
            _detect_new_layout(known_names).alias("_layout"),
        )
        observed_df = pings_df.observe(
            observation,
            count("_layout").alias("n_news"),
            _count_top_layouts().alias("layouts"),
        )
        n_stored = raw_table.append(observed_df.withColumn("ingestion_ts", now), label)
        if is_retry or observation.get["n_news"]:
            layouts = (
                []
                if is_retry
                else [
                    layout
                    for layout in json.loads(observation.get["layouts"])
                    if "item" in layout
                ]
            )
            observed_names = list(
                dict.fromkeys(
                    name
                    for layout in layouts
                    for name in layout["item"].split(_FIELD_NAME_SEPARATOR)
                )
            )
            names_array = from_json(lit(json.dumps(observed_names)), "array<string>")
            names_df = lines_df.sparkSession.range(1).select(
                explode(names_array).alias("field_name")
            )
            if (
                is_retry
                or sum(layout["count"] for layout in layouts)
                != observation.get["n_news"]
            ):
                candidate_lines_df = lines_df.filter(
                    may_have_other_fields(
                        col("raw_line"), [*observed_names, *known_names]
                    )
                )
                names_df = names_df.union(explode_field_names(candidate_lines_df))
            all_fields_df = fields_table.read().unionByName(
                names_df.withColumn("first_seen_at", now)
            )
            fields_table.replace(
                all_fields_df.groupBy("field_name").agg(
                    F.min("first_seen_at").alias("first_seen_at")
                ),
                label,
            )
        return {
            "n_input": raw_table.read_write(label).count() if is_retry else n_stored
        }

    return Stage.on_landing(
        env, "ingestion", create_line_backlog(env.landing, max_files), ingest_batch
    )


def _detect_new_layout(known_names: list[str]) -> Column:
    """Return a line's layout if it has a field not in ``known_names``, otherwise null."""
    has_unknown_field = exists("field_names", lambda name: ~name.isin(known_names))
    return when(has_unknown_field, concat_ws(_FIELD_NAME_SEPARATOR, "field_names"))


def _count_top_layouts() -> Column:
    """Return the most frequent ``_layout`` values as JSON; their counts sum to the total only if none is missing.

    The sketch is exact until it reaches capacity. It then subtracts an offset from at least half of the tracked layouts
    and adds that offset to each one it reports. Far fewer than half are reported, so the sum is below the total.
    """
    bounded_layout = when(octet_length("_layout") <= _MAX_LAYOUT_BYTES, col("_layout"))
    return to_json(
        call_function(
            "approx_top_k", bounded_layout, lit(_MAX_LAYOUTS), lit(3 * _MAX_LAYOUTS)
        )
    )
