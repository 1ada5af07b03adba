"""Quarantine tables for records that ingestion and cleaning would otherwise silently discard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pingtrail import schemas
from pingtrail.environment import Environment
from pingtrail.functions.json_lines import has_content, cast_field, with_parsed_record
from pingtrail.functions.validation import is_valid, rejection_reasons
from pingtrail.operators.keyed import filter_new_rows
from pingtrail.operators.pings import with_instant
from pingtrail.schemas import DOUBLE, LONG, STRING, columns
from pingtrail.sources.tables import AppendTable
from pingtrail.streaming.stage import Stage

REJECTED_PINGS_SCHEMA = columns(schemas.RAW, reasons=STRING)
MALFORMED_LINES_SCHEMA = columns(
    source_file=STRING, line_no=LONG, raw_line=STRING, problem=STRING
)


def find_rejected_pings(raw_pings: DataFrame) -> DataFrame:
    """Return the raw pings that cleaning drops, unchanged, with every failed validation rule in ``reasons``."""
    instant = col("instant")
    rejected = with_instant(raw_pings).filter(~is_valid(instant))
    return rejected.select(
        *raw_pings.columns, rejection_reasons(instant).alias("reasons")
    )


def get_rejected_pings_table(env: Environment) -> AppendTable:
    """Return the quarantine table for invalid raw pings."""
    return AppendTable(env.build.table("rejected_pings")).create(REJECTED_PINGS_SCHEMA)


def quarantine_stage(env: Environment, max_writes: int | None = None) -> Stage:
    """Build a stage that quarantines every invalid row in the raw table, including duplicates."""
    quarantine = get_rejected_pings_table(env)

    def process_batch(raw_pings: DataFrame, label: str) -> dict[str, int]:
        return {"n_rejected": quarantine.append(find_rejected_pings(raw_pings), label)}

    return Stage.following(
        env, "quarantine", env.raw, process_batch, max_writes
    ).reading(*schemas.RAW.names)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines whose content ingestion parses as null.

    ``problem`` is ``not_object`` if the line is not a single complete JSON object, and ``bad_coordinate``
    if a latitude or longitude is present but is neither a number nor a numeric string.
    """
    raw_coords = [col("record")[name] for name in schemas.POINT.names]
    bad_latitude, bad_longitude = (
        coord.isNotNull() & cast_field(coord, DOUBLE).isNull() for coord in raw_coords
    )
    problem = when(col("record").isNull(), "not_object").when(
        bad_latitude | bad_longitude, "bad_coordinate"
    )
    parsed = with_parsed_record(
        lines.filter(has_content(col("raw_line"))),
        schemas.POINT.names,
        schemas.POINT.names,
    )
    return (
        parsed.withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(*MALFORMED_LINES_SCHEMA.names)
    )


def quarantine_lines(env: Environment, lines: DataFrame) -> AppendTable:
    """Quarantine malformed lines, deduplicated by source file and line number, and return the table."""
    quarantine = AppendTable(env.base.table("broken_lines")).create(
        MALFORMED_LINES_SCHEMA
    )
    quarantine.append(
        filter_new_rows(
            quarantine.read(), find_malformed_lines(lines), ["source_file", "line_no"]
        )
    )
    return quarantine
