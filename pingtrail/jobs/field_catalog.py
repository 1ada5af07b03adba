"""Persistent catalog of the fields and value types found in landed JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pingtrail import schemas
from pingtrail.analytics.landing import compute_field_usage
from pingtrail.environment import Environment
from pingtrail.operators.keyed import filter_new_rows
from pingtrail.schemas import LONG, STRING, TIMESTAMP, columns
from pingtrail.sources.tables import AppendTable

FIELD_USAGE_SCHEMA = columns(
    source_file=STRING,
    field_name=STRING,
    json_type=STRING,
    n_lines=LONG,
    first_landed_at=TIMESTAMP,
)


def catalog_fields(env: Environment, lines: DataFrame) -> None:
    """Append field usage for files that are not yet cataloged. ``lines`` must contain complete files.

    The catalog is a separate append-only table, so it survives a reset of a stream's checkpoint.
    """
    usage_table = _usage_table(env)
    usage_table.append(
        filter_new_rows(usage_table.read(), compute_field_usage(lines), ["source_file"])
    )


def detect_schema_drift(env: Environment) -> DataFrame:
    """Summarize usage by field and JSON type, flagging fields that are not in the ping payload schema."""
    return (
        _usage_table(env)
        .read()
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_files"),
            F.min("first_landed_at").alias("first_landed_at"),
        )
        .withColumn("is_new", ~col("field_name").isin(schemas.PAYLOAD.names))
    )


def _usage_table(env: Environment) -> AppendTable:
    return AppendTable(env.base.table("field_usage")).create(FIELD_USAGE_SCHEMA)
