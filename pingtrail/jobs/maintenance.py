"""Table maintenance: small-file compaction and table statistics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    input_file_name,
    lit,
    struct,
)

from pingtrail import settings
from pingtrail.environment import Environment
from pingtrail.functions.instants import utc_date
from pingtrail.schemas import PING_KEY
from pingtrail.sources.tables import Table
from pingtrail.streaming.cleaning import get_cleaned_event_ids_table
from pingtrail.streaming.event_ids import get_event_history_table, get_event_keys_table
from pingtrail.streaming.odometer import get_odometer_ledger_table
from pingtrail.streaming.region_activity import get_counted_trucks_table

DEFAULT_FILE_BYTES = 256 * 2**20


def compact(
    env: Environment, file_bytes: int = DEFAULT_FILE_BYTES, all_dates: bool = False
) -> None:
    """Compact the history table's small files, partitioning by event date and sorting by truck and time.

    Only partitions with new pings since the last compaction are rewritten, unless ``all_dates`` is
    set. Rows are unchanged, and readers use the old files until the new ones are complete.
    """
    env.history.compact(file_bytes, sort_by=PING_KEY, all_dates=all_dates)


def compact_ledgers(
    env: Environment, file_bytes: int = DEFAULT_FILE_BYTES, all_dates: bool = False
) -> None:
    """Compact the state tables that streams use to avoid double counting. See :func:`compact`."""
    for ledger in (
        get_odometer_ledger_table(env),
        get_counted_trucks_table(env),
        get_event_history_table(env),
    ):
        ledger.compact(
            file_bytes, sort_by=["truck_id", ledger.dated_by], all_dates=all_dates
        )
    for key_table in (get_event_keys_table(env), get_cleaned_event_ids_table(env)):
        key_table.compact()


def describe_history_partitions(env: Environment) -> DataFrame:
    """Return the ping, truck and file counts and the event time range for each date in the history table."""
    per_truck_and_file = (
        env.history.read()
        .withColumn("file", input_file_name())
        .groupBy(utc_date("event_ts").alias("event_date"), "truck_id", "file")
        .agg(
            count("*").alias("n"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
        )
    )
    return per_truck_and_file.groupBy("event_date").agg(
        F.sum("n").alias("n_pings"),
        count_distinct("truck_id").alias("n_trucks"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
        count_distinct("file").alias("n_files"),
    )


def describe_table_columns(env: Environment) -> DataFrame:
    """Return one row per core table column, with its ordinal position, data type and table row count."""
    return reduce(DataFrame.unionByName, map(_describe_table, env.core_tables))


def get_table_sizes(env: Environment) -> DataFrame:
    """Return the row and column counts of each core table.

    Row counts come from file footers. Only a history table with a retention cutoff requires a scan.
    """
    with settings.override_conf(env.spark, settings.get_count_pushdown_conf()):
        sizes = reduce(
            DataFrame.unionByName,
            (_get_table_size(env, table) for table in env.core_tables),
        )
        # Evaluate the four rows eagerly, while the config overrides are still active.
        return env.spark.createDataFrame(sizes.toArrow(), sizes.schema).coalesce(1)


def _get_table_size(env: Environment, table: Table) -> DataFrame:
    df = table.read()
    if not df.inputFiles():
        # With no file footers to read, the pushed-down count would be null.
        df = df.limit(0)
    return df.select(
        lit(env.name).alias("environment"),
        lit(table.folder.name).alias("table_name"),
        count("*").alias("n_rows"),
        lit(len(table.schema)).alias("n_columns"),
    )


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    column_metadata = [
        struct(
            lit(table.folder.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.select(count("*").alias("n_rows")).select(
        inline(array(*column_metadata)), "n_rows"
    )
