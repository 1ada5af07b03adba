"""Tuning settings read from the Spark session. They affect partitioning and batching, not results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_SECONDS = "spark.pingtrail.sliceSeconds"
ROWS_PER_TASK = "spark.pingtrail.rowsPerTask"
INGESTION_BATCH_BYTES = "spark.pingtrail.ingestionBatchBytes"
TABLE_BATCH_BYTES = "spark.pingtrail.tableBatchBytes"
# About a million stored pings, which a task can sort in memory.
_MAX_SPLIT_BYTES = 24 * 2**20


def get_slice_seconds(spark: SparkSession) -> int:
    """Return the length of the time slices used to partition a truck's pings for ordered processing."""
    return _get_conf_positive_int(spark, SLICE_SECONDS, default=4 * 3600)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return _get_conf_positive_int(spark, ROWS_PER_TASK, default=1_000_000)


def get_ingestion_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per ingestion batch, so a large backlog is written and checkpointed incrementally."""
    return _get_conf_positive_int(spark, INGESTION_BATCH_BYTES, default=256 * 2**30)


def get_table_batch_bytes(spark: SparkSession) -> int:
    """Like :func:`get_ingestion_batch_bytes`, but for stages that stream from a table's compressed files."""
    return _get_conf_positive_int(spark, TABLE_BATCH_BYTES, default=32 * 2**30)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Spark's ``spark.sql.shuffle.partitions``, for work that must not be merged into fewer tasks by size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Spark's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when it is turned off."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_file_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for listing many files. By default, Spark runs one task per path above 32 paths."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def get_small_files_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading many small files. Opening one costs about as much as parsing 100 lines.

    Spark's default open cost of 4 MB gives each task only a few files. Spark also packs the largest files first, so
    overestimating the cost skews the data heavily toward the first task.
    """
    return {"spark.sql.files.openCostInBytes": "16k"}


def get_compressed_files_conf(spark: SparkSession) -> dict[str, str]:
    """Return a split size cap for sorting stored pings, which compress so well that a task would get five million."""
    key = "spark.sql.files.maxPartitionBytes"
    return {key: str(min(_get_conf_bytes(spark, key), _MAX_SPLIT_BYTES))}


def get_count_pushdown_conf() -> dict[str, str]:
    """Return settings for reading row counts from Parquet footers, which requires the DataSource V2 reader."""
    return {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


@contextmanager
def override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _get_conf_positive_int(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value
