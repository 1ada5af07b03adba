"""The landing folder, where gateways drop JSON Lines files.

A file written by Spark, such as one restored from the archive, lands as chunks in partition folders named
``source_file=<name>``. The chunks are treated as a single file with that name, ordered by path.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    lit,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from pingtrail import settings
from pingtrail.functions.instants import floor_div
from pingtrail.functions.json_lines import has_content
from pingtrail.sources.backlog import Backlog, commit_delivery
from pingtrail.sources.folders import Folder, StorageUsage
from pingtrail.sources.scratch import create_writer_without_success_file

# Processing cost of one JSON line, measured in Parquet rows.
_ROWS_PER_LINE = 16
_SOURCE_FILE_PARTITION_PREFIX = "source_file="
# Match Spark's encoding of partition values in folder names.
_ESCAPED_CHAR_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_line_backlog(landing: Folder, max_files: int | None = None) -> Backlog:
    """Create a backlog of non-blank lines (``raw_line``, ``source_file``), batched as whole files in name order."""

    def read_non_blank_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
        return (
            _read_splits(spark, paths)
            .filter(has_content(col("raw_line")))
            .select("raw_line", "source_file")
        )

    return replace(create_split_backlog(landing, max_files), read=read_non_blank_lines)


def create_split_backlog(landing: Folder, max_files: int | None = None) -> Backlog:
    """Like :func:`create_line_backlog`, but keep blank lines and add the ``landed_at`` and ``split`` columns."""
    return Backlog(
        landing,
        _parse_file_name,
        _read_splits,
        settings.get_ingestion_batch_bytes(landing.spark),
        max_files,
    )


def restore_files(
    lines: DataFrame, landing: Folder, workspace: Folder
) -> Iterator[int]:
    """Restore landing files from archived lines, yielding each ``wave`` number once it is committed.

    Executors write all files in one pass under ``workspace``, which must be on the landing folder's file system.
    Files too large for one task are split into chunks. Waves commit atomically, with no per-file work on the driver.
    """
    staging = workspace.temporary_child("_restored-")
    usages = _write_file_chunks(lines, staging / "parcels")
    partitions = (staging / "parcels").partitions(
        lambda value: tuple(map(int, value.split("_")))
    )
    for wave, wave_partitions in groupby(
        partitions, key=lambda partition: partition[0][0]
    ):
        parts = [
            (f"{chunk_no:020d}", folder) for (_, chunk_no), folder in wave_partitions
        ]
        commit_delivery(
            parts,
            StorageUsage.total([usages[folder.name] for _, folder in parts]),
            landing,
            staging,
        )
        yield wave


def _write_file_chunks(lines: DataFrame, target: Folder) -> dict[str, StorageUsage]:
    """Write one text file per ``parcel=<wave>_<chunk number>/source_file=<name>`` and return usage by ``parcel``."""
    spark = lines.sparkSession
    partition_cols = ["parcel", "source_file"]
    lines_per_chunk = max(1, settings.get_rows_per_task(spark) // _ROWS_PER_LINE)
    chunk_no = floor_div(greatest("line_no", lit(1)) - 1, lines_per_chunk)
    # The wave is not a separate partition column because Spark drops the sort when a partition column is constant.
    chunked_df = lines.withColumn("parcel", concat_ws("_", "wave", chunk_no))
    # Data size does not reflect the cost of opening files, so partitions must not be coalesced by size.
    sorted_df = chunked_df.repartition(
        settings.get_shuffle_partitions(spark), *partition_cols
    ).sortWithinPartitions(*partition_cols, "line_no")
    sorted_df = sorted_df.select(*partition_cols, "raw_line")
    if target.uri.startswith("file:"):
        # On a mounted file system, Hadoop without its native library spawns three processes per file.
        write_partition = partial(
            _write_to_mount, root=target.uri.removeprefix("file:")
        )
        chunk_sizes_df = sorted_df.mapInArrow(
            write_partition, "parcel string, n_bytes long"
        )
        totals = (
            chunk_sizes_df.groupBy("parcel").agg(count("*"), F.sum("n_bytes")).collect()
        )
        return {
            f"parcel={partition}": StorageUsage(n_files, n_bytes)
            for partition, n_files, n_bytes in totals
        }
    create_writer_without_success_file(sorted_df).option(
        "maxRecordsPerFile", 0
    ).partitionBy(*partition_cols).text(target.path)
    return {partition.name: partition.usage() for partition in target.children()}


def _write_to_mount(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write sorted lines as Spark's text writer would. Chunk writes are atomic, so task retries are idempotent."""
    partitions, sizes = [], []
    for (partition, file_name), runs in groupby(_runs(batches), key=itemgetter(0)):
        escaped_name = _ESCAPED_CHAR_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", file_name
        )
        temp_file = Path(
            root,
            f"parcel={partition}",
            _SOURCE_FILE_PARTITION_PREFIX + escaped_name,
            f"_{uuid.uuid4().hex}",
        )
        temp_file.parent.mkdir(parents=True, exist_ok=True)
        with temp_file.open("wb") as file:
            file.writelines(text for _, text in runs)
            partitions.append(partition)
            sizes.append(file.tell())
        temp_file.replace(temp_file.with_name("part-0.txt"))
    if partitions:
        yield pa.record_batch({"parcel": partitions, "n_bytes": sizes})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], bytes]]:
    """Yield ``((parcel, source_file), text)`` for each run of consecutive lines from one chunk within a batch."""
    for batch in batches:
        lines = iter(
            batch["raw_line"]
            .fill_null("")
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        partitions, file_names = (
            batch[column].to_numpy(zero_copy_only=False)
            for column in ("parcel", "source_file")
        )
        for (partition, file_name), run in groupby(zip(partitions, file_names)):
            yield (partition, file_name or _HIVE_DEFAULT_PARTITION), b"\n".join(
                islice(lines, len(list(run)))
            ) + b"\n"


def _parse_file_name(path: str) -> str:
    *_, folder, name = path.split("/")
    return (
        unquote(folder.removeprefix(_SOURCE_FILE_PARTITION_PREFIX))
        if folder.startswith(_SOURCE_FILE_PARTITION_PREFIX)
        else name
    )


def _read_splits(spark: SparkSession, paths: list[str]) -> DataFrame:
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    # Decode twice: Spark returns paths as URIs, and had already escaped the name when writing the partition folder.
    restored_name = _percent_decode(
        _percent_decode(substr(folder, lit(len(_SOURCE_FILE_PARTITION_PREFIX) + 1)))
    )
    file_name = when(
        folder.startswith(_SOURCE_FILE_PARTITION_PREFIX), restored_name
    ).otherwise(_percent_decode(col("_metadata.file_name")))
    return spark.read.text(paths, recursiveFileLookup=True).select(
        col("value").alias("raw_line"),
        file_name.alias("source_file"),
        col("_metadata.file_modification_time").alias("landed_at"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded path component, preserving literal plus signs."""
    return when(
        name.contains("%"), url_decode(F.replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
