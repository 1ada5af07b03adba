"""Tables stored as folders of plain Spark Parquet writes.

Each write is staged in a hidden folder and committed by renaming it to ``writes/<number>-<label>``.
Writes are therefore atomic, and a retried micro-batch is skipped if its label is already committed.
The table types differ only in which writes they read. Data is never overwritten or deleted.
A table supports one writer at a time and requires a file system with atomic folder renames.
"""

from __future__ import annotations

import json
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    regexp_extract,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from pingtrail import settings
from pingtrail.functions.instants import HOUR, period_index, utc_date
from pingtrail.sources.backlog import Backlog, create_file_stream_reader
from pingtrail.sources.folders import Folder
from pingtrail.sources.scratch import create_writer_without_success_file

DATE_PARTITION_COLUMN = "utc_date"
_RETAINED_PARTITIONS_FILE = "_kept_days"
# Timestamps come from the trackers, so a faulty clock could inflate the number of partitions and hourly counts. Dates
# before and after this range go to one overflow partition each, and the hours counted individually per batch are capped.
_FIRST_DATE = "1970-01-01"
_LAST_DATE = "2099-12-31"
_EARLY_DATES, _LATE_DATES = "0000", "9999"
_MAX_COUNTED_HOURS = 1000


def to_partition_date(timestamp: Column | str) -> Column:
    """Return the partition date of a timestamp, as a string that sorts chronologically."""
    date = utc_date(timestamp)
    return (
        when(date < _FIRST_DATE, _EARLY_DATES)
        .when(date > _LAST_DATE, _LATE_DATES)
        .otherwise(date.cast("string"))
    )


def iso_to_partition_date(date: str) -> str:
    """Return the partition date of an ISO date, consistent with :func:`to_partition_date`."""
    return (
        _EARLY_DATES
        if date < _FIRST_DATE
        else _LATE_DATES if date > _LAST_DATE else date
    )


def next_partition_date(stored: str) -> str:
    """Return the partition date after ``stored``; the upper overflow partition maps to itself."""
    overflow_successors = {_EARLY_DATES: _FIRST_DATE, _LATE_DATES: _LATE_DATES}
    return overflow_successors.get(stored) or iso_to_partition_date(
        str(datetime.fromisoformat(stored).date() + timedelta(days=1))
    )


class PartitionHour(NamedTuple):
    """A partition date and an hour number since the epoch; None groups the remaining hours of that date."""

    date: str
    number: int | None


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table during this write, so this write was not committed."""


@dataclass(frozen=True)
class Table(ABC):
    """A table with a stored schema. If ``dated_by`` is set, writes are partitioned by that column's UTC date."""

    folder: Folder
    dated_by: str | None = None

    @property
    def writes(self) -> Folder:
        """The folder of committed writes."""
        return self.folder / "writes"

    @property
    def schema(self) -> StructType:
        """The latest schema version, including all applied migrations."""
        versions = self._schemas.children()
        if not versions:
            raise FileNotFoundError(
                f"there is no table at {self.folder.path}; set it up first"
            )
        return StructType.fromJson(
            json.loads(self._schemas.read_note(versions[-1].name))
        )

    @property
    def row_date(self) -> Column:
        """A row's partition date, as an ISO string."""
        return to_partition_date(self.dated_by)

    @property
    def row_hour(self) -> Column:
        """A row's hour number since the epoch."""
        return period_index(self.dated_by, HOUR)

    def create(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist; an existing table is left unchanged."""
        if not self._schemas.children():
            self.writes.create()
            self._store_schema(schema)
        return self

    def add_columns(self, target_schema: StructType) -> list[str]:
        """Add missing columns and return their names. Existing rows read them as null and are not rewritten."""
        schema = self.schema
        # Spark resolves column names case-insensitively, so names that differ only in case would collide.
        existing_types = {field.name.lower(): field.dataType for field in schema}
        for field in target_schema:
            if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
                raise TypeError(
                    f"{self.folder.name}.{field.name} exists with another type"
                )
        missing_fields = [
            field for field in target_schema if field.name.lower() not in existing_types
        ]
        if missing_fields:
            self._store_schema(StructType([*schema, *missing_fields]))
        return [field.name for field in missing_fields]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. Given ISO ``dates``, files in other partitions are neither listed nor opened."""
        if dates is None:
            return self._scan(self._current())
        if self.dated_by is None:
            raise ValueError(f"{self.folder.name} is not laid out by date")
        overflow_dates = {
            date for date in dates if not _FIRST_DATE <= date <= _LAST_DATE
        }
        partition_names = {
            f"{DATE_PARTITION_COLUMN}={iso_to_partition_date(date)}" for date in dates
        }
        df = self._scan(
            [
                partition
                for partition in _list_date_partitions(self._current())
                if partition.name in partition_names
            ]
        )
        if overflow_dates and overflow_dates.isdisjoint([_EARLY_DATES, _LATE_DATES]):
            return df.filter(utc_date(self.dated_by).cast("string").isin(*dates))
        return df

    def read_with_date(self, dates: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but add a ``utc_date`` column that supports partition pruning."""
        requested_dates = self.dates() if dates is None else set(dates)
        in_range_dates = {
            date for date in requested_dates if _FIRST_DATE <= date <= _LAST_DATE
        }
        # Spark applies filters that depend only on the file path during file listing.
        partition_date = regexp_extract(
            "_metadata.file_path", f"/{DATE_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
        ).cast("date")
        overflow_df = self.read(requested_dates - in_range_dates).withColumn(
            DATE_PARTITION_COLUMN, utc_date(self.dated_by)
        )
        return (
            self.read(in_range_dates)
            .withColumn(DATE_PARTITION_COLUMN, partition_date)
            .union(overflow_df)
        )

    def dates(self) -> set[str]:
        """Return the current partition dates of a date-partitioned table."""
        return {
            partition.name.removeprefix(f"{DATE_PARTITION_COLUMN}=")
            for partition in _list_date_partitions(self._current())
        }

    def superseded(self) -> list[str]:
        """Return the paths that :meth:`read` no longer uses, for a retention policy to expire."""
        current_paths = {folder.path for folder in self._current()}
        return [
            folder.path
            for folder in self._versions()
            if folder.path not in current_paths
        ]

    def count_by_date(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per partition date; the result has at most one entry per calendar day."""
        return dict(df.groupBy(self.row_date).count().collect())

    def count_by_hour(self, df: DataFrame) -> dict[PartitionHour, int]:
        """Like :meth:`count_by_date`, but with separate counts for the hours with the most rows."""
        return {
            hour: n_rows for hour, (n_rows, _) in self.tally_by_hour(df, lit(0)).items()
        }

    def tally_by_hour(
        self, df: DataFrame, value: Column
    ) -> dict[PartitionHour, tuple[int, int]]:
        """Like :meth:`count_by_hour`, but return both the row count and the sum of ``value``."""
        hour = when(
            ~self.row_date.isin(_EARLY_DATES, _LATE_DATES), self.row_hour
        ).alias("hour")
        hourly_df = df.groupBy(self.row_date.alias("date"), hour).agg(
            count("*").alias("n"), F.sum(value).alias("sum")
        )
        # The supported date range limits this window to about a million rows.
        rank = row_number().over(
            Window.partitionBy(isnull("hour")).orderBy(desc("n"), "hour")
        )
        capped_df = hourly_df.withColumn(
            "hour", when(rank <= _MAX_COUNTED_HOURS, col("hour"))
        )
        aggregates = capped_df.groupBy("date", "hour").sum("n", "sum").collect()
        return {
            PartitionHour(date, hour_number): (n_rows, total)
            for date, hour_number, n_rows, total in aggregates
        }

    @property
    def _schemas(self) -> Folder:
        return self.folder / "schema"

    @property
    def _drafts(self) -> Folder:
        return self.folder / "_drafts"

    def _store_schema(self, schema: StructType) -> None:
        self._schemas.write_note(
            f"{len(self._schemas.children()) + 1:04d}.json", schema.json()
        )

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        before_commit: Callable[[Folder], None] | None = None,
    ) -> int:
        previous_writes = self.writes.children()
        if label in map(_get_write_label, previous_writes):
            return 0
        staging_folder, n_rows = self._draft(df)
        if before_commit:
            before_commit(staging_folder)
        if self.writes.children()[-1:] != previous_writes[-1:]:
            raise ConcurrentWriteError(
                f"{self.folder.name} was changed by another job; run this one again"
            )
        self._publish(staging_folder, self._next_number(previous_writes), label)
        return n_rows

    def _draft(self, df: DataFrame, **partition_cols: Column) -> tuple[Folder, int]:
        """Stage ``df``, partitioned by the given columns and by date; return the staging folder and row count."""
        if self.dated_by:
            partition_cols[DATE_PARTITION_COLUMN] = self.row_date
        df = df.to(self.schema).withColumns(partition_cols)
        if self.dated_by:
            # Rebalancing coalesces the small partitions of late pings and splits the skewed current date.
            df = df.hint("rebalance", *partition_cols)
        staging_folder = self._drafts.fresh_child()
        observation = Observation()
        create_writer_without_success_file(
            df.observe(observation, count("*").alias("n"))
        ).partitionBy(*partition_cols).parquet(staging_folder.path)
        return staging_folder, observation.get["n"]

    def _publish(
        self, staging_folder: Folder, write_number: int, label: str | None = None
    ) -> None:
        staging_folder.move_to(
            self.writes / f"{write_number:010d}-{label or uuid.uuid4().hex}"
        )

    def _next_number(self, writes: list[Folder]) -> int:
        return _get_latest_write_number(writes) + 1

    def _labelled(self, label: str) -> list[Folder]:
        return [
            write
            for write in self.writes.children()
            if _get_write_label(write) == label
        ]

    def _versions(self) -> list[Folder]:
        """Return the folders that a later version can supersede."""
        return self.writes.children()

    @abstractmethod
    def _current(self) -> list[Folder]:
        """Return the folders that contain the table's current rows."""

    def _scan(self, folders: list[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))


class SnapshotTable(Table):
    """A table of current state, such as one row per truck; only the latest write is read."""

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Replace the contents with ``df``, which may be derived from this table, and return the rows written."""
        return self._write(df, label)

    def _current(self) -> list[Folder]:
        return self._versions()[-1:]


class DatePartitionedTable(Table):
    """A table whose date partitions are replaced individually; each write has a manifest of retained partitions."""

    def replace_dates(
        self, df: DataFrame, dates: Iterable[str], label: str | None = None
    ) -> int:
        """Replace the partitions present in ``df``, clear the remaining ``dates``, and return the row count."""

        def write_manifest(staging_folder: Folder) -> None:
            replaced_names = {f"{DATE_PARTITION_COLUMN}={date}" for date in dates} | {
                partition.name for partition in staging_folder.children()
            }
            retained_paths = [
                partition.path
                for partition in self._current()
                if partition.name not in replaced_names
            ]
            staging_folder.write_note(
                _RETAINED_PARTITIONS_FILE,
                "\n".join(
                    path.removeprefix(f"{self.writes.path}/") for path in retained_paths
                ),
            )

        return self._write(df, label, write_manifest)

    def read_last_write(self) -> DataFrame:
        """Read the most recently replaced partitions."""
        return self._scan(self.writes.children()[-1:])

    def _versions(self) -> list[Folder]:
        return _list_date_partitions(self.writes.children())

    def _current(self) -> list[Folder]:
        latest_write = self.writes.children()[-1:]
        retained_partitions = [
            self.writes / path
            for write in latest_write
            for path in write.read_note(_RETAINED_PARTITIONS_FILE).splitlines()
        ]
        return retained_partitions + _list_date_partitions(latest_write)


class AppendTable(Table):
    """A table of appended writes that other jobs can consume as a stream."""

    @property
    def kept_from(self) -> str | None:
        """The retention cutoff as an ISO date, if set; all earlier rows have expired."""
        return max((marker.name for marker in self._cutoffs.children()), default=None)

    def keeps(self, timestamp: Column) -> Column:
        """Return whether a timestamp is within the retention period."""
        cutoff_date = self.kept_from
        return (
            timestamp >= lit(f"{cutoff_date}T00:00:00Z").cast("timestamp")
            if cutoff_date
            else lit(True)
        )

    def expire_before(self, date: str) -> None:
        """Atomically expire rows before an ISO date and exclude them from future writes. This is irreversible."""
        if date > (self.kept_from or ""):
            self._cutoffs.write_note(date, "")

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df`` unless this label is already committed, and return the number of rows added."""
        return self._write(self._kept_rows(df), label)

    def append_waves(self, df: DataFrame, wave: Column) -> Iterator[int]:
        """Commit one write per ``wave`` number in ascending order, yielding after each. ``df`` is read once."""
        staging_folder, _ = self._draft(df, wave=wave)
        first_number = self._next_number(self.writes.children())
        for write_number, (wave_number, folder) in enumerate(
            staging_folder.partitions(int), start=first_number
        ):
            self._publish(folder, write_number)
            yield wave_number

    def read_write(self, label: str) -> DataFrame:
        """Read the rows added by the write with this label."""
        return self._scan(self._labelled(label))

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Read the appended rows as a stream, with no ordering guarantee."""
        reader = create_file_stream_reader(self.folder.spark).schema(self.schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self.writes.path)

    def backlog(self, max_writes: int | None = None) -> Backlog:
        """Return a backlog that reads the appended rows in batches of whole writes, in commit order."""
        schema = self.schema

        def get_write_name(path: str) -> str:
            return path.rpartition(f"/{self.writes.name}/")[2].partition("/")[0]

        def read_batch(spark: SparkSession, paths: list[str]) -> DataFrame:
            return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

        return Backlog(
            self.writes,
            get_write_name,
            read_batch,
            settings.get_table_batch_bytes(self.folder.spark),
            max_writes,
        )

    def compact(
        self, target_file_bytes: int, sort_by: Iterable[str], all_dates: bool = False
    ) -> None:
        """Compact the partitions with new writes, or ``all_dates``, into files of about ``target_file_bytes``.

        Compacted files are stored outside ``writes``, the log that streams consume, so streams do not
        reprocess their rows.
        """
        self.rewrite(
            self.dates() if all_dates else (), lambda df: df, target_file_bytes, sort_by
        )

    def rewrite(
        self,
        dates: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        target_file_bytes: int,
        sort_by: Iterable[str],
    ) -> None:
        """Compact ``dates`` and the partitions with new writes, applying ``transform`` to their rows.

        ``transform`` may drop any rows and add rows for those dates. Neither change is visible to streams.
        """
        if target_file_bytes < 1:
            raise ValueError("file_bytes must be positive")
        compactions = self._compacted.children()
        pending_writes = self._writes_after(compactions)
        pending_folders = self._kept_folders(pending_writes)
        affected_names = {
            partition.name for partition in _list_date_partitions(pending_folders)
        } | {f"{DATE_PARTITION_COLUMN}={date}" for date in dates}
        if not affected_names:
            return
        stale_partitions = [
            partition
            for partition in _get_latest_partitions(_list_date_partitions(compactions))
            if partition.name in affected_names
        ]
        n_files = max(
            1,
            math.ceil(
                sum(
                    folder.usage().n_bytes
                    for folder in stale_partitions + pending_folders
                )
                / target_file_bytes
            ),
        )
        staging_folder = self._drafts.fresh_child()
        order = [DATE_PARTITION_COLUMN, *sort_by]
        repartitioned_df = self._deal_into_files(
            transform(self._scan(stale_partitions + pending_folders)), n_files, order
        )
        create_writer_without_success_file(
            repartitioned_df.sortWithinPartitions(*order)
        ).partitionBy(DATE_PARTITION_COLUMN).parquet(staging_folder.path)
        # A partition that is now empty still needs a folder to supersede its previous version.
        for partition in stale_partitions:
            (staging_folder / partition.name).create()
        compaction_number = (
            int(_get_write_label(compactions[-1])) + 1 if compactions else 1
        )
        staging_folder.move_to(
            self._compacted.create()
            / f"{_get_latest_write_number(compactions + pending_writes):010d}-{compaction_number:06d}"
        )

    @property
    def _compacted(self) -> Folder:
        """The parent folder of all compactions, each numbered after the last write it covers."""
        return self.folder / "compacted"

    @property
    def _cutoffs(self) -> Folder:
        return self.folder / "cutoffs"

    def _kept_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.keeps(col(self.dated_by))) if self.kept_from else df

    def _kept_folders(self, folders: list[Folder]) -> list[Folder]:
        if cutoff_date := self.kept_from:
            return [
                partition
                for partition in _list_date_partitions(folders)
                if partition.name
                >= f"{DATE_PARTITION_COLUMN}={iso_to_partition_date(cutoff_date)}"
            ]
        return folders

    def _scan(self, folders: list[Folder]) -> DataFrame:
        return self._kept_rows(super()._scan(folders))

    def _next_number(self, writes: list[Folder]) -> int:
        # Include compactions, because the writes they cover may have since been expired.
        return super()._next_number(writes + self._compacted.children())

    def _deal_into_files(
        self, df: DataFrame, n_files: int, order: list[str]
    ) -> DataFrame:
        df = df.withColumn(DATE_PARTITION_COLUMN, self.row_date)
        rows_per_date = self.count_by_date(df).values() if n_files > 1 else []
        if max(rows_per_date, default=0) * n_files > sum(rows_per_date):
            return df.repartitionByRange(n_files, *order)
        # Every date fits in a single file.
        return df.repartition(
            max(n_files, settings.get_shuffle_partitions(self.folder.spark)),
            DATE_PARTITION_COLUMN,
        )

    def _writes_after(self, compactions: list[Folder]) -> list[Folder]:
        last_compacted_number = _get_latest_write_number(compactions)
        return [
            write
            for write in self.writes.children()
            if _get_write_number(write) > last_compacted_number
        ]

    def _versions(self) -> list[Folder]:
        log_partitions = (
            _list_date_partitions(self.writes.children()) if self.kept_from else []
        )
        retained_paths = {
            partition.path for partition in self._kept_folders(log_partitions)
        }
        return _list_date_partitions(self._compacted.children()) + [
            partition
            for partition in log_partitions
            if partition.path not in retained_paths
        ]

    def _current(self) -> list[Folder]:
        compactions = self._compacted.children()
        return self._kept_folders(
            _get_latest_partitions(_list_date_partitions(compactions))
            + self._writes_after(compactions)
        )


def _get_write_number(write: Folder) -> int:
    return int(write.name.partition("-")[0])


def _get_write_label(write: Folder) -> str:
    return write.name.partition("-")[2]


def _get_latest_write_number(writes: Iterable[Folder]) -> int:
    return max(map(_get_write_number, writes), default=0)


def _list_date_partitions(folders: Iterable[Folder]) -> list[Folder]:
    """List the date partitions, given folders that are either partitions or their direct parents."""
    partition_groups = (
        [folder] if folder.name.startswith(DATE_PARTITION_COLUMN) else folder.children()
        for folder in folders
    )
    return [partition for partitions in partition_groups for partition in partitions]


def _get_latest_partitions(partitions: Iterable[Folder]) -> list[Folder]:
    return list({partition.name: partition for partition in partitions}.values())
