"""Environments: isolated sets of tables, landing files and streaming checkpoints under one root."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from pingtrail.operators.pings import deduplicate_by_instant
from pingtrail.schemas import GPS_FIX
from pingtrail.sources.folders import Folder
from pingtrail.sources.tables import AppendTable, SnapshotTable, Table

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class StorageArea:
    """Tables and the checkpoints of the streams that write them, co-located so they are always reset together."""

    folder: Folder

    def table(self, name: str) -> Folder:
        """Return a table's storage location."""
        return self.folder / "tables" / name

    def progress(self, stage: str) -> Folder:
        """Return a streaming stage's checkpoint location."""
        return self.folder / "progress" / stage


@dataclass(frozen=True)
class Environment:
    """A deployment such as dev, test or prod. Each job reads and writes only the environment it is given.

    The ``base`` area holds source data: the raw table and the roster. The history and all downstream
    tables belong to a numbered build, which a replay replaces in full.
    """

    folder: Folder
    landing: Folder
    pinned_build: int | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str, landing: str | None = None
    ) -> Environment:
        """Open the environment at ``<root>/<name>``. The landing folder defaults to its ``landing`` subfolder."""
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"an environment's name must be one plain word, not {name!r}"
            )
        if not root.strip() or (landing is not None and not landing.strip()):
            raise ValueError("the root and landing folders must not be empty")
        folder = Folder.at(spark, root) / name
        return cls(
            folder, folder / "landing" if landing is None else Folder.at(spark, landing)
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by this environment's jobs."""
        return self.folder.spark

    @property
    def name(self) -> str:
        """The environment's name."""
        return self.folder.name

    @property
    def base(self) -> StorageArea:
        """The storage area that is preserved across replays."""
        return StorageArea(self.folder)

    @property
    def build_no(self) -> int:
        """The active build number, which is 0 until the first replay."""
        if self.pinned_build is not None:
            return self.pinned_build
        return max(
            (int(marker.name) for marker in self._released.children()), default=0
        )

    @property
    def build(self) -> StorageArea:
        """The storage area for the history and its downstream tables."""
        return StorageArea(self.folder / "builds" / f"{self.build_no:04d}")

    @property
    def raw(self) -> AppendTable:
        """The bronze table of all landed records, as ingested."""
        return AppendTable(self.base.table("bronze_pings"))

    @property
    def roster(self) -> SnapshotTable:
        """The reference table of truck details."""
        return SnapshotTable(self.base.table("truck_details"))

    @property
    def history(self) -> AppendTable:
        """The silver table of valid, deduplicated pings, partitioned by event date."""
        return AppendTable(self.build.table("silver_pings"), dated_by="event_ts")

    @property
    def positions(self) -> SnapshotTable:
        """The gold table of each truck's current position."""
        return SnapshotTable(self.build.table("gold_truck_positions"))

    @property
    def core_tables(self) -> list[Table]:
        """The four tables that setup creates."""
        return [self.raw, self.history, self.roster, self.positions]

    @property
    def run_log(self) -> Folder:
        """The folder that holds a log record for each stage run."""
        return self.folder / "runs"

    @property
    def uses_event_ids(self) -> bool:
        """Whether pings are keyed by event id, allowing multiple pings per truck and timestamp."""
        return "event_id" in self.history.schema.names

    def pings(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the history for reporting, deduplicated by truck and timestamp and optionally limited to ``dates``."""
        return deduplicate_by_instant(self.history.read(dates))

    def fix_columns(self, *extra_cols: str) -> list[str]:
        """Return the GPS fix columns plus ``extra_cols``, or all history columns if events can share a timestamp."""
        return (
            self.history.schema.names
            if self.uses_event_ids
            else [*GPS_FIX.names, *extra_cols]
        )

    def register_views(self, dates: Collection[str] | None = None) -> None:
        """Register the current snapshot of each core table as a Spark SQL temporary view.

        To limit the history, pass ``dates`` or filter on the ``utc_date`` column added to its view.
        """
        for table in self.core_tables:
            df = table.read_with_date(dates) if table.dated_by else table.read()
            df.createOrReplaceTempView(table.folder.name)

    def next_build(self) -> Environment:
        """Return a copy of this environment pinned to the next build. Other readers still see the current build."""
        return replace(self, pinned_build=self.build_no + 1)

    def release_build(self) -> None:
        """Publish this build as the active one by writing its release marker."""
        self._released.write_note(f"{self.build_no:04d}", "")

    @property
    def _released(self) -> Folder:
        return self.folder / "builds" / "released"
