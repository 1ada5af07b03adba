"""Parquet folders bucketed and sorted by a join key, so that only the other side of a join is shuffled."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pingtrail import settings
from pingtrail.sources.folders import Folder
from pingtrail.sources.scratch import create_writer_without_success_file

_BUCKET_COUNT_FILE = "_buckets"


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: ``count`` hash buckets on the column ``key``, with each file sorted by that column."""

    key: str
    count: int

    @classmethod
    def noted_in(cls, folder: Folder, key: str) -> "Buckets":
        """Load a folder's immutable bucket spec, initializing a new folder with one bucket per shuffle partition."""
        if not (folder / _BUCKET_COUNT_FILE).exists():
            folder.create().write_note(
                _BUCKET_COUNT_FILE, str(settings.get_shuffle_partitions(folder.spark))
            )
        return cls(key, int(folder.read_note(_BUCKET_COUNT_FILE)))

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write the rows to a new folder, one file per bucket."""
        writer = (
            create_writer_without_success_file(df.repartition(self.count, self.key))
            .bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder.uri)

    def read(self, spark: SparkSession, folder: Folder, schema_ddl: str) -> DataFrame:
        """Read a folder recursively as a bucketed table with the given DDL schema."""
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION :path",
                args={"path": folder.uri},
            )
            return spark.table(table_name)


class BucketedKeyTable:
    """A growing set of strings in the column ``key``, bucketed so that lookups never shuffle the stored keys."""

    def __init__(self, folder: Folder, key: str) -> None:
        self._folder = folder
        self._buckets = Buckets.noted_in(folder, key)

    def read(self) -> DataFrame:
        """Read the stored keys. Keys added more than once may appear as duplicates."""
        return self._buckets.read(
            self._folder.spark, self._generation(), f"{self._buckets.key} string"
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, using a sort-merge anti join to keep keys on the executors.

        Without the hint, Spark plans by compressed file size and may collect and broadcast all keys on every lookup.
        """
        return df.join(
            self.read().hint("merge"), self._buckets.key, "left_anti"
        ).select(*df.columns)

    def add(self, df: DataFrame) -> None:
        """Atomically append the keys in ``df``."""
        staging = self._folder.fresh_child("_")
        self._buckets.write(df.select(self._buckets.key), staging)
        staging.move_to(self._generation().fresh_child())

    def compact(self) -> None:
        """Compact the keys into one file per bucket. The old files stay in use until compaction completes."""
        if len(self._generation().children()) > 1:
            self._replace(self.read())

    def forget(self, df: DataFrame) -> None:
        """Delete the keys in ``df`` by rewriting the table, as in :meth:`compact`."""
        self._replace(self.read().join(df, self._buckets.key, "left_anti"))

    def _replace(self, keys: DataFrame) -> None:
        current_generation = self._generation()
        staging = self._folder.fresh_child("_")
        self._buckets.write(keys.distinct(), staging / "compacted")
        staging.move_to(self._folder / f"{int(current_generation.name) + 1:06d}")

    def _generation(self) -> Folder:
        """Return the current generation's folder, which holds the latest compaction and all later appends."""
        return (self._folder.children() or [(self._folder / f"{0:06d}").create()])[-1]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it deletes no files.
    """
    table_name = f"pingtrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
