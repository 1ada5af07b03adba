"""Process new files under a folder in bounded batches, in an order independent of batch size.

Spark's built-in rate limits order files by modification time and can split a batch between any two files. The limit
would then affect which duplicate of a ping arrives first, so the stream only lists files and this module batches them.

A stream lists its entire folder on every poll. To reduce that cost, files that arrive together can be committed as a
*delivery*: an immutable folder that exposes only a commit marker to the stream. Its files are listed when it is new.
The marker records their count and size, so a delivery that fits in one batch is listed only once, by the batch reader.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pingtrail import settings
from pingtrail.sources.folders import Folder, StorageUsage

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_DELIVERY = "sealed-delivery-"
_CONTENTS = "_contents"
_SEAL = "seal"
_DELIVERY_NAME = re.compile(rf"{_DELIVERY}[0-9a-f]{{32}}")
# Checkpoint value for a batch that covers its entire micro-batch.
_ALL_FILES = "all"

# Reads the given paths, recursing into folders.
Reader = Callable[[SparkSession, list[str]], DataFrame]


class Batch(NamedTuple):
    """A batch from a file listing, with the files and commit markers it completes and the remaining backlog size."""

    number: int
    rows: DataFrame
    paths: Sequence[str] = ()
    waiting_files: int = 0
    waiting_bytes: int = 0


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for unprocessed files under a folder, regardless of their age."""
    # By default Spark silently ignores files that are a week older than the newest it has seen.
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def commit_delivery(
    parts: Iterable[tuple[str, Folder]],
    usage: StorageUsage,
    target: Folder,
    staging: Folder,
) -> None:
    """Assemble named folders in ``staging`` and commit them to ``target`` as one delivery of total size ``usage``."""
    delivery = staging.fresh_child(_DELIVERY)
    contents = (delivery / _CONTENTS).create()
    for name, part in parts:
        part.move_to(contents / name)
    delivery.write_note(_SEAL, f"{usage.n_files} {usage.n_bytes}")
    delivery.move_to(target / delivery.name)


@dataclass(frozen=True)
class Backlog:
    """The files under a folder, grouped into indivisible *units*, such as all files from one write.

    Units are processed in name order. A batch contains at least one unit and is otherwise limited by ``max_units``
    and ``max_bytes``. Only file metadata is collected to the driver, where Spark already holds it.
    """

    folder: Folder
    unit_of: Callable[[str], str]
    read: Reader
    max_bytes: int
    max_units: int | None = None

    def listing(self) -> DataFrame:
        """Return a stream of the ``path`` and ``length`` of new files, without opening them."""
        spark = self.folder.spark
        view = f"listing_{uuid.uuid4().hex}"
        # A stream always lists files with the configuration of the session that defined it. Define it in a dedicated
        # session, then pass it through a global temp view to the caller's session, which runs it.
        listing_session = spark.newSession()
        for key, value in (
            spark.conf.getAll | settings.get_file_listing_conf(spark)
        ).items() - listing_session.conf.getAll.items():
            listing_session.conf.set(key, value)
        create_file_stream_reader(listing_session).load(
            self.folder.path, format="binaryFile", schema=_FILE_COLUMNS
        ).createGlobalTempView(view)
        try:
            return spark.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            ).select("path", "length")
        finally:
            spark.catalog.dropGlobalTempView(view)

    def batches(self, listing_df: DataFrame, checkpoint: Folder) -> Iterator[Batch]:
        """Split a listing micro-batch into batches, recording each one's boundary in ``checkpoint`` as it starts.

        After a crash, the in-progress batch is replayed unchanged and earlier batches are skipped.
        """
        spark = listing_df.sparkSession
        entries = dict(listing_df.collect())
        if not entries:
            return
        if not (checkpoint / "0").exists() and self._fits_one_batch(entries):
            checkpoint.write_note("0", _ALL_FILES)
        if (checkpoint / "0").exists() and checkpoint.read_note("0") == _ALL_FILES:
            yield Batch(
                0,
                self._open(spark, map(_resolve_marker_path, entries), self.read),
                list(entries),
            )
        else:
            yield from self._cut(spark, entries, checkpoint)

    def count_waiting(self, processed_df: DataFrame) -> int:
        """Count pending rows. Files whose ``path`` or commit marker is in ``processed_df`` are not opened."""
        spark = self.folder.spark

        def list_pending_paths(folders: list[str]) -> list[str]:
            pending_df = self._open(spark, folders, _list_files).join(
                processed_df, "path", "left_anti"
            )
            return [path for path, _ in pending_df.collect()]

        paths = list_pending_paths([self.folder.path])
        if deliveries := [
            _resolve_marker_path(path) for path in paths if _is_commit_marker(path)
        ]:
            paths = [
                path for path in paths if not _is_commit_marker(path)
            ] + list_pending_paths(deliveries)
        return self._open(spark, paths, self.read).count() if paths else 0

    def usage(self) -> StorageUsage:
        """Return the file count and size of all input, processed or not, excluding commit markers.

        If all input is in deliveries, the totals come from their markers without listing the data files.
        """
        children = self.folder.children()
        deliveries = [
            child for child in children if _DELIVERY_NAME.fullmatch(child.name)
        ]
        if deliveries and len(deliveries) == len(children):
            return StorageUsage.total(
                [_get_delivery_usage(delivery) for delivery in deliveries]
            )
        markers = [delivery.read_note(_SEAL) for delivery in deliveries]
        n_files, n_bytes = self.folder.usage()
        return StorageUsage(n_files - len(markers), n_bytes - sum(map(len, markers)))

    def _fits_one_batch(self, entries: dict[str, int]) -> bool:
        def get_size_bytes(path: str) -> int:
            if not _is_commit_marker(path):
                return entries[path]
            return _get_delivery_usage(
                Folder.at(self.folder.spark, path.removesuffix(_SEAL))
            ).n_bytes

        return (
            self.max_units is None
            and sum(map(get_size_bytes, entries)) <= self.max_bytes
        )

    def _cut(
        self, spark: SparkSession, entries: dict[str, int], checkpoint: Folder
    ) -> Iterator[Batch]:
        files_by_unit = defaultdict(dict)
        for path, length in self._unsealed(spark, entries).items():
            files_by_unit[self.unit_of(path)][path] = length
        pending = [files_by_unit[unit] for unit in sorted(files_by_unit)]
        unit_sizes = [sum(files.values()) for files in pending]
        for batch_no in takewhile(lambda _: pending, count()):
            if not (checkpoint / str(batch_no)).exists():
                checkpoint.write_note(str(batch_no), str(self._n_fitting(unit_sizes)))
            n_units = int(checkpoint.read_note(str(batch_no)))
            paths = [path for files in pending[:n_units] for path in files]
            pending, unit_sizes = pending[n_units:], unit_sizes[n_units:]
            if not (checkpoint / str(batch_no + 1)).exists():
                df = self._open(
                    spark,
                    (
                        paths
                        if batch_no or pending
                        else map(_resolve_marker_path, entries)
                    ),
                    self.read,
                )
                yield Batch(
                    batch_no,
                    df,
                    paths if pending else list(entries),
                    sum(map(len, pending)),
                    sum(unit_sizes),
                )

    def _unsealed(self, spark: SparkSession, entries: dict[str, int]) -> dict[str, int]:
        """Return file sizes by path, expanding each commit marker into its delivery's files."""
        file_sizes = {
            path: length
            for path, length in entries.items()
            if not _is_commit_marker(path)
        }
        if deliveries := [
            _resolve_marker_path(path) for path in entries if _is_commit_marker(path)
        ]:
            file_sizes.update(self._open(spark, deliveries, _list_files).collect())
        return file_sizes

    def _open(
        self, spark: SparkSession, paths: Iterable[str], reader: Reader
    ) -> DataFrame:
        with settings.override_conf(spark, settings.get_file_listing_conf(spark)):
            return reader(
                spark, [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
            )

    def _n_fitting(self, unit_sizes: list[int]) -> int:
        running_totals = islice(accumulate(unit_sizes), self.max_units)
        return max(
            1,
            sum(
                1
                for _ in takewhile(
                    lambda total: total <= self.max_bytes, running_totals
                )
            ),
        )


def _get_delivery_usage(delivery: Folder) -> StorageUsage:
    """Return a delivery's file count and size, scanning its contents if a legacy commit marker omits them."""
    marker = delivery.read_note(_SEAL)
    return (
        (delivery / _CONTENTS).usage()
        if marker == _SEAL
        else StorageUsage(*map(int, marker.split()))
    )


def _list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.load(
        folders, format="binaryFile", recursiveFileLookup=True
    ).select("path", "length")


def _is_commit_marker(path: str) -> bool:
    *_, folder, name = path.split("/")
    return name == _SEAL and bool(_DELIVERY_NAME.fullmatch(folder))


def _resolve_marker_path(path: str) -> str:
    """Resolve a commit marker to its delivery's contents folder. Return other paths unchanged."""
    return path.removesuffix(_SEAL) + _CONTENTS if _is_commit_marker(path) else path
