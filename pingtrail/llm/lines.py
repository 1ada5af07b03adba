"""Line deduplication against an LSM-style index of sorted runs.

The index stores a 128-bit hash of every line seen so far, with the first document that contained it. Each batch's
hashes are anti-joined against every run with a sort-merge join, and the remainder is written as a new run. Runs
share the same bucketing and sort order, so only the batch is shuffled. When a level reaches ``fanout`` runs, they
are compacted into one run at the next level, which keeps the run count logarithmic in the number of batches.
"""

import re
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from pingtrail import settings
from pingtrail.llm.documents import (
    DOCUMENT_KEY,
    ascii_lower,
    select_keyed_texts,
    text_or_empty,
    with_findings,
)
from pingtrail.llm.texts import WHITESPACE
from pingtrail.sources.buckets import Buckets
from pingtrail.sources.folders import Folder
from pingtrail.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)

_RUN_SCHEMA = "line_hash binary, doc long, batch long"
_RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)")
# Without this, Spark re-sorts each bucket even though it consists of a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """A run of the hashes added by batches ``first`` through ``last``, after ``level`` compactions."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first}-{self.last}"


class LineIndex:
    """An index of previously seen lines, persisted in a folder across jobs. Supports one writer at a time.

    Runs are written atomically. Compacted runs remain in the folder but are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3) -> None:
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        self._spark, self._fanout = spark, fanout
        self._folder = Folder.at(spark, path)
        self._buckets = Buckets.noted_in(self._folder, "line_hash")

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        stored_runs = [
            SortedRun(*map(int, _RUN_NAME.fullmatch(child.name).groups()))
            for child in self._folder.children()
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each ``line_hash`` that is not in the index, with the lowest ``doc`` that contains it."""
        first_occurrences = lines.groupBy("line_hash").agg(F.min("doc").alias("doc"))
        for run in self.runs():
            first_occurrences = first_occurrences.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return first_occurrences

    def add(self, lines: DataFrame, batch: int) -> DataFrame:
        """Store and return the :meth:`unseen` hashes of a batch. Batch numbers must be increasing.

        This is idempotent: adding a stored batch returns the same result without writing, so failed jobs can be rerun.
        """
        if all(run.last < batch for run in self.runs()):
            self._compact()
            self._write(
                self.unseen(lines).withColumn("batch", lit(batch).cast("long")),
                SortedRun(0, batch, batch),
            )
        for run in self.runs():
            if run.first <= batch <= run.last:
                return self._read(run).filter(col("batch") == batch).drop("batch")
        raise ValueError(f"batch {batch} comes after a batch with a greater number")

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self._fanout :]) == self._fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            merged_run = SortedRun(
                latest_runs[0].level + 1, latest_runs[0].first, latest_runs[-1].last
            )
            self._write(
                reduce(DataFrame.union, map(self._read, latest_runs)), merged_run
            )

    def _read(self, run: SortedRun) -> DataFrame:
        return self._buckets.read(self._spark, self._folder / run.name, _RUN_SCHEMA)

    def _write(self, df: DataFrame, run: SortedRun) -> None:
        staging_folder = self._folder.fresh_child("_")
        with settings.override_conf(self._spark, _SORTED_BUCKET_SCAN_CONF):
            self._buckets.write(df, staging_folder)
        staging_folder.move_to(self._folder / run.name)


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch: int, min_chars: int = 10
) -> DataFrame:
    """Drop lines seen in an earlier batch or an earlier document of this batch, and add new lines to the index.

    Texts are split on line feeds. Comparison ignores ASCII case and leading and trailing ASCII whitespace.
    Lines shorter than ``min_chars`` are always kept, and the lowest id containing a line keeps all its copies.
    Replaces ``text``, which may become empty, and adds ``n_lines`` (1 for an empty text) and ``n_dropped``.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    duplicates = materialize(_find_duplicate_lines(lines, index.add(lines, batch)))
    release_materialized(lines)
    return with_findings(docs, duplicates, _remove_lines)


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, n_batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Deduplicate a whole corpus as in :func:`dedup_batch`, loading a new index in ``n_batches`` id ranges.

    Each line is kept only in the lowest-id document that contains it, regardless of ``n_batches`` and ``fanout``.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    folder = create_scratch_folder(docs.sparkSession)
    index = LineIndex(docs.sparkSession, folder.path, fanout)
    split_points = lines.approxQuantile(
        "doc", [i / n_batches for i in range(n_batches)], 0.01
    )[1:]
    bounds = sorted({-(2**63), 2**63, *map(int, split_points)})
    first_occurrences = [
        index.add(lines.filter(col("doc").between(start, end - 1)), batch)
        for batch, (start, end) in enumerate(pairwise(bounds))
    ]
    duplicates = materialize(
        _find_duplicate_lines(lines, reduce(DataFrame.union, first_occurrences))
    )
    release_materialized(lines)
    folder.remove()
    return with_findings(docs, duplicates, _remove_lines)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    stripped = btrim("line", lit(WHITESPACE.decode()))
    line_hash = unhex(substring(sha2(ascii_lower(stripped), 256), 1, 32))
    return lines.filter(length(stripped) >= min_chars).select(
        *DOCUMENT_KEY, "line_no", line_hash.alias("line_hash")
    )


def _find_duplicate_lines(lines: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the sorted line numbers of the duplicate lines in each document.

    Including ``doc`` in the join key avoids skew from common lines, such as one found in a third of all documents.
    """
    duplicates = lines.join(first_occurrences, ["line_hash", "doc"], "left_anti")
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )


def _remove_lines(duplicates: Column) -> Column:
    dropped_line_nos = coalesce(duplicates["line_nos"], array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        # Slicing between the dropped lines takes linear time, whereas a lookup per line would be quadratic.
        lower_bounds = array_prepend(dropped_line_nos, -1)
        upper_bounds = array_append(dropped_line_nos, size(lines))
        retained_slices = zip_with(
            lower_bounds,
            upper_bounds,
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )
        return struct(
            array_join(flatten(retained_slices), "\n").alias("text"),
            size(lines).cast("long").alias("n_lines"),
            size(dropped_line_nos).cast("long").alias("n_dropped"),
        )

    return transform(array(split(text_or_empty(), "\n")), rebuild_text)[0]
