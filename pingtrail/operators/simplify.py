"""Distributed Douglas-Peucker line simplification.

The algorithm recursively splits a line at its farthest point until all points are within tolerance. Each task
processes many short lines at once. A line too long for one task is first split with Spark aggregations, at the same
split points, until every section fits. The result therefore does not depend on the task size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, stack, struct

from pingtrail import settings
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.sizes import find_skewed_keys
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

# Distances equal at this precision are ties, broken in favour of the point nearest the middle of the section.
# This bisects a regular zigzag, whereas picking the first point would split off only one point per iteration.
_TIE_TOLERANCE_DEGREES = 1e-12


def simplify_lines(
    points: DataFrame, keys: Sequence[str], order: str, tolerance: float
) -> DataFrame:
    """Simplify each key's line to within ``tolerance`` degrees and return the retained points, including endpoints.

    Keys must not be null, and ``order`` must be an integer column that is unique within a key.
    """
    sections = points.withColumn("_stretch", F.lit(0))
    skewed_keys = find_skewed_keys(
        points, keys, settings.get_rows_per_task(points.sparkSession)
    )
    if skewed_keys:
        with_salt_counts = skewed_keys.added_to(sections, keys)
        split_dfs = _split_oversized_lines(
            with_salt_counts.filter("n_shares > 1").select(*points.columns),
            keys,
            order,
            tolerance,
        )
        sections = reduce(
            DataFrame.unionByName,
            split_dfs,
            with_salt_counts.filter("n_shares = 1").drop("n_shares"),
        )
    section_keys = [*keys, "_stretch"]
    ordered = sections.repartition(*section_keys).sortWithinPartitions(
        *section_keys, order
    )
    simplified = ordered.mapInArrow(
        partial(_simplify_batches, keys=section_keys, order=order, tolerance=tolerance),
        ordered.schema,
    )
    # Deduplicate the endpoints shared by adjacent sections.
    return (
        simplified.drop("_stretch").dropDuplicates([*keys, order])
        if skewed_keys
        else simplified.drop("_stretch")
    )


def _split_oversized_lines(
    points: DataFrame, keys: Sequence[str], order: str, tolerance: float
) -> Iterator[DataFrame]:
    """Split lines into task-sized sections with both endpoints. Sections within tolerance keep only their endpoints."""
    position = col(order)
    needs_split = col("_is_large") & col("_is_rough")
    vertex = struct(position.alias("place"), "latitude", "longitude")
    first = col("_first.place")
    last = col("_last.place")
    coords = [
        (col(f"{prefix}longitude"), col(f"{prefix}latitude"))
        for prefix in ("", "_first.", "_last.")
    ]
    distance = _distance_to_segment(*coords, F.least, F.greatest, F.sqrt, F.lit)
    sort_key = struct(
        -rint(distance / _TIE_TOLERANCE_DEGREES),
        F.abs(2 * position - first - last),
        vertex.alias("point"),
    )

    endpoints = materialize(
        points.groupBy(*keys).agg(
            F.min(vertex).alias("_first"), F.max(vertex).alias("_last")
        )
    )
    pending = join_lookup(points, endpoints, keys, [order], "inner")
    while True:
        pending = pending.withColumn("_stretch", first)
        section_stats = pending.groupBy(*keys, "_stretch").agg(
            (count("*") > settings.get_rows_per_task(points.sparkSession)).alias(
                "_is_large"
            ),
            (F.max(distance) > tolerance).alias("_is_rough"),
            F.min(sort_key)["point"].alias("_farthest"),
        )
        section_stats, n_to_split = materialize_with_metric(
            section_stats, count_if(needs_split)
        )
        with_stats = join_lookup(
            pending, section_stats, [*keys, "_stretch"], [order], "inner"
        )
        with_stats = materialize(
            with_stats.filter(col("_is_rough") | position.isin(first, last))
        )
        release_materialized(endpoints, section_stats)
        yield with_stats.filter(~needs_split).select(*points.columns, "_stretch")
        if not n_to_split:
            return
        halves = stack(F.lit(2), "_first", "_farthest", "_farthest", "_last").alias(
            "_first", "_last"
        )
        pending = (
            with_stats.filter(needs_split)
            .select(*points.columns, halves)
            .filter(position.between(first, last))
        )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], order: str, tolerance: float
) -> Iterator[pa.RecordBatch]:
    for lines in _rebatch_by_line(batches, keys):
        points = np.array([lines["longitude"].to_numpy(), lines["latitude"].to_numpy()])
        positions = lines[order].to_numpy().astype(np.int64)
        yield from lines.filter(
            _douglas_peucker_mask(
                points, positions, _line_starts(lines, keys), tolerance
            )
        ).to_batches()


def _rebatch_by_line(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no line is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_start := np.flatnonzero(_line_starts(batch, keys))[-1]:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _line_starts(rows: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    is_start = np.arange(len(rows)) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def _douglas_peucker_mask(
    points: np.ndarray, positions: np.ndarray, line_starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. Each pass splits every out-of-tolerance section at its farthest point."""
    keep_mask = line_starts | np.roll(line_starts, -1)
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        offsets = np.flatnonzero(np.diff(pending, prepend=-1) > 1)
        sizes = np.diff(offsets, append=len(pending))
        start_idx = (pending[offsets] - 1).repeat(sizes)
        end_idx = (pending[offsets] + sizes).repeat(sizes)
        coords = points[:, pending], points[:, start_idx], points[:, end_idx]
        distance = _distance_to_segment(*coords, np.minimum, np.maximum, np.sqrt, float)
        exceeds_tolerance = (
            np.maximum.reduceat(distance, offsets).repeat(sizes) > tolerance
        )
        midpoint_offset = np.abs(
            2 * positions[pending] - positions[start_idx] - positions[end_idx]
        )
        split_mask = exceeds_tolerance
        for sort_key in (
            -np.rint(distance / _TIE_TOLERANCE_DEGREES),
            midpoint_offset,
            pending,
        ):
            ranks = np.where(split_mask, sort_key, np.inf)
            split_mask = split_mask & (
                ranks == np.minimum.reduceat(ranks, offsets).repeat(sizes)
            )
        keep_mask[pending[split_mask]] = True
        pending = pending[exceeds_tolerance & ~split_mask]
    return keep_mask


def _distance_to_segment[T](
    point: Sequence[T],
    start: Sequence[T],
    end: Sequence[T],
    least: Callable[[T, T], T],
    greatest: Callable[[T, T], T],
    sqrt: Callable[[T], T],
    lit: Callable[[float], T],
) -> T:
    """Return the planar point-to-segment distance. Spark and NumPy share this code to get bit-identical results."""
    x = point[0] - start[0]
    y = point[1] - start[1]
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    squared_length = greatest(dx * dx + dy * dy, lit(1e-300))
    projection = least(greatest((x * dx + y * dy) / squared_length, lit(0.0)), lit(1.0))
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return sqrt(offset_x * offset_x + offset_y * offset_y)
