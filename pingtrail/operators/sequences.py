"""Time-ordered window operations that avoid shuffling all of a key's rows to one task.

A window partitioned by truck would send a truck's whole history to a single task. These operators
partition by key and time slice instead. State that crosses slice boundaries is computed from one or
two rows per slice, so its size is bounded by the time range regardless of how often a truck reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from pingtrail import settings
from pingtrail.functions.instants import period_index, seconds_between, add_seconds
from pingtrail.operators.sizes import find_skewed_keys

# Kept in the output so that downstream operators can reuse the partitioning.
SLICE_COLUMN = "time_slice"


@dataclass(frozen=True)
class TimeSlicing:
    """Splits timelines into periods of ``seconds``, and a key's skewed (``crowded``) periods into one-second slices.

    Timestamps are unique within a key and have microsecond precision, so a second has at most a million rows.
    Operators detect skew in their own input unless a slicing is passed. When that input is expensive
    to compute, pass a slicing fitted on the stored pings.
    """

    seconds: int
    crowded: Sequence[int] = ()

    @classmethod
    def even(cls, spark: SparkSession) -> TimeSlicing:
        """Return a uniform slicing for data that cannot be skewed, such as one row per truck and ingestion run."""
        return cls(settings.get_slice_seconds(spark))

    @classmethod
    def fitting(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        seconds: int | None = None,
    ) -> TimeSlicing:
        """Return a slicing that subdivides the periods in which a key exceeds the per-task row limit."""
        spark = df.sparkSession
        seconds = seconds or settings.get_slice_seconds(spark)
        skewed_keys = find_skewed_keys(
            df,
            [*keys, period_index(time_col, seconds)],
            settings.get_rows_per_task(spark),
        )
        # Work per slice is linear, so a slice with under 1/10,000 of all rows will not be a straggler.
        return cls(
            seconds,
            (
                [key_hash for key_hash, _ in skewed_keys.largest().collect()]
                if skewed_keys
                else ()
            ),
        )

    def of(self, keys: Sequence[str], time_col: str) -> Column:
        """Return the row's slice id, which is non-decreasing over time within a key."""
        period = period_index(time_col, self.seconds)
        if not self.crowded:
            return period
        is_skewed = xxhash64(*keys, period).isin(self.crowded)
        return when(is_skewed, period_index(time_col, 1)).otherwise(
            period * self.seconds
        )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    within: int | None = None,
    slicing: TimeSlicing | None = None,
) -> DataFrame:
    """Add ``previous_<name>`` for ``time_col`` and ``columns``, taken from the key's preceding row.

    Timestamps must be unique within a key. With ``within``, a row more than that many seconds earlier
    is ignored. Rows that close to the end of a slice can then be replicated into the next one,
    which takes a single scan and a single shuffle.
    """
    slicing = slicing or TimeSlicing.fitting(df, keys, time_col)
    own_slice = slicing.of(keys, time_col)
    if within is not None and within <= slicing.seconds and not slicing.crowded:
        target_slices = sequence(
            own_slice, period_index(add_seconds(time_col, within), slicing.seconds)
        )
        padded = df.withColumn(SLICE_COLUMN, explode(target_slices))
    else:
        padded = _with_boundary_rows(
            df.withColumn(SLICE_COLUMN, own_slice),
            keys,
            time_col,
            columns,
            ["previous"],
        )
    lagged = _with_slice_neighbours(
        padded, keys, time_col, columns, ["previous"]
    ).filter(col(SLICE_COLUMN) == own_slice)
    if within is None:
        return lagged
    within_lookback = seconds_between(f"previous_{time_col}", time_col) <= within
    lag_cols = [f"previous_{name}" for name in (time_col, *columns)]
    return lagged.withColumns(
        {name: when(within_lookback, col(name)) for name in lag_cols}
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    slicing: TimeSlicing | None = None,
) -> DataFrame:
    """Add ``previous_<name>`` and ``next_<name>`` for ``time_col`` and ``columns``, with no limit on the time gap."""
    own_slice = (slicing or TimeSlicing.fitting(df, keys, time_col)).of(keys, time_col)
    sides = ["previous", "next"]
    padded = _with_boundary_rows(
        df.withColumn(SLICE_COLUMN, own_slice), keys, time_col, columns, sides
    )
    return _with_slice_neighbours(padded, keys, time_col, columns, sides).filter(
        col(SLICE_COLUMN) == own_slice
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    name: str,
    initial: DataFrame | None = None,
    slicing: TimeSlicing | None = None,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the key's preceding rows and its ``initial`` row.

    Timestamps must not be null, and must be unique among a key's rows with a non-null value. On equal
    timestamps, rows with a null value sort last.
    """
    sliced = df.withColumn(
        SLICE_COLUMN,
        (slicing or TimeSlicing.fitting(df, keys, time_col)).of(keys, time_col),
    )
    slice_maxima = sliced.groupBy(*keys, SLICE_COLUMN).agg(F.max(value).alias(value))
    if initial is not None:
        slice_maxima = slice_maxima.unionByName(
            initial.select(*keys, value), allowMissingColumns=True
        )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    # Carry-over rows have a null timestamp, so each sorts first in its slice.
    carry_over = slice_maxima.withColumn(
        value,
        F.max(value).over(preceding_window.partitionBy(*keys).orderBy(SLICE_COLUMN)),
    )
    slice_window = preceding_window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        time_col, col(value).isNull()
    )
    return (
        sliced.unionByName(
            carry_over.filter(col(value).isNotNull()), allowMissingColumns=True
        )
        .withColumn(name, F.max(value).over(slice_window))
        .filter(col(time_col).isNotNull())
        .drop(SLICE_COLUMN)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], time_col: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive running sum of ``value`` per key. Timestamps must be unique per key."""
    sliced = df.withColumn(
        SLICE_COLUMN, TimeSlicing.fitting(df, keys, time_col).of(keys, time_col)
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(F.sum(value).alias(value))
    # Carry-over rows have a null timestamp, so each sorts first in its slice.
    carry_over = slice_totals.withColumn(
        value,
        F.sum(value).over(running_window.partitionBy(*keys).orderBy(SLICE_COLUMN))
        - col(value),
    )
    return (
        sliced.unionByName(carry_over, allowMissingColumns=True)
        .withColumn(
            name,
            F.sum(value).over(
                running_window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
            ),
        )
        .filter(col(time_col).isNotNull())
        .drop(SLICE_COLUMN)
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from: str,
    slicing: TimeSlicing | None = None,
) -> DataFrame:
    """Join each fact to the attributes of its key's latest version at or before its ``time_col``.

    A key has one version per ``valid_from``; a null ``valid_from`` means no lower bound. Facts and
    versions are merged in time order, so the cost scales with the sum of their sizes, not the product.
    """
    payload_cols = [
        name for name in versions.columns if name not in (*keys, valid_from)
    ]
    version_structs = versions.select(
        *keys,
        col(valid_from).alias(time_col),
        struct(valid_from, *payload_cols).alias("_version"),
    )
    resolved = with_preceding_max(
        facts.unionByName(
            version_structs.filter(col(time_col).isNotNull()), allowMissingColumns=True
        ),
        keys,
        time_col,
        value="_version",
        name="_in_force",
        initial=version_structs.filter(col(time_col).isNull()),
        slicing=slicing or TimeSlicing.fitting(facts, keys, time_col),
    )
    effective_cols = [col("_in_force")[name].alias(name) for name in payload_cols]
    return resolved.filter(col("_version").isNull()).select(
        *facts.columns, *effective_cols
    )


def first_in_chain(name: str) -> Column:
    """Return the value from the chain's first interval, as a measure for :func:`merge_chains`."""
    return min_by(name, "end_ts")


def last_in_chain(name: str) -> Column:
    """Return the value from the chain's last interval, as a measure for :func:`merge_chains`."""
    return max_by(name, "end_ts")


def merge_chains(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each maximal chain of contiguous intervals, where every ``start_ts`` equals the previous ``end_ts``.

    ``intervals`` must have the slice of their ``end_ts``, as set by :func:`with_previous`. ``measures``
    maps columns to aggregates that can be reapplied to partial results, such as sum or max.
    Chains are merged within each slice first; only a slice's first and last chains are merged across slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("end_ts")
    previous_end = lag("end_ts").over(slice_window)
    next_end = lead("end_ts").over(slice_window)
    starts_chain = when(col("start_ts") == previous_end, 0).otherwise(1)
    aggregates = {
        "start_ts": first_in_chain,
        "end_ts": F.max,
        "_at_edge": F.max,
        **measures,
    }

    def merge_within_slices(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(
                {
                    "_opens": starts_chain,
                    "_at_edge": previous_end.isNull() | next_end.isNull(),
                }
            )
            .withColumn(
                "_chain",
                F.sum("_opens").over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*keys, SLICE_COLUMN, "_chain")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        )

    partial_chains = merge_within_slices(intervals).withColumn(
        SLICE_COLUMN, when(~col("_at_edge"), col(SLICE_COLUMN))
    )
    return merge_within_slices(partial_chains).select(
        *keys, "start_ts", "end_ts", *measures
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans from ``start_ts`` to ``end_ts`` that overlap or are at most ``gap_seconds`` apart.

    All spans of a key go into one window partition, so reduce them with :func:`preaggregate_spans` first.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_span = when(
        seconds_between(max_previous_end, "start_ts") <= gap_seconds, 0
    ).otherwise(1)
    with_span_id = spans.withColumn("_opens", starts_span).withColumn(
        "_span", F.sum("_opens").over(key_window)
    )
    return _combine_spans(with_span_id, keys, col("_span"), sum_cols)


def preaggregate_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Combine the spans that start in the same period of ``gap_seconds``, which would be merged anyway.

    This is a plain aggregation that leaves at most one span per key and period.
    """
    return _combine_spans(spans, keys, period_index("start_ts", gap_seconds), sum_cols)


def _combine_spans(
    spans: DataFrame, keys: Sequence[str], group_id: Column, sum_cols: Sequence[str]
) -> DataFrame:
    aggregates = {"start_ts": F.min, "end_ts": F.max, **dict.fromkeys(sum_cols, F.sum)}
    combined = spans.groupBy(*keys, group_id).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    return combined.select(*keys, *aggregates)


def _with_boundary_rows(
    sliced: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    sides: Sequence[str],
) -> DataFrame:
    """Pad each slice with the boundary row of the nearest non-empty slice on each of the given sides."""
    boundary_agg_fns = {"previous": max_by, "next": min_by}
    target_slice_fns = {"previous": lead, "next": lag}

    def get_boundary_row(side: str) -> Column:
        return struct(
            *(
                boundary_agg_fns[side](name, time_col).alias(name)
                for name in (time_col, *columns)
            )
        ).alias(side)

    boundaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(*map(get_boundary_row, sides))
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    shifted_rows = array(
        *(
            col(side).withField(
                SLICE_COLUMN, target_slice_fns[side](SLICE_COLUMN).over(key_window)
            )
            for side in sides
        )
    )
    padding = boundaries.select(*keys, shifted_rows.alias("loans")).select(
        *keys, inline("loans")
    )
    return sliced.unionByName(
        padding.filter(col(SLICE_COLUMN).isNotNull()), allowMissingColumns=True
    )


def _with_slice_neighbours(
    padded: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    sides: Sequence[str],
) -> DataFrame:
    """Add lag or lead columns for the given sides, computed within each slice."""
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    offset_fns = {"previous": lag, "next": lead}
    return padded.withColumns(
        {
            f"{side}_{name}": offset_fns[side](name).over(slice_window)
            for side in sides
            for name in (time_col, *columns)
        }
    )
