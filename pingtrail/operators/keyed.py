"""Per-key operators: deduplication, latest record per key, and three merge strategies."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, row_number, struct


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the minimum row by ``order`` for each key, with any additional ``aggs``.

    Partial aggregation before the shuffle limits even a heavily skewed key to one row per task.
    The remaining columns break ties, so the result is deterministic.
    """
    return _select_row_per_key(F.min, df, keys, order, aggs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the maximum row by ``order`` for each key. See :func:`min_row_per_key`."""
    return _select_row_per_key(F.max, df, keys, order, aggs)


def latest_position_per_key(
    pings: DataFrame, keys: Sequence[Column | str] = ("truck_id",), *aggs: Column
) -> DataFrame:
    """Return the coordinates and timestamp of the latest ping for each key, with any additional ``aggs``.

    ``event_ts`` must be unique per key, as it is in the history table. This allows a hash aggregate
    over primitive types, whereas :func:`max_row_per_key` requires a sort.
    """
    return pings.groupBy(*keys).agg(
        max_by("latitude", "event_ts").alias("latitude"),
        max_by("longitude", "event_ts").alias("longitude"),
        F.max("event_ts").alias("event_ts"),
        *aggs,
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows by ``order`` for each key, with a 1-based rank in ``rank_col``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``k`` rows per key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def filter_new_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not already stored, for insert-if-absent writes."""
    return incoming.join(stored.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching stored rows, insert new ones and keep the rest. ``incoming`` must have one row per key."""
    return filter_new_rows(incoming, stored, keys).unionByName(
        incoming.select(*stored.columns)
    )


def upsert_newer(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Like :func:`upsert`, but replace a stored row only if the incoming ``version`` is strictly greater.

    A null version is treated as older than any other.
    """
    candidates = stored.withColumn("_stored", lit(True)).unionByName(
        incoming.select(*stored.columns, lit(False).alias("_stored"))
    )
    return max_row_per_key(candidates, keys, [*version, "_stored"]).drop("_stored")


def add_counts(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum each non-key column by key across the stored and incoming rows."""
    totals = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(incoming).groupBy(*keys).agg(*totals)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row"), *aggs
    )
    return aggregated.selectExpr("*", "_row.*").select(
        *df.columns, *aggregated.columns[len(keys) + 1 :]
    )
