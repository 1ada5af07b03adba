"""Exact ranks and order statistics in groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from pingtrail.functions.instants import floor_div
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import materialize

# Bits resolved per radix selection step, which bounds the number of rows in any window partition.
DIGIT_BITS = 20

# Maps a group size to a 1-based rank.
Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return a function giving the smallest rank with at least ``percent`` percent of the group at or below it."""
    return lambda size: floor_div(size * percent + 99, 100)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    weight: Column | int = 1,
) -> DataFrame:
    """Return the exact value of the long column ``value_col`` at each ascending rank per group, ignoring nulls.

    The keys of ``ranks`` name the output columns. Histograms of the values' leading bits locate the bin of
    each rank, and only rows in those bins are refined. The input is scanned twice and never sorted.
    Each row counts ``weight`` times.
    """
    values = df.filter(col(value_col).isNotNull()).select(
        struct(*keys or [lit(0)]).alias("group"),
        col(value_col).alias("bin"),
        lit(weight).alias("n"),
    )
    parent_bin = shiftright("bin", DIGIT_BITS)
    fine_hist = values.groupBy("group", parent_bin.alias("bin")).agg(
        F.sum("n").alias("n")
    )
    coarse_hist = fine_hist.groupBy("group", parent_bin.alias("bin")).agg(
        F.sum("n").alias("n")
    )

    target_ranks = [
        struct(
            lit(name).alias("target"), rank_fn(col("size")).cast("long").alias("rank")
        )
        for name, rank_fn in ranks.items()
    ]
    with_group_size = coarse_hist.withColumn(
        "size", F.sum("n").over(Window.partitionBy("group"))
    )
    coarse_bins = _find_rank_bins(
        with_group_size.select("group", "bin", "n", inline(array(*target_ranks)))
    )
    fine_bins = materialize(
        _find_rank_bins(
            fine_hist.withColumn("parent", parent_bin).join(
                coarse_bins, ["group", "parent"]
            )
        )
    )
    candidates = join_lookup(
        values.withColumn("parent", parent_bin),
        fine_bins,
        ["group", "parent"],
        ["bin"],
        "inner",
    )
    rank_values = _find_rank_bins(
        candidates.groupBy("group", "target", "rank", "bin").agg(F.sum("n").alias("n"))
    )
    pivot_exprs = [
        F.max(when(col("target") == name, col("parent"))).alias(name) for name in ranks
    ]
    return (
        rank_values.groupBy("group")
        .agg(*pivot_exprs)
        .select(*(f"group.{key}" for key in keys), *ranks)
    )


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of a long column per group, averaging the two middle values for an even count."""
    middle_ranks = {
        "low": lambda size: floor_div(size + 1, 2),
        "high": lambda size: floor_div(size, 2) + 1,
    }
    middle_values = values_at_ranks(df, keys, value_col, middle_ranks)
    return middle_values.select(*keys, ((col("low") + col("high")) / 2).alias("median"))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by the long column ``order``, which must be unique within a key.

    Rows are numbered within blocks of ``order``, and each block is offset by the row count of the
    preceding blocks. Keys must not be null.
    """
    with_block = df.withColumn("_block", shiftright(order, DIGIT_BITS))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        with_block.groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            (F.sum("count").over(running_window) - col("count")).alias("_offset"),
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    return with_block.join(offsets, [*keys, "_block"]).select(
        *df.columns, (col("_offset") + block_row_number).alias(name)
    )


def _find_rank_bins(histogram: DataFrame) -> DataFrame:
    """Return the bin containing each target rank, as ``parent``, and the rank within that bin."""
    running_window = (
        Window.partitionBy("group", "target")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_in_bin = col("rank") - (F.sum("n").over(running_window) - col("n"))
    return (
        histogram.withColumn("rank", rank_in_bin)
        .filter(col("rank").between(1, col("n")))
        .select("group", "target", "rank", col("bin").alias("parent"))
    )
