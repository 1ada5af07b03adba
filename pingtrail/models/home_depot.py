"""Predict each truck's home depot from the other trucks that visit the same grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    desc,
    explode,
    lit,
    struct,
    transform,
)

from pingtrail.functions.geo import map_cell, point
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import max_row_per_key, top_per_key
from pingtrail.sources.scratch import materialize

# Maps grid resolution (cells per degree) to vote weight. Resolution 0 is a single global cell, so a
# truck that shares no other cell falls back to the fleet's most common depot.
SCALE_WEIGHTS = {100: 1.0, 10: 0.1, 1: 0.01, 0: 1e-9}


def predict_depots(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the roster's ``home_depot`` and a ``predicted_depot`` for every truck with pings.

    Each ping votes for the most common depot among the labelled trucks seen in its cell. The counts
    exclude the truck's own label (leave-one-out), so an incorrect roster entry cannot leak into its
    own prediction. This only requires the top two depots per cell.
    """
    labels = roster.select("truck_id", "home_depot")
    truck_cells = materialize(
        _count_pings_per_cell(pings).join(labels, "truck_id", "left")
    )

    def exclude_own_label(candidate: Column) -> Column:
        is_own_depot = candidate["home_depot"].eqNullSafe(col("home_depot"))
        return candidate.withField(
            "count", candidate["count"] - is_own_depot.cast("long")
        )

    # Down-weight depots with low support: a single supporting truck may be a roster error.
    support = col("favourite.count")
    vote = (col("n_pings") * col("cell.weight") * support / (support + 1)).cast(
        "decimal(28, 12)"
    )
    scores = (
        join_lookup(
            truck_cells,
            _top_depots_per_cell(truck_cells),
            ["cell"],
            ["truck_id"],
            "inner",
        )
        .withColumn("favourite", array_max(transform("leaders", exclude_own_label)))
        .filter(support > 0)
        .groupBy("truck_id", col("favourite.home_depot").alias("predicted_depot"))
        .agg(F.sum(vote).alias("score"))
    )
    trucks = truck_cells.filter(col("cell.weight") == SCALE_WEIGHTS[0]).select(
        "truck_id", "home_depot"
    )
    return trucks.join(
        max_row_per_key(scores, ["truck_id"], ["score"]).drop("score"),
        "truck_id",
        "left",
    )


def _count_pings_per_cell(pings: DataFrame) -> DataFrame:
    """Count pings per truck and ``cell`` at every grid resolution."""
    cells = {
        f"cell_{k}": struct(
            lit(SCALE_WEIGHTS[k]).alias("weight"), *map_cell(point(), k)
        )
        for k in SCALE_WEIGHTS
    }
    return (
        pings.withColumns(cells)
        .groupBy("truck_id", *cells)
        .count()
        .withColumn("cell", explode(array(*cells)))
        .groupBy("truck_id", "cell")
        .agg(F.sum("count").alias("n_pings"))
    )


def _top_depots_per_cell(truck_cells: DataFrame) -> DataFrame:
    """Return the top two depots by truck count for each cell."""
    depot_counts = (
        truck_cells.filter(col("home_depot").isNotNull())
        .groupBy("cell", "home_depot")
        .count()
    )
    return materialize(
        top_per_key(
            depot_counts, ["cell"], [desc("count"), desc("home_depot")], 2, "place"
        )
        .groupBy("cell")
        .agg(collect_list(struct("count", "home_depot")).alias("leaders"))
    )
