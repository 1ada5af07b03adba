"""Approximate distinct truck counts per grid cell and day, stored as sketches mergeable over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from pingtrail.environment import Environment
from pingtrail.functions.geo import map_cell, point
from pingtrail.functions.instants import DAY, period_start, utc_date
from pingtrail.schemas import INT, LONG, TIMESTAMP, columns
from pingtrail.sources.tables import DatePartitionedTable

# 2^14 registers: at most 16 kB per sketch, and a standard error below 1%.
HLL_LG_CONFIG_K = 14
WEEK_DAYS = 7

SKETCH_SCHEMA = columns(
    cell_row=INT, cell_col=INT, day_start=TIMESTAMP, n_pings=LONG, trucks=BinaryType()
)


def write_daily_sketches(env: Environment, pings: DataFrame) -> DatePartitionedTable:
    """Write a HyperLogLog sketch of truck ids per one-degree cell and UTC date, and return the table.

    ``pings`` must contain complete event dates from the history. Only the partitions for those dates are overwritten.
    """
    table = DatePartitionedTable(
        env.build.table("truck_sketches"), dated_by="day_start"
    ).create(SKETCH_SCHEMA)
    # Pre-aggregating per truck uses a plain hash aggregate and avoids most sketch updates.
    ping_counts = pings.groupBy(
        *map_cell(point(), 1),
        period_start("event_ts", DAY).alias("day_start"),
        "truck_id"
    ).count()
    # Sketches ignore empty strings, but an empty truck id is valid, so hash the ids to include it.
    truck_sketch = hll_sketch_agg(xxhash64("truck_id"), HLL_LG_CONFIG_K).alias("trucks")
    sketches = ping_counts.groupBy("cell_row", "cell_col", "day_start").agg(
        F.sum("count").alias("n_pings"), truck_sketch
    )
    table.replace_dates(sketches, dates=[])
    return table


def estimate_active_trucks(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct truck counts for each cell and date with pings."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(
            "cell_row",
            "cell_col",
            date_add(utc_date("day_start"), "days_later").alias("event_date"),
        )
        .agg(
            F.max(when(is_same_day, col("n_pings"))).alias("n_pings"),
            F.max(when(is_same_day, hll_sketch_estimate("trucks"))).alias("trucks_day"),
            hll_sketch_estimate(hll_union_agg("trucks")).alias("trucks_7d"),
        )
        .filter(col("n_pings").isNotNull())
        .withColumn("trucks_7d", greatest("trucks_day", "trucks_7d"))
    )
