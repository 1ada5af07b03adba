"""Table size estimation and key skew detection. These affect only the query plan, never the result."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from pingtrail import settings
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

# Maximum number of skewed keys to broadcast. Each remaining key has under 1/10,000 of the rows.
MAX_BROADCAST_KEYS = 10_000
# Approximate number of rows sampled per salt bucket, which estimates a key's size to within about 10%.
_SIZE_SAMPLE_ROWS = 100
# Lower bound on the size of a ping in a Parquet file.
_MIN_ROW_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= settings.get_broadcast_threshold_bytes(df.sparkSession)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose size Spark may overestimate, unless it already fits the broadcast threshold."""
    return df if fits_broadcast(df) else materialize(df)


def estimate_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Return a partition count that scales with the row count, for stages that fan out after the shuffle."""
    return max(
        settings.get_shuffle_partitions(df.sparkSession),
        -(-df.count() // rows_per_task),
    )


@dataclass(frozen=True)
class SaltCounts:
    """A table of ``n_keys`` skewed key hashes and the number of salt buckets (``n_shares``) each needs."""

    table: DataFrame
    n_keys: int

    def largest(self) -> DataFrame:
        """Return the most skewed keys, limited to as many as can be broadcast."""
        if self.n_keys <= MAX_BROADCAST_KEYS:
            return self.table
        return self.table.orderBy(desc("n_shares"), "_key_hash").limit(
            MAX_BROADCAST_KEYS
        )

    def added_to(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``n_shares``, which is 1 for non-skewed keys. The largest keys use a broadcast join to avoid a shuffle."""
        joined = df.withColumn("_key_hash", xxhash64(*keys)).join(
            broadcast(self.largest()), "_key_hash", "left"
        )
        if self.n_keys > MAX_BROADCAST_KEYS:
            remaining = (
                joined.filter(isnull("n_shares"))
                .drop("n_shares")
                .join(self.table, "_key_hash", "left")
            )
            joined = joined.filter(isnotnull("n_shares")).unionByName(remaining)
        return joined.select(
            *df.columns, coalesce("n_shares", lit(1)).alias("n_shares")
        )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[Column | str], rows_per_share: int
) -> SaltCounts | None:
    """Return salt counts for keys estimated to exceed ``rows_per_share`` rows, or None if there are none.

    Scans the key columns once, unless the input is too small to contain such a key.
    """
    if _max_input_bytes(df) <= rows_per_share * _MIN_ROW_BYTES:
        return None
    fraction = min(1.0, _SIZE_SAMPLE_ROWS / rows_per_share)
    sample_by_key = (
        df.select(xxhash64(*keys).alias("_key_hash"))
        .sample(fraction, seed=0)
        .groupBy("_key_hash")
    )
    salt_counts = sample_by_key.agg(
        ceil(count("*") / (rows_per_share * fraction)).alias("n_shares")
    ).filter("n_shares > 1")
    table, n_keys = materialize_with_metric(salt_counts, count("*"))
    if not n_keys:
        release_materialized(table)
        return None
    return SaltCounts(table, n_keys)


def _max_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest leaf relation in the DataFrame's logical plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
