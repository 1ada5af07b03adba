"""Equi-joins for skewed join keys and for inputs of very different sizes."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from pingtrail import settings
from pingtrail.operators.sizes import find_skewed_keys, fits_broadcast
from pingtrail.sources.tables import PartitionHour, Table

_HASH_BYTES = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a lookup table that has few rows per key.

    A lookup verified to fit the broadcast threshold is broadcast to avoid shuffling the facts. Larger
    lookups fall back to :func:`salted_join`.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(
        facts,
        lookup,
        keys,
        spread_by,
        how,
        settings.get_rows_per_task(facts.sparkSession),
    )


def join_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where the cost per key is quadratic."""
    rows_per_salt = math.isqrt(settings.get_rows_per_task(left.sparkSession))
    return salted_join(left, right, keys, spread_by, "inner", rows_per_salt)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    """Run a shuffle join, salting the left side's skewed keys with a hash of ``spread_by``.

    Only right rows with a skewed key are replicated, once per salt value. The salt is deterministic,
    so a retried task sends every row to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied right rows")
    skewed_keys = find_skewed_keys(left, keys, rows_per_salt)
    if not skewed_keys:
        return left.join(right, list(keys), how)
    n_salts = col("n_shares")
    salted = skewed_keys.added_to(left, keys).withColumn(
        "_share", pmod(xxhash64(*spread_by), n_salts)
    )
    replicated = skewed_keys.added_to(right, keys).withColumn(
        "_share", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_shares")
        .join(replicated.drop("n_shares"), [*keys, "_share"], how)
        .drop("_share")
    )


def find_stored_candidates(
    table: Table,
    batch: DataFrame,
    keys: Sequence[Column | str],
    rows_per_hour: Mapping[PartitionHour, int],
) -> DataFrame:
    """Return a superset of the rows in a date-partitioned table that share a key with the batch.

    Reads only the batch's date partitions and filters the scan with as many of its key hashes as fit the broadcast
    threshold. Most batch rows fall in a few hours, while late rows are sparse across the others, so most stored
    rows can be filtered even when the batch is far too large to broadcast.
    """
    stored = table.read({hour.date for hour in rows_per_hour})
    hash_budget = _max_broadcast_hashes(batch)
    dense_hours = []
    for hour in sorted(
        rows_per_hour, key=lambda hour: (hour.number is not None, rows_per_hour[hour])
    ):
        hash_budget -= rows_per_hour[hour]
        if hash_budget < 0:
            dense_hours.append(hour.number)
    if (
        len(dense_hours) == len(rows_per_hour)
        or None in dense_hours
        or not stored.inputFiles()
    ):
        return stored
    in_dense_hour = table.row_hour.isin(dense_hours) if dense_hours else lit(False)
    return stored.filter(
        in_dense_hour | _hash_is_in(batch.filter(~in_dense_hour), keys)
    )


def _max_broadcast_hashes(batch: DataFrame) -> int:
    return settings.get_broadcast_threshold_bytes(batch.sparkSession) // _HASH_BYTES


def _hash_is_in(batch: DataFrame, keys: Sequence[Column | str]) -> Column:
    return xxhash64(*keys).isin(broadcast(batch.select(xxhash64(*keys))))
