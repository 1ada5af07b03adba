"""Populate a test environment with a stratified sample of the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from pingtrail.environment import Environment
from pingtrail.jobs.setup import set_up
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import filter_new_rows
from pingtrail.operators.ranks import values_at_ranks
from pingtrail.schemas import PING_KEY
from pingtrail.sources.scratch import materialize


def sample_trucks_by_region(
    pings: DataFrame, roster: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return every truck that has pings, flagging a fraction ``share`` of each region as ``chosen``.

    Truck IDs are hashed with the seed, and the trucks with the lowest hashes are selected, at least one
    per region. The sample is therefore independent of row order and partitioning.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "truck_id"), 4)
    ping_counts = pings.groupBy("truck_id").agg(count("*").alias("n_pings"))
    with_region = ping_counts.join(
        roster.select("truck_id", "region"), "truck_id", "left"
    )
    # Wrap the region in a struct to make the join key null-safe.
    trucks = materialize(
        with_region.withColumns({"lot": sample_hash, "stratum": struct("region")})
    )
    cutoff_ranks = {
        "last_lot": lambda n_trucks: greatest(lit(1), F.round(n_trucks * share))
    }
    thresholds = materialize(values_at_ranks(trucks, ["stratum"], "lot", cutoff_ranks))
    return join_lookup(trucks, thresholds, ["stratum"], ["truck_id"]).select(
        "truck_id", "region", "n_pings", (col("lot") <= col("last_lot")).alias("chosen")
    )


def copy_sample(
    pings: DataFrame,
    roster: DataFrame,
    target: Environment,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Idempotently copy the sampled trucks' roster rows and full ping histories to ``target``.

    Returns the result of :func:`sample_trucks_by_region` plus ``n_copied``, each truck's ping count
    in the target after the copy.
    """
    trucks = materialize(sample_trucks_by_region(pings, roster, share, seed))
    sampled_ids = trucks.filter("chosen").select("truck_id")
    set_up(target, roster.join(sampled_ids, "truck_id", "left_semi"))
    sampled_pings = join_lookup(
        pings, sampled_ids, ["truck_id"], ["event_ts"], "left_semi"
    )
    target.history.append(
        filter_new_rows(target.history.read(), sampled_pings, PING_KEY)
    )
    copied_counts = (
        target.history.read().groupBy("truck_id").agg(count("*").alias("n_copied"))
    )
    return trucks.join(copied_counts, "truck_id", "left").fillna(0, ["n_copied"])
