"""Data quality reports: cleaning metrics for raw pings and reconciliation between stored layers.

Raw rows are pre-aggregated per key before any join, so heavily duplicated pings do not cause
join skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from pingtrail import schemas
from pingtrail.functions.instants import utc_date
from pingtrail.functions.validation import rule_violations, is_valid
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.keyed import filter_new_rows, latest_position_per_key
from pingtrail.operators.pings import (
    nullify_invalid_keys,
    filter_valid_pings,
    with_identity,
    with_instant,
)
from pingtrail.schemas import PING_KEY


def compute_quality_metrics(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Count violations of each rule, valid pings and duplicates in the raw data, per ingestion date and region."""
    instant = col("instant")
    violations = rule_violations(instant)
    is_valid_ping = is_valid(instant)
    conditions = {
        "n_rows": lit(True),
        "n_bad_id": violations["missing_id"],
        "n_bad_time": violations["missing_time"] | violations["bad_time"],
        "n_bad_latitude": violations["missing_latitude"] | violations["bad_latitude"],
        "n_bad_longitude": violations["missing_longitude"]
        | violations["bad_longitude"],
        "n_valid": is_valid_ping,
    }
    truck_metrics = (
        with_instant(raw)
        .groupBy(utc_date("ingestion_ts").alias("ingestion_date"), "truck_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            (
                count_if(is_valid_ping) - count_distinct(when(is_valid_ping, instant))
            ).alias("n_duplicate"),
        )
    )
    return (
        truck_metrics.join(roster.select("truck_id", "region"), "truck_id", "left")
        .groupBy("ingestion_date", "region")
        .agg(*(F.sum(name).alias(name) for name in (*conditions, "n_duplicate")))
        .withColumn("reject_rate", (col("n_rows") - col("n_valid")) / col("n_rows"))
    )


def summarize_cleaning_batches(raw: DataFrame, pings: DataFrame) -> DataFrame:
    """Count raw, valid and distinct pings per ingestion batch, and how many are new to the history in ``pings``."""
    key_counts = nullify_invalid_keys(raw).groupBy("ingestion_ts", *PING_KEY).count()
    is_valid_ping = col("event_ts").isNotNull()
    totals = key_counts.groupBy("ingestion_ts").agg(
        F.sum("count").alias("n_raw"),
        F.sum(when(is_valid_ping, col("count")).otherwise(0)).alias("n_valid"),
        count_if(is_valid_ping).alias("n_distinct"),
    )
    first_seen = (
        filter_valid_pings(raw)
        .groupBy(*PING_KEY)
        .agg(F.min("ingestion_ts").alias("ingestion_ts"))
    )
    inserted = (
        filter_new_rows(pings, first_seen, PING_KEY)
        .groupBy("ingestion_ts")
        .agg(count("*").alias("n_inserted"))
    )
    return totals.join(inserted, "ingestion_ts", "left").fillna(0, ["n_inserted"])


def compute_file_lineage(raw: DataFrame, pings: DataFrame) -> DataFrame:
    """Count each source file's raw rows by outcome: rejected, already in the history, inserted or duplicate."""
    key_counts = (
        nullify_invalid_keys(raw)
        .groupBy("source_file", *PING_KEY)
        .agg(count("*").alias("n"), F.min("ingestion_ts").alias("ingestion_ts"))
    )
    totals = key_counts.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(col("event_ts").isNull(), col("n"))).alias("n_rejected"),
    )
    valid = key_counts.dropna(subset=list(PING_KEY))
    stored = pings.select(*PING_KEY)
    existing = (
        valid.join(stored, list(PING_KEY), "left_semi")
        .groupBy("source_file")
        .agg(F.sum("n").alias("n_known"))
    )
    first_seen = valid.groupBy(*PING_KEY).agg(
        F.min(struct(*schemas.LINEAGE.names)).alias("first")
    )
    inserted = (
        filter_new_rows(stored, first_seen, PING_KEY)
        .groupBy("first.source_file")
        .agg(count("*").alias("n_inserted"))
    )
    file_counts = (
        totals.join(existing, "source_file", "left")
        .join(inserted, "source_file", "left")
        .fillna(0)
    )
    n_duplicate = col("n_rows") - col("n_rejected") - col("n_known") - col("n_inserted")
    return file_counts.withColumn("n_duplicate", n_duplicate)


def find_key_conflicts(raw: DataFrame, pings: DataFrame) -> DataFrame:
    """Find keys with conflicting positions across the history and valid raw pings. Deduplication keeps only one.

    The history has one row per key, so only history rows whose key appears in the raw pings can conflict.
    """
    incoming = filter_valid_pings(raw).groupBy(*schemas.GPS_FIX.names).count()
    matched_history = pings.join(
        incoming.select(*PING_KEY).distinct(), list(PING_KEY), "left_semi"
    )
    stored = matched_history.select(
        *schemas.GPS_FIX.names, lit(1).alias("count"), lit(True).alias("stored")
    )
    return (
        stored.unionByName(incoming.withColumn("stored", lit(False)))
        .groupBy(*schemas.GPS_FIX.names)
        .agg(F.sum("count").alias("count"), F.max("stored").alias("stored"))
        .groupBy(*PING_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_positions"),
            F.min("latitude").alias("min_latitude"),
            F.max("latitude").alias("max_latitude"),
            F.min("longitude").alias("min_longitude"),
            F.max("longitude").alias("max_longitude"),
            F.max("stored").alias("in_history"),
        )
        .filter(col("n_positions") > 1)
    )


def reconcile(raw: DataFrame, pings: DataFrame, positions: DataFrame) -> DataFrame:
    """Count each truck's valid raw pings missing from the history, and compare its stored position to the history."""
    history = latest_position_per_key(
        pings, ["truck_id"], count("*").alias("n_history")
    ).select(
        "truck_id",
        "n_history",
        col("event_ts").alias("history_ts"),
        struct(*schemas.POINT.names).alias("newest"),
    )
    missing_keys = filter_new_rows(
        pings, filter_valid_pings(raw).select(*PING_KEY).distinct(), PING_KEY
    )
    missing_counts = missing_keys.groupBy("truck_id").agg(count("*").alias("n_missing"))
    stored_positions = positions.select(
        "truck_id", *schemas.POINT.names, col("event_ts").alias("position_ts")
    )
    history_ts = col("history_ts")
    position_ts = col("position_ts")
    is_mismatch = (col("latitude") != col("newest.latitude")) | (
        col("longitude") != col("newest.longitude")
    )
    status = (
        when(position_ts.isNull(), "no_position")
        .when(history_ts.isNull(), "no_history")
        .when(position_ts < history_ts, "behind")
        .when(position_ts > history_ts, "ahead")
        .when(is_mismatch, "mismatch")
        .otherwise("current")
    )
    return (
        history.join(missing_counts, "truck_id", "full")
        .join(stored_positions, "truck_id", "full")
        .select(
            "truck_id",
            "n_history",
            "n_missing",
            history_ts,
            position_ts,
            status.alias("status"),
        )
        .fillna(0, ["n_history", "n_missing"])
    )


def check_invariants(
    raw: DataFrame, pings: DataFrame, positions: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count violations (``n_broken``) of each table invariant that should hold once all stages have caught up.

    Only a newer ping updates a position, so a position may be ahead of the history, tie with it or have no history.
    These cases are not violations; :func:`reconcile` lists those trucks. If the history has event ids, a ping is
    keyed by its event id when present.
    """

    def count_violations(df: DataFrame, **rules: Column) -> DataFrame:
        totals = df.agg(
            *(
                coalesce(F.sum(n.cast("long")), lit(0)).alias(rule)
                for rule, n in rules.items()
            )
        )
        return totals.unpivot([], list(rules), "rule", "n_broken")

    def count_duplicates(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg((count("*") - 1).alias("surplus"))

    is_invalid = ~is_valid(col("event_ts"))
    status = col("status")
    if "event_id" in pings.columns:
        stored_ids = pings.select("event_id").dropna()
        raw = join_lookup(raw, stored_ids, ["event_id"], PING_KEY, "left_anti")
    checks = [
        count_violations(pings, history_rows_are_valid=is_invalid),
        count_violations(
            count_duplicates(with_identity(pings), "identity"),
            history_keys_are_unique=col("surplus"),
        ),
        count_violations(positions, positions_are_valid=is_invalid),
        count_violations(
            count_duplicates(positions, "truck_id"),
            one_position_per_truck=col("surplus"),
        ),
        count_violations(
            count_duplicates(roster, "truck_id"),
            one_roster_row_per_truck=col("surplus"),
        ),
        count_violations(
            reconcile(raw, pings, positions),
            valid_raw_pings_are_in_history=col("n_missing"),
            trucks_with_history_have_a_position=(status == "no_position")
            & (col("n_history") > 0),
            no_position_is_behind_the_history=status == "behind",
        ),
    ]
    return reduce(DataFrame.unionByName, checks)
