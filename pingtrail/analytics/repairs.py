"""Reports on recoverable tracker faults. They propose repairs without modifying any stored table."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, translate, trim, when

from pingtrail import schemas
from pingtrail.analytics.arrivals import newest_arrival
from pingtrail.analytics.tracks import MAX_GAP_SECONDS, MAX_PLAUSIBLE_KPH
from pingtrail.functions.columns import with_prefix
from pingtrail.functions.geo import great_circle_km, is_valid_point, point, speed_kph
from pingtrail.functions.instants import DAY, seconds_between, add_seconds
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.pings import deduplicate_raw_pings
from pingtrail.operators.sequences import TimeSlicing, join_as_of
from pingtrail.schemas import PING_KEY
from pingtrail.sources.scratch import materialize

# The GPS week number has 10 bits, so a receiver that assumes the wrong epoch is off by a multiple of this period.
ROLLOVER_SECONDS = 1024 * 7 * DAY
# Accept a corrected timestamp if the ping was ingested between one day before it and 30 days after it.
PLAUSIBLE_DELAY_SECONDS = (-DAY, 30 * DAY)
# Hyphen, non-breaking hyphen, figure dash, en dash, em dash and minus sign.
DASHES = "\u2010\u2011\u2012\u2013\u2014\u2212"


def find_rollover_repairs(pings: DataFrame) -> DataFrame:
    """Find pings affected by GPS week number rollover and compute their ``corrected_ts``.

    ``already_stored`` is true if the history already contains the ping at the corrected timestamp, so
    inserting the repair would be redundant.
    """
    n_rollovers = F.round(
        seconds_between("event_ts", "ingestion_ts") / ROLLOVER_SECONDS
    ).cast("int")
    repairs = (
        pings.select(*PING_KEY, "ingestion_ts", n_rollovers.alias("n_rollovers"))
        .filter(col("n_rollovers") != 0)
        .withColumn(
            "corrected_ts",
            add_seconds("event_ts", col("n_rollovers").cast("long") * ROLLOVER_SECONDS),
        )
        .filter(
            seconds_between("corrected_ts", "ingestion_ts").between(
                *PLAUSIBLE_DELAY_SECONDS
            )
        )
    )
    repairs = materialize(repairs)
    join_keys = ["truck_id", "corrected_ts"]
    # Semi-join against the small set of repairs first; a direct left join would shuffle the entire history.
    stored = (
        pings.select(*PING_KEY).toDF(*join_keys).join(repairs, join_keys, "left_semi")
    )
    flagged = repairs.join(
        stored.withColumn("already_stored", lit(True)), join_keys, "left"
    )
    return flagged.select(*repairs.columns, "already_stored").fillna(
        False, ["already_stored"]
    )


def find_future_dated_positions(pings: DataFrame) -> DataFrame:
    """Find trucks whose position updates are blocked by a future-dated ping.

    Each row includes the truck's latest non-future ping, if any, and its distance from the future-dated position.
    """
    is_future = col("is_future")

    def aggregate_latest(condition: Column, prefix: str) -> list[Column]:
        event_ts = when(condition, col("event_ts"))
        return [
            max_by(name, event_ts).alias(prefix + name)
            for name in ("latitude", "longitude", "event_ts")
        ]

    return (
        pings.withColumn("is_future", col("event_ts") > newest_arrival(pings))
        .groupBy("truck_id")
        .agg(
            F.min(when(is_future, col("ingestion_ts"))).alias("pinned_since"),
            *aggregate_latest(is_future, "pinned_"),
            *aggregate_latest(~is_future, ""),
        )
        .filter(col("pinned_since").isNotNull())
        .withColumn("error_km", great_circle_km(point("pinned_"), point()))
        .drop("pinned_latitude", "pinned_longitude")
    )


def find_id_variants(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Find truck ids that differ from a canonical ``main_id`` only in case, surrounding spaces or dash character.

    The stored tables treat each variant as a separate truck, so its pings are missing from the actual truck.
    The canonical id is the variant with the most pings, with ids in the roster taking precedence.
    """
    normalized_id = translate(
        trim("truck_id"),
        string.ascii_lowercase + DASHES,
        string.ascii_uppercase + "-" * len(DASHES),
    )
    variants = materialize(
        pings.groupBy("truck_id")
        .agg(count("*").alias("n_pings"))
        .join(roster.select("truck_id", lit(True).alias("listed")), "truck_id", "full")
        .fillna({"listed": False, "n_pings": 0})
        .withColumn("plain_id", normalized_id)
    )
    canonical_ids = variants.groupBy("plain_id").agg(
        F.max(struct("listed", "n_pings", "truck_id")).alias("main")
    )
    return (
        join_lookup(variants, canonical_ids, ["plain_id"], ["truck_id"], "inner")
        .filter(col("truck_id") != col("main.truck_id"))
        .select("truck_id", "listed", "n_pings", col("main.truck_id").alias("main_id"))
    )


def find_swapped_coordinates(raw: DataFrame) -> DataFrame:
    """Find rejected pings that match their truck's track once latitude and longitude are swapped.

    A ping matches if it is within ``MAX_GAP_SECONDS`` of the previous valid ping and the implied speed is plausible.
    """
    valid_pings = materialize(deduplicate_raw_pings(raw).select(*schemas.GPS_FIX.names))
    swapped = raw.filter(~is_valid_point(point())).withColumns(
        dict(zip(schemas.POINT.names, reversed(point())))
    )
    previous_pings = with_prefix(valid_pings, "previous_", "truck_id").withColumn(
        "since", col("previous_event_ts")
    )
    slicing = TimeSlicing.fitting(valid_pings, ["truck_id"], "event_ts")
    gap_seconds = seconds_between("previous_event_ts", "event_ts")
    return (
        join_as_of(
            deduplicate_raw_pings(swapped),
            previous_pings,
            ["truck_id"],
            "event_ts",
            "since",
            slicing,
        )
        .withColumn(
            "speed_kph",
            speed_kph(great_circle_km(point("previous_"), point()), gap_seconds),
        )
        .filter(
            (gap_seconds <= MAX_GAP_SECONDS) & (col("speed_kph") <= MAX_PLAUSIBLE_KPH)
        )
        .select(*schemas.HISTORY.names, "speed_kph")
    )
