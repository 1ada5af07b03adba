"""Export hourly truck tracks as newline-delimited GeoJSON for map clients."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    element_at,
    format_string,
    from_json,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

from pingtrail.functions.instants import HOUR, period_start, utc_date
from pingtrail.operators.sequences import TimeSlicing
from pingtrail.schemas import STRING, TIMESTAMP, columns
from pingtrail.sources.folders import Folder

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
}
_FEATURE_SCHEMA = columns(
    geometry=columns(type=STRING, coordinates=STRING),
    properties=columns(truck_id=STRING, hour_start=TIMESTAMP),
)


def build_track_features(pings: DataFrame) -> DataFrame:
    """Build one GeoJSON ``feature`` per truck and UTC hour: a LineString, or a Point for a single ping.

    Each feature is one line of text, so a truck's pings for an hour must be collected into one row. Skewed
    hours are first sorted and serialized per second, so the final aggregation only concatenates strings.
    """
    time_slice = TimeSlicing.fitting(pings, ["truck_id"], "event_ts", HOUR).of(
        ["truck_id"], "event_ts"
    )
    positions = sort_array(
        collect_list(
            struct("event_ts", array("longitude", "latitude").alias("position"))
        )
    )
    # Repartition first: partial aggregation of collect_list would not reduce the shuffle size.
    slices = (
        pings.withColumns(
            {"hour_start": period_start("event_ts", HOUR), "part": time_slice}
        )
        .repartition("truck_id", "part")
        .groupBy("truck_id", "hour_start", "part")
        .agg(count("*").alias("n_points"), to_json(positions["position"]).alias("json"))
    )
    unbracketed = substr("json", lit(2), length("json") - 2).alias("text")
    hourly_tracks = slices.groupBy("truck_id", "hour_start").agg(
        F.sum("n_points").alias("n_points"),
        array_join(
            sort_array(collect_list(struct("part", unbracketed)))["text"], ","
        ).alias("text"),
    )
    geometry = when(
        col("n_points") == 1, format_string('{"type":"Point","coordinates":%s}', "text")
    ).otherwise(format_string('{"type":"LineString","coordinates":[%s]}', "text"))
    properties = to_json(struct("truck_id", "hour_start"), _JSON_TIMESTAMP_OPTIONS)
    feature = format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}', geometry, properties
    )
    return hourly_tracks.select(
        utc_date("hour_start").alias("event_date"), feature.alias("feature")
    )


def export_tracks(
    pings: DataFrame, target: Folder, dates: Collection[str] | None = None
) -> Folder:
    """Write features to ``<target>/current/event_date=<date>/``, replacing all partitions or only ``dates``.

    The previous export stays readable until the new one is fully staged. Partitions are then swapped one at a time,
    so an interruption leaves all other partitions intact. Replaced partitions are kept under ``<target>/replaced``.
    """
    staging_dir = target.temporary_child("_draft-") / "dates"
    current_dir = (target / "current").create()
    build_track_features(pings).hint("rebalance", "event_date").write.partitionBy(
        "event_date"
    ).text(staging_dir.path)
    old_partitions = dict(current_dir.partitions(str))
    new_partitions = dict(staging_dir.partitions(str))
    backup_dir = (target / "replaced").fresh_child()
    for date in sorted(
        old_partitions | new_partitions if dates is None else set(dates)
    ):
        if date in old_partitions:
            old_partitions[date].move_to(
                backup_dir.create() / old_partitions[date].name
            )
        if date in new_partitions:
            new_partitions[date].move_to(current_dir / new_partitions[date].name)
    return current_dir


def read_tracks(export_dir: Folder) -> DataFrame:
    """Read exported features as a client would, parsing each one's truck, hour, point count and endpoints."""
    lines = export_dir.spark.read.option("recursiveFileLookup", True).text(
        export_dir.path
    )
    parsed = lines.select(
        from_json("value", _FEATURE_SCHEMA, _JSON_TIMESTAMP_OPTIONS).alias("parsed"),
        col("value").alias("feature"),
    )
    coordinates = col("parsed.geometry.coordinates")
    point_as_line = when(
        col("parsed.geometry.type") == "Point", concat(lit("["), coordinates, lit("]"))
    )
    points = from_json(point_as_line.otherwise(coordinates), "array<array<double>>")
    first_point = element_at("points", 1)
    last_point = element_at("points", -1)
    return parsed.withColumn("points", points).select(
        "parsed.properties.*",
        size("points").cast("long").alias("n_points"),
        first_point[1].alias("first_latitude"),
        first_point[0].alias("first_longitude"),
        last_point[1].alias("last_latitude"),
        last_point[0].alias("last_longitude"),
        "feature",
    )
