"""Tests for idempotent and incremental writes in batch jobs. All rows are synthetic."""

from datetime import date
from pathlib import Path

from pyspark.sql.functions import col, lit, timestamp_seconds, when

from pingtrail import schemas
from pingtrail.analytics.fleet import find_heavy_hitter_trucks, build_fleet_rollup
from pingtrail.environment import Environment
from pingtrail.jobs.active_trucks import estimate_active_trucks, write_daily_sketches
from pingtrail.jobs.export import export_tracks, read_tracks
from pingtrail.jobs.field_catalog import catalog_fields, detect_schema_drift
from pingtrail.jobs.sampling import sample_trucks_by_region, copy_sample
from pingtrail.sources.folders import Folder
from pingtrail.streaming.quarantine import quarantine_lines
from tests.builders import DAY, at, make_df, history, make_ping, make_truck
from tests.comparison import assert_same_rows, rows


def test_export_overwrites_previous_export(spark, tmp_path):
    target = Folder.at(spark, str(tmp_path))
    export_tracks(history(spark, [make_ping("A", 0), make_ping("A", DAY)]), target)
    latest_export = export_tracks(
        history(
            spark, [make_ping('B "quoted"', DAY), make_ping('B "quoted"', 2 * DAY)]
        ),
        target,
    )
    assert sorted(
        folder.name for folder in Path(latest_export.path).glob("event_date=*")
    ) == ["event_date=2024-03-02", "event_date=2024-03-03"]
    assert_same_rows(
        rows(read_tracks(latest_export).select("truck_id", "hour_start")),
        [('B "quoted"', at(DAY)), ('B "quoted"', at(2 * DAY))],
    )


def test_field_catalog_updates_incrementally_and_counts_each_file_once(spark, env):
    first = ("1.json", 1, at(0), '{"old": 1, "old": "x"}')
    second = ("2.json", 1, at(9), '{"truck_id": null}')
    for lines in ([first], [first, second], [second]):
        catalog_fields(env, make_df(spark, lines, schemas.LANDED_LINES))
    assert_same_rows(
        rows(detect_schema_drift(env)),
        [
            ("old", "string", 1, 1, at(0), True),
            ("truck_id", "null", 1, 1, at(9), False),
        ],
    )


def test_malformed_lines_are_quarantined_once(spark, env):
    lines_df = make_df(
        spark,
        [("1.json", 1, at(0), "oops"), ("1.json", 2, at(0), "oops")],
        schemas.LANDED_LINES,
    )
    assert [quarantine_lines(env, lines_df).read().count() for _ in range(2)] == [2, 2]


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    pings = [make_ping(f"T{i}", 0) for i in range(60)]
    roster_df = make_df(spark, [], schemas.ROSTER)

    def sample_ids(pings_df, seed):
        return {
            row[0]
            for row in rows(
                sample_trucks_by_region(pings_df, roster_df, seed=seed).filter("chosen")
            )
        }

    sample = sample_ids(history(spark, pings), seed=1)
    assert len(sample) == 6
    assert (
        sample
        == sample_ids(history(spark, pings[::-1]).repartition(5), seed=1)
        != sample_ids(history(spark, pings), seed=2)
    )


def test_copy_sample_includes_roster_and_is_idempotent(spark, tmp_path):
    pings_df = history(
        spark,
        [make_ping(truck_id, second) for truck_id in "ABC" for second in range(4)],
    )
    roster_df = make_df(spark, map(make_truck, "ABCD"), schemas.ROSTER)
    target = Environment.open(spark, str(tmp_path), "test")
    for _ in range(2):
        ((truck_id, *_, n_copied),) = rows(
            copy_sample(pings_df, roster_df, target).filter("chosen")
        )
        assert n_copied == target.history.read().count() == 4 and rows(
            target.roster.read()
        ) == [make_truck(truck_id)]


def test_new_daily_sketch_merges_with_stored_sketches(spark, env):
    def make_fleet_pings(start_id, end_id, day):
        template_row = history(spark, [make_ping("", day * DAY)]).first()
        literal_cols = [
            lit(template_row[name]).alias(name)
            for name in ("latitude", "longitude", "event_ts")
        ]
        return spark.range(start_id, end_id).select(
            col("id").cast("string").alias("truck_id"), *literal_cols
        )

    write_daily_sketches(env, make_fleet_pings(0, 60_000, day=0))
    estimates = {
        row[2]: row[4:]
        for row in rows(
            estimate_active_trucks(
                write_daily_sketches(
                    env, make_fleet_pings(30_000, 100_000, day=6)
                ).read()
            )
        )
    }
    trucks_day, trucks_7d = estimates[date(2024, 3, 7)]
    assert abs(trucks_day / 70_000 - 1) < 0.03 and abs(trucks_7d / 100_000 - 1) < 0.03


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    frequent_id = (
        when(bucket < 10, "").when(bucket < 17, "nearly").when(bucket < 350, "flood")
    )
    truck_id = frequent_id.otherwise(col("id").cast("string"))
    raw_df = spark.range(200_000).select(
        truck_id.alias("truck_id"), timestamp_seconds(lit(0)).alias("ingestion_ts")
    )
    estimates = {
        truck_id: estimate
        for _, truck_id, _, estimate in rows(find_heavy_hitter_trucks(raw_df))
    }
    assert estimates.keys() == {"", "flood"}
    assert abs(estimates[""] - 2000) <= 400 and abs(estimates["flood"] - 66_600) <= 400


def test_fleet_rollup_returns_grand_total_for_empty_input(spark):
    assert rows(
        build_fleet_rollup(history(spark, []), make_df(spark, [], schemas.ROSTER))
    ) == [("fleet", None, None, 0, 0, 0)]
