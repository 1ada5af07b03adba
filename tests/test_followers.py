"""Tests that downstream streams stay correct across crashes, unusual batch sizes and out-of-order data."""

import pytest
from pyspark.errors import StreamingQueryException

from pingtrail import schemas
from pingtrail.jobs.maintenance import compact_ledgers
from pingtrail.operators.polygons import FenceIndex
from pingtrail.sources.folders import Folder
from pingtrail.streaming.cleaning import enable_event_id_dedup
from pingtrail.streaming.fault_alerts import fault_alert_stage, get_fault_alerts_table
from pingtrail.streaming.geofence_events import (
    get_geofence_events_table,
    geofence_stage,
)
from pingtrail.streaming.live_positions import live_position_stage, read_live_positions
from pingtrail.streaming.odometer import read_odometer_totals, odometer_stage
from pingtrail.streaming.region_activity import (
    get_region_activity_table,
    region_activity_stage,
)
from pingtrail.streaming.sessions import (
    get_daily_sessions_table,
    read_reporting_sessions,
    session_stage,
)
from pingtrail.streaming.silence_alerts import get_silence_alerts_table, silence_stage
from pingtrail.streaming.stage import Stage
from tests.builders import DAY, HOUR, at, make_df, history, make_ping
from tests.comparison import assert_same_rows, rows


@pytest.fixture
def crashes(monkeypatch):
    """Crash every stage immediately after each write, and restart it until it succeeds."""
    original_move_to = Folder.move_to
    original_run = Stage.run
    crashed_paths = []

    def publish_then_crash(staging_dir, target):
        original_move_to(staging_dir, target)
        if "/writes/" in target.path:
            crashed_paths.append(target.path)
            raise OSError("power cut")

    def run_with_retries(stage):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move_to", publish_then_crash)
            for _ in range(3):
                try:
                    return original_run(stage)
                except StreamingQueryException as exc:
                    assert "power cut" in str(exc)
        raise AssertionError("a retried batch kept writing")

    monkeypatch.setattr(Stage, "run", run_with_retries)
    return crashed_paths


def run_stage_with_pings(env, stage_factory, *pings):
    env.history.append(history(env.spark, pings))
    stage_factory(env).run()


def test_late_ping_merges_sessions_and_rewrites_only_its_date_partition(env):
    run_stage_with_pings(
        env,
        session_stage,
        make_ping("A", DAY - 600),
        make_ping("A", DAY + 1200),
        make_ping("A", 5 * DAY),
    )
    assert read_reporting_sessions(env).count() == 3
    files_before = set(get_daily_sessions_table(env).read().inputFiles())
    run_stage_with_pings(env, session_stage, make_ping("A", DAY + 300, delay=14 * DAY))
    expected = [
        ("A", at(DAY - 600), at(DAY + 1200), 3, None),
        ("A", at(5 * DAY), at(5 * DAY), 1, 4.0 * DAY - 1200),
    ]
    assert_same_rows(rows(read_reporting_sessions(env)), expected)
    assert (
        len(files_before & set(get_daily_sessions_table(env).read().inputFiles())) == 2
    )


def test_late_gps_jump_fully_retracts_leg_distance(env):
    run_stage_with_pings(
        env,
        odometer_stage,
        make_ping("A", DAY - 300, 40.0),
        make_ping("A", DAY + 300, 40.1),
    )
    assert_same_rows(
        rows(read_odometer_totals(env)), [("A", 2, 11.119492664455889, at(DAY + 300))]
    )
    run_stage_with_pings(env, odometer_stage, make_ping("A", DAY - 1, 0.0))
    assert rows(read_odometer_totals(env)) == [("A", 3, 0.0, at(DAY + 300))]


def test_odometer_is_correct_when_history_is_ahead_of_current_batch(spark, env):
    for minute in (0, 20, 10, 5):
        env.history.append(
            history(spark, [make_ping("A", minute * 60, 40 + minute / 200)])
        )
    assert odometer_stage(env, max_writes=1).run().n_batches == 4
    assert_same_rows(
        rows(read_odometer_totals(env)), [("A", 4, 11.119492664455889, at(1200))]
    )


def test_streams_stay_correct_after_ledger_compaction(env):
    for seconds, latitude in ((0, 40.0), (600, 40.1), (300, 40.05)):
        run_stage_with_pings(env, odometer_stage, make_ping("A", seconds, latitude))
        region_activity_stage(env).run()
        compact_ledgers(env)
    assert_same_rows(
        rows(read_odometer_totals(env)), [("A", 3, 11.119492664455889, at(600))]
    )
    assert [row[2:] for row in rows(get_region_activity_table(env).read())] == [
        (3, 1)
    ] * 4


def test_silence_alert_opens_on_other_trucks_pings_and_closes_on_late_ping(env):
    run_stage_with_pings(
        env, silence_stage, make_ping("A", 0, delay=0), make_ping("B", DAY, delay=0)
    )
    assert rows(get_silence_alerts_table(env).read()) == []
    run_stage_with_pings(env, silence_stage, make_ping("B", DAY + 1, delay=0))
    assert rows(get_silence_alerts_table(env).read()) == [("A", at(0), None)]
    run_stage_with_pings(env, silence_stage, make_ping("A", -DAY, delay=2 * DAY + HOUR))
    assert rows(get_silence_alerts_table(env).read()) == [("A", at(0), at(DAY + HOUR))]


def test_fault_alert_is_retracted_when_invalid_rate_drops_below_threshold(spark, env):
    valid, invalid = (
        ("A", latitude, 0.0, "2024-03-01T00:00:00Z", at(HOUR), "made-up.json")
        for latitude in (0.0, None)
    )
    for batch, expected in (
        ([valid] * 16 + [invalid] * 4, [("A", at(0), 20, 4)]),
        ([valid], []),
    ):
        env.raw.append(make_df(spark, batch, schemas.RAW))
        fault_alert_stage(env).run()
        assert rows(get_fault_alerts_table(env).read()) == expected


def run_stage_with_tied_events(env, stage_factory):
    """Run a stage on a trip from latitude 40 to 40.1, plus later-arriving conflicting events at the same timestamps."""
    enable_event_id_dedup(env)
    first_batch = [(0, 39.0, "b.json"), (0, 40.0, "a.json"), (0, 50.0, "c.json")]
    first_batch += [(600, 39.0, "b.json"), (600, 40.1, "a.json"), (600, 50.0, "c.json")]
    for hour, batch in enumerate(
        [first_batch, [(600, 30.0, "0.json"), (600, 50.5, "1.json")]], start=1
    ):
        events = [
            (
                "A",
                latitude,
                -90.0,
                at(seconds),
                at(hour * HOUR),
                source_file,
                f"{source_file}-{seconds}",
            )
            for seconds, latitude, source_file in batch
        ]
        env.history.append(make_df(env.spark, events, env.history.schema))
        stage_factory(env).run()


def test_odometer_uses_first_event_per_timestamp(env):
    run_stage_with_tied_events(env, odometer_stage)
    assert_same_rows(
        rows(read_odometer_totals(env)), [("A", 2, 11.119492664455889, at(600))]
    )


def test_live_positions_use_first_event_per_timestamp(env):
    run_stage_with_tied_events(env, live_position_stage)
    assert rows(read_live_positions(env).select(*schemas.GPS_FIX.names)) == [
        ("A", 40.1, -90.0, at(600))
    ]


def test_live_position_predating_event_ids_wins_timestamp_tie(env):
    run_stage_with_pings(env, live_position_stage, make_ping("A", 600, 45.0))
    run_stage_with_tied_events(env, live_position_stage)
    assert rows(read_live_positions(env).select("latitude")) == [(45.0,)]


def test_geofence_crossings_use_first_event_per_timestamp(spark, env):
    geofences = [
        (
            fence_id,
            None,
            None,
            None,
            None,
            [(south, -91.0), (south, -89.0), (north, -89.0), (north, -91.0)],
        )
        for fence_id, (south, north) in enumerate([(40.05, 41.0), (49.0, 51.0)])
    ]
    fence_index = FenceIndex.build(make_df(spark, geofences, schemas.GEOFENCES))
    run_stage_with_tied_events(env, lambda env: geofence_stage(env, fence_index))
    assert rows(get_geofence_events_table(env).read()) == [("A", 0, at(600), "enter")]


def test_sessions_and_activity_count_all_events_with_same_timestamp(env):
    run_stage_with_tied_events(env, session_stage)
    assert rows(read_reporting_sessions(env)) == [("A", at(0), at(600), 8, None)]
    region_activity_stage(env).run()
    assert [row[2:] for row in rows(get_region_activity_table(env).read())] == [
        (8, 1)
    ] * 4
