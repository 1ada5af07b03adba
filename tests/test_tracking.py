"""Tests for the three core streaming stages and related jobs. All pings, names and malformed lines are synthetic."""

import gzip
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from pingtrail import schemas, settings
from pingtrail.analytics.health import compute_run_health
from pingtrail.analytics.quality import check_invariants
from pingtrail.environment import Environment
from pingtrail.jobs import migrations, recovery
from pingtrail.jobs.maintenance import compact
from pingtrail.jobs.recovery import simulate_crash, replay
from pingtrail.jobs.roster import load_roster, refresh_details, seed_roster
from pingtrail.jobs.setup import set_up
from pingtrail.plans.trial import land_all_files, create_trial_environment
from pingtrail.settings import override_conf
from pingtrail.sources.datasets import Dataset
from pingtrail.streaming import tracking
from pingtrail.streaming.cleaning import cleaning_stage, enable_event_id_dedup
from pingtrail.streaming.ingestion import ingestion_stage, get_known_fields_table
from pingtrail.streaming.positions import position_stage
from pingtrail.streaming.stage import RUN_RECORD_SCHEMA, read_latest_run_records
from pingtrail.streaming.tracking import ContinuousTracking, run_tracking
from tests.builders import (
    at,
    make_df,
    land_file,
    make_ping_line,
    make_ticking_clock,
    make_truck,
)
from tests.comparison import assert_same_rows, collect_records, rows

TEN = "2024-01-01T10:00:00Z"
ELEVEN = "2024-01-01T11:00:00Z"


def positions(env, *columns):
    return {
        truck_id: tuple(values)
        for truck_id, *values in rows(env.positions.read().select("truck_id", *columns))
    }


def read_core_tables(env):
    return [sorted(rows(table.read()), key=repr) for table in env.core_tables]


def make_failing_stage_factory(stage_factory):
    """Wrap a stage factory so that every batch fails before writing any data."""

    def fail_batch(*_):
        raise OSError("storage is down")

    return lambda *args, **kwargs: replace(
        stage_factory(*args, **kwargs), handle=fail_batch
    )


def test_incremental_runs_handle_duplicates_invalid_rows_late_data_and_roster_changes(
    spark, env
):
    clock = make_ticking_clock()
    seed_roster(
        env,
        make_df(
            spark,
            [make_truck("T1", "Ada"), make_truck("T2", "Bo"), make_truck("T3", "Cy")],
            schemas.ROSTER,
        ),
    )
    land_file(
        env,
        "1.json",
        *[make_ping_line("T1", TEN, 41.9)] * 2,
        make_ping_line("T1", "2024-01-01T10:05:00.250000+00:00", 41.8),
        make_ping_line("T1", "2024-01-01T04:05:00.25-06:00", 41.8),
        make_ping_line("T2", TEN, None),
        make_ping_line("T2", TEN, 90.0, -180.0),
        make_ping_line("T2", ELEVEN, 90.000001),
        make_ping_line("T2", ELEVEN, 41.9, 180.5),
        make_ping_line(None, TEN),
        make_ping_line("T2", "not-a-time"),
        make_ping_line("T9", TEN, "0.0", 0, speed=55),
        '{"truck_id":"T1","latitude":',
    )
    assert [record.counts for record in run_tracking(env, clock=clock)] == [
        {"n_input": 12},
        {"n_input": 12, "n_valid": 6, "n_distinct": 4, "n_inserted": 4},
        {"n_input": 4, "n_trucks": 3},
    ]
    assert positions(env, "latitude", "driver") == {
        "T1": (41.8, "Ada"),
        "T2": (90.0, "Bo"),
        "T9": (0.0, None),
    }
    initial_timestamps = positions(env, "position_updated_at")

    seed_roster(
        env,
        make_df(
            spark, [make_truck("T1", "Di"), make_truck("T2", None)], schemas.ROSTER
        ),
    )
    land_file(
        env,
        "2.json",
        make_ping_line("T1", "2024-01-01T10:05:00.25Z", 10.0),
        make_ping_line("T1", "2023-12-01T00:00:00Z"),
        make_ping_line("T2", ELEVEN, 42.0),
    )
    run_tracking(env, clock=clock)
    assert (env.raw.read().count(), env.history.read().count()) == (15, 6)
    assert positions(env, "latitude", "driver") == {
        "T1": (41.8, "Ada"),
        "T2": (42.0, None),
        "T9": (0.0, None),
    }
    assert [
        truck_id
        for truck_id, ts in positions(env, "position_updated_at").items()
        if ts != initial_timestamps[truck_id]
    ] == ["T2"]

    tables_before = read_core_tables(env)
    assert [record.n_batches for record in run_tracking(env, clock=clock)] == [0, 0, 0]
    assert read_core_tables(env) == tables_before


def test_batch_without_valid_pings_skips_downstream_writes(env):
    land_file(env, "1.json", "no ping at all")
    assert run_tracking(env)[1].counts == {
        "n_input": 1,
        "n_valid": 0,
        "n_distinct": 0,
        "n_inserted": 0,
    }
    assert env.history.writes.children() == env.positions.writes.children() == []


BATCH_CONFIGS = {
    "at once": (None, {}),
    "file by file": (1, {}),
    "tiny batches": (
        None,
        {settings.INGESTION_BATCH_BYTES: "1", settings.TABLE_BATCH_BYTES: "1"},
    ),
}


@pytest.mark.parametrize(
    ("max_files", "limits"), BATCH_CONFIGS.values(), ids=BATCH_CONFIGS
)
def test_dedup_prefers_first_file_by_name_regardless_of_batch_size(
    spark, env, max_files, limits
):
    for file_no, latitude in enumerate((3.0, 1.0, 2.0)):
        land_file(env, f"{file_no}.json", make_ping_line("A", TEN, latitude))
        os.utime(Path(env.landing.path, f"{file_no}.json"), (1e9, 1e9 - file_no))
    with override_conf(spark, limits):
        assert run_tracking(env, max_files)[0].n_batches == (
            3 if max_files or limits else 1
        )
    assert rows(env.history.read().select("latitude", "source_file")) == [
        (3.0, "0.json")
    ]


@pytest.mark.parametrize(
    ("max_files", "limits"), BATCH_CONFIGS.values(), ids=BATCH_CONFIGS
)
def test_multipart_file_is_not_split_across_batches(spark, env, max_files, limits):
    pings_by_line = {
        1: make_ping_line("A", TEN, 50.0),
        70_000: make_ping_line("A", TEN, 10.0),
    }
    lines = [
        ("long.json", line_no, at(0), pings_by_line.get(line_no, ""))
        for line_no in range(1, 70_001)
    ]
    land_all_files(env, make_df(spark, lines, schemas.LANDED_LINES))
    assert len(list(Path(env.landing.path).rglob("part-*"))) == 2
    with override_conf(spark, limits):
        run_tracking(env, max_files, make_ticking_clock())
    assert positions(env, "latitude") == {"A": (10.0,)}
    assert env.raw.read().select("source_file", "ingestion_ts").distinct().count() == 1


def test_cleaning_batches_backlog_on_write_boundaries_and_resumes_after_crash(
    spark, env
):
    for run_no in range(4):
        pings = [
            (truck_id, 50.0 - run_no, 0.0, TEN, at(run_no), "made-up.json")
            for truck_id in ("A", f"T{run_no}")
        ]
        env.raw.append(make_df(spark, pings, schemas.RAW).repartition(2))
    stage = cleaning_stage(env, max_writes=1)

    def crash_in_second_batch(batch_df, label):
        counts = stage.handle(batch_df, label)
        if len(env.history.writes.children()) == 2:
            raise OSError("power cut")
        return counts

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(stage, handle=crash_in_second_batch).run()
    resumed_run = cleaning_stage(env).run()
    assert (
        resumed_run.n_batches,
        resumed_run.counts["n_input"],
        len(env.history.writes.children()),
    ) == (2, 6, 3)
    expected = [("A", 50.0), *((f"T{run_no}", 50.0 - run_no) for run_no in range(4))]
    assert_same_rows(rows(env.history.read().select("truck_id", "latitude")), expected)


def test_scattered_event_times_keep_partitions_and_hourly_counts_bounded(spark, env):
    future_times = [datetime(year, 1, 1) for year in range(2100, 9999, 2)]
    event_times = future_times + [at(3600 * hour) for hour in range(1200)]
    for n_inserted in (len(event_times), 0):
        env.raw.append(
            make_df(
                spark,
                [("A", 0.0, 0.0, str(ts), at(0), "made-up.json") for ts in event_times],
                schemas.RAW,
            )
        )
        assert cleaning_stage(env).run().counts["n_inserted"] == n_inserted
    assert len(env.history.writes.children()[0].children()) == 51
    assert len(env.history.count_by_hour(env.history.read())) <= 1051
    assert rows(env.history.read(["2102-01-01"]).select("event_ts")) == [
        (future_times[1],)
    ]


def test_ingestion_splits_backlog_by_batch_byte_limit(spark, env):
    line = make_ping_line("A", TEN)
    for file_no in range(4):
        land_file(env, f"{file_no}.json", line)
    with override_conf(spark, {settings.INGESTION_BATCH_BYTES: str(2 * len(line) + 2)}):
        record = ingestion_stage(env).run()
    assert (record.n_batches, record.counts) == (2, {"n_input": 4})


def test_ingestion_reads_old_and_compressed_files_and_skips_hidden_files(env):
    land_file(env, "new.json", make_ping_line("A", TEN))
    ingestion_stage(env).run()
    Path(env.landing.path, ".still-uploading.json").write_text('{"truck_id": "ha')
    old_file = Path(env.landing.path, "old.json.gz")
    old_file.write_bytes(gzip.compress(make_ping_line("B", TEN).encode()))
    os.utime(old_file, (1e9, 1e9))
    ingestion_stage(env).run()
    assert_same_rows(
        rows(env.raw.read().select("truck_id", "source_file")),
        [("A", "new.json"), ("B", "old.json.gz")],
    )


def test_new_fields_are_tracked_but_only_stored_after_schema_migration(env):
    clock = make_ticking_clock()
    land_file(
        env,
        "1.json",
        make_ping_line("A", TEN, event_id="e1", trailer={"axles": 2}),
        '{"cut": 1, "off',
    )
    run_tracking(env, clock=clock)
    assert list(migrations.migrate(env, migrations.ALL).values()) == [
        "already applied",
        "applied",
    ]
    land_file(
        env, "2.json", make_ping_line("A", ELEVEN, event_id="e2", speed_kph="61.5")
    )
    run_tracking(env, clock=clock)
    assert_same_rows(
        rows(env.raw.read().select("event_id", "speed_kph")),
        [(None, None), (None, None), ("e2", 61.5)],
    )
    assert (
        env.history.read().columns == schemas.HISTORY.names
        and env.history.read().count() == 2
    )
    first_seen = dict(rows(get_known_fields_table(env).read()))
    assert set(first_seen) == {
        *schemas.PAYLOAD.names,
        "event_id",
        "trailer",
        "speed_kph",
    }
    assert first_seen["event_id"] < first_seen["speed_kph"]


def test_known_fields_table_is_written_only_for_batches_with_new_fields(env):
    for file_name in ("1.json", "2.json"):
        land_file(env, file_name, make_ping_line("A", TEN))
    assert ingestion_stage(env, max_files=1).run().n_batches == 2
    assert len(get_known_fields_table(env).writes.children()) == 1


def test_event_id_dedup_ignores_resent_ping_with_new_timestamp(env):
    enable_event_id_dedup(env)
    land_file(
        env,
        "1.json",
        make_ping_line("A", TEN, event_id="a"),
        make_ping_line("B", TEN, None, event_id="b"),
        "no ping at all",
    )
    assert run_tracking(env)[1].counts["n_input"] == 3
    land_file(
        env,
        "2.json",
        make_ping_line("A", ELEVEN, event_id="a"),
        make_ping_line("B", TEN, event_id="b"),
        make_ping_line("C", TEN),
    )
    run_tracking(env)
    expected = dict.fromkeys("ABC", (datetime(2024, 1, 1, 10),))
    assert positions(env, "event_ts") == expected
    replay(env)
    assert positions(env, "event_ts") == expected


@pytest.mark.parametrize(
    "crashing", range(3), ids=["ingestion", "cleaning", "positions"]
)
def test_batch_retry_after_crash_is_idempotent(env, crashing):
    land_file(env, "1.json", make_ping_line("A", TEN), make_ping_line("A", ELEVEN))
    *upstream_stages, stage = tracking.build_tracking_stages(
        env, clock=make_ticking_clock()
    )[: crashing + 1]
    for upstream_stage in upstream_stages:
        upstream_stage.run()
    assert simulate_crash(stage)
    tables_after_crash = read_core_tables(env)
    assert stage.run().n_batches == 1
    assert read_core_tables(env) == tables_after_crash and not simulate_crash(stage)


def test_reprocessing_with_fresh_checkpoint_is_idempotent(env):
    land_file(env, "1.json", make_ping_line("A", TEN))
    clock = make_ticking_clock()
    run_tracking(env, clock=clock)
    tables_before = read_core_tables(env)
    for stage in (cleaning_stage(env), position_stage(env, clock=clock)):
        assert (
            replace(stage, progress=env.folder.fresh_child()).run().counts["n_input"]
            == 1
        )
    assert read_core_tables(env) == tables_before


def test_failed_stage_blocks_downstream_stages_and_appears_in_health_report(
    env, monkeypatch
):
    land_file(env, "1.json", make_ping_line("A", TEN))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            tracking, "cleaning_stage", make_failing_stage_factory(cleaning_stage)
        )
        run_tracking(env)
    land_file(env, "2.json", make_ping_line("A", ELEVEN))
    run_tracking(env)
    run_tracking(env)
    runs = sorted(
        collect_records(compute_run_health(read_latest_run_records(env))),
        key=lambda run: run["started_at"],
    )
    assert [run["stage"] for run in runs[:3]] == ["ingestion", "cleaning", "ingestion"]
    failed, recovered, idle = (run for run in runs if run["stage"] == "cleaning")
    assert (failed["status"], recovered["status"], idle["status"]) == (
        "failed",
        "ok",
        "idle",
    )
    assert "storage is down" in failed["error"]
    assert (
        failed["waiting_files"],
        recovered["waiting_files"],
        idle["waiting_files"],
    ) == (1, 2, 0)
    assert recovered["rows_per_second"] == pytest.approx(
        2 / recovered["duration_seconds"]
    )


def test_run_without_completion_record_is_reported_as_unfinished(env):
    cleaning_stage(env).start(interval_seconds=60).query.stop()
    cleaning_stage(env).run()
    health_df = compute_run_health(read_latest_run_records(env)).select(
        "run_no", "status", "n_rows"
    )
    assert_same_rows(rows(health_df), [(1, "unfinished", None), (2, "idle", 0)])


def test_running_stage_reports_row_count_throughput_and_backlog(env):
    for file_no in range(3):
        land_file(env, f"{file_no}.json", make_ping_line("A", TEN))
    stage = ingestion_stage(env, max_files=1)
    health_records = []

    def capture_health_and_handle(batch_df, label):
        health_records.extend(
            collect_records(compute_run_health(read_latest_run_records(env)))
        )
        return stage.handle(batch_df, label)

    replace(stage, handle=capture_health_and_handle).run()
    assert [
        (run["status"], run["n_rows"], run["waiting_files"])
        for run in health_records[-2:]
    ] == [
        ("running", 1, 2),
        ("running", 2, 1),
    ]
    assert health_records[-1]["rows_per_second"] > 0


def test_invariants_hold_after_backlog_is_processed(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    env = create_trial_environment(spark, dataset.roster, dataset.positions)
    env.history.append(dataset.pings)
    env.raw.append(dataset.raw)
    run_tracking(env)
    invariants_df = check_invariants(
        env.raw.read(), env.history.read(), env.positions.read(), env.roster.read()
    )
    assert rows(invariants_df.filter("n_broken > 0")) == []


def test_roster_loads_are_idempotent(spark, env):
    drivers = ["Ada", "Bo"]
    update_dfs = [
        make_df(spark, [(n, at(n), *make_truck("A", name))], schemas.ROSTER_UPDATES)
        for n, name in enumerate(drivers)
    ]
    for update_df, expected_driver in zip(update_dfs * 2, ["Ada", "Bo", "Bo", "Bo"]):
        load_roster(env, update_df)
        assert rows(env.roster.read()) == [make_truck("A", expected_driver)]


def test_run_is_flagged_slow_only_relative_to_input_size(spark):
    run_metrics = [(10.0, 1000)] * 5 + [(100.0, 10_000), (100.0, 1000), (9.0, 1)]
    runs = [
        ("cleaning", "id", at(n), seconds, n, n, 1, {"n_input": n_rows}, None, None)
        for n, (seconds, n_rows) in enumerate(run_metrics)
    ]
    health_df = compute_run_health(make_df(spark, runs, RUN_RECORD_SCHEMA)).orderBy(
        "run_no"
    )
    assert [run["status"] for run in collect_records(health_df)] == ["ok"] * 6 + [
        "slow",
        "ok",
    ]


def test_continuous_tracking_picks_up_new_files_and_roster_changes_and_stops_cleanly(
    spark, env
):
    with ContinuousTracking(env, interval_seconds=0.1, max_files=1) as pipeline:
        assert len(spark.streams.active) == 3
        land_file(env, "1.json", make_ping_line("A", TEN))
        pipeline.catch_up()
        assert positions(env, "driver") == {"A": (None,)}
        seed_roster(env, make_df(spark, [make_truck("A", "Bo")], schemas.ROSTER))
        land_file(env, "2.json", make_ping_line("A", ELEVEN))
        pipeline.catch_up()
    assert positions(env, "event_ts", "driver") == {
        "A": (datetime(2024, 1, 1, 11), "Bo")
    }
    assert spark.streams.active == []
    assert [record.n_batches for record in run_tracking(env)] == [0, 0, 0]


def test_stage_failure_stops_continuous_tracking(spark, env, monkeypatch):
    monkeypatch.setattr(
        tracking, "cleaning_stage", make_failing_stage_factory(cleaning_stage)
    )
    land_file(env, "1.json", make_ping_line("A", TEN))
    with pytest.raises(
        StreamingQueryException, match="storage is down"
    ), ContinuousTracking(env, 0.1) as pipeline:
        pipeline.watch()
    assert spark.streams.active == []


def test_replay_swaps_in_rebuilt_tables_only_on_success(spark, env, monkeypatch):
    land_file(env, "1.json", make_ping_line("A", TEN))
    run_tracking(env)
    env.positions.replace(env.positions.read().replace("A", "corrupted"))
    raw_files = env.raw.read().inputFiles()
    original_history = rows(env.history.read())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            recovery, "position_stage", make_failing_stage_factory(position_stage)
        )
        replay(env)
    assert list(positions(env)) == ["corrupted"]

    replay(env)
    assert list(positions(env)) == ["A"]
    assert (env.raw.read().inputFiles(), rows(env.history.read())) == (
        raw_files,
        original_history,
    )
    land_file(env, "2.json", make_ping_line("B", TEN))
    assert [record.counts["n_input"] for record in run_tracking(env)] == [1, 1, 1]


def test_stages_resume_after_compaction_without_reprocessing(env):
    land_file(env, "1.json", make_ping_line("A", TEN))
    run_tracking(env)
    compact(env)
    land_file(env, "2.json", make_ping_line("A", TEN), make_ping_line("A", ELEVEN))
    _, cleaning_run, position_run = run_tracking(env)
    assert (
        cleaning_run.counts["n_inserted"],
        position_run.counts["n_input"],
        env.history.read().count(),
    ) == (1, 1, 2)


def test_refresh_details_is_idempotent_and_preserves_positions_and_timestamps(
    spark, env
):
    land_file(env, "1.json", make_ping_line("A", TEN), make_ping_line("B", TEN))
    run_tracking(env)
    positions_before = positions(env, "latitude", "event_ts", "position_updated_at")
    seed_roster(
        env, make_df(spark, [make_truck("A", "Bo"), make_truck("C")], schemas.ROSTER)
    )
    for changed in (True, False):
        assert_same_rows(
            rows(refresh_details(env).select("truck_id", "driver", "changed")),
            [("A", "Bo", changed), ("B", None, False)],
        )
    assert (
        positions(env, "latitude", "event_ts", "position_updated_at")
        == positions_before
    )


@pytest.mark.parametrize("second_id", ["B", None])
def test_seed_roster_rejects_duplicate_or_null_truck_id(spark, env, second_id):
    seed_roster(env, make_df(spark, [make_truck("A")], schemas.ROSTER))
    with pytest.raises(PySparkException, match="null or repeated truck_id"):
        seed_roster(
            env,
            make_df(
                spark, [make_truck("B"), make_truck(second_id, "Bo")], schemas.ROSTER
            ),
        )
    assert rows(env.roster.read()) == [make_truck("A")]


def test_rerunning_setup_preserves_rows_and_migrated_columns(env):
    land_file(env, "1.json", make_ping_line("A", TEN))
    run_tracking(env)
    tables_before = read_core_tables(env)
    set_up(env)
    assert read_core_tables(env) == tables_before


def test_position_stage_requires_migration(spark, tmp_path):
    env = Environment.open(spark, str(tmp_path), "prod")
    set_up(env)
    with pytest.raises(RuntimeError, match="run the migrations"):
        run_tracking(env)


@pytest.mark.parametrize(
    ("root", "name"),
    [
        ("/data", ""),
        ("/data", " "),
        ("/data", "../prod"),
        ("/data", "a/b"),
        (" ", "dev"),
    ],
)
def test_environment_rejects_blank_values_and_path_traversal(spark, root, name):
    with pytest.raises(ValueError):
        Environment.open(spark, root, name)
