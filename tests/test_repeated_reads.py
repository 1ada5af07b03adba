"""Tests that jobs avoid redundant table scans. Pings and geofences are synthetic."""

import pytest

from pingtrail import schemas
from pingtrail.jobs.maintenance import compact, get_table_sizes
from pingtrail.operators.polygons import FenceIndex
from pingtrail.streaming.cleaning import enable_event_id_dedup
from pingtrail.streaming.geofence_events import (
    get_geofence_events_table,
    geofence_stage,
)
from tests.builders import DAY, at, make_df, history, make_ping
from tests.comparison import assert_same_rows, rows

YARD_GEOFENCE = (
    1,
    "Yard",
    "depot",
    40.0,
    -90.0,
    [(39.0, -91.0), (39.0, -89.0), (41.0, -89.0), (41.0, -91.0)],
)
INSIDE, OUTSIDE = 40.0, 50.0
N_PINGS = 3000


@pytest.fixture
def rows_read(spark):
    """Return a function that runs a callable and counts the input rows read by its Spark tasks."""
    context = spark.sparkContext._jsc.sc()

    def count_input_rows(action):
        first_stage_id = context.dagScheduler().nextStageId()
        action()
        context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
        tracked_stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, stage_ids
        )
        return sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in tracked_stage_ids
        )

    return count_input_rows


def build_yard_geofence_stage(env):
    return geofence_stage(
        env, FenceIndex.build(make_df(env.spark, [YARD_GEOFENCE], schemas.GEOFENCES))
    )


@pytest.mark.parametrize(
    ("any_spark", "n_scans"), [("default", 2), ("strained", 3)], indirect=["any_spark"]
)
def test_geofence_stage_scans_batch_twice_or_three_times_without_broadcasts(
    any_spark, env, rows_read, n_scans
):
    pings = [
        make_ping("A", n, INSIDE if n < 100 else OUTSIDE, delay=DAY - n)
        for n in range(N_PINGS)
    ]
    env.history.append(history(any_spark, pings))
    assert rows_read(build_yard_geofence_stage(env).run) // N_PINGS == n_scans
    assert_same_rows(
        rows(get_geofence_events_table(env).read()),
        [("A", 1, at(0), "enter"), ("A", 1, at(100), "exit")],
    )


def test_geofence_stage_handles_duplicate_late_and_incomplete_pings(any_spark, env):
    batches = [
        [make_ping("A", 0), make_ping("A", 0), make_ping("B", 0), make_ping(None, 0)],
        [
            make_ping("A", 10)._replace(event_ts=None),
            make_ping("B", 10, latitude=None),
            make_ping(None, 10),
        ],
        [],
        [
            make_ping("A", -5, OUTSIDE, delay=80),
            make_ping("A", 20),
            make_ping("A", DAY, OUTSIDE),
            make_ping("A", DAY, OUTSIDE),
        ]
        + [make_ping("B", 20)._replace(ingestion_ts=None)],
    ]
    stage = build_yard_geofence_stage(env)
    for pings in batches:
        env.history.append(history(any_spark, pings))
        stage.run()
    entries = [("A", 0), ("B", 0), ("B", 20), (None, 0), (None, 10)]
    exits = [("A", 1, at(DAY), "exit"), ("B", 1, at(10), "exit")]
    expected = [
        (truck_id, 1, at(seconds), "enter") for truck_id, seconds in entries
    ] + exits
    assert_same_rows(rows(get_geofence_events_table(env).read()), expected)


def get_table_row_counts(env):
    return dict(rows(get_table_sizes(env).select("table_name", "n_rows")))


def test_table_sizes_avoid_full_scan_and_preserve_session_conf(spark, env, rows_read):
    env.history.append(history(spark, [make_ping("A", n) for n in range(N_PINGS)]))
    original_conf = spark.conf.getAll
    assert rows_read(lambda: get_table_row_counts(env)) <= len(
        env.history.read().inputFiles()
    )
    assert spark.conf.getAll == original_conf


def test_table_sizes_include_null_and_duplicate_rows_but_exclude_expired(spark, env):
    env.raw.append(make_df(spark, [(None,) * len(schemas.RAW)] * 2, schemas.RAW))
    env.raw.append(make_df(spark, [], schemas.RAW))
    env.history.append(
        history(
            spark,
            [
                make_ping("A", 0),
                make_ping("A", DAY),
                make_ping("A", DAY),
                make_ping(None, DAY),
            ],
        )
    )
    enable_event_id_dedup(env)
    compact(env)
    expected = {
        "bronze_pings": 2,
        "silver_pings": 4,
        "truck_details": 0,
        "gold_truck_positions": 0,
    }
    assert get_table_row_counts(env) == expected
    env.history.expire_before("2024-03-02")
    assert get_table_row_counts(env) == expected | {"silver_pings": 3}
