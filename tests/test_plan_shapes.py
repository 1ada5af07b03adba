"""Tests that physical plans avoid unnecessary work and distribute skewed keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    sin,
    spark_partition_id,
    timestamp_micros,
    when,
    xxhash64,
)

from pingtrail import settings
from pingtrail.analytics import roster, tracks
from pingtrail.jobs.maintenance import compact_ledgers
from pingtrail.operators import pings as steps
from pingtrail.operators import sizes
from pingtrail.operators.joins import find_stored_candidates
from pingtrail.operators.keyed import filter_new_rows
from pingtrail.schemas import PING_KEY
from pingtrail.settings import override_conf
from pingtrail.sources.datasets import Dataset
from pingtrail.sources.scratch import materialize
from pingtrail.streaming.event_ids import event_id_stage, get_event_keys_table
from pingtrail.streaming.positions import position_stage
from tests.builders import (
    DAY,
    HOUR,
    make_df,
    history,
    land_file,
    make_ping,
    make_ping_line,
)
from tests.comparison import assert_same_rows, rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_data):
    return Dataset(spark, small_data)


def count(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def test_validation_pushes_down_filters_and_parses_timestamps_once(plan, data):
    plan_text = plan(steps.filter_valid_pings(data.raw))
    assert (
        "GreaterThanOrEqual(latitude,-90.0)" in plan_text
        and "IsNotNull(truck_id)" in plan_text
    )
    assert count(plan_text, "Exchange") == 0 and plan_text.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("report", "n_shuffles"),
    [
        (tracks.get_recent_pings, 1),
        (tracks.resample, 1),
        (tracks.compute_daily_mileage, 2),
        (tracks.detect_stops, 2),
        (tracks.detect_trips, 2),
    ],
)
def test_track_reports_scan_once_prune_columns_and_avoid_python_udfs(
    plan, data, report, n_shuffles
):
    plan_text = plan(report(data.pings))
    assert (count(plan_text, "Scan"), count(plan_text, "Exchange")) == (1, n_shuffles)
    assert (
        "source_file" not in plan_text
        and "ingestion_ts" not in plan_text
        and "Python" not in plan_text
    )


def test_latest_pings_are_selected_before_shuffle(plan, data):
    assert "partial_max_by" in plan(
        steps.get_current_positions(data.pings, data.roster)
    )
    assert count(plan(tracks.get_recent_pings(data.pings)), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    ("limit", "n_broadcasts", "n_shuffles"), [("10m", 1, 0), ("100", 0, 2)]
)
def test_roster_is_broadcast_only_below_threshold(
    spark, plan, data, limit, n_broadcasts, n_shuffles
):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan_text = plan(steps.with_details(data.pings, data.roster, "driver"))
    assert (count(plan_text, "BroadcastExchange"), count(plan_text, "Exchange")) == (
        n_broadcasts,
        n_shuffles,
    )


def test_history_is_filtered_without_shuffle_even_for_large_batch(
    spark, plan, env, data
):
    env.history.append(data.pings)
    batch_df = history(
        spark,
        [
            make_ping("late", 0),
            *(make_ping("A", HOUR + second) for second in range(50)),
        ],
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "80"}):
        plan_text = plan(
            find_stored_candidates(
                env.history, batch_df, PING_KEY, env.history.count_by_hour(batch_df)
            )
        )
    assert (
        count(plan_text, "Scan parquet"),
        count(plan_text, "BroadcastHashJoin"),
        count(plan_text, "Exchange"),
    ) == (1, 1, 0)


def test_stored_event_ids_survive_compaction_and_are_not_shuffled(strained, plan, env):
    for year, event_ids in enumerate(["a", "ab", "ac"], start=2020):
        land_file(
            env,
            f"{year}.json",
            *(
                make_ping_line("A", f"{year}-01-01T00:00:00Z", event_id=event_id)
                for event_id in event_ids
            ),
        )
        assert event_id_stage(env).run().counts["n_inserted"] == 1
        compact_ledgers(env)
    event_keys_df = get_event_keys_table(env).read()
    assert len({file.rpartition("/")[0] for file in event_keys_df.inputFiles()}) == 1
    plan_text = plan(
        filter_new_rows(
            event_keys_df, make_df(strained, zip("xy"), "identity string"), ["identity"]
        )
    )
    assert (count(plan_text, "SortMergeJoin"), count(plan_text, "Exchange")) == (
        1,
        1,
    ) and "Bucketed: true" in plan_text


def test_skewed_keys_are_split_even_above_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_KEYS", 2)
    df = make_df(
        spark, [(key,) for key in range(1, 7) for _ in range(10 * key)], "key long"
    )
    split_counts_df = sizes.find_skewed_keys(df, ["key"], rows_per_share=10).added_to(
        df, ["key"]
    )
    assert_same_rows(rows(split_counts_df), [(key, key) for (key,) in rows(df)])


def test_position_stage_does_not_read_lineage_columns(env):
    assert position_stage(env).columns == (
        "truck_id",
        "latitude",
        "longitude",
        "event_ts",
    )


@pytest.mark.parametrize(
    "span_seconds", [30 * DAY, 600], ids=["over a month", "in one burst"]
)
def test_skewed_truck_id_is_distributed_across_tasks(spark, data, span_seconds):
    n_pings, row_id = 20_000, col("id")
    pings_df = materialize(
        spark.range(n_pings).select(
            when(row_id % 2 == 0, "busy")
            .otherwise((row_id % 999).cast("string"))
            .alias("truck_id"),
            sin(row_id).alias("latitude"),
            cos(row_id).alias("longitude"),
            timestamp_micros(row_id * (span_seconds * 10**6 // n_pings)).alias(
                "event_ts"
            ),
        )
    )
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
        settings.ROWS_PER_TASK: "1000",
    }
    with override_conf(spark, small_task_conf):
        for result_df in (
            tracks.get_all_legs(pings_df),
            roster.get_details_as_of(pings_df, data.roster, data.updates),
        ):
            partition_stats_df = result_df.groupBy(spark_partition_id()).agg(
                F.count("*"), F.max(xxhash64(*result_df.columns))
            )
            assert (
                max(n_rows for _, n_rows, _ in rows(partition_stats_df)) < n_pings / 8
            )
