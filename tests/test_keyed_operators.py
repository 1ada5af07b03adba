"""Tests for deduplication, upserts and skew-safe joins."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit, spark_partition_id, xxhash64

from pingtrail.operators import joins, keyed, sizes
from pingtrail.schemas import PING_KEY
from pingtrail.settings import override_conf
from pingtrail.sources.scratch import materialize
from tests.builders import DAY, HOUR, make_df, history, make_ping
from tests.comparison import assert_same_rows, rows

VERSIONED_SCHEMA = "id string, version int, a string, b string"


def test_min_and_max_per_key_return_whole_rows_and_break_ties_deterministically(spark):
    df = make_df(
        spark,
        [
            ("x", 1, "z", None),
            ("x", 1, "y", "q"),
            ("x", 2, None, "r"),
            (None, 5, "n", "n"),
        ],
        VERSIONED_SCHEMA,
    )
    assert_same_rows(
        rows(keyed.min_row_per_key(df, ["id"], ["version"])),
        [("x", 1, "y", "q"), (None, 5, "n", "n")],
    )
    latest_df = keyed.max_row_per_key(df, ["id"], ["version"], count("*").alias("n"))
    assert_same_rows(rows(latest_df), [("x", 2, None, "r", 3), (None, 5, "n", "n", 1)])


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(spark):
    stored_df = make_df(
        spark, [("x", 1, "a", "b"), ("y", 1, "a", "b")], VERSIONED_SCHEMA
    )
    incoming_df = make_df(
        spark, [("x", 0, None, "c"), ("X", 0, "d", "e")], VERSIONED_SCHEMA
    )
    assert_same_rows(
        rows(keyed.upsert(stored_df, incoming_df, ["id"])),
        [("x", 0, None, "c"), ("X", 0, "d", "e"), ("y", 1, "a", "b")],
    )
    assert rows(keyed.filter_new_rows(stored_df, incoming_df, ["id"])) == [
        ("X", 0, "d", "e")
    ]


versions_strategy = st.dictionaries(
    st.sampled_from(["", "a", "A", "a "]),
    st.tuples(st.integers(0, 2), st.sampled_from(["p", "q", None])),
)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(stored=versions_strategy, incoming=versions_strategy)
def test_upsert_newer_replaces_only_with_strictly_newer_version(
    spark, stored, incoming
):
    expected = stored | {
        key: row
        for key, row in incoming.items()
        if key not in stored or row[0] > stored[key][0]
    }
    stored_df, incoming_df = (
        make_df(
            spark,
            [(key, *row) for key, row in records.items()],
            "id string, version int, a string",
        )
        for records in (stored, incoming)
    )
    merged_df = keyed.upsert_newer(stored_df, incoming_df, ["id"], ["version"])
    assert_same_rows(rows(merged_df), [(key, *row) for key, row in expected.items()])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(strained, how):
    left_df = make_df(
        strained,
        [(["hot", "hot", "unmatched", None, f"k{n}"][n % 5], n) for n in range(200)],
        "key string, n int",
    )
    right_df = make_df(
        strained,
        [("hot", 1), ("hot", 2), ("k4", 3), (None, 4), ("unused", 5)],
        "key string, m int",
    )
    assert_same_rows(
        rows(joins.join_lookup(left_df, right_df, ["key"], ["n"], how)),
        rows(left_df.join(right_df, "key", how)),
    )


def test_skewed_join_key_is_distributed_across_partitions(strained):
    facts_df = strained.range(3000).withColumn("key", lit("hot"))
    lookup_df = make_df(strained, [("hot", 1)], "key string, m int")
    partition_counts_df = (
        joins.join_lookup(materialize(facts_df), lookup_df, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(n for _, n in rows(partition_counts_df)) < 1500


def test_fits_broadcast_respects_threshold(spark):
    small_df, large_df = (
        materialize(spark.range(n).select(xxhash64("id").alias("key")).coalesce(1))
        for n in (10, 50_000)
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert sizes.fits_broadcast(small_df) and not sizes.fits_broadcast(large_df)


@pytest.mark.parametrize(("limit", "n_candidates"), [("10m", 4), ("8", 11), ("-1", 40)])
def test_stored_rows_are_pruned_by_batch_dates_and_keys(
    spark, env, limit, n_candidates
):
    times = [
        day * DAY + hour * HOUR + second
        for day in range(3)
        for hour in range(2)
        for second in range(10)
    ]
    env.history.append(history(spark, [make_ping("A", seconds) for seconds in times]))
    batch_df = history(
        spark,
        [make_ping("A", 0), *(make_ping("A", 2 * DAY + second) for second in range(3))],
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates_df = joins.find_stored_candidates(
            env.history, batch_df, PING_KEY, env.history.count_by_hour(batch_df)
        )
        assert set(rows(batch_df)) <= set(rows(candidates_df))
        assert candidates_df.count() == n_candidates
    assert not any("2024-03-02" in file for file in candidates_df.inputFiles())
