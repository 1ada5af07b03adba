"""Tests for time-ordered and rank operators, with expected results computed from sorted Python lists."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit

from pingtrail import settings
from pingtrail.operators import ranks, sequences
from pingtrail.settings import override_conf
from tests.builders import at, make_df
from tests.comparison import assert_same_rows, rows

TIMELINE_SCHEMA = "key string, ts timestamp, value int"


@pytest.fixture(params=[7, 60, 10**6], ids=lambda seconds: f"slices of {seconds}s")
def sliced(request, spark):
    with override_conf(spark, {settings.SLICE_SECONDS: str(request.param)}):
        yield spark


@pytest.fixture(scope="module")
def timelines():
    rng = random.Random(3)
    offsets_by_key = {
        "dense": range(-100, 200),
        "sparse": sorted(rng.sample(range(0, 6000, 10), 80)),
        "": [5],
    }
    return [
        [(key, at(seconds), rng.randrange(100)) for seconds in offsets]
        for key, offsets in offsets_by_key.items()
    ]


def timelines_to_df(spark, timelines):
    return make_df(
        spark,
        [row for timeline in timelines for row in reversed(timeline)],
        TIMELINE_SCHEMA,
    )


@pytest.mark.parametrize("within", [None, 60])
def test_finds_previous_rows_across_slices(sliced, timelines, within):
    expected = [
        (
            *row,
            *(
                prev_row[1:]
                if prev_row
                and (row[1] - prev_row[1]).total_seconds() <= (within or 1e9)
                else (None, None)
            ),
        )
        for timeline in timelines
        for prev_row, row in zip([None, *timeline], timeline)
    ]
    result_df = sequences.with_previous(
        timelines_to_df(sliced, timelines), ["key"], "ts", ["value"], within
    )
    assert_same_rows(rows(result_df.drop(sequences.SLICE_COLUMN)), expected)


def test_finds_previous_and_next_rows_across_slices(sliced, timelines):
    padded = [
        [(None, None, None), *timeline, (None, None, None)] for timeline in timelines
    ]
    expected = [
        (*row, *prev_row[1:], *next_row[1:])
        for timeline in padded
        for prev_row, row, next_row in zip(timeline, timeline[1:], timeline[2:])
    ]
    result_df = sequences.with_neighbours(
        timelines_to_df(sliced, timelines), ["key"], "ts", ["value"]
    )
    assert_same_rows(rows(result_df.drop(sequences.SLICE_COLUMN)), expected)


def test_preceding_max_starts_from_initial_value(sliced, timelines):
    initial_values = {"sparse": [50], "absent": [1]}
    expected = [
        (
            *row,
            max(
                [
                    *initial_values.get(row[0], []),
                    *(value for _, _, value in timeline[:index]),
                ],
                default=None,
            ),
        )
        for timeline in timelines
        for index, row in enumerate(timeline)
    ]
    initial_df = make_df(
        sliced,
        [(key, value) for key, (value,) in initial_values.items()],
        "key string, value int",
    )
    assert_same_rows(
        rows(
            sequences.with_preceding_max(
                timelines_to_df(sliced, timelines),
                ["key"],
                "ts",
                "value",
                "peak",
                initial_df,
            )
        ),
        expected,
    )


def test_as_of_join_matches_version_effective_at_fact_time(sliced):
    versions_df = make_df(
        sliced,
        [("a", None, 0), ("a", at(100), None), ("a", at(500), 2), ("b", at(100), 3)],
        "key string, since timestamp, v int",
    )
    expected = [
        ("a", at(99), 0),
        ("a", at(100), None),
        ("a", at(500), 2),
        ("a", at(9000), 2),
        ("b", at(0), None),
        ("c", at(0), None),
    ]
    facts_df = make_df(
        sliced, [row[:2] for row in expected], "key string, ts timestamp"
    )
    assert_same_rows(
        rows(sequences.join_as_of(facts_df, versions_df, ["key"], "ts", "since")),
        expected,
    )


def test_merges_chains_across_slices(sliced, timelines):
    expected = []
    for timeline in timelines:
        for is_linked, group in groupby(
            zip(timeline, timeline[1:]), key=lambda link: link[1][2] >= 10
        ):
            links = list(group)
            if is_linked:
                expected.append(
                    (
                        timeline[0][0],
                        links[0][0][1],
                        links[-1][1][1],
                        sum(end[2] for _, end in links),
                    )
                )
    lagged_df = sequences.with_previous(
        timelines_to_df(sliced, timelines), ["key"], "ts"
    )
    links = lagged_df.withColumnsRenamed(
        {"previous_ts": "start_ts", "ts": "end_ts"}
    ).filter("start_ts IS NOT NULL AND value >= 10")
    assert_same_rows(
        rows(sequences.merge_chains(links, ["key"], {"value": F.sum})), expected
    )


def test_values_at_ranks_are_exact_over_full_int64_range(any_spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.randrange(-(2**63), 2**63) for _ in range(300)],
        "narrow": [2**40 + rng.randrange(-30, 30) for _ in range(300)],
        "mixed": [rng.randrange(2 ** rng.randrange(1, 50)) for _ in range(301)],
        None: [7],
    }
    df = make_df(
        any_spark,
        [
            *((key, value) for key, values in groups.items() for value in values),
            ("empty", None),
        ],
        "key string, value long",
    )
    target_ranks = {
        "least": lambda n: lit(1),
        "middle": lambda n: ceil(n / 2),
        "greatest": lambda n: n,
    }
    expected = [
        (key, min(values), sorted(values)[(len(values) - 1) // 2], max(values))
        for key, values in groups.items()
    ]
    assert_same_rows(
        rows(ranks.values_at_ranks(df, ["key"], "value", target_ranks)), expected
    )


def test_row_numbers_are_consecutive_across_blocks(spark):
    sort_values = [-5, 1, 2, 2**20 - 1, 2**20, 2**20 + 9, 2**45]
    df = make_df(
        spark,
        [(key, value) for key in "ab" for value in reversed(sort_values)],
        "key string, line long",
    )
    expected = [
        (key, value, row_number)
        for key in "ab"
        for row_number, value in enumerate(sort_values, start=1)
    ]
    assert_same_rows(
        rows(ranks.with_row_number(df, ["key"], "line", "number")), expected
    )
