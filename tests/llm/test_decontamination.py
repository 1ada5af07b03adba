"""Tests for benchmark decontamination against a brute-force reference. Benchmark items are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingtrail.llm import queries
from pingtrail.llm.automaton import SuffixAutomaton
from pingtrail.llm.decontamination import decontaminate
from pingtrail.llm.sieve import WindowHashFilter
from pingtrail.llm.texts import TextBatch
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_records
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=12)


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_decontaminate(text, items, min_words, min_coverage):
    """Return the retained words, the number of removed words and the matched item IDs."""
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        width = min(min_words, math.ceil(min_coverage * len(item_words)))
        windows = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        [word for i, word in enumerate(doc_words) if i not in hit_positions],
        len(hit_positions),
        sorted(matched_ids),
    )


def assert_matches_brute_force(
    spark, docs, items, min_words=10, min_coverage=1.0, **options
):
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    result = collect_records(
        decontaminate(
            make_documents_df(spark, docs),
            benchmark_df,
            min_words,
            min_coverage,
            **options,
        )
    )
    assert_same_rows(
        [
            (
                row["doc_id"],
                row["n_words"],
                words(row["text"]),
                row["n_hit"],
                row["item_ids"],
            )
            for row in result
        ],
        [
            (
                doc_id,
                len(words(text)),
                *brute_force_decontaminate(text, items, min_words, min_coverage),
            )
            for doc_id, text in docs
        ],
    )
    return result


@settings(deadline=None, database=None, max_examples=300)
@given(
    items=st.lists(TOKENS_STRATEGY, max_size=4),
    tokens=TOKENS_STRATEGY,
    width=st.integers(1, 5),
)
def test_automaton_finds_all_windows_and_longest_match(items, tokens, width):
    def contains(item, ngram):
        return any(item[i : i + len(ngram)] == ngram for i in range(len(item)))

    widths = [min(width, len(item)) for item in items]
    automaton = SuffixAutomaton(items, widths)
    matches = list(automaton.scan(tokens))
    actual = {
        (m.end, item)
        for m in matches
        for _, window in m.windows
        for item in automaton.items_of_window[window]
    }
    assert actual == {
        (end, item_index)
        for item_index, item in enumerate(items)
        for end in range(widths[item_index], len(tokens) + 1)
        if contains(item, tokens[end - widths[item_index] : end])
    }
    for end, longest, _ in matches:
        assert longest == max(
            n
            for n in range(end + 1)
            if any(contains(item, tokens[end - n : end]) for item in items)
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    batches=st.lists(st.lists(TOKENS_STRATEGY, max_size=3), max_size=2),
    tokens=TOKENS_STRATEGY,
    width=st.integers(1, 5),
)
def test_hash_filter_passes_exactly_the_texts_matched_by_automaton(
    batches, tokens, width
):
    def to_words(sequences):
        return TextBatch.of(
            pa.array(
                [" ".join(map(str, sequence)) for sequence in sequences], pa.string()
            )
        ).words()

    def get_window_widths(items):
        return np.array([min(width, len(item)) for item in items], int)

    items = [item for batch in batches for item in batch]
    hash_filter = WindowHashFilter(
        (to_words(batch), get_window_widths(batch)) for batch in batches
    )
    has_window = any(SuffixAutomaton(items, get_window_widths(items)).scan(tokens))
    assert hash_filter.may_match(to_words([[], [7], tokens, []])).tolist() == [
        False,
        False,
        has_window,
        False,
    ]


@pytest.mark.parametrize(
    "block_bytes", [1, 10_000], ids=["an automaton per item", "one automaton"]
)
def test_matches_long_and_short_items_with_edge_case_rows(spark, block_bytes):
    question = generate_text(1, 30).split()
    items = [
        (10, " ".join(question)),
        *[(9, "Who, ME?")] * 2,
        (3, None),
        (4, "?!"),
        (None, LONG_TEXT[-500:]),
    ]
    docs = [
        (1, f"Before: {', '.join(question[5:17]).upper()}. After"),
        (2, " ".join(question[5:14])),
        (3, f"who me {' '.join(question)} who"),
        (4, "me"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = assert_matches_brute_force(spark, docs, items, block_bytes=block_bytes)
    first, third = (
        next(row for row in result if row["doc_id"] == doc_id) for doc_id in (1, 3)
    )
    assert (first["text"], first["hit_spans"]) == (
        "Before: . After",
        [{"start": 1, "end": 13}],
    )
    assert first["longest_match"] == 12 and third["item_ids"] == ["10", "9"]
    assert_columns_preserved(result, "n_words")


@pytest.mark.parametrize(
    "block_bytes", [100, 10_000], ids=["several automata", "one automaton"]
)
def test_min_coverage_applies_regardless_of_block_size(strained, block_bytes):
    rng = random.Random(2)
    items, docs = (
        [(n, " ".join(rng.choices("abc", k=rng.randrange(size)))) for n in range(size)]
        for size in (15, 40)
    )
    assert any(
        row["n_hit"]
        for row in assert_matches_brute_force(
            strained, docs * 2, items, 6, 0.75, block_bytes=block_bytes
        )
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert assert_matches_brute_force(spark, [], [(1, "a b")]) == []
    assert [
        row["text"] for row in assert_matches_brute_force(spark, [(1, "a b")], [])
    ] == ["a b"]


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.find_benchmark_overlap(spark, small_data),
        small_data,
        queries.BENCHMARK_OVERLAP_SQL,
    )
