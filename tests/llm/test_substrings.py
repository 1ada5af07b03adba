"""Tests for substring deduplication and its BWT/LCP index against a brute-force reference."""

import random
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pingtrail.llm import queries, substrings
from pingtrail.llm.bwt import build_index
from pingtrail.llm.substrings import find_duplicate_substrings
from pingtrail.llm.texts import TextBatch
from tests.comparison import assert_same_rows, collect_records, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    normalize_and_sort_documents,
    generate_text,
    read_documents,
)


def brute_force_deduplicate(docs, min_bytes):
    """Return the removed spans and retained bytes of each document, keyed by (doc_id, text)."""
    seen, results = set(), {}
    for doc_id, text in normalize_and_sort_documents(docs):
        data = text.encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = [True] * min_bytes
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], retained_bytes
    return results


def assert_matches_brute_force(spark, docs, min_bytes, **options):
    result = collect_records(
        find_duplicate_substrings(make_documents_df(spark, docs), min_bytes, **options)
    )
    expected = brute_force_deduplicate(docs, min_bytes)
    assert len(result) == len(docs) and any(row["removed"] for row in result)
    for row in result:
        assert (row["removed"], row["kept"]) == expected[
            row["doc_id"], row["text"] or ""
        ], row["doc_id"]
    assert_columns_preserved(result, "removed", "kept")


@settings(deadline=None, max_examples=60, database=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    ),
    limit=st.sampled_from([3, 255, 300]),
    block_records=st.sampled_from([3, 7, 1000]),
)
def test_index_matches_naive_suffix_sort(
    tmp_path_factory, strings, limit, block_records
):
    scratch_dir = tmp_path_factory.mktemp("column files")
    index = build_index(
        TextBatch.of(pa.array(strings)), limit, f"file:{scratch_dir}", block_records
    )
    suffixes = sorted(
        (s[offset:], -len(s), i, offset)
        for i, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    assert index.bwt.tolist() == [
        strings[i][offset - 1] if offset else -1 for *_, i, offset in suffixes
    ]
    assert index.lcp.tolist() == [
        0,
        *(min(limit, len(commonprefix([a[0], b[0]]))) for a, b in pairwise(suffixes)),
    ]
    ranks = index.leading_ranks(np.array([len(string) for string in strings]))
    assert [suffixes[rank][2:] for rank in ranks] == [
        (i, offset) for i, s in enumerate(strings) for offset in range(len(s))
    ]
    assert not any(scratch_dir.iterdir())


def test_handles_duplicates_overlaps_near_misses_and_edge_case_rows(spark):
    passage = generate_text(1, 60)
    docs = [
        (5, f"{generate_text(2, 30)} {passage} {generate_text(3, 30)}"),
        (1, passage),
        (2, f"<{passage[7:106]}>"),
        (3, f"<{passage[7:107]}>"),
        (4, "a" * 250),
        (6, passage[:60]),
        (7, passage[60:150]),
        (8, "é" + "ü" * 60),
        (9, "©" + "ü" * 50),
        (1000, LONG_TEXT[60_000:140_000]),
    ]
    assert_matches_brute_force(spark, docs + EDGE_CASE_DOCUMENTS, 100)


@pytest.mark.parametrize(
    "crowd_size", [3, 10_000], ids=["crowded anchors", "all in collections"]
)
def test_deduplicates_dense_repeats_regardless_of_skew_threshold(strained, crowd_size):
    rng = random.Random(4)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(
        strained, docs, 15, collection_bytes=5000, crowd_size=crowd_size
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_duplicate_substrings(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, small_data):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in brute_force_deduplicate(
            read_documents(small_data), 100
        ).items()
    ]
    assert_same_rows(rows(queries.find_duplicate_passages(spark, small_data)), expected)


@pytest.mark.parametrize(
    ("second", "indexed", "firsts"),
    [
        (b"XYcdefgZ", [b"cdefg", b"cdefg"], [(0, 0, 7), (1, 0, 2), (1, 4, 5)]),
        (b"XYcdeZ", [], [(0, 0, 7), (1, 0, 3)]),
    ],
)
def test_indexes_only_candidate_duplicate_spans(
    tmp_path, monkeypatch, second, indexed, firsts
):
    captured_strings = []

    def build_index_spy(strings, *args):
        captured_strings.extend(strings)
        return build_index(strings, *args)

    monkeypatch.setattr(substrings, "build_index", build_index_spy)
    collection = pa.table(
        {
            "bytes": [b"abcdefghij", second],
            "doc": [0, 1],
            "variant": [0, 0],
            "start": [0, 0],
        }
    )
    result = substrings._find_first_in_collection(collection, 4, f"file:{tmp_path}")
    assert (
        captured_strings == indexed
        and list(zip(result["doc"], result["start"], result["end"])) == firsts
    )
