"""Tests for line deduplication and its index of sorted runs."""

import pytest

from pingtrail.llm import queries
from pingtrail.llm.lines import LineIndex, SortedRun, dedup_batch, dedup_lines
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_records, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    normalize_and_sort_documents,
)


def brute_force_dedupe_lines(docs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {
        normalize(line): doc_id
        for doc_id, text in reversed(normalize_and_sort_documents(docs))
        for line in text.split("\n")
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_line_hashes_df(spark, *lines):
    return make_df(
        spark,
        [(bytes([hash_byte]), doc_id) for hash_byte, doc_id in lines],
        "line_hash binary, doc long",
    )


@pytest.mark.parametrize("n_batches", [1, 4])
def test_keeps_line_in_first_document_regardless_of_batch_count(strained, n_batches):
    docs = [
        (7, "Shared LINE one\r\nnine char\nÉtat civil\n\n"),
        (2, "shared line one\nnine char\nshared line one\nétat civil\néééééééés"),
        (9, "\t État civil\x0b\néééééééés\n\u00a0shared line one"),
        (1000, LONG_TEXT[30:] + "\nshared line one"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = collect_records(
        dedup_lines(make_documents_df(strained, docs), n_batches=n_batches, fanout=2)
    )
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in result
    ]
    assert_same_rows(actual, brute_force_dedupe_lines(docs))
    assert (
        next(row["text"] for row in result if row["doc_id"] == 7)
        == "nine char\nÉtat civil\n\n"
    )
    assert_columns_preserved(result, "n_lines")


def test_index_compacts_runs_by_level_and_batch_replay_is_idempotent(
    strained, tmp_path, capsys
):
    index = LineIndex(strained, str(tmp_path / "line index"), fanout=2)
    batches = {
        batch_id: make_line_hashes_df(
            strained, (0, batch_id), (batch_id, batch_id), (batch_id, 99)
        )
        for batch_id in range(1, 6)
    }
    results = [
        sorted(rows(index.add(lines_df, batch_id)))
        for batch_id, lines_df in batches.items()
    ]
    assert results == [
        [(b"\0", 1), (b"\1", 1)],
        *([(bytes([batch_id]), batch_id)] for batch_id in range(2, 6)),
    ]
    assert index.runs() == [SortedRun(2, 1, 4), SortedRun(0, 5, 5)]
    assert rows(index.add(batches[2], 2)) == results[1]
    with pytest.raises(ValueError, match="greater number"):
        index.add(batches[1], 0)

    index.unseen(batches[1]).explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)


def test_later_job_drops_lines_seen_by_earlier_job(spark, tmp_path):
    def run_job(batch_id, *docs):
        return rows(
            dedup_batch(
                make_documents_df(spark, docs),
                LineIndex(spark, str(tmp_path)),
                batch_id,
            ).select("text")
        )

    assert run_job(1, (5, "the first line")) == [("the first line",)]
    assert run_job(2, (1, "The first line\nthe second line")) == [("the second line",)]


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.find_duplicate_lines(spark, small_data),
        small_data,
        queries.DUPLICATE_LINES_SQL,
    )
