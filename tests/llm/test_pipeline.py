"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from pingtrail.sources.scratch import materialize
from tests.builders import make_arrow_table, make_df
from tests.comparison import collect_records, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = generate_text(77, 20)
FOOTER_TEXT = generate_text(78, 8)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_removes_injected_defects_and_keeps_clean_documents(spark, data_dir):
    clean_docs = {
        doc_id: (generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 10)
    }
    dirty_docs = {
        101: f"{generate_text(101, 60)}\n{FOOTER_TEXT}",
        102: f"{generate_text(102, 60)}\n{FOOTER_TEXT}",
        103: generate_text(103, 900),
        104: generate_text(103, 900) + " more",
        105: f"{generate_text(105, 60)} {BENCHMARK_QUESTION}",
        106: f"{BENCHMARK_QUESTION} {generate_text(106, 3)}",
    }
    input_rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in clean_docs.items()
    ]
    input_rows += [
        (doc_id, text, "north", "web", len(text)) for doc_id, text in dirty_docs.items()
    ]
    input_rows += [
        (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    docs_df = make_df(spark, input_rows, DOCUMENTS_SCHEMA)
    stage_results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, add_conflicting_columns(docs_df), str(data_dir))
        )
        stage_results.append(collect_records(docs_df))
        assert (
            stage is corpus_pipeline.pack_sequences
            or docs_df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        )

    ids = [
        {row[0] for row in input_rows},
        *({row["doc_id"] for row in result} for result in stage_results),
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {901, 902, 903, 904},
        set(),
        {104},
        {106},
        set(),
    ]
    final_docs = {row["doc_id"]: row for row in stage_results[-2]}
    assert all(
        (final_docs[doc_id]["text"], final_docs[doc_id]["lang"]) == original
        for doc_id, original in clean_docs.items()
    )
    assert [final_docs[doc_id]["text"] for doc_id in (101, 102, 105)] == [
        dirty_docs[101],
        generate_text(102, 60),
        generate_text(105, 60) + " ",
    ]
    assert all(
        row["n_chars"] in (None, len(row["text"])) for row in final_docs.values()
    )
    assert [row["lang"] for row in stage_results[-2] if row["doc_id"] == 905] == [
        "north"
    ]


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    pq.write_table(
        make_arrow_table([], StructType.fromDDL(DOCUMENTS_SCHEMA)),
        data_dir / "documents.parquet",
    )
    assert rows(corpus_pipeline.run(spark, str(data_dir))) == []


def test_rerun_resumes_after_last_completed_stage(spark, data_dir, monkeypatch, capsys):
    pq.write_table(pa.table({"doc_id": [1, 2, 3]}), data_dir / "documents.parquet")
    output_dir = str(data_dir / "output")

    def run_with_filters(*conditions):
        stages = [
            lambda spark, docs_df, sf_dir, condition=condition: docs_df.filter(
                condition
            )
            for condition in conditions
        ]
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(["first", "second"], stages))
        )
        corpus_pipeline.main(["--data", str(data_dir), "--output", output_dir])

    with pytest.raises(Exception, match="power cut"):
        run_with_filters("doc_id > 1", "assert_true(doc_id < 3, 'power cut') IS NULL")
    run_with_filters("false", "doc_id > 2")
    assert capsys.readouterr().out == "first: 2 rows\nsecond: 1 rows\n"
    with pytest.raises(ValueError, match="another data set"):
        corpus_pipeline.build(spark, str(data_dir / "other"), output_dir)
