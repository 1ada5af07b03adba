"""Tests for language identification: error-correcting output codes, held-out accuracy and edge cases."""

from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from pingtrail.llm import queries
from pingtrail.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    make_codewords,
)
from pingtrail.llm.training import sample_texts
from tests.builders import make_df
from tests.comparison import collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (doc_id, generate_text(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        (100, None, "north"),
        (101, "123", "digits"),
        (None, "no id", "other"),
        (102, "no label", None),
        examples[0],
    ]
    return fit_language_model(
        add_conflicting_columns(
            make_df(spark, examples + edge_cases, LABELLED_DOCUMENTS_SCHEMA)
        )
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 6), (40, 34)]
)
def test_codewords_have_expected_min_hamming_distance_and_no_constant_bits(
    n_languages, distance
):
    codewords = make_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) == distance
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decode_corrects_single_bit_errors_and_ignores_zero_weight_bits():
    codewords = make_codewords(4)
    corrupted_margins = 3.0 * codewords[2] * (1 - 2 * np.eye(7))
    uniform_model = LanguageModel(
        tuple("abcd"), codewords, np.full((4, 7), 1 / 7), None
    )
    assert (uniform_model.decode(corrupted_margins).argmax(axis=1) == 2).all()
    weights = np.tile(np.append(0, np.full(6, 1 / 6)), (4, 1))
    assert (
        LanguageModel(tuple("abcd"), codewords, weights, None)
        .decode(codewords[2:3] * [-99, *[1] * 6])
        .argmax()
        == 2
    )


def test_handles_edge_case_rows_and_ambiguous_texts(spark, model):
    assert model.languages == tuple(sorted(SYLLABLES))
    docs = [
        (1, generate_text(500, 30, "west").upper()),
        (2, "語言識別 " * 30),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = collect_records(identify_language(make_documents_df(spark, docs), model))
    predictions = {
        row["doc_id"]: (row["lang_pred"], row["ambiguous"]) for row in result
    }
    assert len(result) == len(docs) and all(0 <= row["score"] <= 1 for row in result)
    assert [predictions[doc_id] for doc_id in (1, 905, 910)] == [
        ("west", False),
        ("north", False),
        ("north", False),
    ]
    assert [predictions[doc_id] for doc_id in range(901, 905)] == [("und", True)] * 4
    assert predictions[2][0] in SYLLABLES and predictions[2][1]
    assert_columns_preserved(result, "score")
    assert rows(identify_language(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [([], ("und", 0.0, False)), ([(1, "a", "x")], ("x", 1.0, False))],
)
def test_model_handles_zero_or_one_language(spark, examples, verdict):
    degenerate_model = fit_language_model(
        make_df(spark, examples, LABELLED_DOCUMENTS_SCHEMA)
    )
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "word")]), degenerate_model
    )
    assert rows(predictions_df.select("lang_pred", "score", "ambiguous")) == [verdict]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(strained):
    docs_df = make_df(
        strained,
        [
            (doc_id, "text", "rare" if doc_id < 30 else "common")
            for doc_id in range(3000)
        ],
        LABELLED_DOCUMENTS_SCHEMA,
    )
    first, second = (
        rows(sample_texts(df, df.drop("text"), 50, "lang"))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sorted(first) == sorted(second) and len(first) == 50
    assert 15 <= [lang for _, lang, _ in first].count("rare") <= 30


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_data, "documents")
    }
    result = collect_records(queries.detect_document_languages(spark, sample_data))
    held_out = [row for row in result if row["held_out"]]
    assert len(result) == len(true_labels) and len(held_out) == pytest.approx(
        len(true_labels) / 3, rel=0.15
    )
    assert (
        fmean(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out) > 0.98
    )
    assert fmean(row["ambiguous"] for row in held_out) < 0.02
