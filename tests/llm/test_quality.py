"""Tests for the quality rules and the quality classifier. The low-quality texts are synthetic."""

import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from pingtrail.llm import queries
from pingtrail.llm.logistic import fit_calibration, fit_logistic, sigmoid
from pingtrail.llm.quality import fit_quality_model, evaluate_quality
from tests.builders import make_df
from tests.comparison import collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    read_documents,
    read_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    ]


def make_low_quality_text(seed):
    return generate_text(seed, 40).replace(" ", "$$$ ")


def test_fit_recovers_known_weights_and_calibration_corrects_distortion():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    margins = features @ [2, -1, 0] + 0.5
    labels = rng.random(len(features)) < sigmoid(margins)
    model = fit_logistic(features, labels[:, None], penalty=0.01)
    assert [*model.weights.ravel(), *model.intercepts] == pytest.approx(
        [2, -1, 0, 0.5], abs=0.1
    )
    distorted = 5 * margins + 3
    assert fit_calibration(distorted, labels).probabilities(distorted) == pytest.approx(
        sigmoid(margins), abs=0.02
    )


def test_computes_metrics_and_filter_decisions_with_edge_case_rows(spark):
    examples = [
        (
            doc_id,
            make_low_quality_text(doc_id) if doc_id % 2 else generate_text(doc_id, 40),
        )
        for doc_id in range(80)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + [
        (0, 1),
        (2, 0),
        (None, 1),
        (905, None),
        (5000, 0),
    ]
    model = fit_quality_model(
        make_documents_df(spark, examples + EDGE_CASE_DOCUMENTS),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    docs = [
        (1, generate_text(201, 10)),
        (2, generate_text(202, 9)),
        (3, make_low_quality_text(203)),
        (4, f"{generate_text(204, 45)} {generate_text(204, 5)}"),
        (5, f"{generate_text(204, 44)} {generate_text(204, 5)}"),
        (6, "a <b>\n \na <b>\n \na <b> \na <b>\nx x x x x x"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = collect_records(evaluate_quality(make_documents_df(spark, docs), model))
    assert len(result) == len(docs)
    assert all(
        [row[name] for name in METRIC_COLUMNS] == brute_force_metrics(row["text"])
        for row in result
    )
    assert {row["doc_id"] for row in result if row["kept"]} - {None} == {
        1,
        4,
        905,
        906,
        910,
        -(2**63),
    }
    assert_columns_preserved(result, "n_words", "kept")
    assert rows(evaluate_quality(make_documents_df(spark, []), model)) == []


def test_applies_only_base_rules_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, make_low_quality_text(1)), (2, "short")])
    scored_df = evaluate_quality(
        docs_df, fit_quality_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
    )
    assert sorted(rows(scored_df.select("doc_id", "quality_score", "kept"))) == [
        (1, 0.5, True),
        (2, 0.5, False),
    ]


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, sample_data):
    docs_df, labels_df = (
        queries.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    scored_df = evaluate_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter(col("doc_id") % 3 > 0))
    )
    scores = dict(rows(scored_df.select("doc_id", "quality_score")))
    held_out = [
        row for row in read_rows(sample_data, "labels") if row["doc_id"] % 3 == 0
    ]
    errors = [row["quality"] - scores[row["doc_id"]] for row in held_out]
    assert (
        fmean(abs(error) < 0.5 for error in errors) > 0.9 and abs(fmean(errors)) < 0.06
    )


def test_query_computes_metrics_for_every_document(spark, small_data):
    result = collect_records(queries.classify_document_quality(spark, small_data))
    metrics_by_doc = {
        row["doc_id"]: [row[name] for name in METRIC_COLUMNS] for row in result
    }
    assert metrics_by_doc == {
        doc_id: brute_force_metrics(text) for doc_id, text in read_documents(small_data)
    }
