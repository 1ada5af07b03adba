"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256
from statistics import fmean

import numpy as np
import pytest

from pingtrail.llm import queries
from pingtrail.llm.pii.boosting import fit_trees
from pingtrail.llm.pii.detector import fit_detector, redact
from pingtrail.llm.pii.examples import generate_synthetic_examples
from pingtrail.llm.pii.patterns import find_base_matches
from tests.comparison import collect_records, rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    read_documents,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def brute_force_find_pii(text):
    def is_valid(kind, value):
        digits = [
            int(character) for character in reversed(value) if character.isdigit()
        ]
        passes_luhn = (
            sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits))
            % 10
            == 0
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "email": True,
            "card": 14 <= len(digits) <= 19 and passes_luhn,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(
            make_documents_df(
                spark,
                [(n, generate_text(n, 50)) for n in range(20)] + EDGE_CASE_DOCUMENTS,
            )
        )
    )


def test_optimized_search_matches_reference_patterns():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"a@@...- +(é\n",
        "b.c",
        "1.",
        "0255",
        "256",
        "7.8",
        "4111 1111 ",
        "11111111",
        "+1 23",
        "4567",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert sorted(find_base_matches(text)) == sorted(
            expected := brute_force_find_pii(text)
        ), text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(1).integers(0, 10, (3000, 4))
    labels = (features[:, 0] > 3) != (features[:, 1] > 6)
    trees = fit_trees(features[:2000], labels[:2000], n_trees=10, depth=3)
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).all()


def test_redacts_based_on_format_and_context(spark, detector):
    redactions = {
        "😀 to jo@mail.example.com from 10.0.0.1": "😀 to [EMAIL] from [IP]",
        "plain\npay 4111 1111 1111 1111 or +1 (555) 010-9999.": "plain\npay [CARD] or [PHONE].",
        "ask rené.12@mail3.example.com now": "ask [EMAIL] now",
        "ask jo [at] example [dot] com now": "ask [EMAIL] now",
        "we are on (555) 010-9999 all day": "we are on [PHONE] all day",
        "phone: 5550109999": "phone: [PHONE]",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "seen from 2001:db8::8a2e:370 twice": "seen from [IP] twice",
        'token = "0f3a9c41b27de8560f3a9c41b27de8561234abcd"': 'token = "[SECRET]"',
        f"{LONG_TEXT} jo@example.com": f"{LONG_TEXT} [EMAIL]",
    }
    non_pii_texts = [
        "order: 5550109999",
        "commit 0f3a9c41b27de8560f3a9c41b27de8561234abcd",
        "on 2024-03-15 at 12:30:45 we sold 1.250.000 units",
        "see 4111111111111112 and Version 2.0.",
        "a" * 200_000 + "@ " + "7" * 200_000,
    ]
    texts = [*redactions, *non_pii_texts]
    result = collect_records(
        redact(
            make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS]),
            detector,
        )
    )
    unchanged = [*non_pii_texts, *(text or "" for _, text in EDGE_CASE_DOCUMENTS)]
    assert [row["text"] for row in result] == [*redactions.values(), *unchanged]
    first_spans = [tuple(span.values()) for span in result[0]["pii_spans"]]
    assert first_spans == [("email", 5, 24, True, 1), ("ip", 30, 38, True, 1)]
    assert_columns_preserved(result, "pii_spans")
    assert rows(redact(make_documents_df(spark, []), detector)) == []


def test_redacts_unseen_examples_in_another_language(spark, detector):
    unseen_df = generate_synthetic_examples(
        make_documents_df(
            spark, [(n, generate_text(n, 50, "east")) for n in range(100, 110)]
        ),
        1000,
    )
    predicted, expected = set(), set()
    for row_index, row in enumerate(collect_records(redact(unseen_df, detector))):
        expected |= {(row_index, span["start"], span["end"]) for span in row["spans"]}
        spans = {
            (row_index, span["start"], span["end"]): span["is_base"]
            for span in row["pii_spans"]
        }
        predicted |= {
            span for span, is_base in spans.items() if span in expected or not is_base
        }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_untrained_detector_applies_only_base_patterns(spark):
    untrained_detector = fit_detector(
        generate_synthetic_examples(make_documents_df(spark, []))
    )
    redacted_df = redact(
        make_documents_df(spark, [(1, "a@b.cd or call (555) 010-9999")]),
        untrained_detector,
    )
    assert rows(redacted_df.select("text")) == [("[EMAIL] or call (555) 010-9999",)]


def test_query_reports_base_matches_with_low_false_positive_rate(spark, sample_data):
    texts = dict(read_documents(sample_data))
    result = collect_records(queries.detect_pii(spark, sample_data))
    assert len(result) == len(texts)
    false_positive_flags = []
    for row in result:
        base_spans = [
            ":".join(map(str, span))
            for span in brute_force_find_pii(texts[row["doc_id"]])
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(base_spans) <= set(row["spans"].split(","))
        if not base_spans and "token" not in texts[row["doc_id"]]:
            false_positive_flags.append(bool(row["spans"]))
    assert fmean(false_positive_flags) < 0.01
