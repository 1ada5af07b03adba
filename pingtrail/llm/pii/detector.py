"""Train a PII span classifier and use it to redact a corpus in a single pass without a shuffle."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from pingtrail.llm.documents import (
    Columns,
    make_arrow_udf,
    map_batches,
    with_struct_fields,
)
from pingtrail.llm.logistic import Calibration, fit_calibration
from pingtrail.llm.pii.boosting import BoostedTrees, fit_trees
from pingtrail.llm.pii.candidates import (
    extract_candidate_features,
    generate_candidates,
    find_candidate_lines,
)
from pingtrail.llm.pii.patterns import KINDS, Finding, find_base_matches
from pingtrail.llm.texts import TextBatch

# Scoring batch size. Bounds memory usage on number-heavy texts.
_CANDIDATES_PER_CALL = 20_000
_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, is_base: boolean, probability: double>"


@dataclass(frozen=True)
class Detector:
    """Boosted-tree candidate classifier with probability calibration and a decision threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]


def fit_detector(
    annotated_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 30_000
) -> Detector:
    """Train a detector on rows with a ``text`` and its PII ``spans``, given as (kind, start, end).

    Samples at most ``max_candidates`` candidates and trains the trees on two thirds. The rest are held out for
    calibration and to select each kind's lowest threshold, starting at 0.5, that achieves ``min_precision``.
    A kind that never achieves it falls back to the strict patterns, as all kinds do if there are no examples.
    """
    schema = "draw long, kind string, features array<int>, label boolean"
    texts = annotated_df.select(xxhash64("text").alias("draw"), "text", "spans")
    candidates = map_batches(texts, _label_candidates, schema).orderBy(
        xxhash64("draw", "features"), "label"
    )
    sample = candidates.limit(max_candidates).toArrow()
    n_features = len(extract_candidate_features("0", Finding("phone", 0, 1)))
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()
    # Split by text hash so overlapping candidates cannot leak between the training and holdout sets.
    is_holdout = sample["draw"].to_numpy() % 3 == 0

    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_calibration(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = [
        _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    ]
    return Detector(trees, calibration, dict(zip(KINDS, thresholds)))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``, and add the detected spans as ``pii_spans``.

    Each span has a kind, start and end character offsets in the original text, ``is_base`` and a ``probability``.
    Spans are sorted by start, then kind. Base spans come from the strict patterns and are always kept. Candidates that
    meet their threshold are added by descending probability, then length. A candidate that overlaps an existing span
    is dropped unless it extends a base span of the same kind. Overlapping spans are merged under the first one's tag.
    """
    redact_udf = make_arrow_udf(
        partial(_redact_batch, detector=detector),
        f"text string, pii_spans array<{_SPAN_SCHEMA}>",
    )
    return with_struct_fields(docs, redact_udf("text"))


def _featurize_candidates(
    lines: list[tuple[int, str]],
) -> Iterator[tuple[Finding, list[int]]]:
    for offset, line in lines:
        for candidate in generate_candidates(line):
            yield _shift_finding(candidate, offset), extract_candidate_features(
                line, candidate
            )


def _shift_finding(finding: Finding, offset: int) -> Finding:
    return Finding(finding.kind, finding.start + offset, finding.end + offset)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        for text, example in zip(
            TextBatch.of(batch["text"]).decoded(),
            batch.drop_columns("text").to_pylist(),
        ):
            true_spans = {
                Finding(span["kind"], span["start"], span["end"])
                for span in example["spans"] or []
                if span
            }
            for candidate, features in _featurize_candidates(
                list(find_candidate_lines(text))
            ):
                rows.append(
                    (
                        example["draw"],
                        candidate.kind,
                        list(map(int, features)),
                        candidate in true_spans,
                    )
                )
        if rows:
            yield dict(
                zip(["draw", "kind", "features", "label"], map(list, zip(*rows)))
            )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _redact_batch(column: pa.Array, detector: Detector) -> Columns:
    texts = TextBatch.of(column).decoded()
    lines_by_row = [list(find_candidate_lines(text)) for text in texts]
    scores_by_row: list[dict[Finding, float]] = [{} for _ in texts]
    featurized = (
        (row, *candidate)
        for row, lines in enumerate(lines_by_row)
        for candidate in _featurize_candidates(lines)
    )
    for chunk in batched(featurized, _CANDIDATES_PER_CALL):
        rows, candidates, features = zip(*chunk)
        probabilities = detector.calibration.probabilities(
            detector.trees.margins(np.array(features))
        )
        for row, candidate, probability in zip(
            rows, candidates, probabilities.tolist()
        ):
            if probability >= detector.thresholds[candidate.kind]:
                scores_by_row[row][candidate] = probability

    redacted, all_spans = [], []
    for text, lines, scores in zip(texts, lines_by_row, scores_by_row):
        base_spans = {
            _shift_finding(finding, offset)
            for offset, line in lines
            for finding in find_base_matches(line)
        }
        spans = sorted(
            base_spans | _select_spans(scores, base_spans),
            key=lambda s: (s.start, KINDS.index(s.kind), s.end),
        )
        redacted.append(_replace_spans_with_tags(text, spans))
        all_spans.append(
            [
                (*span, span in base_spans, 1.0 if span in base_spans else scores[span])
                for span in spans
            ]
        )
    return {"text": redacted, "pii_spans": all_spans}


def _select_spans(
    scores: dict[Finding, float], base_spans: set[Finding]
) -> set[Finding]:
    selected: set[Finding] = set()
    span_by_pos = {
        pos: span for span in sorted(base_spans) for pos in range(span.start, span.end)
    }
    for span in sorted(
        scores.keys() - base_spans,
        key=lambda span: (-scores[span], span.start - span.end, span),
    ):
        positions = range(span.start, span.end)
        if all(
            other in base_spans and _contains_span(span, other)
            for other in set(map(span_by_pos.get, positions)) - {None}
        ):
            selected.add(span)
            span_by_pos.update(dict.fromkeys(positions, span))
    return selected


def _contains_span(span: Finding, other: Finding) -> bool:
    return (
        span.kind == other.kind and span.start <= other.start and other.end <= span.end
    )


def _replace_spans_with_tags(text: str, spans: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
