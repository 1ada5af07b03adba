"""Quality filtering: two fixed rules, then a calibrated logistic regression on hashed word and character n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pingtrail.llm.documents import Columns, make_arrow_udf, with_struct_fields
from pingtrail.llm.logistic import (
    Calibration,
    LinearModel,
    fit_calibration,
    fit_logistic,
)
from pingtrail.llm.ngrams import code_points, iter_chunks, ngram_features, word_hashes
from pingtrail.llm.texts import (
    WHITESPACE,
    TextBatch,
    WordBatch,
    count_per_text,
    text_indices,
    concat_ranges,
)
from pingtrail.llm.training import collect_features, sample_texts
from pingtrail.sources.scratch import scratch_scope

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_L2_PENALTY = 0.05
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier for high-quality text, with a calibration that maps its margins to probabilities."""

    classifier: LinearModel
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = np.concatenate(
            [
                self.classifier.margins(_extract_features(chunk))
                for chunk in iter_chunks(texts)
            ]
        )
        return self.calibration.probabilities(margins.ravel())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> QualityModel:
    """Train on at most ``max_examples`` rows of ``labels``, each with a doc_id and a ``quality`` of 0 or 1.

    Three quarters train the classifier and the rest are held out for calibration. Each example uses 48 kB of memory
    during training. Null labels and labels with no matching document are ignored; a document with conflicting labels
    counts once per class. If there are no labels, the model predicts 0.5 for every text.
    """
    matched_labels = labels.select("doc_id", (col("quality") > 0).alias("label")).join(
        docs, "doc_id", "left_semi"
    )
    with scratch_scope():
        features, targets = collect_features(
            sample_texts(docs.select("doc_id", "text"), matched_labels, max_examples),
            _extract_features,
        )
    targets, n_holdout = targets.astype(bool), len(targets) // 4
    classifier = fit_logistic(
        features[n_holdout:], targets[n_holdout:, None], _L2_PENALTY
    )
    return QualityModel(
        classifier,
        fit_calibration(
            classifier.margins(features[:n_holdout]).ravel(), targets[:n_holdout]
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    threshold: float = 0.5,
) -> DataFrame:
    """Add quality metrics and filter flags. Words are split on ASCII whitespace, and empty texts fail the filter.

    * ``n_words`` and ``word_chars``: the number of words and their total character count;
    * ``n_symbols``: the number of characters from ``#*$%&|<>``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by a 5-gram that repeats within the text;
    * ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` percent are repeated;
    * ``quality_score``: the predicted probability that the text is high quality;
    * ``kept``: the text passes the fixed rules and scores at least ``threshold``.
    """
    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    metrics_udf = make_arrow_udf(
        partial(_compute_quality_metrics, model=model),
        f"{counts_schema}, quality_score double",
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    filter_flags = {
        "base_failed": failed,
        "kept": ~failed & (col("quality_score") >= threshold),
    }
    return with_struct_fields(docs, metrics_udf("text")).withColumns(filter_flags)


def _extract_features(column: pa.Array) -> np.ndarray:
    texts = TextBatch.of(column)
    return np.hstack(
        [
            ngram_features(*code_points(texts.decoded()), 3),
            ngram_features(*word_hashes(texts), 2),
        ]
    )


def _compute_quality_metrics(column: pa.Array, model: QualityModel) -> Columns:
    texts = TextBatch.of(column)
    words = texts.words()
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": [
            len(text.translate(None, WHITESPACE + _UTF8_CONTINUATIONS))
            for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": list(map(_count_repeated_lines, texts)),
        "n_repeat_words": _count_repeated_words(words),
        "quality_score": model.probabilities(column),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in repeated n-grams per text. Candidates are prefiltered by hash, then compared exactly."""
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    rows = text_indices(words.bounds).astype(np.uint64)
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - REPEAT_WINDOW + 1, 0)
    )
    hashes = rows[starts]
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * _HASH_MULTIPLIER + word_ids[starts + offset]
    starts = starts[_duplicate_mask(hashes[None], np.argsort(hashes))]
    windows = np.vstack(
        [rows[starts], word_ids[starts + np.arange(REPEAT_WINDOW)[:, None]]]
    )
    starts = starts[_duplicate_mask(windows, np.lexsort(windows))]
    is_repeated = np.zeros(len(word_ids), np.bool_)
    is_repeated[starts + np.arange(REPEAT_WINDOW)[:, None]] = True
    return count_per_text(is_repeated, words.bounds)


def _duplicate_mask(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return a mask of the columns of ``keys`` that occur more than once, given their sort indices in ``order``."""
    sorted_keys = keys[:, order]
    duplicate_indices = np.flatnonzero(
        (sorted_keys[:, 1:] == sorted_keys[:, :-1]).all(axis=0)
    )
    is_duplicate = np.zeros(len(order), np.bool_)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
