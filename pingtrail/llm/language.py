"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1. One logistic regression over character n-grams predicts each bit.
A text is assigned the language whose codeword is nearest to the predictions, using the loss-weighted decoding of
Escalera, Pujol and Radeva (2010): each bit's loss is weighted by its classifier's accuracy on that language.
Codewords differ in many bits, so a few misclassified bits do not change the prediction.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pingtrail.llm.documents import Columns, make_arrow_udf, with_struct_fields
from pingtrail.llm.logistic import LinearModel, fit_logistic
from pingtrail.llm.ngrams import code_points, iter_chunks, ngram_features
from pingtrail.llm.texts import TextBatch, count_per_text
from pingtrail.llm.training import collect_features, sample_texts
from pingtrail.sources.scratch import scratch_scope

UNDETERMINED = "und"
_MAX_NGRAM_ORDER = 3
_L2_PENALTY = 0.05
# Up to this many languages, train one classifier for every binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with a codeword and bit weights per language, and a binary classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    classifiers: LinearModel

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to normalised language scores. Nearer codewords score higher."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_positive = self.codewords > 0
        distances = (
            positive_loss @ (self.bit_weights * is_positive).T
            + negative_loss @ (self.bit_weights * ~is_positive).T
        )
        # Two codewords differ in about half their bits, so twice their distance gap is the mean log-odds of those bits.
        odds = np.exp(
            2 * (distances.min(axis=1, keepdims=True, initial=np.inf) - distances)
        )
        return odds / odds.sum(axis=1, keepdims=True)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a small number of languages, otherwise a Hadamard code plus one-vs-rest bits."""
    languages = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> languages & 1
    else:
        hadamard = (
            np.bitwise_count(
                languages & np.arange(1, 1 << (n_languages - 1).bit_length())
            )
            & 1
        )
        bits = np.hstack([hadamard, np.eye(n_languages, dtype=int)])
    return 2 * bits - 1


def fit_language_model(docs: DataFrame, max_examples: int = 4000) -> LanguageModel:
    """Train a model to predict ``lang`` on a roughly class-balanced sample of at most ``max_examples`` documents.

    Each example takes 24 kB of memory during training. Rows with no id, no language or no letters are ignored.
    """
    labelled = docs.select("doc_id", col("lang").alias("label"), "text")
    with scratch_scope():
        sample = sample_texts(
            labelled, labelled.drop("text"), max_examples, balance_by="label"
        )
        features, labels = collect_features(
            sample.filter(col("text").rlike(r"\p{L}")), _extract_features
        )
    languages, classes = np.unique(labels, return_inverse=True)
    codewords = make_codewords(len(languages))
    classifiers = fit_logistic(features, codewords[classes] > 0, _L2_PENALTY)

    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct, classes, classifiers.margins(features) * codewords[classes] > 0
    )
    bit_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), codewords, bit_weights, classifiers)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Predict the language from ``text`` alone, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text is ambiguous if its top score exceeds the runner-up by less than ``min_lead``; ties are broken
    alphabetically. A text with no letters is also ambiguous and is labelled ``und`` with a score of 0. A model
    with no languages labels every text ``und``, but does not flag texts that contain letters as ambiguous.
    """
    schema_ddl = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs,
        make_arrow_udf(
            partial(_identify_batch, model=model, min_lead=min_lead), schema_ddl
        )("text"),
    )


def _identify_batch(texts: pa.Array, model: LanguageModel, min_lead: float) -> Columns:
    chunk_results = [
        (model.classifiers.margins(features), features.any(axis=1))
        for features in map(_extract_features, iter_chunks(texts))
    ]
    margins, has_letter = map(np.concatenate, zip(*chunk_results))
    # Prepend two zero scores: one for "undetermined", and one so that there is always a runner-up.
    scores = np.hstack(
        [np.zeros((len(texts), 2)), model.decode(margins) * has_letter[:, None]]
    )
    runner_up, best = np.sort(scores, axis=1)[:, -2:].T
    return {
        "lang_pred": np.array([UNDETERMINED, UNDETERMINED, *model.languages], object)[
            scores.argmax(axis=1)
        ],
        "score": best,
        "ambiguous": ~has_letter
        | (best - runner_up < min_lead) & bool(model.languages),
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract character n-grams from lowercased words, each followed by one space. Texts with no letters get zeros."""
    characters, bounds = code_points(
        [f"{text.lower()} " for text in TextBatch.of(texts).decoded()]
    )
    is_letter = np.strings.isalpha(characters.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    symbols = np.where(is_letter, characters, np.uint32(ord(" ")))[keep_mask]
    return ngram_features(
        symbols,
        bounds - np.append(0, np.cumsum(count_per_text(~keep_mask, bounds))),
        _MAX_NGRAM_ORDER,
    )
