"""Hashed n-gram features of whole texts, as dense fixed-width vectors."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pingtrail.llm.texts import TextBatch, text_indices

FEATURE_BITS = 12
N_FEATURES = 1 << FEATURE_BITS
# Number of texts to featurise at a time. This bounds the feature matrix size even for batches of many short texts.
_CHUNK_TEXTS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts into chunks small enough for one feature matrix."""
    return (
        texts.slice(start, _CHUNK_TEXTS) for start in range(0, len(texts), _CHUNK_TEXTS)
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offsets of the text boundaries."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.cumsum(
        [0, *map(len, texts)]
    )


def word_hashes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word in the texts and the offsets of the text boundaries."""
    words = texts.words()
    vocabulary, word_ids = words.numbered()
    return (
        np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))[word_ids],
        words.bounds,
    )


def ngram_features(
    symbols: np.ndarray, bounds: np.ndarray, max_order: int
) -> np.ndarray:
    """Return the square root of each text's relative n-gram frequency per hash bucket, for n up to ``max_order``.

    Rows have an L2 norm of 1 (0 for an empty text), so the feature scale is independent of text length.
    """
    size = (len(bounds) - 1) * N_FEATURES
    row_starts = text_indices(bounds) * N_FEATURES
    counts = np.zeros(size + 1, np.float32)
    hashes = np.ones(len(symbols), np.uint32)
    for offset in range(min(max_order, len(symbols))):
        n_grams = len(symbols) - offset
        hashes = (
            (hashes ^ hashes >> 15)[:n_grams] + symbols[offset:]
        ) * _HASH_MULTIPLIER
        flat_indices = row_starts[:n_grams] + (hashes >> (32 - FEATURE_BITS))
        # N-grams that cross a text boundary go to an extra bucket that is discarded.
        flat_indices[row_starts[:n_grams] != row_starts[offset:]] = size
        counts += np.bincount(flat_indices, minlength=size + 1)
    counts = counts[:size].reshape(-1, N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
