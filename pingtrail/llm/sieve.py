"""Compact prefilter for matching texts against a large set of word n-grams, with no false negatives."""

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

from pingtrail.llm.texts import WordBatch, count_per_text, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowHashFilter:
    """Approximate membership filter backed by a sorted array of 8-byte n-gram hashes.

    Built from batches of items, each paired with an array of per-item n-gram lengths in words.
    """

    def __init__(self, batches: Iterable[tuple[WordBatch, np.ndarray]]) -> None:
        self._lengths: set[int] = set()
        hash_arrays = [np.empty(0, np.uint64)]
        for words, lengths in batches:
            distinct_lengths = set(lengths[lengths > 0].tolist())
            self._lengths |= distinct_lengths
            for length, hashes in _window_hashes(words, distinct_lengths):
                mask = lengths == length
                hash_arrays.append(
                    hashes[
                        concat_ranges(
                            words.bounds[:-1][mask],
                            np.diff(words.bounds)[mask] - length + 1,
                        )
                    ]
                )
        self._hashes = np.sort(np.concatenate(hash_arrays))

    def may_match(self, words: WordBatch) -> np.ndarray:
        """Return, for each text in the batch, whether any n-gram starting in it matches a stored hash."""
        is_match_start = np.zeros(len(words.starts), np.bool_)
        for _, hashes in _window_hashes(words, self._lengths):
            # Sort the lookups for CPU cache locality.
            probes = np.sort(hashes)
            matched_hashes = probes[
                self._hashes.take(np.searchsorted(self._hashes, probes), mode="clip")
                == probes
            ]
            is_match_start[: len(hashes)] |= np.isin(hashes, matched_hashes)
        return count_per_text(is_match_start, words.bounds) > 0


def _window_hashes(
    words: WordBatch, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of the n-grams of that length, indexed by start word in the batch."""
    vocabulary, word_ids = words.numbered()
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids]
    hashes = word_hashes
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
