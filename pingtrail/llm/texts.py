"""Text batches stored in one contiguous buffer for vectorised byte and word operations with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"

Span = tuple[int, int]


@dataclass(frozen=True)
class TextBatch:
    """Concatenated byte strings, where string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        binary = column.cast(pa.large_binary()).fill_null(b"")
        if not len(binary):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def array(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def decoded(self) -> list[str]:
        """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
        return [text.decode(errors="replace") for text in self]

    def ascii_lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.bounds)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Lazily slice the given byte ranges from the buffer. Ranges may overlap."""
        return map(self.data.__getitem__, map(slice, starts.data, ends.data))

    def words(self, separators: bytes = WHITESPACE) -> WordBatch:
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            np.bool_,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        # Words and the gaps between them alternate, so the words are at the even indices of this array.
        offsets = np.append(np.column_stack([starts, ends]), len(is_word_byte))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(starts), buffers
        )
        return WordBatch(
            words_and_gaps.take(2 * np.arange(len(starts))),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch and their byte offsets in its buffer. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as bytes objects and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )


def text_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each buffer element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` for each text."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove the given spans from ``text``. Spans must be sorted and non-overlapping."""
    endpoints = [0, *(endpoint for span in spans for endpoint in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(endpoints[::2], endpoints[1::2])
    )
