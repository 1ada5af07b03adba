"""Encode a stream of text batches as token ids using a ``tokenizers`` file."""

import codecs
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pingtrail.llm.texts import TextBatch

ID_TYPE = np.dtype("<u4")
# Buffer batches until they contain this many words, so each distinct word is encoded once per group.
_WORDS_PER_GROUP = 3_000_000
_WORDS_PER_CALL = 500
# Matches letters that need no Unicode normalisation, followed by optional trailing punctuation.
_PLAIN_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!#$%&*,.:;?]*)$"
# Byte-level vocabularies map bytes that are not printable Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_PROBE_TEXT = "  Two words,\tthen\n\n34 it's  MORE!? Über straße, ÉTÉ: à día; ÿ#$%&* x-ray\x0b\x0c\r\n"


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without special tokens, truncation or padding.

    The tokenizer definition is stored on the instance, so executors do not need the file. If the tokenizer
    lowercases, ignores whitespace and uses an end-of-word suffix, each distinct word is encoded only once, which
    is several times faster. A probe text checks that this fast path produces the same ids; otherwise the encoder
    falls back to tokenizing full texts.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()

    def encode[T](
        self, batches: Iterable[tuple[T, TextBatch]]
    ) -> Iterator[tuple[T, list[bytes]]]:
        """Yield the token ids of the texts in each batch, passing the batch's metadata through unchanged."""
        if self._works_by_word():
            return self._by_word(batches)
        return (
            (metadata, list(map(self._whole, texts.decoded())))
            for metadata, texts in batches
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_end_ids(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        return np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )

    def _works_by_word(self) -> bool:
        if not len(self._word_end_ids):
            return False
        return list(self._by_word([(None, TextBatch.of(pa.array([_PROBE_TEXT])))])) == [
            (None, [self._whole(_PROBE_TEXT)])
        ]

    def _whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _by_word[T](
        self, batches: Iterable[tuple[T, TextBatch]]
    ) -> Iterator[tuple[T, list[bytes]]]:
        for group in _group_word_batches(batches):
            ids = _encode_distinct(
                pa.concat_arrays([words.dictionary for _, words, _ in group]),
                self._encode_words,
            )
            for metadata, words, bounds in group:
                encoded_words = TextBatch.of(
                    ids.take(words.indices).dictionary_decode()
                )
                yield metadata, list(
                    TextBatch(encoded_words.data, encoded_words.bounds[bounds])
                )
                ids = ids[len(words.dictionary) :]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        matches = pc.extract_regex(words, _PLAIN_WORD)
        stem_ids = _encode_distinct(
            pc.utf8_lower(pc.struct_field(matches, "stem")), self._encode_stems
        )
        remainder_ids = _encode_distinct(
            pc.coalesce(pc.struct_field(matches, "rest"), words), self._encode_others
        )
        return pc.binary_join_element_wise(
            stem_ids.dictionary_decode().fill_null(b""),
            remainder_ids.dictionary_decode(),
            b"",
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Batch-encode plain stems directly with the tokenizer's model, then split the ids at end-of-word tokens."""
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        stem_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            _BYTE_TO_UNICODE[ord(" ")]
        )
        id_chunks = [np.empty(0, ID_TYPE)]
        for stem_batch in batched(TextBatch.of(stems), _WORDS_PER_CALL):
            byte_level_text, _ = codecs.charmap_decode(
                b" ".join(stem_batch), "strict", _BYTE_TO_UNICODE
            )
            id_chunks.append(
                np.array(
                    stem_tokenizer.encode_batch_fast([byte_level_text])[0].ids, ID_TYPE
                )
            )
        ids = np.concatenate(id_chunks)
        offsets = (
            np.append(0, np.flatnonzero(np.isin(ids, self._word_end_ids)) + 1).astype(
                np.int32
            )
            * ID_TYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    def _encode_others(self, words: pa.Array) -> pa.Array:
        return pa.array(
            list(map(self._whole, TextBatch.of(words).decoded())), pa.binary()
        )


def _group_word_batches[T](
    batches: Iterable[tuple[T, TextBatch]],
) -> Iterator[list[tuple[T, pa.DictionaryArray, np.ndarray]]]:
    group, n_words = [], 0
    for metadata, texts in batches:
        words = texts.words()
        group.append(
            (
                metadata,
                words.values.view(pa.large_string()).dictionary_encode(),
                words.bounds,
            )
        )
        n_words += len(words.values) + len(texts)
        if n_words >= _WORDS_PER_GROUP:
            yield group
            group, n_words = [], 0
    if group:
        yield group


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.DictionaryArray:
    """Call ``encode`` once on the distinct values and map the results back to all values, preserving nulls."""
    distinct = values.dictionary_encode()
    return pa.DictionaryArray.from_arrays(distinct.indices, encode(distinct.dictionary))
