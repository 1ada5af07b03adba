"""Benchmark decontamination: find and remove passages in training texts that overlap with benchmark items.

Items are indexed in a word-level generalised suffix automaton, which is serialised with the tasks. Each text is
scanned once, so the corpus is not shuffled. A benchmark too large for one automaton is split into blocks, and
a window-hash prefilter lets the additional automata skip texts that cannot match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from pingtrail.llm.automaton import SuffixAutomaton
from pingtrail.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    make_arrow_udf,
    select_keyed_texts,
    text_or_empty,
    with_struct_fields,
    with_findings,
)
from pingtrail.llm.sieve import WindowHashFilter
from pingtrail.llm.texts import Span, TextBatch, WordBatch, merge_spans, remove_spans
from pingtrail.sources.scratch import materialize, release_materialized

# Every ASCII character other than a letter or digit separates words.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Items are hash-partitioned into this many slots, which are then grouped into blocks by size in bytes.
_N_SLOTS = 1 << 14
# A word takes at least 2 bytes in a block and 8 in a prefilter, so a prefilter needs less memory than one automaton.
_BLOCKS_PER_PREFILTER = 16
_RESULT_SCHEMA = (
    "text string, n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, "
    "item_ids array<string>, longest_match long"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove passages from ``text`` that match ``min_words`` consecutive words of an item, or ``min_coverage`` of it.

    ``benchmark`` has ``item_id`` and ``text`` columns. Word comparison ignores ASCII case and ASCII
    punctuation. An item with no words matches nothing, and a null id is reported as the empty string.
    Matches are computed on the original input, and the surrounding text is unchanged. Adds:

    * ``n_words``: the word count before removal, and ``n_hit``: the number of words removed;
    * ``hit_spans``: the removed spans as (start, end) word offsets;
    * ``item_ids``: the distinct ids of the matched items, as sorted strings;
    * ``longest_match``: the length in words of the longest match between a removed passage and one item, or 0.

    Each automaton indexes up to about ``block_bytes`` of items and needs 100 times that in memory. Every
    16 additional blocks cost one more pass over the corpus. The number of blocks does not affect what is removed.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )

    def match_block(block: DataFrame, *prior_hits: Column) -> Column:
        items = _BenchmarkBlock(block.toArrow(), min_words, min_coverage)
        return make_arrow_udf(
            partial(_decontaminate_batch, items=items), _RESULT_SCHEMA
        )("text", *prior_hits)

    *blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if not blocks:
        return with_struct_fields(docs, match_block(last_block))
    hit_dfs = []
    for block_group in batched(blocks, _BLOCKS_PER_PREFILTER):
        candidates = materialize(
            _prefilter_texts(
                select_keyed_texts(docs), block_group, min_words, min_coverage
            )
        )
        hit_dfs += [
            materialize(
                with_struct_fields(candidates, match_block(block))
                .filter("n_hit > 0")
                .drop("text")
            )
            for block in block_group
        ]
        release_materialized(candidates)
    agg_exprs = [
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    hits_by_doc = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(*agg_exprs, F.max("longest_match").alias("longest_match"))
    )
    return with_findings(docs, hits_by_doc, partial(match_block, last_block))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into one or more blocks."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    slot = pmod(xxhash64("item_id", "text"), lit(_N_SLOTS))
    slot_sizes = items.groupBy(slot).agg(
        F.sum(octet_length("text") + octet_length("item_id"))
    )
    starts, current_bytes = [0], 0
    for slot_id, n_bytes in sorted(slot_sizes.collect()):
        if current_bytes and current_bytes + n_bytes > block_bytes:
            starts.append(slot_id)
            current_bytes = 0
        current_bytes += n_bytes
    return [
        items.filter(slot.between(start, end - 1))
        for start, end in zip(starts, [*starts[1:], _N_SLOTS])
    ]


def _prefilter_texts(
    texts: DataFrame, blocks: Sequence[DataFrame], min_words: int, min_coverage: float
) -> DataFrame:
    """Return the texts that share a word window with any of the blocks, plus rare false positives."""
    items = (
        _split_words(TextBatch.of(block.toArrow()["text"].combine_chunks()))
        for block in blocks
    )
    prefilter = WindowHashFilter(
        (words, _window_lengths(words, min_words, min_coverage)) for words in items
    )

    def flag_candidates(column: pa.Array) -> Columns:
        return {"is_suspect": prefilter.may_match(_split_words(TextBatch.of(column)))}

    return (
        with_struct_fields(
            texts, make_arrow_udf(flag_candidates, "is_suspect boolean")("text")
        )
        .filter("is_suspect")
        .drop("is_suspect")
    )


def _split_words(texts: TextBatch) -> WordBatch:
    return texts.ascii_lower().words(SEPARATORS)


def _window_lengths(
    items: WordBatch, min_words: int, min_coverage: float
) -> np.ndarray:
    """Return the number of consecutive words required to match each item."""
    return np.minimum(
        min_words, np.ceil(np.round(min_coverage * np.diff(items.bounds), 9))
    ).astype(int)


@dataclass
class _Hits:
    """Benchmark matches found in one text."""

    spans: list[Span] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest: int = 0


class _BenchmarkBlock:
    """The vocabulary, ids and suffix automaton for one block of benchmark items."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = _split_words(TextBatch.of(items["text"].combine_chunks()))
        encoded = words.values.dictionary_encode()
        sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        lengths = _window_lengths(words, min_words, min_coverage).tolist()
        self._vocabulary = encoded.dictionary
        self._ids = items["item_id"].to_pylist()
        self._shortest_window = min(filter(None, lengths), default=min_words)
        self._automaton = SuffixAutomaton(sequences, lengths)

    def hits(self, words: WordBatch) -> list[_Hits]:
        """Return the benchmark matches for each text in a batch."""
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        hits = [_Hits() for _ in words.bounds[1:]]
        matched_windows: set[tuple[int, int]] = set()
        for row, start, end in self._stretches(tokens, words.bounds):
            offset = start - int(words.bounds[row])
            for match in self._automaton.scan(tokens[start:end].tolist()):
                hits[row].spans.append(
                    (offset + match.end - match.windows[0][0], offset + match.end)
                )
                hits[row].longest = max(hits[row].longest, match.longest)
                matched_windows.update(
                    (row, window_id) for _, window_id in match.windows
                )
        for row, window_id in matched_windows:
            hits[row].item_ids.update(
                self._ids[item] for item in self._automaton.items_of_window[window_id]
            )
        return hits

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (row, start, end) for each span of in-vocabulary words that is long enough to match.

        An out-of-vocabulary word resets the automaton, so only these spans need to be scanned.
        """
        oov_positions = np.flatnonzero(tokens < 0)
        starts = np.sort(
            np.concatenate([bounds[:-1], oov_positions + 1]), kind="stable"
        )
        ends = np.sort(np.concatenate([bounds[1:], oov_positions]), kind="stable")
        starts, ends = (
            offsets[ends - starts >= self._shortest_window]
            for offsets in (starts, ends)
        )
        return zip(
            (np.searchsorted(bounds, starts, side="right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
        )


def _decontaminate_batch(
    column: pa.Array, prior_hits: pa.Array | None = None, *, items: _BenchmarkBlock
) -> Columns:
    texts = TextBatch.of(column)
    words = _split_words(texts)
    all_hits = items.hits(words)
    for hits, prior in zip(
        all_hits, [] if prior_hits is None else prior_hits.to_pylist()
    ):
        if prior:
            hits.spans += [(span["start"], span["end"]) for span in prior["hit_spans"]]
            hits.item_ids.update(prior["item_ids"])
            hits.longest = max(hits.longest, prior["longest_match"])
    all_spans = [merge_spans(hits.spans) for hits in all_hits]
    cleaned = [
        remove_spans(
            text,
            [
                (
                    words.starts[word_offset + start] - byte_offset,
                    words.ends[word_offset + end - 1] - byte_offset,
                )
                for start, end in spans
            ],
        )
        for text, spans, word_offset, byte_offset in zip(
            texts, all_spans, words.bounds, texts.bounds
        )
    ]
    return {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_words": np.diff(words.bounds),
        "n_hit": [sum(end - start for start, end in spans) for spans in all_spans],
        "hit_spans": all_spans,
        "item_ids": [sorted(hits.item_ids) for hits in all_hits],
        "longest_match": [hits.longest for hits in all_hits],
    }
