"""Exact substring deduplication: remove every passage that is byte-identical to an earlier one.

A *window* is a substring of ``min_bytes`` bytes in a document. In a suffix array, equal windows are adjacent
entries whose longest common prefix is at least that long. A suffix array of the whole corpus would not fit on
one machine, so suffixes are partitioned into many small collections, with equal windows co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings, so equal windows have equal
   anchors. Consecutive windows usually share an anchor, and such a run of windows is a *fragment*.
2. Fragments with a unique anchor contain no duplicates and are filtered out. This shuffles hashes, not texts.
3. Each task deduplicates identical fragments to their first occurrence, regardless of the number of copies.
4. The rest are grouped by anchor into collections, and each is indexed column by column (see ``bwt``).
   A fragment's leading and trailing windows with unique hashes are kept without being indexed.
   In each run of equal windows in the index, the earliest is kept. All other windows with a shared anchor are removed.

Hashes only select which windows are compared. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
)

from pingtrail import settings
from pingtrail.llm.bwt import build_index
from pingtrail.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    make_arrow_udf,
    select_keyed_texts,
    map_batches,
    with_findings,
)
from pingtrail.llm.texts import (
    Span,
    TextBatch,
    merge_spans,
    text_indices,
    concat_ranges,
    remove_spans,
)
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
    create_scratch_folder,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Compute anchors in slices of 2 ** _SLICE_BITS windows so the arrays fit in the CPU cache.
_SLICE_BITS = 16
_POSITION_BITS = 24


def find_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    collection_bytes: int = 2 << 20,
    crowd_size: int = 4096,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a previous document or at a lower offset in the same one. Occurrences may overlap, never span
    documents, and are matched against the original input. Texts shorter than ``min_bytes`` are unchanged. Adds:

    * ``removed``: the merged spans of duplicate bytes, as (start, end) offsets into the UTF-8 text;
    * ``kept``: the remaining bytes. A removal can split a multi-byte character; ``make_valid_utf8`` repairs that.

    Each task indexes about ``collection_bytes`` at a time. An anchor with more than ``crowd_size`` distinct
    fragments is a hot key, too large for one collection, so its windows are partitioned by content instead.
    Neither parameter affects the result.
    """
    if not 1 <= min_bytes < 1 << _SLICE_BITS:
        raise ValueError(f"min_bytes must be between 1 and 65535, not {min_bytes}")
    texts = select_keyed_texts(docs)
    candidates = materialize(_find_candidate_windows(texts, min_bytes))
    fragments = _deduplicate_fragments(texts, candidates, min_bytes)
    first_windows = _find_first_windows(
        fragments, min_bytes, collection_bytes, crowd_size
    )
    first_windows = first_windows.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("firsts")
    )
    removed_schema = "removed array<struct<start: long, end: long>>"
    removed_spans_udf = make_arrow_udf(
        partial(_compute_removed_spans, min_bytes=min_bytes), removed_schema
    )
    doc_spans = candidates.join(first_windows, list(DOCUMENT_KEY), "left").select(
        *DOCUMENT_KEY, inline(array(removed_spans_udf("runs", "firsts")))
    )
    removals = materialize(doc_spans.filter(size("removed") > 0))
    release_materialized(candidates, fragments)
    strip_spans_udf = make_arrow_udf(
        _strip_removed_spans, f"{removed_schema}, kept binary"
    )
    return with_findings(
        docs, removals, lambda findings: strip_spans_udf("text", findings["removed"])
    )


def _find_candidate_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once in the corpus."""
    schema = "anchor long, salt long, doc long, variant long, start int, end int"
    anchors = map_batches(texts, partial(_extract_anchors, min_bytes=min_bytes), schema)
    is_shared = (col("salt") != 0) | (
        count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    shared_anchors = anchors.withColumn("is_shared", is_shared).filter("is_shared")
    return (
        shared_anchors.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("runs"))
    )


def _deduplicate_fragments(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the bytes, anchor and first occurrence of each distinct candidate fragment.

    Fragments overlap fourfold, so whole passages are deduplicated before being split into fragments.
    """
    schema = "bytes binary, doc long, variant long, start int"
    texts_with_runs = texts.join(candidates.hint("shuffle_hash"), list(DOCUMENT_KEY))
    passages = map_batches(
        texts_with_runs, partial(_extract_passages, min_bytes=min_bytes), schema
    )
    passages = materialize(_keep_first_occurrence(passages, "bytes"))
    fragments = map_batches(
        passages,
        partial(_extract_fragments, min_bytes=min_bytes),
        f"anchor long, {schema}",
    )
    fragments = materialize(_keep_first_occurrence(fragments, "anchor", "bytes"))
    release_materialized(passages)
    return fragments


def _find_first_windows(
    fragments: DataFrame, min_bytes: int, collection_bytes: int, crowd_size: int
) -> DataFrame:
    """Return the (start, end) runs of windows in the fragments that are first occurrences."""
    spark = fragments.sparkSession
    anchor_counts = fragments.groupBy("anchor").count()
    hot_anchors, n_hot_anchors = materialize_with_metric(
        anchor_counts.filter(col("count") > crowd_size).drop("count"), count("*")
    )
    unskewed_fragments = (
        join_lookup(fragments, hot_anchors, ["anchor"], ["bytes"], "left_anti")
        if n_hot_anchors
        else fragments
    )
    index_partition = partial(
        _index_fragments,
        min_bytes=min_bytes,
        collection_bytes=collection_bytes,
        folder=create_scratch_folder(spark).uri,
    )
    partitioned = unskewed_fragments.repartition(
        settings.get_shuffle_partitions(spark), "anchor"
    ).sortWithinPartitions("anchor")
    first_windows = map_batches(
        partitioned, index_partition, "doc long, variant long, start int, end int"
    )
    if not n_hot_anchors:
        return first_windows
    offset = col("offset")
    skewed_windows = (
        join_lookup(fragments, hot_anchors, ["anchor"], ["bytes"], "left_semi")
        .withColumn("offset", explode(sequence(lit(0), length("bytes") - min_bytes)))
        .withColumns(
            {
                "bytes": substring("bytes", offset + 1, lit(min_bytes)),
                "start": col("start") + offset,
            }
        )
    )
    return first_windows.union(
        _keep_first_occurrence(skewed_windows, "bytes").select(
            *DOCUMENT_KEY, "start", col("start") + 1
        )
    )


def _keep_first_occurrence(occurrences: DataFrame, *key_columns: str) -> DataFrame:
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "start")).alias("first")
    return (
        occurrences.groupBy(*key_columns)
        .agg(first_occurrence)
        .select(*key_columns, "first.*")
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[Columns]:
    """Yield each fragment's anchor, salt and location, without its bytes.

    Two occurrences of an anchor in a batch are enough to mark it as shared. Further occurrences are salted
    across partitions, so even a passage that appears in a third of all documents does not cause skew.
    """
    for batch in batches:
        _, distinct_rows = np.unique(
            np.column_stack([batch[key] for key in DOCUMENT_KEY]),
            axis=0,
            return_index=True,
        )
        batch = batch.take(distinct_rows)
        rows, starts, ends, anchors = _locate_fragments(
            TextBatch.of(batch["text"]), min_bytes
        )
        doc, variant = (batch[key].to_numpy()[rows] for key in DOCUMENT_KEY)
        order = np.argsort(anchors, kind="stable")
        salted_indices = order[2:][anchors[order[2:]] == anchors[order[:-2]]]
        salts = np.zeros_like(anchors)
        salts[salted_indices] = doc[salted_indices] ^ variant[salted_indices] | 1
        yield {
            "anchor": anchors,
            "salt": salts,
            "doc": doc,
            "variant": variant,
            "start": starts,
            "end": ends,
        }


def _extract_passages(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[Columns]:
    """Merge each document's runs of candidate windows and yield the bytes they cover."""
    for batch in batches:
        texts = TextBatch.of(batch["text"])
        runs = [
            (row, *run)
            for row, spans in enumerate(_to_span_lists(batch["runs"]))
            for run in merge_spans(spans)
        ]
        rows, starts, ends = np.array(runs).T
        yield _slice_texts(batch, texts, rows, starts, ends + min_bytes - 1) | {
            "start": starts
        }


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[Columns]:
    """Split passages into fragments and yield their bytes, anchors and locations."""
    for batch in batches:
        passages = TextBatch.of(batch["bytes"])
        fragments = np.array(_locate_fragments(passages, min_bytes))
        for rows, starts, ends, anchors in np.array_split(
            fragments, (fragments.shape[1] >> _SLICE_BITS) + 1, axis=1
        ):
            metadata = {
                "anchor": anchors,
                "start": batch["start"].to_numpy()[rows] + starts,
            }
            yield _slice_texts(
                batch, passages, rows, starts, ends + min_bytes - 1
            ) | metadata


def _slice_texts(
    batch: pa.RecordBatch,
    texts: TextBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Return byte ranges from the texts in the given rows, along with their document keys."""
    slices = texts.cut(texts.bounds[rows] + starts, texts.bounds[rows] + ends)
    return {
        "bytes": list(slices),
        **{key: batch[key].take(rows) for key in DOCUMENT_KEY},
    }


def _locate_fragments(
    texts: TextBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's text index, start and exclusive end window offsets, and anchor."""
    n_windows = np.maximum(np.diff(texts.bounds) - min_bytes + 1, 0)
    changes = [np.empty((2, 0), np.int64)]
    for base in range(0, len(texts.data) - min_bytes + 1, 1 << _SLICE_BITS):
        # Overlap slices by one window to detect anchor changes at slice boundaries.
        start = max(base - 1, 0)
        offsets, anchors = _find_anchor_changes(
            texts.array[start : base + (1 << _SLICE_BITS) + min_bytes - 1], min_bytes
        )
        changes.append(np.array([offsets + start, anchors])[:, 1 if base else 0 :])
    offsets, anchors = np.concatenate(changes, axis=1)

    rows = np.flatnonzero(n_windows)
    first_changes = np.searchsorted(offsets, texts.bounds[rows], side="right") - 1
    counts = (
        np.searchsorted(offsets, texts.bounds[rows] + n_windows[rows]) - first_changes
    )
    rows = np.repeat(rows, counts)
    change_indices = concat_ranges(first_changes, counts)
    offsets = np.append(offsets, len(texts.data))
    text_starts = texts.bounds[rows]
    starts = np.maximum(offsets[change_indices] - text_starts, 0)
    ends = np.minimum(offsets[change_indices + 1] - text_starts, n_windows[rows])
    return rows, starts, ends, anchors[change_indices]


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and anchor of a buffer's first window and of each window where the anchor position changes."""
    anchor_bytes = max(1, min_bytes // 3 - 1)
    hashes = _hashes(data, anchor_bytes)
    # Pack the position into the low bits so the minimum hash also gives its position and the leftmost wins ties.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_shifts(min_bytes - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    offsets = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    return offsets, hashes[minimizers[offsets] % (1 << _POSITION_BITS)].view(np.int64)


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes in a buffer."""
    hashes = data.astype(np.uint64)
    for step in _doubling_shifts(width):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 29) + hashes[step:]
    hashes *= _HASH_MULTIPLIER
    return hashes


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from 1 to ``width`` elements by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _index_fragments(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    collection_bytes: int,
    folder: str,
) -> Iterator[Columns]:
    """Split anchor-sorted fragments into collections at anchor boundaries and yield their first-occurrence windows."""
    buffered = None
    for batch in batches:
        # Equal windows have their anchor at the same relative offset, so they are never in the same fragment.
        # If an anchor has only one fragment, all of that fragment's windows are therefore first occurrences.
        anchor_changed = np.concatenate(
            [[False], np.diff(batch["anchor"].to_numpy()) != 0, [False]]
        )
        is_singleton = anchor_changed[:-1] & anchor_changed[1:]
        singletons, remaining = batch.filter(is_singleton), pa.Table.from_batches(
            [batch.filter(~is_singleton)]
        )
        ends = (
            singletons["start"].to_numpy()
            + pc.binary_length(singletons["bytes"]).to_numpy()
            - min_bytes
            + 1
        )
        yield {
            **{name: singletons[name] for name in (*DOCUMENT_KEY, "start")},
            "end": ends,
        }

        buffered = (
            remaining if buffered is None else pa.concat_tables([buffered, remaining])
        )
        while buffered.nbytes > collection_bytes and len(buffered):
            anchors = buffered["anchor"].to_numpy()
            end = np.searchsorted(
                anchors,
                anchors[len(buffered) * collection_bytes // buffered.nbytes],
                side="right",
            )
            if end == len(buffered):
                break
            yield _find_first_in_collection(buffered[:end], min_bytes, folder)
            buffered = buffered[end:]
    if buffered:
        yield _find_first_in_collection(buffered, min_bytes, folder)


def _find_first_in_collection(
    collection: pa.Table, min_bytes: int, folder: str
) -> Columns:
    """Index a collection of fragments and return the first occurrence of each distinct window, merged into runs."""
    collection = collection.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    fragments = TextBatch.of(collection["bytes"].combine_chunks())
    n_windows = np.diff(fragments.bounds) - min_bytes + 1
    is_first = np.ones(n_windows.sum(), np.bool_)
    window_indices, trimmed_fragments = _trim_to_repeated_hashes(
        fragments, n_windows, min_bytes
    )
    if len(window_indices):
        index = build_index(trimmed_fragments, min_bytes, folder)
        group_ids = np.cumsum(index.lcp < min_bytes)[
            index.leading_ranks(np.diff(trimmed_fragments.bounds) - min_bytes + 1)
        ]
        first_by_group = np.full(group_ids.max() + 1, len(is_first))
        np.minimum.at(first_by_group, group_ids, window_indices)
        is_first[window_indices] = first_by_group[group_ids] == window_indices
    first_windows = np.flatnonzero(is_first)

    bounds = np.append(0, np.cumsum(n_windows))
    rows = text_indices(bounds)[first_windows]
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(first_windows) > 1) | (np.diff(rows) > 0))
    )
    starts = (
        collection["start"].to_numpy()[rows[run_starts]]
        + first_windows[run_starts]
        - bounds[rows[run_starts]]
    )
    keys = {key: collection[key].to_numpy()[rows[run_starts]] for key in DOCUMENT_KEY}
    return {
        **keys,
        "start": starts,
        "end": starts + np.diff(run_starts, append=len(first_windows)),
    }


def _trim_to_repeated_hashes(
    fragments: TextBatch, n_windows: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, TextBatch]:
    """Trim windows with unique hashes from both ends of each fragment; return the remaining window indices and bytes.

    Indexing cost is quadratic in string length, and the excluded windows cannot have duplicates.
    """
    offsets = concat_ranges(fragments.bounds[:-1], n_windows)
    step = 1 << _SLICE_BITS
    slices = (
        fragments.array[base : base + step + min_bytes - 1]
        for base in range(0, offsets[-1] + 1, step)
    )
    hashes = np.concatenate([_hashes(data, min_bytes) for data in slices])[offsets]
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated_windows = np.flatnonzero(counts[hash_ids] > 1)
    rows = np.searchsorted(np.cumsum(n_windows), repeated_windows, side="right")
    first = repeated_windows[np.diff(rows, prepend=-1) != 0]
    last = repeated_windows[np.diff(rows, append=-1) != 0]
    trimmed_fragments = pa.array(
        list(fragments.cut(offsets[first], offsets[last] + min_bytes)), pa.binary()
    )
    return concat_ranges(first, last - first + 1), TextBatch.of(trimmed_fragments)


def _compute_removed_spans(
    candidates: pa.Array, firsts: pa.Array, min_bytes: int
) -> Columns:
    """Return the byte spans covered by candidate windows not in ``firsts``, which must be a subset of the candidates."""
    removed = []
    for candidate_spans, first_spans in zip(
        _to_span_lists(candidates), _to_span_lists(firsts)
    ):
        endpoints = sorted(
            endpoint
            for span in merge_spans(candidate_spans) + first_spans
            for endpoint in span
        )
        duplicate_spans = [
            (start, end + min_bytes - 1)
            for start, end in zip(endpoints[::2], endpoints[1::2])
            if start < end
        ]
        removed.append(merge_spans(duplicate_spans))
    return {"removed": removed}


def _strip_removed_spans(texts: pa.Array, removed: pa.Array) -> Columns:
    spans = _to_span_lists(removed)
    return {
        "removed": spans,
        "kept": list(map(remove_spans, TextBatch.of(texts), spans)),
    }


def _to_span_lists(column: pa.ListArray) -> list[list[Span]]:
    """Convert Arrow lists of (start, end) structs to Python lists of tuples, treating null as an empty list."""
    spans = list(
        zip(*(field.to_numpy().tolist() for field in column.flatten().flatten()))
    )
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
    return [spans[start:end] for start, end in zip([0, *ends], ends)]
