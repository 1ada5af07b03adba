"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Fingerprints are deduplicated, then grouped into *tiles* with the same popcount. A task compares all pairs
across two tiles, computing Hamming distances with XOR and a bit count. Fingerprints whose popcounts differ
by more than the radius cannot match, so those tile pairs are skipped.

Popcount pruning alone is still quadratic. Given ``radius + k`` disjoint *bands* of bits, fingerprints within
the radius match in at least ``k``. Tiles are therefore built for each combination of ``k`` bands, within
*shards* keyed on a subset of those bands' bits. The shard count grows with the corpus without losing any
matches; ``k`` increases when more key bits are needed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pingtrail.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    make_arrow_udf,
    document_key,
    map_batches,
    select_documents_by_key,
    with_struct_fields,
)
from pingtrail.llm.texts import TextBatch, concat_ranges
from pingtrail.operators.graphs import connected_components, find_component_roots
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

BITS = 64
HASH_SEED = 42
# Target number of tiles per shard.
_TILES_PER_SHARD = 8
# Each mask replicates the fingerprints, and above this limit the mask count grows much faster than the shard count.
_MAX_MATCHING_BANDS = 3
# Compare tiles in chunks of this many rows so the distance matrix fits in the CPU cache.
_COMPARISON_CHUNK_ROWS = 32


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a long ``fingerprint`` column containing each text's SimHash.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words
    joined by spaces, or all the words if there are fewer. A bit is set if it is set in the XXH64 of more than
    half the shingles, counting duplicates. A text with no words has fingerprint zero.
    """
    fingerprint_udf = make_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "fingerprint long"
    )
    return with_struct_fields(docs, fingerprint_udf("text"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, without shuffling the texts.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the
    minimum id in the connected component, and is null only if all its ids are null. Texts with no words are
    treated as duplicates of each other. ``tile_size`` is the number of fingerprints per tile and does not
    affect the result.
    """
    doc_fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, radius, tile_size
    )
    labelled = join_lookup(
        doc_fingerprints, representatives, ["fingerprint"], DOCUMENT_KEY
    )
    return labelled.select(
        "doc_id", "fingerprint", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = 2048
) -> DataFrame:
    """Keep one row, the first document, from each group found by :func:`group_near_duplicates`."""
    _, representatives = _group_by_fingerprint(docs, shingle_words, radius, tile_size)
    return select_documents_by_key(
        docs, representatives.filter("is_head").select("head.*")
    )


def shard_masks(n_shards: float, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one mask.

    Each mask partitions the fingerprints into up to about ``n_shards`` shards. More bands allow smaller shards
    but require more masks, so the band count is chosen to minimise the number of comparisons.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be between 0 and {BITS - 1}, not {radius}")
    target_bits = math.ceil(math.log2(max(radius + 1, n_shards)))

    def estimate_comparison_fraction(n_bands: int) -> float:
        return math.comb(n_bands, radius) / 2 ** min(
            target_bits, (n_bands - radius) * (BITS // n_bands)
        )

    n_bands = min(
        range(radius + 1, min(radius + _MAX_MATCHING_BANDS, BITS) + 1),
        key=estimate_comparison_fraction,
    )
    band_bits = BITS // n_bands
    bands = [range(band * band_bits, (band + 1) * band_bits) for band in range(n_bands)]
    band_combinations = combinations(bands, n_bands - radius)
    return sorted(
        {
            sum(1 << bit for bit in islice(chain(*selected_bands), target_bits))
            for selected_bands in band_combinations
        }
    )


def find_spanning_edges(
    fingerprints: DataFrame, n_fingerprints: int, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all fingerprint pairs within the radius.

    Self-loops are excluded. Each tile pair emits at most one edge per fingerprint, so a dense cluster does not
    produce all of its pairs.
    """
    masks = np.array(
        shard_masks(n_fingerprints / (tile_size * _TILES_PER_SHARD), radius), np.uint64
    )
    shard_keys = [
        xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        for mask in map(lit, masks.view(np.int64))
    ]
    bucket_keys = ["shard", "ones"]
    bucketed = fingerprints.select(
        "fingerprint",
        explode(array(*shard_keys)).alias("shard"),
        bit_count("fingerprint").alias("ones"),
    )
    tile_counts = materialize(
        bucketed.groupBy(*bucket_keys).agg(
            ceil(count("*") / tile_size).alias("n_tiles")
        )
    )
    tiles = materialize(
        join_lookup(bucketed, tile_counts, bucket_keys, ["fingerprint"], "inner")
        .groupBy(
            *bucket_keys, pmod(xxhash64("fingerprint"), col("n_tiles")).alias("part")
        )
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )

    # Pair each tile with the tiles in its shard whose popcount is equal or up to `radius` higher.
    # For equal popcounts, pair it only with itself and later tiles so each pair is compared once.
    popcount = col("ones")
    probe_tiles = tiles.select(
        "shard",
        explode(sequence(popcount, popcount + radius)).alias("ones"),
        struct("ones", "part").alias("origin"),
        col("fingerprints").alias("visitors"),
    )
    candidates = probe_tiles.join(tile_counts, bucket_keys).withColumn(
        "part", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    tile_pairs = candidates.filter(col("origin") <= struct("ones", "part")).join(
        tiles, [*bucket_keys, "part"]
    )
    edges = map_batches(
        tile_pairs.select("visitors", "fingerprints"),
        partial(_compare_tiles, radius=radius),
        "a long, b long",
    )
    edges = materialize(edges.distinct())
    release_materialized(tile_counts, tiles)
    return edges


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and a lookup from fingerprint to its group's first document (``head``)."""
    keyed_docs = docs.select("doc_id", "text").withColumns(document_key())
    doc_fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words).drop("text")
    )
    first_docs, n_distinct = materialize_with_metric(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        ),
        count("*"),
    )
    edges = find_spanning_edges(first_docs, n_distinct, radius, tile_size)
    components = materialize(
        connected_components(edges, col("a")).join(
            first_docs, col("node") == col("fingerprint")
        )
    )
    component_leaders = materialize(
        components.groupBy("component").agg(F.min("first").alias("leader"))
    )
    leader_lookup = join_lookup(
        components, component_leaders, ["component"], ["fingerprint"]
    ).select("fingerprint", "leader")
    representative = coalesce("leader", "first")
    representatives = materialize(
        first_docs.join(leader_lookup, "fingerprint", "left").select(
            "fingerprint",
            representative.alias("head"),
            (representative == col("first")).alias("is_head"),
        )
    )
    release_materialized(first_docs, edges, components, component_leaders)
    return doc_fingerprints, representatives


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> Columns:
    words = TextBatch.of(column).ascii_lower().words()
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    delimited_words = TextBatch.of(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    rows = np.repeat(np.arange(len(column)), n_shingles)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingle_ends = np.minimum(shingle_starts + shingle_words, words.bounds[rows + 1])
    shingles = delimited_words.cut(
        delimited_words.bounds[shingle_starts], delimited_words.bounds[shingle_ends] - 1
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )

    # A histogram per byte takes 8 passes over the hashes, versus 64 to count each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(column) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    for batch in batches:
        forests = [
            find_component_roots(
                _find_pairs_within_radius(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
            )
            for left_tile, right_tile in zip(*batch.columns)
        ]
        nodes, roots = (
            column.to_numpy() for column in pa.Table.from_batches(forests).columns
        )
        yield {"a": nodes[nodes != roots], "b": roots[nodes != roots]}


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.Table:
    """Compare all fingerprint pairs across two tiles and return the unequal pairs within the Hamming radius."""
    match_indices = []
    for chunk_start in range(0, len(left), _COMPARISON_CHUNK_ROWS):
        distances = np.bitwise_count(
            (
                left[chunk_start : chunk_start + _COMPARISON_CHUNK_ROWS, None] ^ right
            ).view(np.uint64)
        )
        match_indices.append(
            np.flatnonzero(distances <= radius) + chunk_start * len(right)
        )
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    return pa.table({"a": left[rows], "b": right[columns]}).filter(
        left[rows] != right[columns]
    )
