"""Tests for SimHash fingerprints and near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from pingtrail.llm import queries
from pingtrail.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    shard_masks,
    find_spanning_edges,
)
from tests.brute_force import components
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    read_documents,
)

ORIGINAL_TEXT = generate_text(1, 900)
NEAR_DUPLICATE_DOCS = [
    (3, ORIGINAL_TEXT),
    (1, ORIGINAL_TEXT + " more"),
    (2, ORIGINAL_TEXT.upper()),
    (4, "one"),
    (5, "two  words"),
]


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1 if words else 0))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(docs):
    fingerprints = [compute_simhash(text) for _, text in docs]
    roots = components(
        [*find_pairs_within_radius(fingerprints, 3), *zip(fingerprints, fingerprints)]
    )
    root_doc_pairs = [
        (roots[fingerprint], doc_id)
        for fingerprint, (doc_id, _) in zip(fingerprints, docs)
        if doc_id is not None
    ]
    min_doc_id_by_root = dict(sorted(root_doc_pairs, reverse=True))
    return [
        (doc_id, fingerprint, min_doc_id_by_root.get(roots[fingerprint]))
        for fingerprint, (doc_id, _) in zip(fingerprints, docs)
    ]


def test_clusters_near_duplicates_with_edge_case_rows(spark):
    docs = NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCUMENTS
    clusters_df = group_near_duplicates(make_documents_df(spark, docs))
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in rows(clusters_df)
    ]
    assert_same_rows(actual, brute_force_clusters(docs))
    assert {doc_id for doc_id, _, cluster_id in actual if cluster_id == 1} == {1, 2, 3}


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("n_shards", [0, 100, 2**16, 2**18, 2**24, 2**30])
def test_at_least_one_mask_excludes_all_differing_bits(radius, n_shards):
    masks = shard_masks(n_shards, radius)
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert not all(mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("n_fingerprints", [10**power for power in range(6, 13)])
def test_comparisons_per_fingerprint_stay_bounded_as_corpus_grows(n_fingerprints):
    masks = shard_masks(n_fingerprints / 16_384, 3)
    assert sum(n_fingerprints / 2 ** mask.bit_count() for mask in masks) <= 20 * 16_384


@pytest.mark.parametrize("radius, planned_for", [(3, 750), (6, 750), (3, 10**9)])
def test_tiling_preserves_connectivity_of_chains_and_dense_clusters(
    strained, radius, planned_for
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2)))
        )
    dense_cluster = [fingerprints[5] ^ low_bits for low_bits in range(256)]
    signed_fingerprints = {
        fingerprint - 2**63 for fingerprint in fingerprints + dense_cluster
    }
    edges = rows(
        find_spanning_edges(
            make_df(strained, zip(signed_fingerprints), "fingerprint long"),
            planned_for,
            radius,
            tile_size=32,
        )
    )
    pairs = find_pairs_within_radius(signed_fingerprints, radius)
    assert components(edges) == components(pairs) and len(edges) < len(pairs) / 2


def test_keeps_one_row_per_cluster(strained):
    result = collect_records(
        drop_near_duplicates(
            make_documents_df(strained, NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCUMENTS)
        )
    )
    assert_same_rows(
        zip(row["doc_id"] for row in result),
        zip([1, 4, 5, 901, 904, 905, 906, 906, None, -(2**63), 910]),
    )
    assert_columns_preserved(result)


def test_empty_input_returns_no_clusters(spark):
    assert rows(group_near_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, small_data):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(
            read_documents(small_data)
        )
    ]
    assert_same_rows(rows(queries.find_near_duplicates(spark, small_data)), expected)
