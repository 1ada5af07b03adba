"""Tests for sequence packing: planner efficiency and a lossless round trip from texts to sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pingtrail.llm import queries
from pingtrail.llm.cutting_stock import plan_patterns
from pingtrail.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from pingtrail.llm.texts import TextBatch
from pingtrail.llm.tokens import Encoder
from tests.comparison import collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_documents,
)

END, PAD = 1, 7


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 3, 50, 1000, 10**11]))
)
def test_patterns_fit_capacity_and_meet_demand_exactly(demand):
    packed_counts = Counter()
    for sizes, n_bins in plan_patterns(demand, 40):
        assert 0 < sum(sizes) <= 40 and n_bins > 0
        packed_counts.update(
            {size: count * n_bins for size, count in Counter(sizes).items()}
        )
    assert packed_counts == demand


def test_column_generation_is_optimal_on_greedy_worst_case():
    patterns = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 101)
    assert sum(pattern.n_bins for pattern in patterns) <= 9000


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    fragments = [
        *"  \n\t\x0b\x1c\u00a0\u0301\0.,!'sΣİßÿÉ×J😀1語",
        "'ll",
        "the",
        "THE",
        "<|endoftext|>",
        "</w>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(size)]
        for size in (1500, 1, 500)
    ]
    tokenizer = Tokenizer.from_file(path)
    for texts, encoded in Encoder(path).encode(
        (texts, TextBatch.of(pa.array(texts))) for texts in [*batches, [""]]
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_edge_case_rows_round_trip_through_packed_sequences(strained, token_ids):
    docs = (
        [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(200)]
        + [(500, "the same")] * 100
        + EDGE_CASE_DOCUMENTS
    )
    chunks_df = tokenize_and_chunk(
        make_documents_df(strained, docs), queries.default_tokenizer(), END, capacity=96
    )
    sequences = collect_records(
        assemble_sequences(
            assign_chunks_to_sequences(chunks_df, capacity=96, n_classes=50),
            PAD,
            capacity=96,
        )
    )
    chunk_counts = Counter()
    for sequence in sequences:
        ids, n_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert ids[n_tokens:] == [PAD] * (
            0 if n_tokens.bit_count() == 1 else 96 - n_tokens
        )
        for offset, length, doc_id, start in (
            chunk.values() for chunk in sequence["pieces"]
        ):
            chunk_counts[doc_id, start, *ids[offset : offset + length]] += 1
    tokenized_docs = [(doc_id, token_ids(text)) for doc_id, text in docs]
    assert chunk_counts == Counter(
        (doc_id, i, *ids[i : i + 96])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), 96)
    )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        rows(
            assign_chunks_to_sequences(
                tokenize_and_chunk(
                    make_documents_df(spark, []), queries.default_tokenizer(), END
                )
            )
        )
        == []
    )


def test_query_packs_each_token_once_with_little_padding(spark, small_data, token_ids):
    tokenized_docs = {
        doc_id: np.array(token_ids(text), "<u4")
        for doc_id, text in read_documents(small_data)
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    chunks = rows(queries.pack_document_chunks(spark, small_data))
    for doc_id, start, length, checksum, n_tokens, sequence_id, offset in chunks:
        assert (checksum, n_tokens) == (
            zlib.crc32(tokenized_docs[doc_id][start : start + length]),
            len(tokenized_docs[doc_id]),
        )
        spans_by_doc[doc_id].append((start, length))
        spans_by_sequence[sequence_id].append((offset, length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths)][:-1]
        return sum(lengths)

    assert all(
        sum_contiguous_spans(spans_by_doc[doc_id]) == len(ids)
        for doc_id, ids in tokenized_docs.items()
    )
    sequence_lengths = list(map(sum_contiguous_spans, spans_by_sequence.values()))
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.98 * 2048 * len(
        sequence_lengths
    )
