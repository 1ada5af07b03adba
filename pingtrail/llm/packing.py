"""Sequence packing as a cutting-stock problem.

A document is split into chunks only if it is longer than a sequence. The planner (see ``cutting_stock``) uses only
the histogram of chunk lengths. Chunks are then ranked within their length class, and each chunk's rank determines
its pattern and its slot in that pattern.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pingtrail import settings
from pingtrail.llm.cutting_stock import Pattern, plan_patterns
from pingtrail.llm.documents import (
    Columns,
    map_batches,
    unused_column_prefix,
    with_findings,
)
from pingtrail.llm.texts import TextBatch
from pingtrail.llm.tokens import ID_TYPE, Encoder
from pingtrail.sources.scratch import materialize

# For ranking, a length class is salted into about this many buckets per shuffle partition it would fill.
_SALT_BUCKETS_PER_PARTITION = 4


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into chunks of at most ``capacity`` tokens.

    Returns only ``doc_id``, the chunk's ``start`` offset in its document, its ``length``, the document's ``doc_tokens``
    and the ``ids`` as little-endian 32-bit integers. An empty text yields one chunk with only the end id. Duplicate
    rows are chunked separately, so intentionally upsampled documents keep their weight.
    """
    chunk_batches = partial(
        _cut, encoder=Encoder(tokenizer_path), end_id=end_id, capacity=capacity
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = 2048, n_classes: int = 256
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based with no gaps.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other columns are preserved. Lengths are
    rounded up into at most ``n_classes`` classes, which costs half a class width of padding per chunk. Planning time
    is roughly cubic in ``n_classes``. Assignments are computed on narrow rows, so other columns are shuffled only once.
    """
    spark = chunks.sparkSession
    row_id = unused_column_prefix(chunks)
    class_width = next(
        width
        for width in range(-(-capacity // n_classes), capacity + 1)
        if capacity % width == 0
    )
    # Row ids distinguish identical chunks. Materialize them so they are stable across task retries.
    chunks_with_id = materialize(
        chunks.withColumn(row_id, monotonically_increasing_id())
    )
    size = ceil(col("length") / class_width).alias("size")
    chunk_sizes = chunks_with_id.select(
        "doc_id", "start", "length", size, col(row_id).alias("piece")
    )
    demand = dict(chunk_sizes.groupBy("size").count().collect())
    patterns = plan_patterns(demand, capacity // class_width)
    slots = spark.createDataFrame(_build_slot_table(patterns))

    relative_rank = col("rank") - col("first_rank")
    # Safe to broadcast: there are at most a few patterns per class, regardless of corpus size.
    chunk_slots = (
        _rank_within_size(chunk_sizes, demand)
        .join(broadcast(slots), "size")
        .filter(relative_rank.between(0, col("n_pieces") - 1))
    )
    assigned_chunks = chunk_slots.withColumn(
        "sequence_id", col("first_sequence") + relative_rank % col("n_sequences")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("length")
    assignments = assigned_chunks.select("piece", "sequence_id", offset.alias("offset"))
    return with_findings(
        chunks_with_id,
        assignments,
        lambda assignment: assignment.dropFields("piece"),
        {"piece": col(row_id)},
    ).drop(row_id)


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` before padding, and ``pieces``.

    ``pieces`` lists each chunk's offset, length, doc_id and start, for deriving attention masks and position ids.
    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        "n_tokens",
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _cut(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, capacity: int
) -> Iterator[Columns]:
    end_token = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize
    for doc_ids, encoded in encoder.encode(
        (batch["doc_id"].to_pylist(), TextBatch.of(batch["text"])) for batch in batches
    ):
        documents = [ids + end_token for ids in encoded]
        chunk_starts = [
            (row, start)
            for row, ids in enumerate(documents)
            for start in range(0, len(ids), capacity * bytes_per_id)
        ]
        chunks = [
            documents[row][start : start + capacity * bytes_per_id]
            for row, start in chunk_starts
        ]
        yield {
            "doc_id": [doc_ids[row] for row, _ in chunk_starts],
            "start": [start // bytes_per_id for _, start in chunk_starts],
            "length": [len(chunk) // bytes_per_id for chunk in chunks],
            "doc_tokens": [
                len(documents[row]) // bytes_per_id for row, _ in chunk_starts
            ],
            "ids": chunks,
        }


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table that maps a rank range to a range of sequences for each size in each pattern."""
    next_rank: Counter[int] = Counter()
    rows, next_sequence = [], 0
    for sizes, n_sequences in patterns:
        for size, count in Counter(sizes).items():
            rows.append(
                (size, next_rank[size], count * n_sequences, next_sequence, n_sequences)
            )
            next_rank[size] += count * n_sequences
        next_sequence += n_sequences
    column_names = ["size", "first_rank", "n_pieces", "first_sequence", "n_sequences"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _rank_within_size(chunk_sizes: DataFrame, demand: dict[int, int]) -> DataFrame:
    """Rank chunks from 0 within each size. Common sizes are salted into separately ranked buckets to avoid skew."""
    spark = chunk_sizes.sparkSession
    target_bucket_rows = (
        sum(demand.values())
        // (settings.get_shuffle_partitions(spark) * _SALT_BUCKETS_PER_PARTITION)
        + 1
    )
    rows_per_bucket = min(target_bucket_rows, settings.get_rows_per_task(spark))
    n_buckets = lit(
        np.array(
            [
                demand.get(size, 0) // rows_per_bucket + 1
                for size in range(max(demand, default=0) + 1)
            ]
        )
    )
    salted = chunk_sizes.withColumn(
        "share", pmod(xxhash64("doc_id", "start"), n_buckets[col("size")])
    )

    cumulative_window = (
        Window.partitionBy("size")
        .orderBy("share")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_counts = salted.groupBy("size", "share").count()
    bucket_offsets = materialize(
        bucket_counts.select(
            "size",
            "share",
            (F.sum("count").over(cumulative_window) - col("count")).alias("base"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("size", "share").orderBy(
            "doc_id", "start", "length", "piece"
        )
    )
    return salted.join(bucket_offsets, ["size", "share"]).withColumn(
        "rank", col("base") + rank_in_bucket - 1
    )
