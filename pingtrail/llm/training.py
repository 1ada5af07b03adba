"""Deterministic, size-limited samples of labelled documents for training the classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from pingtrail.llm.documents import (
    Columns,
    make_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from pingtrail.llm.ngrams import iter_chunks
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import materialize

_DRAW_RANGE = 2**52


def sample_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int, balance_by: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` candidates and add each one's document ``text``.

    Candidates are narrow rows such as (doc_id, label) and are joined to the documents on their common columns.
    Duplicates and rows containing nulls are dropped. Sampling is hash-based, so the result does not depend on
    partitioning. With ``balance_by``, the sample is stratified so each value of that column gets a similar share.
    """
    columns = candidates.columns
    eligible = candidates.dropna().distinct()
    rank = pmod(xxhash64(*columns), lit(_DRAW_RANGE)) / _DRAW_RANGE
    if balance_by:
        group_counts = materialize(eligible.groupBy(balance_by).count())
        # Approximate each row's rank within its group to avoid a sort.
        rank *= col("count")
        eligible = join_lookup(
            eligible, group_counts, [balance_by], columns, "inner"
        ).filter(rank < 2 * max_rows + 100)
    sample = materialize(
        eligible.orderBy(rank, *columns).limit(max_rows).select(*columns)
    )
    sampled_docs = docs.join(
        broadcast(sample), [column for column in columns if column in docs.columns]
    )
    return sampled_docs.groupBy(*columns).agg(F.max(text_or_empty()).alias("text"))


def collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each row's features and ``label`` from a size-limited sample, in an arbitrary but deterministic order.

    Executors convert the texts to fixed-size vectors, so the result size does not depend on text length.
    """

    def serialize_features(texts: pa.Array) -> Columns:
        return {
            "features": [
                row.tobytes()
                for chunk in iter_chunks(texts)
                for row in featurize(chunk).astype("<f2")
            ]
        }

    featurized = with_struct_fields(
        sample, make_arrow_udf(serialize_features, "features binary")("text")
    )
    rows = sorted(
        featurized.select(
            xxhash64(lit("order"), "doc_id"), "label", "features"
        ).collect()
    )
    features = np.empty((len(rows), featurize(pa.array([""])).shape[1]), np.float32)
    for feature_vector, row in zip(features, rows):
        feature_vector[:] = np.frombuffer(row["features"], "<f2")
    return features, np.array([row["label"] for row in rows])
