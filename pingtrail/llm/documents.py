"""DataFrame helpers shared by all operators for building document keys and adding result columns."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Key columns that identify a document in narrow intermediate tables. They sort in document order.
DOCUMENT_KEY = ("doc", "variant")

# The numpy code needs a few dozen bytes of memory per byte of text, and Spark's default batch is 64 MB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "2m"

# Maps column names to equal-length lists, numpy arrays or Arrow arrays.
Columns = Mapping[str, Any]


def document_key() -> dict[str, Column]:
    """Return the expressions that compute the non-null ``DOCUMENT_KEY`` columns from a document row."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "variant": xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        *(expr.alias(name) for name, expr in document_key().items()),
        text_or_empty().alias("text"),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct goes through ``explode``, so it is evaluated once per row regardless of downstream filters.
    """
    _limit_arrow_batches(df.sparkSession)
    temp_col = unused_column_prefix(df)
    struct_df = df.select("*", explode(array(struct_col)).alias(temp_col))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_findings(
    df: DataFrame,
    findings: DataFrame,
    build_struct: Callable[[Column], Column],
    key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join ``findings`` and add the fields returned by ``build_struct`` using :func:`with_struct_fields`.

    ``build_struct`` receives the matching ``findings`` row as a struct, or null if there is no match.
    ``findings`` must have at most one row per join ``key``, which defaults to the document key.
    """
    temp_col = unused_column_prefix(df)
    return with_struct_fields(
        _join_findings(df, findings, temp_col, key or document_key(), "left"),
        build_struct(col(temp_col)),
    ).drop(temp_col)


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is in ``keys``, deduplicated to one arbitrary row per key."""
    prefix = unused_column_prefix(docs)
    matched = _join_findings(
        docs, keys.select(*DOCUMENT_KEY), prefix, document_key(), "left_semi"
    )
    key_cols = {f"{prefix}_{name}": expr for name, expr in document_key().items()}
    return matched.withColumns(key_cols).dropDuplicates(list(key_cols)).drop(*key_cols)


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefixes = (f"_spare{number}" for number in count())
    return next(
        prefix
        for prefix in prefixes
        if not any(column.lower().startswith(prefix) for column in df.columns)
    )


def make_arrow_udf(
    func: Callable[..., Columns], schema_ddl: str
) -> Callable[..., Column]:
    """Create a struct-valued UDF that applies ``func`` to Arrow batches of its arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.record_batch(
            dict(func(*columns)), schema=arrow_schema
        ).to_struct_array()

    return arrow_udf(process_batch, schema_ddl)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of output rows."""
    _limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(dict(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema_ddl)


def _join_findings(
    df: DataFrame,
    findings: DataFrame,
    struct_name: str,
    key: Mapping[str, Column],
    how: str,
) -> DataFrame:
    """Join ``findings`` as a single struct column using a shuffle hash join, which avoids sorting the texts.

    Findings grow with the corpus but are much narrower than the texts, so they are the build side.
    """
    struct_df = findings.select(struct("*").alias(struct_name)).hint("shuffle_hash")
    return df.join(
        struct_df, [expr == col(struct_name)[name] for name, expr in key.items()], how
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the user has already configured it.

    Spark reads the limit at execution time, so it must remain set on the session.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
