"""Helpers for adding and renaming columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as parsed text.

    Spark inlines a column's expression into every filter that uses it, so even a range check would parse
    a number twice. Predicates cannot be pushed down through a generator, so one is used to emit the columns.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def with_prefix(df: DataFrame, prefix: str, *excluded_cols: str) -> DataFrame:
    """Prefix all column names except ``excluded_cols``, e.g. to disambiguate one side of a self-join."""
    return df.toDF(
        *(name if name in excluded_cols else prefix + name for name in df.columns)
    )
