"""Strict JSON Lines parsing: each line must contain exactly one JSON object."""

import operator
import re
import secrets
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType

from pingtrail.functions.columns import with_columns_evaluated_once
from pingtrail.schemas import STRING, columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Randomly generated, so producers cannot predict it and it will not collide with input data.
_SENTINEL = secrets.token_hex(8)
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Spark's representation, including quotes, of a JSON number that overflows a double.
_OVERFLOWED = ('"Infinity"', '"-Infinity"')
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
# Captures the next number in a valid line and the text preceding it.
_NUMBER_TOKEN = (
    rf'\G(?<before>(?:[^"\d-]++|{_STRING_TOKEN})*+)(?<number>-?\d[\d.eE+-]*+)'
)
# Matches values in which Spark may have reformatted a number.
_REFORMATTED_VALUE = r"\A(?:[\[{]|0\z|-?\d++\.\d++(?:E-?\d++)?\z)"
# Limits the length of the pre-filter regex. Lines with field names beyond this limit are fully parsed.
_MAX_SKIPPED_NAMES = 64


def has_content(line: Column) -> Column:
    """Return whether a line contains any non-whitespace character."""
    return line.rlike(r"(?U)\S")


def may_have_other_fields(line: Column, known_names: Collection[str]) -> Column:
    """Return whether a line may contain a field that is not in ``known_names``.

    This pre-filter is much cheaper than parsing. It can give false positives but no false negatives.
    """
    simple_names = [
        name for name in known_names if re.fullmatch(r"\w{1,64}", name, re.ASCII)
    ][:_MAX_SKIPPED_NAMES]
    return line.rlike(
        r'\\|"(?=\s*+:)' + "".join(f'(?<!"{name}")' for name in simple_names)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field's text to ``data_type``, or null on failure. Numeric types accept only bare or quoted numbers."""
    if isinstance(data_type, NumericType):
        text = when(text.rlike(_NUMBER), text)
    return text.try_cast(data_type)


def with_parsed_record(
    lines: DataFrame, fields: Sequence[str], numeric_fields: Collection[str] = ()
) -> DataFrame:
    """Parse ``raw_line``, adding ``record`` (the requested top-level fields as text) and ``field_names`` (all keys).

    Both are null unless the line is exactly one JSON object. Strings are unescaped and other values are JSON text.
    For duplicate keys, the last value is used. Numbers keep their original formatting, except in ``numeric_fields``.
    """
    members = col("_members")
    tagged_members = col("_marked")

    def get_last_value(entries: Column, name: str) -> Column:
        position_from_end = array_position(reverse(map_keys(entries)), name).cast("int")
        return get(map_values(entries), size(entries) - position_from_end)

    def needs_reparse(name: str) -> Column:
        value = col("_values")[name]
        return (
            value.isin(*_OVERFLOWED)
            if name in numeric_fields
            else value.isin(*_OVERFLOWED) | value.rlike(_REFORMATTED_VALUE)
        )

    # Spark reads 1.10 as 1.1. Reparse the few affected lines with numbers quoted as sentinel-tagged strings.
    tagged_line = regexp_replace(
        "raw_line", _NUMBER_TOKEN, f'${{before}}"{_SENTINEL}${{number}}"'
    )
    reparsed = when(
        reduce(operator.or_, map(needs_reparse, fields)),
        from_json(tagged_line, MapType(STRING, STRING)),
    )
    original_values = (
        regexp_replace(
            get_last_value(tagged_members, name), f'"?{_SENTINEL}([^"]*+)"?', "$1"
        ).alias(name)
        for name in fields
    )
    record = when(tagged_members.isNotNull(), struct(*original_values)).when(
        members.isNotNull(), col("_values")
    )

    parsed = _with_members(lines, col("raw_line"))
    parsed = with_columns_evaluated_once(
        parsed,
        _values=struct(*(get_last_value(members, name).alias(name) for name in fields)),
    )
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, _marked=reparsed),
        record=record,
        field_names=map_keys(members),
    )
    return parsed.drop("_members", "_values", "_marked")


def explode_field_names(lines: DataFrame) -> DataFrame:
    """Return one ``field_name`` row per top-level key, skipping lines that are not exactly one JSON object."""
    return _with_members(lines, col("raw_line")).select(
        explode(map_keys("_members")).alias("field_name")
    )


def with_field_types(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the (field_name, json_type) of each top-level member of ``raw_line``, in order.

    ``fields`` is null unless the line is exactly one JSON object. "5" and 5 are indistinguishable when parsed as
    text, so every string is first prefixed with "s". A value's type can then be inferred from its first character.
    """
    tagged_line = regexp_replace("raw_line", _STRING_TOKEN, '"s$1"')

    def describe_field(member: Column) -> Column:
        first_char = substring(member["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(member["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    parsed = _with_members(lines, tagged_line)
    return parsed.withColumn(
        "fields", transform(map_entries("_members"), describe_field)
    ).drop("_members")


def _with_members(lines: DataFrame, text: Column) -> DataFrame:
    """Add ``_members``, a map of every member of the JSON object in ``text``, including duplicate keys."""
    # from_json ignores anything after the first value, such as a second ping concatenated to the first.
    # To detect trailing content, wrap the line in an array and require the sentinel as the next item.
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))
    # from_json also recovers from some syntax errors, which show up only in the corrupt record column.
    parsed = from_json(
        wrapped,
        columns(items=ArrayType(MapType(STRING, STRING)), damage=STRING),
        _STRICT_JSON_OPTIONS,
    )
    items = col("_parsed.items")
    corrupt_record = col("_parsed.damage")
    is_well_formed = (
        corrupt_record.isNull()
        & (size(items) == 2)
        & get(items, 1)[_SENTINEL].isNotNull()
    )
    return (
        with_columns_evaluated_once(lines, _parsed=parsed)
        .withColumn("_members", when(is_well_formed, get(items, 0)))
        .drop("_parsed")
    )
