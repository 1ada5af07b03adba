"""Chat formatting by prefix-target expansion, using built-in Spark functions.

Each assistant turn becomes a separate training example: all earlier turns are the context, and only its text is
trained on. A turn is rendered as ``### role: text</turn>`` plus a newline. The template's control strings are
escaped in roles and text, so messages cannot inject turns and examples can be parsed back losslessly.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    instr,
    length,
    lit,
    pmod,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from pingtrail import settings
from pingtrail.llm.documents import text_or_empty
from pingtrail.operators.sizes import find_skewed_keys

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
# (control string, escape sequence) pairs. Backslash comes first, so every backslash in the output starts an escape.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", r"\c"))


def expand_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows with conv_id, turn, role and text columns.

    Returns only ``conv_id``, the example's ``n_turns`` and ``text``, and the loss mask as character offsets
    ``loss_start`` to ``loss_end`` (exclusive). With ``keep_unanswered``, a conversation that does not end in a
    reply also produces an example with all its turns and an empty mask, so no turns are dropped.

    Rows are ordered by turn, nulls last, with ties broken by role and text. Duplicate rows are kept. A null role or
    text is treated as empty, and rows with a null conv_id form one conversation. Only turns are shuffled, not the
    expanded examples. The last example contains the whole conversation, which must therefore fit in one row.
    """
    entries = col("entries")
    n_turns = col("n_turns")

    def build_example_bounds(entry: Column, index: Column) -> Column:
        is_target = entry["role"] == target_role
        n_masked = when(
            is_target, length(_escape(entry["text"], TEXT_ESCAPES))
        ).otherwise(0)
        ends_example = is_target | (lit(keep_unanswered) & (index + 1 == size(entries)))
        matches_salt = pmod(F.hash(index), col("n_shares")) == col("share")
        return when(
            ends_example & matches_salt,
            struct((index + 1).alias("n_turns"), n_masked.alias("n_masked")),
        )

    rendered = _group_conversations(turns).select(
        "*", transform(entries, _render_turn).alias("rendered")
    )
    examples = rendered.select(
        "conv_id",
        "rendered",
        inline(array_compact(transform(entries, build_example_bounds))),
    )
    examples = examples.withColumn(
        "text", concat_ws("", F.slice("rendered", 1, n_turns))
    )
    loss_end = length("text").cast("long") - len(TURN_END)
    return examples.select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        "text",
        (loss_end - col("n_masked")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role_end = instr(turn, ROLE_END)
        role = substr(turn, lit(len(TURN_START) + 1), role_end - len(TURN_START) - 1)
        text = substr(turn, role_end + len(ROLE_END))
        return struct(
            _unescape(role, ROLE_ESCAPES).alias("role"),
            _unescape(text, TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(example, TURN_END), ""), parse_turn)


def extract_loss_text(example: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return _unescape(
        substr(example, loss_start + 1, loss_end - loss_start), TEXT_ESCAPES
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    """Collect each conversation's turns into sorted ``entries``, with one row per salt value (``share``).

    Output size is quadratic in the number of turns, so long conversations are salted across several tasks.
    """
    role = coalesce(col("role"), lit(""))
    turn = col("turn")
    entry = struct(
        turn.isNull().alias("is_last"),
        turn,
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    entries = turns.select("conv_id", entry.alias("entry"))
    sorted_entries = sort_array(collect_list("entry")).alias("entries")
    skewed_keys = find_skewed_keys(
        entries, ["conv_id"], math.isqrt(settings.get_rows_per_task(turns.sparkSession))
    )
    if not skewed_keys:
        return (
            entries.groupBy("conv_id")
            .agg(sorted_entries)
            .withColumns({"n_shares": lit(1), "share": lit(0)})
        )
    salt = explode(sequence(lit(0), col("n_shares") - 1))
    salted_entries = skewed_keys.added_to(entries, ["conv_id"]).withColumn(
        "share", salt
    )
    return salted_entries.groupBy("conv_id", "n_shares", "share").agg(sorted_entries)


def _render_turn(entry: Column) -> Column:
    role = _escape(entry["role"], ROLE_ESCAPES)
    text = _escape(entry["text"], TEXT_ESCAPES)
    return concat(lit(TURN_START), role, lit(ROLE_END), text, lit(TURN_END))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), escapes, text)


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, literal) for literal, escaped in reversed(escapes)])
