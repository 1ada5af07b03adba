"""Tests for chat formatting. All conversation turns are synthetic."""

import random

from pyspark.sql.functions import col, spark_partition_id

from pingtrail.llm.chat import expand_examples, parse_turns, extract_loss_text
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns


def make_turns_df(spark, turns):
    return add_conflicting_columns(
        make_df(spark, turns, "conv_id long, turn long, role string, text string")
    )


def decode_examples(spark, turns, **options):
    """Expand turns into examples and return the conversation ID, parsed turns and loss text of each."""
    text = col("text")
    examples_df = expand_examples(make_turns_df(spark, turns), **options)
    parsed_df = examples_df.select(
        "conv_id",
        parse_turns(text),
        extract_loss_text(text, col("loss_start"), col("loss_end")),
    )
    return [
        (conv_id, [tuple(turn.values()) for turn in parsed_turns], loss_text)
        for conv_id, parsed_turns, loss_text in rows(parsed_df)
    ]


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    turns = [(1, 3, "assistant", "D"), (1, 1, "assistant", "B😀")]
    turns += [(1, 0, "user", "A"), (1, 2, "user", "C"), (1, 4, "user", "E")]
    first = "### user: A</turn>\n### assistant: B😀</turn>\n"
    second = first + "### user: C</turn>\n### assistant: D</turn>\n"
    assert sorted(rows(expand_examples(make_turns_df(spark, turns)))) == [
        (1, 2, first, 34, 36),
        (1, 4, second, 78, 79),
    ]


def test_text_and_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        "#",
        "###",
        "### ",
        "</turn>",
        "</tu",
        "rn>",
        "\\",
        "\\h",
        "\\b",
        "e",
        "c",
        ":",
        ": ",
        "\n",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (make_adversarial_text() + "?", make_adversarial_text()),
            ("assistant", make_adversarial_text()),
        ]
        for conv_id in range(300)
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, pair in conversations.items()
        for i, turn in enumerate(pair)
    ]
    assert_same_rows(
        decode_examples(spark, turns),
        [(conv_id, pair, pair[1][1]) for conv_id, pair in conversations.items()],
    )


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    turns = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
        *[(None, 0, "assistant", "twice")] * 2,
        (2, 0, "user", LONG_TEXT),
    ]
    expected = [
        (1, [("", "c"), ("user", "a"), ("user", "b"), ("assistant", "")], ""),
        (None, [("assistant", "twice")], "twice"),
        (None, [("assistant", "twice")] * 2, "twice"),
    ]
    assert_same_rows(decode_examples(spark, turns), expected)
    assert_same_rows(
        decode_examples(spark, turns, keep_unanswered=True),
        [*expected, (2, [("user", LONG_TEXT)], "")],
    )
    assert decode_examples(spark, []) == []


def test_long_conversation_examples_are_spread_across_partitions(strained):
    messages = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(120)
    ]
    turns = [(1, turn, *message) for turn, message in enumerate(messages)]
    assert_same_rows(
        decode_examples(strained, turns),
        [(1, messages[:end], messages[end - 1][1]) for end in range(2, 121, 2)],
    )
    partition_counts_df = (
        expand_examples(make_turns_df(strained, turns))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(n_examples for _, n_examples in rows(partition_counts_df)) < 40


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    expand_examples(
        make_turns_df(spark, [(1, 0, "assistant", "a"), (2, 0, "user", "b")])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
