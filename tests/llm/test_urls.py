"""Tests for URL allow/block lists and rule mining. All URLs are synthetic."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from pingtrail.llm import queries
from pingtrail.llm.urls import filter_urls, mine_rules, url_host, url_path
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_records, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    read_rows,
    add_conflicting_columns,
)

URL_LIST_SCHEMA = "host string, path string, verdict string"
EXAMPLES_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = (
    "token string, rule_tokens array<string>, support double, confidence double"
)


def test_extracts_url_host_and_path(spark):
    cases = {
        "https://WWW.Éx.test:80/A/b?c/d#e": ("www.Éx.test:80", "/A/b"),
        "x://a?q=http://b/c": ("a", ""),
        "x://a#/b": ("a", ""),
        "x:///line\nbreak": ("", "/line\nbreak"),
        "a.test/b": ("", ""),
        None: ("", ""),
    }
    url = col("url")
    assert rows(
        make_df(spark, zip(cases), "url string").select(url_host(url), url_path(url))
    ) == list(cases.values())


@pytest.mark.parametrize(
    "basket_tokens", [1, 10], ids=["long baskets", "short baskets"]
)
def test_mines_minimal_rules_meeting_support_and_confidence_thresholds(
    strained, basket_tokens
):
    rng, examples = random.Random(1), []
    for i in range(400):
        words = rng.sample(["free", "bets", "news", "pills", "shop", "blog", "wiki"], 3)
        blocked = ({"free", "bets"} <= set(words) or "pills" in words) != (
            rng.random() < 0.03
        )
        examples.append(
            (
                f"http://{'.'.join(words)}/{i}",
                blocked,
                {f"host:{word}" for word in words},
            )
        )
    metrics = {}
    for rule in {
        rule
        for *_, tokens in examples
        for size in (1, 2, 3)
        for rule in combinations(sorted(tokens), size)
    }:
        labels = [blocked for _, blocked, tokens in examples if set(rule) <= tokens]
        if sum(labels) >= 20 and sum(labels) / len(labels) >= 0.9:
            metrics[rule] = sum(labels) / len(examples), sum(labels) / len(labels)
    expected = [
        (list(rule), *metrics[rule])
        for rule in metrics
        if not any(set(other) < set(rule) for other in metrics)
    ]

    labelled = [example[:2] for example in examples * 2] + [
        (None, True),
        ("http://free.bets/", None),
    ]
    rules_df = mine_rules(
        add_conflicting_columns(make_df(strained, labelled, EXAMPLES_SCHEMA)),
        min_support=0.05,
        basket_tokens=basket_tokens,
    )
    assert_same_rows(
        rows(rules_df.select("rule_tokens", "support", "confidence")), expected
    )
    assert sorted(rule for rule, *_ in expected) == [
        ["host:bets", "host:free"],
        ["host:pills"],
    ]


def test_mines_all_rules_from_urls_with_many_tokens(spark):
    long_path_words = ["".join(letters) for letters in product("abcdef", repeat=2)]

    def make_examples(host, path_words, count, blocked):
        return [
            (f"http://{host}/{'/'.join(path_words)}/{i}", blocked) for i in range(count)
        ]

    # One token pair occurs only in long URLs; the other reaches min_count only across long and short URLs combined.
    labelled = make_examples("free.bets", long_path_words, 10, True) + make_examples(
        "cheap.pills", long_path_words, 4, True
    )
    labelled += make_examples("cheap.pills", [], 6, True)
    labelled += [
        row
        for host in ("free", "bets", "cheap", "pills")
        for row in make_examples(host, [], 10, False)
    ]
    rules_df = mine_rules(make_df(spark, labelled, EXAMPLES_SCHEMA), min_count=10)
    expected = [
        ["host:bets", "host:free"],
        ["host:cheap", "host:pills"],
        *([f"path:{word}"] for word in long_path_words),
    ]
    assert sorted(rule for (rule,) in rows(rules_df.select("rule_tokens"))) == expected


def test_filter_uses_longest_list_match_and_falls_back_to_mined_rules(any_spark):
    url_list = [
        ("test", "/ok/", "allow"),
        ("A.test", "/ok/x", "block"),
        ("a.test", "/ok/x", "allow"),
    ]
    url_list += [(None, "/", "block"), ("test", None, "block"), ("test", "/", None)]
    mined_rules = [
        ("host:bets", ["host:bets", "path:free"], 0.1, 0.95),
        ("query:ad", ["query:ad"], 0.1, 0.9),
    ]
    cases = {
        "http://b.a.test/ok/xy": ("a.test/ok/x", "block", None),
        "http://ba.test/ok/x": ("test/ok/", "allow", None),
        "http://bets.test/ok/free": ("test/ok/", "allow", "host:bets path:free"),
        "http://bets.test/FREE-1?ad": (None, "block", "host:bets path:free"),
        "http://free.test/bets": (None, "allow", None),
        "http://test/OK/": (None, "allow", None),
        f"http://{'a.' * 50_000}test/ok/": ("test/ok/", "allow", None),
        "": (None, "allow", None),
        None: (None, "allow", None),
    }
    pages_df = add_conflicting_columns(
        make_df(any_spark, zip([*cases] * 2), "url string")
    )
    result = collect_records(
        filter_urls(
            pages_df,
            make_df(any_spark, url_list, URL_LIST_SCHEMA),
            make_df(any_spark, mined_rules, RULES_SCHEMA),
        )
    )
    verdicts = [
        (row["url"], row["rule"], row["verdict"], row["mined_rule"]) for row in result
    ]
    assert_same_rows(verdicts, [(url, *verdict) for url, verdict in cases.items()] * 2)
    assert_columns_preserved(result, "host", "verdict")


def test_handles_empty_inputs(spark):
    rules_df = mine_rules(make_df(spark, [], EXAMPLES_SCHEMA))
    assert (
        rows(rules_df)
        == rows(
            filter_urls(
                make_df(spark, [], "url string"),
                make_df(spark, [], URL_LIST_SCHEMA),
                rules_df,
            )
        )
        == []
    )


def test_classify_urls_applies_url_list_and_mines_consistent_rules(spark, sample_data):
    result = collect_records(queries.classify_urls(spark, sample_data))
    assert sorted(row["page_id"] for row in result) == sorted(
        row["page_id"] for row in read_rows(sample_data, "pages")
    )
    assert all(row["confidence"] == 1 for row in result if row["rule"] == "net/es/")
    for row in result:
        matches = [
            (host + path, verdict)
            for host, path, verdict in queries.URL_LIST
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        fallback = None, "block" if row["mined_rule"] else "allow"
        assert (row["rule"], row["verdict"]) == max(
            matches, key=lambda entry: len(entry[0]), default=fallback
        )
