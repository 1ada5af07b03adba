"""URL filtering with curated allow/block lists and mined association rules, using built-in Spark functions.

FP-growth finds frequent itemsets of URL tokens among the blocked examples. Itemsets with enough
support and confidence become rules. An inverted index keys each rule by its rarest token, so a URL is
only checked against the rules that could match it.
"""

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from pingtrail import settings
from pingtrail.llm.documents import ascii_lower, with_findings
from pingtrail.operators.joins import join_lookup
from pingtrail.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the path. Empty for null or no ``://``."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, without the query or fragment. Empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into sorted, distinct, lowercase runs of letters, prefixed by URL part, e.g. ``host:casino``."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(lower(_url_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_count: int = 10,
    max_rule_tokens: int = 3,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine rules of the form "a URL with all these tokens is blocked" from rows with ``url`` and ``blocked``.

    The blocked examples a rule matches must number at least ``min_count`` and make up ``min_support`` of all examples.
    At least ``min_confidence`` of its matches must be blocked. Rules subsumed by a more general rule are pruned.
    Examples with nulls are dropped and the rest deduplicated; with no blocked examples there are no rules.

    URLs with over ``basket_tokens`` frequent tokens are mined level by level, which does not change the result.
    Returns the inverted index: each rule's rarest ``token``, its ``rule_tokens``, ``support`` and ``confidence``.
    """
    deduplicated = examples.select("url", "blocked").dropna().distinct()
    tokenized, (n_examples, n_blocked) = materialize_with_metric(
        deduplicated.select(
            xxhash64("url").alias("example"),
            url_tokens(col("url")).alias("tokens"),
            "blocked",
        ),
        array(count("*"), count_if("blocked")),
    )
    min_support_count = math.ceil(max(min_count, min_support * n_examples, 1))
    count_aggs = [count("*").alias("n"), count_if("blocked").alias("n_blocked")]
    occurrences = tokenized.select(
        "example", "blocked", explode("tokens").alias("token")
    )
    frequent_tokens = materialize(
        occurrences.groupBy("token")
        .agg(*count_aggs)
        .filter(col("n_blocked") >= min_support_count)
    )

    baskets = materialize(
        join_lookup(
            occurrences.filter("blocked"),
            frequent_tokens,
            ["token"],
            ["example"],
            "inner",
        )
        .groupBy("example")
        .agg(sort_array(collect_set("token")).alias("items"))
    )
    itemsets = _find_candidate_itemsets(
        baskets, min_support_count, max_rule_tokens, basket_tokens
    )
    postings = itemsets.select("items", explode("items")).toDF("rule_tokens", "token")
    candidates = materialize(
        join_lookup(postings, frequent_tokens, ["token"], ["rule_tokens"], "inner")
        .groupBy("rule_tokens")
        .agg(F.min(struct("n", "token"))["token"].alias("token"))
    )

    confidence = col("n_blocked") / col("n")
    rules = materialize(
        _match_rules(tokenized.groupBy("tokens").agg(*count_aggs), candidates)
        .groupBy("token", "rule_tokens")
        .agg(F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked"))
        .filter(
            (col("n_blocked") >= min_support_count) & (confidence >= min_confidence)
        )
        .withColumns(
            {"support": col("n_blocked") / max(n_examples, 1), "confidence": confidence}
        )
        .drop("n", "n_blocked")
    )
    subsumed = _match_rules(
        rules.select(col("rule_tokens").alias("tokens")), rules
    ).filter("tokens != rule_tokens")
    minimal_rules = materialize(
        rules.join(
            subsumed.select(col("tokens").alias("rule_tokens")),
            "rule_tokens",
            "left_anti",
        )
    )
    release_materialized(
        tokenized, frequent_tokens, baskets, itemsets, candidates, rules
    )
    return minimal_rules


def match_list(pages: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a list entry, with that entry as ``rule`` and its ``verdict``.

    ``url_list`` has host, path and verdict columns; entries with nulls are ignored. An entry matches URLs on its host
    or any subdomain whose path starts with the entry's path. The longest match wins, and ties resolve to ``block``.
    """
    entries, max_depth = materialize_with_metric(
        url_list.select(
            ascii_lower(col("host")).alias("domain"),
            col("path").alias("prefix"),
            "verdict",
        ).dropna(),
        F.max(size(split("domain", r"\."))),
    )
    url = col("url")
    urls = pages.select(url, url_host(url).alias("host"), url_path(url).alias("path"))
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -n) for n in range(1, (max_depth or 1) + 1))
        )
    )
    candidates = join_lookup(
        urls.withColumn("domain", explode(domains)),
        entries,
        ["domain"],
        ["url"],
        "inner",
    )
    rule = concat("domain", "prefix").alias("rule")
    best = F.max(struct(length(rule), "verdict", rule)).alias("best")
    return (
        candidates.filter(startswith("path", "prefix"))
        .groupBy(url)
        .agg(best)
        .select(url, "best.rule", "best.verdict")
    )


def filter_urls(
    pages: DataFrame, url_list: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path`` and ``verdict`` (allow or block) columns based on each row's ``url``.

    A matching list entry (see :func:`match_list`) takes precedence and is reported in ``rule``. Otherwise the URL is
    blocked if it matches a rule from :func:`mine_rules`. The highest-confidence match is reported in ``mined_rule``
    and ``confidence``. Null or malformed URLs have no tokens and are allowed. Duplicate rows are preserved and get
    the same verdict.
    """
    url = col("url")
    tokenized = pages.select(url, url_tokens(url).alias("tokens"))
    best = F.max(
        struct("confidence", array_join("rule_tokens", " ").alias("mined_rule"))
    ).alias("best")
    rule_matches = (
        _match_rules(tokenized, mined_rules)
        .groupBy(url)
        .agg(best)
        .select(url, "best.*")
    )

    def build_verdict(finding: Column) -> Column:
        verdict = coalesce(
            finding["verdict"],
            when(finding["mined_rule"].isNotNull(), BLOCK).otherwise(ALLOW),
        )
        return struct(
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            finding["rule"].alias("rule"),
            verdict.alias("verdict"),
            finding["mined_rule"].alias("mined_rule"),
            finding["confidence"].alias("confidence"),
        )

    findings = materialize(
        match_list(pages, url_list).join(rule_matches, "url", "full")
    )
    return with_findings(pages, findings, build_verdict, key={"url": url})


def _find_candidate_itemsets(
    baskets: DataFrame, min_support_count: int, max_items: int, basket_tokens: int
) -> DataFrame:
    """Return sorted itemsets of up to ``max_items`` tokens, including all that reach ``min_support_count``.

    Spark's FP-growth has no itemset size limit and would enumerate all 2^n subsets of n frequently co-occurring
    tokens, so long baskets are mined separately. The threshold for short baskets is lowered by the support an
    itemset can have in long baskets without being found there.
    """
    is_long = size("items") > basket_tokens
    n_long, n_short = baskets.agg(count_if(is_long), count_if(~is_long)).first()
    support_slack = min(n_long, min_support_count // 2)
    fp_growth = FPGrowth(
        minSupport=min(
            1.0, (min_support_count - support_slack - 0.5) / max(n_short, 1)
        ),
        numPartitions=settings.get_shuffle_partitions(baskets.sparkSession),
    )
    short_basket_sets = fp_growth.fit(baskets.filter(~is_long)).freqItemsets.filter(
        size("items") <= max_items
    )
    long_basket_sets = (
        _grow_patterns(baskets.filter(is_long), support_slack + 1, max_items)
        if n_long > support_slack
        else []
    )
    itemsets = materialize(
        reduce(
            DataFrame.union,
            long_basket_sets,
            short_basket_sets.select(sort_array("items")),
        )
        .toDF("items")
        .distinct()
    )
    release_materialized(*long_basket_sets)
    return itemsets


def _grow_patterns(
    baskets: DataFrame, min_support_count: int, max_items: int
) -> list[DataFrame]:
    """For each size up to ``max_items``, return the patterns found in at least ``min_support_count`` sorted baskets.

    As in FP-growth, a frequent pattern is only extended with tokens that follow it in the baskets containing it.
    """
    pattern_bases = baskets.select(array().cast("array<string>"), "items", lit(1)).toDF(
        "pattern", "rest", "n"
    )
    levels = []
    for _ in range(max_items):
        if levels:
            pattern_bases = join_lookup(
                pattern_bases, levels[-1], ["pattern"], ["rest"], "left_semi"
            )
        merged = pattern_bases.groupBy("pattern", "rest").agg(F.sum("n").alias("n"))
        pattern_bases = merged.select(
            "*", posexplode("rest").alias("place", "token")
        ).select(
            array_append("pattern", col("token")).alias("pattern"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "n",
        )
        pattern_counts = pattern_bases.groupBy("pattern").agg(F.sum("n").alias("n"))
        levels.append(
            materialize(pattern_counts.filter(col("n") >= min_support_count).drop("n"))
        )
    return levels


def _match_rules(df: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each row to every indexed rule whose tokens are a subset of the row's ``tokens``."""
    candidates = join_lookup(
        df.withColumn("token", explode("tokens")),
        rule_index,
        ["token"],
        df.columns,
        "inner",
    )
    return candidates.filter(
        forall("rule_tokens", lambda token: array_contains("tokens", token))
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)
