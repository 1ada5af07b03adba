"""An exact self-join of sets by Jaccard similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from pingtrail.functions.columns import with_prefix
from pingtrail.functions.instants import floor_div
from pingtrail.operators.joins import join_lookup, join_pairs
from pingtrail.sources.scratch import materialize


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, party: str = "owner"
) -> DataFrame:
    """Return ``owner_a``, ``owner_b``, ``n_shared`` and ``n_union`` for pairs with Jaccard similarity >= ``threshold``.

    ``sets`` has a unique, orderable ``owner`` and ``members``, a sorted array without duplicates. Each pair
    appears once, with the smaller owner first. Identical sets are deduplicated before comparison.
    Pairs of owners with the same ``party`` are excluded without being enumerated. ``party`` must not be null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets = materialize(
        sets.filter(F.size("members") > 0).withColumn("party", col(party))
    )
    sole_party = when(F.min("party") == F.max("party"), F.min("party")).alias(
        "sole_party"
    )
    distinct_sets = materialize(
        sets.groupBy("members")
        .agg(sole_party)
        .withColumn("set", monotonically_increasing_id())
    )
    self_matches = distinct_sets.filter(isnull("sole_party")).select(
        "set", "set", F.size("members"), F.size("members")
    )
    matches = materialize(
        _verify_candidates(
            _generate_candidates(distinct_sets, threshold), distinct_sets, threshold
        ).union(self_matches)
    )

    owners = materialize(
        join_lookup(sets, distinct_sets, ["members"], ["owner"], "inner").select(
            "set", "party", "owner"
        )
    )
    parties = with_prefix(owners.select("set", "party").distinct(), "b_")
    matches = join_pairs(with_prefix(owners, "a_"), matches, ["a_set"], ["a_owner"])
    matches = join_pairs(parties, matches, ["b_set"], ["b_party"]).filter(
        col("a_party") != col("b_party")
    )
    matches = join_pairs(
        with_prefix(owners, "b_"), matches, ["b_set", "b_party"], ["b_owner"]
    )
    a, b = col("a_owner"), col("b_owner")
    return matches.filter((col("a_set") != col("b_set")) | (a < b)).select(
        least(a, b).alias("owner_a"),
        greatest(a, b).alias("owner_b"),
        "n_shared",
        "n_union",
    )


def _generate_candidates(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of a larger ``a_set`` and a smaller ``b_set``, with no false negatives.

    Uses prefix filtering (Xiao et al., 2008): with members sorted by ascending frequency, two similar sets must
    share a member in their prefixes. This avoids joining on frequent members, which would approach a cross join.
    """
    size, n_remaining = col("size"), col("left")
    with_size = distinct_sets.withColumn("size", F.size("members").cast("long"))
    members = with_size.select(
        "set", "sole_party", "size", explode("members").alias("member")
    )
    frequencies = materialize(members.groupBy("member").count())
    position = (
        row_number().over(Window.partitionBy("set").orderBy("count", "member")) - 1
    )
    # Positional filter: if this is the rarest shared member, the overlap is at most the member count from here on.
    ranked = join_lookup(members, frequencies, ["member"], ["set"]).withColumn(
        "left", size - position
    )
    probe_prefix = materialize(
        ranked.filter(n_remaining >= _ceil_fraction(size, threshold)).drop("count")
    )

    # Minimum overlap of two matching sets, as a fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    index_prefix = probe_prefix.filter(
        n_remaining >= _ceil_fraction(2 * size, min_overlap_ratio)
    )
    return (
        join_pairs(
            with_prefix(probe_prefix, "a_", "member"),
            with_prefix(index_prefix, "b_", "member"),
            ["member"],
            ["a_set"],
        )
        .filter(struct("a_size", "a_set") > struct("b_size", "b_set"))
        .filter(
            least("a_left", "b_left")
            >= _ceil_fraction(col("a_size") + col("b_size"), min_overlap_ratio)
        )
        .filter(coalesce(col("a_sole_party") != col("b_sole_party"), lit(True)))
        .select("a_set", "b_set")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with ``n_shared`` and ``n_union``."""
    pairs = materialize(candidates)
    members = distinct_sets.select("set", "members")
    pairs = join_lookup(
        pairs, with_prefix(members, "a_"), ["a_set"], ["b_set"], "inner"
    )
    pairs = join_lookup(
        pairs, with_prefix(members, "b_"), ["b_set"], ["a_set"], "inner"
    )
    return (
        pairs.withColumn(
            "n_shared", F.size(array_intersect("a_members", "b_members")).cast("long")
        )
        .withColumn(
            "n_union", F.size("a_members") + F.size("b_members") - col("n_shared")
        )
        .filter(col("n_shared") >= _ceil_fraction(col("n_union"), threshold))
        .select("a_set", "b_set", "n_shared", "n_union")
    )


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` with integer arithmetic to avoid floating-point error."""
    return floor_div(size * share.numerator + share.denominator - 1, share.denominator)
