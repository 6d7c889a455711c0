"""Set similarity join that avoids comparing every pair of sets with an item in common.

This is the exact prefix filter of Xiao, Wang, Lin and Yu ("Efficient similarity joins for near
duplicate detection", 2008). With items ordered by ascending frequency, two similar sets must share
an item in their prefixes. An item found in nearly every set sorts last and so yields no candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.operators.skew import salted_join, join_with_aggregate
from buslake.session import materialize

# Items of similar frequency are hashed into this many ordered tiers, to avoid sorting a large set.
_TIERS_PER_LEVEL = 64


def _with_rarer_item_counts(members: DataFrame) -> DataFrame:
    """Add each set's `size` and `rarer`, the number of its items in lower tiers than this item."""
    frequency_level = F.floor(F.log2(F.count("*")) * 8)
    tier = frequency_level * _TIERS_PER_LEVEL + F.pmod(
        F.xxhash64("item"), F.lit(_TIERS_PER_LEVEL)
    )
    tiered = join_with_aggregate(
        members, members.groupBy("item").agg(tier.alias("tier")), "item"
    )
    set_window = Window.partitionBy("set")
    tier_counts = (
        tiered.groupBy("set", "tier")
        .count()
        .select(
            "set",
            "tier",
            (F.sum("count").over(set_window.orderBy("tier")) - F.col("count")).alias(
                "rarer"
            ),
            F.sum("count").over(set_window).alias("size"),
        )
    )
    return tiered.join(tier_counts, ["set", "tier"])


def _in_prefix(min_overlap_ratio: float) -> Column:
    return F.col("rarer") <= F.col("size") * (1 - min_overlap_ratio) + 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets `a < b` whose Jaccard `similarity` is at least `threshold`.

    `members` holds distinct `(set, item)` rows. `shared` is the size of a pair's intersection.
    """
    ranked = materialize(_with_rarer_item_counts(members))
    small_prefixes = ranked.filter(_in_prefix(2 * threshold / (1 + threshold))).select(
        "item", F.col("set").alias("small"), F.col("size").alias("small_size")
    )
    large_prefixes = ranked.filter(_in_prefix(threshold)).select(
        "item", F.col("set").alias("large"), F.col("size").alias("large_size")
    )
    is_ordered = F.array("small_size", "small") < F.array("large_size", "large")
    size_filter = F.col("small_size") / F.col("large_size") >= threshold
    candidates = (
        salted_join(small_prefixes, large_prefixes, ["item"])
        .filter(is_ordered & size_filter)
        .drop("item")
    ).distinct()

    def select_items(set_alias: str) -> DataFrame:
        return ranked.select(F.col("set").alias(set_alias), "item")

    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    return (
        candidates.join(select_items("small"), "small")
        .join(select_items("large"), ["large", "item"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select(
            F.least("small", "large").alias("a"),
            F.greatest("small", "large").alias("b"),
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
