"""Exact co-occurrence counts for item pairs, without generating pairs from the largest groups.

This is prefix filtering, as used in set similarity joins. Sort groups by descending size. If two
items share at least `n` groups, the last shared group is not among the first `n - 1` of either
item. Every item can therefore withhold its `n - 1` largest groups from candidate generation, and
each qualifying pair is still generated by another group. The withheld groups are then counted by
lookup, for candidate pairs only. A group that is the largest for all of its items generates no
pairs. When a pair must also share a percentage of its groups, `n` grows with the item's group count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.joins import prepare_for_skew_join
from stockflow.session import materialize

# Up to this size, generating a group's pairs is cheaper than a lookup. Also used as the block size
# when pairing the remaining items of a larger group.
MAX_SMALL_GROUP_SIZE = 64
# Caps each item's array of withheld groups. The other groups are paired, so results are unaffected.
MAX_WITHHELD = 32


class ItemGroups:
    """Materialized (`group`, `item`) memberships, with items deduplicated within each group.

    Small groups are stored as one sorted array each. Large groups remain distributed rows.
    """

    def __init__(
        self, members: DataFrame, max_small_group_size: int = MAX_SMALL_GROUP_SIZE
    ):
        self._small_group = max_small_group_size
        group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
        self._large = materialize(
            group_sizes.filter(F.col("size") > max_small_group_size)
        )
        self._in_large = materialize(members.join(self._large, "group").distinct())
        self._small = materialize(
            members.join(self._large, "group", "left_anti")
            .groupBy("group")
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
            .select("items")
        )

    def count(self) -> int:
        """Return the number of groups."""
        return self._small.select().union(self._large.select()).count()

    def item_counts(self) -> DataFrame:
        """Return each `item` with the `count` of groups that contain it."""
        items = self._small.select(F.explode("items").alias("item"))
        return items.union(self._in_large.select("item")).groupBy("item").count()

    def frequent_pairs(self, min_support: int, min_percent: int = 0) -> DataFrame:
        """Return the frequent pairs `item_a < item_b` with their number of `shared` groups.

        A pair must share at least `min_support` groups, and at least `min_percent` percent of the
        groups that contain either item (Jaccard similarity).
        """

        def meets_thresholds(support: Column) -> Column:
            union_size = (
                F.col("count_a") + F.col("count_b") - support
                if min_percent
                else support
            )
            return (support >= min_support) & (
                100 * support >= min_percent * union_size
            )

        counts = materialize(self.item_counts()) if min_percent else None
        occurrences = _pairs_in_arrays(self._small)
        if self._large.isEmpty():
            pairs = _count_pairs(occurrences, counts)
        else:
            withheld = materialize(self._withheld(min_support, min_percent, counts))
            is_withheld = F.coalesce(
                F.array_contains("withheld", F.col("group")), F.lit(False)
            )
            members_to_pair = self._in_large.join(withheld, "item", "left").filter(
                ~is_withheld
            )
            occurrences = occurrences.unionByName(
                _pairs_by_blocks(members_to_pair, self._small_group)
            )
            pairs = _add_withheld_counts(
                _count_pairs(occurrences, counts),
                withheld,
                self._in_large,
                meets_thresholds,
            )
        return pairs.filter(meets_thresholds(F.col("shared"))).select(
            "item_a", "item_b", "shared"
        )

    def _withheld(
        self, min_support: int, min_percent: int, counts: DataFrame | None
    ) -> DataFrame:
        """Return each item's largest groups, up to one fewer than the support its pairs require."""
        if counts is None:
            return _largest_groups(self._in_large, min_support - 1)
        top_groups = _largest_groups(self._in_large, max(min_support - 1, MAX_WITHHELD))
        required_support = F.greatest(
            F.lit(min_support), F.ceil(F.col("count") * min_percent / 100)
        )
        withheld = F.slice(
            "withheld", 1, F.least(required_support - 1, F.size("withheld")).cast("int")
        )
        return top_groups.join(counts, "item").select(
            "item", withheld.alias("withheld")
        )


def _count_pairs(occurrences: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Count the occurrences of each pair, and join the per-item `counts` if given."""
    pairs = occurrences.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))
    if counts is not None:
        for side in "ab":
            side_counts = counts.toDF(f"item_{side}", f"count_{side}")
            pairs = pairs.join(side_counts, f"item_{side}")
    return pairs


def _largest_groups(members: DataFrame, top_n: int) -> DataFrame:
    """Return each item's `top_n` largest groups. Spark applies the rank limit before shuffling."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "group")
    return (
        members.withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") <= top_n)
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "group")))["group"].alias(
                "withheld"
            )
        )
    )


def _pairs_in_arrays(groups: DataFrame) -> DataFrame:
    exploded = groups.select("items", F.posexplode("items").alias("place", "item_a"))
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _pairs_by_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Generate each group's item pairs with a self-join distributed over pairs of hash blocks."""
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    item_blocks = members.join(prepare_for_skew_join(block_counts), "group").select(
        "group", "item", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
    )
    left = item_blocks.select(
        "group",
        F.col("item").alias("left"),
        F.col("block").alias("row"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("column"),
    )
    right = item_blocks.select(
        "group",
        F.col("item").alias("right"),
        F.explode(F.sequence(F.lit(0), "block")).alias("row"),
        F.col("block").alias("column"),
    )
    return (
        left.join(right.hint("merge"), ["group", "row", "column"])
        .filter((F.col("row") != F.col("column")) | (F.col("left") < F.col("right")))
        .select(
            F.least("left", "right").alias("item_a"),
            F.greatest("left", "right").alias("item_b"),
        )
    )


def _add_withheld_counts(
    candidates: DataFrame,
    withheld: DataFrame,
    members: DataFrame,
    meets_thresholds: Callable[[Column], Column],
) -> DataFrame:
    """Add shared withheld groups to the count of each candidate that could meet the thresholds."""
    pair_cols = [name for name in candidates.columns if name != "shared"]
    for side in "ab":
        side_withheld = withheld.toDF(f"item_{side}", f"withheld_{side}")
        candidates = candidates.join(side_withheld, f"item_{side}", "left")
    withheld_a, withheld_b = (
        F.coalesce(f"withheld_{side}", F.array()) for side in "ab"
    )
    groups_to_check = F.array_union(withheld_a, withheld_b)
    # The item that withheld a group is known to be in it, so only the other item is looked up.
    lookup_item = F.when(
        F.array_contains(withheld_a, F.col("group")), F.col("item_b")
    ).otherwise(F.col("item_a"))
    return (
        candidates.filter(meets_thresholds(F.col("shared") + F.size(groups_to_check)))
        .withColumn("group", F.explode_outer(groups_to_check))
        .withColumn("item", lookup_item)
        .join(members.select("group", "item", "size"), ["group", "item"], "left")
        .groupBy(pair_cols)
        .agg((F.max("shared") + F.count("size")).alias("shared"))
    )
