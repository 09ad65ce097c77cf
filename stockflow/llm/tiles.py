"""Tiling for pairwise row comparisons within a group, with bounded task size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import Store


def replicate_into_tiles(
    df: DataFrame,
    key: str,
    should_compare: Callable[[Column, Column], Column],
    store: Store,
) -> DataFrame:
    """Replicate rows into tiles so that every pair to be compared shares a `tile`.

    `df` must have non-null `group`, `kind` and `weight` columns. `should_compare` is a symmetric
    predicate that selects which pairs of kinds to compare within a group. Each kind is
    hash-partitioned by `key` into blocks with a total weight of about 1, and each tile holds one or
    two blocks, ordered by kind. `in_low` and `in_high` indicate which block a row belongs to; both
    are true in a single-block tile. Row pairs are never materialized.
    """
    block_counts = store(
        df.groupBy("group", "kind").agg(F.ceil(F.sum("weight")).alias("blocks"))
    )
    kind_pairs = block_counts.join(
        block_counts.toDF("group", "other_kind", "other_blocks"), "group"
    )
    kind_pairs = store(
        kind_pairs.filter(should_compare(F.col("kind"), F.col("other_kind")))
    )

    block = F.pmod(F.xxhash64("group", key), F.col("blocks"))
    left = F.struct("kind", block.alias("block"))
    right = F.struct(
        F.col("other_kind").alias("kind"), F.col("other_block").alias("block")
    )
    tile = F.struct(
        "group",
        F.least(left, right).alias("low"),
        F.greatest(left, right).alias("high"),
    )
    side_flags = (left <= right).alias("in_low"), (left >= right).alias("in_high")
    return (
        df.join(kind_pairs, ["group", "kind"])
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(*df.columns, tile.alias("tile"), *side_flags)
    )
