"""Helpers for skewed joins that distribute a hot key across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_PAIRS = 1_000_000


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining on its grouping key.

    Spark would otherwise reuse the aggregate's partitioning for the join, which prevents it from
    splitting a hot key on the other side. Rebalancing the aggregate, which is the small side,
    re-enables skew join handling.
    """
    return aggregated_df.hint("rebalance")


def salt_join_inputs(
    left: DataFrame, right: DataFrame, join_keys: list[str], left_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `tile`, to both sides of a join whose output may far exceed its inputs.

    Spark detects skew by input size, which can be small here. For keys that produce more than
    `TILE_PAIRS` pairs, left rows are salted by hash and right rows are replicated for every salt.
    Each left row still finds all its matches in one partition, as an outer join requires.
    """
    side_counts = [df.groupBy(join_keys).agg(F.count("*")) for df in (left, right)]
    key_counts = (
        side_counts[0]
        .join(side_counts[1], join_keys)
        .toDF(*join_keys, "lefts", "rights")
    )
    required_salts = F.least(
        "lefts", F.ceil(F.col("lefts") * (F.col("rights") / TILE_PAIRS))
    )
    hot_keys = prepare_for_skew_join(
        key_counts.select(*join_keys, required_salts.alias("tiles")).filter("tiles > 1")
    )
    num_salts = F.coalesce("tiles", F.lit(1))
    left_salt = F.pmod(F.xxhash64(left_id_col), num_salts)
    right_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    # An explicit partition count stops Spark from coalescing the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(
        df.join(hot_keys, join_keys, "left")
        .withColumn("tile", salt)
        .drop("tiles")
        .repartition(num_partitions, *join_keys, "tile")
        for df, salt in ((left, left_salt), (right, right_salt))
    )
