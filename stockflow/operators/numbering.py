"""Consecutive row numbers without a single-task sort."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LANES = 1024


def add_sequential_ids(
    df: DataFrame, key_col: str, id_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive IDs from `start` as `id_col`, and return the DataFrame and its row count.

    `key_col` must be unique. Rows are hashed into buckets that are numbered in parallel, so the IDs
    do not follow key order, but they are deterministic across runs and task retries.
    """
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(key_col), F.lit(LANES)).cast("int")
    )
    bucket_sizes = dict(bucketed.groupBy("_lane").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(LANES)), initial=start
    )
    bucket_offset = F.get(
        F.expr(f"array({', '.join(f'{n}L' for n in offsets)})"), "_lane"
    )
    row_number = F.row_number().over(Window.partitionBy("_lane").orderBy(key_col))
    return bucketed.withColumn(id_col, bucket_offset + row_number - 1).drop(
        "_lane"
    ), sum(bucket_sizes.values())
