"""Skew-resistant running totals, maxima and previous values per key.

A plain window sorts all rows of a key in a single task. Here a bounded sample first identifies hot
keys and the range boundaries at which to split them into slices. The window then runs per slice,
and its result is merged with a carry from the preceding slices. Carries come from partial
aggregates of the hot keys only, so the rows themselves are still shuffled only once. Sampling
affects partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MIN_SLICE_SETTING = "spark.stockflow.minSliceRows"
MIN_SLICE_ROWS = 8192

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16
# Caps the size of the sample, slice boundaries and carries, so the last two can be broadcast.
MAX_CUTS = 16_384


@dataclass(frozen=True)
class Measure:
    """A window calculation that can be computed per slice and merged across slices.

    `over` computes the value within a slice, given a window over its rows. `of_slice` computes a
    slice's partial aggregate, given the sort key. `carry` combines the partial aggregates, given
    their column name and a window over the key's slices. `with_carry` merges the results of `over`
    and `carry`.
    """

    over: Callable[[WindowSpec], Column]
    of_slice: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    with_carry: Callable[[Column, Column], Column]


def _rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def total(value: Column) -> Measure:
    """Return a measure for the sum of `value` through the current row. Nulls count as 0."""
    value = F.coalesce(value, F.lit(0))
    return Measure(
        over=lambda window: F.sum(value).over(_rows_through_current(window)),
        of_slice=lambda sort_key: F.sum(value),
        carry=lambda name, window: F.sum(name).over(_rows_before_current(window)),
        with_carry=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def dense_rank() -> Measure:
    """Return a measure for the number of distinct sort keys through the current row."""
    return Measure(
        over=lambda window: F.dense_rank().over(window).cast("long"),
        of_slice=F.count_distinct,
        carry=lambda name, window: F.sum(name).over(_rows_before_current(window)),
        with_carry=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_max(value: Column) -> Measure:
    """Return a measure for the maximum `value` through the current row."""
    return Measure(
        over=lambda window: F.max(value).over(_rows_through_current(window)),
        of_slice=lambda sort_key: F.max(value),
        carry=lambda name, window: F.max(name).over(_rows_before_current(window)),
        with_carry=F.greatest,
    )


def partition_max(value: Column) -> Measure:
    """Return a measure for the maximum `value` over all rows of the key, including later rows."""
    return Measure(
        over=lambda window: F.max(value).over(_with_unbounded_frame(window)),
        of_slice=lambda sort_key: F.max(value),
        carry=lambda name, window: F.max(name).over(_with_unbounded_frame(window)),
        with_carry=F.greatest,
    )


def previous_non_null(value: Column) -> Measure:
    """Return a measure for the last non-null `value` before the current row."""
    return Measure(
        over=lambda window: F.last(value, ignorenulls=True).over(
            _rows_before_current(window)
        ),
        of_slice=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda name, window: F.last(name, ignorenulls=True).over(
            _rows_before_current(window)
        ),
        with_carry=F.coalesce,
    )


class Ordering:
    """A per-key sort order, with the range boundaries that split hot keys into slices.

    `order_cols` are sorted ascending with nulls first. The constructor samples `df` in one pass.
    The ordering can then be applied to any DataFrame with the same key and order columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_cols)
        self._position = F.struct(*order_cols)
        boundaries = self._sample_cuts(df)
        arrow_table = boundaries.toArrow()
        self._most_cuts = max(
            (len(key_boundaries) for key_boundaries in arrow_table["_cuts"]), default=0
        )
        if self._most_cuts:
            self._cuts = df.sparkSession.createDataFrame(arrow_table, boundaries.schema)

    def combined(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate by key and order columns, partitioned so `running` needs no extra shuffle."""
        if not self._most_cuts:
            return (
                df.repartition(*self._keys)
                .groupBy(*self._keys, *self._order)
                .agg(*aggregates)
            )
        partition_cols = [*self._keys, "_slice"]
        partitioned = self._with_slices(df).repartition(*partition_cols)
        return partitioned.groupBy(*partition_cols, *self._order, "_is_cut").agg(
            *aggregates
        )

    def running(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure.

        The result may include underscore-prefixed helper columns, which let subsequent calls reuse
        the partitioning.
        """
        if not self._most_cuts:
            return self._per_group(df, self._keys, measures)
        if "_slice" not in df.columns:
            df = self._with_slices(df)
        partition_cols = [*self._keys, "_slice"]
        merged_cols = {
            name: measure.with_carry(F.col(name), F.col("_carry")[name])
            for name, measure in measures.items()
        }
        return (
            self._per_group(df, partition_cols, measures)
            .join(F.broadcast(self._carries(df, measures)), partition_cols, "left")
            .withColumns(merged_cols)
            .drop("_carry")
        )

    def _per_group(
        self, df: DataFrame, partition_cols: list[str], measures: dict
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        return df.withColumns(
            {name: measure.over(window) for name, measure in measures.items()}
        )

    def _carries(self, df: DataFrame, measures: dict) -> DataFrame:
        slice_aggregates = (
            df.filter("_is_cut")
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    m.of_slice(self._position).alias(name)
                    for name, m in measures.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_cols = [m.carry(name, window).alias(name) for name, m in measures.items()]
        return slice_aggregates.select(
            *self._keys, "_slice", F.struct(*carry_cols).alias("_carry")
        )

    def _sample_cuts(self, df: DataFrame) -> DataFrame:
        """Sample the sorted slice boundaries of each hot key, at most `MAX_CUTS` in total."""
        spark = df.sparkSession
        parallelism = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        min_slice_rows = int(spark.conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS)))
        samples_per_slice = min(SAMPLES_PER_SLICE, min_slice_rows)
        sample_size = min(parallelism * SLICES_PER_TASK, MAX_CUTS) * samples_per_slice

        def hash_row(seed: int) -> Column:
            return F.xxhash64(F.lit(seed), *self._keys, *self._order)

        # Downsampling avoids splitting small inputs. One row per hash bucket caps the sample size.
        sample = (
            df.filter(hash_row(1) % (min_slice_rows // samples_per_slice) == 0)
            .groupBy(F.pmod(hash_row(2), F.lit(sample_size)))
            .agg(
                F.min_by(F.struct(*self._keys, *self._order), hash_row(3)).alias("row")
            )
            .select("row.*")
        )
        rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        return (
            sample.withColumn("_rank", rank)
            .filter(F.col("_rank") % samples_per_slice == 0)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list(self._position)).alias("_cuts"))
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its key's boundaries."""
        df = df.join(F.broadcast(self._cuts), self._keys, "left")
        df = df.withColumns({"_is_cut": F.col("_cuts").isNotNull(), "_slice": F.lit(0)})
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = F.col("_slice") + 2**bit
            reaches_boundary = F.get("_cuts", candidate_slice - 1) <= self._position
            df = df.withColumn(
                "_slice",
                F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
            )
        # The slice index becomes a join key, which the optimizer would inline in time exponential
        # in the number of search steps. The generator acts as an optimization barrier.
        return df.drop("_cuts").withColumn("_slice", F.explode(F.array("_slice")))


def running(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, accumulated per key by ascending `order_cols`, nulls first.

    If `keys` is empty, all rows are treated as a single key, which is sliced like any other.
    """
    output_cols = list(dict.fromkeys([*df.columns, *measures]))
    if not keys:
        # Always 0. A literal would be optimised away, leaving the joins without a key.
        df = df.withColumn("_all", F.pmod(F.xxhash64(*order_cols), F.lit(1)))
        keys = ["_all"]
    return Ordering(df, keys, order_cols).running(df, **measures).select(output_cols)
