"""Change feed health metrics: volume, capture lag and outages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.envelopes import OPERATIONS
from stockflow.functions.columns import map_lookup
from stockflow.functions.times import (
    MICROS_PER_MINUTE,
    to_utc_date,
    epoch_micros,
    epoch_millis,
    floor_div,
    from_epoch_micros,
)
from stockflow.operators.changelog import union_all
from stockflow.operators.running import previous_non_null, running
from stockflow.plans.estimates import percentiles
from stockflow.session import materialize
from stockflow.sources.tables import read_changes, read_table


def _union_change_metadata(changes: Mapping[str, DataFrame]) -> DataFrame:
    columns = ["id", "__seq", "__op", "__source_ts_ms", "rowtime"]
    return union_all(
        df.select(F.lit(table).alias("table_name"), *columns)
        for table, df in changes.items()
    )


def profile_changes(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Count deliveries, distinct changes and distinct ids per table and operation.

    `with_metadata` counts changes with a commit timestamp, which envelope unwrapping should add.
    """
    group_columns = ["table_name", "operation"]
    operation = F.coalesce(map_lookup(F.col("__op"), OPERATIONS), F.lit("unknown"))
    distinct_changes = (
        _union_change_metadata(changes)
        .withColumns(
            {
                "operation": operation,
                "has_metadata": F.col("__source_ts_ms").isNotNull(),
            }
        )
        .groupBy(*group_columns, "id", "__seq", "has_metadata", "rowtime")
        .agg(F.count("*").alias("copies"))
    )
    return distinct_changes.groupBy(group_columns).agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("changes"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if("has_metadata").alias("with_metadata"),
        F.min("rowtime").alias("first_rowtime"),
        F.max("rowtime").alias("last_rowtime"),
    )


def approx_capture_lag(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Compute daily percentiles of commit-to-publish lag. Skips snapshot rows, which have none."""
    lags = (
        _union_change_metadata(changes)
        .filter(F.col("__op").isin("c", "u", "d") & F.col("__source_ts_ms").isNotNull())
        .select(
            "table_name",
            "__seq",
            to_utc_date("rowtime").alias("publish_date"),
            (epoch_millis("rowtime") - F.col("__source_ts_ms")).alias("lag"),
        )
        .distinct()
    )
    return lags.groupBy("table_name", "publish_date").agg(
        F.count("*").alias("changes"),
        F.max("lag").alias("max_ms"),
        *percentiles(F.col("lag"), {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
    )


def feed_outages(
    changes: DataFrame, silence_minutes: int = 60, normal_lag_minutes: int = 1
) -> DataFrame:
    """Find long publishing gaps. A gap is an outage if changes were committed during it.

    Timestamps are grouped into buckets of `silence_minutes`. A longer gap cannot fit inside one
    bucket, so only each bucket's first and last timestamps need to be sorted.
    """
    bucket_micros = silence_minutes * MICROS_PER_MINUTE

    def to_bucket(micros: Column) -> Column:
        return floor_div(micros, bucket_micros)

    buckets = (
        changes.select(epoch_micros("rowtime").alias("published"))
        .groupBy(to_bucket(F.col("published")).alias("slot"))
        .agg(F.min("published").alias("first"), F.max("published").alias("last"))
    )
    start, end = F.col("start"), F.col("end")
    gaps = materialize(
        running(buckets, [], ["slot"], start=previous_non_null(F.col("last")))
        .select(start, F.col("first").alias("end"))
        .filter(end - start > bucket_micros)
    )

    commit_micros = F.try_multiply("__source_ts_ms", F.lit(1000))
    gap_buckets = gaps.withColumn(
        "slot", F.explode(F.sequence(to_bucket(start), to_bucket(end)))
    )
    backlogs = (
        changes.withColumn("slot", to_bucket(commit_micros))
        .join(gap_buckets, "slot")
        .filter(
            (commit_micros > start)
            & (commit_micros < end - normal_lag_minutes * MICROS_PER_MINUTE)
        )
        .groupBy("start")
        .agg(F.count_distinct("__seq").alias("backlog"))
    )
    return gaps.join(backlogs, "start", "left").select(
        from_epoch_micros(start).alias("silent_from"),
        from_epoch_micros(end).alias("resumed_at"),
        F.coalesce("backlog", F.lit(0)).alias("backlog"),
        F.when(F.col("backlog") > 0, "outage").otherwise("quiet").alias("kind"),
    )


def run_profile_changes(spark: SparkSession, source: str) -> DataFrame:
    """Summarise change volume and duplicate deliveries for each topic."""
    return profile_changes(read_changes(spark, source))


def run_approx_capture_lag(spark: SparkSession, source: str) -> DataFrame:
    """Measure daily commit-to-publish lag for each topic."""
    return approx_capture_lag(read_changes(spark, source))


def run_feed_outages(
    spark: SparkSession, source: str, silence_minutes: int = 60
) -> DataFrame:
    """Report publishing gaps in the movement feed and any backlog that built up during them."""
    return feed_outages(read_table(spark, source, "movement_changes"), silence_minutes)
