"""Detect inventory adjustments that are unusually large for their SKU, warehouse and user.

A fixed threshold flags routine recounts of bulk goods but misses an eight-unit loss on a part that
is normally off by at most one. This model estimates the expected size from the data instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import (
    LARGE_ADJUSTMENT_THRESHOLD,
    is_large_adjustment,
    has_movement_type,
    units_out,
)
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.operators.running import running, total
from stockflow.schemas import PAIR_KEY
from stockflow.session import materialize
from stockflow.sources.masters import MasterTables, read_export

# Shrinkage strength: a group effect estimated from this many adjustments gets half weight.
PRIOR_CORRECTIONS = 5


def _remove_group_effect(adjustments: DataFrame, group_col: str) -> DataFrame:
    """Subtract the group's smoothed leave-one-out mean from each residual in `excess`.

    Excluding the current row prevents an outlier from biasing its own expected value.
    """
    group_stats = adjustments.groupBy(group_col).agg(
        F.sum("excess").alias("sum"), F.count("*").alias("n")
    )
    effect = (F.col("sum") - F.col("excess")) / (F.col("n") - 1 + PRIOR_CORRECTIONS)
    return (
        adjustments.join(prepare_for_skew_join(group_stats), group_col)
        .withColumn("excess", F.col("excess") - effect)
        .select(adjustments.columns)
    )


def score_adjustments(
    movements: DataFrame,
    masters: MasterTables,
    min_score: float = 2.0,
    threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
) -> DataFrame:
    """Rank all inventory adjustments by anomaly score, highest first.

    Log adjustment size is modelled as a global mean plus SKU, warehouse and user effects. `score`
    is the residual in standard deviations, and scores of at least `min_score` are flagged as
    unusual. `missed_by_threshold` marks unusual adjustments smaller than `threshold`.
    """
    adjustments = materialize(
        masters.attach(movements.filter(has_movement_type("adjust"))).select(
            F.col("id").alias("movement_id"),
            *PAIR_KEY,
            "user_id",
            F.col("created_at").alias("adjusted_at"),
            F.col("qty").alias("adjustment_qty"),
            is_large_adjustment(threshold).alias("is_large"),
            F.log1p(F.abs(units_out())).alias("size"),
        )
    )
    mean_log_size = adjustments.agg(F.avg("size")).first()[0] or 0.0
    residuals = adjustments.withColumn("excess", F.col("size") - mean_log_size)
    for group_col in ("sku", "warehouse_code", "user_id"):
        residuals = _remove_group_effect(residuals, group_col)
    residuals = materialize(residuals)

    # Floor the standard deviation so noise is not flagged when adjustments are nearly identical.
    stddev = max(residuals.agg(F.stddev_pop("excess")).first()[0] or 0.0, 0.1)
    score = F.round(F.col("excess") / stddev, 4)
    scored = residuals.withColumns({"score": score, "highest_first": -score})
    expected_log_size = F.greatest(F.col("size") - F.col("excess"), F.lit(0))
    is_unusual = F.col("score") >= min_score
    return running(
        scored, [], ["highest_first", "movement_id"], rank=total(F.lit(1))
    ).select(
        F.col("rank").alias("suspicion_rank"),
        "movement_id",
        *PAIR_KEY,
        "user_id",
        "adjusted_at",
        "adjustment_qty",
        F.round(F.expm1(expected_log_size), 2).alias("usual_qty"),
        "score",
        is_unusual.alias("is_unusual"),
        (is_unusual & ~F.col("is_large")).alias("missed_by_threshold"),
    )


def run_suspicious_adjustments(
    spark: SparkSession, source: str, min_score: float = 2.0
) -> DataFrame:
    """Compute anomaly scores for inventory adjustments and rank them for review."""
    return score_adjustments(*read_export(spark, source), min_score)
