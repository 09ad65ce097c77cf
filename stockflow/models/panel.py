"""Panel data for training models that predict the period starting at a cutoff.

Time is split into equal-length periods, indexed backwards: period 0 starts at the cutoff and
period 1 ends at it. Models are trained to predict each historical period from the preceding ones,
then applied to period 0. This prevents leakage of data from on or after the cutoff.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockflow.functions.times import to_utc_date, floor_div
from stockflow.schemas import PAIR_KEY

# Number of lookback periods used to compute features.
HISTORY_PERIODS = 4
# Sentinel period for undated movements, treated as older than any date.
UNDATED_PERIOD = 2**30


def period_index(cutoff: dt.date, days: int) -> Column:
    """Return a movement's period index, which is negative after period 0."""
    index = -floor_div(F.datediff(to_utc_date("created_at"), F.lit(cutoff)), days)
    return F.coalesce(index, F.lit(UNDATED_PERIOD))


def fill_inactive_periods(activity: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Aggregate by pair and `period`, zero-filling period 0 and the gaps after active periods.

    Each gap is filled only until the lookback window is all zeros, as later rows would be identical.
    """
    period = F.col("period")
    fill_range = F.sequence(F.greatest(period - HISTORY_PERIODS - 1, F.lit(0)), period)
    output_periods = F.when(period == UNDATED_PERIOD, F.array(period)).otherwise(
        fill_range
    )
    sums = [
        F.sum(F.when(F.col("listed") == period, F.col(name)).otherwise(0))
        for name in value_cols
    ]
    return (
        activity.filter(period >= 0)
        .withColumn(
            "listed", F.explode(F.array_union(output_periods, F.array(F.lit(0))))
        )
        .groupBy(*PAIR_KEY, "listed")
        .agg(*sums)
        .toDF(*PAIR_KEY, "period", *value_cols)
    )


def _lookback_window(periods: int | None) -> WindowSpec:
    """Build a window over a pair's previous `periods` (all if None). Assumes one row per period."""
    oldest_first = Window.partitionBy(PAIR_KEY).orderBy(F.desc("period"))
    return oldest_first.rangeBetween(
        -periods if periods else Window.unboundedPreceding, -1
    )


def trailing_sum(value_col: str, periods: int | None = None) -> Column:
    """Sum a column over the previous `periods` (all if None), excluding the current period."""
    return F.coalesce(F.sum(value_col).over(_lookback_window(periods)), F.lit(0))


def trailing_mean(value_col: str) -> Column:
    """Average a column over the previous `HISTORY_PERIODS` periods."""
    return trailing_sum(value_col, HISTORY_PERIODS) / HISTORY_PERIODS


def trailing_mean_since_start(value_col: str) -> Column:
    """Like `trailing_mean`, but exclude periods before the pair's first (common in new ledgers)."""
    elapsed_periods = F.max("period").over(_lookback_window(None)) - F.col("period")
    return trailing_sum(value_col, HISTORY_PERIODS) / F.least(
        elapsed_periods, F.lit(HISTORY_PERIODS)
    )


def get_training_rows(panel: DataFrame) -> DataFrame:
    """Return the rows for all dated periods whose outcome was known at the cutoff."""
    return panel.filter(F.col("period").between(1, UNDATED_PERIOD - 1))


def get_scoring_rows(panel: DataFrame) -> DataFrame:
    """Return the rows for the period starting at the cutoff."""
    return panel.filter(F.col("period") == 0)


def as_vector(features: Sequence[Column]) -> Column:
    """Assemble columns into the `features` vector expected by Spark ML estimators."""
    return array_to_vector(F.array([value.cast("double") for value in features])).alias(
        "features"
    )


def linear_score(
    features: Sequence[Column], weights: Sequence[float], bias: float = 0.0
) -> Column:
    """Build a column expression that evaluates a fitted linear model.

    Weights are rounded to six decimals, as their low-order bits vary with task completion order.
    """
    terms = (
        value * round(float(w), 6) for value, w in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(round(bias, 6)))
