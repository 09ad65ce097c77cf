"""Short-term demand forecasting per SKU and warehouse."""

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import has_movement_type, units_out
from stockflow.models import panel
from stockflow.periods import MODEL_CUTOFF
from stockflow.schemas import BIN_KEY, PAIR_KEY
from stockflow.session import materialize
from stockflow.sources.masters import MasterTables, read_export

FEATURES = ("previous_qty", "mean_qty", "pace_qty", "pace_lines")
# With little training data, the forecast falls back to the trailing mean.
PRIOR_WEIGHTS = (0.0, 1.0, 0.0, 0.0)
PRIOR_STRENGTH = 100.0


def _features() -> list[Column]:
    return [F.col(name).cast("double") for name in FEATURES]


def _fit_ridge_regression(training_df: DataFrame) -> Sequence[float]:
    """Fit a ridge regression shrunk towards the prior weights, using one aggregation pass."""
    # Demand variance grows with volume. Weight rows so a few bestsellers do not dominate the fit.
    weight = 1 / (F.greatest("mean_qty", F.lit(0)) + 1)
    columns = [*_features(), F.greatest("actual_qty", F.lit(0))]
    cross_products = [
        F.sum(weight * feature * column)
        for feature in _features()
        for column in columns
    ]
    sums = np.reshape(
        training_df.agg(*cross_products).first(), (len(FEATURES), -1)
    ).astype(float)
    sums = np.nan_to_num(sums)
    penalty = PRIOR_STRENGTH * np.eye(len(FEATURES))
    return np.linalg.lstsq(
        sums[:, :-1] + penalty, sums[:, -1] + penalty @ PRIOR_WEIGHTS
    )[0]


def demand_forecast(
    movements: DataFrame, masters: MasterTables, cutoff: dt.date, days: int = 14
) -> DataFrame:
    """Forecast shipments per SKU-warehouse pair for the `days` starting at `cutoff`.

    The model is trained on earlier periods. The output includes the previous period's shipments as
    a naive baseline and the actual shipments for the forecast period. Only pairs with shipments
    before the cutoff are included.
    """
    bin_shipments = (
        movements.filter(has_movement_type("out") & F.col("created_at").isNotNull())
        .groupBy(*BIN_KEY, panel.period_index(cutoff, days).alias("period"))
        .agg(F.sum(units_out()).alias("shipped"), F.count("*").alias("lines"))
    )
    panel_df = materialize(
        panel.fill_inactive_periods(masters.attach(bin_shipments), ["shipped", "lines"])
        .select(
            *PAIR_KEY,
            "period",
            panel.trailing_sum("shipped", 1).alias("previous_qty"),
            F.col("shipped").alias("actual_qty"),
            panel.trailing_mean("shipped").alias("mean_qty"),
            panel.trailing_mean_since_start("shipped").alias("pace_qty"),
            panel.trailing_mean_since_start("lines").alias("pace_lines"),
            (panel.trailing_sum("lines") > 0).alias("had_shipped"),
        )
        .filter("had_shipped")
    )
    forecast = panel.linear_score(
        _features(), _fit_ridge_regression(panel.get_training_rows(panel_df))
    )
    return panel.get_scoring_rows(panel_df).select(
        *PAIR_KEY,
        "previous_qty",
        "actual_qty",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_qty"),
    )


def run_demand_forecast(
    spark: SparkSession, source: str, cutoff: dt.date = MODEL_CUTOFF, days: int = 14
) -> DataFrame:
    """Forecast shipments per SKU and warehouse from recent history, for two weeks by default."""
    return demand_forecast(*read_export(spark, source), cutoff, days)
