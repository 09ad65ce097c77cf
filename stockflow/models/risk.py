"""Short-term stockout risk prediction for in-stock SKUs at each warehouse."""

import datetime as dt

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import happened_before, has_movement_type, units_out
from stockflow.models import panel
from stockflow.operators.running import running, total
from stockflow.periods import MODEL_CUTOFF
from stockflow.plans.history import ORDER_COLUMNS
from stockflow.schemas import PAIR_KEY
from stockflow.session import cached, materialize
from stockflow.sources.masters import MasterTables, read_export

_ACTIVITY_COLUMNS = ("shipped", "lines", "receipts", "stockouts")


def _build_in_stock_panel(
    movements: DataFrame, masters: MasterTables, cutoff: dt.date, days: int
) -> DataFrame:
    """Build trailing features and stockout labels for pairs in stock at each period's start."""
    lines = masters.attach(
        movements.filter(happened_before(cutoff + dt.timedelta(days=days)))
    )
    lines = lines.select(
        *PAIR_KEY,
        *ORDER_COLUMNS,
        "qty",
        "min_stock",
        has_movement_type("out").alias("is_shipment"),
    )
    lines = materialize(lines.withColumn("period", panel.period_index(cutoff, days)))
    metrics = {
        "net": (F.sum, F.col("qty")),
        "shipped": (
            F.sum,
            F.when(F.col("is_shipment") & (F.col("qty") < 0), units_out()),
        ),
        "lines": (F.sum, F.col("is_shipment").cast("int")),
        "receipts": (F.sum, (F.col("qty") > 0).cast("int")),
        "stockouts": (F.max, (F.col("balance") <= 0).cast("int")),
    }
    activity = (
        running(lines, PAIR_KEY, ORDER_COLUMNS, balance=total(F.col("qty")))
        .groupBy(*PAIR_KEY, "period")
        .agg(
            *[
                aggregate(value).alias(name)
                for name, (aggregate, value) in metrics.items()
            ]
        )
    )
    panel_df = panel.fill_inactive_periods(activity, list(metrics)).select(
        *PAIR_KEY,
        "period",
        panel.trailing_sum("net").alias("on_hand"),
        (F.col("stockouts") > 0).alias("ran_out"),
        *[
            panel.trailing_mean_since_start(name).alias(name)
            for name in _ACTIVITY_COLUMNS
        ],
    )
    reorder_points = (
        lines.filter("period > 0")
        .groupBy(PAIR_KEY)
        .agg(F.max("min_stock").alias("min_stock"))
    )
    return panel_df.filter(F.col("on_hand") > 0).join(reorder_points, PAIR_KEY)


def _features() -> list[Column]:
    return [
        F.col("shipped") / (F.col("shipped") + F.col("on_hand")),
        F.log("on_hand"),
        *map(F.log1p, ("shipped", "lines", "receipts")),
        F.log1p(F.greatest("min_stock", F.lit(0))),
        F.col("stockouts"),
    ]


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a regularised logistic regression and return the stockout probability expression.

    One synthetic example per class, with all-zero features, acts as a prior. This keeps the fit
    finite even if a class is absent from the training data.
    """
    zero_vector = panel.as_vector([F.lit(0) for _ in _features()])
    prior = training_df.sparkSession.range(0, 2, 1, 1).select(zero_vector, "id")
    label = F.col("ran_out").cast("long").alias("label")
    with cached(
        training_df.select(panel.as_vector(_features()), label).union(prior)
    ) as examples:
        model = GeneralizedLinearRegression(family="binomial", regParam=0.001).fit(
            examples
        )
    return 1 / (
        1 + F.exp(-panel.linear_score(_features(), model.coefficients, model.intercept))
    )


def stockout_risk(
    movements: DataFrame, masters: MasterTables, cutoff: dt.date, days: int = 14
) -> DataFrame:
    """Predict the probability of a stockout within `days` for each pair in stock at `cutoff`.

    The returned `ran_out` is the actual outcome for that period and is never used for training.
    """
    panel_df = materialize(_build_in_stock_panel(movements, masters, cutoff, days))
    risk = _fit_logistic_regression(panel.get_training_rows(panel_df))
    return panel.get_scoring_rows(panel_df).select(
        *PAIR_KEY, "on_hand", "ran_out", risk.alias("risk")
    )


def run_stockout_risk(
    spark: SparkSession, source: str, cutoff: dt.date = MODEL_CUTOFF, days: int = 14
) -> DataFrame:
    """Predict stockouts per SKU and warehouse in time to reorder, over two weeks by default."""
    return stockout_risk(*read_export(spark, source), cutoff, days)
