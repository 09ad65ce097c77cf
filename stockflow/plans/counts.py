"""Stock count adjustments: discrepancies between physical and book inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import (
    LARGE_ADJUSTMENT_THRESHOLD,
    is_large_adjustment,
    has_movement_type,
    sum_where,
    units_out,
)
from stockflow.functions.times import to_utc_date
from stockflow.operators.running import previous_non_null, running, total
from stockflow.schemas import BIN_KEY
from stockflow.sources.masters import MasterTables, read_export
from stockflow.sources.tables import read_table


def discrepancy_watch(
    movements: DataFrame,
    masters: MasterTables,
    threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return large adjustments with warehouse and product details. `keep` columns come first."""
    return masters.attach(movements.filter(is_large_adjustment(threshold))).select(
        *keep,
        F.col("id").alias("movement_id"),
        "warehouse_code",
        "sku",
        "product_name",
        F.col("qty").alias("adjustment_qty"),
        F.col("reference_no").alias("opname_ref"),
        F.col("note").alias("reason"),
        F.col("created_at").alias("adjusted_at"),
    )


def discrepancy_context(
    movements: DataFrame, threshold: int = LARGE_ADJUSTMENT_THRESHOLD
) -> DataFrame:
    """Return large adjustments with the book balance and bin activity since the last adjustment."""
    is_adjustment = has_movement_type("adjust")
    history = running(
        movements.select(*BIN_KEY, "created_at", "id", "type", "qty", "user_id"),
        BIN_KEY,
        ["created_at", "id"],
        balance=total(F.col("qty")),
        previous_adjustment_id=previous_non_null(F.when(is_adjustment, F.col("id"))),
    )

    def get_adjustment_value(column: str) -> Column:
        return F.max(F.when(is_large_adjustment(threshold), F.col(column)))

    # Each group ends at the next adjustment, so it contains at most one adjustment.
    count_intervals = history.groupBy(*BIN_KEY, "previous_adjustment_id").agg(
        get_adjustment_value("id").alias("movement_id"),
        get_adjustment_value("qty").alias("adjustment_qty"),
        get_adjustment_value("balance").alias("counted_qty"),
        F.count_if(~is_adjustment).alias("movements_since"),
        F.count_distinct(F.when(~is_adjustment, F.col("user_id"))).alias(
            "operators_since"
        ),
    )
    return count_intervals.filter(F.col("movement_id").isNotNull()).select(
        "movement_id",
        "location_id",
        "product_id",
        "adjustment_qty",
        (F.col("counted_qty") - F.col("adjustment_qty")).alias("book_qty"),
        "counted_qty",
        "previous_adjustment_id",
        "movements_since",
        "operators_since",
    )


def shrinkage(
    movements: DataFrame,
    masters: MasterTables,
    threshold: int = LARGE_ADJUSTMENT_THRESHOLD,
) -> DataFrame:
    """Compare stock count losses and gains with shipped volume per warehouse, month and unit."""
    is_adjustment = has_movement_type("adjust")
    measures = {
        "adjustments": F.count_if(is_adjustment),
        "large_adjustments": F.count_if(is_large_adjustment(threshold)),
        "qty_lost": sum_where(is_adjustment & (F.col("qty") < 0), units_out()),
        "qty_found": sum_where(is_adjustment & (F.col("qty") > 0), F.col("qty")),
        "qty_shipped": sum_where(has_movement_type("out"), units_out()),
    }
    monthly_bin_totals = (
        movements.filter(
            has_movement_type("adjust", "out") & F.col("created_at").isNotNull()
        )
        .groupBy(
            *BIN_KEY, F.trunc(to_utc_date("created_at"), "month").alias("month_start")
        )
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    shrink_rate = (F.col("qty_lost") - F.col("qty_found")) / F.col("qty_shipped")
    return (
        masters.attach(monthly_bin_totals)
        .groupBy("warehouse_code", "month_start", "unit")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("shrink_rate", F.when(F.col("qty_shipped") > 0, shrink_rate))
    )


def run_discrepancy_watch(
    spark: SparkSession, source: str, threshold: int = LARGE_ADJUSTMENT_THRESHOLD
) -> DataFrame:
    """List large discrepancies between physical and book inventory for follow-up."""
    return discrepancy_watch(*read_export(spark, source), threshold)


def run_discrepancy_context(
    spark: SparkSession, source: str, threshold: int = LARGE_ADJUSTMENT_THRESHOLD
) -> DataFrame:
    """Report the book balance and bin activity before each large adjustment, for investigation."""
    return discrepancy_context(read_table(spark, source, "stock_movements"), threshold)


def run_shrinkage(
    spark: SparkSession, source: str, threshold: int = LARGE_ADJUSTMENT_THRESHOLD
) -> DataFrame:
    """Compare warehouses by monthly shrinkage per unit shipped."""
    return shrinkage(*read_export(spark, source), threshold)
