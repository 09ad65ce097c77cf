"""Replenishment planning: reorder quantities, stock rebalancing and dead stock detection.

Windows partitioned by SKU run on aggregated stock, which has at most one row per warehouse and SKU.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.grading import shortfall
from stockflow.functions.movements import (
    happened_before,
    happened_between,
    has_movement_type,
    units_out,
)
from stockflow.functions.times import floor_div, timestamp_literal
from stockflow.periods import EXPORT_DATE, days_before
from stockflow.plans.demand import daily_shipments
from stockflow.plans.stock import on_hand, aggregate_by_pair
from stockflow.schemas import PAIR_KEY
from stockflow.sources.masters import MasterTables, read_export

VELOCITY_DAYS = 28


def reorder_plan(
    movements: DataFrame, masters: MasterTables, as_of: dt.date, cover_days: int = 14
) -> DataFrame:
    """Compute order quantities to reach the reorder point plus `cover_days` of recent demand."""
    is_recent = happened_between(days_before(as_of, VELOCITY_DAYS), as_of)
    sums = {
        "on_hand": F.col("qty"),
        "shipped": F.when(has_movement_type("out") & is_recent, units_out()),
    }
    shipped_qty = F.greatest("shipped", F.lit(0))
    cover_rounded_up = -floor_div(-shipped_qty * cover_days, VELOCITY_DAYS)
    days_of_cover = F.try_divide(
        F.greatest("on_hand", F.lit(0)) * VELOCITY_DAYS, shipped_qty
    )
    return (
        aggregate_by_pair(movements, masters, sums)
        .select(
            *PAIR_KEY,
            "on_hand",
            "min_stock",
            shipped_qty.alias("shipped_28d"),
            days_of_cover.alias("days_of_cover"),
            (shortfall() + cover_rounded_up).alias("order_qty"),
        )
        .filter((F.col("min_stock") > 0) & (F.col("order_qty") > 0))
    )


def reorder_point_review(
    movements: DataFrame,
    masters: MasterTables,
    start: dt.date,
    end: dt.date,
    lead_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Suggest a demand-based reorder point per warehouse and SKU, alongside the current one.

    The suggestion is mean lead-time demand plus `safety_factor` standard deviations. Days without
    shipments count as zero demand and need no rows, since they affect neither the sum nor the sum
    of squares.
    """
    days = (end - start).days
    demand = F.col("qty_shipped").cast("decimal(18,0)")
    demand_stats = (
        daily_shipments(movements.filter(happened_between(start, end)), masters)
        .groupBy(PAIR_KEY)
        .agg(
            F.sum(demand).alias("total"),
            F.sum(demand * demand).alias("squares"),
            F.max("min_stock").alias("min_stock"),
        )
    )
    mean = F.col("total").cast("double") / days
    variance_numerator = F.col("squares") * days - F.col("total") * F.col("total")
    stddev = F.sqrt(variance_numerator.cast("double") / (days * (days - 1)))
    suggested_min_stock = lead_days * mean + safety_factor * stddev * math.sqrt(
        lead_days
    )
    return demand_stats.select(
        *PAIR_KEY,
        mean.alias("mean_daily"),
        stddev.alias("stddev_daily"),
        suggested_min_stock.alias("suggested_min_stock"),
        "min_stock",
    )


def rebalance_stock(stock: DataFrame) -> DataFrame:
    """Propose transfers that fill each SKU's largest shortfalls from its largest surpluses.

    Shortfalls and surpluses get separate cumulative sums. Each interval between consecutive
    endpoints from either sum maps to at most one source and one destination warehouse, which
    avoids a self-join.
    """
    imbalances = stock.filter((F.col("min_stock") > 0) & (shortfall() != 0)).select(
        *PAIR_KEY,
        (shortfall() > 0).alias("is_need"),
        F.abs(shortfall()).alias("amount"),
    )
    priority_window = Window.partitionBy("sku").orderBy(
        F.desc("amount"), "warehouse_code"
    )
    is_shortfall = F.col("is_need")
    cumulative_shortfall = F.sum(F.when(is_shortfall, F.col("amount"))).over(
        priority_window
    )
    cumulative_surplus = F.sum(F.when(~is_shortfall, F.col("amount"))).over(
        priority_window
    )
    endpoints = imbalances.withColumn(
        "end", F.when(is_shortfall, cumulative_shortfall).otherwise(cumulative_surplus)
    )

    # Scan endpoints in descending order. The default range frame includes all rows tied on `end`.
    reverse_window = Window.partitionBy("sku").orderBy(F.desc("end"))
    warehouse = F.col("warehouse_code")
    transfers = endpoints.select(
        "sku",
        F.last(F.when(~is_shortfall, warehouse), ignorenulls=True)
        .over(reverse_window)
        .alias("from_warehouse"),
        F.last(F.when(is_shortfall, warehouse), ignorenulls=True)
        .over(reverse_window)
        .alias("to_warehouse"),
        (F.col("end") - F.lead("end", 1, 0).over(reverse_window)).alias("qty"),
    )
    return transfers.dropna().filter(F.col("qty") > 0)


def dead_stock(
    movements: DataFrame, masters: MasterTables, as_of: dt.date, idle_days: int = 60
) -> DataFrame:
    """Find stock with no shipments in `idle_days` and count the warehouses still shipping its SKU.

    Stock that first arrived within that period is excluded.
    """
    cutoff_date = days_before(as_of, idle_days)
    stock = aggregate_by_pair(
        movements.filter(happened_before(as_of)),
        masters,
        sums={"on_hand": F.col("qty")},
        peaks={
            "last_shipped_at": F.when(has_movement_type("out"), F.col("created_at")),
            "is_old": happened_before(cutoff_date),
        },
    )
    shipped_recently = F.coalesce(
        F.col("last_shipped_at") >= timestamp_literal(cutoff_date), F.lit(False)
    )
    return (
        stock.withColumn(
            "sites_shipping",
            F.count_if(shipped_recently).over(Window.partitionBy("sku")),
        )
        .filter((F.col("on_hand") > 0) & F.col("is_old") & ~shipped_recently)
        .select(*PAIR_KEY, "on_hand", "last_shipped_at", "sites_shipping")
    )


def run_reorder_plan(
    spark: SparkSession, source: str, as_of: dt.date = EXPORT_DATE, cover_days: int = 14
) -> DataFrame:
    """Suggest purchase quantities that cover expected demand on top of the reorder point."""
    return reorder_plan(*read_export(spark, source), as_of, cover_days)


def run_reorder_point_review(
    spark: SparkSession,
    source: str,
    as_of: dt.date = EXPORT_DATE,
    days: int = 91,
    lead_days: int = 7,
) -> DataFrame:
    """Show where a product's global reorder point is too high or too low for a warehouse."""
    start = days_before(as_of, days)
    return reorder_point_review(*read_export(spark, source), start, as_of, lead_days)


def run_rebalance_stock(spark: SparkSession, source: str) -> DataFrame:
    """Suggest transfers between warehouses that would avoid a purchase."""
    return rebalance_stock(on_hand(*read_export(spark, source)))


def run_dead_stock(
    spark: SparkSession, source: str, as_of: dt.date = EXPORT_DATE, idle_days: int = 60
) -> DataFrame:
    """Report dead stock and whether other warehouses still have demand for it."""
    return dead_stock(*read_export(spark, source), as_of, idle_days)
