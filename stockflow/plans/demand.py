"""Demand per warehouse and SKU: ABC classification, spike detection and smoothed demand rates."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.movements import has_movement_type, units_out
from stockflow.functions.times import to_utc_date, timestamp_literal
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.operators.running import running, total
from stockflow.periods import LEDGER_START_DATE
from stockflow.plans.stock import aggregate_by_pair
from stockflow.schemas import PAIR_KEY
from stockflow.session import materialize
from stockflow.sources.masters import MasterTables, read_export


def daily_shipments(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Return daily units shipped and the reorder point per warehouse-SKU pair.

    Undated movements are excluded. Each pair has at most one row per day regardless of its volume,
    so windows partitioned by pair stay small.
    """
    return (
        masters.attach(
            movements.filter(has_movement_type("out") & F.col("created_at").isNotNull())
        )
        .groupBy(*PAIR_KEY, to_utc_date("created_at").alias("ship_date"))
        .agg(
            F.sum(units_out()).alias("qty_shipped"),
            F.max("min_stock").alias("min_stock"),
        )
    )


def abc_classes(
    movements: DataFrame,
    masters: MasterTables,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank each warehouse's SKUs by units shipped and assign ABC classes by cumulative share.

    A SKU is in class A if the SKUs ranked above it make up less than `a_percent` of the warehouse's
    volume, in class B if less than `b_percent`, and otherwise in class C.
    """
    shipped = materialize(
        aggregate_by_pair(
            movements.filter(has_movement_type("out")),
            masters,
            sums={"qty_shipped": units_out()},
        )
        .filter(F.col("qty_shipped") > 0)
        .select(*PAIR_KEY, "qty_shipped")
    )
    ranked = running(
        shipped.withColumn("largest_first", -F.col("qty_shipped")),
        ["warehouse_code"],
        ["largest_first", "sku"],
        site_rank=total(F.lit(1)),
        qty_so_far=total(F.col("qty_shipped")),
    )
    warehouse_totals = shipped.groupBy("warehouse_code").agg(
        F.sum("qty_shipped").alias("site_qty")
    )
    scaled_preceding_qty = (F.col("qty_so_far") - F.col("qty_shipped")) * 100
    abc_class = (
        F.when(scaled_preceding_qty < F.col("site_qty") * a_percent, "A")
        .when(scaled_preceding_qty < F.col("site_qty") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.join(
        prepare_for_skew_join(warehouse_totals), "warehouse_code"
    ).select(
        *PAIR_KEY,
        "qty_shipped",
        "site_rank",
        (F.col("qty_so_far") / F.col("site_qty")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def demand_spikes(
    movements: DataFrame,
    masters: MasterTables,
    spike_factor: int = 4,
    lookback_days: int = 28,
    min_active_days: int = 5,
) -> DataFrame:
    """Return days when a warehouse-SKU pair shipped at least `spike_factor` times its baseline.

    The baseline is the mean quantity over the active days in the lookback window.
    """
    lookback_window = (
        Window.partitionBy(PAIR_KEY)
        .orderBy(F.unix_date("ship_date"))
        .rangeBetween(-lookback_days, -1)
    )
    scaled_qty = F.col("qty_shipped") * F.col("prior_days")
    return (
        daily_shipments(movements, masters)
        .filter(F.col("qty_shipped") > 0)
        .select(
            *PAIR_KEY,
            "ship_date",
            "qty_shipped",
            F.count("*").over(lookback_window).cast("int").alias("prior_days"),
            F.sum("qty_shipped").over(lookback_window).alias("prior_qty"),
        )
        .filter(
            (F.col("prior_days") >= min_active_days)
            & (scaled_qty >= F.col("prior_qty") * spike_factor)
        )
        .withColumn("spike_ratio", scaled_qty / F.col("prior_qty"))
    )


def _exponential_smoothing(series: Column, alpha: float) -> Column:
    """Return the final exponentially smoothed level of an array, starting from its first value."""
    return F.aggregate(
        series,
        F.lit(None).cast("double"),
        lambda level, value: F.coalesce((1 - alpha) * level + alpha * value, value),
    )


def intermittent_demand(
    movements: DataFrame, masters: MasterTables, start_date: dt.date, alpha: float = 0.1
) -> DataFrame:
    """Estimate daily demand per warehouse-SKU pair using Croston's method.

    Only pairs that shipped on at least two days are included. Demand sizes and intervals are
    smoothed separately, so a slow mover's rate does not decay to zero between orders.
    """
    series = (
        daily_shipments(
            movements.filter(F.col("created_at") >= timestamp_literal(start_date)),
            masters,
        )
        .filter(F.col("qty_shipped") > 0)
        .groupBy(PAIR_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("ship_date", "qty_shipped"))).alias(
                "days"
            )
        )
        .filter(F.size("days") >= 2)
    )
    demand_intervals = F.transform(
        F.slice("days", 2, F.size("days")),
        lambda day, prev_index: F.datediff(
            day["ship_date"], F.get("days", prev_index)["ship_date"]
        ),
    )
    return series.select(
        *PAIR_KEY,
        F.size("days").cast("long").alias("demand_days"),
        _exponential_smoothing(F.col("days.qty_shipped"), alpha).alias("smoothed_qty"),
        _exponential_smoothing(demand_intervals, alpha).alias("smoothed_gap"),
    ).withColumn("daily_rate", F.col("smoothed_qty") / F.col("smoothed_gap"))


def run_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Classify SKUs by their contribution to each warehouse's shipped volume."""
    return abc_classes(*read_export(spark, source))


def run_demand_spikes(
    spark: SparkSession, source: str, spike_factor: int = 4
) -> DataFrame:
    """Find unusually high-volume shipping days, which planning should treat as outliers."""
    return demand_spikes(*read_export(spark, source), spike_factor)


def run_intermittent_demand(
    spark: SparkSession, source: str, start_date: dt.date = LEDGER_START_DATE
) -> DataFrame:
    """Estimate daily demand without distortion from the zero-demand days of slow movers."""
    return intermittent_demand(*read_export(spark, source), start_date)
