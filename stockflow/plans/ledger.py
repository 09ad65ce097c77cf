"""Ledger reports: recent movements, enriched details, outbound velocity and duplicate postings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.movements import has_movement_type, units_out
from stockflow.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    from_epoch_micros,
)
from stockflow.operators.running import previous_non_null, running
from stockflow.schemas import BIN_KEY, BY_SKU, PAIR_KEY
from stockflow.session import new_temp_path
from stockflow.sinks.reports import publish
from stockflow.sources.masters import MasterTables, read_export
from stockflow.sources.tables import read_table

RECENT_COLUMNS = [
    "id",
    "product_id",
    "location_id",
    "type",
    "qty",
    "reference_no",
    "created_at",
]


def recent_movements(movements: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest `count` movements, with null timestamps last and ties by descending id."""
    newest_first = [F.desc_nulls_last("created_at"), F.desc("id")]
    return movements.select(RECENT_COLUMNS).orderBy(newest_first).limit(count)


def enrich_movements(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Enrich each movement with its bin, warehouse and product attributes."""
    return masters.attach(movements).select(
        F.col("id").alias("movement_id"),
        "warehouse_code",
        "warehouse_name",
        "location_code",
        "sku",
        "product_name",
        "unit",
        "min_stock",
        "type",
        "qty",
        "reference_no",
        "created_at",
    )


def time_windows(
    time_col: str, size_minutes: int, slide_minutes: int | None = None
) -> Column:
    """Assign timestamps to start-inclusive windows, tumbling unless `slide_minutes` is set."""
    return F.window(
        time_col, f"{size_minutes} minutes", f"{slide_minutes or size_minutes} minutes"
    )


def velocity(
    shipments: DataFrame,
    masters: MasterTables,
    size_minutes: int,
    slide_minutes: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum bin-level `qty_shipped` and `movement_count` per `time` window, warehouse and SKU.

    Overlapping windows are built from tumbling panes after the last shuffle. If `num_partitions`
    is set, they are range-partitioned by SKU and warehouse into that many partitions.
    """
    if 0 < (slide_minutes or 0) < size_minutes:
        panes = velocity(shipments, masters, math.gcd(size_minutes, slide_minutes))
        panes = (
            panes.repartitionByRange(num_partitions, *BY_SKU)
            if num_partitions
            else panes
        )
        return _sliding_sums(panes, size_minutes, slide_minutes)
    measures = ["qty_shipped", "movement_count"]
    return (
        masters.attach(shipments)
        .groupBy(time_windows("time", size_minutes, slide_minutes), *PAIR_KEY)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *PAIR_KEY,
            *measures,
        )
    )


def _sliding_sums(panes: DataFrame, size_minutes: int, slide_minutes: int) -> DataFrame:
    """Compute sliding-window sums per pair as running totals over tumbling panes.

    Each pane is added at its first window and subtracted after its last. A pair has one input row
    per pane, regardless of shipment volume.
    """
    size_micros = size_minutes * MICROS_PER_MINUTE
    slide_micros = slide_minutes * MICROS_PER_MINUTE
    sign, qty = F.col("sign"), F.col("qty_shipped")
    boundary = F.col("micros") - F.when(sign > 0, size_micros).otherwise(0)
    deltas = (
        panes.withColumn("micros", epoch_micros("window_start"))
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("start", (floor_div(boundary, slide_micros) + 1) * slide_micros)
    )
    pair_window = Window.partitionBy(BY_SKU).orderBy("start")
    cumulative_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = deltas.select(
        *PAIR_KEY,
        "start",
        F.lead("start").over(pair_window).alias("until"),
        F.sum(sign * qty).over(cumulative_window).alias("qty_shipped"),
        F.sum(F.when(qty.isNotNull(), sign))
        .over(cumulative_window)
        .alias("panes_with_qty"),
        F.sum(sign * F.col("movement_count"))
        .over(cumulative_window)
        .alias("movement_count"),
    )
    window_starts = F.sequence(
        "start", F.col("until") - slide_micros, F.lit(slide_micros)
    )
    return (
        totals.filter("start < until AND movement_count > 0")
        .withColumn("start", F.explode(window_starts))
        .select(
            from_epoch_micros("start").alias("window_start"),
            from_epoch_micros(F.col("start") + size_micros).alias("window_end"),
            *PAIR_KEY,
            F.when(F.col("panes_with_qty") > 0, qty).alias("qty_shipped"),
            "movement_count",
        )
    )


def outbound_velocity(
    movements: DataFrame,
    masters: MasterTables,
    size_minutes: int = 60,
    time_col: str = "created_at",
) -> DataFrame:
    """Sum units shipped per window, warehouse and SKU, excluding rows with a null `time_col`."""
    shipments = movements.filter(has_movement_type("out")).select(
        *BIN_KEY,
        F.col(time_col).alias("time"),
        units_out().alias("qty_shipped"),
        F.lit(1).alias("movement_count"),
    )
    return velocity(shipments, masters, size_minutes)


def duplicate_postings(movements: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find movements that duplicate an earlier line of the same document within the time limit."""
    duplicate_key = [
        "product_id",
        "location_id",
        "type",
        "qty",
        "reference_no",
        "user_id",
    ]
    lines = movements.filter(
        F.col("created_at").isNotNull() & (F.col("reference_no") != "")
    ).select(*duplicate_key, "id", epoch_micros("created_at").alias("micros"))
    lines_with_previous = running(
        lines,
        duplicate_key,
        ["micros", "id"],
        previous_id=previous_non_null(F.col("id")),
        previous_micros=previous_non_null(F.col("micros")),
    )
    gap_micros = F.col("micros") - F.col("previous_micros")
    return lines_with_previous.filter(
        gap_micros <= within_seconds * MICROS_PER_SECOND
    ).select(
        F.col("id").alias("movement_id"),
        "previous_id",
        "product_id",
        "location_id",
        "qty",
        "reference_no",
        gap_micros.alias("gap_micros"),
    )


def run_recent_movements(
    spark: SparkSession, source: str, count: int = 20
) -> DataFrame:
    """Return the latest movements as a quick freshness check on the ledger."""
    return recent_movements(read_table(spark, source, "stock_movements"), count)


def run_enrich_movements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a denormalized ledger for drill-down, with ids resolved to codes and names."""
    enriched = enrich_movements(*read_export(spark, source))
    return publish(enriched, target or new_temp_path(spark, "movement_details"))


def run_outbound_velocity(
    spark: SparkSession, source: str, size_minutes: int = 60
) -> DataFrame:
    """Compute historical outbound velocity from the export, hourly by default."""
    return outbound_velocity(*read_export(spark, source), size_minutes)


def run_duplicate_postings(
    spark: SparkSession, source: str, within_seconds: int = 60
) -> DataFrame:
    """Detect duplicate postings, which cause recorded stock to diverge from physical stock."""
    return duplicate_postings(
        read_table(spark, source, "stock_movements"), within_seconds
    )
