"""On-hand stock balances and low-stock alerts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.grading import needs_reorder, severity, shortfall
from stockflow.functions.movements import sum_where
from stockflow.functions.times import truncate_to_millis
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.schemas import BIN_KEY, INT, LONG, PAIR_KEY, TEXT, TIME, struct
from stockflow.session import materialize, new_temp_path
from stockflow.sinks.reports import publish
from stockflow.sources.masters import MasterTables, read_export, with_warehouse_id

PAIR_DETAILS = ("warehouse_name", "product_name", "unit", "min_stock")

_NAMES_SCHEMA = struct(
    warehouse_code=TEXT, sku=TEXT, warehouse_name=TEXT, product_name=TEXT, unit=TEXT
)
STOCK_SCHEMA = struct(_NAMES_SCHEMA, min_stock=INT, on_hand=LONG, last_movement_at=TIME)
ALERT_SCHEMA = struct(
    _NAMES_SCHEMA,
    on_hand=LONG,
    min_stock=INT,
    shortfall=LONG,
    severity=TEXT,
    detected_at=TIME,
)


def pair_detail_aggs() -> list[Column]:
    """Return aggregate expressions for a warehouse-SKU pair's names, unit and reorder point.

    Warehouse codes and SKUs are not always unique, so the maximum across duplicates is used.
    """
    return [F.max(name).alias(name) for name in PAIR_DETAILS]


def aggregate_by_pair(
    movements: DataFrame,
    masters: MasterTables,
    sums: Mapping[str, Column],
    peaks: Mapping[str, Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute sums and maxima of movement expressions per warehouse and SKU, with master data.

    The ledger is pre-aggregated to one row per bin and product, which shrinks the join input and
    removes skew from high-volume products. `within` lists additional grouping columns, which must
    also exist in the master tables.
    """
    measures = [(F.sum, name, expr) for name, expr in sums.items()]
    measures += [(F.max, name, expr) for name, expr in (peaks or {}).items()]
    bins = movements.groupBy(*within, *BIN_KEY).agg(
        *[agg_func(expr).alias(name) for agg_func, name, expr in measures]
    )
    return (
        masters.attach(bins, within)
        .groupBy(*within, *PAIR_KEY)
        .agg(
            *pair_detail_aggs(),
            *[agg_func(name).alias(name) for agg_func, name, _ in measures],
        )
    )


def stock_balance(enriched: DataFrame) -> DataFrame:
    """Compute stock per pair from movements or bin totals already joined to master data."""
    return enriched.groupBy(*PAIR_KEY).agg(
        *pair_detail_aggs(),
        F.sum("qty").alias("on_hand"),
        truncate_to_millis(F.max("created_at")).alias("last_movement_at"),
    )


def bin_totals(movements: DataFrame) -> DataFrame:
    """Return the net `qty`, `movement_count` and latest `created_at` per bin and product."""
    return movements.groupBy(*BIN_KEY).agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"),
        F.count("*").alias("movement_count"),
        F.max("created_at").alias("created_at"),
    )


def on_hand(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Sum signed quantities per warehouse and SKU, across all bins and movement types.

    Pairs with no movements have no row. Stock may be negative.
    """
    return stock_balance(masters.attach(bin_totals(movements)))


def classify_stock_severity(stock: DataFrame) -> DataFrame:
    """Convert stock rows to the alert schema. Severity is null where stock is not low.

    `detected_at` is the pair's last movement time rather than processing time, so reruns are
    deterministic.
    """
    alert_cols = {
        "shortfall": shortfall(),
        "severity": severity(),
        "detected_at": F.col("last_movement_at"),
    }
    return stock.withColumns(alert_cols).select(ALERT_SCHEMA.names)


def low_stock_alerts(stock: DataFrame) -> DataFrame:
    """Return the stock rows at or below their reorder point, with their severity."""
    return classify_stock_severity(stock.filter(needs_reorder()))


def stock_report(stock: DataFrame) -> DataFrame:
    """Sort stock by warehouse, then SKU."""
    return stock.orderBy(*PAIR_KEY)


def alert_report(alerts: DataFrame) -> DataFrame:
    """Sort alerts alphabetically by severity, then by warehouse and SKU."""
    return alerts.orderBy("severity", *PAIR_KEY)


def bin_balances(movements: DataFrame, locations: DataFrame) -> DataFrame:
    """Return stock per bin and product, flagging negative bins masked by the warehouse total."""
    bins = materialize(with_warehouse_id(bin_totals(movements), locations))
    join_keys = ["warehouse_id", "product_id"]
    warehouse_totals = bins.groupBy(join_keys).agg(F.sum("qty").alias("site_qty"))
    return bins.join(prepare_for_skew_join(warehouse_totals), join_keys).select(
        "location_id",
        "product_id",
        "warehouse_id",
        F.col("qty").alias("bin_qty"),
        "movement_count",
        F.col("created_at").alias("last_movement_at"),
        "site_qty",
        ((F.col("qty") < 0) & (F.col("site_qty") >= 0)).alias("hidden_negative"),
    )


def stock_dashboard(stock: DataFrame) -> DataFrame:
    """Count pairs by warehouse and stock status. A null in either column marks a subtotal."""
    non_alert_status = F.when(F.col("min_stock") <= 0, "UNWATCHED").otherwise("OK")
    return (
        stock.withColumn("status", F.coalesce(severity(), non_alert_status))
        .cube("warehouse_code", "status")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("sku").alias("skus"),
            sum_where(needs_reorder(), shortfall()).alias("shortfall"),
        )
        .filter(F.col("pairs") > 0)
    )


def run_on_hand(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the stock report, which is also the baseline for validating the streaming jobs."""
    stock = on_hand(*read_export(spark, source))
    return publish(stock_report(stock), target or new_temp_path(spark, "stock_report"))


def run_low_stock_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the alert report for buyers: each low-stock pair with its shortfall and severity."""
    alerts = low_stock_alerts(on_hand(*read_export(spark, source)))
    return publish(alert_report(alerts), target or new_temp_path(spark, "alert_report"))


def run_bin_balances(spark: SparkSession, source: str) -> DataFrame:
    """Report stock per bin to catch posting errors that cancel out within a warehouse."""
    movements, masters = read_export(spark, source)
    return bin_balances(movements, masters.locations)


def run_stock_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Count pairs by stock status, per warehouse and across all warehouses."""
    return stock_dashboard(on_hand(*read_export(spark, source)))
