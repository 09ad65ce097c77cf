"""Transfers between warehouses, recorded as a dispatch and a receipt with the same reference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import (
    PURCHASE_ORDER_PREFIX,
    TRANSFER_PREFIX,
    has_movement_type,
    has_document_type,
    sum_where,
    units_out,
)
from stockflow.operators.graphs import nearest_origins
from stockflow.schemas import BIN_KEY
from stockflow.session import materialize
from stockflow.sources.masters import read_export, with_warehouse_id
from stockflow.sources.tables import read_table


def is_transfer_leg() -> Column:
    """Return a predicate that matches transfer dispatches and receipts."""
    return has_movement_type("out", "in") & has_document_type(TRANSFER_PREFIX)


def transfer_matching(movements: DataFrame) -> DataFrame:
    """Reconcile sent and received quantities per transfer and product."""
    is_dispatch = has_movement_type("out")
    is_receipt = has_movement_type("in")
    qty_sent = sum_where(is_dispatch, units_out())
    qty_received = sum_where(is_receipt, F.col("qty"))
    status = (
        F.when(~F.bool_or(is_dispatch), "no_dispatch")
        .when(~F.bool_or(is_receipt), "in_transit")
        .when(qty_received < qty_sent, "short")
        .when(qty_received > qty_sent, "over")
        .otherwise("complete")
    )
    return (
        movements.filter(is_transfer_leg())
        .groupBy("reference_no", "product_id")
        .agg(
            qty_sent.alias("qty_sent"),
            qty_received.alias("qty_received"),
            F.min(F.when(is_dispatch, F.col("created_at"))).alias("sent_at"),
            F.max(F.when(is_receipt, F.col("created_at"))).alias("received_at"),
            status.alias("status"),
        )
    )


def supply_paths(movements: DataFrame, locations: DataFrame) -> DataFrame:
    """Find the shortest transfer path from a purchasing warehouse, per product and warehouse.

    A stockout at the origin propagates along these paths. Unreachable warehouses have null `hops`.
    """
    is_purchase = has_movement_type("in") & has_document_type(PURCHASE_ORDER_PREFIX)
    bins = movements.groupBy(BIN_KEY).agg(F.bool_or(is_purchase).alias("buys"))
    nodes = materialize(
        with_warehouse_id(bins, locations)
        .groupBy("product_id", F.col("warehouse_id").alias("node"))
        .agg(F.bool_or("buys").alias("buys"))
    )
    bin_legs = movements.filter(is_transfer_leg()).select(
        *BIN_KEY, "reference_no", "type"
    )
    edges = with_warehouse_id(bin_legs.distinct(), locations).select(
        "product_id",
        F.col("warehouse_id").alias("node"),
        F.col("reference_no").alias("hub"),
        has_movement_type("out").alias("is_sender"),
    )
    paths = nearest_origins(
        nodes.filter("buys"), materialize(edges.distinct()), ["product_id"]
    )
    return nodes.join(paths, ["product_id", "node"], "left").select(
        "product_id",
        F.col("node").alias("warehouse_id"),
        "hops",
        F.col("origin").alias("origin_warehouse_id"),
    )


def run_transfer_matching(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each transfer line to find stock that is in transit or missing."""
    return transfer_matching(read_table(spark, source, "stock_movements"))


def run_supply_paths(spark: SparkSession, source: str) -> DataFrame:
    """Report the nearest purchasing warehouse and hop count for each product and warehouse."""
    movements, masters = read_export(spark, source)
    return supply_paths(movements, masters.locations)
