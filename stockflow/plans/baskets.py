"""Market basket analysis: products that customers order together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import (
    CUSTOMER_ORDER_PREFIX,
    has_movement_type,
    has_document_type,
)
from stockflow.operators.cooccurrence import ItemGroups
from stockflow.operators.graphs import connected_components
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.session import materialize
from stockflow.sources.tables import read_table

MIN_SHARED_ORDERS = 3


def _order_lines(movements: DataFrame) -> DataFrame:
    order_lines = movements.filter(
        has_movement_type("out") & has_document_type(CUSTOMER_ORDER_PREFIX)
    )
    return order_lines.select("reference_no", "product_id").toDF("group", "item")


def _find_equivalent_items(order_lines: DataFrame, min_orders: int) -> DataFrame:
    """Map each `item` to its representative (`twin`): the lowest item with the same set of orders.

    Order sets are fingerprinted by two XOR-aggregated hashes. Items with fewer than `min_orders`
    orders cannot be linked, so they map to themselves.
    """
    order_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2)]
    infrequent_item = F.when(F.count("*") < min_orders, F.min("item"))
    fingerprints = (
        order_lines.distinct()
        .groupBy("item")
        .agg(F.struct(*order_hashes, infrequent_item).alias("orders"))
    )
    representatives = fingerprints.groupBy("orders").agg(F.min("item").alias("twin"))
    return fingerprints.join(prepare_for_skew_join(representatives), "orders").select(
        "item", "twin"
    )


def _product_pairs(orders: ItemGroups, min_orders: int) -> DataFrame:
    """Return frequent product pairs with their shared and per-product order counts."""
    order_counts = prepare_for_skew_join(orders.item_counts())
    pairs = orders.frequent_pairs(min_orders).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in "ab":
        pairs = pairs.join(
            order_counts.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b")


def co_shipped_products(
    movements: DataFrame, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return product pairs that share at least `min_orders` orders, regardless of order size.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    orders = ItemGroups(_order_lines(movements))
    product_of_counts = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_both") * float(orders.count()) / product_of_counts
    return _product_pairs(orders, min_orders).withColumn("lift", lift)


def product_families(
    movements: DataFrame, min_orders: int = MIN_SHARED_ORDERS, min_percent: int = 10
) -> DataFrame:
    """Assign each ordered product to a family: its connected component in the co-occurrence graph.

    Two products are linked if they share at least `min_orders` orders and these make up at least
    `min_percent` percent of the orders containing either. A family's ID is its lowest product ID.

    Products that are always ordered together have identical edges, so they are collapsed into one
    representative. A repeated order with thousands of lines thus generates no pairs among them.
    Pair generation also skips a product's largest orders when those alone are too few to link it.
    """
    order_lines = _order_lines(movements)
    representatives = materialize(_find_equivalent_items(order_lines, min_orders))
    orders = ItemGroups(
        order_lines.join(representatives.filter("item > twin"), "item", "left_anti")
    )
    edges = orders.frequent_pairs(min_orders, min_percent).drop("shared")
    families = connected_components(edges.toDF("a", "b")).toDF("twin", "family_id")
    members = representatives.join(families, "twin", "left").select(
        F.col("item").alias("product_id"),
        F.coalesce("family_id", "twin").alias("family_id"),
    )
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return members.join(prepare_for_skew_join(family_sizes), "family_id").select(
        *members.columns, "family_size"
    )


def run_co_shipped_products(
    spark: SparkSession, source: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Find pairs of products that are picked together and should be shelved together."""
    return co_shipped_products(read_table(spark, source, "stock_movements"), min_orders)


def run_product_families(
    spark: SparkSession, source: str, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Group co-ordered products into families that can share a warehouse zone."""
    return product_families(read_table(spark, source, "stock_movements"), min_orders)
