"""Warehouse onboarding: create default bins and propose opening stock receipts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.numbering import add_sequential_ids
from stockflow.periods import utc_now
from stockflow.plans.proposals import insert_with_new_ids
from stockflow.rules import MAX_LENGTHS
from stockflow.schemas import BIN_KEY, ROW_SCHEMAS
from stockflow.session import new_temp_path
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sources.masters import (
    MasterTables,
    read_export,
    read_masters,
    with_warehouse_id,
)

# A default bin's code is the warehouse code followed by this suffix.
DEFAULT_BIN_SUFFIX = "-A-01"
DEFAULT_BIN_NAME = "Rack A Level 1"


def default_bins(warehouses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each warehouse's default bin with an action: 'exists', 'too_long' or 'create'."""
    expected_bins = warehouses.select(
        F.col("id").alias("warehouse_id"),
        F.concat("code", F.lit(DEFAULT_BIN_SUFFIX)).alias("bin_code"),
    )
    existing_bins = (
        locations.filter(F.col("code").endswith(DEFAULT_BIN_SUFFIX))
        .groupBy("warehouse_id", F.col("code").alias("bin_code"))
        .agg(F.min("id").alias("location_id"))
    )
    action = (
        F.when(F.col("location_id").isNotNull(), "exists")
        .when(F.length("bin_code") > MAX_LENGTHS["code"], "too_long")
        .otherwise("create")
    )
    return expected_bins.join(
        existing_bins, ["warehouse_id", "bin_code"], "left"
    ).withColumn("action", action)


def add_default_bins(warehouses: DataFrame, bins: KeyedTable, now: dt.datetime) -> None:
    """Insert any missing default bins into the `bins` table."""
    missing_bins = default_bins(warehouses, bins.read()).filter(
        F.col("action") == "create"
    )
    new_bins = missing_bins.select(
        "warehouse_id",
        F.col("bin_code").alias("code"),
        F.lit(DEFAULT_BIN_NAME).alias("name"),
    )
    insert_with_new_ids(bins, new_bins, "warehouse_id", now)


def propose_opening_stock(movements: DataFrame, masters: MasterTables) -> DataFrame:
    """Propose an opening receipt for each warehouse and product with no movement history.

    Only warehouses with bins and products with a positive reorder point are considered. These
    pairs have no stock row, so they never raise an alert. To avoid a cross join, warehouses are
    numbered sequentially and the missing ones are derived from the gaps in each product's sequence.
    """
    first_bins = masters.locations.groupBy("warehouse_id").agg(
        F.min("id").alias("location_id")
    )
    warehouse_codes = masters.warehouses.select(
        F.col("id").alias("warehouse_id"), F.col("code").alias("warehouse_code")
    )
    warehouses, warehouse_count = add_sequential_ids(
        first_bins.join(warehouse_codes, "warehouse_id"), "warehouse_id", "site_no"
    )
    monitored_products = masters.products.filter(F.col("min_stock") > 0).select(
        F.col("id").alias("product_id"), "sku", "min_stock"
    )

    existing_pairs = (
        with_warehouse_id(movements.select(BIN_KEY).distinct(), masters.locations)
        .join(warehouses, "warehouse_id")
        .select("product_id", "site_no")
        .distinct()
    )
    end_sentinels = monitored_products.select(
        "product_id", F.lit(warehouse_count + 1).alias("site_no")
    )
    previous_site_no = F.lag("site_no", 1, 0).over(
        Window.partitionBy("product_id").orderBy("site_no")
    )
    gaps = (
        existing_pairs.unionByName(end_sentinels)
        .select(
            "product_id",
            (previous_site_no + 1).alias("low"),
            (F.col("site_no") - 1).alias("high"),
        )
        .filter(F.col("low") <= F.col("high"))
    )
    return (
        gaps.join(monitored_products, "product_id")
        .withColumn("site_no", F.explode(F.sequence("low", "high")))
        .join(warehouses, "site_no")
        .select(
            "warehouse_id",
            "product_id",
            "warehouse_code",
            "sku",
            "location_id",
            F.lit("in").alias("type"),
            F.col("min_stock").alias("qty"),
        )
    )


def run_default_bins(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Add each warehouse's default receiving bin, if missing, to a stored copy of the bins table.

    The result reflects the source tables before any inserts. Reruns are idempotent. The exported
    bins are copied only on the first run, so a new export needs a new target.
    """
    masters = read_masters(spark, source)
    target = target or new_temp_path(spark, "bins")
    bins = KeyedTable(spark, target, ROW_SCHEMAS["locations"], ["id"], buckets=1)
    bins.upsert(masters.locations, version=0)
    add_default_bins(masters.warehouses, bins, now or utc_now())
    return default_bins(masters.warehouses, masters.locations)


def run_propose_opening_stock(spark: SparkSession, source: str) -> DataFrame:
    """Suggest opening stock for monitored products that a warehouse has never stocked."""
    return propose_opening_stock(*read_export(spark, source))
