"""Approximate metrics that let tasks shuffle mergeable sketches instead of rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import has_movement_type, units_out
from stockflow.functions.times import to_utc_date
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.schemas import BIN_KEY
from stockflow.sources.masters import read_export, with_warehouse_id
from stockflow.sources.tables import read_table

# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A percentile's rank error is at most 1/10,000 of the row count.
PERCENTILE_ACCURACY = 10_000


def percentiles(value: Column, quantiles: dict[str, float]) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from the same sketch."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def approx_active_products(movements: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distinct product and document counts per warehouse and week.

    Rows with a null `week_start` roll up all of a warehouse's weeks. They merge the weekly
    sketches, so the ledger is read only once.
    """
    dated_movements = with_warehouse_id(
        movements.filter(F.col("created_at").isNotNull()), locations
    )
    # Hash the reference number because the sketch ignores empty strings.
    document_hash = F.when(
        F.col("reference_no").isNotNull(), F.xxhash64("reference_no")
    )
    sketch_inputs = {
        "product_count": F.col("product_id"),
        "document_count": document_hash,
    }
    weekly_sketches = dated_movements.groupBy(
        "warehouse_id", F.trunc(to_utc_date("created_at"), "week").alias("week")
    ).agg(
        F.count("*").alias("movements"),
        *[
            F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    return (
        weekly_sketches.withColumn(
            "week_start", F.explode(F.array("week", F.lit(None)))
        )
        .groupBy("warehouse_id", "week_start")
        .agg(
            F.sum("movements").alias("movement_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
    )


def approx_shipment_sizes(movements: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each product's shipment sizes."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        movements.filter(has_movement_type("out") & (F.col("qty") < 0))
        .groupBy("product_id")
        .agg(F.count("*").alias("shipments"), *percentiles(units_out(), quantiles))
    )


def approx_frequent_products(
    movements: DataFrame, locations: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the products that account for at least `min_share` of a warehouse's pick lines.

    The counts are exact. A sketch per warehouse would require joining every line to its bin first,
    which costs more than pre-aggregating by bin and joining the counts.
    """
    bin_counts = movements.filter(has_movement_type("out")).groupBy(BIN_KEY).count()
    product_counts = (
        with_warehouse_id(bin_counts, locations)
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("count").alias("product_lines"))
    )
    warehouse_totals = product_counts.groupBy("warehouse_id").agg(
        F.sum("product_lines").alias("site_lines")
    )
    return (
        product_counts.join(prepare_for_skew_join(warehouse_totals), "warehouse_id")
        .filter(F.col("product_lines") / F.col("site_lines") >= min_share)
        .select("warehouse_id", "product_id", "site_lines", "product_lines")
    )


def run_approx_active_products(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many distinct products and documents each warehouse handles per week."""
    movements, masters = read_export(spark, source)
    return approx_active_products(movements, masters.locations)


def run_approx_shipment_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's shipment size percentiles to help choose pack sizes."""
    return approx_shipment_sizes(read_table(spark, source, "stock_movements"))


def run_approx_frequent_products(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Find each warehouse's most frequently picked products, to slot near the packing station."""
    movements, masters = read_export(spark, source)
    return approx_frequent_products(movements, masters.locations, min_share)
