"""Segment products by demand pattern so that each segment can share a stocking policy."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import has_movement_type, units_out
from stockflow.models.panel import as_vector
from stockflow.session import materialize
from stockflow.sources.tables import read_table

FEATURES = ("log_lines", "log_size", "log_bins")
# If k-means finds too few clusters, retry with the next seed and more initialization steps.
KMEANS_SEEDS = (1, 2, 3)


def _fit_centroids(products: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means and return the non-empty clusters' centroids, sorted from slow to fast movers."""
    features_df = products.select(as_vector([F.col(name) for name in FEATURES]))
    for attempt in KMEANS_SEEDS:
        kmeans = KMeans(
            k=num_segments, seed=attempt, initSteps=2 * attempt, maxIter=50, tol=0.005
        )
        model = kmeans.fit(features_df)
        sizes = model.summary.clusterSizes
        centroids = [
            c.tolist() for c, size in zip(model.clusterCenters(), sizes) if size
        ]
        if len(centroids) == num_segments:
            break
    return sorted(centroids)


def demand_segments(movements: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster products by shipment count, mean shipment size and number of distinct source bins.

    Features are log-transformed, so distances compare ratios and no further scaling is needed.
    """
    products = materialize(
        movements.filter(has_movement_type("out") & (F.col("qty") < 0))
        .groupBy("product_id")
        .agg(
            F.log(F.count("*")).alias("log_lines"),
            F.log(F.avg(units_out())).alias("log_size"),
            F.log(F.count_distinct("location_id")).alias("log_bins"),
        )
    )
    if products.isEmpty():
        return products.withColumn("segment", F.lit(0))
    distances = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(FEATURES, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(_fit_centroids(products, num_segments))
    ]
    return products.withColumn("segment", F.array_min(F.array(distances))["segment"])


def run_demand_segments(
    spark: SparkSession, source: str, segments: int = 5
) -> DataFrame:
    """Assign products to demand segments, numbered from slow to fast movers."""
    return demand_segments(read_table(spark, source, "stock_movements"), segments)
