"""Interest segmentation using k-means on L2-normalised embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, zip_with

from samefolk.functions.vectors import norm, scale_vector, unit_vector, vector_sum
from samefolk.limits import TILE_ROWS
from samefolk.model import SERVICE_DIMENSIONS
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

CENTROID_TABLE = "segment_centres"
MIN_TASK_ROWS = 4_096


def segment(
    warehouse: Warehouse,
    records: DataFrame,
    num_clusters: int,
    dimensions: int = SERVICE_DIMENSIONS,
    seed: int = 42,
) -> DataFrame:
    """Return each record's ``segment`` and ``centre_distance``; overwrite the stored centroids."""
    assignments = _assign_clusters(records, num_clusters, seed)
    cluster_sums = assignments.groupBy("segment").agg(
        vector_sum("unit", dimensions).alias("total"), count("*").alias("n_records")
    )
    centroid = scale_vector("total", 1 / col("n_records")).alias("centre")
    centroids = warehouse.replace(
        CENTROID_TABLE, cluster_sums.select("segment", "n_records", centroid)
    )
    distance = F.round(norm(zip_with("unit", "centre", lambda x, mean: x - mean)), 9)
    # Safe to broadcast: there are at most `num_clusters` centroids.
    joined_df = assignments.join(broadcast(centroids), "segment")
    return joined_df.select("record_id", "segment", distance.alias("centre_distance"))


def _assign_clusters(records: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    num_rows = records.count()
    # Initial centroids are sampled per partition, so repartition and sort by id to make the
    # result independent of the input file splits.
    num_partitions = (
        max(num_rows // TILE_ROWS.default, min(num_rows // MIN_TASK_ROWS, 7)) + 1
    )
    repartitioned_df = records.repartition(
        num_partitions, "record_id"
    ).sortWithinPartitions("record_id")
    unit_vectors = checkpoint(
        repartitioned_df.select("record_id", unit_vector("embedding").alias("unit"))
    )
    if num_rows == 0:
        return unit_vectors.withColumn("segment", lit(0))
    features_df = unit_vectors.withColumn("features", array_to_vector("unit"))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")
