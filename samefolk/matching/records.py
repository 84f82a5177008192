"""Read and filter records: profiles with embeddings that are valid for similarity search."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.functions.vectors import is_valid_vector
from samefolk.model import SERVICE_DIMENSIONS
from samefolk.sources.inputs import read_table


def filter_usable_records(
    vectors: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Keep rows with a valid ``embedding``; cosine distance is undefined for the rest."""
    return vectors.filter(is_valid_vector("embedding", dimensions))


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``profile_vectors`` input table, keeping only rows with valid embeddings."""
    return filter_usable_records(read_table(spark, input_dir, "profile_vectors"))
