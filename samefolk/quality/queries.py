"""Data quality jobs, each reading from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.quality import vectors
from samefolk.sources.inputs import read_table, read_tables


def embedding_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the vectors returned by the embedding service, by validation state."""
    return vectors.audit_embeddings(read_table(spark, sf_dir, "profile_vectors"))


def embedding_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile profiles with stored vectors to find missing, failed and stale embeddings."""
    return vectors.find_embedding_backlog(
        *read_tables(spark, sf_dir, "profiles", "profile_vectors")
    )


def fingerprint_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find shared master ids, distinguishing duplicate profiles from hash collisions."""
    return vectors.find_shared_master_ids(read_table(spark, sf_dir, "profile_vectors"))
