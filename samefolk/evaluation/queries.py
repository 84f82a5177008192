"""Evaluation jobs. Each reads from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.evaluation import accuracy, distances
from samefolk.matching.records import read_records
from samefolk.resolution.persons import resolve
from samefolk.sources.inputs import read_table
from samefolk.sources.scratch import checkpoint


def blocking_key_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare blocking keys by candidate pair count and pair completeness."""
    return accuracy.evaluate_blocking_keys(read_table(spark, sf_dir, "profiles"))


def all_pairs_distance_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact histogram of pairwise distances for each platform pair."""
    return distances.compute_distance_histogram(read_records(spark, sf_dir))


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distance percentiles for each platform pair in linear time."""
    return distances.estimate_distance_quantiles(read_records(spark, sf_dir))
