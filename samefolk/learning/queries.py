"""Machine learning jobs. Each reads its input tables from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from samefolk.functions.times import before
from samefolk.learning import fields, projections, review_queue, segments, word_model
from samefolk.learning.calibration import calibrate_probabilities
from samefolk.learning.classifier import MatchClassifier, with_features
from samefolk.learning.linkage import estimate_linkage_weights
from samefolk.matching.records import read_records
from samefolk.resolution.persons import normalize_review_pairs
from samefolk.sources.inputs import read_repartitioned, read_table, read_tables
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

TRAIN_UNTIL = "2024-11-01"


def learn_match_classifier(
    spark: SparkSession, sf_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Train the match classifier on reviews before ``train_until`` and score later pairs."""
    warehouse = Warehouse.for_job(spark, "learn_match_classifier")
    reviews, vectors = _read_reviews_and_vectors(spark, sf_dir)
    pairs = checkpoint(with_features(reviews, vectors))
    is_train = before("logged_at", train_until)
    MatchClassifier.fit(pairs.filter(is_train).dropna(subset=["is_match"])).store(
        warehouse
    )
    probability = (
        MatchClassifier.load(warehouse).probability().alias("match_probability")
    )
    scored_df = pairs.filter(~is_train).select("review_id", probability)
    return scored_df.withColumn("predicted_match", col("match_probability") >= 0.5)


def select_pairs_for_review(
    spark: SparkSession,
    sf_dir: str,
    batches: int = 3,
    batch_size: int = 20,
    neighbours: int = 5,
) -> DataFrame:
    """Select batches of the unreviewed pairs that are most informative for the classifier."""
    reviews, vectors = _read_reviews_and_vectors(spark, sf_dir)
    candidates = review_queue.find_unreviewed_pairs(vectors, reviews, neighbours)
    return review_queue.select_most_informative_pairs(
        candidates, vectors, reviews, batches, batch_size
    )


def calibrate_match_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate the mapping from distance between records to match probability."""
    return calibrate_probabilities(
        read_table(spark, sf_dir, "match_reviews"), read_records(spark, sf_dir)
    )


def learn_linkage_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate record linkage weights for each comparison field without using labels."""
    reviews, vectors = _read_reviews_and_vectors(spark, sf_dir)
    pairs = normalize_review_pairs(reviews).select("record_a", "record_b").distinct()
    return estimate_linkage_weights(pairs, vectors)


def learn_match_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a projection for matching from reviewed pairs and apply it to all records."""
    warehouse = Warehouse.for_job(spark, "learn_match_projection")
    records = read_records(spark, sf_dir)
    reviews = read_table(spark, sf_dir, "match_reviews")
    projection = projections.learn_match_metric(reviews, records)
    projection.store(warehouse, "match_projection")
    return records.select(
        "record_id", "platform", projection.apply("embedding").alias("embedding")
    )


def reduce_embeddings(
    spark: SparkSession, sf_dir: str, components: int = 16
) -> DataFrame:
    """Reduce the embeddings with PCA and report each record's reconstruction error."""
    records = read_records(spark, sf_dir)
    projection = projections.principal_components(records, components)
    projection.store(
        Warehouse.for_job(spark, "reduce_embeddings"), "principal_components"
    )
    return records.select(
        "record_id",
        projection.apply("embedding").alias("coordinates"),
        projection.residual("embedding").alias("residual"),
    )


def profile_segments(spark: SparkSession, sf_dir: str, count: int = 20) -> DataFrame:
    """Cluster all records into interest segments and store the centroids."""
    warehouse = Warehouse.for_job(spark, "profile_segments")
    return segments.segment(warehouse, read_records(spark, sf_dir), count)


def _read_reviews_and_vectors(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [
        read_repartitioned(spark, sf_dir, name)
        for name in ("match_reviews", "profile_vectors")
    ]
