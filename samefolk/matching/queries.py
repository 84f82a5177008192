"""Matching jobs that each read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from samefolk.functions.identity import master_id
from samefolk.functions.times import before
from samefolk.matching import incremental, signals, variants, vocabulary
from samefolk.matching.index import VectorIndex, build_approximate_masters
from samefolk.matching.records import read_records
from samefolk.model import LINK_DISTANCE, MATCH_DISTANCE
from samefolk.operators.neighbours import Search, find_close_pairs
from samefolk.sources.inputs import read_table
from samefolk.sources.warehouse import Warehouse


def incremental_master_records(
    spark: SparkSession, sf_dir: str, new_since: str = "2024-12-01"
) -> DataFrame:
    """Store master records for older vectors, merge in new ones and label each change type."""
    warehouse = Warehouse.for_job(spark, "incremental_master_records")
    records = read_records(spark, sf_dir).withColumn("master_id", master_id())
    is_existing = before("embedded_at", new_since)
    existing = records.filter(is_existing)
    new = records.filter(~is_existing)
    initial = incremental.build_initial_masters(existing, "master_id")
    previous = warehouse.replace(incremental.GRADES_TABLE, initial)
    current = incremental.merge_new_records(warehouse, existing, new)
    return incremental.with_change_type(current, previous).drop(
        "winners", "best_match_distance"
    )


def similar_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all record pairs below the match distance threshold, within or across platforms."""
    band = when(col("distance") < LINK_DISTANCE, "High").otherwise("Medium")
    return find_close_pairs(read_records(spark, sf_dir), MATCH_DISTANCE).withColumn(
        "band", band
    )


def five_neighbour_master_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade each record by its five nearest neighbours, alongside its all-platform grade."""
    return variants.grade_by_top_k_neighbours(read_records(spark, sf_dir))


def cutoff_master_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade each record, excluding self-matches and matches outside the distance cutoff."""
    return variants.cutoff_grades(read_records(spark, sf_dir))


def mutual_best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cross-platform record pairs that are mutual nearest neighbours."""
    return variants.find_mutual_matches(read_records(spark, sf_dir))


def ambiguous_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List matches for manual review where the second-best candidate is almost as close."""
    return variants.find_ambiguous_matches(read_records(spark, sf_dir))


def match_hubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records matched by several profiles of one platform, and thus by many master records."""
    return variants.find_hubs(read_records(spark, sf_dir))


def match_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each best match by the attributes and bio tokens that the two profiles share."""
    return variants.build_match_evidence(read_records(spark, sf_dir))


def centered_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match records across platforms after mean-centring each platform's vectors."""
    return variants.find_centred_matches(read_records(spark, sf_dir))


def region_blocked_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match records using region as a blocking key, which is much cheaper than a full search."""
    return variants.find_regional_matches(read_records(spark, sf_dir))


def approx_vector_search(spark: SparkSession, sf_dir: str, top_k: int = 5) -> DataFrame:
    """Persist a vector index and find each record's nearest neighbours, excluding self-matches."""
    records = read_records(spark, sf_dir).select("record_id", "platform", "embedding")
    index = VectorIndex.build(records, Warehouse.for_job(spark, "approx_vector_search"))
    return index.nearest_others(top_k).selectExpr(
        "record_id AS query_id",
        "match_id AS neighbour_id",
        "rank AS neighbour_rank",
        "distance",
    )


def email_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link accounts across platforms by a shared email address."""
    return signals.find_shared_emails(read_table(spark, sf_dir, "profiles"))


def fuzzy_alias_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match accounts across platforms by alias."""
    return signals.find_similar_aliases(read_table(spark, sf_dir, "profiles"))


def cross_posted_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link accounts on different platforms that publish identical posts."""
    return signals.shared_texts(read_table(spark, sf_dir, "activity"))


def weighted_token_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match accounts across platforms by the TF-IDF similarity of their posts."""
    return vocabulary.find_tfidf_matches(read_table(spark, sf_dir, "activity"))
