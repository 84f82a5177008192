"""Alternative strategies for selecting, grading and explaining each record's matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zip_with,
)

from samefolk.functions.identity import assign_confidence_tier
from samefolk.functions.text import normalize_or_null, jaccard, tokens
from samefolk.functions.vectors import norm, unit_vector, vector_sum
from samefolk.matching.masters import (
    MASTER_NEIGHBOURS,
    in_platform_order,
    mean_distance,
)
from samefolk.model import MATCH_DISTANCE, SERVICE_DIMENSIONS, UNKNOWN_REGION
from samefolk.operators.copies import Census
from samefolk.operators.neighbours import Scope, Search
from samefolk.operators.skew import skew_join
from samefolk.sources.scratch import checkpoint

AMBIGUITY_MARGIN = 0.02
# A centred vector with a norm below this is rounding noise and has no meaningful direction.
MIN_CENTRED_NORM = 1e-9

_CROSS_PLATFORM_SEARCH = Search(scope=Scope.OTHER_PLATFORMS)
_MATCH_COLUMNS = ("record_id", "match_platform AS platform", "match_id", "distance")


def grade_by_top_k_neighbours(
    records: DataFrame, top_k: int = MASTER_NEIGHBOURS
) -> DataFrame:
    """Grade each record by its ``top_k`` neighbours, alongside its all-platform grade."""
    # The overall top k is a subset of the per-platform top k, so one search covers both grades.
    matches = Search(k=top_k, scope=Scope.EACH_PLATFORM).among(records)
    overall_rank = row_number().over(
        Window.partitionBy("record_id").orderBy("distance", "match_id")
    )
    distance = col("distance")
    top_k_distance = when(col("place") <= top_k, distance)
    return (
        matches.withColumn("place", overall_rank)
        .filter("rank = 1")
        .groupBy("record_id")
        .agg(
            count(top_k_distance).alias("platform_count"),
            mean_distance(top_k_distance).alias("avg_match_distance"),
            assign_confidence_tier(
                count(top_k_distance), mean_distance(top_k_distance)
            ).alias("confidence_score"),
            assign_confidence_tier(count(distance), mean_distance(distance)).alias(
                "all_platform_score"
            ),
        )
    )


def cutoff_grades(records: DataFrame, below: float = MATCH_DISTANCE) -> DataFrame:
    """Grade each record using only cross-platform matches with a distance less than ``below``."""
    close_matches = Search(
        scope=Scope.EACH_PLATFORM, keep=["platform"], within=below
    ).among(records)
    candidates = close_matches.unionByName(
        records.select("record_id"), allowMissingColumns=True
    )
    is_accepted = (col("match_platform") != col("platform")) & (col("distance") < below)
    distance = when(is_accepted, col("distance"))
    platform_count = count(distance) + 1
    return candidates.groupBy("record_id").agg(
        in_platform_order(col("match_id"), only=is_accepted).alias("match_ids"),
        platform_count.alias("platform_count"),
        F.min(distance).alias("best_match_distance"),
        mean_distance(distance).alias("avg_match_distance"),
        assign_confidence_tier(platform_count, mean_distance(distance)).alias(
            "confidence_score"
        ),
    )


def find_mutual_matches(records: DataFrame) -> DataFrame:
    """Find mutual nearest neighbours for each pair of platforms."""
    matches = Search(scope=Scope.OTHER_PLATFORMS, keep=["platform"]).among(records)
    source = struct("record_id", "platform")
    target = expr("struct(match_id AS record_id, match_platform AS platform)")
    return (
        matches.groupBy(
            least(source, target).alias("a"), greatest(source, target).alias("b")
        )
        .agg(count("*").alias("choices"), F.min("distance").alias("distance"))
        .filter("choices = 2")
        .selectExpr(
            "a.record_id AS record_a",
            "b.record_id AS record_b",
            "a.platform AS platform_a",
            "b.platform AS platform_b",
            "distance",
        )
    )


def find_ambiguous_matches(
    records: DataFrame, below: float = MATCH_DISTANCE, margin: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Find close cross-platform matches where the second best is less than ``margin`` farther."""
    return (
        Search(k=2, scope=Scope.OTHER_PLATFORMS)
        .among(records)
        .filter(col("distance") <= below + margin)
        .groupBy("record_id", col("match_platform").alias("platform"))
        .agg(
            min_by("match_id", "rank").alias("best_id"),
            max_by("match_id", "rank").alias("second_id"),
            F.min("distance").alias("best_distance"),
            F.max("distance").alias("second_distance"),
        )
        .filter((col("best_id") != col("second_id")) & (col("best_distance") < below))
        .filter(F.round(col("second_distance") - col("best_distance"), 9) < margin)
    )


def find_hubs(records: DataFrame, far_threshold: float = MATCH_DISTANCE) -> DataFrame:
    """Find records that are the best match for multiple records from a single other platform."""
    search = Search(scope=Scope.OTHER_PLATFORMS, keep=["platform"], fetch=["alias"])
    inbound_matches = search.among(records).selectExpr(
        "match_id AS record_id",
        "match_platform AS platform",
        "match_alias AS alias",
        "platform AS chooser_platform",
        "distance",
    )
    return (
        inbound_matches.groupBy("record_id", "platform", "alias")
        .agg(
            count("*").alias("n_choosers"),
            count_distinct("chooser_platform").alias("n_platforms"),
            count_if(col("distance") >= far_threshold).alias("n_far"),
            mean_distance(col("distance")).alias("avg_distance"),
        )
        .filter("n_choosers > n_platforms")
    )


def build_match_evidence(records: DataFrame) -> DataFrame:
    """Return best matches with attribute equality flags and bio token Jaccard similarity."""
    compared_columns = ("email", "region", "city")
    features = struct(
        *(normalize_or_null(name).alias(name) for name in compared_columns),
        array_distinct(tokens("bio")).alias("words"),
    )
    return (
        _CROSS_PLATFORM_SEARCH.among(records)
        .selectExpr(*_MATCH_COLUMNS)
        .join(records.select("record_id", features.alias("own")), "record_id")
        .join(
            records.select("record_id", features).toDF("match_id", "other"), "match_id"
        )
        .select(
            "record_id",
            "platform",
            "match_id",
            "distance",
            *(
                expr(f"own.{name} = other.{name} AS same_{name}")
                for name in compared_columns
            ),
            jaccard(col("own.words"), col("other.words")).alias("bio_overlap"),
        )
    )


def find_centred_matches(
    records: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Find the best cross-platform matches after subtracting each platform's mean unit vector."""
    unit_vectors = checkpoint(
        records.select("record_id", "platform", unit_vector("embedding").alias("unit"))
    )
    platform_sums = unit_vectors.groupBy("platform").agg(
        vector_sum("unit", dimensions).alias("total"), count("*").alias("n")
    )
    residual = zip_with("unit", "total", lambda value, total: value - total / col("n"))
    centred = skew_join(
        unit_vectors, checkpoint(platform_sums), ["platform"]
    ).withColumn("embedding", residual)
    with_norm = centred.select(
        "record_id", "platform", "embedding", norm("embedding").alias("length")
    )
    valid_records = checkpoint(with_norm).filter(col("length") >= MIN_CENTRED_NORM)
    return _CROSS_PLATFORM_SEARCH.among(valid_records).selectExpr(*_MATCH_COLUMNS)


def find_regional_matches(records: DataFrame) -> DataFrame:
    """Find the best cross-platform matches, blocking on region and skipping unknown regions."""
    blocked = records.withColumn("block", normalize_or_null("region"))
    with_known_region = blocked.filter(col("block") != UNKNOWN_REGION.lower())
    search = Search(scope=Scope.OTHER_PLATFORMS, keep=["block"])
    if Census.of(with_known_region).many_copies:
        matches = search.among_in_blocks(
            search.contenders(with_known_region, "block"), "block"
        )
        matches = search.extend_to_copies(matches, with_known_region, "block")
    else:
        matches = search.among_in_blocks(with_known_region, "block")
    return matches.selectExpr(*_MATCH_COLUMNS[:2], "block", *_MATCH_COLUMNS[2:])
