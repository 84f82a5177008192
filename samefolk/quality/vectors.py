"""Data quality checks on the output of the embedding service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from samefolk.functions.identity import master_id
from samefolk.functions.vectors import is_finite, is_valid_vector, is_zero, norm
from samefolk.model import ATTRIBUTES, PROFILE_COLUMNS, SERVICE_DIMENSIONS
from samefolk.operators.skew import skew_join


def audit_embeddings(
    vectors: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Report the count, an example record and usable vectors' norms per platform and state."""
    size = F.size("embedding")
    state = (
        when(col("embedding").isNull(), "null")
        .when(size == 0, "empty")
        .when(size != dimensions, "wrong_length")
        .when(~is_finite("embedding"), "not_finite")
        .when(is_zero("embedding"), "zero")
        .otherwise("usable")
    )
    return (
        vectors.withColumn("state", state)
        .withColumn("norm", when(col("state") == "usable", norm("embedding")))
        .groupBy("platform", "state")
        .agg(
            count("*").alias("n_records"),
            F.min("record_id").alias("first_record_id"),
            F.min("norm").alias("min_norm"),
            avg("norm").alias("avg_norm"),
            F.max("norm").alias("max_norm"),
        )
    )


def find_embedding_backlog(
    profiles: DataFrame, vectors: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Find profiles ``missing`` a vector, those whose vectors all ``failed``, and ``stale`` rows."""
    expected = profiles.select(*PROFILE_COLUMNS, lit(True).alias("wanted"))
    stored = vectors.select(
        *PROFILE_COLUMNS,
        "record_id",
        is_valid_vector("embedding", dimensions).alias("usable")
    )
    state = (
        when(count("record_id") == 0, "missing")
        .when(count("wanted") == 0, "stale")
        .when(~bool_or("usable"), "failed")
    )
    return (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*PROFILE_COLUMNS)
        .agg(state.alias("state"), F.min("record_id").alias("record_id"))
        .dropna(subset=["state"])
    )


def find_shared_master_ids(
    vectors: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Find duplicate master ids and count their distinct platforms, profiles and vectors."""
    rows = vectors.withColumn("master_id", master_id())
    # Count first so that the vectors of unique ids are excluded from the distinct aggregations.
    shared_ids = (
        rows.groupBy("master_id")
        .agg(count("*").alias("n_records"))
        .filter("n_records > 1")
    )
    valid_embedding = when(is_valid_vector("embedding", dimensions), col("embedding"))
    return (
        skew_join(rows, shared_ids, ["master_id"], "inner")
        .groupBy("master_id", "n_records")
        .agg(
            count_distinct("platform").alias("n_platforms"),
            count_distinct(struct(*ATTRIBUTES)).alias("n_attribute_sets"),
            count_distinct(valid_embedding).alias("n_probes"),
        )
    )
